"""Spark session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings every job relies on: UTC as the default zone, adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast switch), bucketed reads
# kept even under a plain filter (so a keyed lookup on a bucketed query table reads one
# bucket), and no web UI. Epoch conversions do not depend on the zone setting.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starlathe",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the data
    (about 128-256 MB of shuffle data per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_sql_conf(spark)
    return spark


def apply_sql_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to a session built elsewhere."""
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply runtime SQL settings for the actions run inside the block, then restore them."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_together(jobs: Sequence[Callable[[], object]]) -> None:
    """Run independent Spark jobs at the same time, so that one's last tasks leave no core idle; a failure is raised.

    Jobs share the session: settings that they change must be the same for all and set around this call.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        for started in [pool.submit(job) for job in jobs]:
            started.result()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables that jobs write and read back.

    Taken from the session's checkpoint folder (``spark.checkpoint.dir``), which on a
    cluster names storage every executor can reach. Only a local session without one
    gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    folder = tempfile.mkdtemp(prefix="starlathe-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job under the shared work folder."""
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
