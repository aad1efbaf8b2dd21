"""Plays and listening time per day, kept up to date while log files arrive.

The stream drops events it has seen before, whenever they came, and appends what each batch adds
to each day: a few rows per task. The daily table is the sum of those rows. An event that comes
late adds to its own day, and no day is ever closed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.functions.time import epoch_to_timestamp, utc_clock
from starlathe.plans.music import LOG_SCHEMA, plays_of
from starlathe.session import scoped_conf
from starlathe.streaming.ingest import append_arrived, new_files, read_ingested

# Seconds are added up as whole microseconds, so the sum does not depend on the order of arrival.
ADDED_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("plays", T.LongType()),
                             T.StructField("paid_plays", T.LongType()), T.StructField("microseconds", T.LongType())])

# The events seen so far outgrow memory: keep them in the disk-backed state store.
STATE_CONF = {"spark.sql.streaming.stateStore.providerClass":
              "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def first_arrivals(events: DataFrame) -> DataFrame:
    """Events without exact repeats; what is remembered of each one is a digest of all its columns."""
    return events.withColumn("_digest", F.sha2(F.to_json(F.struct(*events.columns)), 256)).dropDuplicates(["_digest"])


def sum_by_day(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up each batch of plays by day, inside the task that holds it."""
    for batch in batches:
        yield batch.groupby("day", as_index=False).sum()


def update_daily_plays(spark: SparkSession, source: str, root: str, max_files_per_batch: int | None = 1000) -> DataFrame:
    """Take the log files that arrived below ``source`` since the last run into the daily table under ``root``.

    Returns the stored table. A run that stopped half-way is completed by the next one.
    """
    plays = first_arrivals(plays_of(new_files(spark, source, LOG_SCHEMA, max_files_per_batch=max_files_per_batch))).select(
        F.to_date(utc_clock(epoch_to_timestamp("ts"))).alias("day"), F.lit(1).cast("bigint").alias("plays"),
        F.coalesce((F.col("level") == "paid").cast("bigint"), F.lit(0)).alias("paid_plays"),
        F.coalesce(F.round(F.col("length") * 1_000_000).try_cast("bigint"), F.lit(0)).alias("microseconds"))
    with scoped_conf(spark, STATE_CONF):
        append_arrived(plays.mapInPandas(sum_by_day, ADDED_SCHEMA), f"{root}/added", f"{root}/checkpoint")
    daily = read_ingested(spark, f"{root}/added", ADDED_SCHEMA).groupBy("day").agg(
        F.sum("plays").alias("plays"), F.sum("paid_plays").alias("paid_plays"),
        (F.sum("microseconds") / 1_000_000).alias("listened_seconds"))
    daily.write.mode("overwrite").parquet(f"{root}/daily")
    return spark.read.schema(daily.schema).parquet(f"{root}/daily")
