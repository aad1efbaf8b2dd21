"""Row-level operators: first or last row per key, dense surrogate keys, flag counts over time.

All of them are built so that no key, however hot, has to fit in one task: per-key picks
are aggregates with a map-side partial step, dense numbering works on balanced range
partitions, and time-ordered counts split each key's timeline into buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlathe.session import work_root


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def pick_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], last: bool = False,
                columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that comes first (or last) in ``order``; its columns stay together.

    ``order`` must break ties among differing rows of a key. Implemented as ``min_by`` /
    ``max_by`` over a struct, an aggregate with a partial step on each mapper, so a hot key
    is reduced before the shuffle. The struct keeps NULL values as they are.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*_cols(order))
    pick = F.max_by(payload, rank) if last else F.min_by(payload, rank)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *[F.col("_row")[c].alias(c) for c in columns])


def dense_number(df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start+1, ...`` in ``order`` without gaps.

    The rows are sorted over all tasks and then numbered by :func:`dense_index`, partition by
    partition, so no task ever holds them all. Rows that tie on ``order`` are spread by a hash of
    the whole row, so a hot value does not fill one task; their relative numbering is arbitrary.
    """
    return dense_index(df.orderBy(*_cols(order), F.xxhash64(*[F.col(c) for c in df.columns])), name, start)


def count_flags_at_or_after(df: DataFrame, by: Sequence[str], ts: str, flag: Column, name: str,
                            bucket: Column, rows_order: Sequence[Column] | None = None) -> DataFrame:
    """Per row, the number of flagged rows of the same ``by`` key at or after it in time.

    Without ``rows_order`` the count covers every flagged row with ``ts`` at or after the
    row's own, so rows sharing a ``ts`` share a value (a RANGE frame, newest first). With
    ``rows_order`` (newest first, ending in tie-breakers) it counts flagged rows at or before
    the row's position in that ranking, so ties do not share (a ROWS frame).

    A key's timeline is cut into ``bucket`` values (a coarse, ts-monotone expression such as
    the hour). Flags in later buckets come from a small per-(key, bucket) table; only one
    bucket of one key is ever windowed together, so a key holding a large share of the rows
    is spread over many tasks.
    """
    staged = df.withColumn("_bucket", bucket).withColumn("_flag", flag.cast("int"))
    per_bucket = staged.groupBy(*by, "_bucket").agg(F.sum("_flag").alias("_bucket_flags"))
    later_w = Window.partitionBy(*by).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    later = per_bucket.select(*by, "_bucket", F.coalesce(F.sum("_bucket_flags").over(later_w), F.lit(0)).alias("_later"))
    if rows_order is None:
        within = (Window.partitionBy(*by, "_bucket").orderBy(F.desc(ts))
                  .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    else:
        within = (Window.partitionBy(*by, "_bucket").orderBy(*rows_order)
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = staged.join(later, [*by, "_bucket"])
    return (joined.withColumn(name, (F.col("_later") + F.sum("_flag").over(within)).cast("bigint"))
            .drop("_bucket", "_flag", "_later"))


def previous_row(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], values: Sequence[str],
                 name: str, bucket: Column) -> DataFrame:
    """Add ``name``: a struct of ``values`` from the previous row of the same ``by`` key in
    ``order`` (a ``lag`` by one), NULL for a key's first row.

    ``order`` must break ties, and ``bucket`` must be a coarse expression that never decreases
    along ``order`` (such as the hour of the time column). Rows are looked back at only inside
    one bucket of one key; a bucket's first row takes the last row of the key's previous
    non-empty bucket from a small per-(key, bucket) table. So a key holding a large share of
    the rows is spread over as many tasks as it has buckets.
    """
    order_cols = _cols(order)
    payload = F.struct(*[F.col(v) for v in values])
    staged = df.withColumn("_bucket", bucket)
    last_per_bucket = (staged.groupBy(*by, "_bucket")
                       .agg(F.max_by(payload, F.struct(*order_cols)).alias("_last")))
    carried = last_per_bucket.select(
        *by, "_bucket", F.lag("_last").over(Window.partitionBy(*by).orderBy("_bucket")).alias("_carry"))
    within = Window.partitionBy(*by, "_bucket").orderBy(*order_cols)
    looked = staged.withColumn("_prev", F.lag(payload).over(within))
    return (looked.join(carried, [*by, "_bucket"])
            .withColumn(name, F.coalesce(F.col("_prev"), F.col("_carry")))
            .drop("_bucket", "_prev", "_carry"))


def number_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str, start: int = 1) -> DataFrame:
    """Add ``name`` numbering the rows of each key ``start, start+1, ...`` in ``order`` without gaps; NULL is a key too.

    All rows are sorted once over all tasks, so a key with many rows fills several partitions. Each
    partition numbers its own rows, shifted by what earlier partitions hold of the same key: a table with one
    row per key and partition. Rows that tie on ``order`` are numbered arbitrarily, but once.
    """
    spark = df.sparkSession
    work_root(spark)
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    placed = df.orderBy(*keys, *_cols(order), spread).checkpoint(eager=True).select(
        "*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"))
    runs = placed.groupBy("_p", *keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + start
    shifts = runs.select(F.col("_p").alias("_in"), *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], shift.alias("_shift"))
    same = F.col("_p") == F.col("_in")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_key{i}"))
    return placed.join(shifts, same).select(*df.columns, (F.col("_pos") + F.col("_shift")).cast("bigint").alias(name))


def dense_index(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start+1, ...`` without gaps, in no particular
    order, and without a shuffle or sort.

    The input is checkpointed to the session's shared folder so its partitions and their row
    order are fixed; a small per-partition count gives each partition its offset, and a row's
    number is that offset plus its position inside the partition. Use it for surrogate keys
    that need not follow any order; :func:`dense_number` numbers in a given order.
    """
    spark = df.sparkSession
    work_root(spark)
    fixed = df.checkpoint(eager=True)
    counts = dict(fixed.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], start
    for p in sorted(counts):  # one row per input partition
        offsets.append((p, running))
        running += counts[p]
    if not offsets:
        return fixed.withColumn(name, F.lit(None).cast("bigint"))
    # the offsets table has one row per partition: broadcast it; the join keeps rows in place
    table = F.broadcast(spark.createDataFrame(offsets, "_p int, _offset bigint"))
    placed = fixed.select("*", F.spark_partition_id().alias("_p"),
                          F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"))
    return (placed.join(table, "_p").withColumn(name, (F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_p", "_pos", "_offset"))
