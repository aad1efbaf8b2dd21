"""Who was active on which day, stored as bitmaps, for exact distinct counts over any span of days.

Each member has a number for good. A day's members are bitmaps of 32,768 numbers each; the members of a span
are the bitwise union of its days, so they are counted without the log that the days came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.operators.rows import dense_index
from starlathe.operators.upserts import StoredTables

SCHEMAS = {
    "members": T.StructType([T.StructField("member", T.StringType()), T.StructField("number", T.LongType())]),
    "days": T.StructType([T.StructField("day", T.DateType()), T.StructField("bucket", T.LongType()), T.StructField("bits", T.BinaryType())]),
}


def add_days(spark: SparkSession, root: str, seen: DataFrame) -> None:
    """Add ``seen`` (``day``, ``member``) to the bitmaps under ``root``; days may be added to later, and repeats change nothing."""
    tables = StoredTables(spark, root, SCHEMAS)
    pairs = seen.select("day", "member").where("day IS NOT NULL AND member IS NOT NULL").distinct()
    known = tables.read("members")
    new = dense_index(pairs.select("member").distinct().join(known, "member", "left_anti"), "number", start=tables.last_number + 1)
    bits = (pairs.join(known.unionByName(new), "member").groupBy("day", F.bitmap_bucket_number("number").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))
    tables.write({"members": new, "days": bits}, numbered="members")


def active_members(spark: SparkSession, root: str, spans: Sequence[int], name: str = "members") -> DataFrame:
    """For every day from the first to the last, the different members of the last ``spans`` days, the day included.

    The columns are ``day`` and, for each span, ``{name}_{span}d``. Days without members are counted too.
    """
    days = StoredTables(spark, root, SCHEMAS).read("days")
    limits = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = limits.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    # every bitmap counts for its own day and the following ones
    reach = days.select("bucket", "bits", F.col("day").alias("of"), F.explode(F.sequence("day", F.date_add("day", max(spans) - 1))).alias("day"))
    within = lambda span: F.when(F.datediff("day", "of") < span, F.col("bits"))
    counted = reach.groupBy("day", "bucket").agg(*[F.bitmap_count(F.bitmap_or_agg(within(s))).alias(f"_{s}") for s in spans])
    total = counted.groupBy("day").agg(*[F.sum(f"_{s}").alias(f"_{s}") for s in spans])
    return calendar.join(total, "day", "left").select("day", *[F.coalesce(f"_{s}", F.lit(0)).cast("long").alias(f"{name}_{s}d") for s in spans])
