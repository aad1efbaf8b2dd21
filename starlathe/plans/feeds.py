"""Saved web feeds: a race calendar in XML with date and UTC start time per race."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.functions.time import utc_clock, zulu_to_epoch
from starlathe.sources.files import read_xml_records

# One race element of the calendar feed.
RACE_SCHEMA = T.StructType([
    T.StructField("_round", T.LongType()), T.StructField("RaceName", T.StringType()),
    T.StructField("Country", T.StringType()), T.StructField("CircuitName", T.StringType()),
    T.StructField("Date", T.StringType()), T.StructField("Time", T.StringType()),
])


def load_race_calendar(spark: SparkSession, path: str, row_tag: str = "Race") -> DataFrame:
    """One row per race element: name, country, circuit, date, UTC start time, and the two
    joined into epoch seconds (NULL when the date or time does not parse)."""
    races = read_xml_records(spark, path, row_tag, RACE_SCHEMA)
    start = zulu_to_epoch("Date", "Time")
    return races.select(F.col("_round").alias("round"), F.col("RaceName").alias("name"),
                        F.col("Country").alias("country"), F.col("CircuitName").alias("circuit_name"),
                        F.col("Date").alias("date"), F.col("Time").alias("time"), start.alias("start_epoch"),
                        F.date_format(utc_clock(F.timestamp_seconds(start)), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("start_utc"))
