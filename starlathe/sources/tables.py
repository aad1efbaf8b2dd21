"""Parquet input tables stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the music, bike-share, arrivals, web-log, forum and review loads.
RAW_TABLES = (
    "listen_events", "song_records", "bike_trips", "bike_stations", "arrival_records",
    "port_labels", "city_demographics", "city_temperatures", "access_lines",
    "product_reviews", "forum_posts",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one input table, optionally only some columns (pruned at the scan)."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_parquet(spark: SparkSession, path: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read a Parquet file or partitioned folder; partition columns come back as columns."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns is not None else df
