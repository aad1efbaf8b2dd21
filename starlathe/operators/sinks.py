"""Sinks: Parquet, partitioned and CSV writes, catalog tables, keyed and co-located layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.session import scoped_conf


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "snappy") -> None:
    """Write or replace a Parquet table."""
    df.write.mode(mode).option("compression", compression).parquet(path)


# A partitioned write costs a file per folder per task, whatever the bytes. Adaptive
# execution would merge a small rebalance into one task (partitions of at least 1 MB), which
# then opens every folder in turn; a smaller floor keeps such writes spread over the cores.
# Large inputs are unaffected: their partitions are sized by the advisory partition size.
PARTITIONED_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite",
                      dynamic: bool = True) -> None:
    """Write one folder per value of ``by``.

    Rows are first clustered on the partition columns so each folder gets few files; the
    clustering is a rebalance, so adaptive execution splits a partition value that holds
    a large share of the rows over several tasks instead of one. With ``dynamic`` an
    overwrite replaces only the partitions present in ``df`` and leaves the others alone
    (Spark's default would erase every partition).
    """
    writer = df.hint("rebalance", *by).write.mode(mode).partitionBy(*by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with scoped_conf(df.sparkSession, PARTITIONED_WRITE_CONF):
        writer.parquet(path)


def write_csv(df: DataFrame, path: str, quote_all: bool = True, single_file: bool = False,
              header: bool = True, timestamp_format: str | None = None, null_value: str | None = None) -> None:
    """UTF-8 CSV with a header; every field quoted when ``quote_all``; embedded quotes doubled.

    Outer spaces are kept as written. By default NULL and the empty string are both written
    empty; give ``null_value`` (such as ``\\N``) to keep them apart on a round trip.
    ``single_file`` funnels the rows through one task, which suits reports, not bulk data.
    """
    out = df.coalesce(1) if single_file else df
    writer = (out.write.mode("overwrite").option("header", header).option("quoteAll", quote_all)
              .option("escape", '"').option("encoding", "UTF-8")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if timestamp_format:
        writer = writer.option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)


def reset_database(spark: SparkSession, name: str) -> None:
    """Create a namespace if it does not exist; safe to repeat."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def reset_tables(spark: SparkSession, namespace: str, specs: dict[str, tuple[T.StructType, str]]) -> None:
    """Create ``namespace`` if needed, then drop and recreate each table empty with its schema at
    its location (``specs``: name -> (schema, path)). Safe to repeat: a second reset gives the
    same empty tables."""
    reset_database(spark, namespace)
    for name, (schema, path) in specs.items():
        table = f"{namespace}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        (spark.createDataFrame([], schema).write.mode("overwrite").option("path", path).format("parquet")
         .saveAsTable(table))


def create_table_if_absent(spark: SparkSession, table: str, schema: T.StructType, path: str,
                           partition_by: Sequence[str] = ()) -> None:
    """``CREATE TABLE IF NOT EXISTS ... USING parquet`` at a fixed location."""
    if spark.catalog.tableExists(table):
        return
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("ignore").option("path", path).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def insert_by_name(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append (or overwrite) into a catalog table, aligning columns by name and casting to its types.

    ``insertInto`` is positional, so the frame is first reordered and cast to the table.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    aligned = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.fields])
    aligned.write.insertInto(table, overwrite=overwrite)


def replace_table_as(df: DataFrame, table: str, path: str) -> DataFrame:
    """Drop a table and rebuild it from a query, at ``path``; returns the stored table."""
    spark = df.sparkSession
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def by_bucket(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Cluster rows by the bucket they will be written to (``pmod(hash(keys), buckets)``, the
    id a bucketed write uses), so each bucket normally comes from one task and gets one file.

    The clustering is a rebalance: adaptive execution splits a bucket holding a large share
    of the rows (a hot key) over several tasks, which then write a few files for that bucket,
    rather than leaving one task to write it all.
    """
    bucket = F.pmod(F.hash(*[F.col(k) for k in keys]), F.lit(buckets))
    return df.withColumn("_bucket", bucket).hint("rebalance", "_bucket").drop("_bucket")


# Stored hash of a composite partition key: Spark prunes buckets only on a single bucket column.
PARTITION_KEY_HASH = "_partition_key_hash"


def build_query_table(df: DataFrame, table: str, path: str, partition_key: Sequence[str],
                      clustering: Sequence[str], buckets: int | None = None) -> DataFrame:
    """One denormalised copy per access path: bucketed on the partition key, sorted by the
    clustering columns inside each bucket.

    A lookup on the full partition key (:func:`key_lookup`) reads one bucket. A composite
    partition key is bucketed through one stored hash column of its values, because bucket
    pruning works on a single bucket column; the table's other columns are unchanged.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_cols = list(partition_key)
    if len(bucket_cols) > 1:
        df = df.withColumn(PARTITION_KEY_HASH, F.xxhash64(*[F.col(c) for c in partition_key]))
        bucket_cols = [PARTITION_KEY_HASH]
    with scoped_conf(spark, PARTITIONED_WRITE_CONF):
        (by_bucket(df, bucket_cols, n).write.mode("overwrite").format("parquet").option("path", path)
         .bucketBy(n, *bucket_cols).sortBy(*partition_key, *clustering).saveAsTable(table))
    return spark.table(table)


def key_lookup(table: DataFrame, partition: dict[str, object], clustering: dict[str, object] | None = None,
               ) -> DataFrame:
    """Rows of a query table for one full partition key (values in the table's key order) and
    optionally a prefix of its clustering columns; reads one bucket of a stored table."""
    values = {**partition, **(clustering or {})}
    condition = F.lit(True)
    for column, value in values.items():
        condition = condition & (F.col(column) == F.lit(value))
    if PARTITION_KEY_HASH in table.columns:
        key = F.xxhash64(*[F.lit(v).cast(table.schema[c].dataType) for c, v in partition.items()])
        condition = condition & (F.col(PARTITION_KEY_HASH) == key)
    return table.where(condition).drop(PARTITION_KEY_HASH)


def write_with_layout(df: DataFrame, table: str, path: str, dist_key: str, sort_key: Sequence[str] = (),
                      buckets: int | None = None) -> DataFrame:
    """Store a table distributed on ``dist_key`` (bucketed) and sorted, so joins between tables
    with the same key and bucket count need no exchange, and range filters skip row groups."""
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (by_bucket(df, [dist_key], n).write.mode("overwrite").format("parquet").option("path", path)
              .bucketBy(n, dist_key))
    if sort_key:
        writer = writer.sortBy(*sort_key)
    with scoped_conf(spark, PARTITIONED_WRITE_CONF):
        writer.saveAsTable(table)
    return spark.table(table)
