"""Staging of files that may be delivered again: changed files replace their own rows, unchanged ones are skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.operators.sinks import write_partitioned
from starlathe.operators.upserts import StoredTables


def file_digests(rows: DataFrame, file: str) -> DataFrame:
    """``file``, ``rows`` and a ``digest`` of each file's records that does not depend on their order.

    The digest joins two sums of record hashes, so files are equal when they hold the same records equally often.
    """
    columns = [F.col(c) for c in rows.columns]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")).cast("string")
    return (rows.groupBy(F.col(file).alias("file"))
            .agg(F.count(F.lit(1)).alias("rows"), F.concat_ws(":", total(1), total(2)).alias("digest")))


def load_delivery(rows: DataFrame, file: str, root: str) -> DataFrame:
    """Bring the staged table under ``root`` up to date with a delivery; returns what was done with each file.

    ``rows`` holds the records of all delivered files and ``file`` names the column with the file of each. A stored list
    of files, with a digest of each one's records, tells new and changed files from unchanged ones, whose staged
    rows are not touched. Files that are not delivered again stay. The list is written last, so a load that broke
    off is made good by loading the delivery again. Report: ``file``, ``action`` (new, replaced or unchanged),
    ``rows_before`` and ``rows_after``.
    """
    spark = rows.sparkSession
    listed = T.StructType([T.StructField("file", T.StringType()), T.StructField("rows", T.LongType()), T.StructField("digest", T.StringType())])
    files = StoredTables(spark, f"{root}/files", {"files": listed}, changed={"files": (["file"], None)})
    known = files.read("files").select(F.col("file").alias("_file"), F.col("rows").alias("_rows"), F.col("digest").alias("_digest"))
    action = F.when(F.col("_rows").isNull(), "new").when(F.col("digest") == F.col("_digest"), "unchanged").otherwise("replaced")
    report = (file_digests(rows, file).join(known, F.col("file").eqNullSafe(F.col("_file")), "left")
              .select("file", action.alias("action"), F.coalesce("_rows", F.lit(0)).cast("long").alias("rows_before"),
                      F.col("rows").alias("rows_after"), "digest"))
    path = f"{root}/reports/load={files.load + 1}"
    report.write.mode("overwrite").parquet(path)
    report = spark.read.schema(report.schema).parquet(path)
    changed = report.where("action != 'unchanged'").select(F.col("file").alias("_file"))
    if not changed.isEmpty():
        fresh = rows.join(changed, F.col(file).eqNullSafe(F.col("_file")), "left_semi").withColumn("_of", F.col(file))
        write_partitioned(fresh, f"{root}/staged", ["_of"])
        files.write({"files": report.where("action != 'unchanged'").select("file", F.col("rows_after").alias("rows"), "digest")})
    return report.drop("digest")


def read_staged(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The staged rows of all files."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("_of", T.StringType())])).parquet(f"{root}/staged").drop("_of")
