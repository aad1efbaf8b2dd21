"""Load reports over the raw input tables and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.sources.files import below, list_files, read_csv
from starlathe.sources.tables import RAW_TABLES, read_table

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in RAW_TABLES)


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table (repeats included), one row per table, stacked."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw input table, as a load report."""
    return count_rows({name: read_table(spark, data_dir, name, []) for name in RAW_TABLES})


def count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Occurrences of each distinct whole line of text files (gzip included), compared exactly:
    a map-reduce count, reduced on every mapper before the shuffle."""
    return spark.read.text(path).groupBy(F.col("value").alias("line")).agg(F.count(F.lit(1)).alias("occurrences"))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The files of records (one per line) below ``root``, by listing the folder: path below it, size and records.

    A file stored as a folder of ``part-`` files counts as one; marker and checksum files do not count.
    """
    whole = F.regexp_replace(below(root, F.col("path")), "/part-[^/]*$", "")
    files = list_files(spark, root).groupBy(whole.alias("path")).agg(F.sum("length").alias("size_bytes"))
    lines = (spark.read.option("recursiveFileLookup", "true").text(root).where(F.trim("value") != "")
             .groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("n")))
    # file metadata spell a path as an address, with %20 for a space; a plus sign stands for itself
    records = (lines.withColumn("path", F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))))
               .groupBy(whole.alias("path")).agg(F.sum("n").alias("n")))
    return files.join(records, "path", "left").select("path", "size_bytes", F.coalesce("n", F.lit(0)).alias("records"))


NUMBER = r"^([+-]?)0*([0-9]+?)(?:\.([0-9]*?)0*)?$"  # sign, digits and decimals without the zeros that add nothing


def profile_text(df: DataFrame) -> DataFrame:
    """One row per text column: its type as its values show it, filled values and distinct values.

    Empty text and ``NaN`` are missing. A column is an ``integer`` or ``double`` only if every filled
    value is such a number; their distinct values are told apart by value (``7``, ``07`` and ``7.0``
    are one), those of other columns by their text. Values are counted once per column and text before
    anything else, so long columns of few values stay small.
    """
    spark = df.sparkSession
    values = df.select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in df.columns])).alias("at", "text"))
    texts = (values.where((F.col("text") != "") & (F.col("text") != "NaN"))
             .groupBy("at", "text").agg(F.count(F.lit(1)).alias("n")))
    number, decimals = F.col("text").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), F.regexp_extract("text", NUMBER, 3)
    digits = F.concat_ws(".", F.regexp_extract("text", NUMBER, 2), F.when(decimals != "", decimals))
    value = F.when((F.regexp_extract("text", NUMBER, 1) == "-") & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)
    by_value = (texts.groupBy("at", F.when(number, value).otherwise(F.col("text")).alias("value"))
                .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("texts"), F.bool_and(number).alias("number"),
                     F.bool_and(number & (decimals == "")).alias("whole")))
    columns = by_value.groupBy("at").agg(
        F.sum("n").alias("filled"), F.sum("texts").alias("texts"), F.count(F.lit(1)).alias("values"),
        F.bool_and("number").alias("number"), F.bool_and("whole").alias("whole"))
    names = spark.createDataFrame(list(enumerate(df.columns)), "at int, column_name string")
    return names.join(columns, "at", "left").select(
        "column_name", (F.col("at") + 1).alias("position"),
        F.when(F.col("whole"), "integer").when(F.col("number"), "double").otherwise("string").alias("detected_type"),
        F.coalesce("filled", F.lit(0)).alias("filled"),
        F.coalesce(F.when(F.col("number"), F.col("values")).otherwise(F.col("texts")), F.lit(0)).alias("distinct_values"))


def file_profile(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Explore a delimited file with a header and no declared schema (see :func:`profile_text`)."""
    return profile_text(read_csv(spark, path, sep, multiline=False))
