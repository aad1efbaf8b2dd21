"""Helpers shared by the corpus operators: reading documents, storing steps, splitting into folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.session import new_run_folder


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The given columns of the ``documents`` table of a data folder (``doc_id`` and ``text`` by default)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*(columns or ("doc_id", "text")))


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, a null text as the empty text; other columns cannot clash later."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def text_ids(rows: DataFrame) -> DataFrame:
    """``doc_id`` as text, for pandas functions: beside a null, pandas would turn whole numbers into rounded floating-point ones."""
    return rows.withColumn("doc_id", F.col("doc_id").cast("string"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then survive lost executors without repeating what came before, and read
    only the columns that they need.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(folds: int) -> Column:
    """The fold of a document: crc32 of its id written as text, modulo ``folds``. A null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))
