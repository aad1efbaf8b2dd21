"""A training corpus from raw documents: five stages, each stored before the next one reads it.

A stage takes the documents that its predecessor kept and returns those that stay, with all
their columns; the last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlathe.llm.common import stored
from starlathe.llm.decontamination import leaked_items
from starlathe.llm.exact_dedup import exact_copies
from starlathe.llm.language import UNKNOWN, language_of, learn_languages
from starlathe.llm.near_dedup import near_copies
from starlathe.llm.packing import pack_documents, read_ranks


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` except those whose id is in ``dropped``; rows with a null id stay."""
    return docs.join(dropped.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus teaches; texts without a letter go."""
    return docs.where(language_of(spark, learn_languages(docs))["lang"] != UNKNOWN)


def first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of equal texts."""
    return without(docs, exact_copies(docs).where("NOT kept"))


def class_heads(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return without(docs, near_copies(docs).where("NOT kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, leaked_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents in sequences of 2048 tokens."""
    return pack_documents(docs, read_ranks())


STAGES = [
    ("language", known_language),
    ("exact copies", first_copies),
    ("near copies", class_heads),
    ("benchmark leaks", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
