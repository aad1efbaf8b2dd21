"""Exact deduplication by a tree-merge of digest runs.

Every scan partition reduces its documents to a run of digests, each with the smallest
document id and the number of copies. The runs then meet in rounds, as in a binomial
exchange with ``fan_in`` partners: each round settles one more base-``fan_in`` digit of the
place that a digest belongs to and merges the runs that meet there, so no task ever gathers a
whole corpus, nor more than ``fan_in`` entries of one digest for each run it receives. At
every level a merge compares digest and length of the texts before it keeps the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.llm.common import id_and_text, read_documents, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalized_text(text: str = "text") -> Column:
    """The text with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, WHITE_SPACE, " ")


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` (SHA-256 of the normalised text) and ``length`` of every document."""
    norm = id_and_text(docs).select("doc_id", normalized_text().alias("norm"))
    return norm.select("doc_id", F.unhex(F.sha2("norm", 256)).alias("digest"), F.length("norm").alias("length"))


def merge_runs(runs: DataFrame, fan_in: int = 16, levels: int = 2) -> DataFrame:
    """Merge runs of (``digest``, ``length``, ``doc_id``) into one entry per text: ``keep_id``, ``group_size``.

    ``fan_in ** levels`` runs can meet: 256 by default. A run starts at the place numbered by its partition; round
    by round, the place's digits are replaced by those of the digest's own place. The smallest id is held in a struct,
    for which Spark aggregates by sorting: runs are sorted before they are sent and merged in order where they meet.
    """
    home = F.pmod(F.xxhash64("digest"), F.lit(fan_in ** levels))
    # a null struct, unlike a null in a struct, is no minimum
    keep = F.when(F.col("doc_id").isNotNull(), F.struct(F.col("doc_id").alias("id")))
    merged = runs.select("digest", "length", keep.alias("keep"), F.lit(1).cast("long").alias("group_size"),
                         F.pmod(F.spark_partition_id(), F.lit(fan_in ** levels)).cast("long").alias("run"))
    for level in range(levels):
        left = fan_in ** (levels - level - 1)
        # digits settled so far come from the digest; the remaining ones still name the run's origin
        place = F.floor(home / left) * left + F.col("run") % left
        merged = (merged.withColumn("run", place.cast("long")).groupBy("run", "digest", "length")
                  .agg(F.min("keep").alias("keep"), F.sum("group_size").alias("group_size")))
    return merged.select("digest", "length", F.col("keep.id").alias("keep_id"), "group_size")


def exact_copies(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after white space is normalised; a null text is
    an empty one. The smallest id of a group stays; a null id only where the group has no other.
    Rows that repeat an id count one by one and are all marked alike. An empty table gives an empty result.
    """
    own = stored(digests(docs), "digests")
    groups = merge_runs(own, fan_in).where("group_size > 1")
    # only texts with copies have a row to join; the others keep themselves
    keep = F.coalesce("keep_id", "doc_id")
    return own.join(groups, ["digest", "length"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which document of each group stays."""
    return exact_copies(read_documents(spark, data_dir))


DOCUMENT_COPIES_SQL = r"""
WITH norm AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       min(doc_id) OVER same = doc_id AS kept, text_sha256
FROM norm WINDOW same AS (PARTITION BY text_sha256)
"""
