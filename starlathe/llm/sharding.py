"""Sharding of a corpus by a k-d tree over the documents' metadata.

The corpus is split again and again at a weighted median of its widest dimension, until every
leaf holds its part of the bytes. Medians come from histograms that Spark sums over all rows:
a first pass finds the bin that holds the median, further passes cut that bin anew. Only these
sums reach the driver, ``BINS`` for each tree node. The finished tree is one expression that
places any document, and documents of one language and source lie together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlathe.llm.common import read_documents, stored

BINS = 1024
PASSES = 3
DIMENSIONS = ("lang_class", "source_class")
# Rows that one task puts in order when the rows of a shard are numbered.
ROWS_PER_BLOCK = 10_000


@dataclass
class Node:
    """A leaf that stands for ``shards`` shards from ``first`` on, or a split of them at ``cut``."""

    first: int
    shards: int
    dimension: str = ""
    cut: float = 0.0
    below: Node | None = None
    above: Node | None = None

    def leaves(self) -> Iterator[Node]:
        if self.below and self.above:
            yield from self.below.leaves()
            yield from self.above.leaves()
        else:
            yield self

    def column(self, value: Callable[[Node], Column]) -> Column:
        """The ``value`` of the leaf that a row falls into."""
        if self.below and self.above:
            return F.when(F.col(self.dimension) < self.cut, self.below.column(value)).otherwise(self.above.column(value))
        return value(self)

    def split(self, dimension: str, cut: float) -> None:
        half = self.shards // 2
        self.dimension, self.cut = dimension, cut
        self.below, self.above = Node(self.first, half), Node(self.first + half, self.shards - half)


def metadata(docs: DataFrame) -> DataFrame:
    """Size, checksum and place of every document in each dimension.

    The dimensions are hashes of language and source, from 0 to 63. A fraction from the document's own hash is added,
    so a median can also part documents that are alike. Length is no dimension: shards of long documents only could
    not be made even.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long") + 16
    own = {"lang_class": F.pmod(F.hash("lang"), F.lit(64)), "source_class": F.pmod(F.hash("source"), F.lit(64))}
    rows = docs.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.xxhash64("doc_id", text).alias("key"), *(c.alias(name) for name, c in own.items()))
    part = {name: F.pmod(F.xxhash64(F.lit(i), "key"), F.lit(1 << 30)) / float(1 << 30) for i, name in enumerate(own)}
    return rows.select("doc_id", "size", "text_crc32", "key", *((F.col(c) + part[c]).alias(c) for c in own))


def weighted_cuts(rows: DataFrame, tree: Node, spans: dict[int, tuple[str, float, float]]) -> dict[int, float]:
    """Where to cut each open leaf, so that the lower side gets its shards' part of the bytes.

    ``spans`` has the dimension of a leaf and its least and greatest value there, by the leaf's first shard.
    """
    low = {n: a for n, (_, a, _) in spans.items()}
    width = {n: max(b - a, 1e-9) * 1.000001 / BINS for n, (_, a, b) in spans.items()}
    missing: dict[int, float] = {}
    last: dict[int, int] = {}
    for _ in range(PASSES):
        def bin_of(leaf: Node) -> Column:
            n = leaf.first
            return F.floor((F.col(spans[n][0]) - low[n]) / width[n]) if n in spans else F.lit(None).cast("long")

        sums = (rows.select(tree.column(lambda leaf: F.lit(leaf.first)).alias("leaf"), tree.column(bin_of).alias("bin"), "size")
                .where(F.col("bin").between(0, BINS - 1)).groupBy("leaf", "bin").agg(F.sum("size").alias("size"))
                .orderBy("leaf", "bin").collect())
        for leaf in tree.leaves():
            n = leaf.first
            if n not in spans:
                continue
            own = [(r["bin"], r["size"]) for r in sums if r["leaf"] == n] or [(0, 0)]
            missing.setdefault(n, sum(size for _, size in own) * (leaf.shards // 2) / leaf.shards)
            for i, size in own:
                if missing[n] <= size:
                    break
                missing[n] -= size
            low[n], width[n], last[n] = low[n] + i * width[n], width[n] / BINS, size
    # the last bin, by now a document or so, goes to the side that it leaves nearer to its part
    return {n: low[n] + width[n] * BINS * (2 * missing[n] > last[n]) for n in spans}


def grow_tree(rows: DataFrame, shards: int) -> Node:
    """The k-d tree with ``shards`` leaves of nearly equal bytes over rows of ``metadata``."""
    tree = Node(0, shards)
    while any(leaf.shards > 1 for leaf in tree.leaves()):
        facts = {r["leaf"]: r for r in rows.groupBy(tree.column(lambda leaf: F.lit(leaf.first)).alias("leaf")).agg(
            *(f(c).alias(f"{f.__name__}_{c}") for c in DIMENSIONS for f in (F.min, F.max))).collect()}
        spans = {}
        for leaf in tree.leaves():
            if leaf.shards > 1:
                own = facts.get(leaf.first)  # a leaf without rows can be cut anywhere
                ranges = [(c, own[f"min_{c}"], own[f"max_{c}"]) for c in DIMENSIONS] if own else [(DIMENSIONS[0], 0.0, 1.0)]
                spans[leaf.first] = max(ranges, key=lambda x: x[2] - x[1])
        cuts = weighted_cuts(rows, tree, spans)
        for leaf in list(tree.leaves()):
            if leaf.first in cuts:
                leaf.split(spans[leaf.first][0], cuts[leaf.first])
    return tree


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``slot``: the position of a row in its shard, from 0 and without gaps, in the order of block and key."""
    sizes = rows.groupBy("shard").agg(F.count("*").alias("shard_rows"))
    blocks = F.ceil(F.col("shard_rows") / ROWS_PER_BLOCK)
    dealt = rows.join(F.broadcast(sizes), "shard").withColumn("block", F.pmod("key", blocks))  # one row for each shard
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "block").agg(F.count("*").alias("n"))
              .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    own = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "doc_id"))
    return (dealt.withColumn("own", own).join(starts, ["shard", "block"])
            .withColumn("slot", (F.col("before") + F.col("own") - 1).cast("long")).drop("own", "before", "block", "shard_rows"))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``shard`` and ``slot``.

    Shards have nearly the same bytes: they differ by a few documents at most. A null text has no bytes; null
    languages and sources are values of their own. With fewer documents than shards some shards stay empty.
    """
    rows = stored(metadata(docs), "metadata")
    tree = grow_tree(rows, shards)
    placed = rows.select("doc_id", "size", "text_crc32", "key", tree.column(lambda leaf: F.lit(leaf.first)).alias("shard"))
    return numbered(placed).select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    docs = read_documents(spark, data_dir, "doc_id", "text", "lang", "source")
    return shard_documents(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
