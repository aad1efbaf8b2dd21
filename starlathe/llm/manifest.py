"""A Merkle tree over the rows of a dataset that shows which documents have changed since it was built.

Every document is a leaf. The leaves of a source, by id, are joined in runs of 16, the results
again, until one digest is left for the source; the digests of all sources are joined likewise
into the root. A parent hashes its children's digests one after the other and retains a copy of
the hash state before each child. To fold a changed document into the root, each ancestor resumes
from the copy before that child and hashes the replacement and the siblings to its right only.

Levels are built by Spark, each from the one below. Documents are then folded in runs of 16, each run
with the few ancestors above it, so the work is spread evenly however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.llm.common import stored
from starlathe.operators.rows import dense_number, number_in_key

FAN_OUT = 16
HEX = 64  # characters of a digest


def field(value: Column | str) -> Column:
    """A value as it is hashed: its length in UTF-8 bytes, a colon and the value as text; ``-`` for a null."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of the given fields of a document, as lowercase hex. Lengths keep neighbouring fields apart."""
    return F.sha2(F.concat(*map(field, values)), 256)


def joined(items: Column, name: str) -> Column:
    """The digests in field ``name`` of a run as one text."""
    return F.array_join(F.transform(items, lambda item: item[name]), "")


def levels_above(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (``tree``, ``at``, ``size`` of the level, ``digest``) and every level above, until each tree has one node."""
    levels = [nodes]
    while not levels[-1].where("size > 1").isEmpty():
        run = F.sort_array(F.collect_list(F.struct("at", "digest")))  # of at most FAN_OUT nodes
        parents = (levels[-1].where("size > 1").groupBy("tree", F.floor(F.col("at") / FAN_OUT).alias("parent"))
                   .agg(F.ceil(F.max("size") / FAN_OUT).alias("size"), run.alias("run"))
                   .select("tree", F.col("parent").alias("at"), "size", joined(F.col("run"), "digest").alias("children")))
        levels.append(stored(parents.withColumn("digest", F.sha2("children", 256)), "manifest_level"))
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of the last node of every tree."""
    found = [level.where("size = 1").select("tree", "digest") for level in levels]
    return found[0] if len(found) == 1 else found[0].unionByName(tops(levels[1:]))


def with_ancestors(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level with ``path``: the children of each ancestor and the slot below which the node lies, upwards.

    ``above`` has the ``path`` over the top of each tree and its ``subroot``.
    """
    placed = None
    for level in reversed(levels):
        known = level.where("size = 1").join(above, "tree")
        if placed is not None:
            parents = placed.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("children").alias("_children"), "path", "subroot")
            step = F.struct(F.col("_children").alias("children"), (F.col("at") % FAN_OUT).cast("int").alias("slot"))
            inner = (level.where("size > 1").join(parents, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("at") / FAN_OUT) == F.col("_at")))
                     .select(*level.columns, F.concat(F.array(step), "path").alias("path"), "subroot"))
            known = known.select(inner.columns).unionByName(inner)
        placed = known
    return placed


class Parent:
    """A node with the hash state before each of its children."""

    def __init__(self, children: str):
        self.children, self.states, state = children.encode(), [], sha256()
        for at in range(0, len(children), HEX):
            self.states.append(state.copy())
            state.update(self.children[at:at + HEX])

    def fold(self, slot: int, digest: str) -> str:
        """The node's digest with another one in ``slot``."""
        state = self.states[slot].copy()
        state.update(digest.encode() + self.children[(slot + 1) * HEX:])
        return state.hexdigest()

    def siblings(self, slot: int) -> bytes:
        return self.children[:slot * HEX] + self.children[(slot + 1) * HEX:]


def folded(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    """For each leaf of a run, the digest of its siblings up to the root, and the root with its ``claimed`` digest."""
    parent = lru_cache(maxsize=256)(Parent)  # neighbouring runs share ancestors
    for batch in batches:
        proofs, roots = [], []
        for claimed, alone, children, above, slots in zip(*batch):
            path = [(parent(node), slot) for node, slot in zip(above, slots)]
            higher = b"".join(node.siblings(slot) for node, slot in path)
            own = None if alone else Parent(children)

            @lru_cache(maxsize=None)  # unchanged leaves of a run give the same digest
            def root(digest: str) -> str:
                for node, slot in path:
                    digest = node.fold(slot, digest)
                return digest

            proofs.append([sha256((own.siblings(slot) if own else b"") + higher).hexdigest() for slot in range(len(claimed))])
            roots.append([digest and root(own.fold(slot, digest) if own else digest) for slot, digest in enumerate(claimed)])
        yield pd.DataFrame({"proofs": proofs, "roots": roots})


def audit(leaves: DataFrame) -> DataFrame:
    """Build the tree over ``leaf`` and fold ``claimed``, the digest that each document has now, into it.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` and ``claimed`` (see :func:`leaf_digest`); further columns are left out.
    One row per leaf comes back: ``doc_id``, ``leaf``, ``subroot`` of its source, ``root``, ``proof_sha256`` (digest of all
    siblings on the way up), ``folded_root`` and ``verified`` (whether it equals the root). Rows with one id stand in the order
    of their digests, null ids and the null source come first. A document without a claimed digest is not verified. An
    empty table has no root and gives no rows.
    """
    own = stored(leaves.select("doc_id", "source", "leaf", "claimed"), "leaves")
    counts = own.groupBy("source").agg(F.count(F.lit(1)).alias("leaves"))
    sources = stored(dense_number(counts, ["source"], "tree", start=0), "sources")
    total = sources.count()
    if not total:
        return own.select("doc_id", "leaf", *[F.lit("").alias(c) for c in ("subroot", "root", "proof_sha256", "folded_root")],
                          F.lit(False).alias("verified"))
    run = F.sort_array(F.collect_list(F.struct("at", "doc_id", "leaf", "claimed")))  # of at most FAN_OUT leaves
    runs = (number_in_key(own, ["source"], ["doc_id", "leaf"], "at", start=0)
            .groupBy("source", F.floor(F.col("at") / FAN_OUT).alias("parent")).agg(run.alias("run")))
    named = sources.select(F.col("source").alias("_source"), "tree", "leaves")
    pages = stored(runs.join(named, F.col("source").eqNullSafe(F.col("_source")))
                   .select("tree", F.col("parent").alias("at"), F.ceil(F.col("leaves") / FAN_OUT).alias("size"), "run",
                           (F.col("leaves") == 1).alias("alone"), joined(F.col("run"), "leaf").alias("children"))
                   .withColumn("digest", F.when(F.col("alone"), F.col("children")).otherwise(F.sha2("children", 256))), "runs")
    levels = levels_above(pages.select("tree", "at", "size", "children", "digest"))
    subroots = stored(tops(levels).select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(total).cast("long").alias("size"),
                                          F.lit("").alias("children"), "digest"), "subroots")
    upper = levels_above(subroots)
    root = tops(upper).first()["digest"]
    nothing = F.array().cast("array<struct<children:string,slot:int>>")
    crown = subroots.sparkSession.range(1).select(F.col("id").alias("tree"), nothing.alias("path"), F.lit("").alias("subroot"))
    above = with_ancestors(upper, crown).select(F.col("at").alias("tree"), "path", F.col("digest").alias("subroot"))
    known = with_ancestors(levels, above).select("tree", "at", "path", "subroot")
    fold = F.pandas_udf(folded, "proofs array<string>, roots array<string>")
    result = fold(F.transform("run", lambda leaf: leaf["claimed"]), "alone", "children", "path.children", "path.slot")
    each = (pages.join(known, ["tree", "at"]).select("run", "subroot", result.alias("found"))
            .select("subroot", F.explode(F.arrays_zip("run", F.col("found.proofs").alias("proof"), F.col("found.roots").alias("folded"))).alias("one")))
    return each.select("one.run.doc_id", "one.run.leaf", "subroot", F.lit(root).alias("root"), F.col("one.proof").alias("proof_sha256"),
                       F.col("one.folded").alias("folded_root"), F.coalesce(F.col("one.folded") == root, F.lit(False)).alias("verified"))
