"""Removal of lines that many documents repeat, reversible as documents come and go.

The state of a corpus (``LineIndex``) is three tables:

- ``references``: every long line of every document, as (key, document);
- ``counts``: the exact number of documents that hold a key, and the last of them;
- ``filters``: cuckoo filters, one for each shard of the keys, with a two-byte fingerprint of
  every key that enough documents hold.

The filters keep the exact tables out of the way: nearly all lines of a corpus occur once, and
a look at a filter tells so without a join. Only lines that pass are checked against the exact
counts. Unlike Bloom filters, cuckoo filters let keys be taken out again, so inserting and
deleting documents both update the same state, and lines dropped as repeated come back once
they are rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.llm.common import id_and_text, read_documents, stored, text_ids

BLANKS = " \t\n\x0b\x0c\r"
SLOTS = 4
MOVES = 500
# Repeated keys in one filter: about 10 MB, the most that is sent to the executors at a time.
SHARD_KEYS = 4_000_000


class CuckooFilter:
    """Fingerprints of 64-bit keys: 16 bits each, four to a bucket, and two possible buckets for a key.

    A key that finds no place after ``MOVES`` moves goes to ``overflow``, so none is ever lost.
    """

    def __init__(self, table: np.ndarray, overflow: set[int] | None = None):
        self.table = table
        self.mask = len(table) - 1
        self.overflow = set(overflow or ())

    @classmethod
    def for_keys(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for twice as many keys."""
        buckets = 1 << max(4, int(2 * keys / SLOTS / 0.9).bit_length())
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key."""
        marks = np.maximum(keys & np.uint64(0xFFFF), np.uint64(1))
        first = (keys >> np.uint64(16)) & np.uint64(self.mask)
        return marks, first, first ^ self._step(marks)

    def _step(self, mark):
        return (mark * np.uint64(0x5BD1E995)) & np.uint64(self.mask)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may have been added; never false for one that was."""
        marks, first, second = self.places(keys)
        found = (self.table[first] == marks[:, None]).any(1) | (self.table[second] == marks[:, None]).any(1)
        return found | np.isin(keys, np.fromiter(self.overflow, np.uint64, len(self.overflow)))

    def _put(self, bucket: int, mark: int) -> bool:
        row = self.table[bucket]
        for slot in range(SLOTS):
            if row[slot] == 0:
                row[slot] = mark
                return True
        return False

    def add(self, keys: np.ndarray) -> None:
        for key, mark, first, second in zip(keys.tolist(), *(x.tolist() for x in self.places(keys))):
            if self._put(first, mark) or self._put(second, mark):
                continue
            bucket, moved = second, []
            for move in range(MOVES):
                slot = move % SLOTS
                pushed = int(self.table[bucket, slot])
                self.table[bucket, slot] = mark
                moved.append((bucket, slot, pushed))
                mark, bucket = pushed, bucket ^ int(self._step(np.uint64(pushed)))
                if self._put(bucket, mark):
                    break
            else:
                for bucket, slot, pushed in reversed(moved):
                    self.table[bucket, slot] = pushed
                self.overflow.add(key)

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were added before, once each."""
        for key, mark, first, second in zip(keys.tolist(), *(x.tolist() for x in self.places(keys))):
            if key in self.overflow:
                self.overflow.discard(key)
                continue
            bucket = first if (self.table[first] == mark).any() else second
            self.table[bucket, int(np.argmax(self.table[bucket] == mark))] = 0


@dataclass(frozen=True)
class LineIndex:
    """Line state of a corpus; see the module text. Lines are long from ``min_chars`` characters on, and
    repeated when at least ``min_docs`` documents hold them."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    min_docs: int


def line_key(line: str, min_chars: int) -> bytes | None:
    """128-bit key of a line without outer blanks and with A-Z in lower case; None for a short line."""
    line = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass").lower()) if len(line) >= min_chars else None


def line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row (``key``, ``doc_id``) for each different long line of a document, also where rows repeat the document."""
    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys = [{line_key(line, min_chars) for line in text.split("\n")} - {None} for text in frame["text"]]
            yield pd.DataFrame({"key": [k for own in keys for k in own],
                                "doc_id": np.repeat(frame["doc_id"].to_numpy(), [len(own) for own in keys])})

    rows = id_and_text(docs).where(F.col("doc_id").isNotNull())
    return rows.mapInPandas(found, "key binary, doc_id long").distinct()


def count_references(references: DataFrame) -> DataFrame:
    """Documents that hold each key and the last of them, summed on each mapper before the shuffle."""
    return references.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _numbers(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _changed_filters(filters: DataFrame | None, changes: DataFrame, shards: int) -> DataFrame:
    """Filters after keys were added (``step`` 1) or taken out (-1). A shard's changes fit one task by ``SHARD_KEYS``."""
    schema = "shard int, filter binary, overflow array<decimal(20,0)>"

    def change(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        if len(old):
            table = np.frombuffer(old["filter"][0], np.uint16).reshape(-1, SLOTS).copy()
            own = CuckooFilter(table, {int(k) for k in old["overflow"][0]})
        else:
            own = CuckooFilter.for_keys(len(new))
        if len(new):
            own.add(_numbers(new["key"][new["step"] == 1]))
            own.remove(_numbers(new["key"][new["step"] == -1]))
        shard = int((old if len(old) else new)["shard"].iloc[0])
        return pd.DataFrame([(shard, own.table.tobytes(), [Decimal(k) for k in own.overflow])], columns=["shard", "filter", "overflow"])

    changes = changes.withColumn("shard", _shard(shards))
    old = filters if filters is not None else changes.sparkSession.createDataFrame([], schema)
    return old.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(change, schema)


def build_index(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> LineIndex:
    """The line state of ``docs``. Rows with one id count as one document; rows with a null id are left out."""
    references = stored(line_references(docs, min_chars), "line_references")
    counts = stored(count_references(references), "line_counts")
    repeated = counts.where(F.col("n_docs") >= min_docs)
    shards = 1 + repeated.count() // SHARD_KEYS
    filters = stored(_changed_filters(None, repeated.select("key", F.lit(1).alias("step")), shards), "line_filters")
    return LineIndex(references, counts, filters, shards, min_chars, min_docs)


def change_index(index: LineIndex, docs: DataFrame, insert: bool) -> LineIndex:
    """The state after inserting new documents, or after deleting ones that were inserted with the same text.

    Only keys that the changed documents hold are counted again.
    """
    changed = stored(line_references(docs, index.min_chars), "changed_references")
    references = stored(index.references.unionByName(changed) if insert else
                        index.references.join(changed.select("doc_id").distinct(), "doc_id", "left_anti")
                        .select("key", "doc_id"), "line_references")
    touched = changed.select("key").distinct()
    recounted = stored(count_references(references.join(touched, "key", "left_semi")), "recounted")
    before = index.counts.join(touched, "key", "left_semi")
    counts = stored(index.counts.join(touched, "key", "left_anti").unionByName(recounted), "line_counts")
    enough = lambda df, name: df.where(F.col("n_docs") >= index.min_docs).select("key", F.lit(1).alias(name))
    steps = (enough(before, "was").join(enough(recounted, "now"), "key", "full")
             .select("key", (F.coalesce("now", F.lit(0)) - F.coalesce("was", F.lit(0))).alias("step")).where("step != 0"))
    filters = stored(_changed_filters(index.filters, steps, index.shards), "line_filters")
    return LineIndex(references, counts, filters, index.shards, index.min_chars, index.min_docs)


def dropped_lines(index: LineIndex) -> DataFrame:
    """Keys that each document loses: repeated lines stay only in the last document that holds them."""
    spark = index.references.sparkSession
    passed = None
    for shard in range(index.shards):  # one filter of bounded size at a time
        row = index.filters.where(F.col("shard") == shard).first()
        if row is None:
            continue
        shared = spark.sparkContext.broadcast((row["filter"], {int(k) for k in row["overflow"]}))

        def probe(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            table, overflow = shared.value
            own = CuckooFilter(np.frombuffer(table, np.uint16).reshape(-1, SLOTS), overflow)
            for frame in frames:
                if len(frame):
                    yield frame[own.holds(_numbers(frame["key"]))]

        part = index.references.where(_shard(index.shards) == shard).mapInPandas(probe, index.references.schema)
        passed = part if passed is None else passed.unionByName(part)
    if passed is None:
        return index.references.limit(0).select("doc_id", F.array("key").alias("dropped"))
    exact = index.counts.where(F.col("n_docs") >= index.min_docs)
    return (passed.join(exact, "key").where(F.col("doc_id") != F.col("last_doc"))
            .groupBy("doc_id").agg(F.collect_list("key").alias("dropped")))


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every document of the index.

    A null or empty text is one empty line. Short lines always stay.
    """
    def clean(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, dropped in zip(frame["text"], frame["dropped"]):
                lines = text.split("\n")
                gone = set(dropped) if dropped is not None else ()
                left = [line for line in lines if line_key(line, index_chars) not in gone] if gone else lines
                rows.append((len(lines), len(lines) - len(left), "\n".join(left)))
            yield pd.concat([frame[["doc_id"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["n_lines", "n_dropped", "text"])], axis=1)

    index_chars = index.min_chars
    return (text_ids(id_and_text(docs).join(dropped_lines(index), "doc_id", "left"))
            .mapInPandas(clean, "doc_id string, n_lines long, n_dropped long, text string").withColumn("doc_id", F.col("doc_id").cast("long")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and the digest of what is left of every document."""
    docs = read_documents(spark, data_dir)
    cleaned = drop_repeated_lines(docs, build_index(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
