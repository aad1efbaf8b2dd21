"""Packing of documents into training sequences along a space-filling curve.

Every document gets a hashed vector of its tokens, projected to three dimensions. A Hilbert
curve through that space gives each point a key, and points with near keys lie near each
other. Documents are sorted by key over the whole cluster and packed in that order, so a
sequence holds related documents. Sequences are filled completely: documents are cut where one
ends. What is left at the end of a task's range makes sequences of 1024, 512, ... tokens, which
need no padding either.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.llm.common import id_and_text, read_documents, stored, text_ids

SEQUENCE = 2048
END = 1
DIMENSIONS, BITS = 3, 16
BUCKETS = 4096
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file; its end-of-text string is one token, numbered after the ranks."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=tokens, special_tokens={"<|endoftext|>": len(tokens)})


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each point (whole numbers below 2 ** bits, one column for each dimension) on the Hilbert curve.

    After J. Skilling, "Programming the Hilbert curve" (2004), for all points at once.
    """
    x = points.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:
        for i in range(len(x)):
            high = (x[i] & level) != 0
            swapped = np.where(high, 0, (x[0] ^ x[i]) & (level - 1))
            x[0] ^= np.where(high, level - 1, swapped)
            x[i] ^= swapped if i else 0
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> bit & 1)
    return keys


def projection() -> np.ndarray:
    """Random directions of the hashed dimensions, the same in every task."""
    return np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))


def place(ids: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """A document's point: its damped token counts, scaled to length 1 and projected, as 16-bit whole numbers."""
    counts = np.sqrt(np.bincount(ids * np.int64(0x9E3779B1) >> np.int64(7) & np.int64(BUCKETS - 1), minlength=BUCKETS))
    point = counts @ directions / np.linalg.norm(counts)
    return np.clip((np.tanh(point / 2) + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def tokenized(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, Hilbert ``key`` and token ``ids`` (16 or 32 bits each, closed by ``END``) of every document."""
    width = np.uint16 if ranks.count(b"\n") < 2 ** 16 - 1 else np.uint32
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, directions = encoder(shared.value), projection()
        for frame in frames:
            ids = [np.append(own.encode_to_numpy(text, allowed_special="all"), END) for text in frame["text"]]
            if ids:
                points = np.array([place(i.astype(np.int64), directions) for i in ids])
                yield pd.DataFrame({"doc_id": frame["doc_id"], "key": hilbert_keys(points), "ids": [i.astype(width).tobytes() for i in ids]})

    return (text_ids(id_and_text(docs)).mapInPandas(encode, "doc_id string, key long, ids binary")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "key", "ids", F.lit(width().itemsize).alias("width")))


class Packer:
    """Fills sequences from documents in the order given; keeps at most one open sequence."""

    def __init__(self, first: int):
        self.sequence = first
        self.open: list[tuple[int, int, np.ndarray, int]] = []  # document, start in it, ids, tokens of the document
        self.filled = 0
        self.rows: list[tuple] = []

    def close(self) -> None:
        offset = 0
        for doc_id, start, ids, tokens in self.open:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence, self.open, self.filled = self.sequence + 1, [], 0

    def add(self, doc_id: int, ids: np.ndarray, start: int = 0, tokens: int | None = None, size: int = SEQUENCE) -> None:
        tokens = len(ids) if tokens is None else tokens
        while len(ids):
            piece = ids[:size - self.filled]
            self.open.append((doc_id, start, piece, tokens))
            self.filled += len(piece)
            start, ids = start + len(piece), ids[len(piece):]
            if self.filled == size:
                self.close()

    def finish(self) -> None:
        """Deal the open sequence into ones whose lengths are powers of two, the largest first."""
        left, rest = self.filled, self.open
        self.open, self.filled = [], 0
        for doc_id, start, ids, tokens in rest:
            while len(ids):
                size = 1 << (left.bit_length() - 1)
                part = ids[:size - self.filled]
                if self.filled + len(part) == size:
                    left -= size
                self.add(doc_id, part, start, tokens, size)
                start, ids = start + len(part), ids[len(part):]


def pack_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """One row for each piece of a document in a sequence.

    ``start`` and ``length`` are the piece's place among its document's ``doc_tokens`` ids, ``sequence_id`` and
    ``offset`` its place in the packed data, ``ids_crc32`` a checksum of its ids. A null text is an empty one: a single
    closing id. Copies have one key and lie side by side; equal rows are packed each on its own.
    """
    rows = stored(tokenized(docs, ranks), "tokens")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(TaskContext.get().partitionId() << 40)
        columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        for frame in frames:
            for doc_id, ids, width in zip(frame["doc_id"], frame["ids"], frame["width"]):
                packer.add(doc_id, np.frombuffer(ids, f"<u{width}"))
            yield pd.DataFrame(packer.rows, columns=columns)
            packer.rows = []
        packer.finish()
        yield pd.DataFrame(packer.rows, columns=columns)

    schema = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    # the id takes part in the ranges, so a third of all documents may share one key
    ordered = rows.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    return text_ids(ordered).mapInPandas(pack, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens.

    ``tokenizer_dir`` (default: the environment variable TOKENIZER_DIR) holds ``byte_bpe_50k.tiktoken``, the vocabulary
    of ``byte_bpe_50k.json`` as ranks; both give the same ids, the ranks several times as fast.
    """
    return pack_documents(read_documents(spark, data_dir), read_ranks(tokenizer_dir))


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()
