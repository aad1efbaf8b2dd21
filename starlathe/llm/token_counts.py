"""Token counts at every prefix of a text, by dynamic programming over its pieces.

The tokenizer splits a text into pieces (words, digits, runs of signs) and encodes each on
its own. So the count at the end of a piece is the count before it plus the piece's own,
and a cut inside a piece needs only the part of that piece. One pass over the text gives the
whole table; length, truncation and budget questions are then lookups, without encoding the
text again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlathe.llm.common import read_documents

# Counts of pieces kept by one Python worker before it starts afresh.
CACHED_PIECES = 500_000


class PieceCounts(dict):
    """Number of tokens of each piece, asked of the tokenizer on first sight.

    The tokenizer's JSON must describe a ``Split`` by a regular expression that keeps its
    matches, with no post-processing; the pieces are found by that very expression.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.specials = [t["content"] for t in spec["added_tokens"]]

    def __missing__(self, piece: str) -> int:
        if piece.isascii():  # printable ASCII stands for itself in a byte-level vocabulary
            n = len(self.tokenizer.model.tokenize(piece)) if piece.isprintable() else self._encoded(piece)
        else:
            n = self._encoded(piece)
        self[piece] = n
        return n

    def _encoded(self, piece: str) -> int:
        return len(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def normalized(self, text: str) -> str:
        return text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text)

    def forget(self) -> None:
        if len(self) > CACHED_PIECES:
            self.clear()


class PrefixCounts:
    """The table of one text: how many tokens come before the end of each piece, and where the pieces lie.

    Offsets are characters of ``text``, the text as the tokenizer normalises it. Strings of
    special tokens are one token each, as in the tokenizer's own default.
    """

    def __init__(self, counts: PieceCounts, text: str):
        self.counts = counts
        self.parts = [(part if special else counts.normalized(part), special) for part, special in self._parts(text)]
        own = []
        for part, special in self.parts:
            own += [1] if special else map(counts.__getitem__, counts.pieces.findall(part))
        self.before = np.zeros(len(own) + 1, np.int64)
        np.cumsum(own, out=self.before[1:])

    def _parts(self, text: str) -> Iterator[tuple[str, bool]]:
        found = [s for s in self.counts.specials if s in text]
        if not found:
            yield text, False
            return
        for i, part in enumerate(regex.split("(" + "|".join(map(regex.escape, found)) + ")", text)):
            yield part, i % 2 == 1

    @cached_property
    def text(self) -> str:
        return "".join(part for part, _ in self.parts)

    @cached_property
    def spans(self) -> np.ndarray:
        """Start and end of every piece; only questions about a cut need them."""
        spans, done = [], 0
        for part, special in self.parts:
            own = [(0, len(part))] if special else [m.span() for m in self.counts.pieces.finditer(part)]
            spans += [(done + a, done + b) for a, b in own]
            done += len(part)
        return np.array(spans, np.int64).reshape(-1, 2)

    def total(self) -> int:
        return int(self.before[-1])

    def at(self, length: int) -> int:
        """Tokens of the first ``length`` characters."""
        whole = int(np.searchsorted(self.spans[:, 1], length, side="right"))
        tokens = int(self.before[whole])
        if whole < len(self.spans) and self.spans[whole, 0] < length:
            tokens += self.counts[self.text[self.spans[whole, 0]:length]]
        return tokens

    def whole_pieces_within(self, budget: int) -> int:
        """Length of the longest prefix that ends with a piece and has at most ``budget`` tokens."""
        if self.total() <= budget:
            return len(self.text)
        pieces = int(np.searchsorted(self.before, budget, side="right")) - 1
        return int(self.spans[pieces - 1, 1]) if pieces > 0 else 0


def token_prefix(tokenizer_json: str, budget: int, text: str = "text") -> Column:
    """A column with ``n_tokens`` of each whole text (null: 0) and ``fits``, the length of the longest
    prefix of whole pieces within ``budget`` tokens; both are read from the text's prefix table."""

    @F.pandas_udf("n_tokens long, fits long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts = PieceCounts(tokenizer_json)
        for texts in batches:
            rows = []
            for value in texts:
                table = PrefixCounts(counts, value or "")
                rows.append((table.total(), table.whole_pieces_within(budget)))
                counts.forget()
            yield pd.DataFrame(rows, columns=["n_tokens", "fits"])

    return count(F.col(text))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds ``limit`` tokens and how much of it fits.

    ``tokenizer_dir`` (default: the environment variable TOKENIZER_DIR) holds ``word_bpe_49k.json``.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    return (read_documents(spark, data_dir)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    token_prefix(tokenizer_json, limit).alias("found"))
            .select("doc_id", "n_bytes", F.col("found.n_tokens").alias("n_tokens"),
                    (F.col("found.n_tokens") > limit).alias("over_limit"),
                    F.col("found.fits").alias("chars_within_limit")))
