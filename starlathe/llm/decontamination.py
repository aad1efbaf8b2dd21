"""Detection of benchmark items in training texts.

Short runs of words of every test item (seeds) are looked for in all texts at once, by an
automaton. A hit cuts out the passage around it. Most hits are ordinary phrases, whose passages
share too few words with the item to reach the lowest score; all others are aligned by the
Smith-Waterman algorithm, word by word, so copies with changed, added or missing words still
score high. Each document is judged by itself: how many copies others hold changes nothing.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.llm.common import id_and_text, read_documents

WORD = re.compile(r"\w+")
SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
# Items whose seeds are sent to the executors at a time, about 100 bytes for each word.
ITEMS_PER_BLOCK = 20_000


def words(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def seeds(item: list[str]) -> list[str]:
    """Every run of ``SEED_WORDS`` words; a shorter item is a seed as a whole."""
    return [" ".join(item[i:i + SEED_WORDS]) for i in range(max(1, len(item) - SEED_WORDS + 1))]


def alignment(item: list[str], passage: list[str]) -> float:
    """Smith-Waterman score of the best local alignment, 1 for a complete copy."""
    codes = {w: i for i, w in enumerate(dict.fromkeys(item))}
    other = np.array([codes.get(w, -1) for w in passage])
    steps = -GAP * np.arange(len(other) + 1)
    row, best = np.zeros(len(other) + 1, np.int64), 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(other == codes[word], MATCH, MISMATCH))
        row = np.maximum.accumulate(new + steps) - steps  # gaps along the passage
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))


class SeedFinder:
    """Finds the seeds of a block of items in a text and cuts out the passages around them."""

    def __init__(self, items: list[list[str]]):
        self.items = items
        self.places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, item in enumerate(items):
            for offset, seed in enumerate(seeds(item)):
                self.places[seed].append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for seed in self.places:
            self.automaton.add_word(f" {seed} ", seed)
        self.automaton.make_automaton()

    def passages(self, text: str) -> Iterator[tuple[int, list[str]]]:
        """Item and passage for each part of the text that may hold the item."""
        own = words(text)
        joined = f" {' '.join(own)} "
        hits = defaultdict(list)
        for end, seed in self.automaton.iter(joined):
            for number, offset in self.places[seed]:
                hits[number].append((end - len(seed) - 1, offset))
        if not hits:
            return
        starts = np.cumsum([0] + [len(w) + 1 for w in own])
        for number, found in hits.items():
            size = len(self.items[number])
            # where the item would begin; hits that agree to within its length belong to one passage
            begins = sorted(int(np.searchsorted(starts, at)) - offset for at, offset in found)
            group = [begins[0]]
            for begin in [*begins[1:], len(own) + 2 * size]:
                if begin - group[-1] > size:
                    yield number, own[max(0, group[0] - size // 4):group[-1] + size + size // 4]
                    group = []
                group.append(begin)


def most_possible(counts: Counter, passage: list[str]) -> float:
    """The score that a passage would have if all words it shares with the item, given by its word counts, were aligned."""
    shared = Counter(filter(counts.__contains__, passage))
    return sum(min(n, counts[w]) for w, n in shared.items()) / counts.total()


def scores(docs: DataFrame, items: pd.DataFrame, min_score: float) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` of every passage that one of ``items`` aligns with at ``min_score`` or more."""
    texts = [words(text) for text in items["text"]]
    keep = [i for i, text in enumerate(texts) if text]
    shared = docs.sparkSession.sparkContext.broadcast(([int(items["item_id"].iloc[i]) for i in keep], [texts[i] for i in keep]))

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, own = shared.value
        finder, counts = SeedFinder(own), [Counter(item) for item in own]
        for frame in frames:
            found = [(doc_id, ids[n], alignment(own[n], passage)) for doc_id, text in zip(frame["doc_id"], frame["text"])
                     for n, passage in finder.passages(text) if most_possible(counts[n], passage) >= min_score]
            yield pd.DataFrame([f for f in found if f[2] >= min_score], columns=["doc_id", "item_id", "score"])

    return ((id_and_text(docs).where("doc_id IS NOT NULL") if keep else id_and_text(docs).limit(0))
            .mapInPandas(find, "doc_id long, item_id long, score double"))


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``doc_id``, ``item_id``, ``score`` (up to 1).

    The score is the best alignment of the item with a passage, whatever other documents hold. Null and empty texts
    hold nothing and are nowhere; items without a word are skipped. Repeated rows give one pair. The benchmark is taken
    in blocks, so it may be of any size.
    """
    tests = benchmark.select("item_id", "text").dropna().distinct()
    blocks = 1 + tests.count() // ITEMS_PER_BLOCK
    results = None
    for block in range(blocks):
        items = tests.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        part = scores(docs, items, min_score)
        results = part if results is None else results.unionByName(part)
    return results.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, exactly or edited."""
    return leaked_items(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
