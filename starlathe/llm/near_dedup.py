"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A text is a weighted set of five-word shingles. A shingle counts as often as it occurs (TF) and
weighs more the rarer its words are (IDF). Improved consistent weighted sampling draws shingles
so that two texts draw the same one with a probability equal to their weighted Jaccard
similarity. Draws are banded: texts that agree in a whole band meet in a bucket.

Each text is compared with two leaders of its bucket, first with the one it shares most bands
with; every link is verified on the whole texts, and linked texts make a class. Buckets that
still hold several classes are split by further bands, and each group is compared with a leader of
its own. These comparisons grow with the number of texts, not with the square of a group's size. What is then still
in different classes of one bucket is compared pair by pair: an upper bound of the similarity, from a short profile of
each text, rules out most pairs, and the others are verified. So no link inside a bucket is lost. Identical texts are
one text throughout.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlathe.llm.common import id_and_text, read_documents, stored

SHINGLE = 5
BANDS, ROWS = 16, 4
# In how many more bands the texts of a bucket must agree to meet again under other leaders.
FURTHER = (0, 1, 3, 7)
LEVELS = 16
TABLE_BITS = 16
# Words in fewer texts than this share all have the full weight; at most 10 x the usual number of different words are in more.
COMMON_SHARE = 0.1
CACHED_WORDS = 300_000
# Shingles that are sampled at a time.
BATCH = 200_000
# Parts of a text's profile, and how many texts of a bucket one task compares with as many others.
PROFILE_BITS = 8
BLOCK = 1000


def common_words(docs: DataFrame) -> dict[str, int]:
    """IDF level (0 to ``LEVELS`` - 1) of every word that at least ``COMMON_SHARE`` of all texts hold."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for frame in frames:
            for text in frame["text"]:
                found.update(set(text.lower().split()))
            if len(found) > CACHED_WORDS:
                yield pd.DataFrame(found.items(), columns=["word", "n"])
                found.clear()
        yield pd.DataFrame(found.items(), columns=["word", "n"])

    texts = docs.count()
    counts = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    common = counts.where(F.col("n") >= COMMON_SHARE * texts).toPandas()
    idf = np.log(texts / common["n"].clip(upper=texts)) / np.log(1 / COMMON_SHARE) if len(common) else []
    return {w: int(min(x, 0.999) * LEVELS) for w, x in zip(common["word"], idf)}


class WordHashes(dict):
    """A 64-bit hash of each word whose last four bits are the word's IDF level."""

    def __init__(self, levels: dict[str, int]):
        super().__init__()
        self.levels = levels

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word) & ~15 | self.levels.get(word, LEVELS - 1)
        return value


def elements(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a text, given its word hashes, and the IDF level of each. Repetitions are elements of their own.

    A text of fewer than five words is one shingle.
    """
    size = min(SHINGLE, len(words))
    if not size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    count = len(words) - size + 1
    hashes, levels = np.zeros(count, np.uint64), np.zeros(count, np.int64)
    for i in range(size):
        part = words[i:i + count]
        hashes = (hashes ^ part) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        levels += (part & np.uint64(15)).astype(np.int64)
    levels //= size
    order = np.argsort(hashes, kind="stable")
    hashes, levels = hashes[order], levels[order]
    new = np.ones(count, bool)
    new[1:] = hashes[1:] != hashes[:-1]
    if not new.all():
        at = np.arange(count)
        times = at - np.maximum.accumulate(np.where(new, at, 0))
        hashes = hashes + times.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    return hashes, levels


def weights() -> np.ndarray:
    """Weight of each IDF level, from a half to one."""
    return 0.5 + 0.5 * (np.arange(LEVELS) + 0.5) / LEVELS


class WeightedSampler:
    """Improved consistent weighted sampling (S. Ioffe, 2010), with its random numbers in a table.

    A shingle's hash chooses its numbers r, c and b. With weight w it takes the step t = floor(ln w / r + b) and draws
    ln c - r (t - b + 1); the lowest draw of a text is its sample. Equal shingles at equal steps draw alike.
    """

    def __init__(self) -> None:
        random = np.random.default_rng(11)
        r, c = random.gamma(2, 1, (2, 1 << TABLE_BITS))
        b = random.random(1 << TABLE_BITS)
        step = np.floor(np.log(weights())[:, None] / r + b)
        draws = np.log(c) - r * (step - b + 1)
        ranks = (draws - draws.min()) / (draws.max() - draws.min()) * (2 ** 32 - 2)
        self.draws = (ranks.astype(np.uint64) << np.uint64(32)).ravel()
        self.turns = random.integers(1 << 62, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)

    def bands(self, hashes: np.ndarray, levels: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One key for each text and band; texts begin at ``starts`` and are not empty."""
        keys = np.zeros((BANDS, len(starts)), np.uint64)
        row = levels << TABLE_BITS
        for i, turn in enumerate(self.turns):
            turned = hashes * turn
            turned ^= turned >> np.uint64(31)
            draws = self.draws[row + (turned >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] | turned & np.uint64(0xFFFFFFFF)
            keys[i // ROWS] = (keys[i // ROWS] ^ np.minimum.reduceat(draws, starts)) * np.uint64(0x9E3779B97F4A7C15)
            keys[i // ROWS] ^= keys[i // ROWS] >> np.uint64(32)
        return keys.T.view(np.int64)


def signatures(docs: DataFrame, levels: dict[str, int]) -> DataFrame:
    """``doc_id``, ``digest`` of the words and ``bands`` of every document; texts without a word have no bands."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, sampler = WordHashes(shared.value), WeightedSampler()
        for frame in frames:
            digests, bands, waiting, size = [], [None] * len(frame), [], 0
            for i, text in enumerate(frame["text"]):
                words = np.fromiter(map(hashes.__getitem__, text.lower().split()), np.uint64)
                digests.append(xxhash.xxh3_128_digest(words.tobytes()))
                if len(words):
                    waiting.append((i, *elements(words)))
                    size += len(words)
                if waiting and (size > BATCH or i == len(frame) - 1):
                    places, own, level = zip(*waiting)
                    starts = np.cumsum([0, *map(len, own[:-1])])
                    for place, keys in zip(places, sampler.bands(np.concatenate(own), np.concatenate(level), starts)):
                        bands[place] = keys
                    waiting, size = [], 0
            yield pd.DataFrame({"doc_id": frame["doc_id"], "digest": digests, "bands": bands})

    return docs.mapInPandas(sign, "doc_id long, digest binary, bands array<long>")


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two texts given as ``elements``: common weight by total weight."""
    weigh = weights()
    _, left, _ = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = weigh[a[1][left]].sum()
    both = weigh[a[1]].sum() + weigh[b[1]].sum() - common
    return float(common / both) if both else 1.0


def verified(pairs: DataFrame, texts: DataFrame, levels: dict[str, int], threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole texts are at least ``threshold`` similar."""
    shared = pairs.sparkSession.sparkContext.broadcast(levels)

    @F.pandas_udf("double")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes = WordHashes(shared.value)

        @lru_cache(maxsize=32)  # a leader's text comes again and again
        def parts(text: str) -> tuple[np.ndarray, np.ndarray]:
            return elements(np.fromiter(map(hashes.__getitem__, text.lower().split()), np.uint64))

        for left, right in batches:
            yield pd.Series([weighted_jaccard(parts(a), parts(b)) for a, b in zip(left, right)], dtype=float)

    named = lambda side: texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    return (pairs.select("a", "b").join(named("a"), "a").join(named("b"), "b")
            .select("a", "b", similar("text_a", "text_b").alias("similarity")).where(F.col("similarity") >= threshold).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked text is connected with (``node``, ``root``), by alternating stars.

    Each round links the neighbours of a text to the smallest of them, until every class is a star around its smallest
    id (R. Kiveris et al., "Connected components in MapReduce and beyond", 2014).
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
                       .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def shared_buckets(texts: DataFrame) -> DataFrame:
    """Each text in each bucket (``band``, ``key``) that it shares: the bucket's leaders ``low`` and ``high`` and its size ``n``."""
    keys = texts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    leaders = (keys.groupBy("band", "key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
               .where("low != high"))
    return keys.join(leaders, ["band", "key"])


def candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Each text with the leaders of its buckets: ``a``, ``b`` and the number of ``bands`` they share."""
    met = buckets.select(F.col("doc_id").alias("a"), F.explode(F.array("low", "high")).alias("b"))
    return met.where("a != b").groupBy(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).agg(F.count("*").alias("bands"))


def class_labels(links: DataFrame) -> DataFrame:
    """A label for each linked text (``doc_id``, ``label``): two steps towards smaller ids, which is its whole class in nearly all cases.

    ``links`` names one smaller text ``b`` for each ``a``. Labels only spare comparisons inside a class.
    """
    above = links.select(F.col("a").alias("b"), F.col("b").alias("higher"))
    return links.join(above, "b", "left").select(F.col("a").alias("doc_id"), F.coalesce("higher", "b").alias("label"))


def further_pairs(buckets: DataFrame, texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of texts from different classes that meet through further leaders.

    Where a bucket holds several classes, the text that meets most others leads it, as the original of many copies
    does. The bucket is also split into groups whose texts agree in more and more bands (``FURTHER``), each with a leader of
    its own: dissimilar texts part, similar ones mostly stay together. A text is compared once in each of its groups,
    so the pairs grow with the texts, not with the square of a group's size.
    """
    own = Window.partitionBy("doc_id")
    placed = (buckets.where("n > 2").select("doc_id", "band", "key", "n").join(labels, "doc_id", "left").join(texts.select("doc_id", "bands"), "doc_id")
              .select("doc_id", "band", "key", "bands", F.coalesce("label", "doc_id").alias("label"), F.sum("n").over(own).alias("meets")))
    several = placed.groupBy("band", "key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    agreeing = lambda more: F.xxhash64("band", "key", *[F.get("bands", (F.col("band") + i) % BANDS) for i in range(1, more + 1)], F.lit(more))
    votes = [F.col("meets") if more < 2 else F.xxhash64("doc_id", F.lit(more)) for more in FURTHER]
    grouped = (placed.join(several, ["band", "key"], "left_semi")
               .select("doc_id", "label", F.inline(F.array(*[F.struct(agreeing(more).alias("group"), vote.alias("votes"))
                                                             for more, vote in zip(FURTHER, votes)]))))
    grouped = stored(grouped, "groups")
    leaders = (grouped.groupBy("group").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.max(F.struct("votes", "doc_id", "label")).alias("first"))
               .where("least != most").select("group", F.col("first.doc_id").alias("leader"), F.col("first.label").alias("leader_label")))
    return (grouped.join(leaders, "group").where("label != leader_label")
            .select(F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")))


def profiles(texts: DataFrame, levels: dict[str, int]) -> DataFrame:
    """``doc_id`` and ``profile`` of each text: the weight of its shingles, in 64ths, added up by the first bits of their hashes."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, weigh = WordHashes(shared.value), weights() * 64
        for frame in frames:
            found = []
            for text in frame["text"]:
                own, level = elements(np.fromiter(map(hashes.__getitem__, text.lower().split()), np.uint64))
                part = (own >> np.uint64(64 - PROFILE_BITS)).astype(np.int64)
                found.append(np.bincount(part, weigh[level], 1 << PROFILE_BITS).astype(np.uint32).tobytes())
            yield pd.DataFrame({"doc_id": frame["doc_id"], "profile": found})

    return texts.select("doc_id", "text").mapInPandas(describe, "doc_id long, profile binary")


def remaining_pairs(buckets: DataFrame, texts: DataFrame, whole: DataFrame, roots: DataFrame, levels: dict[str, int],
                    threshold: float) -> DataFrame:
    """All pairs (``a``, ``b``) of texts that share a bucket, are in different classes and may be ``threshold`` similar.

    Two texts have no more weight in common than the smaller of their weights in each part of the profile. A pair is
    looked at in the first band that it shares. Large buckets are cut into blocks that meet two by two in different tasks.
    """
    placed = (buckets.where("n > 2").select("doc_id", "band", "key").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("label", F.coalesce("root", "doc_id")).drop("root"))
    several = (placed.groupBy("band", "key").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count("*").alias("n"))
               .where("least != most").select("band", "key", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    placed = stored(placed.join(several, ["band", "key"]), "several")
    described = profiles(whole.join(placed.select("doc_id").distinct(), "doc_id", "left_semi"), levels)
    met = (placed.join(described.join(texts.select("doc_id", "bands"), "doc_id"), "doc_id")
           .withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids, labels, own = (frame[c].to_numpy() for c in ("doc_id", "label", "own"))
        profile = np.frombuffer(b"".join(frame["profile"]), np.uint32).reshape(len(frame), -1)
        earlier = np.stack(frame["bands"].to_list())[:, :frame["band"].iloc[0]]
        total, one_block = profile.sum(axis=1, dtype=np.int64), frame["i"].iloc[0] == frame["j"].iloc[0]
        pairs = [np.empty((0, 2), np.int64)]
        for at in range(len(frame) - 1):
            rest = slice(at + 1, None)
            new = (labels[rest] != labels[at]) & (one_block | (own[rest] != own[at])) & ~(earlier[rest] == earlier[at]).any(axis=1)
            others = np.flatnonzero(new) + at + 1
            common = np.minimum(profile[others], profile[at]).sum(axis=1, dtype=np.int64)
            others = others[common / (total[others] + total[at] - common) >= threshold]
            pairs.append(np.column_stack([np.maximum(ids[others], ids[at]), np.minimum(ids[others], ids[at])]))
        return pd.DataFrame(np.concatenate(pairs), columns=["a", "b"])

    return met.groupBy("band", "key", "i", "j").applyInPandas(compare, "a long, b long")


def near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id of its class) and ``kept`` (whether it is that one).

    Texts are in one class when links of at least ``threshold`` similarity connect them. Case and white space do not
    count; a null text is an empty one, and all texts without a word are copies of each other. Rows that repeat an id
    are marked alike; rows with a null id are left out.
    """
    rows = id_and_text(docs).where("doc_id IS NOT NULL")
    levels = common_words(rows)
    signed = stored(signatures(rows, levels), "signatures")
    same = signed.groupBy("digest").agg(F.min("doc_id").alias("first"))
    # bands follow from the digest, so any document of a text can stand for it
    texts = signed.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    buckets = stored(shared_buckets(texts), "buckets")
    pairs = stored(candidate_pairs(buckets), "pairs")
    met = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # always dealt out by id: how many texts meet grows with the corpus, and so would a broadcast of their ids
    whole = stored(rows.join(met.hint("merge"), "doc_id", "left_semi"), "candidate_texts")
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("bands", -F.col("b"))).alias("b"))
    links = stored(verified(best, whole, levels, threshold), "verified")
    # what is still apart is compared with all its other leaders
    labels = stored(class_labels(links), "labels")
    place = lambda side: labels.select(F.col("doc_id").alias(side), F.col("label").alias(f"label_{side}"))
    apart = (pairs.join(place("a"), "a", "left").join(place("b"), "b", "left")
             .where(F.coalesce("label_a", "a") != F.coalesce("label_b", "b")).select("a", "b"))
    others = stored(apart.unionByName(further_pairs(buckets, texts, labels)).distinct().join(best, ["a", "b"], "left_anti"), "other_pairs")
    roots = components(links.unionByName(verified(others, whole, levels, threshold)))
    rest = stored(remaining_pairs(buckets, texts, whole, roots, levels, threshold), "remaining_pairs")
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(verified(rest, whole, levels, threshold)))
    root = F.coalesce("root", "first")
    return (signed.select("doc_id", "digest").join(same, "digest").join(roots.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", root.alias("class_id"), (root == F.col("doc_id")).alias("kept")))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to; one document of each class is kept."""
    return near_copies(read_documents(spark, data_dir))
