"""Toxicity scores that see through disguised spelling.

Insults are often written so that word lists miss them: "1d10t", "s t u p i d", "loooser".
Such writing is treated as a noisy channel. Each character of a suspicious stretch could stand
for several letters (``STANDS_FOR``), a gap inside a spelt-out word for nothing, a repeated
letter for one. These choices form a lattice, and the Viterbi algorithm picks the path that a
character language model of the corpus finds likeliest. Ordinary words have one path only and
pass unchanged, so only suspicious stretches are decoded.

The restored text is scored by its most telling words: words, or beginnings of words, that
toxic labelled texts hold far more often than others do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from starlathe.llm.common import id_fold, read_documents, stored

# Letters that signs and digits are used for, besides themselves.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou", "#": "h", "€": "e"}
SIGN = "[" + re.escape("".join(STANDS_FOR)) + "]"
LETTER = r"[^\W\d_]"
WORD = re.compile(LETTER + "+")
# Signs that may end a word; the others are punctuation there.
LAST_SIGN = "[0-9@$€]"
SINGLE = rf"(?:{LETTER}|{SIGN})"
# A word with signs among its letters, or a word spelt out with gaps.
SUSPICIOUS = re.compile(rf"(?<!\w){SINGLE}(?:[ .\-_]{SINGLE}(?!\w)){{2,}}"
                        rf"|(?<!\w)(?:{SIGN}+{LETTER}|{LETTER}+{SIGN}+{LETTER})(?:{SIGN}*{LETTER})*{LAST_SIGN}*(?!\w)"
                        rf"|(?<!\w){LETTER}+{LAST_SIGN}+(?!\w)")
# Texts without any of this have nothing for SUSPICIOUS.
TRIGGER = re.compile(rf"{SIGN}{LETTER}|{LETTER}{LAST_SIGN}|(?<!\w){SINGLE}[ .\-_]{SINGLE}[ .\-_]{SINGLE}(?!\w)")
DOUBLED = re.compile(r"(.)\1")
REPEATED = re.compile(r"(.)\1\1")
GAPS = " .-_"
LONGEST = 40
START = "^"
# Log probability that a gap in a spelt-out word parts two words, that it stands for nothing, and that a letter is doubled by mistake.
PARTED, IGNORED, SLIPPED = -4.0, -1.0, -4.0
BEGINNINGS = (4, 5, 6)
# Words of a text whose evidence counts.
STRONGEST = 3
CACHED_WORDS = 200_000


@dataclass(frozen=True)
class CharacterModel:
    """Log probability of a character after two others, from all words of a corpus; unseen ones get ``floor``."""

    logs: dict[str, float]
    floor: float


def count_characters(docs: DataFrame) -> DataFrame:
    """How often each three characters follow each other in the words of all texts (``gram``, ``n``)."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter = Counter()
        grams: Counter = Counter()

        def settle() -> None:
            for word, n in words.items():
                marked = START + START + word + START
                for i in range(len(marked) - 2):
                    grams[marked[i:i + 3]] += n
            words.clear()

        for frame in frames:
            for text in frame["text"]:
                words.update(WORD.findall(text.lower()))
                if len(words) > CACHED_WORDS:
                    settle()
        settle()
        yield pd.DataFrame({"gram": list(grams), "n": list(grams.values())}).astype({"gram": str, "n": "int64"})

    return (docs.select("text").dropna().mapInPandas(count, "gram string, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def character_model(docs: DataFrame, min_share: float = 1e-7) -> CharacterModel:
    """Learn from every text. Rarer grams than ``min_share`` are left out, so the model has at most 1 / ``min_share``."""
    grams = stored(count_characters(docs), "character_grams")
    total = grams.agg(F.sum("n")).first()[0] or 1
    found = grams.where(F.col("n") >= min_share * total).toPandas()
    before = found.groupby(found["gram"].str[:2])["n"].transform("sum") if len(found) else found["n"]
    logs = np.log(found["n"].to_numpy(float) / before.to_numpy(float))
    return CharacterModel(dict(zip(found["gram"], logs.tolist())), float(np.log(1e-6)))


def restore(model: CharacterModel, written: str) -> str:
    """The likeliest words behind a suspicious stretch of lower-case text, by Viterbi decoding.

    A state is the last two letters restored; it keeps the best log probability and the letters so far.
    """
    states = {START + START: (0.0, "")}
    last, run = "", 0
    for char in written:
        letter = char.isalpha()
        run = run + 1 if char == last else 1
        following: dict[str, tuple[float, str]] = {}
        for context, (score, word) in states.items():
            options = [(score + model.logs.get(context + c, model.floor) - (not letter), context[1] + c, word + c)
                       for c in (char if letter else STANDS_FOR.get(char, ""))]
            if char in GAPS:
                options.append((score + IGNORED, context, word))
                if context[1] != START:
                    options.append((score + model.logs.get(context + START, model.floor) + PARTED, START + START, word + " "))
            elif not letter:  # a mere ornament, or a sign written again
                options.append((score - (1.0 if run > 2 else 8.0), context, word))
            elif run > 1:
                options.append((score + (IGNORED if run > 2 else SLIPPED), context, word))
            for value, state, made in options:
                if state not in following or value > following[state][0]:
                    following[state] = value, made
        states, last = following, char
    return max((score + model.logs.get(context + START, model.floor), word) for context, (score, word) in states.items())[1]


class Restorer(dict):
    """Restored forms of suspicious stretches, decoded on first sight."""

    def __init__(self, model: CharacterModel):
        super().__init__()
        self.model = model

    def __missing__(self, written: str) -> str:
        if len(self) > CACHED_WORDS:
            self.clear()
        # pieces of bounded length keep very long stretches linear
        self[written] = word = "".join(restore(self.model, written[i:i + LONGEST]) for i in range(0, len(written), LONGEST))
        return word

    def text(self, text: str) -> str:
        """The whole text in lower case, with the signs and gaps of suspicious stretches restored."""
        text = text.lower()
        return SUSPICIOUS.sub(self.stretch, text) if TRIGGER.search(text) else text

    def stretch(self, found: re.Match) -> str:
        """A stretch restored; single digits and signs without a letter among them stay."""
        return self[found[0]] if WORD.search(found[0]) else found[0]

    def word(self, word: str) -> str:
        """A word of such a text, restored if a letter is repeated three times, or doubled where the corpus never doubles it."""
        doubled = DOUBLED.search(word)
        if doubled and (REPEATED.search(word) or self.unknown(word)):
            return self[word]
        return word

    def unknown(self, word: str) -> bool:
        """Whether a doubled letter makes three characters that the corpus does not have."""
        marked = START + word + START
        return any(marked[i:i + 3] not in self.model.logs or marked[i - 1:i + 2] not in self.model.logs
                   for i in range(1, len(marked) - 2) if marked[i] == marked[i + 1])


def names(word: str) -> list[str]:
    """A word and, marked with a star, its beginnings, which also catch forms that no labelled text holds."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def evidence(toxic: np.ndarray, other: np.ndarray, rate: float) -> np.ndarray:
    """How strongly words speak for toxic texts: root of the log-likelihood gain over the usual ``rate`` of them.

    Words are given by the numbers of toxic and other texts that hold them.
    """
    share = toxic / np.maximum(toxic + other, 1)
    gain = toxic * np.log(np.maximum(share, 1e-12) / rate) + other * np.log(np.maximum(1 - share, 1e-12) / (1 - rate))
    return np.sqrt(np.where(share > rate, np.maximum(gain, 0), 0))


def total(found: Iterable[float]) -> float:
    """Evidence of a text: that of its strongest words. One odd word is not enough, nor do many weak ones add up."""
    return sum(nlargest(STRONGEST, found))


@dataclass(frozen=True)
class ToxicModel:
    """Evidence of words and beginnings, and the evidence from which on a text is held to be toxic."""

    characters: CharacterModel
    weights: dict[str, float]
    bar: float


def labelled_words(labelled: DataFrame, characters: CharacterModel) -> pa.Table:
    """Of each labelled text: ``toxic``, the restored ``words`` and a ``family`` that near copies mostly share."""
    shared = labelled.sparkSession.sparkContext.broadcast(characters)

    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(shared.value)
        for frame in frames:
            found = [Counter(map(restorer.word, WORD.findall(restorer.text(text)))) for text in frame["text"]]
            yield pd.DataFrame({"toxic": frame["toxic"], "words": [[w for w, n in c.items() for _ in range(min(n, STRONGEST))] for c in found],
                                "family": [min((xxh32_intdigest(w) for w in c), default=0) for c in found]})

    return labelled.mapInPandas(words, "toxic int, words array<string>, family long").toArrow()


def fit(texts: pa.Table, characters: CharacterModel) -> ToxicModel:
    """Weigh the words of toxic texts; the bar is where leaving out each text in turn gives the fewest errors.

    Copies of a text would make its words look telling, so words are counted by family.
    """
    toxic = texts["toxic"].to_numpy().astype(bool)
    if not toxic.any():
        return ToxicModel(characters, {}, 1.0)
    lists = texts["words"].combine_chunks()
    flat = lists.flatten().dictionary_encode()
    word, text = flat.indices.to_numpy(), np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy())
    families, family = np.unique(texts["family"].to_numpy(), return_inverse=True)

    name_ids: dict[str, int] = {}
    table = np.full((len(flat.dictionary), 1 + len(BEGINNINGS)), -1)  # the names of each word
    in_toxic = np.zeros(len(table), bool)
    in_toxic[word[toxic[text]]] = True
    for toxic_first in (True, False):  # names that only other texts hold say nothing
        for row in np.flatnonzero(in_toxic == toxic_first):
            for i, name in enumerate(names(flat.dictionary[row].as_py())):
                table[row, i] = name_ids.setdefault(name, len(name_ids)) if toxic_first else name_ids.get(name, -1)

    def held_by(chosen: np.ndarray) -> np.ndarray:
        """In how many families of the chosen texts each name occurs."""
        own = chosen[text]
        pairs = [table[word[own], i] * len(families) + family[text[own]] for i in range(table.shape[1])]
        found = np.unique(np.concatenate([np.unique(p[p >= 0]) for p in pairs]))
        return np.bincount(found // len(families), minlength=len(name_ids))

    yes, no = held_by(toxic), held_by(~toxic)
    rate = min(0.5, len(np.unique(family[toxic])) / len(families))
    weight = evidence(yes, no, rate)
    # what a text's words say if it had not been counted itself
    best = [np.append(w, 0.0)[table].max(axis=1) for w in (evidence(yes, np.maximum(no - 1, 0), rate), evidence(np.maximum(yes - 1, 0), no, rate))]
    own = np.where(toxic[text], best[1][word], best[0][word])
    ends = np.searchsorted(text, np.arange(len(toxic) + 1))
    scores = np.array([total(own[a:b]) for a, b in zip(ends, ends[1:])])

    order = np.argsort(scores)
    wrong = np.concatenate([[0], np.cumsum(toxic[order])]) + np.concatenate([np.cumsum(~toxic[order][::-1])[::-1], [0]])
    edges = np.concatenate([[scores.min() - 1], scores[order], [scores.max() + 1]])
    cut = int(np.argmin(np.where(edges[1:] > edges[:-1], wrong, len(toxic) + 1)))  # equal scores cannot be parted
    bar = max(float(edges[cut] + edges[cut + 1]) / 2, 1.0)
    return ToxicModel(characters, {name: float(weight[i]) for name, i in name_ids.items() if weight[i] > bar / 20}, bar)


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 10_000) -> ToxicModel:
    """Learn characters from all ``docs`` (``doc_id``, ``text``), and words from those with a row in ``labels``.

    The word weights are fitted on a sample of about ``most_labelled`` labelled documents, chosen by a hash of the id.
    Rows with a null label or text teach nothing.
    """
    characters = character_model(docs)
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    part = min(1.0, most_labelled / max(known.count(), 1))
    sampled = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000
    rows = docs.select("doc_id", "text").dropna().where(sampled).join(known.where(sampled), "doc_id")
    return fit(labelled_words(rows.select("toxic", "text"), characters), characters)


class WordEvidence(dict):
    """The evidence of each word, looked up by its names on first sight."""

    def __init__(self, weights: dict[str, float], restorer: Restorer):
        super().__init__()
        self.weights = weights
        self.restorer = restorer

    def __missing__(self, word: str) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = found = max(self.weights.get(n, 0.0) for n in names(self.restorer.word(word)))
        return found


def toxicity_of(spark: SparkSession, model: ToxicModel, text: str = "text") -> Column:
    """A column with the score (0 to 1) of each whole text; a null or empty text has the score of no evidence."""
    shared = spark.sparkContext.broadcast(model)  # of bounded size: see the parts of the model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        restorer = Restorer(own.characters)
        found = WordEvidence(own.weights, restorer)
        for texts in batches:
            sums = [total(map(found.__getitem__, WORD.findall(restorer.text(t)))) if t else 0.0 for t in texts]
            yield pd.Series(1 / (1 + np.exp(6 * (1 - np.array(sums, float) / own.bar))))

    return score(F.col(text))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels of four of five folds.

    Documents of fold 0 are held out: their label is never seen, so they measure accuracy.
    """
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(id_fold(5) != 0)
    model = learn_toxicity(docs, labels)
    scored = docs.select("doc_id", (id_fold(5) == 0).alias("held_out"), toxicity_of(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
