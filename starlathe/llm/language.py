"""Language identification by word-first backoff.

A text is scored word by word. A known word adds the logarithm of its share among each
language's words. A word no language knows falls back to its characters: at every position
the longest known n-gram counts, from four characters down to one.

The tables are learned by counting every labelled text. They keep only words and n-grams
that make up at least ``min_share`` of a language, so a language has at most
``1 / min_share`` words and as many n-grams of each length, however large the corpus is.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.llm.common import id_fold, read_documents, stored

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
UNKNOWN = "und"
# Scores of unseen words kept by one Python worker before it starts afresh.
CACHED_WORDS = 400_000


@dataclass(frozen=True)
class LanguageModel:
    """Natural-log shares of words and character n-grams: one row per entry, one column per language."""

    languages: list[str]
    words: dict[str, int]
    word_logs: np.ndarray
    grams: dict[str, int]
    gram_logs: np.ndarray


def _grams(word: str) -> Iterator[str]:
    marked = f"<{word}>"
    for n in range(1, LONGEST_GRAM + 1):
        for i in range(len(marked) - n + 1):
            yield marked[i:i + n]


def _count(frames: Iterator[pd.DataFrame], parts: Callable[[str], list[str]], weight: bool) -> Iterator[pd.DataFrame]:
    """Counts of the parts of each text or word, summed over the task before they leave it."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for frame in frames:
        if weight:
            for lang, text, n in zip(frame["lang"], frame["text"], frame["n"]):
                found = counts[lang]
                for part in parts(text):
                    found[part] += n
        else:
            for lang, text in zip(frame["lang"], frame["text"]):
                counts[lang].update(parts(text))
    for lang, found in counts.items():
        if found:
            yield pd.DataFrame({"lang": lang, "text": list(found), "n": list(found.values())})


def _log_table(counts: DataFrame, languages: list[str], min_share: float) -> tuple[dict[str, int], np.ndarray]:
    """Entries with at least ``min_share`` of their kind in some language, with their log shares."""
    totals = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    shares = (counts.join(F.broadcast(totals), ["lang", "kind"])  # a row per language and n-gram length
              .select("lang", "text", (F.col("n") / F.col("total")).alias("share"))
              .where(F.col("share") >= min_share).toPandas())
    entries = {text: i for i, text in enumerate(sorted(set(shares["text"])))}
    table = np.full((len(entries), len(languages)), min_share / 10)
    column = {lang: i for i, lang in enumerate(languages)}
    table[shares["text"].map(entries).to_numpy(int), shares["lang"].map(column).to_numpy(int)] = shares["share"]
    return entries, np.log(table)


def learn_languages(labelled: DataFrame, min_share: float = 2e-6) -> LanguageModel:
    """Count the words and n-grams of every row of ``labelled`` (``text``, ``lang``).

    Rows with a null text or a null language teach nothing. Without any other row the model
    has no language, and every text is then ``und``.
    """
    rows = labelled.select("lang", "text").dropna()
    words = stored(
        rows.mapInPandas(lambda frames: _count(frames, lambda text: WORD.findall(text.lower()), False),
                         "lang string, text string, n long")
        .groupBy("lang", "text").agg(F.sum("n").alias("n")), "language_words")
    grams = (words.mapInPandas(lambda frames: _count(frames, _grams, True), "lang string, text string, n long")
             .groupBy("lang", "text").agg(F.sum("n").alias("n")))
    languages = sorted(row["lang"] for row in words.select("lang").distinct().collect())
    return LanguageModel(languages, *_log_table(words.withColumn("kind", F.lit(0)), languages, min_share),
                         *_log_table(grams.withColumn("kind", F.length("text")), languages, min_share))


class WordScores(dict):
    """The row of ``logs`` that holds a word's score in each language; unseen words are scored on first sight."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model = model
        self.known = len(model.words)
        self.logs = np.vstack([model.word_logs, np.zeros((1024, len(model.languages)))])

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.logs):
            self.logs = np.vstack([self.logs, np.zeros_like(self.logs)])
        self.logs[row] = self.backed_off(word)
        self[word] = row
        return row

    def backed_off(self, word: str) -> np.ndarray:
        """Mean log share of the longest known n-gram that starts at each character."""
        marked, grams, found = f"<{word}>", self.model.grams, []
        for i in range(len(marked) - 1):
            for n in range(min(LONGEST_GRAM, len(marked) - i), 0, -1):
                row = grams.get(marked[i:i + n])
                if row is not None:
                    found.append(row)
                    break
        return np.add.reduce(self.model.gram_logs[found]) / len(found) if found else np.zeros(len(self.model.languages))

    def forget(self) -> None:
        """Drop the unseen words when too many have gathered."""
        if len(self) > self.known + CACHED_WORDS:
            self.clear()
            self.update(self.model.words)


def predict_text(scores: WordScores, text: str | None) -> tuple[str, float]:
    """The likeliest language and its probability; ``und`` and 0 for a text without a letter."""
    words = WORD.findall(text.lower()) if text else []
    if not scores.model.languages or not any(c.isalpha() for word in words for c in word):
        return UNKNOWN, 0.0
    rows = np.fromiter(map(scores.__getitem__, words), np.int64, len(words))
    # Words of one text depend on each other: n of them count as the square root of n independent ones.
    logs = scores.logs[rows].sum(axis=0) / np.sqrt(len(words))
    best = int(np.argmax(logs))
    scores.forget()
    return scores.model.languages[best], float(1 / np.exp(logs - logs[best]).sum())


def language_of(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A column with the predicted ``lang`` and its ``score`` (0 to 1) for the whole of each text."""
    shared = spark.sparkContext.broadcast(model)  # at most languages x 5 / min_share entries

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(shared.value)
        for texts in batches:
            yield pd.DataFrame([predict_text(scores, t) for t in texts], columns=["lang", "score"])

    return predict(F.col(text))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three of four folds of the labelled ones.

    Documents of fold 2 are held out: their label is never seen, so they measure accuracy.
    """
    labelled = read_documents(spark, data_dir, "doc_id", "text", "lang").where(id_fold(4) != 2)
    model = learn_languages(labelled)
    return (read_documents(spark, data_dir)
            .select("doc_id", (id_fold(4) == 2).alias("held_out"), language_of(spark, model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
