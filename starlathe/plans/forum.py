"""Saved discussion-site items: cleaning, token counts, proper-noun counts, threads and ragged JSON loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.text import PROPER_NOUN_TAGS, annotate_tokens, tokens, unescape_html
from starlathe.functions.time import epoch_to_timestamp, utc_clock
from starlathe.functions.values import nan_to_null
from starlathe.operators.hierarchy import find_roots
from starlathe.sources.files import read_ragged_json
from starlathe.sources.tables import read_table

CLEAN_COLUMNS = ["id", "by", "parent", "text", "time", "year", "month", "day", "hour", "type", "score", "descendants"]


def clean_posts(posts: DataFrame) -> DataFrame:
    """Typed time with calendar parts, decoded text, integer parent, NaN to NULL; items
    without text are dropped.

    Entities are decoded exactly once (``&amp;lt;`` becomes ``&lt;``); tags and newlines stay.
    """
    stamp = epoch_to_timestamp("time", unit="s")
    clock = utc_clock(stamp)
    return (posts.where(F.col("text").isNotNull() & (F.col("text") != ""))
            .select("id", "by", nan_to_null("parent").cast("bigint").alias("parent"),
                    unescape_html("text").alias("text"), stamp.alias("time"),
                    F.year(clock).alias("year"), F.month(clock).alias("month"), F.dayofmonth(clock).alias("day"),
                    F.hour(clock).alias("hour"), "type", nan_to_null("score").alias("score"),
                    nan_to_null("descendants").alias("descendants")))


def clean_forum_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned discussion items."""
    return clean_posts(read_table(spark, data_dir, "forum_posts"))


FORUM_WORD_COUNT_SQL = """
SELECT token, count(*) AS occurrences FROM (
  SELECT unnest(regexp_split_to_array(text, '[ \t\n]+')) AS token FROM forum_posts WHERE text IS NOT NULL)
WHERE token <> '' GROUP BY token
"""


def word_count(df: DataFrame, column: str) -> DataFrame:
    """Occurrences of every token between runs of white space, case and punctuation kept."""
    return (df.select(F.explode(tokens(column)).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))


def forum_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies over the stored (undecoded) discussion texts."""
    return word_count(read_table(spark, data_dir, "forum_posts", ["text"]), "text")


def proper_nouns(df: DataFrame, column: str) -> DataFrame:
    """Words tagged as proper nouns (``NNP``, ``NNPS``) with their number of occurrences.

    The text is decoded and stripped of markup first; tagging is the rule tagger of
    :func:`starlathe.functions.text.annotate_tokens`.
    """
    plain = F.regexp_replace(unescape_html(column), "<[^>]*>", " ")
    annotated = df.select(F.explode(annotate_tokens(plain)).alias("a"))
    return (annotated.where(F.col("a.result").isin(*PROPER_NOUN_TAGS))
            .groupBy(F.col("a.metadata")["word"].alias("word"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def proper_noun_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proper-noun frequencies in the discussion texts."""
    return proper_nouns(read_table(spark, data_dir, "forum_posts", ["text"]).where(F.col("text").isNotNull()), "text")


FORUM_THREAD_SUMMARY_SQL = """
WITH RECURSIVE placed AS (
  SELECT id, id AS root, 0 AS depth FROM forum_posts
  WHERE parent IS NULL OR isnan(parent) OR parent NOT IN (SELECT id FROM forum_posts)
  UNION ALL
  SELECT f.id, p.root, p.depth + 1 FROM forum_posts f JOIN placed p ON f.parent = p.id)
SELECT root AS thread_id, max(f.type) FILTER (WHERE depth = 0) AS type, max(f.title) FILTER (WHERE depth = 0) AS title,
       count(*) - 1 AS replies, max(depth) AS max_depth, count(DISTINCT f."by") AS authors,
       make_timestamp(max(f.time) * 1000000) AS last_time
FROM placed JOIN forum_posts f USING (id) GROUP BY root
"""


def summarize_threads(posts: DataFrame) -> DataFrame:
    """One row per thread: its starting item, replies at all levels, depth, authors and latest time.

    A thread starts at an item whose parent is missing or not among the items.
    """
    parent = nan_to_null("parent")
    parent = F.when(parent == F.floor(parent), parent.try_cast("bigint"))  # 12.5 is nobody's id
    placed = find_roots(posts, F.col("id"), parent)
    start = F.max(F.when(F.col("depth") == 0, F.struct("type", "title")))
    threads = (posts.select("id", "type", "title", "by", "time").join(placed, "id")
               .groupBy(F.col("root").alias("thread_id"))
               .agg(start.alias("start"), (F.count(F.lit(1)) - 1).alias("replies"),
                    F.max("depth").cast("int").alias("max_depth"), F.countDistinct("by").alias("authors"),
                    F.max("time").alias("last")))
    return threads.select("thread_id", "start.type", "start.title", "replies", "max_depth", "authors",
                          epoch_to_timestamp("last", unit="s").alias("last_time"))


def forum_thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, depth and authors of every discussion thread."""
    return summarize_threads(read_table(spark, data_dir, "forum_posts", ["id", "type", "title", "by", "time", "parent"]))


def load_ragged_items(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Saved API documents of discussion items, whose keys differ, as one table with the union
    of keys (a missing key is NULL). ``multiline=False`` reads one document per line."""
    return read_ragged_json(spark, path, multiline=multiline)
