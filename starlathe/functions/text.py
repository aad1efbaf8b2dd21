"""Text expressions: tokens, HTML entity decoding and a rule-based part-of-speech tagger."""

from __future__ import annotations

import functools
import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"[ \t\n]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str, pattern: str = WHITESPACE) -> Column:
    """Pieces of text between runs of ``pattern``, empty pieces dropped; NULL text gives NULL."""
    return F.filter(F.split(_col(c), pattern), lambda t: t != "")


def _unescape_batch(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: html.unescape(t) if isinstance(t, str) else t)


@functools.cache
def _unescape_udf():
    return F.pandas_udf(_unescape_batch, "string")


def unescape_html(c: Column | str) -> Column:
    """Decode named and numeric HTML entities exactly once (``&amp;lt;`` becomes ``&lt;``).

    Spark has no entity decoder, so this is an Arrow-batched pandas UDF over Python's
    ``html.unescape`` (a vectorised transfer, not per-row pickling). Spark evaluates the UDF
    for every row of the column, whatever the surrounding condition; text without an
    ampersand comes back unchanged, and the condition keeps NULL and plain text out of the
    decoded result.
    """
    c = _col(c)
    return F.when(F.instr(c, "&") > 0, _unescape_udf()(c)).otherwise(c)


# Tags of the rule tagger: proper noun, plural proper noun, and everything else.
PROPER_NOUN_TAGS = ("NNP", "NNPS")
_WORD = r"[A-Za-z][A-Za-z'\-]*"
_SENTENCE_END = r"[.!?]+(?![A-Za-z0-9])"
# Words before a plural name, as in "the Beatles" or "many Romans".
_BEFORE_PLURAL = ("the", "these", "those", "all", "both", "few", "many", "most", "some", "several")


def annotate_tokens(c: Column | str) -> Column:
    """Array of ``struct(result, metadata map<string,string>)`` token annotations.

    A rule tagger, not a trained model. A word that starts with a capital letter inside a sentence
    is a proper noun, ``NNP``, apart from the pronoun "I"; it is a plural one, ``NNPS``, when it ends
    in ``s`` after an article or a word such as "many". Other words are ``NN``, also the first of a
    sentence, whose capital says nothing. Word text is kept in ``metadata['word']``.
    """
    pieces = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(f"{_SENTENCE_END}|{_WORD}"), 0)

    def tag(piece: Column, before: Column) -> Column:
        name = piece.rlike("^(?!I(?:'|$))[A-Z]") & before.rlike("^[A-Za-z]")
        label = (F.when(name & piece.rlike("[^s]s$") & F.lower(before).isin(*_BEFORE_PLURAL), F.lit("NNPS"))
                 .when(name, F.lit("NNP")).otherwise(F.lit("NN")))
        return F.struct(label.alias("result"), F.create_map(F.lit("word"), F.coalesce(piece, F.lit(""))).alias("metadata"))

    # each piece beside the one before it; a text opens like a sentence
    tagged = F.zip_with(pieces, F.concat(F.array(F.lit(".")), pieces), tag)
    return F.filter(tagged, lambda t: t["metadata"]["word"].rlike("^[A-Za-z]"))
