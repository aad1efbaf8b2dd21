"""Value expressions: money, hash keys, NaN handling and safe casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str, precision: int = 18) -> Column:
    """Amount rounded half up to cents as ``decimal(precision, 2)``, so sums are exact."""
    return _col(c).cast(f"decimal({precision},2)")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def hash_key(*parts: Column | str) -> Column:
    """Lower-case MD5 hex of the parts' text joined with no separator; NULL if any part is NULL."""
    return F.md5(F.concat(*[_col(p).cast("string") for p in parts]))


def whole_number(c: Column | str, to: str = "bigint") -> Column:
    """Text or number to an integer type, rounded down (``12.9`` is 12, ``-1.5`` is -2); text
    that is not a number, or a value out of range, gives NULL. Goes through a decimal, so
    integers beyond 2^53 keep every digit."""
    c = _col(c)
    return F.floor(c.try_cast("decimal(38,9)")).try_cast(to)


def blank_to_null(c: Column | str) -> Column:
    """Empty or all-space text becomes NULL."""
    c = _col(c)
    return F.when(F.trim(c) == "", F.lit(None)).otherwise(c)
