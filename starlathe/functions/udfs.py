"""Python functions as Spark expressions, for logic that built-in functions cannot express.

These are the slow path: every row crosses to a Python worker. Each wrapper uses Arrow
batches (vectorised transfer) rather than pickled rows, and the library's own jobs use
built-in expressions wherever one exists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def udf_scalar(fn: Callable, return_type: T.DataType | str = T.StringType()) -> Callable[..., Column]:
    """A per-value Python function as a column function, moved in Arrow batches.

    The result is text unless ``return_type`` says otherwise; a ``None`` result is NULL.
    """
    return F.udf(fn, return_type, useArrow=True)


def udf_map(fn: Callable[..., dict | None]) -> Callable[..., Column]:
    """A Python function returning a dict of strings, as a ``map<string,string>`` column.

    Pair it with :func:`map_to_columns` to turn chosen keys into columns.
    """
    return F.udf(fn, T.MapType(T.StringType(), T.StringType()), useArrow=True)


def map_to_columns(df: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """One column per map key, named after the key; a key missing from a row's map is NULL."""
    return df.select(*[c for c in df.columns if c != column], *[F.col(column)[k].alias(k) for k in keys])


def map_rows(df: DataFrame, fn: Callable[[dict], dict], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every record (as a dict) lazily, giving rows of ``schema``.

    Runs as ``mapInPandas``: each task converts its rows in Arrow batches, so nothing
    passes through the driver and the work spreads with the input's partitions.
    """
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [fn(r) for r in batch.to_dict("records")]
            if rows:
                # columns are matched to the schema by name
                yield pd.DataFrame.from_records(rows)

    return df.mapInPandas(apply, schema)
