"""Keyed loads on plain Parquet: insert-or-ignore, column upsert and last-write-wins.

Each function returns the new table contents as a DataFrame; :class:`StoredTables` keeps such
tables between loads without ever writing over the files that a load reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.operators.rows import pick_by_key


def insert_ignore_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                       order: Sequence[Column | str]) -> DataFrame:
    """Only the rows ``ON CONFLICT DO NOTHING`` adds: per key absent from ``target``, the first
    batch row in ``order``. Appending them to an append-only table completes the insert
    without rewriting what is stored; only the stored keys are read. A NULL key is a key like
    any other, so loading it again adds nothing."""
    first = pick_by_key(batch, keys, order, columns=target.columns)
    stored = target.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys]
    return first.join(stored, same, "left_anti").select(*target.columns)


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[Column | str]) -> DataFrame:
    """``ON CONFLICT DO NOTHING``: stored rows win, then the first batch row per key in ``order``."""
    return target.unionByName(insert_ignore_rows(target, batch, keys, order))


def upsert_last(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                order: Sequence[Column | str]) -> DataFrame:
    """Wide-column insert: a repeated key overwrites the earlier row, whole, NULLs included.

    Stored rows count as written before the batch; within the batch ``order`` decides.
    """
    cols = target.columns
    stored = target.select(*cols, F.lit(0).alias("_src"), *[F.lit(None).alias(f"_o{i}") for i, _ in enumerate(order)])
    ordered = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    fresh = batch.select(*cols, F.lit(1).alias("_src"), *ordered)
    both = stored.unionByName(fresh)
    rank = ["_src"] + [f"_o{i}" for i, _ in enumerate(order)]
    return pick_by_key(both, keys, rank, last=True, columns=cols)


def upsert_columns(target: DataFrame, batch: DataFrame, keys: Sequence[str], update: Sequence[str],
                   order: Sequence[Column | str]) -> DataFrame:
    """``ON CONFLICT DO UPDATE`` of the ``update`` columns: they take the latest value; the
    other columns keep the first row's (stored rows first, then the batch in ``order``)."""
    cols = target.columns
    stored = target.select(*cols, F.lit(0).alias("_src"), *[F.lit(None).alias(f"_o{i}") for i, _ in enumerate(order)])
    ordered = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    both = stored.unionByName(batch.select(*cols, F.lit(1).alias("_src"), *ordered))
    rank = F.struct(F.col("_src"), *[F.col(f"_o{i}") for i, _ in enumerate(order)])
    kept = [c for c in cols if c not in keys and c not in update]
    first = F.min_by(F.struct(*[F.col(c) for c in kept]), rank) if kept else None
    latest = F.max_by(F.struct(*[F.col(c) for c in update]), rank)
    aggs = [latest.alias("_new")] + ([first.alias("_old")] if first is not None else [])
    merged = both.groupBy(*keys).agg(*aggs)
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in update:
            out.append(F.col("_new")[c].alias(c))
        else:
            out.append(F.col("_old")[c].alias(c))
    return merged.select(*out)


class StoredTables:
    """Keyed tables under one folder that grow load by load.

    A load writes folders of its own and is noted in ``loads`` once all of them are complete. What a
    broken-off load has written is never read, and the next load replaces it.

    Tables in ``changed`` are logs of changes: a load writes only the keys that it changes, and reading merges the
    rows of each key. ``changed`` names their key columns and the columns that take the latest value, the others
    keeping the first; None for the latter means that the latest row counts whole. Every ``compact_every``-th load stores
    the merged table instead, so that reading never merges more loads than that.
    """

    LOADS = "load int, last_number bigint, base int"

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType],
                 changed: dict[str, tuple[Sequence[str], Sequence[str] | None]] | None = None, compact_every: int = 16):
        self.spark, self.root, self.schemas, self.changed, self.compact_every = spark, root, schemas, changed or {}, compact_every
        spark.createDataFrame([], self.LOADS).write.mode("ignore").parquet(f"{root}/loads")
        last = spark.read.schema(self.LOADS).parquet(f"{root}/loads").agg(F.max("load"), F.max("last_number"), F.max("base")).first()
        self.load, self.last_number, self.base = (value or 0 for value in last)

    def _merged(self, name: str, rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        """One row per key of a changed table, the later rows in ``order`` over the earlier ones."""
        keys, update = self.changed[name]
        nothing = self.spark.createDataFrame([], self.schemas[name])
        return upsert_last(nothing, rows, keys, order) if update is None else upsert_columns(nothing, rows, keys, update, order)

    def _rows(self, name: str) -> DataFrame:
        """Stored rows of complete loads with their ``load``, of a changed table only from its last merged copy on."""
        schema = T.StructType([*self.schemas[name].fields, T.StructField("load", T.IntegerType())])
        if not self.load:
            return self.spark.createDataFrame([], schema)
        first = self.base if name in self.changed else 0
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").where(F.col("load").between(first, self.load))

    def read(self, name: str) -> DataFrame:
        """The table as the last complete load left it."""
        rows = self._rows(name)
        return self._merged(name, rows, ["load"]) if name in self.changed else rows.select(*self.schemas[name].names)

    def changes(self, name: str, batch: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        """What a batch changes in a changed table: one row per key, its rows taken in ``order``."""
        return self._merged(name, batch, order)

    def write(self, rows: dict[str, DataFrame], numbered: str | None = None) -> None:
        """Complete one load: new rows, or :meth:`changes`, for every table.

        ``numbered`` names the table whose rows were numbered from ``last_number + 1`` on.
        """
        load, base = self.load + 1, self.base
        if self.changed and load - base >= self.compact_every:
            base = load
            for name in self.changed:
                new = rows.get(name, self.spark.createDataFrame([], self.schemas[name])).withColumn("load", F.lit(load))
                rows = {**rows, name: self._merged(name, self._rows(name).unionByName(new), ["load"])}
        for name, df in rows.items():
            df.select(*self.schemas[name].names).write.mode("overwrite").parquet(f"{self.root}/{name}/load={load}")
        added = self.spark.read.parquet(f"{self.root}/{numbered}/load={load}").count() if numbered else 0
        last = self.last_number + added
        self.spark.createDataFrame([(load, last, base)], self.LOADS).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")
        self.load, self.last_number, self.base = load, last, base
