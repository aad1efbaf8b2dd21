"""Stored sums at several levels of detail, so that OLAP questions need not read the facts again.

A cuboid holds the sums of a measure for every combination of some dimensions. The cuboids of a lattice
are stored side by side, each cut into periods. Loading facts replaces the sums of their own periods only,
and a question is answered from the smallest stored cuboid that has all of its dimensions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.operators.sinks import write_partitioned
from starlathe.session import new_run_folder


class CuboidLattice:
    """Cuboids of one measure under ``root``; ``cuboids`` lists their dimensions, the finest first.

    The finest must have every dimension of the others. ``period`` is the column that facts are loaded by, and
    ``total`` the type of the stored sums. A value of NULL is a group like any other.
    """

    def __init__(self, spark: SparkSession, root: str, cuboids: Sequence[Sequence[str]], measure: str, period: str, total: str = "decimal(28,2)"):
        if any(set(dims) - set(cuboids[0]) for dims in cuboids):
            raise ValueError("the first cuboid must have the dimensions of all others")
        self.spark, self.root, self.cuboids = spark, root, [tuple(dims) for dims in cuboids]
        self.measure, self.period, self.total = measure, period, total

    def _path(self, dims: Sequence[str]) -> str:
        return f"{self.root}/{'-'.join(dims)}"

    def _sums(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        return rows.groupBy(*by).agg(F.sum(self.measure).cast(self.total).alias(self.measure))

    def load(self, facts: DataFrame) -> None:
        """Store the sums of ``facts`` in every cuboid; periods that are stored already are replaced.

        ``facts`` must hold all facts of its periods. They are read once: the finest sums are set aside, and
        the other cuboids are summed from those.
        """
        finest = self._sums(facts, [*self.cuboids[0], self.period])
        fresh = new_run_folder(self.spark, "cuboid")
        finest.write.parquet(fresh)
        for dims in self.cuboids:
            write_partitioned(self._sums(self.spark.read.parquet(fresh), [*dims, self.period]), self._path(dims), [self.period])

    def covering(self, dims: Collection[str]) -> tuple[str, ...]:
        """The stored cuboid with the fewest rows that has all of ``dims`` (rows are counted from the files' metadata)."""
        fitting = [cuboid for cuboid in self.cuboids if set(dims) - {self.period} <= set(cuboid)]
        if not fitting:
            raise ValueError(f"no stored cuboid has all of {sorted(dims)}")
        return min(fitting, key=lambda cuboid: self.spark.read.parquet(self._path(cuboid)).count())

    def answer(self, dims: Sequence[str], where: Column | None = None, filtered: Sequence[str] = ()) -> DataFrame:
        """Sums by ``dims``; ``where`` may restrict them and the dimensions named in ``filtered``, the period included."""
        rows = self.spark.read.parquet(self._path(self.covering({*dims, *filtered})))
        return self._sums(rows if where is None else rows.where(where), dims)
