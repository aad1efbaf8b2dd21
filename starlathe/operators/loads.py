"""Scheduled load steps: period loads, backfills, fact appends, dimension reloads and checked loads."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.operators.quality import check_has_rows
from starlathe.operators.sinks import create_table_if_absent, insert_by_name, write_partitioned


def month_bounds(run_date: datetime.date) -> tuple[datetime.date, datetime.date]:
    """First day of the run date's month and of the month after."""
    start = run_date.replace(day=1)
    end = (start.replace(year=start.year + 1, month=1) if start.month == 12
           else start.replace(month=start.month + 1))
    return start, end


def in_month(ts: Column, run_date: datetime.date) -> Column:
    """Whether a timestamp falls in the run date's calendar month (a range the scan can push down)."""
    start, end = month_bounds(run_date)
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))


def _read_months(rows: DataFrame, target: str) -> DataFrame:
    """The month-partitioned table at ``target`` with the columns of ``rows``, also where it holds no row yet."""
    schema = T.StructType([f for f in rows.schema.fields if f.name not in ("year", "month")])
    return rows.sparkSession.read.schema(schema.add("year", T.IntegerType()).add("month", T.IntegerType())).parquet(target)


def _replace_month(rows: DataFrame, year: int, month: int, target: str) -> None:
    """Store ``rows`` as the whole of one month; without rows the month is stored empty."""
    rows.drop("year", "month").hint("rebalance").write.mode("overwrite").parquet(f"{target}/year={year}/month={month}")


def load_period(rows: DataFrame, run_date: datetime.date, target: str) -> DataFrame:
    """Store ``rows`` as the run month's partition of ``target`` (partitioned by year and month).

    Only that partition is replaced, also when the month has no rows any more; other months stay
    as they are, and running the same date again gives the same rows. Returns the stored partition.
    """
    _replace_month(rows, run_date.year, run_date.month, target)
    return _read_months(rows, target).where((F.col("year") == run_date.year) & (F.col("month") == run_date.month))


def backfill(rows: DataFrame, ts: str, start: datetime.date, end: datetime.date, target: str) -> DataFrame:
    """Load every month of ``[start, end)`` into ``target`` in one read and one partition overwrite.

    Months without rows are emptied. Returns rows loaded per month, with 0 for months that had none.
    """
    spark = rows.sparkSession
    ranged = (rows.where((F.col(ts) >= F.lit(start).cast("timestamp_ntz")) & (F.col(ts) < F.lit(end).cast("timestamp_ntz")))
              .withColumn("year", F.year(ts)).withColumn("month", F.month(ts)))
    write_partitioned(ranged, target, ["year", "month"], dynamic=True)
    filled = {(r["year"], r["month"]) for r in ranged.select("year", "month").distinct().collect()}  # a row per month
    month = start.replace(day=1)
    while month < end:
        if (month.year, month.month) not in filled:
            _replace_month(rows.limit(0), month.year, month.month, target)
        month = month_bounds(month)[1]
    last = F.add_months(F.lit(end).cast("date"), -1)
    months = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), last,
                                                        F.expr("INTERVAL 1 MONTH"))).alias("m"))
    months = months.select(F.year("m").alias("year"), F.month("m").alias("month"))
    stored = (_read_months(rows, target)
              .where(F.make_date("year", "month", F.lit(1)).between(F.lit(start).cast("date"), last))
              .groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows")))
    return (months.join(stored, ["year", "month"], "left")
            .select(F.col("year").cast("int"), F.col("month").cast("int"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
            .orderBy("year", "month"))


def run_path(template: str, run_date: datetime.date) -> str:
    """A path template filled from the run date: ``{year}``, ``{month}``, ``{day}`` (zero-padded
    as in ``{month:02d}``) and ``{ds}`` (``yyyy-MM-dd``)."""
    return template.format(year=run_date.year, month=run_date.month, day=run_date.day, ds=run_date.isoformat())


def stage(spark: SparkSession, table: str, path_template: str, run_date: datetime.date,
          read: Callable[[SparkSession, str], DataFrame], truncate: bool = False) -> str:
    """Copy the run's input files into a staging table: fill the path from the run date, read
    it with ``read`` (a reader bound to a declared schema), and insert by column name,
    emptying the table first when ``truncate``. Returns the path that was staged."""
    path = run_path(path_template, run_date)
    insert_by_name(read(spark, path), table, overwrite=truncate)
    return path


def load_fact(df: DataFrame, table: str, truncate: bool = False) -> None:
    """Insert a query result into a fact table; appends by default, so two runs double the rows."""
    insert_by_name(df, table, overwrite=truncate)


def load_dimension(df: DataFrame, table: str, truncate: bool = True) -> None:
    """Insert a query result into a dimension table; empties it first by default."""
    insert_by_name(df, table, overwrite=truncate)


def load_checked(spark: SparkSession, table: str, schema: T.StructType, path: str, source: DataFrame,
                 derive: Callable[[DataFrame], None]) -> DataFrame:
    """Create the table if absent, copy ``source`` in, check it has rows, then build derived tables.

    Nothing derived is built when the loaded table is empty: the check raises first.
    """
    create_table_if_absent(spark, table, schema, path)
    insert_by_name(source, table)
    spark.catalog.refreshTable(table)
    loaded = spark.table(table)
    check_has_rows({table: loaded}, fail=True)
    derive(loaded)
    return loaded
