"""Spark SQL over named DataFrames, and SQL functions registered for use in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Name each DataFrame as a temporary view and run ``sql`` over them.

    Views are registered in order, so a later one may be built from ``spark.sql`` over an
    earlier one. The statement is analysed when this returns, so the result does not change
    if a view is later replaced.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register a SQL function (``CREATE TEMPORARY FUNCTION ... RETURN``) usable in SELECT and
    GROUP BY. Its body is a SQL expression, so it runs inside generated code rather than in
    a Python worker."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
