"""Normal forms and a denormalised sales table, over stand-in shop baskets built from orders.

A basket is an order with line items: transaction id ``o_orderkey``, customer name of the
order's customer (NULL if absent), cashier ``o_orderpriority``, year of the order date, and
the ascending list of the line items' part keys, repeats kept (NULL first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.values import cents
from starlathe.operators.rows import dense_number, number_in_key
from starlathe.session import new_run_folder
from starlathe.sources.tables import read_table

HEADER_COLUMNS = ["transaction_id", "customer_name", "cashier_name", "year"]


def order_headers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One header per order; joining it with line items leaves out orders without any."""
    return (orders.join(customers, orders.o_custkey == customers.c_custkey, "left")
            .select(F.col("o_orderkey").alias("transaction_id"), F.col("c_name").alias("customer_name"),
                    F.col("o_orderpriority").alias("cashier_name"), F.year("o_orderdate").alias("year")))


def basket_headers(headers: DataFrame, lineitem: DataFrame) -> DataFrame:
    """The headers of orders that have line items."""
    return headers.join(lineitem.select(F.col("l_orderkey").alias("transaction_id")), "transaction_id", "left_semi")


def first_normal_form(headers: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One row per basket element, numbered from 1 in ascending item order (NULL first).

    Items are numbered by one sort over all tasks, so a basket with most of the items fills many tasks.
    """
    items = lineitem.select(F.col("l_orderkey").alias("transaction_id"), F.col("l_partkey").alias("item_id"))
    numbered = number_in_key(items, ["transaction_id"], ["item_id"], "position")
    return (headers.join(numbered, "transaction_id")
            .select(*HEADER_COLUMNS, F.col("position").cast("int").alias("position"), "item_id"))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = read_table(spark, data_dir, "orders", ["o_orderkey", "o_custkey", "o_orderpriority", "o_orderdate"])
    customers = read_table(spark, data_dir, "customer", ["c_custkey", "c_name"])
    lineitem = read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_partkey", "l_extendedprice"])
    return order_headers(orders, customers), lineitem


BASKET_FIRST_NORMAL_FORM_SQL = """
SELECT o.o_orderkey AS transaction_id, c.c_name AS customer_name, o.o_orderpriority AS cashier_name,
       CAST(year(o.o_orderdate) AS INTEGER) AS year,
       CAST(row_number() OVER (PARTITION BY o.o_orderkey ORDER BY l.l_partkey NULLS FIRST) AS INTEGER) AS position,
       l.l_partkey AS item_id
FROM orders o JOIN lineitem l ON l.l_orderkey = o.o_orderkey LEFT JOIN customer c ON o.o_custkey = c.c_custkey
"""


def basket_first_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """First normal form: one row per purchased item."""
    headers, lineitem = _inputs(spark, data_dir)
    return first_normal_form(headers, lineitem)


BASKET_SECOND_NORMAL_FORM_SQL = f"""
SELECT transaction_id, position, item_id FROM ({BASKET_FIRST_NORMAL_FORM_SQL})
"""


def basket_second_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second normal form: writes one header per transaction and returns the numbered items that refer to it."""
    headers, lineitem = _inputs(spark, data_dir)
    folder = new_run_folder(spark, "baskets_2nf")
    basket_headers(headers, lineitem).distinct().write.mode("overwrite").parquet(f"{folder}/headers")
    items = first_normal_form(headers, lineitem).select("transaction_id", "position", "item_id")
    items.write.mode("overwrite").parquet(f"{folder}/items")
    return spark.read.parquet(f"{folder}/items")


def third_normal_form(headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move cashier names to an employee table numbered 1, 2, ... by name; headers keep the key."""
    names = headers.where(F.col("cashier_name").isNotNull()).select(F.col("cashier_name").alias("employee_name")).distinct()
    employees = dense_number(names, ["employee_name"], "employee_id").select(
        F.col("employee_id").cast("int").alias("employee_id"), "employee_name")
    keyed = (headers.join(employees, headers.cashier_name == employees.employee_name, "left")
             .select("transaction_id", "customer_name", "employee_id", "year"))
    return employees, keyed


BASKET_THIRD_NORMAL_FORM_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o_orderpriority) AS INTEGER) AS employee_id, o_orderpriority AS employee_name
FROM (SELECT DISTINCT o_orderpriority FROM orders o
      WHERE o_orderpriority IS NOT NULL AND EXISTS (SELECT 1 FROM lineitem l WHERE l.l_orderkey = o.o_orderkey))
"""


def basket_third_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third normal form: writes headers that carry ``employee_id``; returns the employee table."""
    employees, keyed = third_normal_form(basket_headers(*_inputs(spark, data_dir)))
    folder = new_run_folder(spark, "baskets_3nf")
    employees.write.mode("overwrite").parquet(f"{folder}/employees")
    keyed.write.mode("overwrite").parquet(f"{folder}/headers")
    return spark.read.parquet(f"{folder}/employees")


DENORMALIZED_SALES_SQL = """
SELECT o.o_orderkey AS transaction_id, c.c_name AS customer_name, o.o_orderpriority AS cashier_name,
       CAST(year(o.o_orderdate) AS INTEGER) AS year, t.item_count, t.amount_spent
FROM orders o
JOIN (SELECT l_orderkey, count(*) AS item_count,
             CAST(SUM(CAST(l_extendedprice AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS amount_spent
      FROM lineitem GROUP BY l_orderkey) t ON t.l_orderkey = o.o_orderkey
LEFT JOIN customer c ON o.o_custkey = c.c_custkey
"""


def denormalize_sales(headers: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Join-free sales at transaction grain: amounts are summed per order before joining, so no
    item-level join can multiply them."""
    totals = (lineitem.groupBy(F.col("l_orderkey").alias("transaction_id"))
              .agg(F.count(F.lit(1)).alias("item_count"), F.sum(cents("l_extendedprice")).alias("amount_spent")))
    return headers.join(totals, "transaction_id").select(*HEADER_COLUMNS, "item_count", "amount_spent")


def denormalized_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the sales and cashier tables; returns the sales table."""
    headers, lineitem = _inputs(spark, data_dir)
    sales = denormalize_sales(headers, lineitem)
    folder = new_run_folder(spark, "denormalized_sales")
    sales.write.mode("overwrite").parquet(f"{folder}/sales")
    stored = spark.read.parquet(f"{folder}/sales")
    stored.select("transaction_id", "cashier_name", "amount_spent").write.mode("overwrite").parquet(f"{folder}/cashier")
    return stored
