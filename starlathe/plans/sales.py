"""Sales analyses over the order tables: OLAP cubes, slices, roll-ups and top-k reports.

The sales rows are line items joined to their order and to the dimension the report needs.
Amounts are rounded half up to cents as ``decimal(18,2)`` before summing, so totals are
exact and their type is ``decimal(28,2)``. Joins are written fact-first; Spark broadcasts
the small dimension sides when their measured size is under the broadcast threshold and
falls back to a shuffled join otherwise. Each report groups once: the cube and grouping
sets use a single ``Expand`` over one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.values import cents
from starlathe.operators.cuboids import CuboidLattice
from starlathe.session import new_run_folder
from starlathe.sources.tables import read_table

# ---------------------------------------------------------------------------
# Sales rows


def supplier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by order month and store country (the supplier's nation).

    Amounts are summed by nation key before the names are joined, so subtotals are built from
    at most a row for each month and nation, however many line items there are.
    """
    li = read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_suppkey", "l_extendedprice"])
    orders = read_table(spark, data_dir, "orders", ["o_orderkey", "o_orderdate"])
    supplier = read_table(spark, data_dir, "supplier", ["s_suppkey", "s_nationkey"])
    nation = read_table(spark, data_dir, "nation", ["n_nationkey", "n_name"])
    by_key = (li.join(orders, li.l_orderkey == orders.o_orderkey)
              .join(supplier, li.l_suppkey == supplier.s_suppkey)
              .groupBy(F.month("o_orderdate").alias("month"), "s_nationkey").agg(F.sum(cents("l_extendedprice")).alias("amount")))
    return (by_key.join(nation, by_key.s_nationkey == nation.n_nationkey)
            .select("month", F.col("n_name").alias("country"), "amount"))


def _revenue() -> Column:
    """Sum of amounts that are sums already, in the type of a first sum."""
    return F.sum("amount").cast("decimal(28,2)").alias("revenue")


def customer_sales(spark: SparkSession, data_dir: str, *dimensions: str) -> DataFrame:
    """Line items with the chosen dimensions and ``amount``, names still as keys.

    Dimensions: ``day`` and ``month`` of the order, product ``rating`` (part type), ``nation`` (key) and ``segment`` of the
    customer. An item counts only if its order, part and customer exist.
    """
    li = read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_partkey", "l_extendedprice"])
    orders = read_table(spark, data_dir, "orders", ["o_orderkey", "o_custkey", "o_orderdate"])
    customer = read_table(spark, data_dir, "customer", ["c_custkey", "c_nationkey", "c_mktsegment"])
    part = read_table(spark, data_dir, "part", ["p_partkey", "p_type"])
    known = {"day": F.dayofmonth("o_orderdate"), "month": F.date_format("o_orderdate", "yyyy-MM"), "rating": F.col("p_type"),
             "nation": F.col("c_nationkey"), "segment": F.col("c_mktsegment")}
    return (li.join(orders, li.l_orderkey == orders.o_orderkey).join(customer, orders.o_custkey == customer.c_custkey)
            .join(part, li.l_partkey == part.p_partkey)
            .select(*[known[d].alias(d) for d in dimensions], cents("l_extendedprice").alias("amount")))


def with_places(spark: SparkSession, data_dir: str, sums: DataFrame, region: bool = False) -> DataFrame:
    """Sums by ``nation`` key with the customer's ``city`` (nation name), or its ``country`` (region name).

    Names are joined to the sums, not to the line items. Sums without a nation or region are left out.
    """
    nation = read_table(spark, data_dir, "nation", ["n_nationkey", "n_name", "n_regionkey"])
    named = sums.join(nation, sums.nation == nation.n_nationkey).withColumn("city", F.col("n_name"))
    if region:
        regions = read_table(spark, data_dir, "region", ["r_regionkey", "r_name"])
        named = named.join(regions, F.col("n_regionkey") == F.col("r_regionkey")).withColumn("country", F.col("r_name"))
    return named


# ---------------------------------------------------------------------------
# Month and country subtotals: cube, grouping sets and the stacked-union form

_SUPPLIER_SALES_SQL = """
  SELECT month(o.o_orderdate) AS month, n.n_name AS country,
         CAST(l.l_extendedprice AS DECIMAL(18,2)) AS amount
  FROM lineitem l
  JOIN orders o ON l.l_orderkey = o.o_orderkey
  JOIN supplier s ON l.l_suppkey = s.s_suppkey
  JOIN nation n ON s.s_nationkey = n.n_nationkey
"""

REVENUE_CUBE_MONTH_COUNTRY_SQL = f"""
WITH sales AS ({_SUPPLIER_SALES_SQL})
SELECT CAST(month AS INTEGER) AS month, country,
       CAST(GROUPING(month, country) AS INTEGER) AS grouping_id,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS revenue
FROM sales GROUP BY CUBE (month, country)
"""


def revenue_cube_month_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by order month and store country with every subtotal and the grand total.

    ``grouping_id`` is 2 when month is summed over plus 1 when country is, so a group whose
    own value is NULL is not mistaken for a subtotal.
    """
    return (supplier_revenue(spark, data_dir).cube("month", "country")
            .agg(F.grouping_id("month", "country").cast("int").alias("grouping_id"),
                 _revenue())
            .select("month", "country", "grouping_id", "revenue"))


REVENUE_GROUPING_SETS_SQL = f"""
WITH sales AS ({_SUPPLIER_SALES_SQL})
SELECT CAST(month AS INTEGER) AS month, country,
       CAST(GROUPING(month, country) AS INTEGER) AS grouping_id,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS revenue
FROM sales GROUP BY GROUPING SETS ((), (month), (country), (month, country))
"""


def revenue_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue in total, by month, by store country and by both, in one pass."""
    sales = supplier_revenue(spark, data_dir)
    return (sales.groupingSets([[], ["month"], ["country"], ["month", "country"]], "month", "country")
            .agg(F.grouping_id("month", "country").cast("int").alias("grouping_id"),
                 _revenue())
            .select("month", "country", "grouping_id", "revenue"))


REVENUE_UNION_SUBTOTALS_SQL = f"""
WITH sales AS ({_SUPPLIER_SALES_SQL})
SELECT NULL::VARCHAR AS month, NULL::VARCHAR AS country, 'total' AS level,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS revenue FROM sales
UNION ALL
SELECT CAST(month AS VARCHAR), NULL, 'month', CAST(SUM(amount) AS DECIMAL(28,2)) FROM sales GROUP BY month
UNION ALL
SELECT NULL, country, 'country', CAST(SUM(amount) AS DECIMAL(28,2)) FROM sales GROUP BY country
UNION ALL
SELECT CAST(month AS VARCHAR), country, 'month_country', CAST(SUM(amount) AS DECIMAL(28,2))
FROM sales GROUP BY month, country
"""


def revenue_union_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same subtotals as four separate aggregates stacked together, month as text.

    Kept for comparison with :func:`revenue_cube_month_country`. All four read the same sums by
    month and nation, which Spark computes once and reuses.
    """
    sales = supplier_revenue(spark, data_dir).withColumn("month", F.col("month").cast("string"))
    total = sales.agg(_revenue()).withColumn("level", F.lit("total"))
    by_month = sales.groupBy("month").agg(_revenue()).withColumn("level", F.lit("month"))
    by_country = sales.groupBy("country").agg(_revenue()).withColumn("level", F.lit("country"))
    by_both = (sales.groupBy("month", "country").agg(_revenue())
               .withColumn("level", F.lit("month_country")))
    stacked = (total.unionByName(by_month, allowMissingColumns=True)
               .unionByName(by_country, allowMissingColumns=True)
               .unionByName(by_both, allowMissingColumns=True))
    return stacked.select(F.col("month").cast("string"), F.col("country").cast("string"), "level", "revenue")


# ---------------------------------------------------------------------------
# Day, rating and city cuboid with slice, dice, roll-up and drill-down

_CUSTOMER_SALES_SQL = """
  SELECT CAST(dayofmonth(o.o_orderdate) AS INTEGER) AS day, p.p_type AS rating, n.n_name AS city,
         c.c_mktsegment AS segment, n.n_regionkey AS regionkey,
         CAST(l.l_extendedprice AS DECIMAL(18,2)) AS amount
  FROM lineitem l
  JOIN orders o ON l.l_orderkey = o.o_orderkey
  JOIN customer c ON o.o_custkey = c.c_custkey
  JOIN nation n ON c.c_nationkey = n.n_nationkey
  JOIN part p ON l.l_partkey = p.p_partkey
"""

REVENUE_CUBOID_SQL = f"""
WITH sales AS ({_CUSTOMER_SALES_SQL})
SELECT day, rating, city, CAST(SUM(amount) AS DECIMAL(28,2)) AS revenue
FROM sales GROUP BY day, rating, city
ORDER BY revenue DESC, day NULLS FIRST, rating NULLS FIRST, city NULLS FIRST
"""


def _sums(sales: DataFrame) -> DataFrame:
    """Amounts summed by every other column."""
    return sales.groupBy(*[c for c in sales.columns if c != "amount"]).agg(F.sum("amount").alias("amount"))


def _cuboid(sums: DataFrame, dims: list[str]) -> DataFrame:
    return (sums.groupBy(*dims).agg(_revenue())
            .orderBy(F.desc("revenue"), *[F.asc_nulls_first(d) for d in dims]))


def revenue_cuboid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by day of month, product rating and customer city, largest first."""
    sums = _sums(customer_sales(spark, data_dir, "day", "rating", "nation"))
    return _cuboid(with_places(spark, data_dir, sums), ["day", "rating", "city"])


REVENUE_SLICE_SQL = f"""
WITH sales AS ({_CUSTOMER_SALES_SQL})
SELECT day, rating, city, CAST(SUM(amount) AS DECIMAL(28,2)) AS revenue
FROM sales WHERE rating = 'PROMO' GROUP BY day, rating, city
ORDER BY revenue DESC, day NULLS FIRST, rating NULLS FIRST, city NULLS FIRST
"""


def revenue_slice(spark: SparkSession, data_dir: str, rating: str = "PROMO") -> DataFrame:
    """The cuboid sliced to one rating; the filter runs before the join and aggregation."""
    sums = _sums(customer_sales(spark, data_dir, "day", "rating", "nation").where(F.col("rating") == rating))
    return _cuboid(with_places(spark, data_dir, sums), ["day", "rating", "city"])


REVENUE_DICE_SQL = f"""
WITH sales AS ({_CUSTOMER_SALES_SQL})
SELECT day, rating, city, CAST(SUM(amount) AS DECIMAL(28,2)) AS revenue
FROM sales
WHERE rating IN ('PROMO', 'STANDARD') AND city IN ('NATION_1', 'NATION_2', 'NATION_3') AND day IN (1, 15, 30)
GROUP BY day, rating, city
ORDER BY revenue DESC, day NULLS FIRST, rating NULLS FIRST, city NULLS FIRST
"""


def revenue_dice(spark: SparkSession, data_dir: str, ratings=("PROMO", "STANDARD"),
                 cities=("NATION_1", "NATION_2", "NATION_3"), days=(1, 15, 30)) -> DataFrame:
    """The cuboid restricted to value lists on several dimensions; NULL never matches a list."""
    sales = customer_sales(spark, data_dir, "day", "rating", "nation").where(F.col("rating").isin(*ratings) & F.col("day").isin(*days))
    return _cuboid(with_places(spark, data_dir, _sums(sales)).where(F.col("city").isin(*cities)), ["day", "rating", "city"])


REVENUE_ROLL_UP_COUNTRY_SQL = f"""
WITH sales AS ({_CUSTOMER_SALES_SQL})
SELECT s.day, s.rating, r.r_name AS country, CAST(SUM(s.amount) AS DECIMAL(28,2)) AS revenue
FROM sales s JOIN region r ON s.regionkey = r.r_regionkey
GROUP BY s.day, s.rating, r.r_name
ORDER BY revenue DESC, day NULLS FIRST, rating NULLS FIRST, country NULLS FIRST
"""


def revenue_roll_up_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the cuboid up from customer city to customer country (region); no subtotal rows."""
    sums = _sums(customer_sales(spark, data_dir, "day", "rating", "nation"))
    return _cuboid(with_places(spark, data_dir, sums, region=True), ["day", "rating", "country"])


REVENUE_DRILL_DOWN_SEGMENT_SQL = f"""
WITH sales AS ({_CUSTOMER_SALES_SQL})
SELECT day, rating, city, segment, CAST(SUM(amount) AS DECIMAL(28,2)) AS revenue
FROM sales GROUP BY day, rating, city, segment
ORDER BY revenue DESC, day NULLS FIRST, rating NULLS FIRST, city NULLS FIRST, segment NULLS FIRST
"""


def revenue_drill_down_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill the cuboid down below customer city to city and market segment."""
    sums = _sums(customer_sales(spark, data_dir, "day", "rating", "nation", "segment"))
    return _cuboid(with_places(spark, data_dir, sums), ["day", "rating", "city", "segment"])


REVENUE_LATTICE_SQL = f"""
WITH sales AS ({_CUSTOMER_SALES_SQL}),
named AS (SELECT s.*, r.r_name AS country FROM sales s JOIN region r ON s.regionkey = r.r_regionkey)
SELECT 'rating' AS level, rating, NULL AS country, NULL AS city, NULL AS segment, CAST(SUM(amount) AS DECIMAL(28,2)) AS revenue
FROM named GROUP BY rating
UNION ALL SELECT 'country', rating, country, NULL, NULL, SUM(amount) FROM named GROUP BY rating, country
UNION ALL SELECT 'city', rating, country, city, NULL, SUM(amount) FROM named GROUP BY rating, country, city
UNION ALL SELECT 'segment', rating, country, city, segment, SUM(amount) FROM named GROUP BY rating, country, city, segment
"""


def sales_lattice(spark: SparkSession, root: str) -> CuboidLattice:
    """The stored sums of customer sales under ``root``, by order month."""
    return CuboidLattice(spark, root, [["day", "rating", "nation", "segment"], ["rating", "nation", "segment"], ["rating", "nation"]], "amount", "month")


def revenue_levels(spark: SparkSession, data_dir: str, lattice: CuboidLattice) -> DataFrame:
    """Revenue by rating, drilled down to country, city and market segment, all from stored sums."""
    coarse = with_places(spark, data_dir, lattice.answer(["rating", "nation"]), region=True)
    fine = with_places(spark, data_dir, lattice.answer(["rating", "nation", "segment"]), region=True)
    levels = [("rating", coarse, ["rating"]), ("country", coarse, ["rating", "country"]), ("city", coarse, ["rating", "country", "city"]),
              ("segment", fine, ["rating", "country", "city", "segment"])]
    stacked = None
    for level, sums, dims in levels:
        rows = sums.groupBy(*dims).agg(_revenue()).select(
            F.lit(level).alias("level"), *[(F.col(d) if d in dims else F.lit(None).cast("string")).alias(d) for d in levels[-1][2]], "revenue")
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


def revenue_lattice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all sales once into stored cuboids, then answer a drill-down over four levels from them."""
    lattice = sales_lattice(spark, new_run_folder(spark, "sales_lattice"))
    lattice.load(customer_sales(spark, data_dir, "day", "month", "rating", "nation", "segment"))
    return revenue_levels(spark, data_dir, lattice)


# ---------------------------------------------------------------------------
# Top-k and simple revenue reports

TOP_GROSSING_TITLES_SQL = """
SELECT p.p_name AS title, CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
GROUP BY p.p_name ORDER BY revenue DESC, title NULLS FIRST LIMIT 10
"""


def top_grossing_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` top-grossing product titles, grouped by title (parts sharing a name merge).

    Line items are summed per part before they meet the titles.
    """
    li = (read_table(spark, data_dir, "lineitem", ["l_partkey", "l_extendedprice"])
          .groupBy("l_partkey").agg(F.sum(cents("l_extendedprice")).alias("amount")))
    part = read_table(spark, data_dir, "part", ["p_partkey", "p_name"])
    return (li.join(part, li.l_partkey == part.p_partkey)
            .groupBy(F.col("p_name").alias("title")).agg(_revenue())
            .orderBy(F.desc("revenue"), F.asc_nulls_first("title")).limit(k))


TOP_GROSSING_CITIES_SQL = """
SELECT n.n_name AS city, CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY n.n_name ORDER BY revenue DESC, city NULLS FIRST LIMIT 10
"""


def top_grossing_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customer cities (nation names) with the highest revenue."""
    li = read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_extendedprice"])
    orders = read_table(spark, data_dir, "orders", ["o_orderkey", "o_custkey"])
    customer = read_table(spark, data_dir, "customer", ["c_custkey", "c_nationkey"])
    nation = read_table(spark, data_dir, "nation", ["n_nationkey", "n_name"])
    return (li.join(orders, li.l_orderkey == orders.o_orderkey)
            .join(customer, orders.o_custkey == customer.c_custkey)
            .join(nation, customer.c_nationkey == nation.n_nationkey)
            .groupBy(F.col("n_name").alias("city")).agg(F.sum(cents("l_extendedprice")).alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc_nulls_first("city")).limit(k))


REVENUE_BY_MONTH_SQL = """
SELECT CAST(month(o.o_orderdate) AS INTEGER) AS month,
       CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
GROUP BY 1 ORDER BY revenue DESC, month NULLS FIRST
"""


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month number with all years merged, largest first."""
    li = read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_extendedprice"])
    orders = read_table(spark, data_dir, "orders", ["o_orderkey", "o_orderdate"])
    return (li.join(orders, li.l_orderkey == orders.o_orderkey)
            .groupBy(F.month("o_orderdate").alias("month")).agg(F.sum(cents("l_extendedprice")).alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc_nulls_first("month")))


ORDER_SPAN_AND_TOTAL_SQL = """
SELECT (SELECT CAST(MIN(o_orderdate) AS DATE) FROM orders) AS first_date,
       (SELECT CAST(MAX(o_orderdate) AS DATE) FROM orders) AS last_date,
       (SELECT CAST(SUM(CAST(l_extendedprice AS DECIMAL(18,2))) AS DECIMAL(28,2)) FROM lineitem) AS total_revenue
"""


def order_span_and_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date span of the orders and total revenue, as one ungrouped aggregate.

    Both inputs are stacked into one stream (each filling its own column) so a single
    aggregate computes all three measures with map-side partial results and no join.
    """
    orders = read_table(spark, data_dir, "orders", ["o_orderdate"]).select(
        F.to_date("o_orderdate").alias("d"), F.lit(None).cast("decimal(18,2)").alias("amount"))
    li = read_table(spark, data_dir, "lineitem", ["l_extendedprice"]).select(
        F.lit(None).cast("date").alias("d"), cents("l_extendedprice").alias("amount"))
    both = orders.unionByName(li)
    return both.agg(F.min("d").alias("first_date"), F.max("d").alias("last_date"),
                    F.sum("amount").cast("decimal(28,2)").alias("total_revenue"))


BIG_SPENDERS_SQL = """
SELECT c.c_name AS customer, s.s_name AS store, n.n_name AS state, p.p_name AS item,
       CAST(l.l_extendedprice AS DECIMAL(18,2)) AS amount
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN supplier s ON l.l_suppkey = s.s_suppkey
JOIN part p ON l.l_partkey = p.p_partkey
WHERE l.l_extendedprice > 90000
"""


def _purchases_above(spark: SparkSession, data_dir: str, amount: float) -> DataFrame:
    """Line items priced above ``amount`` whose order, customer, customer nation, supplier and
    part exist, with the names a purchase report shows. The price filter is pushed into the
    line-item scan, so only large purchases reach the joins."""
    li = (read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_partkey", "l_suppkey", "l_extendedprice"])
          .where(F.col("l_extendedprice") > F.lit(amount)))
    orders = read_table(spark, data_dir, "orders", ["o_orderkey", "o_custkey"])
    customer = read_table(spark, data_dir, "customer", ["c_custkey", "c_name", "c_nationkey"])
    nation = read_table(spark, data_dir, "nation", ["n_nationkey", "n_name"])
    supplier = read_table(spark, data_dir, "supplier", ["s_suppkey", "s_name"])
    part = read_table(spark, data_dir, "part", ["p_partkey", "p_name"])
    return (li.join(orders, li.l_orderkey == orders.o_orderkey)
            .join(customer, orders.o_custkey == customer.c_custkey)
            .join(nation, customer.c_nationkey == nation.n_nationkey)
            .join(supplier, li.l_suppkey == supplier.s_suppkey)
            .join(part, li.l_partkey == part.p_partkey))


def big_spenders(spark: SparkSession, data_dir: str, amount: float = 90000) -> DataFrame:
    """Customer, store, state and item of every purchase above ``amount``."""
    return _purchases_above(spark, data_dir, amount).select(
        F.col("c_name").alias("customer"), F.col("s_name").alias("store"), F.col("n_name").alias("state"),
        F.col("p_name").alias("item"), cents("l_extendedprice").alias("amount"))


BIG_SPENDER_THRESHOLDS = (50000, 70000, 90000)  # purchase amounts the sweep reports on

BIG_SPENDER_THRESHOLD_SWEEP_SQL = """
WITH p AS (
  SELECT l.l_extendedprice AS price
  FROM lineitem l
  JOIN orders o ON l.l_orderkey = o.o_orderkey
  JOIN customer c ON o.o_custkey = c.c_custkey
  JOIN nation n ON c.c_nationkey = n.n_nationkey
  JOIN supplier s ON l.l_suppkey = s.s_suppkey
  JOIN part pt ON l.l_partkey = pt.p_partkey
  WHERE l.l_extendedprice > 50000)
SELECT t.threshold, count(p.price) AS purchases,
       CAST(SUM(CAST(p.price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_amount
FROM (VALUES (50000), (70000), (90000)) t(threshold) LEFT JOIN p ON p.price > t.threshold
GROUP BY t.threshold
"""


def big_spender_threshold_sweep(spark: SparkSession, data_dir: str,
                                amounts: tuple[int, ...] = BIG_SPENDER_THRESHOLDS) -> DataFrame:
    """Number and total of purchases above each of several amounts, in one pass: the lowest
    amount is pushed into the scan and every amount is one conditional count and sum of a
    single aggregate, then unpivoted to one row per amount."""
    rows = _purchases_above(spark, data_dir, min(amounts)).select("l_extendedprice")
    price = F.col("l_extendedprice")
    aggs = []
    for i, amount in enumerate(amounts):
        above = price > F.lit(amount)
        aggs += [F.count_if(above).alias(f"n{i}"),
                 F.sum(F.when(above, cents(price))).cast("decimal(28,2)").alias(f"t{i}")]
    totals = rows.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(amount).cast("int").alias("threshold"), F.col(f"n{i}").alias("purchases"),
                                 F.col(f"t{i}").alias("total_amount")) for i, amount in enumerate(amounts)])
    return totals.select(F.explode(entries).alias("e")).select("e.*")
