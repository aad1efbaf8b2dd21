"""A sales star built from the normalised order tables: date, customer, movie (product) and
store dimensions with dense surrogate keys, then the sales fact that refers to them.

Stand-in roles over the order tables: a part is a film whose language is the nation
``p_partkey mod 25`` and whose original language is the nation ``p_size``; a supplier is a
store; a customer's nation is its city and the nation's region its country.
"""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.time import date_key, is_weekend
from starlathe.functions.values import cents
from starlathe.operators.rows import dense_index, dense_number
from starlathe.session import new_run_folder, run_together
from starlathe.sources.tables import read_table

LOAD_DATE = datetime.date(2027, 1, 1)  # default load date stamped on the dimensions


def _stamp(df: DataFrame, as_of: datetime.date) -> DataFrame:
    """No history is kept: start and end date both carry the load date."""
    day = F.lit(as_of).cast("date")
    return df.withColumn("start_date", day).withColumn("end_date", day)


DIM_DATE_SQL = """
SELECT DISTINCT CAST(strftime(CAST(o_orderdate AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       CAST(o_orderdate AS DATE) AS date,
       CAST(year(o_orderdate) AS SMALLINT) AS year, CAST(quarter(o_orderdate) AS SMALLINT) AS quarter,
       CAST(month(o_orderdate) AS SMALLINT) AS month, CAST(day(o_orderdate) AS SMALLINT) AS day,
       CAST(weekofyear(o_orderdate) AS SMALLINT) AS week, isodow(o_orderdate) >= 6 AS is_weekend
FROM orders WHERE o_orderdate IS NOT NULL
"""


def build_dim_date(orders: DataFrame, date_col: str = "o_orderdate") -> DataFrame:
    """One row per distinct date seen (not a gap-free calendar) with calendar attributes."""
    dates = orders.select(F.to_date(date_col).alias("date")).where(F.col("date").isNotNull()).distinct()
    d = F.col("date")
    return dates.select(
        date_key(d).alias("date_key"), d,
        F.year(d).cast("smallint").alias("year"), F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"), F.dayofmonth(d).cast("smallint").alias("day"),
        F.weekofyear(d).cast("smallint").alias("week"), is_weekend(d).alias("is_weekend"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of every order date seen."""
    return build_dim_date(read_table(spark, data_dir, "orders", ["o_orderdate"]))


DIM_CUSTOMER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY c.c_custkey) AS BIGINT) AS customer_key, c.c_custkey AS customer_id,
       c.c_name AS name, n.n_name AS city, r.r_name AS country, c.c_mktsegment AS segment,
       DATE '2027-01-01' AS start_date, DATE '2027-01-01' AS end_date
FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
"""


def build_dim_customer(customer: DataFrame, nation: DataFrame, region: DataFrame,
                       as_of: datetime.date = LOAD_DATE) -> DataFrame:
    """Customers with the address chain flattened; ``customer_key`` numbers them by id."""
    rows = (customer.join(nation, customer.c_nationkey == nation.n_nationkey)
            .join(region, nation.n_regionkey == region.r_regionkey)
            .select(F.col("c_custkey").alias("customer_id"), F.col("c_name").alias("name"),
                    F.col("n_name").alias("city"), F.col("r_name").alias("country"),
                    F.col("c_mktsegment").alias("segment")))
    keyed = dense_number(rows, ["customer_id"], "customer_key")
    return _stamp(keyed, as_of).select("customer_key", "customer_id", "name", "city", "country", "segment",
                                       "start_date", "end_date")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension stamped with the load date."""
    return build_dim_customer(
        read_table(spark, data_dir, "customer", ["c_custkey", "c_name", "c_nationkey", "c_mktsegment"]),
        read_table(spark, data_dir, "nation", ["n_nationkey", "n_name", "n_regionkey"]),
        read_table(spark, data_dir, "region", ["r_regionkey", "r_name"]))


DIM_STORE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY s.s_suppkey) AS BIGINT) AS store_key, s.s_suppkey AS store_id,
       s.s_name AS name, n.n_name AS city, r.r_name AS country,
       DATE '2027-01-01' AS start_date, DATE '2027-01-01' AS end_date
FROM supplier s JOIN nation n ON s.s_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
"""


def build_dim_store(supplier: DataFrame, nation: DataFrame, region: DataFrame,
                    as_of: datetime.date = LOAD_DATE) -> DataFrame:
    """Stores (suppliers) with nation as city and region as country; ``store_key`` by id."""
    rows = (supplier.join(nation, supplier.s_nationkey == nation.n_nationkey)
            .join(region, nation.n_regionkey == region.r_regionkey)
            .select(F.col("s_suppkey").alias("store_id"), F.col("s_name").alias("name"),
                    F.col("n_name").alias("city"), F.col("r_name").alias("country")))
    keyed = dense_number(rows, ["store_id"], "store_key")
    return _stamp(keyed, as_of).select("store_key", "store_id", "name", "city", "country", "start_date", "end_date")


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension stamped with the load date."""
    return build_dim_store(
        read_table(spark, data_dir, "supplier", ["s_suppkey", "s_name", "s_nationkey"]),
        read_table(spark, data_dir, "nation", ["n_nationkey", "n_name", "n_regionkey"]),
        read_table(spark, data_dir, "region", ["r_regionkey", "r_name"]))


DIM_MOVIE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY p.p_partkey) AS BIGINT) AS movie_key, p.p_partkey AS film_id,
       p.p_name AS title, p.p_type AS rating, p.p_size AS length,
       lang.n_name AS language, orig.n_name AS original_language
FROM part p
JOIN nation lang ON lang.n_nationkey = p.p_partkey % 25
LEFT JOIN nation orig ON orig.n_nationkey = p.p_size
"""


def build_dim_movie(part: DataFrame, nation: DataFrame) -> DataFrame:
    """Films with a required language and an optional original language, one dimension in two roles."""
    language = nation.select(F.col("n_nationkey").alias("lang_key"), F.col("n_name").alias("language"))
    original = nation.select(F.col("n_nationkey").alias("orig_key"), F.col("n_name").alias("original_language"))
    rows = (part.join(language, (part.p_partkey % 25) == language.lang_key)
            .join(original, part.p_size == original.orig_key, "left")
            .select(F.col("p_partkey").alias("film_id"), F.col("p_name").alias("title"),
                    F.col("p_type").alias("rating"), F.col("p_size").cast("int").alias("length"),
                    "language", "original_language"))
    keyed = dense_number(rows, ["film_id"], "movie_key")
    return keyed.select("movie_key", "film_id", "title", "rating", "length", "language", "original_language")


def dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product (film) dimension."""
    return build_dim_movie(read_table(spark, data_dir, "part", ["p_partkey", "p_name", "p_type", "p_size"]),
                           read_table(spark, data_dir, "nation", ["n_nationkey", "n_name"]))


def build_fact_sales(lineitem: DataFrame, orders: DataFrame, customers: DataFrame, movies: DataFrame,
                     stores: DataFrame, key_offset: int = 0) -> DataFrame:
    """One row per line item whose order, customer, part and supplier are in the dimensions.

    Dimension keys replace the natural keys; ``sales_key`` numbers rows from
    ``key_offset + 1`` without gaps and in no particular order (no sort of the fact), so an
    append continues after the current maximum.
    """
    rows = (lineitem.join(orders, lineitem.l_orderkey == orders.o_orderkey)
            .join(customers.select("customer_key", "customer_id"), F.col("o_custkey") == F.col("customer_id"))
            .join(movies.select("movie_key", "film_id"), F.col("l_partkey") == F.col("film_id"))
            .join(stores.select("store_key", "store_id"), F.col("l_suppkey") == F.col("store_id"))
            .select(date_key(F.to_date("o_orderdate")).alias("date_key"), "customer_key", "movie_key", "store_key",
                    cents("l_extendedprice").alias("sales_amount"), "l_orderkey", "l_linenumber"))
    keyed = dense_index(rows.drop("l_orderkey", "l_linenumber"), "sales_key", start=key_offset + 1)
    return keyed.select("sales_key", "date_key", "customer_key", "movie_key", "store_key", "sales_amount")


def build_rental_star(spark: SparkSession, data_dir: str, out: str,
                      as_of: datetime.date = LOAD_DATE) -> dict[str, str]:
    """Write the four dimensions, then the fact built against the stored dimensions.

    Returns the location of each table. The fact reads the dimensions back from storage, so
    its keys are exactly the stored ones.
    """
    paths = {name: f"{out}/{name}" for name in ("dim_date", "dim_customer", "dim_movie", "dim_store", "fact_sales")}
    places = (read_table(spark, data_dir, "nation", ["n_nationkey", "n_name", "n_regionkey"]),
              read_table(spark, data_dir, "region", ["r_regionkey", "r_name"]))
    dimensions = {
        "dim_date": lambda: dim_date(spark, data_dir),
        "dim_customer": lambda: build_dim_customer(
            read_table(spark, data_dir, "customer", ["c_custkey", "c_name", "c_nationkey", "c_mktsegment"]), *places, as_of),
        "dim_movie": lambda: dim_movie(spark, data_dir),
        "dim_store": lambda: build_dim_store(
            read_table(spark, data_dir, "supplier", ["s_suppkey", "s_name", "s_nationkey"]), *places, as_of),
    }

    def write(name: str) -> None:
        dimensions[name]().write.mode("overwrite").parquet(paths[name])

    run_together([partial(write, name) for name in dimensions])
    fact = build_fact_sales(
        read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber",
                                                  "l_extendedprice"]),
        read_table(spark, data_dir, "orders", ["o_orderkey", "o_custkey", "o_orderdate"]),
        spark.read.parquet(paths["dim_customer"]), spark.read.parquet(paths["dim_movie"]),
        spark.read.parquet(paths["dim_store"]))
    fact.write.mode("overwrite").parquet(paths["fact_sales"])
    return paths


def append_fact_sales(spark: SparkSession, fact_path: str, new_rows: DataFrame) -> None:
    """Append fact rows whose ``sales_key`` continues after the stored maximum."""
    current = spark.read.parquet(fact_path).agg(F.max("sales_key")).first()[0] or 0
    keyed = dense_index(new_rows, "sales_key", start=current + 1)
    keyed.select("sales_key", "date_key", "customer_key", "movie_key", "store_key", "sales_amount") \
        .write.mode("append").parquet(fact_path)


def rental_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales star in a fresh folder and return the stored fact."""
    paths = build_rental_star(spark, data_dir, new_run_folder(spark, "rental_star"))
    return spark.read.parquet(paths["fact_sales"])


REVENUE_TITLE_CITY_MONTH_SQL = """
SELECT p.p_name AS title, n.n_name AS city, CAST(month(o.o_orderdate) AS INTEGER) AS month,
       CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN part p ON l.l_partkey = p.p_partkey
GROUP BY 1, 2, 3
"""


def build_revenue_title_city_month(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                                   nation: DataFrame, part: DataFrame) -> DataFrame:
    """Revenue by title, customer city and month through the five normalised tables."""
    return (lineitem.join(orders, lineitem.l_orderkey == orders.o_orderkey)
            .join(customer, orders.o_custkey == customer.c_custkey)
            .join(nation, customer.c_nationkey == nation.n_nationkey)
            .join(part, lineitem.l_partkey == part.p_partkey)
            .groupBy(F.col("p_name").alias("title"), F.col("n_name").alias("city"),
                     F.month("o_orderdate").alias("month"))
            .agg(F.sum(cents("l_extendedprice")).alias("revenue")))


def revenue_title_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by title, customer city and month from the normalised tables."""
    return build_revenue_title_city_month(
        read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_partkey", "l_extendedprice"]),
        read_table(spark, data_dir, "orders", ["o_orderkey", "o_custkey", "o_orderdate"]),
        read_table(spark, data_dir, "customer", ["c_custkey", "c_nationkey"]),
        read_table(spark, data_dir, "nation", ["n_nationkey", "n_name"]),
        read_table(spark, data_dir, "part", ["p_partkey", "p_name"]))


def revenue_title_city_month_from_star(spark: SparkSession, star: dict[str, str]) -> DataFrame:
    """The same report over the star: three dimension joins instead of five table joins."""
    fact = spark.read.parquet(star["fact_sales"])
    dates = spark.read.parquet(star["dim_date"]).select("date_key", "month")
    movies = spark.read.parquet(star["dim_movie"]).select("movie_key", "title")
    customers = spark.read.parquet(star["dim_customer"]).select("customer_key", "city")
    return (fact.join(dates, "date_key", "left").join(movies, "movie_key").join(customers, "customer_key")
            .groupBy("title", "city", F.col("month").cast("int").alias("month"))
            .agg(F.sum("sales_amount").alias("revenue")))
