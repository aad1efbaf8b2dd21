"""Product reviews: delimited files copied into a compressed columnar table, and its queries."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.sources.files import read_csv_typed
from starlathe.sources.tables import read_table

# Delimited review files; the similar-product list is text such as {id1,id2}.
REVIEW_CSV_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("review_date", T.DateType()),
    T.StructField("review_rating", T.IntegerType()), T.StructField("review_helpful_votes", T.IntegerType()),
    T.StructField("product_id", T.StringType()), T.StructField("product_title", T.StringType()),
    T.StructField("product_sales_rank", T.LongType()), T.StructField("product_group", T.StringType()),
    T.StructField("product_category", T.StringType()), T.StructField("product_subcategory", T.StringType()),
    T.StructField("similar_product_ids", T.StringType()),
])


def id_list(text: F.Column) -> F.Column:
    """``{a,b}`` to ``["a", "b"]``; ``{}`` to an empty list."""
    inner = F.regexp_replace(text, r"^\{|\}$", "")
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, ","))


def read_review_csv(spark: SparkSession, csv_paths: str | list[str], null_value: str | None = None) -> DataFrame:
    """Review CSV files read with the declared schema, the similar-product list as an array."""
    rows = read_csv_typed(spark, csv_paths, REVIEW_CSV_SCHEMA, multiline=True, null_value=null_value)
    return rows.withColumn("similar_product_ids", id_list(F.col("similar_product_ids")))


def convert_to_columnar(spark: SparkSession, csv_paths: str | list[str], out: str, compression: str = "zstd",
                        null_value: str | None = None) -> DataFrame:
    """Load review CSV files with the declared schema into a compressed Parquet table at ``out``."""
    typed = read_review_csv(spark, csv_paths, null_value)
    typed.write.mode("overwrite").option("compression", compression).parquet(out)
    return spark.read.parquet(out)


SEARCH_REVIEWS_SQL = """
SELECT customer_id, review_date, review_rating, review_helpful_votes, product_id, product_title
FROM product_reviews
WHERE customer_id = 'A000000000000' AND product_title LIKE '%Ten%'
  AND review_date BETWEEN DATE '1998-01-01' AND DATE '1998-12-31'
"""


def find_reviews(reviews: DataFrame, customer_id: str, title_pattern: str, start: datetime.date,
                 end: datetime.date) -> DataFrame:
    """Reviews of one customer whose title matches a case-sensitive wildcard, in a date range."""
    return (reviews.where((F.col("customer_id") == customer_id) & F.col("product_title").like(title_pattern)
                          & F.col("review_date").between(F.lit(start), F.lit(end)))
            .select("customer_id", "review_date", "review_rating", "review_helpful_votes", "product_id",
                    "product_title"))


def search_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of customer A000000000000 with 'Ten' in the title during 1998."""
    return find_reviews(read_table(spark, data_dir, "product_reviews"), "A000000000000", "%Ten%",
                        datetime.date(1998, 1, 1), datetime.date(1998, 12, 31))


AVERAGE_RATING_BY_TITLE_SQL = """
SELECT product_title, avg(review_rating)::DOUBLE AS average_rating, count(*) AS reviews
FROM product_reviews WHERE year(review_date) = 1998
GROUP BY product_title ORDER BY average_rating DESC, product_title LIMIT 20
"""


def average_rating(reviews: DataFrame, year: int, k: int = 20) -> DataFrame:
    """The ``k`` titles with the highest mean rating in ``year``, ties by title."""
    start, end = datetime.date(year, 1, 1), datetime.date(year + 1, 1, 1)
    return (reviews.where((F.col("review_date") >= F.lit(start)) & (F.col("review_date") < F.lit(end)))
            .groupBy("product_title")
            .agg(F.avg("review_rating").cast("double").alias("average_rating"), F.count(F.lit(1)).alias("reviews"))
            .orderBy(F.desc("average_rating"), F.asc_nulls_first("product_title")).limit(k))


def average_rating_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best-rated product titles of 1998."""
    return average_rating(read_table(spark, data_dir, "product_reviews",
                                     ["product_title", "review_rating", "review_date"]), 1998)


PRODUCT_SUGGESTIONS_SQL = """
WITH likes AS (SELECT DISTINCT customer_id, product_id FROM product_reviews WHERE review_rating >= 4),
similar_products AS (SELECT DISTINCT product_id, suggested_id FROM (SELECT product_id, unnest(similar_product_ids) AS suggested_id FROM product_reviews)
                     WHERE suggested_id <> product_id),
supported AS (
  SELECT customer_id, suggested_id, count(*) AS support FROM likes JOIN similar_products USING (product_id)
  WHERE NOT EXISTS (SELECT 1 FROM product_reviews r WHERE r.customer_id = likes.customer_id AND r.product_id = suggested_id)
  GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY support DESC, suggested_id) AS INTEGER) AS rank,
       suggested_id, support
FROM supported QUALIFY rank <= 5
"""


def suggest_products(reviews: DataFrame, k: int = 5, liked_from: int = 4) -> DataFrame:
    """Up to ``k`` products for each customer that are listed as similar to products they rated ``liked_from`` or better.

    ``support`` counts those liked products; ties go to the smaller id. What a customer has reviewed is never suggested.
    Each side of the join is reduced to distinct pairs first, and Spark keeps only the ``k`` best rows of a customer
    in each task before it brings them together.
    """
    likes = reviews.where(F.col("review_rating") >= liked_from).select("customer_id", "product_id").distinct()
    similar = (reviews.select("product_id", F.explode("similar_product_ids").alias("suggested_id"))
               .where(F.col("suggested_id") != F.col("product_id")).distinct())
    known = reviews.select("customer_id", F.col("product_id").alias("suggested_id"))
    supported = (likes.join(similar, "product_id").groupBy("customer_id", "suggested_id").agg(F.count(F.lit(1)).alias("support"))
                 .join(known, ["customer_id", "suggested_id"], "left_anti"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("support"), "suggested_id")
    return (supported.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("customer_id", "rank", "suggested_id", "support"))


def product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for each customer, from the similar products of those they liked."""
    return suggest_products(read_table(spark, data_dir, "product_reviews",
                                       ["customer_id", "product_id", "review_rating", "similar_product_ids"]))
