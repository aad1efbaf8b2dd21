"""One answer, several ways: cube = grouping sets = stacked unions; star = normalised tables;
slices and dices are subsets of the cuboid; drill-down and roll-up sum back to it."""

import math

from pyspark.sql import functions as F

from starlathe.plans import rentals, sales
from starlathe.session import new_run_folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_null_key)


def test_cube_equals_grouping_sets(spark, odd):
    assert _rows(sales.revenue_cube_month_country(spark, odd)) == _rows(sales.revenue_grouping_sets(spark, odd))


def test_cube_equals_stacked_unions(spark, odd):
    levels = {0: "month_country", 1: "month", 2: "country", 3: "total"}
    cube = sales.revenue_cube_month_country(spark, odd).collect()
    expected = [(None if r.month is None or r.grouping_id & 2 else str(r.month), r.country, levels[r.grouping_id],
                 r.revenue) for r in cube]
    got = [tuple(r) for r in sales.revenue_union_subtotals(spark, odd).collect()]
    assert sorted(expected, key=_null_key) == sorted(got, key=_null_key)


def _null_key(row):
    return tuple((v is None, str(v)) for v in row)


def test_star_answers_like_normalised_tables(spark, tiny):
    star = rentals.build_rental_star(spark, tiny, new_run_folder(spark, "test_star"))
    assert _key_sorted(rentals.revenue_title_city_month_from_star(spark, star)) == \
        _key_sorted(rentals.revenue_title_city_month(spark, tiny))


def test_star_answers_like_normalised_tables_over_the_fact_grain(spark, odd):
    """A fact row needs a store, so line items whose supplier is unknown or has no nation
    drop out of the star; over the line items the fact keeps, both reports still agree."""
    star = rentals.build_rental_star(spark, odd, new_run_folder(spark, "test_star_odd"))
    lineitem = spark.read.parquet(f"{odd}/lineitem.parquet")
    stores = spark.read.parquet(star["dim_store"])
    kept = lineitem.join(stores, lineitem.l_suppkey == stores.store_id, "left_semi")
    normalised = rentals.build_revenue_title_city_month(
        kept, *(spark.read.parquet(f"{odd}/{t}.parquet") for t in ("orders", "customer", "nation", "part")))
    assert lineitem.count() > kept.count()
    assert _key_sorted(rentals.revenue_title_city_month_from_star(spark, star)) == _key_sorted(normalised)


def _key_sorted(df):
    return sorted((tuple((v is None, str(v)) for v in r) for r in df.collect()))


def test_sales_keys_are_dense_and_reference_dimensions(spark, odd):
    folder = new_run_folder(spark, "test_star_keys")
    star = rentals.build_rental_star(spark, odd, folder)
    fact = spark.read.parquet(star["fact_sales"])
    n = fact.count()
    keys = fact.agg(F.min("sales_key"), F.max("sales_key"), F.count_distinct("sales_key")).first()
    assert tuple(keys) == (1, n, n)
    for dim, key in (("dim_customer", "customer_key"), ("dim_movie", "movie_key"), ("dim_store", "store_key")):
        assert fact.join(spark.read.parquet(star[dim]), key, "left_anti").count() == 0
    rentals.append_fact_sales(spark, star["fact_sales"], fact.limit(5).drop("sales_key"))
    after = spark.read.parquet(star["fact_sales"]).agg(F.max("sales_key"), F.count_distinct("sales_key")).first()
    assert tuple(after) == (n + 5, n + 5)


def test_slice_and_dice_are_subsets_of_the_cuboid(spark, odd):
    cuboid = set(_rows(sales.revenue_cuboid(spark, odd)))
    sliced = _rows(sales.revenue_slice(spark, odd))
    diced = _rows(sales.revenue_dice(spark, odd))
    assert sliced and set(sliced) <= cuboid and all(r[1] == "PROMO" for r in sliced)
    assert set(diced) <= cuboid


def test_drill_down_and_roll_up_sum_back(spark, odd):
    cuboid = sales.revenue_cuboid(spark, odd)
    drill = sales.revenue_drill_down_segment(spark, odd).groupBy("day", "rating", "city").agg(
        F.sum("revenue").alias("revenue"))
    assert _key_sorted(drill) == _key_sorted(cuboid)
    by_city = cuboid.groupBy("day", "rating").agg(F.sum("revenue").alias("r"))
    by_country = sales.revenue_roll_up_country(spark, odd).groupBy("day", "rating").agg(F.sum("revenue").alias("r"))
    assert _key_sorted(by_city) == _key_sorted(by_country)


def _join_subtree(plan: str, node: str) -> list[str]:
    lines = plan.splitlines()
    start = next(i for i, line in enumerate(lines) if node in line)
    depth = len(lines[start]) - len(lines[start].lstrip(" :+-"))
    subtree = []
    for line in lines[start + 1:]:
        if len(line) - len(line.lstrip(" :+-")) <= depth:
            break
        subtree.append(line)
    return subtree
