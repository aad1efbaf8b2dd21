"""Column functions on hand-picked values."""

import datetime
import hashlib
import html

from pyspark.sql import functions as F

from starlathe.functions.text import annotate_tokens, tokens, unescape_html
from starlathe.functions.time import date_key, parse_coordinate, sas_to_date, weekday_number, zulu_to_epoch
from starlathe.functions.values import cents, hash_key, nan_to_null


def test_sas_dates(spark):
    df = spark.createDataFrame([(0.0,), (20545.0,), (None,), (20545.7,)], "d double")
    assert [r[0] for r in df.select(sas_to_date("d")).collect()] == [
        datetime.date(1960, 1, 1), datetime.date(2016, 4, 1), None, datetime.date(2016, 4, 1)]


def test_weekday_conventions_and_date_key_on_a_sunday(spark):
    df = spark.createDataFrame([(datetime.date(2023, 1, 1),), (datetime.date(2017, 2, 15),)], "d date")
    row = df.select(*[weekday_number("d", c).alias(c) for c in ("monday0", "sunday1", "sunday0", "iso")],
                    date_key("d").alias("k"), F.weekofyear("d").alias("w")).collect()
    assert tuple(row[0]) == (6, 1, 0, 7, 20230101, 52)
    assert row[1].k == 20170215


def test_coordinates_and_zulu_times(spark):
    df = spark.createDataFrame([("45.12N", "93.20W", "2021-03-28", "15:00:00Z"), ("0.5S", "1E", "bad", "x"),
                                (None, "12.0 E", None, None)], "a string, b string, d string, t string")
    rows = df.select(parse_coordinate("a"), parse_coordinate("b"), zulu_to_epoch("d", "t")).collect()
    assert tuple(rows[0]) == (45.12, -93.2, 1616943600)
    assert tuple(rows[1]) == (-0.5, 1.0, None)
    assert tuple(rows[2]) == (None, 12.0, None)


def test_entities_are_decoded_once(spark):
    # made-up snippets of forum markup
    texts = ["a &amp;lt;b&amp;gt; &#x27;q&#x27; &#39;r&#39; &quot;s&quot; &#x2F;", "plain <p>text</p>", None, "&bogus; &amp;"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(unescape_html("t")).collect()]
    assert got == [html.unescape(t) if t is not None else None for t in texts]
    assert got[0].startswith("a &lt;b&gt;")


def test_values(spark):
    df = spark.createDataFrame([(1.005, float("nan"), 7, "2024-01-01 00:00:00"), (2.675, 1.5, None, "x")],
                               "x double, y double, s long, t string")
    rows = df.select(cents("x").cast("string"), nan_to_null("y"), hash_key("s", "t")).collect()
    assert [r[0] for r in rows] == ["1.01", "2.68"]
    assert rows[0][1] is None and rows[1][1] == 1.5
    assert rows[0][2] == hashlib.md5(b"72024-01-01 00:00:00").hexdigest()
    assert rows[1][2] is None


def test_tokens_and_tags(spark):
    df = spark.createDataFrame([("  Ann met\tBob's  dogs\nin Paris ",), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    assert got == [["Ann", "met", "Bob's", "dogs", "in", "Paris"], None, []]


def test_proper_noun_tags(spark):
    # made-up sentences
    text = "Yesterday Ann met Bob's dogs in Paris. They and I saw the Beatles! Nice v2.0 by Node.js? So the Boss said."
    df = spark.createDataFrame([(text,), (None,), ("",)], "t string")
    tags = [r[0] for r in df.select(annotate_tokens("t")).collect()]
    assert [(t.metadata["word"], t.result) for t in tags[0] if t.result != "NN"] == [
        ("Ann", "NNP"), ("Bob's", "NNP"), ("Paris", "NNP"), ("Beatles", "NNPS"), ("Node", "NNP"), ("Boss", "NNP")]
    assert [t.metadata["word"] for t in tags[0]][:4] == ["Yesterday", "Ann", "met", "Bob's"] and tags[1:] == [[], []]


def test_python_functions_as_expressions(spark):
    from pyspark.sql import functions as F

    from starlathe.functions.udfs import map_rows, map_to_columns, udf_map, udf_scalar
    df = spark.createDataFrame([(1, "a=1;b=2"), (2, "b=3"), (3, None)], "id int, kv string")
    doubled = udf_scalar(lambda x: None if x is None else x * 2, "int")
    assert [r[0] for r in df.orderBy("id").select(doubled("id")).collect()] == [2, 4, 6]
    as_text = udf_scalar(lambda x: f"#{x}")
    assert df.select(as_text("id")).schema[0].dataType.simpleString() == "string"
    pairs = udf_map(lambda s: None if s is None else dict(p.split("=") for p in s.split(";")))
    wide = map_to_columns(df.withColumn("m", pairs("kv")), "m", ["a", "b"]).orderBy("id")
    assert [(r.id, r.a, r.b) for r in wide.collect()] == [(1, "1", "2"), (2, None, "3"), (3, None, None)]
    mapped = map_rows(df, lambda r: {"id": r["id"], "n": 0 if r["kv"] is None else len(r["kv"])}, "id int, n int")
    assert sorted(tuple(r) for r in mapped.collect()) == [(1, 7), (2, 3), (3, 0)]
    assert mapped.where(F.col("n") > 0).count() == 2
    swapped = map_rows(df, lambda r: {"n": r["id"] * 10, "id": r["id"]}, "id int, n int")
    assert sorted(tuple(r) for r in swapped.collect()) == [(1, 10), (2, 20), (3, 30)]


def test_sql_over_views_and_registered_functions(spark):
    from starlathe.operators.views import register_sql_function, sql_over_views
    df = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "k int, v int")
    register_sql_function(spark, "twice", "x INT", "INT", "x * 2")
    big = sql_over_views(spark, {"t": df}, "SELECT k, twice(v) AS w FROM t WHERE v > 10")
    on_view = sql_over_views(spark, {"big": big}, "SELECT sum(w) AS s FROM big")
    assert on_view.first().s == 100
    # replacing a view later does not change an analysed result
    spark.createDataFrame([(9, 9)], "k int, v int").createOrReplaceTempView("t")
    assert sorted(r.w for r in big.collect()) == [40, 60]


def test_whole_numbers_blanks_and_named_parts(spark):
    import datetime

    from pyspark.sql import functions as F

    from starlathe.functions.time import date_parts, utc_clock
    from starlathe.functions.values import blank_to_null, whole_number
    df = spark.createDataFrame([("12.9",), ("-1.5",), ("9007199254740993",), ("x",), (" ",), (None,)], "t string")
    got = [tuple(r) for r in df.select(whole_number("t"), blank_to_null("t")).collect()]
    assert got == [(12, "12.9"), (-2, "-1.5"), (9007199254740993, "9007199254740993"), (None, "x"),
                   (None, None), (None, None)]
    stamp = spark.createDataFrame([(datetime.datetime(2026, 3, 1, 23, 30),)], "d timestamp_ntz")
    parts = stamp.select(*date_parts(F.col("d"), {"h": "hour", "doy": "day_of_year", "q": "quarter",
                                                   "wd": "weekday_iso"})).first()
    assert tuple(parts) == (23, 60, 1, 7)
    epoch = spark.createDataFrame([(1700000000,)], "s long").select(F.timestamp_seconds("s").alias("ts"))
    assert epoch.select(*date_parts(utc_clock("ts"), {"h": "hour"})).first()[0] == 22


def test_datetime_text_parses_or_gives_null(spark):
    import datetime

    from starlathe.functions.time import parse_datetime
    df = spark.createDataFrame([("2026-11-03T14:05:09",), ("2026-11-03",), ("03/11/2026 14:05",), ("junk",)], "t string")
    iso = [r[0] for r in df.select(parse_datetime("t")).collect()]
    assert iso[:2] == [datetime.datetime(2026, 11, 3, 14, 5, 9), datetime.datetime(2026, 11, 3)]
    assert iso[3] is None
    custom = [r[0] for r in df.select(parse_datetime("t", "dd/MM/yyyy HH:mm", as_date=True)).collect()]
    assert custom == [None, None, datetime.date(2026, 11, 3), None]


def test_build_session_applies_the_library_settings(spark):
    from starlathe.session import SESSION_CONF, build_session
    session = build_session()
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql."):
            assert session.conf.get(key) == value, key
