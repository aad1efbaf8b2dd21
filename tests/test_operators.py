"""Row operators against brute-force versions on small rows built here, odd rows included."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from starlathe.operators.rows import count_flags_at_or_after, dense_number, number_in_key, pick_by_key, previous_row
from starlathe.operators.upserts import insert_ignore, upsert_columns, upsert_last
from starlathe.session import scoped_conf


def test_pick_by_key_keeps_a_whole_row_including_nulls(spark):
    df = spark.createDataFrame([(1, 3, "c", None), (1, 1, None, "x"), (1, 2, "b", "y"), (2, 5, "e", "z"), (3, None, "n", "n")],
                               "k int, o int, a string, b string")
    first = {r.k: (r.a, r.b) for r in pick_by_key(df, ["k"], ["o"]).collect()}
    last = {r.k: (r.a, r.b) for r in pick_by_key(df, ["k"], ["o"], last=True).collect()}
    assert first == {1: (None, "x"), 2: ("e", "z"), 3: ("n", "n")}
    assert last == {1: ("c", None), 2: ("e", "z"), 3: ("n", "n")}


def test_dense_number_matches_sorting_with_ties_and_a_hot_value(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2, 3]) if i % 3 else 7, f"v{i % 11}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b string, id int")
    numbered = dense_number(df, ["a", "b"], "n", start=10).collect()
    assert sorted(r.n for r in numbered) == list(range(10, 10 + len(rows)))
    ordered = sorted(numbered, key=lambda r: r.n)
    keys = [((r.a is not None, r.a or 0), r.b) for r in ordered]
    assert keys == sorted(keys)


def test_dense_number_of_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert dense_number(df, ["a"], "n").collect() == []


def test_numbers_in_a_key_that_fills_most_partitions(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, "a", "b"]) if i % 10 == 0 else "hot", rng.randint(0, 40), i) for i in range(5000)]
    with scoped_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):  # small partitions stay apart
        numbered = number_in_key(spark.createDataFrame(rows, "k string, o int, id int"), ["k"], ["o"], "n", start=0)
        tasks = numbered.where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    by_key = {}
    for r in numbered.collect():
        by_key.setdefault(r.k, []).append((r.n, r.o))
    assert sum(map(len, by_key.values())) == 5000 and len(tasks) > 4 and max(t[1] for t in tasks) < 1500
    for found in by_key.values():
        found.sort()
        assert [n for n, _ in found] == list(range(len(found))) and [o for _, o in found] == sorted(o for _, o in found)
    assert number_in_key(spark.createDataFrame([], "k string, o int"), ["k"], ["o"], "n").count() == 0


def _brute_flags(rows, rows_order):
    out = {}
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    for user, rs in by_user.items():
        if rows_order:
            ranked = sorted(rs, key=lambda r: (-r[1], -r[2]))
            seen = 0
            for r in ranked:
                seen += r[3]
                out[r[2]] = seen
        else:
            for r in rs:
                out[r[2]] = sum(x[3] for x in rs if x[1] >= r[1])
    return out


@pytest.mark.parametrize("rows_order", [False, True])
def test_flag_counts_match_a_full_window(spark, rows_order):
    rng = random.Random(5)
    # user "hot" holds most rows; timestamps repeat so ties occur
    rows = [("hot" if i % 4 else f"u{i % 7}", rng.randrange(0, 20_000_000, 250_000), i, int(rng.random() < 0.2))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "user string, ts long, id long, flag int")
    order = [F.desc("ts"), F.desc("id")] if rows_order else None
    got = count_flags_at_or_after(df, ["user"], "ts", F.col("flag") == 1, "n", F.floor(F.col("ts") / 3_600_000),
                                  rows_order=order)
    assert {r.id: r.n for r in got.collect()} == _brute_flags(rows, rows_order)


def test_flag_counts_equal_spark_window(spark):
    rows = [("a", 10, 1, 0), ("a", 10, 2, 1), ("a", 5, 3, 0), ("a", 20, 4, 1), ("b", 1, 5, 1)]
    df = spark.createDataFrame(rows, "user string, ts long, id long, flag int")
    w = Window.partitionBy("user").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, 0)
    want = {r.id: r.n for r in df.withColumn("n", F.sum("flag").over(w)).collect()}
    got = count_flags_at_or_after(df, ["user"], "ts", F.col("flag") == 1, "n", F.col("ts") % 1 + F.floor(F.col("ts") / 7))
    assert {r.id: r.n for r in got.collect()} == want


def test_keyed_loads_follow_their_conflict_rules(spark):
    # one user arrives as (Ann, free) and then as (Anne, paid)
    target = spark.createDataFrame([(1, "Ann", "free")], "id int, name string, level string")
    batch = spark.createDataFrame([(1, "Anne", "paid", 1), (2, "Bo", "free", 1), (2, "Bob", "paid", 2)],
                                  "id int, name string, level string, o int")
    ignore = {r.id: (r.name, r.level) for r in insert_ignore(target, batch, ["id"], ["o"]).collect()}
    update = {r.id: (r.name, r.level) for r in upsert_columns(target, batch, ["id"], ["level"], ["o"]).collect()}
    last = {r.id: (r.name, r.level) for r in upsert_last(target, batch, ["id"], ["o"]).collect()}
    assert ignore == {1: ("Ann", "free"), 2: ("Bo", "free")}
    assert update == {1: ("Ann", "paid"), 2: ("Bo", "paid")}
    assert last == {1: ("Anne", "paid"), 2: ("Bob", "paid")}
    again = insert_ignore(insert_ignore(target, batch, ["id"], ["o"]), batch, ["id"], ["o"])
    assert sorted(again.collect()) == sorted(insert_ignore(target, batch, ["id"], ["o"]).collect())


def test_previous_row_equals_a_lag_over_the_whole_key(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 7}"  # one key holds two thirds of the rows
        level = rnd.choice(["free", "paid", None])
        rows.append((key, rnd.randrange(0, 50_000), i, level))
    df = spark.createDataFrame(rows, "k string, t bigint, seq int, level string")
    got = previous_row(df, ["k"], ["t", "seq"], ["level"], "before", F.floor(F.col("t") / 997))
    want = df.withColumn("before", F.lag(F.struct("level")).over(Window.partitionBy("k").orderBy("t", "seq")))

    def key(r):
        return (r.k, r.t, r.seq, r.level, None if r.before is None else (r.before.level,))
    assert sorted(map(key, got.collect()), key=str) == sorted(map(key, want.collect()), key=str)
    assert got.where(F.col("before").isNull()).count() == 8


def test_first_normal_form_positions_of_a_basket_with_repeats(spark):
    from starlathe.plans.baskets import first_normal_form
    # made-up baskets: basket 1 repeats item 7 twenty-five times around two other items
    lines = [(1, 3)] + [(1, 7)] * 25 + [(1, 9), (2, None), (2, 4), (2, 4)]
    lineitem = spark.createDataFrame(lines, "l_orderkey bigint, l_partkey bigint")
    headers = spark.createDataFrame([(1, "a", "c1", 2026), (2, "b", "c2", 2026)],
                                    "transaction_id bigint, customer_name string, cashier_name string, year int")
    got = sorted((r.transaction_id, r.position, r.item_id) for r in first_normal_form(headers, lineitem).collect())
    want = []
    for basket in (1, 2):
        items = sorted((i for b, i in lines if b == basket), key=lambda i: (i is not None, i or 0))
        want += [(basket, p, i) for p, i in enumerate(items, start=1)]
    assert got == want


def test_keyed_lookup_reads_one_bucket(spark):
    import uuid

    from starlathe.operators.sinks import build_query_table
    from starlathe.plans.music import session_item
    from starlathe.session import new_run_folder
    rows = [(s, i, f"artist{s % 5}", f"song{i}", float(i)) for s in range(40) for i in range(6)]
    df = spark.createDataFrame(rows, "session_id bigint, item_in_session bigint, artist string, song string, "
                                     "length double")
    name = f"session_items_{uuid.uuid4().hex[:8]}"
    table = build_query_table(df, name, new_run_folder(spark, "lookup"), ["session_id"], ["item_in_session"],
                              buckets=8)
    hit = session_item(table, 17, 4)
    plan = hit._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 1 out of 8" in plan, plan
    assert [(r.artist, r.song, r.length) for r in hit.collect()] == [("artist2", "song4", 4.0)]


def test_bucketed_write_splits_a_hot_key_over_several_files(spark):
    import collections
    import glob
    import re
    import uuid

    from starlathe.operators.sinks import build_query_table
    from starlathe.session import new_run_folder, scoped_conf
    rows = [(0 if i % 3 == 0 else i, i, "x" * 50) for i in range(30000)]  # key 0 holds a third of the rows
    df = spark.createDataFrame(rows, "k bigint, i bigint, pad string")

    def files_per_bucket(path):
        names = glob.glob(path.replace("file:", "") + "/*.parquet")
        return collections.Counter(re.search(r"_(\d{5})\.c\d{3}", n).group(1) for n in names)

    plain = f"{new_run_folder(spark, 'bucket_files')}/t"
    build_query_table(df, f"t_{uuid.uuid4().hex[:8]}", plain, ["k"], ["i"], buckets=8)
    assert set(files_per_bucket(plain).values()) == {1}
    split = f"{new_run_folder(spark, 'bucket_files')}/t"
    with scoped_conf(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        table = build_query_table(df, f"t_{uuid.uuid4().hex[:8]}", split, ["k"], ["i"], buckets=8)
    hot_bucket = spark.range(1).select(F.pmod(F.hash(F.lit(0).cast("bigint")), F.lit(8))).first()[0]
    assert files_per_bucket(split)[f"{hot_bucket:05d}"] > 1
    assert table.where(F.col("k") == 0).count() == 10000


def test_composite_key_lookup_reads_one_bucket(spark):
    import uuid

    from starlathe.operators.sinks import build_query_table
    from starlathe.plans.music import session_playlist
    from starlathe.session import new_run_folder
    rows = [(u, s, i, f"artist{u}", f"song{i}", "first", "last") for u in range(12) for s in range(5) for i in range(4)]
    df = spark.createDataFrame(rows, "user_id int, session_id bigint, item_in_session bigint, artist string, "
                                     "song string, first_name string, last_name string")
    table = build_query_table(df, f"user_sessions_{uuid.uuid4().hex[:8]}", new_run_folder(spark, "lookup2"),
                              ["user_id", "session_id"], ["item_in_session"], buckets=8)
    hit = session_playlist(table, 3, 2)
    assert [(r.item_in_session, r.artist) for r in hit.collect()] == [(i, "artist3") for i in range(4)]
    assert hit.columns == df.columns
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(hit._jdf.queryExecution(), "formatted")
    assert "SelectedBucketsCount: 1 out of 8" in text, text


def test_dense_index_is_gap_free_over_many_partitions(spark):
    from starlathe.operators.rows import dense_index
    df = spark.range(0, 5000).repartition(7).withColumn("v", F.col("id") % 3)
    keys = [r.k for r in dense_index(df, "k", start=11).collect()]
    assert sorted(keys) == list(range(11, 11 + 5000))
    assert dense_index(spark.range(0), "k").collect() == []


def test_roots_of_long_chains_and_circles(spark):
    from starlathe.operators.hierarchy import find_roots
    chain = [(i, i - 1) for i in range(1, 41)]  # 0 is no item, so 1 is the root
    circle = [(100, 101), (101, 102), (102, 100), (103, 100), (200, 200)]
    items = spark.createDataFrame([*chain, *circle, (300, None)], "item long, up long")
    found = {r["id"]: (r["root"], r["depth"]) for r in find_roots(items, F.col("item"), F.col("up")).collect()}
    assert found == {**{i: (1, i - 1) for i in range(1, 41)}, 300: (300, 0)}
    assert find_roots(items.limit(0), F.col("item"), F.col("up")).count() == 0
