"""Scheduled loads: partition replacement, backfills, appends, reloads and checked loads."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from starlathe.operators.loads import backfill, load_dimension, load_fact, load_period
from starlathe.operators.sinks import create_table_if_absent
from starlathe.plans import bikes
from starlathe.session import new_run_folder

ROWS = "id int, t timestamp_ntz"


def _rows(spark, *days):
    return spark.createDataFrame([(i, datetime.datetime(2026, m, d, 12)) for i, (m, d) in enumerate(days)], ROWS)


def test_period_load_replaces_only_its_month(spark):
    target = f"{new_run_folder(spark, 'test_period')}/t"
    load_period(_rows(spark, (2, 1), (2, 2)), datetime.date(2026, 2, 10), target)
    march = _rows(spark, (3, 1), (3, 2), (3, 3))
    first = load_period(march, datetime.date(2026, 3, 10), target).count()
    second = load_period(march, datetime.date(2026, 3, 10), target).count()
    stored = spark.read.parquet(target)
    assert (first, second) == (3, 3)
    assert stored.where("month = 2").count() == 2 and stored.count() == 5


def test_month_filter_reads_only_its_partition(spark):
    target = f"{new_run_folder(spark, 'test_prune')}/t"
    load_period(_rows(spark, (2, 1), (2, 2)), datetime.date(2026, 2, 10), target)
    load_period(_rows(spark, (3, 1)), datetime.date(2026, 3, 10), target)
    march = spark.read.parquet(target).where("year = 2026 AND month = 3")
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(month#" in plan, plan
    assert len(march.collect()) == 1
    scanned = march._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    assert scanned.apply("numFiles").value() == 1


def test_backfill_counts_every_month(spark):
    target = f"{new_run_folder(spark, 'test_backfill')}/t"
    rows = _rows(spark, (1, 5), (1, 6), (3, 1), (7, 1))
    report = [tuple(r) for r in backfill(rows, "t", datetime.date(2026, 1, 1), datetime.date(2026, 4, 1), target)
              .collect()]
    assert report == [(2026, 1, 2), (2026, 2, 0), (2026, 3, 1)]
    again = [tuple(r) for r in backfill(rows, "t", datetime.date(2026, 1, 1), datetime.date(2026, 4, 1), target)
             .collect()]
    assert again == report


def test_fact_appends_and_dimension_reloads(spark):
    folder = new_run_folder(spark, "test_loads")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, v string")
    create_table_if_absent(spark, "test_fact_t", rows.schema, f"{folder}/fact")
    create_table_if_absent(spark, "test_dim_t", rows.schema, f"{folder}/dim")
    for _ in range(2):
        load_fact(rows.select("v", "id"), "test_fact_t")
        load_dimension(rows, "test_dim_t")
    spark.catalog.refreshTable("test_fact_t")
    spark.catalog.refreshTable("test_dim_t")
    assert (spark.table("test_fact_t").count(), spark.table("test_dim_t").count()) == (6, 3)


def test_checked_trip_load_keeps_every_row(spark, odd):
    loaded = bikes.bike_trips_checked_load(spark, odd)
    raw = spark.read.parquet(f"{odd}/bike_trips.parquet")
    assert loaded.schema == raw.schema
    assert loaded.exceptAll(raw).count() == 0 and raw.exceptAll(loaded).count() == 0


def test_station_traffic_counts(spark):
    trips = spark.createDataFrame([(1, "A", 2), (2, "B", 1), (3, "C", 1), (1, "A2", 4)],
                                  "from_station_id long, from_station_name string, to_station_id long")
    got = sorted(tuple(r) for r in bikes.build_station_traffic(trips).collect())
    assert got == [(1, "A", 2, 2), (1, "A2", 2, 2), (2, "B", 1, 1)]


def test_row_load_numbers_plays_and_keeps_keys_unique(spark, odd):
    from pyspark.sql import functions as F

    from starlathe.plans import music
    events = music.read_log(spark, f"{odd}/listen_events.parquet")
    songs = music.read_songs(spark, f"{odd}/song_records.parquet")
    state = music.run_row_upsert_load(spark, events, songs, new_run_folder(spark, "row_loads"))
    plays = events.where(F.col("page") == "NextSong")
    n = plays.count()
    ids = state["songplays"].agg(F.min("songplay_id"), F.max("songplay_id"), F.count_distinct("songplay_id")).first()
    assert tuple(ids) == (1, n, n)
    times = state["time"]
    assert times.count() == times.select("start_time").distinct().count()
    assert times.count() == plays.select(music.start_time()).distinct().count()
    assert state["users"].count() == state["users"].select("user_id").distinct().count()


def test_scheduled_load_twice_doubles_only_the_fact(spark, tiny):
    import uuid

    from pyspark.sql import functions as F

    from starlathe.plans import music
    database, root = f"wh_{uuid.uuid4().hex[:8]}", new_run_folder(spark, "warehouse_twice")
    events = music.read_log(spark, f"{tiny}/listen_events.parquet")
    for month in (11, 12):
        events.where(F.col("source_file").contains(f"/2026/{month}/")).write.json(f"{root}/log/2026/{month}")
    music.read_songs(spark, f"{tiny}/song_records.parquet").write.json(f"{root}/catalog")
    counts = []
    for _ in range(2):
        report = music.run_scheduled_load(spark, f"{root}/log/{{year}}/{{month:02d}}", f"{root}/catalog", datetime.date(2026, 11, 15),
                                          database, f"{root}/tables")
        assert all(r.passed for r in report.collect())
        counts.append({t: spark.table(f"{database}.{t}").count() for t in ("songplays", "users", "songs", "artists", "time")})
    first, second = counts
    assert second["songplays"] == 2 * first["songplays"] > 0
    assert {k: v for k, v in second.items() if k != "songplays"} == {k: v for k, v in first.items() if k != "songplays"}
    assert spark.table(f"{database}.staging_events").where(~F.col("source_file").contains("/2026/11/")).count() == 0


def test_later_row_load_continues_from_the_stored_tables(spark, odd):
    from pyspark.sql import functions as F

    from starlathe.plans import music
    events = music.read_log(spark, f"{odd}/listen_events.parquet")
    songs = music.read_songs(spark, f"{odd}/song_records.parquet")
    month = F.coalesce(F.regexp_extract("source_file", r"(\d{4}/\d{2})/", 1), F.lit(""))
    latest = events.select(F.max(month)).first()[0]
    content = lambda tables, names: {t: sorted(map(repr, tables[t].collect())) for t in names}
    root = new_run_folder(spark, "row_loads")
    music.run_row_upsert_load(spark, events.where(month != latest), songs, root)
    parts = music.run_row_upsert_load(spark, events.where(month == latest), songs, root)
    whole = music.run_row_upsert_load(spark, events, songs, new_run_folder(spark, "row_loads"))
    keyed = ["songs", "artists", "time", "users"]
    before = content(parts, keyed)
    assert before == content(whole, keyed)
    plays = parts["songplays"].count()
    assert plays == whole["songplays"].count() == parts["songplays"].agg(F.max("songplay_id")).first()[0]
    # loading the last month again adds its plays and nothing else
    again = music.run_row_upsert_load(spark, events.where(month == latest), songs, root)
    added = events.where((month == latest) & (F.col("page") == "NextSong")).count()
    assert content(again, keyed) == before and added > 0
    assert again["songplays"].select("songplay_id").distinct().count() == plays + added


def test_users_keep_the_first_or_the_last_row_over_two_loads(spark):
    from starlathe.plans import music
    # made-up plays of two users over two daily files
    def day(n, *users):
        rows = [("NextSong", str(u), name, level, f"day{n}", i, 1, i) for i, (u, name, level) in enumerate(users)]
        return spark.createDataFrame(rows, "page string, userId string, firstName string, level string, source_file string, "
                                           "ts long, sessionId long, itemInSession long").selectExpr(
            "*", "'Li' AS lastName", "'F' AS gender")

    first, second = day(1, (1, "Ann", "free"), (1, "Ann", "paid")), day(2, (1, None, "free"), (2, "Bo", "free"))
    for load, expected in [(music.load_new_users, {1: ("Ann", "free"), 2: ("Bo", "free")}),
                           (music.overwrite_users, {1: (None, "free"), 2: ("Bo", "free")})]:
        root = new_run_folder(spark, "users_twice")
        load(spark, first, root)
        load(spark, second, root)
        assert {r.user_id: (r.first_name, r.level) for r in load(spark, second, root).collect()} == expected


def test_rows_of_a_broken_load_are_not_read(spark):
    from starlathe.operators.upserts import StoredTables
    rows = _rows(spark, (1, 1), (1, 2))
    root = new_run_folder(spark, "broken_load")
    tables = StoredTables(spark, root, {"t": rows.schema})
    tables.write({"t": rows})
    rows.write.parquet(f"{root}/t/load=2")  # written, but the load was never completed
    tables = StoredTables(spark, root, {"t": rows.schema})
    assert tables.read("t").count() == 2
    tables.write({"t": rows.limit(1)})
    assert tables.read("t").count() == 3


@pytest.mark.parametrize("update", [None, ["level"]])
def test_many_small_loads_equal_one_large_load(spark, update):
    from starlathe.operators.upserts import StoredTables
    rng = random.Random(8)
    rows = [(rng.choice([None, 1, 2, 3, 4, 5, 6]), rng.choice([None, "a", "b"]), f"l{i}", i) for i in range(60)]
    frame = lambda part: spark.createDataFrame(part, "id int, name string, level string, o int")
    schema = frame([]).drop("o").schema
    open_tables = lambda root, every: StoredTables(spark, root, {"t": schema}, changed={"t": (["id"], update)}, compact_every=every)
    whole = open_tables(new_run_folder(spark, "one_load"), 100)
    whole.write({"t": whole.changes("t", frame(rows), ["o"])})
    root = new_run_folder(spark, "small_loads")
    for start in range(0, 60, 10):
        small = open_tables(root, 4)  # the fourth load stores the merged table
        small.write({"t": small.changes("t", frame(rows[start:start + 10]), ["o"])})
    assert small.base == 4 and set(small.read("t").collect()) == set(whole.read("t").collect())
    changed = {r[0] for r in rows[50:]}
    assert {r.id for r in spark.read.parquet(f"{root}/t/load=6").collect()} == changed


def test_stored_cuboids_answer_without_the_facts(spark):
    from starlathe.operators.cuboids import CuboidLattice
    rng = random.Random(9)
    facts = [(rng.choice(["2026-01", "2026-02", None]), rng.choice([None, "x", "y"]), rng.randint(1, 30), rng.randint(1, 99)) for _ in range(500)]
    frame = lambda rows: spark.createDataFrame(rows, "month string, a string, b int, amount int")
    lattice = CuboidLattice(spark, new_run_folder(spark, "lattice"), [["a", "b"], ["a"]], "amount", "month")
    lattice.load(frame(facts))
    lattice.load(frame([("2026-03", "x", 1, 5), ("2026-02", "z", 1, 7)]))  # a new month, and one that is loaded again
    left = [f for f in facts if f[0] != "2026-02"] + [("2026-03", "x", 1, 5), ("2026-02", "z", 1, 7)]

    def sums(key, rows):
        found = {}
        for row in rows:
            found[key(row)] = found.get(key(row), 0) + row[3]
        return found

    assert lattice.covering(["a"]) == ("a",) and lattice.covering(["a", "b"]) == ("a", "b")
    assert {r.a: int(r.amount) for r in lattice.answer(["a"]).collect()} == sums(lambda f: f[1], left)
    january = lattice.answer(["b"], F.col("month") == "2026-01", ["month"])
    assert {r.b: int(r.amount) for r in january.collect()} == sums(lambda f: f[2], [f for f in left if f[0] == "2026-01"])
    assert all("/a/" in path for path in lattice.answer(["a"]).inputFiles())
    with pytest.raises(ValueError):
        lattice.answer(["c"])


def test_active_members_of_days_that_arrive_in_parts(spark):
    from starlathe.operators.day_members import active_members, add_days
    rng = random.Random(10)
    day = lambda i: datetime.date(2026, 1, 1) + datetime.timedelta(days=i)
    seen = [(day(rng.choice([0, 1, 2, 9, 10])), f"m{rng.randint(1, 40)}") for _ in range(200)] + [(None, "m1"), (day(3), None)]
    root = new_run_folder(spark, "members")
    for part in (seen[:70], seen[70:150], seen[60:]):
        add_days(spark, root, spark.createDataFrame(part, "day date, member string"))
    found = {r[0]: tuple(r[1:]) for r in active_members(spark, root, (1, 3, 8)).collect()}
    count = lambda at, span: len({m for d, m in seen if d and m and day(at - span) < d <= day(at)})
    assert found == {day(i): (count(i, 1), count(i, 3), count(i, 8)) for i in range(11)}
    assert active_members(spark, new_run_folder(spark, "nobody"), (1,)).count() == 0


def test_files_delivered_again_replace_only_their_own_rows(spark):
    from starlathe.operators.deliveries import load_delivery, read_staged
    frame = lambda files: spark.createDataFrame([(f, v) for f, values in files.items() for v in values], "file string, v double")
    root = new_run_folder(spark, "deliveries")
    stored = lambda: sorted((r.file or "", r.v) for r in read_staged(spark, root, frame({"a": [1.0]}).schema).collect())
    parts = lambda: {f for f in read_staged(spark, root, frame({"a": [1.0]}).schema).inputFiles() if "_of=same" in f or "_of=absent" in f}
    load_delivery(frame({"same": [1.0, 1.0, 2.0], "longer": [1.0], "absent": [5.0], None: [7.0]}), "file", root)
    before = parts()
    second = frame({"same": [2.0, 1.0, 1.0], "longer": [1.0, 1.0], "fresh": [3.0], None: [8.0]})
    report = {tuple(r) for r in load_delivery(second, "file", root).collect()}
    assert report == {("same", "unchanged", 3, 3), ("longer", "replaced", 1, 2), ("fresh", "new", 0, 1), (None, "replaced", 1, 1)}
    rows = sorted([("same", 1.0), ("same", 1.0), ("same", 2.0), ("longer", 1.0), ("longer", 1.0), ("absent", 5.0), ("fresh", 3.0), ("", 8.0)])
    assert stored() == rows and parts() == before
    assert {r.action for r in load_delivery(second, "file", root).collect()} == {"unchanged"} and stored() == rows


def test_duration_facts_are_replaced_by_the_next_run(spark):
    # made-up trips
    for trips in ([(1, 60), (2, 30)], [(3, 10)]):
        facts = bikes.save_duration_facts(spark.createDataFrame(trips, "bikeid int, tripduration int"), "duration_facts_twice")
        assert {r.bikeid for r in facts.collect()} == {b for b, _ in trips}
    assert spark.table("duration_facts_twice").count() == 1


def test_reset_tables_empties_and_is_safe_to_repeat(spark, tiny):
    import uuid

    from starlathe.operators.sinks import insert_by_name, reset_tables
    nation = spark.read.parquet(f"{tiny}/nation.parquet")
    namespace, root = f"reset_{uuid.uuid4().hex[:8]}", new_run_folder(spark, "reset_tables")
    specs = {"nation": (nation.schema, f"{root}/nation")}
    reset_tables(spark, namespace, specs)
    insert_by_name(nation, f"{namespace}.nation")
    assert spark.table(f"{namespace}.nation").count() == nation.count()
    reset_tables(spark, namespace, specs)
    reset_tables(spark, namespace, specs)
    assert spark.table(f"{namespace}.nation").count() == 0
    insert_by_name(nation.select(*reversed(nation.columns)), f"{namespace}.nation")
    assert sorted(tuple(r) for r in spark.table(f"{namespace}.nation").collect()) == \
        sorted(tuple(r) for r in nation.collect())


def test_a_month_without_rows_is_emptied_and_can_come_first(spark):
    target = f"{new_run_folder(spark, 'emptied')}/t"
    none = _rows(spark, (2, 1)).limit(0)
    assert load_period(none, datetime.date(2026, 2, 10), target).count() == 0
    load_period(_rows(spark, (2, 1), (2, 2)), datetime.date(2026, 2, 10), target)
    load_period(_rows(spark, (3, 1)), datetime.date(2026, 3, 10), target)
    assert load_period(none, datetime.date(2026, 2, 10), target).count() == 0
    assert load_period(_rows(spark, (3, 1)), datetime.date(2026, 3, 10), target).count() == 1


def test_rebuilt_warehouse_is_the_same_after_a_second_run(spark, odd):
    import uuid

    from pyspark.sql import functions as F

    from starlathe.plans import music
    root, database = new_run_folder(spark, "rebuild"), f"rebuild_{uuid.uuid4().hex[:8]}"
    for table in ("listen_events", "song_records"):
        rows = spark.read.parquet(f"{odd}/{table}.parquet")
        rows.select(F.to_json(F.struct(*rows.columns)).alias("value")).write.text(f"{root}/{table}")
    runs = [[tuple(r) for r in music.rebuild_warehouse(spark, f"{root}/listen_events", f"{root}/song_records", database,
                                                       f"{root}/tables").drop("songplay_id").collect()] for _ in range(2)]
    assert runs[0] and sorted(map(str, runs[0])) == sorted(map(str, runs[1]))
    stored = {name: spark.table(f"{database}.{name}") for name in ("songplays", "users", "songs", "artists", "time")}
    assert stored["songplays"].select("songplay_id").distinct().count() == len(runs[1])
    assert stored["time"].count() == stored["songplays"].select("start_time").distinct().count()
    for name, build in (("users", music.dim_users), ("songs", music.dim_songs), ("artists", music.dim_artists)):
        wanted = build(spark, odd)
        assert stored[name].exceptAll(wanted).count() == wanted.exceptAll(stored[name]).count() == 0
