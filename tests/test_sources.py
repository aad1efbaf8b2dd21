"""File readers: declared schemas are checked against the file, never laid over it blindly."""

import pytest
from pyspark.sql import types as T

from starlathe.session import new_run_folder

SCHEMA = T.StructType([T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
                       T.StructField("total_population", T.IntegerType())])


def _write(spark, folder, header, rows):
    text = [header] + rows
    spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.text(folder)


def _lines(spark, folder, lines, compression=None):
    writer = spark.createDataFrame([(t,) for t in lines], "value string").coalesce(1).write
    if compression:
        writer = writer.option("compression", compression)
    writer.text(folder)


# made-up event records; the second spells its keys in another case and quotes its numbers
EVENTS = ['{"userId": "7", "sessionId": 3, "ts": 1700000000123, "page": "Home"}',
          '{"USERID": "8", "SessionId": "4", "TS": "1700000000456", "extra": 1}']
EVENT_SCHEMA = T.StructType([T.StructField("userId", T.StringType()), T.StructField("sessionId", T.LongType()),
                             T.StructField("ts", T.LongType()), T.StructField("page", T.StringType())])


def test_parquet_write_replaces_the_table(spark):
    from starlathe.operators.sinks import write_parquet
    path = f"{new_run_folder(spark, 'parquet_replace')}/t"
    write_parquet(spark.range(5), path, compression="zstd")
    write_parquet(spark.range(3), path, compression="zstd")
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2]


def test_identical_lines_are_counted_exactly(spark):
    from starlathe.plans.reports import count_lines
    folder = new_run_folder(spark, "count_lines")
    _lines(spark, f"{folder}/a", ["Song A", "Song A", "song a", " Song A"], compression="gzip")
    _lines(spark, f"{folder}/b", ["Song A", ""])
    got = {r.line: r.occurrences for r in count_lines(spark, f"{folder}/*").collect()}
    assert got == {"Song A": 3, "song a": 1, " Song A": 1, "": 1}


def test_event_csv_parts_have_a_quoted_header_and_read_back_whole(spark, tiny):
    import glob

    from starlathe.plans import music
    events = music.read_log(spark, f"{tiny}/listen_events.parquet").repartition(4)
    out = f"{new_run_folder(spark, 'events_csv')}/csv"
    back = music.consolidate_events(events, out)
    files = glob.glob(out.replace("file:", "") + "/*.csv")
    assert len(files) == 4
    for file in files:
        with open(file, encoding="utf-8") as handle:
            header = handle.readline().strip()
        assert header.split(",")[0] == '"artist"' and header.count('"') == 2 * len(music.EVENT_CSV_COLUMNS)
    named = events.where("artist IS NOT NULL AND artist <> ''").select(*music.EVENT_CSV_COLUMNS)
    assert back.exceptAll(named).count() == 0 and named.exceptAll(back).count() == 0 and back.count() > 10


def test_written_columns_show_what_is_stored(spark):
    from starlathe.plans import music
    out = new_run_folder(spark, "wrong_star")
    for table in music.STAR_COLUMNS:
        spark.createDataFrame([("x", "1")], "wrong string, year string").write.parquet(f"{out}/{table}")
    rows = {(r.table_name, r.column_name): r.data_type for r in music.written_columns(spark, out).collect()}
    assert rows["songs", "wrong"] == rows["songs", "year"] == "string" and len(rows) == 2 * len(music.STAR_COLUMNS)


def test_profile_of_a_delimited_file_by_its_values(spark):
    from starlathe.plans.reports import file_profile, profile_text
    folder = new_run_folder(spark, "profile")
    # made-up values: numbers in several spellings, a word on the last line, missing ones
    _write(spark, folder, "a,b,c,d.e,f", ["7,1.5,1,,x", "07,-0,2,,X", "+7.0,0,2,NaN, x", "-7,1.50,LAND,,NA"])
    got = [tuple(r) for r in file_profile(spark, folder).orderBy("position").collect()]
    assert got == [("a", 1, "integer", 4, 2), ("b", 2, "double", 4, 2), ("c", 3, "string", 4, 3), ("d.e", 4, "string", 0, 0),
                   ("f", 5, "string", 4, 4)]
    assert [r["filled"] for r in profile_text(spark.createDataFrame([], "a string, b string")).collect()] == [0, 0]


def test_inventory_lists_files_and_folders_of_parts(spark):
    from starlathe.plans.reports import file_inventory
    root = f"{new_run_folder(spark, 'inventory')}/input"
    lines = spark.createDataFrame([(f'{{"n": {i}}}',) for i in range(10)], "value string")
    lines.repartition(3).write.text(f"{root}/2026/a b+c.json")
    lines.limit(0).write.text(f"{root}/2026/none.json")
    found = {r["path"]: (r["size_bytes"], r["records"]) for r in file_inventory(spark, root).collect()}
    assert found.pop("2026/a b+c.json") == (90, 10)
    assert set(found.values()) <= {(0, 0)}
