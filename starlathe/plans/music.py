"""Music-service star: the activity log and song catalog turned into songplays, users, songs,
artists and time, loaded three ways (lake rebuild, scheduled warehouse load, keyed upserts),
plus staging, audits and keyed query tables.

A play is a log event whose ``page`` is ``NextSong``. A play matches a catalog song when
``song = title``, ``artist = artist_name`` and ``length = duration`` compared as
``decimal(18,5)``, exactly; among several matches the smallest ``song_id`` wins, so a play
never multiplies. Times are UTC and keep milliseconds.
"""

from __future__ import annotations

import datetime
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.functions.time import epoch_to_timestamp, utc_clock, weekday_number
from starlathe.functions.values import hash_key
from starlathe.operators.loads import load_dimension, load_fact, load_period, stage
from starlathe.operators.lookups import lookup_first
from starlathe.operators.quality import (check_has_rows, check_keys, check_references, check_written_rows, counted,
                                         raise_on_failure)
from starlathe.operators.rows import dense_number, pick_by_key
from starlathe.operators.sinks import (PARTITIONED_WRITE_CONF, build_query_table, create_table_if_absent,
                                       insert_by_name, key_lookup, reset_database, reset_tables, write_csv,
                                       write_partitioned)
from starlathe.operators.upserts import StoredTables, insert_ignore_rows
from starlathe.session import new_run_folder, run_together, scoped_conf
from starlathe.sources.files import json_by_name, read_csv_typed, read_json_by_name, read_json_by_paths
from starlathe.sources.tables import table_path

PLAY = "NextSong"
DURATION = "decimal(18,5)"

# Raw activity log, one JSON object per event.
LOG_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()), T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()), T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.LongType()), T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()), T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()), T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()), T.StructField("song", T.StringType()),
    T.StructField("status", T.LongType()), T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()), T.StructField("userId", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

# Song catalog, one JSON object per song file.
SONG_SCHEMA = T.StructType([
    T.StructField("num_songs", T.LongType()), T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()), T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()), T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()), T.StructField("year", T.LongType()),
])

# Column definitions of the five star tables, in table order.
STAR_COLUMNS = {
    "songplays": [("songplay_id", "string"), ("start_time", "timestamp"), ("user_id", "int"), ("level", "string"),
                  ("song_id", "string"), ("artist_id", "string"), ("session_id", "bigint"), ("location", "string"),
                  ("user_agent", "string"), ("year", "int"), ("month", "int")],
    "users": [("user_id", "int"), ("first_name", "string"), ("last_name", "string"), ("gender", "string"),
              ("level", "string")],
    "songs": [("song_id", "string"), ("title", "string"), ("artist_id", "string"), ("year", "int"),
              ("duration", DURATION)],
    "artists": [("artist_id", "string"), ("name", "string"), ("location", "string"), ("latitude", "double"),
                ("longitude", "double")],
    "time": [("start_time", "timestamp"), ("hour", "int"), ("day", "int"), ("week", "int"), ("month", "int"),
             ("year", "int"), ("weekday", "int")],
}
STAR_PARTITIONS = {"songplays": ["year", "month"], "songs": ["year", "artist_id"], "time": ["year", "month"]}
FILE_ORDER = ["source_file", "ts", "sessionId", "itemInSession"]
# Write order of plays, with the play's own values breaking ties among differing rows.
PLAY_ORDER = FILE_ORDER + ["song", "artist", "length"]


def star_schema(table: str) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"{n} {t}" for n, t in STAR_COLUMNS[table]))


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The activity log read with its declared schema (never inferred)."""
    return spark.read.schema(LOG_SCHEMA).format(fmt).load(path)


def read_songs(spark: SparkSession, path: str, fmt: str = "parquet", recursive: bool = False) -> DataFrame:
    """The song catalog read with its declared schema; ``recursive`` walks a folder tree."""
    reader = spark.read.schema(SONG_SCHEMA).format(fmt)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "listen_events"))


def _songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_songs(spark, table_path(data_dir, "song_records"))


def plays_of(events: DataFrame) -> DataFrame:
    return events.where(F.col("page") == PLAY)


def start_time(ts: str = "ts") -> Column:
    return epoch_to_timestamp(ts)


# ---------------------------------------------------------------------------
# Dimensions and fact

DIM_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, CAST(duration AS DECIMAL(18,5)) AS duration
FROM song_records WHERE song_id IS NOT NULL
"""


def build_dim_songs(songs: DataFrame) -> DataFrame:
    """One row per catalog song id (copies of a song id collapse)."""
    return (songs.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"),
                    F.col("duration").cast(DURATION).alias("duration"))
            .distinct())


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension."""
    return build_dim_songs(_songs(spark, data_dir))


DIM_ARTISTS_SQL = """
SELECT artist_id, r.name, r.location, r.latitude, r.longitude FROM (
  SELECT artist_id, arg_min({'name': artist_name, 'location': artist_location, 'latitude': artist_latitude,
                             'longitude': artist_longitude}, song_id) AS r
  FROM song_records WHERE artist_id IS NOT NULL GROUP BY artist_id)
"""


def build_dim_artists(songs: DataFrame) -> DataFrame:
    """One row per artist, all attributes taken together from its catalog row with the
    smallest ``song_id``; latitude and longitude are bound by name."""
    first = pick_by_key(songs.where(F.col("artist_id").isNotNull()), ["artist_id"], ["song_id"],
                        columns=["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
    return first.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension."""
    return build_dim_artists(_songs(spark, data_dir))


DIM_USERS_SQL = """
SELECT TRY_CAST(userId AS INTEGER) AS user_id, f.first_name, f.last_name, f.gender, level FROM (
  SELECT userId, arg_min({'first_name': firstName, 'last_name': lastName, 'gender': gender},
                         (ts, sessionId, itemInSession)) AS f,
         arg_max(level, (ts, sessionId, itemInSession)) AS level
  FROM listen_events WHERE page = 'NextSong' AND userId <> '' GROUP BY userId)
"""


def build_dim_users(events: DataFrame) -> DataFrame:
    """One row per user from plays: names and gender of the earliest play, level of the latest."""
    rank = F.struct("ts", "sessionId", "itemInSession")
    return (plays_of(events).where(F.col("userId") != "")
            .groupBy("userId")
            .agg(F.min_by(F.struct("firstName", "lastName", "gender"), rank).alias("first"),
                 F.max_by("level", rank).alias("level"))
            .select(F.col("userId").try_cast("int").alias("user_id"), F.col("first.firstName").alias("first_name"),
                    F.col("first.lastName").alias("last_name"), F.col("first.gender").alias("gender"), "level"))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension."""
    return build_dim_users(_log(spark, data_dir))


DIM_TIME_SQL = """
SELECT DISTINCT epoch_ms(ts) AS start_time, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour,
       CAST(day(epoch_ms(ts)) AS INTEGER) AS day, CAST(weekofyear(epoch_ms(ts)) AS INTEGER) AS week,
       CAST(month(epoch_ms(ts)) AS INTEGER) AS month, CAST(year(epoch_ms(ts)) AS INTEGER) AS year,
       CAST(isodow(epoch_ms(ts)) - 1 AS INTEGER) AS weekday
FROM listen_events WHERE page = 'NextSong'
"""


def time_parts(start: Column) -> list[Column]:
    """Hour, day, ISO week, month, year and weekday (Monday 0) of a timestamp, all in UTC."""
    start = utc_clock(start)
    return [F.hour(start).alias("hour"), F.dayofmonth(start).alias("day"), F.weekofyear(start).alias("week"),
            F.month(start).alias("month"), F.year(start).alias("year"),
            weekday_number(start, "monday0").alias("weekday")]


def build_dim_time(events: DataFrame) -> DataFrame:
    """Each distinct play time with hour, day of month, ISO week, month, year and weekday (Monday 0)."""
    starts = plays_of(events).select(start_time().alias("start_time")).distinct()
    return starts.select("start_time", *time_parts(F.col("start_time")))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension."""
    return build_dim_time(_log(spark, data_dir))


def match_songs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Add ``song_id`` and ``artist_id`` of the smallest matching catalog song, or NULLs."""
    return lookup_first(
        plays, songs,
        row_keys=[F.col("song"), F.col("artist"), F.col("length").cast(DURATION)],
        catalog_keys=[F.col("title"), F.col("artist_name"), F.col("duration").cast(DURATION)],
        order=["song_id"], take=["song_id", "artist_id"])


def songplay_id(session: str = "sessionId", start: str = "start_time") -> Column:
    """Lower-case MD5 hex of the session id text followed by the start time to the second."""
    return hash_key(F.col(session).cast("string"), F.date_format(utc_clock(F.col(start)), "yyyy-MM-dd HH:mm:ss"))


def build_fact_songplays(events: DataFrame, songs: DataFrame, how: str = "left",
                         with_partitions: bool = False) -> DataFrame:
    """One row per distinct play; ``how='inner'`` leaves out plays without a catalog match."""
    plays = plays_of(events).distinct()
    matched = match_songs(plays, songs).withColumn("start_time", start_time())
    if how == "inner":
        matched = matched.where(F.col("song_id").isNotNull())
    cols = [songplay_id().alias("songplay_id"), "start_time", F.col("userId").try_cast("int").alias("user_id"),
            "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
            F.col("userAgent").alias("user_agent")]
    if with_partitions:
        cols += [F.year(utc_clock(F.col("start_time"))).alias("year"),
                 F.month(utc_clock(F.col("start_time"))).alias("month")]
    return matched.select(*cols)


FACT_SONGPLAYS_SELECT = """
WITH plays AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong'),
     catalog AS (SELECT title, artist_name, CAST(duration AS DECIMAL(18,5)) AS d,
                        min(song_id) AS song_id FROM song_records GROUP BY 1, 2, 3),
     matched AS (
       SELECT p.*, c.song_id, s.artist_id
       FROM plays p
       LEFT JOIN catalog c ON p.song = c.title AND p.artist = c.artist_name AND CAST(p.length AS DECIMAL(18,5)) = c.d
       LEFT JOIN (SELECT DISTINCT song_id, artist_id FROM song_records) s ON s.song_id = c.song_id)
SELECT md5(CAST(sessionId AS VARCHAR) || strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms(ts) AS start_time, TRY_CAST(userId AS INTEGER) AS user_id, level, song_id, artist_id,
       sessionId AS session_id, location, userAgent AS user_agent
"""

FACT_SONGPLAYS_SQL = FACT_SONGPLAYS_SELECT + " FROM matched"


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays fact: every distinct play, matched or not."""
    return build_fact_songplays(_log(spark, data_dir), _songs(spark, data_dir), how="left")


# ---------------------------------------------------------------------------
# Lake ETL: raw inputs to a partitioned Parquet star

MUSIC_LAKE_STAR_ETL_SQL = (FACT_SONGPLAYS_SELECT
                           + ", CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(month(epoch_ms(ts)) AS INTEGER)"
                             " AS month FROM matched WHERE song_id IS NOT NULL")


def read_star_table(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A written star table read back with its declared types, columns in table order."""
    names = [n for n, _ in STAR_COLUMNS[table]]
    return spark.read.schema(star_schema(table)).parquet(f"{out}/{table}").select(*names)


def run_lake_etl(spark: SparkSession, log_path: str, song_path: str, out: str, fmt: str = "parquet",
                 song_recursive: bool = False) -> dict[str, str]:
    """Raw log and catalog to five Parquet tables under ``out``, then check each has rows.

    Songs are partitioned by year and artist, time and songplays by year and month. Every
    write replaces the table, so a rerun never appends. Raises when a written table is empty;
    the counts are taken while writing, so no table is read back for the check.
    """
    events = read_log(spark, log_path, fmt)
    songs = read_songs(spark, song_path, fmt, recursive=song_recursive)
    tables = {
        "songs": build_dim_songs(songs),
        "artists": build_dim_artists(songs),
        "users": build_dim_users(events),
        "time": build_dim_time(events),
        "songplays": build_fact_songplays(events, songs, how="inner", with_partitions=True),
    }
    observed = {}

    def write(name: str) -> None:
        df, observed[name] = counted(tables[name], name)
        if name in STAR_PARTITIONS:
            write_partitioned(df, f"{out}/{name}", STAR_PARTITIONS[name], dynamic=False)
        else:
            df.write.mode("overwrite").parquet(f"{out}/{name}")

    with scoped_conf(spark, PARTITIONED_WRITE_CONF):
        run_together([partial(write, name) for name in tables])
    check_written_rows(spark, observed, fail=True)
    return {name: f"{out}/{name}" for name in tables}


def music_lake_star_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the music star from the raw tables in a fresh folder; returns songplays."""
    out = new_run_folder(spark, "music_star")
    run_lake_etl(spark, table_path(data_dir, "listen_events"), table_path(data_dir, "song_records"), out)
    return read_star_table(spark, out, "songplays")


SONGPLAY_REFERENCE_CHECK_SQL = f"""
WITH sp AS ({MUSIC_LAKE_STAR_ETL_SQL}),
plays AS (SELECT * FROM listen_events WHERE page = 'NextSong'),
counts AS (
  SELECT 'references_song_id' AS "check",
         count(*) FILTER (WHERE song_id IS NOT NULL
                          AND song_id NOT IN (SELECT song_id FROM song_records WHERE song_id IS NOT NULL)) AS n
  FROM sp
  UNION ALL
  SELECT 'references_artist_id',
         count(*) FILTER (WHERE artist_id IS NOT NULL
                          AND artist_id NOT IN (SELECT artist_id FROM song_records WHERE artist_id IS NOT NULL))
  FROM sp
  UNION ALL
  SELECT 'references_user_id',
         count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (
           SELECT TRY_CAST(userId AS INTEGER) FROM plays WHERE userId <> '' AND TRY_CAST(userId AS INTEGER) IS NOT NULL))
  FROM sp
  UNION ALL
  SELECT 'references_start_time',
         count(*) FILTER (WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT epoch_ms(ts) FROM plays))
  FROM sp)
SELECT 'songplays' AS "table", "check", n AS observed, 0 AS expected, n = 0 AS passed FROM counts
"""


def songplay_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every songplay of the music star refers to existing rows: its song, artist,
    user and start time each have a row in the songs, artists, users and time tables. One
    report row per reference, counting the songplays that point nowhere (expected 0)."""
    events, songs = _log(spark, data_dir), _songs(spark, data_dir)
    songplays = build_fact_songplays(events, songs, how="inner")
    return check_references(songplays, "songplays", {
        "song_id": (build_dim_songs(songs), "song_id"),
        "artist_id": (build_dim_artists(songs), "artist_id"),
        "user_id": (build_dim_users(events), "user_id"),
        "start_time": (build_dim_time(events), "start_time"),
    })


STAR_SCHEMA_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {i} AS position, '{name}' AS column_name, '{dtype}' AS data_type"
    for table, cols in STAR_COLUMNS.items() for i, (name, dtype) in enumerate(cols, start=1))


def table_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Column names and Spark type names of each table, numbered from 1 in table order."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, i, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def star_schema_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of the five written music star tables, partition columns included."""
    out = new_run_folder(spark, "music_star")
    run_lake_etl(spark, table_path(data_dir, "listen_events"), table_path(data_dir, "song_records"), out)
    return written_columns(spark, out)


def written_columns(spark: SparkSession, out: str) -> DataFrame:
    """Columns and types as the stored files have them, in table order; columns no table declares come last."""
    tables = {}
    for name, declared in STAR_COLUMNS.items():
        stored = spark.read.parquet(f"{out}/{name}")
        place = {column: i for i, (column, _) in enumerate(declared)}
        tables[name] = stored.select(*sorted(stored.columns, key=lambda c: place.get(c, len(place))))
    return table_columns(tables)


SONGPLAY_KEY_CHECK_SQL = f"""
WITH sp AS ({MUSIC_LAKE_STAR_ETL_SQL})
SELECT 'songplays' AS "table", 'primary_key' AS "check",
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM sp GROUP BY songplay_id HAVING count(*) > 1)), 0)
         AS observed, 0 AS expected,
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM sp GROUP BY songplay_id HAVING count(*) > 1)), 0) = 0
         AS passed
UNION ALL
SELECT 'songplays', 'not_null', count(*) FILTER (WHERE songplay_id IS NULL OR start_time IS NULL OR user_id IS NULL),
       0, count(*) FILTER (WHERE songplay_id IS NULL OR start_time IS NULL OR user_id IS NULL) = 0 FROM sp
"""


def songplay_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key and not-null violations of the songplays fact; reports without failing."""
    fact = build_fact_songplays(_log(spark, data_dir), _songs(spark, data_dir), how="inner")
    return check_keys(fact, "songplays", ["songplay_id"], ["songplay_id", "start_time", "user_id"])


# ---------------------------------------------------------------------------
# Staging

STAGE_LOG_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()), T.StructField("auth", T.StringType()),
    T.StructField("first_name", T.StringType()), T.StructField("gender", T.StringType()),
    T.StructField("item_in_session", T.LongType()), T.StructField("last_name", T.StringType()),
    T.StructField("length", T.DoubleType()), T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()), T.StructField("registration", T.LongType()),
    T.StructField("session_id", T.LongType()), T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("ts", T.LongType()),
    T.StructField("user_agent", T.StringType()), T.StructField("user_id", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
])
# JSON key of each staging column whose name differs from the key.
STAGE_LOG_KEYS = {"first_name": "firstName", "item_in_session": "itemInSession", "last_name": "lastName",
                  "session_id": "sessionId", "user_agent": "userAgent", "user_id": "userId"}


def stage_log_json(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON log lines bound to the typed staging schema by key name, ignoring key case.

    Quoted numbers are accepted; ``registration`` is truncated to whole milliseconds;
    ``user_id`` is NULL when ``userId`` is empty or not an integer. No row is dropped.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return json_by_name(lines, STAGE_LOG_SCHEMA, STAGE_LOG_KEYS, truncate={"registration"})


def stage_log_events(spark: SparkSession, log_path: str, out: str) -> DataFrame:
    """Stage raw log events into a typed staging table at ``out``; returns the stored table."""
    stage_log_json(spark, log_path).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def stage_song_records(spark: SparkSession, song_root: str, out: str) -> DataFrame:
    """Stage every song file under ``song_root`` (walked recursively) into a typed staging table."""
    staged = read_songs(spark, song_root, "json", recursive=True).withColumn("year", F.col("year").cast("int"))
    staged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


LOG_MONTH_STAGE_SQL = """
SELECT *, 2026 AS year, 12 AS month FROM listen_events WHERE source_file LIKE 'log_data/2026/12/%'
"""


def month_prefix(run_date: datetime.date, template: str = "log_data/{year:04d}/{month:02d}/") -> str:
    """The log folder of the run date's month."""
    return template.format(year=run_date.year, month=run_date.month)


def stage_log_month(events: DataFrame, run_date: datetime.date, target: str) -> DataFrame:
    """Stage the log folder of one run month as that month's partition of ``target``.

    Rows keep their own ``ts`` even when it falls in an earlier month; other months already
    stored are untouched and a rerun gives the same rows.
    """
    rows = events.where(F.col("source_file").startswith(month_prefix(run_date)))
    return load_period(rows, run_date, target)


def log_month_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the log of run month 2026-12 into a month-partitioned table; return that partition."""
    target = f"{new_run_folder(spark, 'log_stage')}/events"
    return stage_log_month(_log(spark, data_dir), datetime.date(2026, 12, 2), target)


# ---------------------------------------------------------------------------
# Scheduled warehouse load

def create_warehouse(spark: SparkSession, database: str, root: str) -> None:
    """Create the namespace and its tables if absent; safe to repeat."""
    reset_database(spark, database)
    specs = {"staging_events": LOG_SCHEMA, "staging_songs": SONG_SCHEMA}
    specs.update({name: star_schema(name) for name in ("users", "songs", "artists", "time")})
    specs["songplays"] = T.StructType(star_schema("songplays").fields[:-2])
    for name, schema in specs.items():
        create_table_if_absent(spark, f"{database}.{name}", schema, f"{root}/{name}")


def run_scheduled_load(spark: SparkSession, log_path: str, song_path: str, run_date: datetime.date,
                       database: str, root: str) -> DataFrame:
    """One scheduled run: stage the run date's log files and the catalog (JSON), append the fact,
    empty and reload the four dimensions, then check every table has rows.

    Both paths are templates filled from the run date, such as ``log_data/{year}/{month:02d}``. The
    fact is appended, so a second run of the same date doubles it. Returns the check report; raises
    :class:`~starlathe.operators.quality.QualityError` with it when a table is empty.
    """
    create_warehouse(spark, database, root)
    stage(spark, f"{database}.staging_events", log_path, run_date, lambda s, path: read_log(s, path, "json"), truncate=True)
    stage(spark, f"{database}.staging_songs", song_path, run_date,
          lambda s, path: read_songs(s, path, "json", recursive=True), truncate=True)
    events = spark.table(f"{database}.staging_events")
    songs = spark.table(f"{database}.staging_songs")
    load_fact(build_fact_songplays(events, songs, how="left"), f"{database}.songplays")
    load_dimension(build_dim_users(events), f"{database}.users")
    load_dimension(build_dim_songs(songs), f"{database}.songs")
    load_dimension(build_dim_artists(songs), f"{database}.artists")
    load_dimension(build_dim_time(events), f"{database}.time")
    names = ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"]
    for name in names:
        spark.catalog.refreshTable(f"{database}.{name}")
    return raise_on_failure(check_has_rows({name: spark.table(f"{database}.{name}") for name in names}))


# ---------------------------------------------------------------------------
# Warehouse rebuild: reset tables, bulk loads, star from staging

# One JSON path per column of the event staging table.
LOG_PATHS = {name: f"$.{name}" for name in LOG_SCHEMA.fieldNames()}


def rebuild_warehouse(spark: SparkSession, log_path: str, song_path: str, database: str, root: str) -> DataFrame:
    """Drop and recreate the staging and star tables, load the raw JSON files, and fill the star from staging.

    Events are loaded by a JSON path per column, songs by key name. Songplays are plays of users with
    an integer id that match a catalog song, with start times in whole seconds. Nothing of an earlier
    run is left, so running again gives the same rows. Returns the stored songplays.
    """
    plays_schema = T.StructType([T.StructField("songplay_id", T.LongType()), *star_schema("songplays").fields[1:-2]])
    schemas = {"staging_events": LOG_SCHEMA, "staging_songs": SONG_SCHEMA, "songplays": plays_schema,
               **{name: star_schema(name) for name in ("users", "songs", "artists", "time")}}
    reset_tables(spark, database, {name: (schema, f"{root}/{name}") for name, schema in schemas.items()})

    def fill(name: str, rows: DataFrame) -> DataFrame:
        insert_by_name(rows, f"{database}.{name}")
        return spark.table(f"{database}.{name}")

    events = fill("staging_events", read_json_by_paths(spark, log_path, LOG_SCHEMA, LOG_PATHS))
    songs = fill("staging_songs", read_json_by_name(spark, song_path, SONG_SCHEMA))
    user_id = F.col("userId").try_cast("int")
    matched = match_songs(plays_of(events).where(user_id.isNotNull()).distinct(), songs).where(F.col("song_id").isNotNull())
    songplays = fill("songplays", matched.select(
        F.monotonically_increasing_id().alias("songplay_id"), epoch_to_timestamp("ts", truncate=True).alias("start_time"),
        user_id.alias("user_id"), "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent")))
    fill("users", build_dim_users(events))
    fill("songs", build_dim_songs(songs))
    fill("artists", build_dim_artists(songs))
    fill("time", songplays.select("start_time").distinct().select("start_time", *time_parts(F.col("start_time"))))
    return songplays


# ---------------------------------------------------------------------------
# Keyed row loads: insert-or-ignore, latest-level upsert, numbered songplays

USERS_INSERT_IGNORE_SQL = """
SELECT TRY_CAST(userId AS INTEGER) AS user_id, r.first_name, r.last_name, r.gender, r.level FROM (
  SELECT userId, arg_min({'first_name': firstName, 'last_name': lastName, 'gender': gender, 'level': level},
                         (source_file, ts, sessionId, itemInSession)) AS r
  FROM listen_events WHERE page = 'NextSong' AND userId <> '' GROUP BY userId)
"""

USERS_LAST_WRITE_SQL = USERS_INSERT_IGNORE_SQL.replace("arg_min", "arg_max")


def _user_rows(events: DataFrame) -> DataFrame:
    return (plays_of(events).where(F.col("userId") != "")
            .select(F.col("userId").try_cast("int").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level", *FILE_ORDER))


def load_new_users(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Add the users of ``events`` that the users table under ``root`` does not hold yet; stored rows never change.

    The first play row of a user (by file, then time, session and item) gives the user's values.
    """
    tables = StoredTables(spark, root, {"users": star_schema("users")})
    tables.write({"users": insert_ignore_rows(tables.read("users"), _user_rows(events), ["user_id"], FILE_ORDER)})
    return tables.read("users")


def users_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users loaded with insert-or-ignore into an empty stored table."""
    return load_new_users(spark, _log(spark, data_dir), new_run_folder(spark, "users_first"))


def overwrite_users(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Write the users of ``events`` into the keyed users table under ``root``: a user's last play row replaces
    the stored row whole, NULLs included."""
    tables = StoredTables(spark, root, {"users": star_schema("users")}, changed={"users": (["user_id"], None)})
    tables.write({"users": tables.changes("users", _user_rows(events), FILE_ORDER)})
    return tables.read("users")


def users_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in a stored keyed table where a repeated key overwrites the whole earlier row."""
    return overwrite_users(spark, _log(spark, data_dir), new_run_folder(spark, "users_last"))


MUSIC_ROW_UPSERT_LOAD_SQL = """
WITH plays AS (SELECT * FROM listen_events WHERE page = 'NextSong'),
     catalog AS (SELECT title, artist_name, CAST(duration AS DECIMAL(18,5)) AS d, min(song_id) AS song_id
                 FROM song_records GROUP BY 1, 2, 3)
SELECT row_number() OVER (ORDER BY p.source_file NULLS FIRST, p.ts NULLS FIRST, p.sessionId NULLS FIRST,
                          p.itemInSession NULLS FIRST, p.song NULLS FIRST, p.artist NULLS FIRST,
                          p.length NULLS FIRST) AS songplay_id,
       epoch_ms(p.ts) AS start_time, TRY_CAST(p.userId AS INTEGER) AS user_id, p.level, c.song_id, s.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p
LEFT JOIN catalog c ON p.song = c.title AND p.artist = c.artist_name AND CAST(p.length AS DECIMAL(18,5)) = c.d
LEFT JOIN (SELECT DISTINCT song_id, artist_id FROM song_records) s ON s.song_id = c.song_id
"""


def run_row_upsert_load(spark: SparkSession, events: DataFrame, catalog: DataFrame, root: str) -> dict[str, DataFrame]:
    """Load log files and the catalog into the keyed tables stored under ``root``; returns all five.

    Songs, artists and start times already stored are left alone, users take their latest level,
    and plays are numbered on from the last stored one. All files of a call are loaded at once, in
    the order of file, time, session and item, which gives the same tables as one file at a time;
    a later call with new files continues from what is stored. Loading a file again adds its plays
    again and changes no other table.
    """
    names = ["songs", "artists", "time", "users"]
    plays_schema = T.StructType([T.StructField("songplay_id", T.LongType()), *star_schema("songplays").fields[1:-2]])
    tables = StoredTables(spark, root, {**{n: star_schema(n) for n in names}, "songplays": plays_schema},
                          changed={"users": (["user_id"], ["level"])})
    artists = catalog.where(F.col("artist_id").isNotNull()).select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"), "song_id")
    plays = plays_of(events).withColumn("start_time", start_time())
    times = plays.select("start_time", *time_parts(F.col("start_time")))
    numbered = dense_number(match_songs(plays, catalog), PLAY_ORDER, "songplay_id", start=tables.last_number + 1)
    tables.write({
        "songs": insert_ignore_rows(tables.read("songs"), build_dim_songs(catalog), ["song_id"], ["song_id"]),
        "artists": insert_ignore_rows(tables.read("artists"), artists, ["artist_id"], ["song_id"]),
        "time": insert_ignore_rows(tables.read("time"), times, ["start_time"], ["start_time"]),
        "users": tables.changes("users", _user_rows(events), FILE_ORDER),
        "songplays": numbered.select("songplay_id", "start_time", F.col("userId").try_cast("int").alias("user_id"), "level",
                                     "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
                                     F.col("userAgent").alias("user_agent")),
    }, numbered="songplays")
    return {name: tables.read(name) for name in tables.schemas}


def music_row_upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed row loads of the catalog and the log; returns the numbered songplays."""
    return run_row_upsert_load(spark, _log(spark, data_dir), _songs(spark, data_dir),
                               new_run_folder(spark, "music_rows"))["songplays"]


# ---------------------------------------------------------------------------
# Keyed query tables, one per access path

def _named_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("artist").isNotNull() & (F.col("artist") != ""))


SESSION_ITEM_TABLE_SQL = """
SELECT session_id, item_in_session, r.artist, r.song, r.length FROM (
  SELECT sessionId AS session_id, itemInSession AS item_in_session,
         arg_max({'artist': artist, 'song': song, 'length': length}, (source_file, ts, artist IS NOT NULL, coalesce(artist, ''), song IS NOT NULL, coalesce(song, ''),
                  length IS NOT NULL, coalesce(length, 0))) AS r
  FROM listen_events WHERE artist IS NOT NULL AND artist <> '' GROUP BY 1, 2)
ORDER BY session_id, item_in_session
"""


def build_session_items(events: DataFrame) -> DataFrame:
    """One row per (session, item) of events naming an artist; the last write wins."""
    rows = _named_events(events).select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        "artist", "song", "length", "source_file", "ts")
    return pick_by_key(rows, ["session_id", "item_in_session"], ["source_file", "ts", "artist", "song", "length"],
                       last=True, columns=["artist", "song", "length"])


def session_item_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query table keyed by session and clustered by item position."""
    return build_query_table(build_session_items(_log(spark, data_dir)), f"session_items_{uuid.uuid4().hex[:10]}",
                              new_run_folder(spark, "session_items"), ["session_id"], ["item_in_session"])


def session_item(table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """Artist, song and length heard at one position of one session.

    Give it the stored table (``spark.table(name)``): the filter on the bucketing key then
    reads a single bucket.
    """
    return key_lookup(table, {"session_id": session_id}, {"item_in_session": item_in_session})


def session_item_lookup(spark: SparkSession, data_dir: str, session_id: int = 338, item_in_session: int = 4) -> DataFrame:
    """What was heard at one position of a session, from the stored table; the next session that has the position
    stands in for one without it."""
    table = session_item_table(spark, data_dir)
    there = table.where((F.col("session_id") >= session_id) & (F.col("item_in_session") == item_in_session))
    found = there.agg(F.min("session_id")).first()[0]
    return session_item(table, session_id if found is None else found, item_in_session).select("artist", "song", "length")


USER_SESSION_PLAYLIST_SQL = """
SELECT user_id, session_id, item_in_session, r.artist, r.song, r.first_name, r.last_name FROM (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, sessionId AS session_id, itemInSession AS item_in_session,
         arg_max({'artist': artist, 'song': song, 'first_name': firstName, 'last_name': lastName},
                 (source_file, ts, artist IS NOT NULL, coalesce(artist, ''), song IS NOT NULL, coalesce(song, ''),
                  firstName IS NOT NULL, coalesce(firstName, ''), lastName IS NOT NULL, coalesce(lastName, ''))) AS r
  FROM listen_events WHERE artist IS NOT NULL AND artist <> '' AND userId <> '' GROUP BY 1, 2, 3)
ORDER BY 1, 2, 3
"""


USER_SESSION_COLUMNS = ["user_id", "session_id", "item_in_session", "artist", "song", "first_name", "last_name"]


def build_user_sessions(events: DataFrame) -> DataFrame:
    """One row per (user, session, item) of events naming an artist; the last write wins."""
    rows = _named_events(events).where(F.col("userId") != "").select(
        F.col("userId").try_cast("int").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "artist", "song",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "source_file", "ts")
    return pick_by_key(rows, ["user_id", "session_id", "item_in_session"],
                       ["source_file", "ts", "artist", "song", "first_name", "last_name"], last=True,
                       columns=["artist", "song", "first_name", "last_name"])


def user_session_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query table keyed by (user, session) and clustered by item position."""
    return _stored_user_sessions(spark, data_dir).select(*USER_SESSION_COLUMNS)


def _stored_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_query_table(build_user_sessions(_log(spark, data_dir)), f"user_sessions_{uuid.uuid4().hex[:10]}",
                              new_run_folder(spark, "user_sessions"), ["user_id", "session_id"], ["item_in_session"])


def session_playlist(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """Artist, song and user name of one user's session, in play order."""
    return key_lookup(table, {"user_id": user_id, "session_id": session_id}).orderBy("item_in_session")


def user_session_playlist_lookup(spark: SparkSession, data_dir: str, session_id: int = 182) -> DataFrame:
    """What the user of a session (the smallest id, if several share it) heard, in play order, from the stored table."""
    table = _stored_user_sessions(spark, data_dir)
    user_id = table.where(F.col("session_id") == session_id).agg(F.min("user_id")).first()[0]
    return session_playlist(table, user_id, session_id).select("artist", "song", "first_name", "last_name")


SONG_LISTENERS_TABLE_SQL = """
WITH named AS (SELECT * FROM listen_events WHERE artist IS NOT NULL AND artist <> '' AND userId <> ''),
     latest AS (SELECT userId, arg_max({'first_name': firstName, 'last_name': lastName},
                                       (source_file, ts, firstName IS NOT NULL, coalesce(firstName, ''),
                                        lastName IS NOT NULL, coalesce(lastName, ''))) AS r
                FROM named GROUP BY userId)
SELECT DISTINCT n.song, TRY_CAST(n.userId AS INTEGER) AS user_id, l.r.first_name AS first_name,
       l.r.last_name AS last_name
FROM named n JOIN latest l ON n.userId = l.userId
"""


def build_song_listeners(events: DataFrame) -> DataFrame:
    """One row per (song, user) with the user's name from their latest event naming an artist."""
    named = _named_events(events).where(F.col("userId") != "")
    latest = pick_by_key(named.select("userId", "firstName", "lastName", "source_file", "ts"), ["userId"],
                         ["source_file", "ts", "firstName", "lastName"], last=True, columns=["firstName", "lastName"])
    pairs = named.select("song", "userId").distinct()
    return pairs.join(latest, "userId").select(
        "song", F.col("userId").try_cast("int").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"))


def song_listeners_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query table keyed by song title and clustered by user id."""
    return build_query_table(build_song_listeners(_log(spark, data_dir)), f"song_listeners_{uuid.uuid4().hex[:10]}",
                             new_run_folder(spark, "song_listeners"), ["song"], ["user_id"])


def song_listeners(table: DataFrame, song: str) -> DataFrame:
    """Everyone who played a song, once per user id."""
    return key_lookup(table, {"song": song})


def song_listeners_lookup(spark: SparkSession, data_dir: str, song: str = "All Hands Against His Own") -> DataFrame:
    """Names of everyone who played a title, from the stored table; the next title stands in for one nobody played."""
    table = song_listeners_table(spark, data_dir)
    found = table.where(F.col("song") >= song).agg(F.min("song")).first()[0]
    return song_listeners(table, song if found is None else found).select("first_name", "last_name")


# ---------------------------------------------------------------------------
# Daily event files to one quoted CSV

EVENT_CSV_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
                     "sessionId", "song", "userId"]

CSV_NULL = "\\N"  # how NULL is spelt in the CSV, so it stays apart from the empty string

EVENT_CSV_CONSOLIDATION_SQL = f"""
SELECT {", ".join(EVENT_CSV_COLUMNS)} FROM listen_events WHERE artist IS NOT NULL AND artist <> ''
"""


def consolidate_events(events: DataFrame, out: str) -> DataFrame:
    """Write the events that name an artist, eleven columns, as one fully quoted CSV table, and
    read it back with the declared column types.

    The table is a folder of part files, each with the header, written by all tasks in parallel:
    the activity log is the largest input, and a single file would put all of it through one task.
    """
    rows = _named_events(events).select(*EVENT_CSV_COLUMNS)
    write_csv(rows, out, quote_all=True, null_value=CSV_NULL)
    schema = T.StructType([f for f in LOG_SCHEMA.fields if f.name in EVENT_CSV_COLUMNS])
    schema = T.StructType([schema[c] for c in EVENT_CSV_COLUMNS])
    return read_csv_typed(rows.sparkSession, out, schema, multiline=True, null_value=CSV_NULL)


def event_csv_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily event files into one quoted CSV and read it back."""
    return consolidate_events(_log(spark, data_dir), f"{new_run_folder(spark, 'event_csv')}/events_csv")
