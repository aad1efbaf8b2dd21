"""Clickstream analyses of the music activity log.

A play is an event whose ``page`` is ``NextSong``. ``ts`` is epoch milliseconds; every
time part is taken in UTC. One user holds a large share of the log, so per-user ordered
computations never window a whole user at once: :func:`count_flags_at_or_after` cuts each
user's timeline into hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlathe.functions.time import epoch_to_timestamp, utc_clock
from starlathe.functions.udfs import map_to_columns
from starlathe.operators.day_members import active_members, add_days
from starlathe.operators.rows import count_flags_at_or_after, dense_number, previous_row
from starlathe.operators.views import register_sql_function, sql_over_views
from starlathe.session import new_run_folder
from starlathe.sources.tables import read_table

PLAY = "NextSong"
HOME = "Home"
DOWNGRADE = "Submit Downgrade"
HOUR_MS = 3_600_000


def _events(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, data_dir, "listen_events", columns)


def hour_bucket(ts: str = "ts", bucket_ms: int = HOUR_MS) -> F.Column:
    """The epoch hour (or other ``bucket_ms`` span) of an epoch-millisecond column: a coarse,
    time-ordered bucket. A denser log can use a finer span; results do not change."""
    return F.floor(F.col(ts) / bucket_ms)


PLAYS_BY_HOUR_SQL = """
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, count(*) AS plays
FROM listen_events WHERE page = 'NextSong' GROUP BY 1 ORDER BY 1
"""


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of song plays in each UTC hour of the day, in numeric order."""
    return (_events(spark, data_dir, ["page", "ts"]).where(F.col("page") == PLAY)
            .groupBy(F.hour(utc_clock(epoch_to_timestamp("ts"))).alias("hour")).agg(F.count(F.lit(1)).alias("plays"))
            .orderBy("hour"))


# DuckDB SQL of the Spark SQL version below: the same report as plays_by_hour.
PLAYS_BY_HOUR_SQL_SQL = PLAYS_BY_HOUR_SQL

# Spark SQL of the plays-per-hour report: the event table is a named view and the hour of
# an epoch-millisecond time is a registered SQL function, as an analyst would write it.
PLAYS_BY_HOUR_SPARK_SQL = """
SELECT epoch_hour_of_day(ts) AS hour, count(*) AS plays
FROM activity_log WHERE page = 'NextSong'
GROUP BY epoch_hour_of_day(ts) ORDER BY hour
"""


def plays_by_hour_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per UTC hour of the day through Spark SQL over a named view; gives the same rows
    as :func:`plays_by_hour`."""
    register_sql_function(spark, "epoch_hour_of_day", "ms BIGINT", "INT", "CAST(pmod(floor(ms / 3600000), 24) AS INT)")
    return sql_over_views(spark, {"activity_log": _events(spark, data_dir, ["page", "ts"])}, PLAYS_BY_HOUR_SPARK_SQL)


GUEST_USER_PROFILE_SQL = """
SELECT auth, level, count(*) AS events, count(DISTINCT sessionId) AS sessions,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_events WHERE userId = ''
GROUP BY auth, level
"""


def guest_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the empty user id stands for: events, sessions and plays per login state and level
    among rows whose user id is empty (logged-out and guest visitors)."""
    return (_events(spark, data_dir, ["auth", "level", "page", "sessionId", "userId"])
            .where(F.col("userId") == "")
            .groupBy("auth", "level")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("sessionId").alias("sessions"),
                 F.count_if(F.col("page") == PLAY).alias("plays")))


TOP_ARTIST_SQL = """
SELECT artist, count(*) AS plays FROM listen_events
WHERE page = 'NextSong' AND artist IS NOT NULL
GROUP BY artist ORDER BY plays DESC, artist LIMIT 1
"""


def top_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most played artist and its play count; ties go to the smallest name."""
    return (_events(spark, data_dir, ["page", "artist"])
            .where((F.col("page") == PLAY) & F.col("artist").isNotNull())
            .groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))
            .orderBy(F.desc("plays"), "artist").limit(1))


PAGES_GUESTS_NEVER_VISIT_SQL = """
SELECT DISTINCT page FROM listen_events WHERE page IS NOT NULL
EXCEPT
SELECT DISTINCT page FROM listen_events WHERE userId = ''
"""


def pages_guests_never_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages never opened on a row whose user id is empty (logged-out visitors)."""
    events = _events(spark, data_dir, ["page", "userId"])
    pages = events.where(F.col("page").isNotNull()).select("page").distinct()
    guest_pages = events.where(F.col("userId") == "").select("page").distinct()
    return pages.join(guest_pages, "page", "left_anti")


FEMALE_USER_COUNT_SQL = """
SELECT count(DISTINCT userId) AS users FROM listen_events WHERE gender = 'F' AND userId <> ''
"""


def female_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct non-empty user ids seen with gender ``F``."""
    return (_events(spark, data_dir, ["gender", "userId"])
            .where((F.col("gender") == "F") & (F.col("userId") != ""))
            .agg(F.count_distinct("userId").alias("users")))


APPROX_DAILY_LISTENERS_EXACT_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day, count(DISTINCT userId) AS listeners
FROM listen_events WHERE page = 'NextSong' AND userId <> '' GROUP BY 1
"""


def approx_daily_listeners(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct listening users per UTC day (HyperLogLog++).

    Each task keeps a fixed-size sketch per day and only sketches are shuffled, so the cost
    does not grow with the number of users. A relative standard error of 1% keeps every
    day well within 5% of the exact count; repeated rows do not change a sketch.
    """
    return (_events(spark, data_dir, ["page", "userId", "ts"])
            .where((F.col("page") == PLAY) & (F.col("userId") != ""))
            .groupBy(F.to_date(utc_clock(epoch_to_timestamp("ts"))).alias("day"))
            .agg(F.approx_count_distinct("userId", relative_error).alias("listeners")))


def column_fill(df: DataFrame) -> DataFrame:
    """Filled (non-NULL) values per column beside the row count, one row per column, in one pass."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("filled")) for c in df.columns])
    return counts.select(F.explode(entries).alias("e"), "_rows").select(
        "e.column_name", "e.filled", F.col("_rows").alias("rows"))


LOG_COLUMN_FILL_SQL = """
SELECT column_name, filled, rows FROM (UNPIVOT (SELECT count(artist) AS artist, count(auth) AS auth, count(firstName) AS firstName, count(gender) AS gender,
                count(itemInSession) AS itemInSession, count(lastName) AS lastName, count(length) AS length,
                count(level) AS level, count(location) AS location, count(method) AS method, count(page) AS page,
                count(registration) AS registration, count(sessionId) AS sessionId, count(song) AS song,
                count(status) AS status, count(ts) AS ts, count(userAgent) AS userAgent, count(userId) AS userId,
                count(source_file) AS source_file, count(*) AS rows FROM listen_events)
ON COLUMNS(* EXCLUDE (rows)) INTO NAME column_name VALUE filled)
"""


def log_column_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the activity log: filled values per column beside the row count."""
    return column_fill(read_table(spark, data_dir, "listen_events"))


PLAYS_PER_TITLE_SQL = """
SELECT song AS title, count(*) AS plays FROM listen_events
WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY song
"""


def plays_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per song title, titles compared exactly (a map-reduce count of identical lines)."""
    return (_events(spark, data_dir, ["page", "song"])
            .where((F.col("page") == PLAY) & F.col("song").isNotNull())
            .groupBy(F.col("song").alias("title")).agg(F.count(F.lit(1)).alias("plays")))


USER_DOWNGRADE_PHASES_SQL = """
SELECT userId AS user_id, ts, sessionId AS session_id, itemInSession AS item_in_session, page, level,
       sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END)
         OVER (PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
FROM listen_events WHERE userId IS NOT NULL AND userId <> ''
"""


def user_downgrade_phases(spark: SparkSession, data_dir: str, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Each logged-in user's events with the number of downgrades at or after the event.

    Phase 0 means after the user's last downgrade; rows sharing a ``ts`` share a phase.
    """
    events = (_events(spark, data_dir, ["userId", "ts", "sessionId", "itemInSession", "page", "level"])
              .where(F.col("userId").isNotNull() & (F.col("userId") != "")))
    phased = count_flags_at_or_after(events, ["userId"], "ts", F.col("page") == DOWNGRADE, "phase",
                                     hour_bucket(bucket_ms=bucket_ms))
    return phased.select(F.col("userId").alias("user_id"), "ts", F.col("sessionId").alias("session_id"),
                         F.col("itemInSession").alias("item_in_session"), "page", "level", "phase")


def _visit_stretches(spark: SparkSession, data_dir: str, rows_order: bool, bucket_ms: int = HOUR_MS) -> DataFrame:
    events = (_events(spark, data_dir, ["userId", "ts", "sessionId", "itemInSession", "page"])
              .where(F.col("page").isin(PLAY, HOME)))
    order = None
    if rows_order:
        order = [F.desc("ts"), F.desc("sessionId"), F.desc("itemInSession"), F.desc("page")]
    stretched = count_flags_at_or_after(events, ["userId"], "ts", F.col("page") == HOME, "stretch",
                                        hour_bucket(bucket_ms=bucket_ms),
                                        rows_order=order)
    per_stretch = (stretched.where(F.col("page") == PLAY)
                   .groupBy("userId", "stretch").agg(F.count(F.lit(1)).alias("plays")))
    return per_stretch.agg(F.avg("plays").cast("double").alias("average_plays"))


PLAYS_BETWEEN_HOME_VISITS_SQL = """
WITH s AS (
  SELECT userId, page, sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END)
    OVER (PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stretch
  FROM listen_events WHERE page IN ('NextSong', 'Home'))
SELECT avg(plays)::DOUBLE AS average_plays FROM (
  SELECT userId, stretch, count(*) AS plays FROM s WHERE page = 'NextSong' GROUP BY 1, 2)
"""


def plays_between_home_visits(spark: SparkSession, data_dir: str, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Mean number of plays per stretch between home-page visits (ties in time share a stretch).

    Stretches without plays are left out; all rows with an empty user id form one user.
    """
    return _visit_stretches(spark, data_dir, rows_order=False, bucket_ms=bucket_ms)


PLAYS_BETWEEN_HOME_VISITS_ROWS_SQL = """
WITH s AS (
  SELECT userId, page, sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END)
    OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC, page DESC
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stretch
  FROM listen_events WHERE page IN ('NextSong', 'Home'))
SELECT avg(plays)::DOUBLE AS average_plays FROM (
  SELECT userId, stretch, count(*) AS plays FROM s WHERE page = 'NextSong' GROUP BY 1, 2)
"""


def plays_between_home_visits_rows(spark: SparkSession, data_dir: str, bucket_ms: int = HOUR_MS) -> DataFrame:
    """As :func:`plays_between_home_visits`, but visits are counted row by row in the ranking
    (ts, sessionId, itemInSession, newest first), so events sharing a ``ts`` fall into
    different stretches."""
    return _visit_stretches(spark, data_dir, rows_order=True, bucket_ms=bucket_ms)


LOG_FILE_AUDIT_SQL = """
SELECT source_file, CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
       count(*) AS rows, min(ts) AS min_ts, max(ts) AS max_ts,
       count(*) FILTER (WHERE CAST(epoch_ms(ts) AS DATE)
                              < CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)) AS late_rows
FROM listen_events GROUP BY source_file
"""


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log input files with row counts, time span and rows older than the file's date.

    One aggregate per file; the file date is parsed from the name once per file, and a row
    is late when its UTC date is before it.
    """
    events = _events(spark, data_dir, ["source_file", "ts"])
    per_day = (events.groupBy("source_file", F.to_date(utc_clock(epoch_to_timestamp("ts"))).alias("d"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")))
    file_date = F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    return (per_day.withColumn("file_date", file_date)
            .groupBy("source_file", "file_date")
            .agg(F.sum("n").alias("rows"), F.min("lo").alias("min_ts"), F.max("hi").alias("max_ts"),
                 F.coalesce(F.sum(F.when(F.col("d") < F.col("file_date"), F.col("n"))), F.lit(0)).alias("late_rows"))
            .select("source_file", "file_date", F.col("rows").cast("bigint"), "min_ts", "max_ts",
                    F.col("late_rows").cast("bigint")))


USER_LEVEL_CHANGES_SQL = """
WITH e AS (
  SELECT userId, ts, sessionId, itemInSession, level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, page, level) AS prev
  FROM listen_events WHERE userId <> '')
SELECT TRY_CAST(userId AS INTEGER) AS user_id, ts, sessionId AS session_id, prev AS from_level, level AS to_level
FROM e WHERE prev IS NOT NULL AND level IS NOT NULL AND prev <> level
"""


def user_level_changes(spark: SparkSession, data_dir: str, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Each switch of a logged-in user between subscription levels (free, paid), with the event
    where the new level first shows.

    Events are ordered per user by time, session, item and page. The previous event's level is
    looked up hour by hour (see :func:`previous_row`), so the busiest user is not windowed in
    one task.
    """
    events = (_events(spark, data_dir, ["userId", "ts", "sessionId", "itemInSession", "page", "level"])
              .where(F.col("userId") != ""))
    order = ["ts", "sessionId", "itemInSession", "page", "level"]
    looked = previous_row(events, ["userId"], order, ["level"], "_before", hour_bucket(bucket_ms=bucket_ms))
    return (looked.where(F.col("_before.level").isNotNull() & F.col("level").isNotNull()
                         & (F.col("_before.level") != F.col("level")))
            .select(F.col("userId").try_cast("int").alias("user_id"), "ts", F.col("sessionId").alias("session_id"),
                    F.col("_before.level").alias("from_level"), F.col("level").alias("to_level")))


SESSION_SUMMARY_SQL = """
SELECT TRY_CAST(userId AS INTEGER) AS user_id, sessionId AS session_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       (max(ts) - min(ts)) / 1000.0 AS length_seconds
FROM listen_events WHERE userId <> ''
GROUP BY userId, sessionId
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged-in session: first and last event time (epoch milliseconds), events, plays and
    length in seconds. Sessions are grouped with a partial aggregate on every mapper, so a
    long session or a busy user costs no more than its share of rows."""
    events = _events(spark, data_dir, ["userId", "sessionId", "ts", "page"]).where(F.col("userId") != "")
    return (events.groupBy("userId", "sessionId")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("page") == PLAY).alias("plays"))
            .select(F.col("userId").try_cast("int").alias("user_id"), F.col("sessionId").alias("session_id"),
                    "first_ts", "last_ts", "events", "plays",
                    ((F.col("last_ts") - F.col("first_ts")) / 1000.0).alias("length_seconds")))


MONTHLY_LEVEL_PLAYS_SQL = """
SELECT CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(month(epoch_ms(ts)) AS INTEGER) AS month, level,
       count(*) AS plays, count(DISTINCT userId) FILTER (WHERE userId <> '') AS listeners
FROM listen_events WHERE page = 'NextSong'
GROUP BY 1, 2, 3
"""


def monthly_level_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct logged-in listeners per UTC month and subscription level (free or
    paid at the time of the play): how much listening each tier carries."""
    plays = _events(spark, data_dir, ["page", "ts", "level", "userId"]).where(F.col("page") == PLAY)
    clock = utc_clock(epoch_to_timestamp("ts"))
    return (plays.groupBy(F.year(clock).alias("year"), F.month(clock).alias("month"), "level")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners")))


# Pages with a column of their own in the action profile; the rest count as other_pages.
PROFILE_PAGES = [PLAY, HOME, "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert", "Settings",
                 "Save Settings", "Help", "About", "Error", "Logout", "Upgrade", "Submit Upgrade", "Downgrade",
                 DOWNGRADE]
PROFILE_COLUMNS = {page: "next_song" if page == PLAY else page.lower().replace(" ", "_") for page in PROFILE_PAGES}

USER_ACTION_PROFILE_SQL = f"""
SELECT userId AS user_id, {", ".join(f"count(*) FILTER (WHERE page = '{p}') AS {c}" for p, c in PROFILE_COLUMNS.items())},
       count(*) FILTER (WHERE page NOT IN ({", ".join(f"'{p}'" for p in PROFILE_COLUMNS)})) AS other_pages
FROM (SELECT DISTINCT * FROM listen_events) WHERE userId <> '' GROUP BY userId
"""


def action_profile(events: DataFrame) -> DataFrame:
    """One row per non-empty user id with the number of its distinct events on each page, 0 for pages never opened.

    Events are first counted per user and page, so the busiest user reaches the last step as a few rows.
    """
    names = F.create_map(*[F.lit(part) for pair in PROFILE_COLUMNS.items() for part in pair])
    counts = (events.where(F.col("userId") != "").distinct()
              .groupBy(F.col("userId").alias("user_id"), F.coalesce(names[F.col("page")], F.lit("other_pages")).alias("action"))
              .agg(F.count(F.lit(1)).alias("n")))
    per_user = counts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("action", "n"))).alias("actions"))
    return map_to_columns(per_user, "actions", [*PROFILE_COLUMNS.values(), "other_pages"]).na.fill(0)


def user_action_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener's events by page, to compare those who downgrade with the rest."""
    return action_profile(read_table(spark, data_dir, "listen_events"))


SONGS_PLAYED_TOGETHER_SQL = """
WITH heard AS (SELECT DISTINCT sessionId, artist, song FROM listen_events
               WHERE page = 'NextSong' AND artist <> '' AND song <> ''),
pairs AS (SELECT a.artist, a.song, b.artist AS other_artist, b.song AS other_song, count(*) AS sessions
          FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND (a.artist, a.song) <> (b.artist, b.song)
          GROUP BY ALL)
SELECT artist, song, CAST(row_number() OVER (PARTITION BY artist, song ORDER BY sessions DESC, other_artist, other_song)
                          AS INTEGER) AS rank, other_artist, other_song, sessions
FROM pairs QUALIFY rank <= 10
"""


def songs_heard_together(events: DataFrame, top: int = 10, block: int = 1000) -> DataFrame:
    """For every song (artist and title), the ``top`` other songs that share the most sessions with it.

    Every pair of songs of a session counts, once per session. A session with more than ``block``
    songs is cut into blocks that meet two by two, so the pairs of a very long session are made by
    many tasks. Songs are numbered in the order of artist and title, so that pairs are made, counted and
    ranked as numbers; names are joined to the ranked rows only. Each pair is counted in one direction
    and turned round afterwards.
    """
    plays = (events.where((F.col("page") == PLAY) & (F.col("artist") != "") & (F.col("song") != ""))
             .select("sessionId", "artist", "song"))
    songs = dense_number(plays.select("artist", "song").distinct(), ["artist", "song"], "id")
    heard = plays.join(songs, ["artist", "song"]).select("sessionId", F.col("id").alias("one")).distinct()
    sizes = heard.groupBy("sessionId").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    placed = heard.join(sizes, "sessionId").withColumn("own", F.pmod(F.xxhash64("one"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    left = placed.select("sessionId", "one", F.col("own").alias("i"), every.alias("j"))
    right = placed.select("sessionId", F.col("one").alias("two"), every.alias("i"), F.col("own").alias("j"))
    pairs = (left.join(right, ["sessionId", "i", "j"]).where(F.col("one") < F.col("two"))
             .groupBy("one", "two").agg(F.count(F.lit(1)).alias("sessions")))
    both = pairs.select("sessions", F.explode(F.array(
        F.struct(F.col("one").alias("id"), F.col("two").alias("other")),
        F.struct(F.col("two").alias("id"), F.col("one").alias("other")))).alias("p")).select("sessions", "p.*")
    order = Window.partitionBy("id").orderBy(F.desc("sessions"), "other")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    others = songs.select(F.col("id").alias("other"), F.col("artist").alias("other_artist"), F.col("song").alias("other_song"))
    return (ranked.join(others, "other").join(songs, "id")
            .select("artist", "song", "rank", "other_artist", "other_song", "sessions"))


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten songs most often heard in the same sessions as each song, as a base for suggestions."""
    return songs_heard_together(_events(spark, data_dir, ["sessionId", "page", "artist", "song"]))


ROLLING_ACTIVE_LISTENERS_SQL = """
WITH plays AS (SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) AS day, userId FROM listen_events WHERE page = 'NextSong' AND userId <> ''),
     calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM plays)
SELECT c.day, count(DISTINCT CASE WHEN p.day = c.day THEN p.userId END) AS listeners_1d,
       count(DISTINCT CASE WHEN p.day > c.day - 7 THEN p.userId END) AS listeners_7d, count(DISTINCT p.userId) AS listeners_30d
FROM calendar c LEFT JOIN plays p ON p.day > c.day - 30 AND p.day <= c.day GROUP BY c.day
"""


def store_listeners(spark: SparkSession, events: DataFrame, root: str) -> None:
    """Add the listeners of each UTC day of ``events`` to the stored days under ``root``."""
    plays = events.where((F.col("page") == PLAY) & (F.col("userId") != ""))
    add_days(spark, root, plays.select(F.to_date(utc_clock(epoch_to_timestamp("ts"))).alias("day"), F.col("userId").alias("member")))


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different listeners per day, 7 and 30 days, for every day of the log, from stored days instead of the log."""
    root = new_run_folder(spark, "listener_days")
    store_listeners(spark, _events(spark, data_dir, ["page", "userId", "ts"]), root)
    return active_members(spark, root, (1, 7, 30), "listeners")
