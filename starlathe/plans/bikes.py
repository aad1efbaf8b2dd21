"""Bike-share jobs: checked trip loads, monthly partitions, station traffic and rider reports."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlathe.operators.loads import backfill, in_month, load_checked, load_period
from starlathe.operators.quality import missing_references
from starlathe.operators.rows import previous_row
from starlathe.operators.sinks import replace_table_as
from starlathe.session import new_run_folder
from starlathe.sources.tables import read_table

STATION_TRAFFIC_SQL = """
WITH dep AS (SELECT from_station_id AS id, count(*) AS departures FROM bike_trips GROUP BY 1),
     arr AS (SELECT to_station_id AS id, count(*) AS arrivals FROM bike_trips GROUP BY 1),
     names AS (SELECT DISTINCT from_station_id AS id, from_station_name AS name FROM bike_trips)
SELECT names.id AS station_id, names.name AS station_name, dep.departures, arr.arrivals
FROM names JOIN dep ON names.id = dep.id JOIN arr ON names.id = arr.id
"""


def build_station_traffic(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station, once per name the station departs under.

    Departures come from one aggregate per (station, name), summed per station with a
    window over that small result; arrivals from one aggregate per destination. Stations
    lacking departures or arrivals drop out of the inner join.
    """
    per_name = trips.groupBy("from_station_id", "from_station_name").agg(F.count(F.lit(1)).alias("_n"))
    departures = per_name.select(
        F.col("from_station_id").alias("station_id"), F.col("from_station_name").alias("station_name"),
        F.sum("_n").over(Window.partitionBy("from_station_id")).alias("departures"))
    arrivals = trips.groupBy(F.col("to_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("arrivals"))
    return departures.join(arrivals, "station_id").select("station_id", "station_name", "departures", "arrivals")


def station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per station, named as in the trip export."""
    trips = read_table(spark, data_dir, "bike_trips", ["from_station_id", "from_station_name", "to_station_id"])
    return build_station_traffic(trips)


BIKE_TRIPS_CHECKED_LOAD_SQL = "SELECT * FROM bike_trips"


def bike_trips_checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the trips table if absent, load the export, fail on an empty load, then build
    station traffic from the loaded table. Returns the loaded trips."""
    folder = new_run_folder(spark, "bike_trips_load")
    tag = uuid.uuid4().hex[:10]
    export = read_table(spark, data_dir, "bike_trips")

    def derive(loaded: DataFrame) -> None:
        replace_table_as(build_station_traffic(loaded), f"station_traffic_{tag}", f"{folder}/station_traffic")

    return load_checked(spark, f"trips_{tag}", export.schema, f"{folder}/trips", export, derive)


RIDER_COHORTS_SQL = """
SELECT count(*) FILTER (WHERE birthyear > 2000) AS younger_trips,
       count(*) FILTER (WHERE birthyear > 0 AND birthyear <= 1945) AS older_trips,
       max(birthyear) FILTER (WHERE birthyear > 2000) AS youngest_birthyear,
       min(birthyear) FILTER (WHERE birthyear > 0 AND birthyear <= 1945) AS oldest_birthyear
FROM bike_trips
"""


def rider_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by riders born after 2000 and in 1945 or earlier, with the extreme birth years.

    The younger and older rider tables are rebuilt on each run; the summary reads them back.
    """
    folder = new_run_folder(spark, "rider_cohorts")
    trips = read_table(spark, data_dir, "bike_trips")
    younger = trips.where(F.col("birthyear") > 2000)
    older = trips.where((F.col("birthyear") > 0) & (F.col("birthyear") <= 1945))
    younger.write.mode("overwrite").parquet(f"{folder}/younger_riders")
    older.write.mode("overwrite").parquet(f"{folder}/older_riders")
    young = F.col("young")
    both = (spark.read.parquet(f"{folder}/younger_riders").select(F.lit(True).alias("young"), "birthyear")
            .unionByName(spark.read.parquet(f"{folder}/older_riders").select(F.lit(False).alias("young"), "birthyear")))
    return both.agg(F.count_if(young).alias("younger_trips"), F.count_if(~young).alias("older_trips"),
                    F.max(F.when(young, F.col("birthyear"))).alias("youngest_birthyear"),
                    F.min(F.when(~young, F.col("birthyear"))).alias("oldest_birthyear"))


RIDES_PER_BIKE_SQL = "SELECT bikeid, count(*) AS rides FROM bike_trips GROUP BY bikeid"


def rides_per_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime number of rides of each bike."""
    return (read_table(spark, data_dir, "bike_trips", ["bikeid"])
            .groupBy("bikeid").agg(F.count(F.lit(1)).alias("rides")))


STATIONS_PER_CITY_SQL = "SELECT city, count(*) AS stations FROM bike_stations GROUP BY city"


def stations_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stations in each city."""
    return (read_table(spark, data_dir, "bike_stations", ["city"])
            .groupBy("city").agg(F.count(F.lit(1)).alias("stations")))


TRIP_DURATION_FACTS_SQL = """
SELECT bikeid, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
       avg(tripduration)::DOUBLE AS average_tripduration
FROM bike_trips GROUP BY bikeid
"""


def group_facts(df: DataFrame, group_by: str, fact: str) -> DataFrame:
    """Per group: ``max_<fact>``, ``min_<fact>`` and ``average_<fact>`` (NULLs ignored)."""
    return df.groupBy(group_by).agg(F.max(fact).alias(f"max_{fact}"), F.min(fact).alias(f"min_{fact}"),
                                    F.avg(fact).cast("double").alias(f"average_{fact}"))


def save_duration_facts(trips: DataFrame, table: str) -> DataFrame:
    """Duration facts per bike as the catalog table ``table``, which each run replaces; returns the stored table."""
    folder = new_run_folder(trips.sparkSession, "trip_duration_facts")
    return replace_table_as(group_facts(trips, "bikeid", "tripduration"), table, folder)


def trip_duration_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest, shortest and average trip duration per bike, saved as a table replaced on each run."""
    return save_duration_facts(read_table(spark, data_dir, "bike_trips", ["bikeid", "tripduration"]), "trip_duration_facts")


TRIPS_MONTH_LOAD_SQL = """
SELECT *, 2026 AS year, 3 AS month FROM bike_trips
WHERE start_time >= TIMESTAMP '2026-03-01' AND start_time < TIMESTAMP '2026-04-01'
"""


def load_trips_month(trips: DataFrame, run_date: datetime.date, target: str) -> DataFrame:
    """Replace the run month's partition of the trips table with the trips that start in it."""
    return load_period(trips.where(in_month(F.col("start_time"), run_date)), run_date, target)


def trips_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips of run month 2026-03 into a month-partitioned table; return that partition."""
    target = f"{new_run_folder(spark, 'trips_by_month')}/trips"
    return load_trips_month(read_table(spark, data_dir, "bike_trips"), datetime.date(2026, 3, 15), target)


TRIPS_BACKFILL_COUNTS_SQL = """
WITH months AS (SELECT 2026 AS year, m AS month FROM range(1, 7) t(m))
SELECT months.year::INTEGER AS year, months.month::INTEGER AS month, count(t.trip_id) AS rows
FROM months LEFT JOIN bike_trips t
  ON year(t.start_time) = months.year AND month(t.start_time) = months.month
GROUP BY 1, 2 ORDER BY 1, 2
"""


def trips_backfill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill January to June 2026 into the partitioned trips table; rows loaded per month."""
    target = f"{new_run_folder(spark, 'trips_backfill')}/trips"
    return backfill(read_table(spark, data_dir, "bike_trips"), "start_time", datetime.date(2026, 1, 1),
                    datetime.date(2026, 7, 1), target)


TRIP_STATION_REFERENCES_SQL = """
SELECT 'from_station_id' AS key_column, count(*) AS missing, count(DISTINCT from_station_id) AS missing_ids,
       count(*) = 0 AS passed
FROM bike_trips WHERE from_station_id IS NOT NULL AND from_station_id NOT IN (SELECT id FROM bike_stations)
UNION ALL
SELECT 'to_station_id', count(*), count(DISTINCT to_station_id), count(*) = 0
FROM bike_trips WHERE to_station_id IS NOT NULL AND to_station_id NOT IN (SELECT id FROM bike_stations)
"""


def trip_station_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip station ids with no row in the stations table, per reference column."""
    trips = read_table(spark, data_dir, "bike_trips", ["from_station_id", "to_station_id"])
    stations = read_table(spark, data_dir, "bike_stations", ["id"])
    parts = []
    for column in ("from_station_id", "to_station_id"):
        missing = missing_references(trips.select(column), column, stations, "id")
        parts.append(missing.agg(F.lit(column).alias("key_column"), F.count(F.lit(1)).alias("missing"),
                                 F.count_distinct(column).alias("missing_ids"))
                     .withColumn("passed", F.col("missing") == 0))
    return parts[0].unionByName(parts[1])


TRIP_DURATION_PROFILE_SQL = """
SELECT 'tripduration' AS column_name, count(tripduration) AS count, avg(tripduration)::DOUBLE AS mean,
       stddev_samp(tripduration)::DOUBLE AS stddev, min(tripduration)::DOUBLE AS min, max(tripduration)::DOUBLE AS max
FROM bike_trips
UNION ALL
SELECT 'birthyear', count(birthyear), avg(birthyear)::DOUBLE, stddev_samp(birthyear)::DOUBLE,
       min(birthyear)::DOUBLE, max(birthyear)::DOUBLE FROM bike_trips
"""


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column, in one pass.

    One aggregate computes every measure of every column; the result row is then unpivoted
    into one row per column.
    """
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.count(x).alias("count"),
                             F.avg(x).cast("double").alias("mean"), F.stddev_samp(x.cast("double")).alias("stddev"),
                             F.min(x).cast("double").alias("min"), F.max(x).cast("double").alias("max")).alias(c))
    return df.agg(*aggs).select(F.explode(F.array(*columns)).alias("d")).select("d.*")


def trip_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe trip duration and birth year."""
    return describe_columns(read_table(spark, data_dir, "bike_trips", ["tripduration", "birthyear"]),
                            ["tripduration", "birthyear"])


STATION_DAILY_BALANCE_SQL = """
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
moves AS (
  SELECT from_station_id AS station_id, CAST(start_time AS DATE) AS day, 1 AS dep, 0 AS arr FROM trips
  UNION ALL
  SELECT to_station_id, CAST(end_time AS DATE), 0, 1 FROM trips)
SELECT station_id, day, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net
FROM moves GROUP BY 1, 2
"""


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, departures, arrivals and their balance (arrivals minus departures),
    to find stations that empty or fill up. A trip exported twice counts once.

    Departures and arrivals are stacked as rows and summed in one aggregation, so there is no
    join between two grouped tables.
    """
    trips = (read_table(spark, data_dir, "bike_trips",
                        ["trip_id", "from_station_id", "to_station_id", "start_time", "end_time"])
             .dropDuplicates(["trip_id"]))
    moves = trips.select(F.col("from_station_id").alias("station_id"), F.to_date("start_time").alias("day"),
                         F.lit(1).alias("_dep"), F.lit(0).alias("_arr")).unionByName(
        trips.select(F.col("to_station_id").alias("station_id"), F.to_date("end_time").alias("day"),
                     F.lit(0).alias("_dep"), F.lit(1).alias("_arr")))
    return (moves.groupBy("station_id", "day")
            .agg(F.sum("_dep").cast("bigint").alias("departures"), F.sum("_arr").cast("bigint").alias("arrivals"))
            .withColumn("net", F.col("arrivals") - F.col("departures")))


BIKE_RELOCATIONS_SQL = """
WITH trips AS (SELECT DISTINCT trip_id, bikeid, start_time, end_time, from_station_id, to_station_id FROM bike_trips),
     paired AS (SELECT trip_id, bikeid, lag(to_station_id) OVER w AS left_station_id, lag(end_time) OVER w AS left_time,
                       from_station_id AS found_station_id, start_time AS found_time
                FROM trips WINDOW w AS (PARTITION BY bikeid ORDER BY start_time, trip_id))
SELECT * FROM paired WHERE left_station_id <> found_station_id
"""


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes found at another station than the one where they were last returned; a trip exported twice counts once.

    A trip is compared with the one before it inside a day; only a day's first trip looks back further.
    """
    trips = read_table(spark, data_dir, "bike_trips", ["trip_id", "bikeid", "start_time", "end_time", "from_station_id", "to_station_id"]).distinct()
    paired = previous_row(trips, ["bikeid"], ["start_time", "trip_id"], ["to_station_id", "end_time"], "last", F.to_date("start_time"))
    return (paired.where(F.col("last.to_station_id") != F.col("from_station_id"))
            .select("trip_id", "bikeid", F.col("last.to_station_id").alias("left_station_id"), F.col("last.end_time").alias("left_time"),
                    F.col("from_station_id").alias("found_station_id"), F.col("start_time").alias("found_time")))
