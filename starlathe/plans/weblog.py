"""Web-server access log: Common Log Format lines parsed into typed fields, and top-k reports.

One regular expression checks a line and one cuts it into its fields; lines that do not match
are kept with NULL fields and ``parsed = false`` so no input is silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.time import parse_log_time, utc_hour_start
from starlathe.sources.tables import read_table

# host identity user [dd/MMM/yyyy:HH:mm:ss +hhmm] "method endpoint[ protocol]" status size
CLF_PATTERN = (r'^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
               r'"(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)\z')
ACCESS_FIELDS = ["host", "client_identd", "user_id", "date_time", "method", "endpoint", "protocol", "response_code",
                 "content_size", "parsed"]


def parse_access_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row per line: host, identity, user, UTC time, method, endpoint, protocol (empty when
    missing), status, size (``-`` is 0) and whether the line parsed."""
    # no field can hold a line break, so it parts them safely
    cut = F.split(F.regexp_replace(column, CLF_PATTERN, "\n".join(f"${i}" for i in range(1, 10))), "\n")
    # as the row of a generator a line is cut once, also where a filter on a field follows
    cut_lines = lines.select(F.explode(F.array(F.when(F.col(column).rlike(CLF_PATTERN), cut))).alias("f"))
    host, identity, user, time, method, endpoint, protocol, status, size = (F.col("f")[i] for i in range(9))
    stamp = parse_log_time(time)
    fields = {
        "host": host, "client_identd": identity, "user_id": user, "date_time": stamp,
        "method": method, "endpoint": endpoint, "protocol": protocol, "response_code": status.try_cast("int"),
        "content_size": F.when(size == "-", F.lit(0).cast("bigint")).otherwise(size.try_cast("bigint")),
    }
    return cut_lines.select(*[F.when(stamp.isNotNull(), value).alias(name) for name, value in fields.items()],
                            stamp.isNotNull().alias("parsed"))


_CLF_SQL = CLF_PATTERN.replace("'", "''")

PARSE_ACCESS_LOG_SQL = f"""
WITH m AS (SELECT line, coalesce(regexp_matches(line, '{_CLF_SQL}'), false) AS ok FROM access_lines),
p AS (SELECT ok, regexp_extract(line, '{_CLF_SQL}', ['h','i','u','t','m','e','p','s','z']) AS g FROM m)
SELECT CASE WHEN ok THEN g.h END AS host, CASE WHEN ok THEN g.i END AS client_identd,
       CASE WHEN ok THEN g.u END AS user_id,
       CASE WHEN ok THEN try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') END AS date_time,
       CASE WHEN ok THEN g.m END AS method, CASE WHEN ok THEN g.e END AS endpoint,
       CASE WHEN ok THEN g.p END AS protocol, CASE WHEN ok THEN TRY_CAST(g.s AS INTEGER) END AS response_code,
       CASE WHEN ok THEN (CASE WHEN g.z = '-' THEN 0 ELSE TRY_CAST(g.z AS BIGINT) END) END AS content_size,
       ok AS parsed
FROM p
"""


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw access log into typed request fields, keeping unparseable lines flagged."""
    return parse_access_lines(read_table(spark, data_dir, "access_lines"))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_log(spark, data_dir).where("parsed")


TOP_HOSTS_SQL = f"""
SELECT host, count(*) AS requests FROM ({PARSE_ACCESS_LOG_SQL}) WHERE parsed
GROUP BY host ORDER BY requests DESC, host LIMIT 10
"""


def top_requests(parsed: DataFrame, by: str, k: int = 10) -> DataFrame:
    """The ``k`` values of ``by`` with the most requests, ties by value ascending."""
    return (parsed.groupBy(by).agg(F.count(F.lit(1)).alias("requests"))
            .orderBy(F.desc("requests"), F.asc_nulls_first(by)).limit(k))


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hosts that sent the most requests."""
    return top_requests(_parsed(spark, data_dir), "host")


TOP_ENDPOINTS_SQL = f"""
SELECT endpoint, count(*) AS requests FROM ({PARSE_ACCESS_LOG_SQL}) WHERE parsed
GROUP BY endpoint ORDER BY requests DESC, endpoint LIMIT 10
"""


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most requested endpoints (query string included)."""
    return top_requests(_parsed(spark, data_dir), "endpoint")


LARGEST_RESPONSES_SQL = f"""
SELECT endpoint, content_size FROM ({PARSE_ACCESS_LOG_SQL}) WHERE parsed
ORDER BY content_size DESC, endpoint LIMIT 10
"""


def largest_responses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest responses by numeric size with their endpoints (endpoints may repeat)."""
    return (_parsed(spark, data_dir).select("endpoint", "content_size")
            .orderBy(F.desc("content_size"), F.asc_nulls_first("endpoint")).limit(k))


HOST_HOURLY_REQUESTS_SQL = f"""
SELECT host, date_trunc('hour', date_time) AS hour, count(*) AS requests, sum(content_size) AS bytes
FROM ({PARSE_ACCESS_LOG_SQL}) WHERE parsed
GROUP BY 1, 2
"""


def host_hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes sent per host and UTC hour, over the lines that parse.

    A host far busier than the rest is reduced on every mapper before the shuffle (partial
    aggregation), so its hours do not pile up in one task.
    """
    return (_parsed(spark, data_dir)
            .groupBy("host", utc_hour_start("date_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes")))
