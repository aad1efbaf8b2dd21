"""Epoch times are read as UTC whatever the session time zone: hours, days, partition
months and formatted times must not move when a cluster runs in another zone."""

import pytest

from starlathe.plans import clickstream, forum, music, weblog
from starlathe.session import scoped_conf
from tests.compare import assert_same

QUERIES = [
    (clickstream.plays_by_hour, clickstream.PLAYS_BY_HOUR_SQL),
    (clickstream.plays_by_hour_sql, clickstream.PLAYS_BY_HOUR_SQL_SQL),
    (clickstream.log_file_audit, clickstream.LOG_FILE_AUDIT_SQL),
    (clickstream.monthly_level_plays, clickstream.MONTHLY_LEVEL_PLAYS_SQL),
    (music.dim_time, music.DIM_TIME_SQL),
    (music.fact_songplays, music.FACT_SONGPLAYS_SQL),
    (music.music_lake_star_etl, music.MUSIC_LAKE_STAR_ETL_SQL),
    (weblog.host_hourly_requests, weblog.HOST_HOURLY_REQUESTS_SQL),
]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_times_are_utc_in_any_session_zone(spark, odd, zone, query, sql):
    with scoped_conf(spark, {"spark.sql.session.timeZone": zone}):
        rows = query(spark, odd).collect()
    assert_same(spark.createDataFrame(rows, query(spark, odd).schema), odd, sql)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_forum_calendar_parts_are_utc(spark, odd, zone):
    with scoped_conf(spark, {"spark.sql.session.timeZone": zone}):
        shifted = {r.id: (r.year, r.month, r.day, r.hour) for r in forum.clean_forum_posts(spark, odd).collect()}
    utc = {r.id: (r.year, r.month, r.day, r.hour) for r in forum.clean_forum_posts(spark, odd).collect()}
    assert shifted == utc
