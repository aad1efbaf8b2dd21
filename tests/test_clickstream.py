"""Clickstream rules on small hand-made logs."""

import re

import pytest

from starlathe.plans import clickstream
from starlathe.sources.tables import table_path

COLUMNS = ("artist string, auth string, firstName string, gender string, itemInSession bigint, lastName string, "
           "length double, level string, location string, method string, page string, registration double, "
           "sessionId bigint, song string, status bigint, ts bigint, userAgent string, userId string, "
           "source_file string")


def _event(user, ts, page, item, session=1):
    return (None, "Logged In", "A", "F", item, "B", None, "free", None, "GET", page, None, session, None, 200, ts,
            None, user, "log_data/2026/11/2026-11-01-events.json")


@pytest.fixture
def log_dir(spark, tmp_path):
    def write(events):
        spark.createDataFrame(events, COLUMNS).write.parquet(table_path(str(tmp_path), "listen_events"))
        return str(tmp_path)
    return write


def test_downgrade_phases(spark, log_dir):
    d = log_dir([_event("7", 1000, "NextSong", 0), _event("7", 2000, "Submit Downgrade", 1),
                 _event("7", 3000, "NextSong", 2), _event("", 500, "NextSong", 0)])
    got = sorted((r.ts, r.phase) for r in clickstream.user_downgrade_phases(spark, d).collect())
    assert got == [(1000, 1), (2000, 1), (3000, 0)]


def test_plays_between_home_visits(spark, log_dir):
    d = log_dir([_event("7", 1, "NextSong", 0), _event("7", 2, "NextSong", 1), _event("7", 3, "Home", 2),
                 _event("7", 4, "Home", 3), _event("7", 5, "NextSong", 4)])
    assert clickstream.plays_between_home_visits(spark, d).first().average_plays == 1.5


def test_ties_share_a_stretch_only_in_the_range_version(spark, log_dir):
    # a home visit and a play at the same time; the play ranks first (higher item number)
    d = log_dir([_event("7", 10, "Home", 0), _event("7", 10, "NextSong", 1), _event("7", 20, "NextSong", 2)])
    assert clickstream.plays_between_home_visits(spark, d).first().average_plays == 1.0
    assert clickstream.plays_between_home_visits_rows(spark, d).first().average_plays == 2.0


def test_approximate_listeners_stay_within_five_percent(spark, odd):
    from tests.compare import duckdb_rows
    _, exact = duckdb_rows(odd, clickstream.APPROX_DAILY_LISTENERS_EXACT_SQL)
    want = dict(exact)
    got = {r.day: r.listeners for r in clickstream.approx_daily_listeners(spark, odd).collect()}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_time_bucket_width_does_not_change_results(spark, odd):
    from starlathe.plans import clickstream
    minute = 60_000
    for query in (clickstream.user_downgrade_phases, clickstream.plays_between_home_visits,
                  clickstream.plays_between_home_visits_rows, clickstream.user_level_changes):
        hourly = sorted(tuple(r) for r in query(spark, odd).collect())
        by_minute = sorted(tuple(r) for r in query(spark, odd, bucket_ms=minute).collect())
        assert hourly == by_minute, query.__name__


def test_songs_of_a_session_cut_into_blocks_meet_all_the_same(spark, odd):
    events = spark.read.parquet(f"{odd}/listen_events.parquet").where("sessionId < 300")
    whole = clickstream.songs_heard_together(events, top=1000)
    cut = clickstream.songs_heard_together(events, top=1000, block=3)
    assert whole.count() > 0 and whole.exceptAll(cut).count() == cut.exceptAll(whole).count() == 0


def test_pairs_of_songs_are_counted_without_their_names(spark, odd):
    pairs = clickstream.songs_heard_together(spark.read.parquet(f"{odd}/listen_events.parquet"))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(one#\d+L, two#\d+L", plan)  # both are numbers
