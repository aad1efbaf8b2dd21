"""Every named query that has its own SQL statement gives the same rows as that SQL run in DuckDB."""

import inspect

import pytest

from starlathe.plans import  clickstream, music, sales
from tests.compare import assert_same


@pytest.mark.parametrize("query, sql", [
    pytest.param(sales.revenue_cube_month_country, sales.REVENUE_CUBE_MONTH_COUNTRY_SQL, id="cube"),
    pytest.param(music.fact_songplays, music.FACT_SONGPLAYS_SQL, id="fact_songplays"),
    pytest.param(clickstream.plays_between_home_visits, clickstream.PLAYS_BETWEEN_HOME_VISITS_SQL, id="home_visits"),
])
def test_query_matches_sql_on_smallest_scale(spark, tiny, query, sql):
    assert_same(query(spark, tiny), tiny, sql)


def test_ordered_reports_keep_their_order(spark, odd):
    assert_same(sales.revenue_cuboid(spark, odd), odd, sales.REVENUE_CUBOID_SQL, ordered=True)
    assert_same(sales.revenue_by_month(spark, odd), odd, sales.REVENUE_BY_MONTH_SQL, ordered=True)
    assert_same(clickstream.plays_by_hour(spark, odd), odd, clickstream.PLAYS_BY_HOUR_SQL, ordered=True)
