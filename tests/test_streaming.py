"""File ingestion as a stream: each file taken exactly once across restarts."""

from pyspark.sql import functions as F

from starlathe.plans import music
from starlathe.session import new_run_folder
from starlathe.streaming.daily_plays import update_daily_plays


def _drop(events, landing, sessions, tag):
    """Write the chosen sessions' events as JSON files, several per delivery."""
    (events.where(sessions).repartition(3)
     .select(F.to_json(F.struct(*[F.col(c) for c in music.LOG_SCHEMA.fieldNames()])).alias("value"))
     .write.mode("overwrite").text(f"{landing}/{tag}"))


def test_daily_plays_do_not_depend_on_how_the_log_arrives(spark, tiny):
    folder = new_run_folder(spark, "daily_test")
    events = music.read_log(spark, f"{tiny}/listen_events.parquet")
    _drop(events, f"{folder}/whole", F.lit(True), "all")
    whole = update_daily_plays(spark, f"{folder}/whole", f"{folder}/one_run").collect()
    for turn, part in enumerate((2, 0, 1, 0)):  # the third part comes first, and one part comes twice
        _drop(events, f"{folder}/parts", F.pmod(F.col("ts"), F.lit(3)) == part, f"drop{turn}")
        parts = update_daily_plays(spark, f"{folder}/parts", f"{folder}/four_runs").collect()
    again = update_daily_plays(spark, f"{folder}/parts", f"{folder}/four_runs")
    assert sorted(whole) == sorted(parts) == sorted(again.collect())
    assert sum(r["plays"] for r in whole) == music.plays_of(events).distinct().count()
