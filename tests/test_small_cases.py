"""Small hand-built cases with answers worked out by hand: query tables, listeners, song matches."""

from starlathe.plans import music


def _events(spark, rows):
    """Made-up log events; each row gives only the fields a case needs."""
    names = music.LOG_SCHEMA.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, music.LOG_SCHEMA)


def _play(user, session, item, song, artist="Band", length=200.0, ts=0, first="Ann", last="Lee", day="01"):
    return {"userId": user, "sessionId": session, "itemInSession": item, "song": song, "artist": artist,
            "length": length, "ts": ts or 1_700_000_000_000 + item, "page": "NextSong", "auth": "Logged In",
            "level": "free", "method": "PUT", "status": 200, "firstName": first, "lastName": last,
            "source_file": f"log_data/2026/11/2026-11-{day}-events.json"}


def test_session_playlist_skips_events_without_an_artist_and_keeps_play_order(spark):
    rows = [_play("7", 182, i, f"song{i}", artist=None if i == 0 else "Band") for i in (3, 0, 4, 1, 2)]
    table = music.build_user_sessions(_events(spark, rows))
    got = [r.item_in_session for r in music.session_playlist(table, 7, 182).collect()]
    assert got == [1, 2, 3, 4]


def test_song_listeners_are_one_row_per_user_id_even_with_equal_names(spark):
    rows = [_play("1", 10, 0, "Tune"), _play("1", 10, 1, "Tune"), _play("2", 11, 0, "Tune")]
    got = sorted((r.song, r.user_id, r.first_name) for r in music.build_song_listeners(_events(spark, rows)).collect())
    assert got == [("Tune", 1, "Ann"), ("Tune", 2, "Ann")]


def test_plays_with_zero_one_and_two_catalog_matches(spark):
    plays = [_play("1", 1, 0, "None Matches"), _play("1", 1, 1, "One Match"), _play("1", 1, 2, "Two Matches")]
    songs_rows = [(1, "AR1", None, None, "", "Band", "SO1", "One Match", 200.0, 2000),
                  (1, "AR1", None, None, "", "Band", "SO3", "Two Matches", 200.0, 2001),
                  (1, "AR2", None, None, "", "Band", "SO2", "Two Matches", 200.0, 2002)]
    songs = spark.createDataFrame(songs_rows, music.SONG_SCHEMA)
    events = _events(spark, plays)
    matched = music.build_fact_songplays(events, songs, how="left").collect()
    inner = music.build_fact_songplays(events, songs, how="inner").collect()
    joined_left = events.join(songs, (events.song == songs.title) & (events.artist == songs.artist_name), "left")
    assert len(matched) == 3 and sorted(r.song_id or "" for r in matched) == ["", "SO1", "SO2"]
    assert len(inner) == 2
    assert joined_left.count() == 4
    joined_inner = events.join(songs, (events.song == songs.title) & (events.artist == songs.artist_name))
    assert joined_inner.count() == 3


def test_lookups_answer_from_the_stored_tables_with_hits_and_misses(spark, tiny):
    from starlathe.plans import music
    items = music.session_item_table(spark, tiny)
    row = items.orderBy("session_id", "item_in_session").first()
    hit = music.session_item_lookup(spark, tiny, row.session_id, row.item_in_session).collect()
    assert [(r.artist, r.song, r.length) for r in hit] == [(row.artist, row.song, row.length)]
    assert music.session_item_lookup(spark, tiny, 10 ** 9, 4).count() == 0
    assert music.user_session_playlist_lookup(spark, tiny, -1).count() == 0
    title = music.song_listeners_table(spark, tiny).orderBy("song").first().song
    assert music.song_listeners_lookup(spark, tiny, "").count() == music.song_listeners_lookup(spark, tiny, title).count() > 0
