"""Access-log parsing, code-label parsing, forum cleaning and token counts."""

import datetime
import html
from collections import Counter

from starlathe.plans import forum, weblog


def test_access_lines(spark):
    # made-up log lines: a normal one, a '-' size, no protocol, junk, a truncated line and an empty one
    lines = [
        '10.0.0.1 - - [30/Jun/2026:13:45:02 -0400] "GET /a/b.html HTTP/1.0" 200 1234',
        'h.example.net - bob [01/Jul/2026:00:00:00 +0000] "POST /x?q=1 HTTP/1.1" 404 -',
        'h2 - - [01/Jul/2026:00:00:01 -0400] "GET /noproto" 200 5',
        'junk line',
        '10.0.0.1 - - [30/Jun/2026:13:45:02 -0400] "GET /a',
        '10.0.0.1 - - [30/Jun/2026:13:45:02 -0400] "GET /a HTTP/1.0" 304 -\r',
        '',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = weblog.parse_access_lines(df).collect()
    assert rows[0].date_time == datetime.datetime(2026, 6, 30, 17, 45, 2)
    assert (rows[0].host, rows[0].method, rows[0].endpoint, rows[0].protocol, rows[0].response_code,
            rows[0].content_size, rows[0].parsed) == ("10.0.0.1", "GET", "/a/b.html", "HTTP/1.0", 200, 1234, True)
    assert (rows[1].user_id, rows[1].content_size, rows[1].endpoint) == ("bob", 0, "/x?q=1")
    assert (rows[2].protocol, rows[2].parsed) == ("", True)
    for r in rows[3:]:
        assert r.parsed is False and r.host is None and r.date_time is None


def test_clean_posts_against_python(spark, odd):
    posts = spark.read.parquet(f"{odd}/forum_posts.parquet")
    got = {r.id: r for r in forum.clean_posts(posts).collect()}
    raw = [r for r in posts.collect() if r.text]
    assert set(got) == {r.id for r in raw}
    for r in raw:
        c = got[r.id]
        assert c.text == html.unescape(r.text)
        assert c.time == datetime.datetime.fromtimestamp(r.time, datetime.timezone.utc).replace(tzinfo=None)
        assert (c.year, c.month, c.day, c.hour) == (c.time.year, c.time.month, c.time.day, c.time.hour)
        assert c.parent == (None if r.parent is None or r.parent != r.parent else int(r.parent))
        assert c.score == (None if r.score is None or r.score != r.score else r.score)


def test_word_count_against_python(spark, odd):
    import re
    posts = spark.read.parquet(f"{odd}/forum_posts.parquet")
    want = Counter(t for r in posts.select("text").collect() if r.text for t in re.split(r"[ \t\n]+", r.text) if t)
    got = {r.token: r.occurrences for r in forum.word_count(posts, "text").collect()}
    assert got == dict(want)


def test_proper_noun_count(spark):
    # made-up posts with markup and entities
    posts = spark.createDataFrame([("I like <b>Rome</b> &amp; Oslo. Rome is old.",), ("Ask Ann about Rome",), (None,)], "text string")
    assert {r.word: r.occurrences for r in forum.proper_nouns(posts, "text").collect()} == {"Rome": 2, "Oslo": 1, "Ann": 1}
