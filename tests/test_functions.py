"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from starforge.functions import (
    calendar_parts,
    comment_key,
    count_list_items,
    parse_age,
    parse_iso_time,
    repair_comment_lists,
    repair_reaction_maps,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_iso_time(spark):
    values = [
        "2024-01-07T09:30:00",
        "2024-01-07 09:30:00",
        "2024-01-07T09:30:00Z",
        "2024-01-07T09:30:00+02:00",
        "2024-01-07T09:30:00.120",
        "2024-01-07",
        "2024-13-45T99:00:00",
        "2024-02-30",
        "07/01/2024 09:30",
        "yesterday",
        "n/a",
        "NULL",
        "",
        " 2024-01-07",
        None,
    ]
    got = _one_col(spark, values, parse_iso_time)
    assert got[:6] == [
        dt.datetime(2024, 1, 7, 9, 30),
        dt.datetime(2024, 1, 7, 9, 30),
        dt.datetime(2024, 1, 7, 9, 30),
        dt.datetime(2024, 1, 7, 7, 30),
        dt.datetime(2024, 1, 7, 9, 30, 0, 120000),
        dt.datetime(2024, 1, 7),
    ]
    assert got[6:] == [None] * 9


def test_parse_iso_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-01-07T09:30:00",)], "v string")
        micros = df.select(F.unix_micros(parse_iso_time("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = dt.datetime(2024, 1, 7, 9, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000
    assert micros == int(expected)


def test_parse_age(spark):
    values = ["27", " 27 ", "-1", "0", "n/a", "3.5e1", "", None, "99999999999", "+5", "007"]
    assert _one_col(spark, values, parse_age) == [27, 27, -1, 0, None, None, None, None, None, None, 7]


def test_count_list_items(spark):
    values = ["[sun, sea]", "[a,b, c]", "[]", "NULL", None, "[  ]", "[a,,b]", "[one]"]
    assert _one_col(spark, values, count_list_items) == [2, 3, 0, 1, 0, 0, 3, 1]


def test_repair_reaction_maps(spark):
    df = spark.createDataFrame(
        [("{like=1, like=2, junk, sad=x, wow:4}",), ("{}",), ("NULL",), (None,), (" { Like = 3 ,=5} ",)],
        "v string",
    )
    got = [
        sorted((e["reaction"], e["reaction_count"]) for e in r[0])
        for r in df.select(repair_reaction_maps("v")).collect()
    ]
    assert got[0] == [("like", 2), ("sad", None), ("wow", 4)]
    assert got[1] == [] and got[2] == [] and got[3] == []
    assert got[4] == [("", 5), ("Like", 3)]


def test_repair_comment_lists(spark):
    # Made-up comment text for the test.
    text = (
        "[{comment=Nice, really $5 [x], user_id=u2, timestamp=2024-01-07T10:00:00}, "
        "{comment=a = b, user_id=u3, timestamp=2024-01-07T11:00:00}]"
    )
    df = spark.createDataFrame(
        [(text,), ("[]",), ("NULL",), (None,), ("[{comment=only text}]",), ("junk",)], "v string"
    )
    rows = [[tuple(e) for e in r[0]] for r in df.select(repair_comment_lists("v")).collect()]
    assert rows[0] == [
        (1, "Nice, really $5 [x]", "u2", "2024-01-07T10:00:00"),
        (2, "a = b", "u3", "2024-01-07T11:00:00"),
    ]
    assert rows[1] == [] and rows[2] == [] and rows[3] == [] and rows[5] == []
    assert rows[4] == [(1, "only text", None, None)]


def test_comment_key_matches_sha256(spark):
    df = spark.createDataFrame(
        [("u2", "p1", dt.datetime(2024, 1, 7, 10, 0)), ("u2", None, None), ("u1", "p1", dt.datetime(2024, 1, 7, 10, 0, 0, 500000))],
        "u string, p string, t timestamp",
    )
    got = [r[0] for r in df.select(comment_key("u", "p", "t")).collect()]

    def h(s):
        return hashlib.sha256(s.encode("utf-8")).hexdigest()

    assert got == [h("u2||p1||2024-01-07 10:00:00"), h("u2||null"), h("u1||p1||2024-01-07 10:00:00.5")]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 9, 30),)], "t timestamp")
    row = df.select(*calendar_parts("t")).first()
    assert (row.weekday, row.month_name, row.quarter, row.hour, row.minute) == (1, "January", 1, 9, 30)
    assert row.date == dt.date(2024, 1, 7) and (row.year, row.month, row.day) == (2024, 1, 7)


def test_json_list_text_matches_python_json(spark):
    import json

    from starforge.functions.scalars import json_list_text

    values = [["sun", "sea"], [], None, ["a,b", 'q"uote', "tñubebe", None, "back\\slash", "😀"]]
    df = spark.createDataFrame([(v,) for v in values], "t array<string>")
    got = [r[0] for r in df.select(json_list_text("t")).collect()]
    assert got == [None if v is None else json.dumps(v, ensure_ascii=False) for v in values]


def test_long_comment_lists_are_repaired_whole(spark):
    # Made-up comment list for the test, long like a viral post's.
    n = 3000
    items = [f"{{comment=c{i}, ok, user_id=u{i}, timestamp=2024-01-07T10:00:{i % 60:02d}}}" for i in range(n)]
    text = "[" + ", ".join(items) + "]"
    df = spark.createDataFrame([(text,)], "v string")
    rows = df.select(F.inline(repair_comment_lists("v"))).collect()
    assert len(rows) == n
    last = rows[-1]
    assert (last.position, last.comment_text, last.user_id, last.time_text) == (
        n, f"c{n - 1}, ok", f"u{n - 1}", f"2024-01-07T10:00:{(n - 1) % 60:02d}"
    )
