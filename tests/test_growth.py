"""Growth of posts between exports, on made-up records."""

from __future__ import annotations

import datetime as dt

from records import comment, frame, post, record

from starforge.plans.analytics import post_engagement_growth

DAYS = [dt.datetime(2024, 2, day, 12) for day in (1, 2, 3)]


def test_growth_between_first_and_latest_export(spark):
    said = [comment("Nice", "u9", "2024-01-08T10:00:00")]
    records = frame(
        spark,
        [
            record("u1", [post("p1", shares=1, reactions={"like": 2}), post("once")], landed=DAYS[0]),
            record("u1", [post("p1", shares=2, reactions={"like": 2})], landed=DAYS[0]),
            record("u1", [post("p1", shares=90)], landed=DAYS[1]),
            record("u2", [post("p1", shares=None, comments=said, reactions={"other": 7})], landed=DAYS[2]),
            record(None, [post("p1", shares=50), post("once")], landed=DAYS[2]),
            record("u3", [post(None)], landed=DAYS[0]),
            record("u3", None, landed=DAYS[1]),
        ],
    )
    rows = [tuple(r) for r in post_engagement_growth(records).collect()]
    assert rows == [("p1", DAYS[0], DAYS[2], 4, 1, -3)]
