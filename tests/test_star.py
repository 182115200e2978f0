"""Star-schema builders on hand-written records, covering the edge cases."""

from __future__ import annotations

import datetime as dt

from records import comment, frame, post, record

from starforge.plans import star
from starforge.plans.jobs import quality_report, star_tables


def _example(spark):
    # Two made-up users: one with a post, one without.
    return frame(
        spark,
        [
            record(
                "u1",
                [
                    post(
                        "p1",
                        text="First light",
                        shares=2,
                        tags=["sun", "sea"],
                        reactions={"like": 3, "wow": 1},
                        comments=[comment("Nice, really", "u2", "2024-01-07T10:00:00")],
                    )
                ],
                age="31",
            ),
            record("u2", [], age="27", created="2023-06-02T12:00:00"),
        ],
    )


def test_small_example_counts(spark):
    t = star_tables(_example(spark))
    assert star.flatten_posts(_example(spark)).count() == 2
    assert t["user_dim"].count() == 2
    assert t["post_dim"].count() == 1
    assert t["comment_dim"].count() == 1
    assert t["calendar_dim"].count() == 3
    fact = t["engagement_fact"].collect()
    assert len(fact) == 1
    f = fact[0]
    assert (f.no_post_shares, f.like_reaction_count, f.wow_reaction_count) == (2, 3, 1)
    assert (f.angry_reaction_count, f.haha_reaction_count, f.love_reaction_count, f.sad_reaction_count) == (0, 0, 0, 0)
    assert (f.comments_count, f.tags_count) == (1, 2)


def test_missing_lists_and_maps_give_zero(spark):
    rows = [
        record("u1", [post("p1", reactions=None, comments=None, tags=None, shares=None)]),
        record("u1", [post("p2", reactions={}, comments=[], tags=[])]),
        record("u3", None),
    ]
    t = star_tables(frame(spark, rows))
    fact = {r.post_id: r for r in t["engagement_fact"].collect()}
    for p in ("p1", "p2"):
        r = fact[p]
        assert r.comments_count == 0 and r.tags_count == 0
        assert all(getattr(r, f"{x}_reaction_count") == 0 for x in ("angry", "haha", "like", "love", "sad", "wow"))
    assert fact["p1"].no_post_shares == 0
    assert t["comment_dim"].count() == 0
    assert t["post_dim"].count() == 2
    # the user without posts still gets a flat row and a user row
    assert star.flatten_posts(frame(spark, rows)).where("user_id = 'u3'").count() == 1


def test_copies_collapse_or_stay_separate(spark):
    rows = [
        record("u1", [post("p1", reactions={"like": 1})]),
        record("u1", [post("p1", reactions={"like": 1})], source="f2.json"),
        record("u1", [post("p1", reactions={"like": 2, "care": 5, "Like": 9})], source="f3.json"),
    ]
    t = star_tables(frame(spark, rows))
    likes = sorted(r.like_reaction_count for r in t["engagement_fact"].collect())
    assert likes == [1, 2]
    assert t["post_dim"].count() == 3
    report = {(r.table_name, r.check_name): r for r in quality_report(t).collect()}
    assert report[("post_dim", "duplicates")].violations == 2


def test_bad_values_become_null_and_no_null_calendar_row(spark):
    rows = [
        record("u1", [post("p1", ts="junk", comments=[comment("c", "u2", "n/a")])], age="n/a", created="yesterday")
    ]
    t = star_tables(frame(spark, rows))
    assert t["user_dim"].first().age is None
    f = t["engagement_fact"].first()
    assert f.post_timestamp is None and f.user_created_date is None
    assert t["comment_dim"].first().comment_timestamp is None
    assert t["calendar_dim"].count() == 0


def test_tags_with_commas_and_null_elements_count(spark):
    rows = [record("u1", [post("p1", tags=["a,b", "c", None])])]
    assert star.engagement_fact(frame(spark, rows)).first().tags_count == 3


def test_user_versions_and_age_text(spark):
    rows = [
        record("u1", email="a@x.test", age=" 27 "),
        record("u1", email="a@x.test", age="27", source="f2.json"),
        record("u1", email="A@x.test", age="27"),
        record(None, email=None, age="-1"),
    ]
    dim = star.user_dim(frame(spark, rows)).collect()
    assert len(dim) == 3
    assert sorted(r.email or "" for r in dim) == ["", "A@x.test", "a@x.test"]


def test_same_instant_comments_share_an_id(spark):
    c = [comment("one", "u2", "2024-01-07T10:00:00"), comment("two", "u2", "2024-01-07T10:00:00")]
    rows = [record("u1", [post("p1", comments=c)])]
    ids = [r.comment_id for r in star.comment_dim(frame(spark, rows)).collect()]
    assert len(ids) == 2 and ids[0] == ids[1]


def test_empty_input_gives_full_schemas_and_passing_checks(spark):
    t = star_tables(frame(spark, []))
    for df in t.values():
        assert df.count() == 0
    assert t["calendar_dim"].columns == [
        "datetime", "date", "year", "month", "day", "weekday", "month_name", "quarter", "hour", "minute"
    ]
    report = quality_report(t).collect()
    assert len(report) == 24 and all(r.passed for r in report)


def test_calendar_example(spark):
    rows = [record("u1", [post("p1", ts="2024-01-07T09:30:00")], created="2024-01-07T09:30:00")]
    cal = star_tables(frame(spark, rows))["calendar_dim"].collect()
    assert len(cal) == 1
    assert cal[0].datetime == dt.datetime(2024, 1, 7, 9, 30) and cal[0].weekday == 1


def test_demographic_bands_and_gender_letters(spark):
    from starforge.plans.analytics import demographic_engagement

    people = [("u1", "female", "12"), ("u2", " m ", "13"), ("u3", "X", "65"), ("u4", "", "n/a"), ("u5", None, "24")]
    rows = [record(u, [post(f"p-{u}", shares=1)], gender=g, age=a) for u, g, a in people]
    got = {(r.age_band, r.gender): r.authors for r in demographic_engagement(frame(spark, rows)).collect()}
    assert got == {("unknown", "F"): 1, ("13-17", "M"): 1, ("65+", "X"): 1, ("unknown", "unknown"): 1, ("18-24", "unknown"): 1}
