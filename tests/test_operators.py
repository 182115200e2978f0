"""Generic operators and sources on small frames built here."""

from __future__ import annotations

import datetime as dt

from starforge.functions import split_fields
from starforge.operators import (
    validate_table,
)
from starforge.plans import jobs
from starforge.sources import (
    scan_nested_json,
    stage_raw_json,
)


def test_quality_report_counts_null_rows_as_duplicates(spark):
    df = spark.createDataFrame([(None, -1), (None, -1), ("a", 0)], "k string, v int")
    rep = {(r.check_name, r.column_name): r for r in validate_table(df, "t", ["k"], ["v"]).collect()}
    assert rep[("duplicates", None)].violations == 1
    assert rep[("not_null", "k")].violations == 2
    assert rep[("non_negative", "v")].violations == 2 and not rep[("non_negative", "v")].passed


def test_split_fields(spark):
    df = spark.createDataFrame([("a,b,c,d",), ("a",), (None,)], "s string")
    rows = [tuple(r) for r in df.select(*split_fields("s")).collect()]
    assert rows == [("a", "b", "c"), ("a", None, None), (None, None, None)]


def test_json_staging_round_trip_keeps_text(spark, scratch):
    # Made-up record with non-ASCII text and emoji.
    text = '[{"user_id": "u1", "name": "Åsa Ñuñez 😀", "posts": [{"post_id": "p1", "tags": ["a,b", "c"], "reactions": {"like": 3}}], "landed_at": "2024-01-02T03:04:05.123456Z"}]'
    src = f"{scratch}/export.json"
    with open(src, "w", encoding="utf-8") as f:
        f.write(text)
    stage_raw_json(spark, src, f"{scratch}/staged")
    row = scan_nested_json(spark, f"{scratch}/staged").first()
    assert row.name == "Åsa Ñuñez 😀"
    assert row.posts[0].tags == ["a,b", "c"] and row.posts[0].reactions == {"like": 3}
    assert row.landed_at == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)


def test_no_python_evaluation_in_plans(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    for name in ("engagement_fact", "comment_dim_from_text", "engagement_fact_from_text", "posting_sessions", "tag_cooccurrence"):
        plan = getattr(jobs, f"{name}_job")(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_has_one_exchange(spark, data_root):
    df = jobs.engagement_fact_job(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_surrogate_key_matches_comment_key(spark):
    from starforge.functions import comment_key, surrogate_key

    df = spark.createDataFrame([("u", "p", dt.datetime(2024, 1, 7)), (None, "p", None)], "u string, p string, t timestamp")
    a = [r[0] for r in df.select(surrogate_key("u", "p", times=("t",))).collect()]
    b = [r[0] for r in df.select(comment_key("u", "p", "t")).collect()]
    assert a == b


def test_with_retry_raises_after_last_attempt():
    import pytest

    from starforge.plans.warehouse import with_retry

    calls, waits = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise OSError("temporary")
        return "done"

    assert with_retry(flaky, "job", sleep=waits.append) == "done"
    assert waits == [3.0, 3.0]

    def broken():
        raise OSError("permanent")

    with pytest.raises(OSError):
        with_retry(broken, "job", attempts=3, sleep=lambda s: None)


def test_pivot_of_discovered_reactions(spark, scratch):
    from records import frame, post, record

    from starforge.plans.warehouse import pivot_discovered_reactions

    rows = [
        record("u1", [post("p1", reactions={"like": 2, "care": 1})]),
        record("u1", [post("p1", reactions={"like": 2, "care": 1})], source="f2.json"),
        record("u1", [post("p1", reactions={"like": 1, "post_id": 5})]),
        record("u2", [post("p2", reactions={"Like": 4, "like": None})]),
        record("u3", [post(None, reactions={"wow": 9})]),
    ]
    out = pivot_discovered_reactions(frame(spark, rows))
    out.write.parquet(f"{scratch}/pivot")
    out = spark.read.parquet(f"{scratch}/pivot")
    assert out.columns == ["post_id", "Like", "care", "like_2", "post_id_2"]
    got = {r.post_id: r.asDict() for r in out.collect()}
    assert got["p1"] == {"post_id": "p1", "Like": None, "care": 1, "like_2": 2, "post_id_2": 5}
    assert got["p2"]["Like"] == 4 and got["p2"]["like_2"] is None


def test_profile_of_empty_records_has_a_row_per_column(spark):
    from records import frame

    from starforge.plans.audit import PROFILED_COLUMNS, profile_user_columns

    rows = profile_user_columns(frame(spark, [])).collect()
    assert sorted(r.column_name for r in rows) == sorted(PROFILED_COLUMNS)
    assert all(r.total_rows == 0 and r.max_chars is None for r in rows)


def test_quality_counts_tell_rows_apart_exactly(spark):
    """Rows that differ only in where a null, a separator or a microsecond lies; a column named ``count``."""
    schema = "count string, b string, tags array<string>, m map<string, int>, at timestamp"
    t = dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    rows = [
        ("a", None, None, None, t), (None, "a", None, None, t), ("a:", "1", [], {}, t), ("a", ":1", [], {}, t),
        ("-", None, [None], {"x": 1, "y": 2}, t), (None, "-", ["null"], {"x": 1, "y": 2}, t),
        ("-", None, [None], {"y": 2, "x": 1}, t), ("a", None, None, None, t.replace(microsecond=2)),
    ]
    report = validate_table(spark.createDataFrame(rows, schema), "t", not_null=["count"]).collect()
    assert [(r.check_name, r.violations, r.total_rows) for r in report] == [("duplicates", 1, 8), ("not_null", 2, 8)]


def test_quality_check_shuffles_digests_not_texts(spark):
    table = spark.createDataFrame([("text", 1)], "post_text string, n int")
    plan = validate_table(table, "t", not_null=["post_text"])._jdf.queryExecution().executedPlan().toString()
    assert "sha2(" in plan and "hashpartitioning(" in plan and "hashpartitioning(post_text" not in plan
