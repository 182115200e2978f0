"""Insert-only loads, retries, merges and history on small built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from records import frame, post, record
from starforge.plans import etl, warehouse
from starforge.plans.jobs import star_tables
from starforge.sources.published import PublishedTarget

USERS = "user_id string, username string, name string, gender string, email string, age int"


def _users(spark, rows):
    return spark.createDataFrame(rows, USERS)


def test_star_load_creates_targets_and_second_load_adds_nothing(spark, scratch):
    records = frame(spark, [record("u1", [post("p1", comments=None)]), record(None, [post(None, text=None)])])
    targets = warehouse.parquet_warehouse(f"{scratch}/wh")
    first = {r.table_name: r.rows_inserted for r in warehouse.load_star_schema(spark, star_tables(records), targets).collect()}
    second = {r.table_name: r.rows_inserted for r in warehouse.load_star_schema(spark, star_tables(records), targets).collect()}
    assert list(first) == ["user_d", "post_d", "comment_d", "calendar_d", "engagement_fact"]
    assert first["user_d"] == 2 and first["engagement_fact"] == 1
    assert all(v == 0 for v in second.values())
    assert targets["post_d"].read(spark).schema["post_tags"].dataType.typeName() == "string"


def _bag(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_landing_batches_equal_date_by_date_replay(spark, scratch):
    day = dt.timedelta(days=1)
    base = dt.datetime(2024, 1, 10, 9)
    rows = [
        record("u1", [post("p1", reactions={"like": 1})], landed=base),
        record("u1", [post("p1", reactions={"like": 5})], landed=base + day, email="new@x"),
        record("u2", [post("p2")], landed=base + day),
        record("u2", [post("p2")], landed=base + day, source="f9.json"),
        record(None, [post("p3")], landed=base + 2 * day),
        record(None, None, landed=base + 3 * day),
    ]
    records = frame(spark, rows)
    a = warehouse.parquet_warehouse(f"{scratch}/a")
    b = warehouse.parquet_warehouse(f"{scratch}/b")
    got = _bag(etl.load_landing_batches(spark, records, a))
    want = _bag(etl.replay_landing_batches(spark, records, b))
    assert got == want
    for name in a:
        assert _bag(a[name].read(spark)) == _bag(b[name].read(spark))


def test_upsert_and_history(spark, scratch):
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        record("u1", email="a@x", landed=t0),
        record("u1", email="b@x", landed=t0 + dt.timedelta(days=1)),
        record("u1", email="a@x", landed=t0 + dt.timedelta(days=2)),
        record("u2", email="c@x", landed=t0),
    ]
    records = frame(spark, rows)
    target = PublishedTarget("user_d", f"{scratch}/user_d")
    target.append(_users(spark, [("u1", "name", "N", "F", "old@x", 30), ("u1", "x", None, None, None, None),
                                 (None, "ghost", None, None, None, None), ("u9", "keep", None, None, None, 1)]))
    merged = sorted((r.user_id or "", r.email or "") for r in warehouse.upsert_user_dim(spark, records, target).collect())
    assert merged == [("", ""), ("u1", "a@x"), ("u2", "c@x"), ("u9", "")]
    hist = warehouse.scd2_user_history(records).where("user_id = 'u1'").orderBy("valid_from").collect()
    assert [h.email for h in hist] == ["a@x", "b@x", "a@x"]
    assert [h.is_current for h in hist] == [False, False, True]
    assert hist[0].valid_to == hist[1].valid_from and hist[2].valid_to is None


def test_month_partitions_prune_and_hold_their_rows(spark, scratch):
    from collections import Counter

    from pyspark.sql import functions as F

    t0 = dt.datetime(2024, 1, 31, 23, 0)
    rows = [
        record("u1", [post("p1", ts="2024-01-31T23:00:00"), post("p2", ts="2024-02-01T00:30:00+02:00")]),
        record("u2", [post("p3", ts="junk"), post("p4", ts="2024-02-10")], landed=t0),
    ]
    records = frame(spark, rows)
    written = warehouse.write_fact_partitioned_by_month(spark, records, f"{scratch}/fact")
    assert written.count() == 4
    jan = spark.read.parquet(f"{scratch}/fact").where(F.col("post_month") == dt.date(2024, 1, 1))
    plan = jan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "post_month" in plan
    # p2 is 2024-01-31T22:30 UTC, so January holds p1 and p2
    assert sorted(r.post_id for r in jan.collect()) == ["p1", "p2"]
    nulls = spark.read.parquet(f"{scratch}/fact").where(F.col("post_month").isNull())
    assert [r.post_id for r in nulls.collect()] == ["p3"]
    fact = star_tables(records)["engagement_fact"]
    assert Counter(tuple(r) for r in written.drop("post_month").select(*fact.columns).collect()) == Counter(
        tuple(r) for r in fact.collect()
    )


def test_latest_version_ties_and_nulls(spark):
    t = dt.datetime(2024, 3, 1)
    rows = [
        record("u1", email="z@x", source="a.json", landed=t),
        record("u1", email="a@x", source="b.json", landed=t),
        record("u2", email=None, source="a.json", landed=t),
        record("u2", email="m@x", source="a.json", landed=t),
        record("u3", email="old@x", landed=t),
        record("u3", email="new@x", landed=t + dt.timedelta(seconds=1)),
    ]
    latest = {r.user_id: r.email for r in warehouse.latest_user_versions(frame(spark, rows)).collect()}
    assert latest == {"u1": "a@x", "u2": "m@x", "u3": "new@x"}
