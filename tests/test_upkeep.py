"""Stored tables that are replaced, updated, cleaned of users and joined to the mart."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from compare import diff, duckdb_rows
from pyspark.sql import functions as F
from records import LANDED, comment, frame, post, record

from starforge.plans import duckdb_sql, mart, upkeep
from starforge.plans.jobs import star_tables
from starforge.sources.published import KeyedTable, PublishedFolder, PublishedTarget, Switch


def bag(table):
    return Counter(str(r) for r in table.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [(upkeep.refreshed_fact_job, duckdb_sql.REFRESH_ENGAGEMENT_FACT), (mart.engagement_mart_job, duckdb_sql.ENGAGEMENT_MART)],
)
def test_stored_tables_match_duckdb(spark, data_root, folder, job, sql):
    table = job(spark, os.path.join(data_root, folder))
    columns, expected = duckdb_rows(os.path.join(data_root, folder), sql, ("user_records",))
    assert table.columns == columns
    extra, missing = diff([tuple(r) for r in table.collect()], expected)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


def test_write_that_stops_midway_leaves_the_old_table(spark, scratch):
    target = PublishedTarget("numbers", f"{scratch}/numbers")
    assert not target.exists(spark)
    target.append(spark.range(5))
    target.append(spark.range(5, 7))
    failing = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        target.replace(failing)
    assert target.read(spark).count() == 7
    target.replace(target.read(spark).where("id < 3"))  # reads the table that it replaces
    assert sorted(r.id for r in target.read(spark).collect()) == [0, 1, 2]
    with pytest.raises(RuntimeError, match="another writer"):
        Switch(target.root).move(spark, 2, 0)


def test_update_rewrites_only_the_parts_it_touches(spark, scratch):
    table = KeyedTable(f"{scratch}/sums", spark.range(0).selectExpr("id", "id AS n").schema, ("id",), parts=8)
    rng, expected = random.Random(3), Counter()

    def summed(rows):
        return rows.groupBy("id").agg(F.sum("n").alias("n"))

    assert table.read(spark).count() == 0
    for size in (40, 1, 3, 0, 12):
        rows = [(rng.randrange(60), rng.randrange(9)) for _ in range(size)]
        for key, n in rows:
            expected[key] += n
        before = {f for f in os.listdir(table.root)} if os.path.isdir(table.root) else set()
        copies = Switch(table.root).read(spark)[1]
        table.update(summed(spark.createDataFrame(rows, table.schema)), summed)
        changed = bin(copies ^ Switch(table.root).read(spark)[1]).count("1")
        assert changed <= size and (before or size)
        assert {r.id: r.n for r in table.read(spark).collect()} == dict(expected)


def test_batches_in_any_order_or_twice_give_the_same_fact(spark, scratch):
    days = [LANDED + dt.timedelta(days=40 * i) for i in range(4)]
    rows = [record("u1", [post("p1", reactions={"like": 9 - i}), post(f"own{i}")], landed=day) for i, day in enumerate(days)]
    rows += [record("u2", [post("p1", shares=5)], landed=days[3], source="f0.json"), record(None, [post("p9")]), record("u3", None)]
    batches = [frame(spark, [r for r in rows if r["landed_at"] == day]) for day in days]
    stored = []
    for name, order in (("a", [0, 1, 2, 3]), ("b", [3, 1, 0, 2, 2, 1])):
        fact = upkeep.stored_fact(f"{scratch}/{name}", parts=4)
        for i in order:
            upkeep.refresh_engagement_fact(batches[i], fact)
        stored.append(bag(fact.read(spark)))
    assert stored[0] == stored[1]
    (row,) = fact.read(spark).where("post_id = 'p1'").collect()
    assert (row.user_id, row.like_reaction_count, row.landed_at) == ("u1", 6, days[3])


def test_erased_users_leave_no_trace(spark, scratch):
    talk = [comment("hi", "bad", "2024-01-08T01:00:00"), comment("yes", "good", "2024-01-08T02:00:00"), comment("?", None, None)]
    shared = post("shared", comments=talk)
    rows = [
        record("good", [shared, post("p1", comments=talk[:1])]), record("bad", [shared, post("p2", comments=talk)]),
        record(None, [post("p3", comments=talk)]), record("bad", None, username="again"), record("Bad", []),
    ]

    def kept(given):
        comments = [c for c in given["comments"] or [] if c["user_id"] != "bad"]
        return given | {"comments": comments}

    never = [r | {"posts": r["posts"] and [kept(p) for p in r["posts"]]} for r in rows if r["user_id"] != "bad"]
    expected = {name: bag(t) for name, t in star_tables(frame(spark, never)).items()}
    store = PublishedFolder(f"{scratch}/star")
    upkeep.publish_star_schema(spark, frame(spark, rows), store)
    for _ in range(2):
        report = {r.table_name: r for r in upkeep.erase_users(spark, frame(spark, rows), store, ["bad", "unknown"]).collect()}
        for name, table in upkeep.published_star_schema(spark, store).items():
            assert bag(table) == expected[name]
            assert report[name].rows_after == table.count()
            assert spark.read.parquet(f"{store.spare(spark)}/{name}").count() == 0
    assert all(r.rows_before == r.rows_after for r in report.values())
