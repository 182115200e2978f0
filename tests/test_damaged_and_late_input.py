"""Damaged exports, files dated long ago, and empty facts."""

from __future__ import annotations

import json
import os

import pytest
from records import frame, post, record

from starforge.plans.warehouse import parquet_warehouse, write_fact_partitioned_by_month
from starforge.sources.files import scan_nested_json, stage_raw_json, write_json_lines
from starforge.streaming.records import stream_engagement_fact, stream_insert_only_load


def test_export_that_was_cut_off_stops_staging(spark, scratch):
    users = [{"user_id": f"u{n}", "age": 30 + n} for n in range(3)]
    whole, broken = f"{scratch}/whole.json", f"{scratch}/broken.json"
    with open(whole, "w") as file:
        json.dump(users, file)
    with open(broken, "w") as file:
        file.write(json.dumps(users)[:-12])  # deliberately damaged
    stage_raw_json(spark, whole, f"{scratch}/staged")
    assert scan_nested_json(spark, f"{scratch}/staged").count() == 3
    with pytest.raises(Exception, match="damaged record"):
        stage_raw_json(spark, broken, f"{scratch}/staged_broken")


def test_empty_fact_has_a_typed_month(spark, scratch):
    out = write_fact_partitioned_by_month(spark, frame(spark, []), f"{scratch}/fact")
    assert out.count() == 0
    assert dict(out.dtypes)["post_month"] == "date"


def _land(spark, folder, name, rows, age_days):
    write_json_lines(frame(spark, rows).coalesce(1), f"{folder}/{name}")
    for file in os.listdir(f"{folder}/{name}"):
        stamp = 1_700_000_000 - age_days * 86_400
        os.utime(f"{folder}/{name}/{file}", (stamp, stamp))


def test_file_dated_weeks_earlier_is_read_after_a_restart(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, "new", [record("u1", [post("p1")])], age_days=0)
    for _ in range(2):
        stream_engagement_fact(spark, f"{landing}/*", f"{scratch}/sink", f"{scratch}/progress")
        if not os.path.exists(f"{landing}/old"):
            _land(spark, landing, "old", [record("u2", [post("p2")])], age_days=40)
    found = spark.read.parquet(f"{scratch}/sink").select("post_id").collect()
    assert sorted(r.post_id for r in found) == ["p1", "p2"]


def test_two_files_of_one_date_load_as_one_batch(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, "a", [record("u1", [], username="first")], age_days=1)
    _land(spark, landing, "b", [record("u1", [], username="second")], age_days=0)
    targets = parquet_warehouse(f"{scratch}/warehouse")
    stream_insert_only_load(spark, f"{landing}/*", targets, f"{scratch}/progress")
    assert {r.username for r in targets["user_d"].read(spark).collect()} == {"first", "second"}
