"""Streams that start without comments, sketches of active users, array exports and the legacy migration."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from records import comment, frame, post, record

from starforge.plans import jobs, migration
from starforge.plans.etl import load_landing_batches, run_etl_array_export
from starforge.plans.warehouse import parquet_warehouse
from starforge.sources import files
from starforge.sources.files import write_json_lines
from starforge.streaming import active_users
from starforge.streaming.records import read_hourly_comment_counts, stream_hourly_comment_counts


def land(spark, folder, name, rows):
    write_json_lines(frame(spark, rows).coalesce(1), f"{folder}/{name}")


def test_hourly_counts_when_the_first_files_hold_no_comments(spark, scratch):
    said = [comment("hi", "u2", "2024-01-08T01:10:00"), comment("no time", "u3", None)]
    waves = [[record("u1", [post("p1")])], [record("u1", [post("p1", comments=said)])], [record("u1", [post("p1", comments=said)])]]
    for n, rows in enumerate(waves):
        land(spark, f"{scratch}/landing", str(n), rows)
        stream_hourly_comment_counts(spark, f"{scratch}/landing/*", f"{scratch}/state", f"{scratch}/progress")
        counts = [tuple(r) for r in read_hourly_comment_counts(spark, f"{scratch}/state").collect()]
        assert counts == ([(dt.datetime(2024, 1, 8, 1), 1, 1)] if n else [])


def test_active_users_of_every_hour_over_restarts(spark, scratch):
    """Busy and quiet hours, landed in three waves with repeats; the last wave is the earliest."""
    users = defaultdict(set)
    waves = [[], [], []]
    for hour, people in enumerate([1, 2, 3, 40, 500, 6000]):
        said = [comment("x", f"c{(hour * 7 + i) % 6500}", f"2024-01-08T0{hour}:{i % 60:02}:00") for i in range(people)]
        users[hour] = {c["user_id"] for c in said}
        for i, wave in enumerate(waves):
            wave.append(record(f"author{i}", [post(f"p{hour}", ts=f"2024-01-08T0{hour}:30:00", comments=said[i::3] + said[:5])]))
    table = active_users.hourly_table(f"{scratch}/hours", parts=4)
    for i, wave in enumerate(reversed(waves)):
        land(spark, f"{scratch}/landing", str(i), wave)
        active_users.stream_hourly_active_users(spark, f"{scratch}/landing/*", table, f"{scratch}/progress")
    rows = active_users.hourly_active_users(spark, table).collect()
    assert len(rows) == 6
    for row in rows:
        exact = len(users[row.hour_start.hour])
        assert abs(row.commenters - exact) <= 0.05 * exact
        assert abs(row.active_users - exact - 3) <= 0.05 * (exact + 3)


USERS = [
    {"user_id": "ü1", "username": "Åsa 😀", "age": "30", "posts": [{"post_id": "p1", "post_text": "a\nb", "tags": ["x", None]}]},
    {"user_id": "u2", "username": "b", "posts": None},
    {"user_id": "u2", "username": "b", "posts": None},
]


def export(folder, **files):
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}.json", "w", encoding="utf-8") as file:
            file.write(text)
    return folder


def test_array_exports_load_however_they_are_laid_out(spark, scratch):
    layouts = {
        "one": {"a": json.dumps(USERS)},
        "many": {"a": json.dumps(USERS[:1], indent=4, ensure_ascii=False), "b": "[]", "c": json.dumps(USERS[:0:-1], indent=1)},
    }
    for name, files in layouts.items():
        targets = parquet_warehouse(f"{scratch}/{name}/warehouse")
        source = export(f"{scratch}/{name}/export", **files)
        report = run_etl_array_export(spark, source, f"{scratch}/{name}/work", targets).collect()
        assert [tuple(r) for r in report] == [
            ("user_d", 2, 2, 2), ("post_d", 1, 1, 1), ("comment_d", 0, 0, 0), ("calendar_d", 0, 0, 0), ("engagement_fact", 1, 1, 1)
        ]
        assert {r.username for r in targets["user_d"].read(spark).collect()} == {"Åsa 😀", "b"}


def test_whole_exports_are_staged_without_asking_for_each_file(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "_empty_files", lambda *_: pytest.fail("asked for every file by itself"))
    source = export(f"{scratch}/export", a=json.dumps(USERS), b="[]")
    files.stage_raw_json(spark, source, f"{scratch}/staged")
    assert files.scan_nested_json(spark, f"{scratch}/staged").count() == len(USERS)


def test_array_export_cut_short_loads_nothing(spark, scratch):
    """Deliberately damaged: cut in a record, between records, before the last bracket, and to nothing."""
    whole = json.dumps(USERS)
    cuts = [0, 1, 20, whole.index("}, {") + 1, whole.index("}, {") + 3, len(whole) - 3, len(whole) - 1]
    for cut in cuts:
        targets = parquet_warehouse(f"{scratch}/{cut}/warehouse")
        source = export(f"{scratch}/{cut}/export", good=whole, bad=whole[:cut])
        with pytest.raises(Exception, match="damaged record"):
            run_etl_array_export(spark, source, f"{scratch}/{cut}/work", targets)
        assert not any(target.exists(spark) for target in targets.values())


def test_legacy_table_migrates_once(spark, data_root, scratch):
    staged = spark.read.parquet(f"{data_root}/odd/staged_posts.parquet")
    targets = parquet_warehouse(f"{scratch}/warehouse")
    first = {r.table_name: r for r in migration.migrate_legacy_posts(spark, staged, f"{scratch}/one", targets).collect()}
    posts = staged.where("coalesce(post_id, post_text, post_location, post_tags) IS NOT NULL")
    assert first["post_d"].rows_built == posts.count()
    assert first["comment_d"].rows_built == jobs.comment_dim_from_text_job(spark, f"{data_root}/odd").count()
    assert all(r.rows_inserted == r.rows_built == targets[name].read(spark).count() for name, r in first.items())
    tags = {r.post_tags for r in targets["post_d"].read(spark).where(F.col("post_tags").isNotNull()).collect()}
    assert all(isinstance(json.loads(t), list) for t in tags)
    again = migration.migrate_legacy_posts(spark, staged, f"{scratch}/two", targets).collect()
    assert all(r.rows_inserted == 0 for r in again)


def test_record_without_a_landing_time_stops_the_load(spark, scratch):
    records = frame(spark, [record("u1"), record("u2", landed=None)])
    with pytest.raises(Exception, match="no landed_at"):
        load_landing_batches(spark, records, parquet_warehouse(f"{scratch}/warehouse"))


@pytest.mark.parametrize("job", [jobs.calendar_dim_job, jobs.orphan_commenters_job, jobs.approx_daily_active_users_job])
def test_comment_text_is_not_read_where_it_decides_nothing(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "comment:string" not in plan
