"""Approximate and graph queries on the landed tables, against exact answers
computed independently (DuckDB for counts, plain Python for the graph)."""

from __future__ import annotations

import math
import os

import numpy as np
from compare import duckdb_rows
from test_graph_and_sessions import _components

from starforge.plans import jobs
from starforge.plans.duckdb_sql import _with

TABLES = ("user_records", "staged_posts", "warehouse_users", "warehouse_posts")


def _within(est, exact, rel):
    return abs(est - exact) <= rel * exact


def test_approximate_distinct_counts_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    _, exact = duckdb_rows(
        data_dir,
        _with("SELECT author_id, count(DISTINCT commenter_id) FROM edges GROUP BY 1"),
        TABLES,
    )
    exact = dict(exact)
    got = {r.user_id: r.commenters for r in jobs.approx_distinct_commenters_job(spark, data_dir).collect()}
    assert set(got) == set(exact)
    close = [_within(got[k], v, 0.05) for k, v in exact.items()]
    assert all(_within(got[k], v, 0.10) for k, v in exact.items())
    assert sum(close) >= 0.95 * len(close)

    _, dau = duckdb_rows(
        data_dir,
        _with(
            """SELECT d, count(DISTINCT u) FROM (
                 SELECT CAST(post_timestamp AS DATE) AS d, user_id AS u FROM pm WHERE post_timestamp IS NOT NULL
                 UNION ALL SELECT CAST(comment_timestamp AS DATE), user_id FROM uc
                 WHERE user_id IS NOT NULL AND comment_timestamp IS NOT NULL) GROUP BY 1"""
        ),
        TABLES,
    )
    dau = dict(dau)
    got = {r.activity_date: r.active_users for r in jobs.approx_daily_active_users_job(spark, data_dir).collect()}
    assert set(got) == set(dau)
    assert all(_within(got[k], v, 0.10) for k, v in dau.items())


def test_percentiles_are_engagements_near_the_exact_position(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    _, rows = duckdb_rows(data_dir, _with("SELECT engagement FROM pm ORDER BY 1"), TABLES)
    values = [r[0] for r in rows]
    n = len(values)
    got = jobs.approx_engagement_percentiles_job(spark, data_dir).first()
    assert got.posts == n
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        pos = math.ceil(q * n)
        lo, hi = max(1, pos - math.floor(0.01 * n)), min(n, pos + math.floor(0.01 * n))
        assert v in values[lo - 1 : hi]


def test_top_tags_threshold(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    _, total = duckdb_rows(data_dir, _with("SELECT count(DISTINCT p.post_id) FROM pe"), TABLES)
    p = total[0][0]
    _, counts = duckdb_rows(data_dir, _with("SELECT tag, count(DISTINCT post_id) FROM tags GROUP BY 1"), TABLES)
    got = {r.tag: r.posts for r in jobs.approx_top_tags_job(spark, data_dir).collect()}
    for tag, c in counts:
        if c >= 0.01 * p:
            assert abs(got[tag] - c) <= 0.001 * p
        if c < 0.009 * p:
            assert tag not in got


def _edges(data_dir):
    _, rows = duckdb_rows(
        data_dir,
        _with("SELECT commenter_id, author_id, count(*) FROM edges WHERE commenter_id <> author_id GROUP BY 1, 2"),
        TABLES,
    )
    return rows


def test_components_match_union_find(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    pairs = {(max(a, b), min(a, b)) for a, b, _ in _edges(data_dir)}
    want = _components(pairs)
    got = {r.user_id: (r.component_id, r.component_size) for r in jobs.interaction_components_job(spark, data_dir).collect()}
    assert got == want


def test_influence_matches_power_iteration(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    edges = _edges(data_dir)
    nodes = sorted({x for a, b, _ in edges for x in (a, b)})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
        out[idx[a]] += w
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        s = 0.15 / n + 0.85 * (m @ s + s[dangling].sum() / n)
    got = {r.user_id: r.score for r in jobs.commenter_influence_rank_job(spark, data_dir).collect()}
    assert set(got) == set(nodes)
    assert all(abs(got[v] - s[idx[v]]) <= 1e-4 * s[idx[v]] for v in nodes)
