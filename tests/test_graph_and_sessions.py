"""Graph communities, influence scores, sessions and approximate answers,
each checked against a brute-force computation on rows built here."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from records import comment, frame, post, record

from starforge.plans import analytics, graph


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    pairs = set()
    for _ in range(110):
        a, b = rng.sample(nodes, 2)
        pairs.add((max(a, b), min(a, b)))
    # a long chain, which needs many rounds of label propagation
    chain = [f"c{i:03d}" for i in range(40)]
    pairs |= {(chain[i + 1], chain[i]) for i in range(39)}
    edges = spark.createDataFrame(sorted(pairs), "a string, b string")
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    want = _components(pairs)
    assert got == {k: v[0] for k, v in want.items()}


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(3)
    nodes = [f"v{i}" for i in range(30)]
    weights = {}
    for _ in range(80):
        a, b = rng.sample(nodes, 2)
        weights[(a, b)] = weights.get((a, b), 0) + 1
    df = spark.createDataFrame([(a, b, float(w)) for (a, b), w in weights.items()], "src string, dst string, weight double")
    got = {r.node: r.score for r in graph.pagerank(df).collect()}
    present = sorted({x for e in weights for x in e})
    idx = {v: i for i, v in enumerate(present)}
    n = len(present)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for (a, b), w in weights.items():
        m[idx[b], idx[a]] += w
        out[idx[a]] += w
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    s = np.full(n, 1.0 / n)
    for _ in range(500):
        s = 0.15 / n + 0.85 * (m @ s + s[dangling].sum() / n)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v in present:
        assert abs(got[v] - s[idx[v]]) / s[idx[v]] < 1e-4


def _sessions(times, gap):
    out = []
    for t in sorted(times):
        if out and (t - out[-1][1]) <= gap:
            out[-1] = (out[-1][0], t, out[-1][2] + 1)
        else:
            out.append((t, t, 1))
    return out


def test_posting_sessions_match_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 3, 1)
    rows, expected = [], {}
    for u in ("u1", "u2", "u3"):
        times = set()
        t = base
        for _ in range(60):
            # mostly short gaps, some crossing midnight, some long breaks
            t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 200, 1440, 2000]))
            times.add(t)
        times = sorted(times)
        expected[u] = _sessions(times, dt.timedelta(minutes=30))
        posts = [post(f"{u}-{i}", ts=x.isoformat()) for i, x in enumerate(times)]
        rows.append(record(u, posts))
    got = {}
    for r in analytics.posting_sessions(frame(spark, rows)).collect():
        got.setdefault(r.user_id, []).append((r.session_start, r.session_end, r.posts))
    assert {k: sorted(v) for k, v in got.items()} == expected


def test_approximate_answers_are_close(spark):
    rng = random.Random(5)
    rows = []
    for a in range(6):
        comments = [comment("c", f"x{rng.randrange(400)}", "2024-01-02T10:00:00") for _ in range(300)]
        rows.append(record(f"a{a}", [post(f"p{a}", comments=comments, tags=["Sun", " sea "] if a % 2 else ["sun"])]))
    records = frame(spark, rows)
    exact = {f"a{a}": len({c["user_id"] for c in rows[a]["posts"][0]["comments"]}) for a in range(6)}
    got = {r.user_id: r.commenters for r in analytics.approx_distinct_commenters(records).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v
    tags = {r.tag: r.posts for r in analytics.approx_top_tags(records).collect()}
    assert tags == {"sun": 6, "sea": 3}
    p = analytics.approx_engagement_percentiles(records).first()
    assert p.posts == 6 and p.p50 == 301
