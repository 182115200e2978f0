"""The flat post table against a plain-Python flattening of the nested records."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from test_legacy_text import parse_time

from starforge.plans import star


def _freeze(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _freeze(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v) and not isinstance(v, tuple):
            return tuple(sorted((k, _freeze(x)) for k, x in v))
        return tuple(_freeze(x) for x in v)
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flatten_posts_matches_plain_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    records = pq.read_table(f"{data_dir}/user_records.parquet").to_pylist()
    want = Counter()
    for r in records:
        head = (r["age"], parse_time(r["date_created"]), r["email"], r["gender"], r["name"], r["user_id"], r["username"])
        posts = r["posts"] or [None]
        for p in posts:
            p = p or {}
            comments = p.get("comments")
            row = head + (
                p.get("post_id"), p.get("location"), p.get("post_text"),
                _freeze(dict(p["reactions"])) if p.get("reactions") is not None else None,
                p.get("shares"),
                _freeze(p.get("tags")) if p.get("tags") is not None else None,
                parse_time(p.get("timestamp")),
                tuple((c["comment"], c["user_id"], c["timestamp"]) if c is not None else None for c in comments)
                if comments is not None else None,
            )
            want[row] += 1
    got = Counter()
    for x in star.flatten_posts(spark.read.parquet(f"{data_dir}/user_records.parquet")).collect():
        x = list(x)
        x[10] = _freeze(x[10]) if x[10] is not None else None
        x[12] = tuple(x[12]) if x[12] is not None else None
        x[14] = tuple(tuple(c) if c is not None else None for c in x[14]) if x[14] is not None else None
        got[tuple(x)] += 1
    assert got == want
