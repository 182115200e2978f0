"""The legacy-text repairs against a plain-Python statement of the same rules,
over every row of the legacy table (odd rows included)."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starforge.plans import legacy

INT32 = (-(2**31), 2**31 - 1)


def _int(text):
    t = text.strip()
    if re.fullmatch(r"-?[0-9]+", t) and INT32[0] <= int(t) <= INT32[1]:
        return int(t)
    return None


def reactions(text):
    if text is None or text == "NULL":
        return []
    body = text.strip()
    body = body[1:] if body.startswith("{") else body
    body = body[:-1] if body.endswith("}") else body
    out = {}
    for item in body.split(","):
        item = item.strip()
        m = re.search(r"[=:]", item)
        if not m:
            continue
        name, value = item[: m.start()].strip(), item[m.end():]
        out.pop(name, None)
        out[name] = _int(value)
    return list(out.items())


def comments(text):
    if text is None or not text.startswith("[{comment="):
        return []
    body = text[1:]
    body = body[:-1] if body.endswith("]") else body
    pieces = re.split(r"\}, \{(?=comment=)", body)
    pieces[0] = pieces[0][1:] if pieces[0].startswith("{") else pieces[0]
    pieces[-1] = pieces[-1][:-1] if pieces[-1].endswith("}") else pieces[-1]
    out = []
    for i, p in enumerate(pieces, 1):
        after = p[len("comment="):] if p.startswith("comment=") else p
        k = after.rfind(", user_id=")
        if k < 0:
            out.append((i, after, None, None))
            continue
        text_part, rest = after[:k], after[k + len(", user_id="):]
        j = rest.find(", timestamp=")
        if j < 0:
            out.append((i, text_part, rest, None))
        else:
            out.append((i, text_part, rest[:j], rest[j + len(", timestamp="):]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repairs_match_plain_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    staged = pq.read_table(f"{data_dir}/staged_posts.parquet").to_pylist()
    df = spark.read.parquet(f"{data_dir}/staged_posts.parquet")

    want_r = Counter((r["post_id"], n, v) for r in staged for n, v in reactions(r["post_reaction"]))
    got_r = Counter(tuple(x) for x in legacy.repaired_reactions(df).collect())
    assert got_r == want_r

    want_c = Counter((r["post_id"], *c) for r in staged for c in comments(r["post_comments"]))
    got_c = Counter(tuple(x) for x in legacy.repaired_comments(df).collect())
    assert got_c == want_c


ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$")


def parse_time(text):
    """The ISO time rule in plain Python: UTC, naive result, None when invalid."""
    import datetime as dt

    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    day, clock, frac, zone = m.groups()
    try:
        base = dt.datetime.fromisoformat(f"{day}T{clock or '00:00:00'}")
    except ValueError:
        return None
    if frac:
        base = base.replace(microsecond=int((frac[1:] + "000000")[:6]))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def _long(text):
    if text is None:
        return None
    t = text.strip()
    if re.fullmatch(r"-?[0-9]+", t) and -(2**63) <= int(t) < 2**63:
        return int(t)
    return None


def tag_count(text):
    if text is None:
        return 0
    body = text.replace("[", "").replace("]", "")
    if body.strip() == "":
        return 0
    return len(re.split(r"\s*,\s*", body))


def time_text(ts):
    if ts is None:
        return "null"
    out = ts.strftime("%Y-%m-%d %H:%M:%S")
    if ts.microsecond:
        out += "." + f"{ts.microsecond:06d}".rstrip("0")
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_text_fact_and_comments_match_plain_python(spark, data_root, folder):
    import hashlib

    data_dir = os.path.join(data_root, folder)
    staged = pq.read_table(f"{data_dir}/staged_posts.parquet").to_pylist()
    df = spark.read.parquet(f"{data_dir}/staged_posts.parquet")

    want_fact = set()
    for r in staged:
        if r["post_id"] is None or r["user_id"] is None:
            continue
        rx = dict(reactions(r["post_reaction"]))
        want_fact.add((
            r["post_id"], r["user_id"], parse_time(r["post_timestamp"]), parse_time(r["date_created"]),
            _long(r["no_post_shares"]) or 0,
            *[rx.get(k) or 0 for k in ("angry", "haha", "like", "love", "sad", "wow")],
            len(comments(r["post_comments"])), tag_count(r["post_tags"]),
        ))
    got_fact = [tuple(x) for x in legacy.engagement_fact_from_text(df).collect()]
    assert len(got_fact) == len(set(got_fact))
    assert set(got_fact) == want_fact

    want_c = Counter()
    for r in staged:
        for _, text, user, ts_text in comments(r["post_comments"]):
            ts = parse_time(ts_text)
            parts = [p for p in (user, r["post_id"]) if p is not None] + [time_text(ts)]
            key = hashlib.sha256("||".join(parts).encode("utf-8")).hexdigest()
            want_c[(r["post_id"], text, user, ts, key)] += 1
    got_c = Counter(tuple(x) for x in legacy.comment_dim_from_text(df).collect())
    assert got_c == want_c
