"""The shared copy of the star schema joins like the original and gives nobody away."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F
from records import comment, frame, post, record

from starforge.plans.jobs import star_tables
from starforge.plans.sharing import keyed, share_star_schema


def test_keys_are_those_of_a_standard_library(spark):
    ids = spark.createDataFrame([("u1",), ("",), ("ü€",), (None,)], "id string")
    for secret in ("s", "long" * 40):
        got = [r[0] for r in ids.select(keyed(F.col("id"), secret)).collect()]
        assert got[:3] == [hmac.new(secret.encode(), t.encode(), hashlib.sha256).hexdigest() for t in ("u1", "", "ü€")]
        assert got[3] is None


def test_shared_tables_join_like_the_originals(spark, scratch):
    said = [comment("private words", "u2", "2024-01-08T01:00:00"), comment("?", None, None)]
    rows = [record("u1", [post("p1", comments=said), post("p2")]), record("u2"), record("u2", username="private name"), record(None, [post(None)])]
    counts = share_star_schema(spark, frame(spark, rows), f"{scratch}/a", secret="made up")
    assert [tuple(r) for r in counts.collect()] == [
        ("user_dim", 3, 2, 0), ("post_dim", 3, 0, 2), ("comment_dim", 2, 1, 1), ("engagement_fact", 2, 1, 2), ("calendar_dim", 3, 0, 0)
    ]
    share_star_schema(spark, frame(spark, rows), f"{scratch}/b", secret="another")
    shared = {name: [spark.read.parquet(f"{scratch}/{run}/{name}") for run in "ab"] for name in star_tables(frame(spark, rows))}
    for one, other in shared.values():
        text = str(one.collect())
        assert not any(word in text for word in ("private", "u1", "p1", "example", "made up"))
    fact, comments = shared["engagement_fact"][0], shared["comment_dim"][0]
    assert fact.join(comments, "post_id").count() == 2
    assert fact.join(shared["engagement_fact"][1], "post_id").count() == 0
