"""Source mixing: targets against step-by-step sharing, and the mix against its promises."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starforge.llm.mixing import mix_documents, queued_documents, source_targets, word_count


def shared(sizes: dict, weights: dict, budget: float) -> dict:
    """Share by weight; what is above three times a source's size goes to the others, again and again."""
    target, rest = dict.fromkeys(sizes, 0.0), budget
    while rest > 1e-9:
        free = [s for s in sizes if target[s] < 3 * sizes[s]]
        if not free:
            break
        whole = sum(weights[s] for s in free)
        for s in free:
            target[s] += rest * weights[s] / whole
        rest = sum(max(0.0, target[s] - 3 * sizes[s]) for s in free)
        target = {s: min(target[s], 3.0 * sizes[s]) for s in sizes}
    return target


def mixed(spark, docs, weights, budget):
    table = spark.createDataFrame(docs, "doc_id long, source string, size long, before string, taken string")
    sources = table.groupBy("source").agg(F.sum("size").alias("source_size"))
    pairs = spark.createDataFrame(list(weights.items()), "named string, weight long")
    sources = sources.join(pairs, sources.source.eqNullSafe(pairs.named)).drop("named")
    targets = source_targets(sources, budget)
    return targets.collect(), mix_documents(queued_documents(table, targets), budget).orderBy("at").collect()


@pytest.mark.parametrize("sizes", [{"a": 900, "b": 40, None: 30, "c": 5}, {"a": 10, "b": 10}, {"a": 7}, {"a": 0, "b": 50}])
def test_sources_keep_their_share_throughout_the_mix(spark, sizes):
    weights = {s: i % 3 + 1 for i, s in enumerate(sizes)}
    budget = sum(sizes.values())
    parts = [(s, n) for s, size in sizes.items() for n in [5] * (size // 5) + [size % 5]]
    docs = [(i, source, n, None, None) for i, (source, n) in enumerate(parts)]
    targets, mix = mixed(spark, docs, weights, budget)
    want = shared(sizes, weights, budget)
    assert {r.source: round(r.target, 6) for r in targets} == {s: round(t, 6) for s, t in want.items()}
    taken = Counter()
    for use in mix:
        assert use.at == sum(taken.values())
        taken[use.source] += use.taken
        if use.finish < 1:  # each source has been served in proportion to the words so far
            assert abs(taken[use.source] - use.finish * want[use.source]) < 1
    assert sum(taken.values()) == budget
    assert all(abs(taken[s] - want[s]) <= len(sizes) for s in sizes)
    uses, size = Counter(), {d[0]: d[2] for d in docs}
    for use in mix:
        uses[use.doc_id] += use.taken
    assert all(n <= 3 * size[d] for d, n in uses.items())
    again = mixed(spark, docs[::-1], weights, budget)[1]
    assert [(r.doc_id, r.taken) for r in again] == [(r.doc_id, r.taken) for r in mix]


def test_repeated_rows_and_no_rows(spark):
    twice = [(1, "a", 4, None, None)] * 2
    assert [r.taken for r in mixed(spark, twice, {"a": 1}, 8)[1]] == [4, 4]
    assert mixed(spark, [], {"a": 1}, 0) == ([], [])


def test_words_are_runs_of_other_than_white_space(spark):
    texts = spark.createDataFrame([(None,), ("",), (" \t\n",), ("a b c\x0bd",), ("é " * 50_000,)], "text string")
    assert [r[0] for r in texts.select(word_count(F.col("text"))).collect()] == [0, 0, 0, 3, 50_000]
