"""Connected components against union-find."""

from __future__ import annotations

import random

from starforge.plans.graph import connected_components


def union_find(edges):
    parent: dict[int, int] = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return {x: root(x) for x in list(parent)}


def labels(spark, edges):
    pairs = [(max(e), min(e)) for e in edges]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long").distinct()).collect()
    assert len(found) == len({r["node"] for r in found})
    return {r["node"]: r["component"] for r in found}


def test_path_that_settles_late(spark):
    path = [(1, 3), (3, 4), (4, 5), (5, 2)]
    assert labels(spark, path) == dict.fromkeys(range(1, 6), 1)


def test_hundreds_of_small_random_graphs(spark):
    # all graphs go in one call; each has node numbers of its own
    rng = random.Random(3)
    edges = []
    for g in range(400):
        nodes = rng.randint(2, 9)
        for _ in range(rng.randint(1, nodes)):
            edges.append(tuple(g * 10 + n for n in rng.sample(range(nodes), 2)))
    assert labels(spark, edges) == union_find(edges)
