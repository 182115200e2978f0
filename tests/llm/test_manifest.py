"""The Merkle manifest against a plain statement of the tree, on small and odd rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from starforge.llm.manifest import dataset_manifest, folded_root, leaf_digest, proof_digest

SCHEMA = "doc_id long, lang string, text string, steps string, root string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root and each leaf's siblings."""
    paths = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(below):
            if i ^ 1 < len(nodes):
                for k in leaves:
                    paths[k].append(nodes[i ^ 1])
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def manifest_of(spark, rows, spoilt=0):
    """The manifest of rows of which those with the id ``spoilt`` were changed later."""
    table = spark.createDataFrame(rows, SCHEMA)
    found = F.when(F.col("doc_id") == spoilt, F.lit("changed")).otherwise(F.col("text"))
    table = table.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    table = table.withColumn("found", leaf_digest(F.col("doc_id"), F.col("lang"), found))
    made = dataset_manifest(table, keep=["found"])
    return made.select("*", proof_digest(F.col("steps")).alias("proof"), folded_root(F.col("found"), F.col("steps")).alias("folded"))


def order(value):
    """Null first."""
    return value is not None, value


def expected(rows):
    """(doc_id, lang, leaf, subroot, root, proof) of every row."""
    langs = sorted({r[1] for r in rows}, key=order)
    groups = [sorted((r for r in rows if r[1] == lang), key=lambda r: (order(r[0]), leaf(r))) for lang in langs]
    trees = [tree([leaf(r) for r in group]) for group in groups]
    root, tops = tree([t[0] for t in trees])
    return sorted(
        (str(r[0]), str(lang), leaf(r), subroot, root, digest(*path, *top))
        for lang, group, (subroot, paths), top in zip(langs, groups, trees, tops)
        for r, path in zip(group, paths)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 300, 1025])
def test_manifest_of_one_large_and_several_small_groups(spark, size):
    odd = [(-1, None, None), (None, None, ""), (-3, "", "x" * 9000), (-4, "de", "ü€🎉"), (-4, "de", "ü€🎉"), (None, "de", None)]
    rows = [(*r, "extra", None) for r in [(i, "en", f"text {i}") for i in range(size)] + odd]
    made = manifest_of(spark, rows).collect()
    assert sorted((str(r.doc_id), str(r.lang), r.leaf, r.subroot, r.root, r.proof) for r in made) == expected(rows)
    assert {r.doc_id for r in made if r.folded != r.root} == {0}


def test_manifest_of_a_single_row_and_of_nothing(spark):
    (row,) = manifest_of(spark, [(5, "en", "a", None, None)]).collect()
    assert row.leaf == row.subroot == row.root == row.folded and row.proof == digest("")
    assert manifest_of(spark, []).collect() == []
