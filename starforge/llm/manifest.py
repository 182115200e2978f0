"""A Merkle tree over a dataset, with a proof for every row.

Each row's values are hashed to a leaf. The leaves of a group, in order, are
combined in pairs, level by level, to the group's root; the groups' roots are
combined in the same way to the root of the dataset. Whoever holds that one
digest can check any row with its proof: the siblings on the way up.

Proofs are found by pointer jumping. Every node knows the siblings towards an
ancestor; joining that table with itself appends the ancestor's own siblings,
which doubles the distance. After a few joins every leaf has reached the root.

Defined results for odd input: a null value has a mark of its own, so it differs
from an empty text; rows that repeat are leaves of their own, next to each other;
null group and null order values come first; an empty table has no rows and a null root.
Columns other than those asked for are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.ordering import join_same, running_totals
from starforge.llm.tasks import StoredTable

# levels built at once, from 2 ** LEVELS neighbouring nodes in one row
LEVELS = 8
# A step of a proof is empty (no sibling), or one of these marks and the sibling's digest.
LEFT, RIGHT = "L", "R"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over values in order: ``-`` for null, else the length in bytes, a colon and the text."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def proof_digest(steps: Column) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(steps, _sibling), ""), 256)


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to; equal to the dataset's root only if the row is unchanged."""

    def combine(node: Column, step: Column) -> Column:
        sibling = _sibling(step)
        return F.sha2(F.when(_side(step) == LEFT, F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(steps, leaf, combine)


def _side(step: Column) -> Column:
    return F.substring(step, 1, 1).cast("string")


def _sibling(step: Column) -> Column:
    return F.lower(F.hex(F.substring(step, 2, 32)))


def dataset_manifest(
    rows: DataFrame, leaf: str = "leaf", group: str = "lang", order: str = "doc_id", keep: Sequence[str] = ()
) -> DataFrame:
    """Every row's leaf, its group's root, the dataset's root and its proof.

    ``rows`` holds each row's digest in the column ``leaf``. Returns ``order``,
    ``group``, the columns of ``keep``, ``leaf``, ``subroot``, ``root`` and ``steps``.
    """
    columns = list(dict.fromkeys([order, group, leaf, *keep]))
    numbered = running_totals(
        rows.select(*columns), "manifest-leaves", [F.col(order).asc_nulls_first(), F.col(leaf)], group=[group]
    )
    leaves = StoredTable(numbered.drop("row_id").withColumnRenamed("before", "place"), "manifest-places").rows
    paths, subroots = tree_paths(leaves.select(F.col(group).alias("tree"), "place", F.col(leaf).alias("digest")))

    tops = running_totals(subroots, "manifest-groups", [F.col("tree").asc_nulls_first()])
    tops = tops.select("tree", "digest", F.col("before").alias("place"), F.lit("all").alias("top"))
    tops = StoredTable(tops, "manifest-group-places").rows
    top_paths, top_roots = tree_paths(tops.select(F.col("top").alias("tree"), "place", "digest"))
    found = top_roots.first()
    tops = tops.join(top_paths.select("place", F.col("steps").alias("_top_steps")), "place", "left").select(
        F.col("tree").alias(group), F.col("digest").alias("subroot"), "_top_steps"
    )

    proofs = join_same(leaves, paths.withColumnRenamed("tree", group), [group, "place"], "left")
    return join_same(proofs, tops, [group]).select(
        *columns,
        "subroot",
        F.lit(found.digest if found else None).cast("string").alias("root"),
        F.concat(_or_none("steps"), _or_none("_top_steps")).alias("steps"),
    )


def _or_none(steps: str) -> Column:
    """Steps, or no steps where a join found none: a root has none."""
    return F.coalesce(F.col(steps), F.array().cast("array<binary>"))


def tree_paths(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The proofs and roots of trees given by their leaves: ``tree``, ``place`` from 0, ``digest``.

    Returns (tree, place, steps) for every leaf and (tree, digest) for every root.
    """
    links, roots, height = tree_links(leaves)
    at_leaf = F.col("level") == 0
    paths = links.where(at_leaf).select("tree", "place", "steps")
    hops = links.where(~at_leaf)
    distance = 1
    while distance < height:
        # hops: nodes on every level that the distance divides, with the steps over that distance
        paths = _jump(paths, hops.where(F.col("level") == distance).drop("level"), distance)
        kept = hops.where(F.col("level") % (2 * distance) == 0)
        passed = hops.where(F.col("level") % (2 * distance) == distance).withColumn("level", F.col("level") - distance)
        hops = StoredTable(_jump(kept, passed, distance), "manifest-hops").rows
        distance *= 2
    return paths, roots


def _jump(nodes: DataFrame, ancestors: DataFrame, distance: int) -> DataFrame:
    """Append the ancestors' steps to those of nodes that lie ``distance`` levels below them."""
    level = [c for c in ("level",) if c in nodes.columns]
    below = nodes.withColumn("_ancestor", F.shiftright("place", distance))
    above = ancestors.withColumnsRenamed({"place": "_ancestor", "steps": "_further"})
    joined = join_same(below, above, ["tree", "_ancestor", *level], "left")
    steps = F.concat("steps", _or_none("_further"))
    return joined.select("tree", *level, "place", steps.alias("steps"))


def tree_links(leaves: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Every node but the roots, with the one step to its parent; the roots; and the height of the tallest tree.

    A level's last node may have no sibling; its digest is then hashed alone.
    """
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    sizes = StoredTable(
        sizes.select("tree", F.ceil(F.log2("size")).cast("int").alias("height")), "manifest-heights"
    ).rows
    tallest = sizes.agg(F.max("height")).first()[0] or 0
    nodes = join_same(leaves, sizes, ["tree"])
    links, roots = [], []
    for level in range(0, tallest + 1, LEVELS):
        block = nodes.groupBy("tree", "height", F.shiftright("place", LEVELS).alias("block")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"]).alias("level0")
        )
        for i in range(LEVELS):
            block = block.withColumn(f"level{i + 1}", _parents(F.col(f"level{i}")))
        built = StoredTable(block, "manifest-levels").rows
        left = F.col("height") - level  # levels from here to the root
        steps = F.array(*[F.when(left > i, _links(F.col(f"level{i}"), level + i, LEVELS - i)) for i in range(LEVELS)])
        links.append(
            built.select("tree", F.explode(F.flatten(F.filter(steps, lambda s: s.isNotNull()))).alias("link")).select(
                "tree", "link.*"
            )
        )
        tops = F.array(*[F.col(f"level{i}") for i in range(LEVELS + 1)])
        roots.append(built.where(left <= LEVELS).select("tree", F.get(F.get(tops, left), F.lit(0)).alias("digest")))
        nodes = built.where(left > LEVELS).select(
            "tree", "height", F.col("block").alias("place"), F.get(f"level{LEVELS}", F.lit(0)).alias("digest")
        )
    return _union(links), _union(roots), tallest


def _parents(nodes: Column) -> Column:
    """The digests of each two neighbouring nodes."""
    pairs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
    return F.transform(
        pairs, lambda i: F.sha2(F.concat(F.get(nodes, i * 2), F.coalesce(F.get(nodes, i * 2 + 1), F.lit(""))), 256)
    )


def _links(nodes: Column, level: int, bits: int) -> Column:
    """One (level, place, steps) entry for each node of a level; a block holds 2 ** ``bits`` of them."""

    def link(digest: Column, i: Column) -> Column:
        odd = i % 2 == 1
        sibling = F.get(nodes, i + F.when(odd, -1).otherwise(1))
        mark = F.when(odd, LEFT).otherwise(RIGHT).cast("binary")
        step = F.coalesce(F.concat(mark, F.unhex(sibling)), F.lit("").cast("binary"))
        place = F.shiftleft("block", bits) + i
        return F.struct(F.lit(level).alias("level"), place.alias("place"), F.array(step).alias("steps"))

    return F.transform(nodes, link)


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out
