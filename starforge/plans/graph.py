"""The commenter-to-author interaction graph: communities and influence.

Both algorithms iterate DataFrame joins and aggregations until convergence,
with no cap on rounds. Each round's result is checkpointed to the shared
checkpoint folder, so lineage stays short and a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.metrics import interaction_edges
from starforge.session import shared_dir


def _undirected_pairs(records: DataFrame) -> DataFrame:
    """Distinct (a, b) with a > b for every commenter-author link of two users."""
    e = interaction_edges(records).where(F.col("commenter_id") != F.col("author_id"))
    return e.select(
        F.greatest("commenter_id", "author_id").alias("a"),
        F.least("commenter_id", "author_id").alias("b"),
    ).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _one_task_per_core(table: DataFrame) -> DataFrame:
    """Keep a table of short rows in few pieces: one small task per shuffle partition takes longer than its work."""
    return table.coalesce(table.sparkSession.sparkContext.defaultParallelism)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest of its neighbourhood."""
    nb = _both_ways(edges)
    mins = nb.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        nb.where(F.col("v") > F.col("u"))
        .join(mins, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    nb = _both_ways(edges)
    smaller = nb.where(F.col("v") < F.col("u"))
    mins = smaller.groupBy("u").agg(F.min("v").alias("m"))
    spokes = (
        smaller.join(mins, "u")
        .where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
    )
    centre = mins.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(centre).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every leaf has exactly one centre and no centre is itself a leaf."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("centres"), F.lit(0).alias("leaves")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("centres"), F.lit(1).alias("leaves"))
    )
    nodes = ends.groupBy("node").agg(F.sum("centres").alias("centres"), F.max("leaves").alias("leaves"))
    return not nodes.agg(F.max(F.expr("centres > 1 OR centres + leaves > 1"))).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with the smallest node of its component.

    ``edges`` holds (a, b) with a > b. Alternating large-star and small-star
    steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014) turn the graph into stars centred on each component's minimum in
    O(log^2 n) rounds. The loop stops when the graph consists of stars only.
    Returns (node, component).
    """
    spark = edges.sparkSession
    shared_dir(spark)
    current = edges.checkpoint()
    while not _all_stars(current):
        larger = _one_task_per_core(_large_star(current))
        current = _one_task_per_core(_small_star(larger)).checkpoint()
    centres = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        centres.select("node", F.col("node").alias("component"))
    )


def interaction_components(records: DataFrame) -> DataFrame:
    """Users linked by commenting on each other's posts, grouped into communities."""
    labels = connected_components(_undirected_pairs(records))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("user_id"),
        F.col("component").alias("component_id"),
        "component_size",
    )


def pagerank(
    weighted_edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """PageRank of a weighted directed graph, dangling mass spread evenly.

    ``weighted_edges`` holds (src, dst, weight). Iterates
    score(v) = (1 - d)/N + d * (sum over u -> v of score(u) * w / out(u) + dangling/N)
    until the largest relative change is below ``tolerance``. Returns
    (node, score); scores sum to 1.
    """
    spark = weighted_edges.sparkSession
    shared_dir(spark)
    out = weighted_edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = (
        weighted_edges.join(out, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
        .checkpoint()
    )
    nodes = (
        weighted_edges.select(F.col("src").alias("node"))
        .unionByName(weighted_edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    scores = nodes.withColumn("score", F.lit(1.0 / n)).checkpoint()
    while True:
        dangling_mass = scores.where("dangling").agg(F.sum("score")).first()[0] or 0.0
        received = (
            links.join(scores.select(F.col("node").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        updated = (
            scores.join(received, "node", "left")
            .select(
                "node",
                "dangling",
                (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("new"),
                F.col("score").alias("old"),
            )
            .checkpoint()
        )
        change = updated.agg(F.max(F.abs(F.col("new") - F.col("old")) / F.col("new"))).first()[0]
        scores = updated.select("node", "dangling", F.col("new").alias("score"))
        if change is None or change < tolerance:
            return scores.select("node", "score")


def commenter_influence_rank(records: DataFrame) -> DataFrame:
    """Influence of each user in the commenter -> author graph, weighted by comments."""
    e = interaction_edges(records).where(F.col("commenter_id") != F.col("author_id"))
    weighted = e.groupBy(
        F.col("commenter_id").alias("src"), F.col("author_id").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return pagerank(weighted).select(F.col("node").alias("user_id"), "score")
