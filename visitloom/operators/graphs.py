"""Graph algorithms implemented as iterative joins and aggregations.

The graph stays distributed; only convergence metrics are collected to the driver. Every pass is
materialized to shared storage, which truncates lineage and limits recomputation after an executor
failure to one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.operators.joins import join_summary
from visitloom.operators.rows import union_by_name
from visitloom.storage import materialize

_JUMPS_PER_PASS = 3
_RANK_STEPS_PER_PASS = 8


def find_roots(pointers: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``next`` pointer to its ``root``, the node with no pointer.

    Returns ``node``, ``root`` and ``hops``; the last two are null if the path enters a cycle. Uses
    pointer jumping, so the number of passes is logarithmic in the length of the longest chain.
    """
    paths = materialize(
        pointers.selectExpr("node", "next as reached", "1L as hops", "false as ended")
    )
    num_unresolved = None
    while True:
        jumps = paths.toDF("reached", "further", "more_hops", "ends")
        extended = paths.filter("not ended")
        for _ in range(_JUMPS_PER_PASS):
            extended = extended.join(jumps, "reached", "left").selectExpr(
                "node",
                "nvl(further, reached) as reached",
                "hops + nvl(more_hops, 0) as hops",
                "nvl(ends, true) as ended",
            )
        paths = materialize(paths.filter("ended").unionByName(extended))
        prev_unresolved = num_unresolved
        num_unresolved = paths.filter("not ended").count()
        # Each pass resolves at least one acyclic path, so no progress means only cycles remain.
        if num_unresolved in (0, prev_unresolved):
            return paths.selectExpr(
                "node",
                "if(ended, reached, null) as root",
                "if(ended, hops, null) as hops",
            )


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another by non-null ``a`` and ``b``.

    A component is labelled by its smallest node, which is omitted from the output. Implements the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    It rewires the graph into stars without increasing the edge count, and converges in few passes
    even on long chains.
    """
    edges = links.filter("a != b").selectExpr(
        "greatest(a, b) as high", "least(a, b) as low"
    )
    edges = materialize(edges.distinct())
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high as node", "low as component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repeatedly replace each edge's ``low`` endpoint with its smallest lower neighbour, if any."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    for _ in range(_JUMPS_PER_PASS):
        edges = join_summary(edges, min_neighbours, ["low"], "left")
        edges = edges.selectExpr("high", "nvl(lowest, low) as low")
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    rewired = join_summary(edges, _find_min_neighbours(edges), ["high"])
    return rewired.selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("count(*) > 1 and bool_or(is_high) as tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, normalized to sum to 1.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``, and no self-loops. Dangling nodes
    distribute their score uniformly. The relative error of each score is at most ``tolerance``.

    The scores are proportional to the solution of x = 1 + damping * P'x. Once a step changes no
    entry by more than r, each entry's relative error is at most r; normalizing can double that.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    normalized_edges = join_summary(edges, out_weights, ["src"])
    normalized_edges = normalized_edges.selectExpr(
        "src", "dst", "weight / outflow as share"
    )
    # Zero-weight self-loops keep every node in the result and carry its previous score forward.
    transitions = materialize(
        union_by_name(
            [
                normalized_edges,
                nodes.selectExpr("node as src", "node as dst", "0d as share"),
            ]
        )
    )

    scores = nodes.select("node", F.lit(1 / (1 - damping)).alias("score"))
    while True:
        # With this hint, transitions are shuffled once per pass and never sorted; only the scores
        # are reshuffled at each step.
        for _ in range(_RANK_STEPS_PER_PASS):
            scores = (
                transitions.join(
                    scores.selectExpr("node as src", "score").hint("shuffle_hash"),
                    "src",
                )
                .groupBy(F.expr("dst as node"))
                .agg(
                    F.expr(f"1 + {damping}d * sum(score * share) as score"),
                    F.expr("max(if(src = dst, score, null)) as last_score"),
                )
            )
        scores = materialize(scores)
        max_delta, total = scores.selectExpr(
            "max(abs(score - last_score))", "sum(score)"
        ).first()
        if max_delta is None or max_delta <= tolerance / (2 + tolerance):
            return scores.select("node", (F.col("score") / total).alias("score"))
