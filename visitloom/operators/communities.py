"""Community detection in a weighted graph using a parallel variant of the Louvain method.

Nodes move to the neighbouring community with the highest modularity gain. Communities are then
aggregated into the nodes of a smaller graph and the process repeats (Blondel et al., 2008). Updates
are synchronous, so neighbours could oscillate between communities. To prevent that, moves to a
larger community are always allowed, but moves to a smaller one only on alternate iterations, and
never from a singleton community. A node's hash selects those iterations and weights are integers,
so partitioning does not affect the result.
"""

from __future__ import annotations

from itertools import count
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.operators.joins import join_summary
from visitloom.storage import materialize


def find_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 1e-3
) -> DataFrame:
    """Assign each ``node`` of an undirected graph a ``community``, labelled by its smallest node.

    ``edges`` has columns ``a``, ``b`` and a positive integer ``weight``. A higher ``resolution``
    produces smaller communities. Iterations and levels continue until modularity, which is at most
    1, improves by no more than ``tolerance``.
    """
    directed_edges = materialize(_build_directed_edges(edges))
    total_weight = directed_edges.agg(F.sum("weight")).first()[0]
    if total_weight is None:
        return _init_singleton_communities(directed_edges).select("node", "community")
    scaled_resolution = resolution / total_weight
    min_gain = tolerance * total_weight

    membership, gain = _run_local_moves(
        directed_edges,
        _init_singleton_communities(directed_edges),
        scaled_resolution,
        min_gain,
    )
    while gain > min_gain:
        coarse_edges = materialize(
            _aggregate_community_edges(directed_edges, membership)
        )
        coarse_membership, gain = _run_local_moves(
            coarse_edges,
            _init_singleton_communities(coarse_edges),
            scaled_resolution,
            min_gain,
        )
        merges = coarse_membership.selectExpr(
            "node as community", "community as merged"
        )
        membership = materialize(
            membership.join(merges, "community").selectExpr(
                "node", "merged as community", "degree"
            )
        )

    # Coarser levels only move whole communities, so finish by refining individual nodes.
    membership, _ = _run_local_moves(
        directed_edges, membership, scaled_resolution, min_gain
    )
    labels = membership.groupBy("community").agg(F.min("node").alias("name"))
    return join_summary(membership, labels, ["community"]).selectExpr(
        "node", "name as community"
    )


def _build_directed_edges(edges: DataFrame) -> DataFrame:
    """Symmetrize edges and add zero-weight self-loops so a node's own community is a candidate."""
    stack_expr = "stack(4, a, b, weight, b, a, weight, a, a, 0L, b, b, 0L) as (node, other, weight)"
    directed_edges = edges.selectExpr("a", "b", "bigint(weight) as weight").selectExpr(
        stack_expr
    )
    return directed_edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.expr("node as community"), F.expr("sum(weight) as degree")
    )


def _aggregate_community_edges(edges: DataFrame, membership: DataFrame) -> DataFrame:
    return (
        edges.join(membership.selectExpr("node", "community as here"), "node")
        .join(membership.selectExpr("node as other", "community as there"), "other")
        .groupBy(F.expr("here as node"), F.expr("there as other"))
        .agg(F.sum("weight").alias("weight"))
    )


def _run_local_moves(
    edges: DataFrame, membership: DataFrame, scaled_resolution: float, min_gain: float
) -> tuple[DataFrame, float]:
    """Move nodes until modularity converges, and return the best membership found and its gain.

    ``scaled_resolution`` is the resolution divided by total weight. Gains are in units of weight.
    """
    history: list[tuple[float, DataFrame]] = []
    for iteration in count():
        moves = materialize(
            _find_best_communities(edges, membership, scaled_resolution)
        )
        score = moves.selectExpr(
            f"sum(own_tie - {scaled_resolution}d * degree * own_volume)"
        ).first()[0]
        history.append(
            (round(score, 3), moves.selectExpr("node", "own as community", "degree"))
        )
        if iteration and score - history[-2][0] <= min_gain:
            best_score, best_membership = max(history, key=itemgetter(0))
            return best_membership, best_score - history[0][0]
        allow_smaller = f"xxhash64(node) & 1 = {iteration % 2} and own_volume > degree"
        is_larger = "(best.volume, best.community) > (own_volume, own)"
        membership = moves.selectExpr(
            "node",
            f"if({is_larger} or {allow_smaller}, best.community, own) as community",
            "degree",
        )


def _find_best_communities(
    edges: DataFrame, membership: DataFrame, scaled_resolution: float
) -> DataFrame:
    """Return each node's ``own`` community and the ``best`` of its own and neighbouring ones."""
    neighbour_weights = (
        edges.join(membership.selectExpr("node as other", "community"), "other")
        .groupBy("node", "community")
        .agg(F.expr("sum(if(node = other, 0, weight)) as tie"))
    )
    volumes = membership.groupBy("community").agg(F.sum("degree").alias("volume"))
    gain = f"tie - {scaled_resolution}d * degree * (volume - if(community = own, degree, 0))"
    return (
        join_summary(neighbour_weights, volumes, ["community"])
        .join(membership.selectExpr("node", "community as own", "degree"), "node")
        .groupBy("node", "own", "degree")
        .agg(
            F.expr(f"max(struct({gain}, community = own, volume, community)) as best"),
            F.expr("max(if(community = own, volume, null)) as own_volume"),
            F.expr("max(if(community = own, tie, null)) as own_tie"),
        )
    )
