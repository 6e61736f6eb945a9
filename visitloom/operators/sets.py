"""Set similarity joins over (owner, member) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.operators.joins import flag_matches, tiled_join
from visitloom.operators.rows import union_by_name
from visitloom.storage import materialize

_PAIR_COLUMNS = ["owner_a", "owner_b"]


def explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode a short array into one row per pair, with the earlier element in ``first_col``."""
    return (
        df.select("*", F.posexplode(array_col).alias("_place", first_col))
        .withColumn(
            second_col,
            F.explode(F.expr(f"slice({array_col}, _place + 2, size({array_col}))")),
        )
        .drop("_place", array_col)
    )


def find_similar_sets(
    edges: DataFrame, threshold: float, hub_threshold: int = 32
) -> DataFrame:
    """Return all pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``edges`` must have non-null ``owner`` and ``member`` columns. The result is exact and contains
    ``owner_a``, ``owner_b``, ``shared`` and ``similarity``, with ``owner_a < owner_b``.

    A *hub* is a member of more than ``hub_threshold`` sets; joining on it would approach a cross
    join. Candidates therefore come from non-hub members, with bounded fan-out per edge, and hubs
    are looked up only for pairs that could still reach the threshold. Two sets can qualify on hubs
    alone only if hubs make up a large fraction of both, so only those sets are joined on hubs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    edges = edges.select("owner", "member").distinct()
    hubs = edges.groupBy("member").count().filter(f"count > {hub_threshold}")
    edges = materialize(flag_matches(edges, hubs, ["member"], "is_hub"))
    hub_edges = edges.filter("is_hub").select("owner", "member")
    set_stats = materialize(
        edges.groupBy("owner").agg(
            F.expr("count(*) as size"), F.expr("count_if(is_hub) as hubs")
        )
    )

    owners = F.sort_array(F.collect_list("owner")).alias("owners")
    non_hub_pairs = explode_pairs(
        edges.filter("not is_hub").groupBy("member").agg(owners),
        "owners",
        *_PAIR_COLUMNS,
    )
    pairs = (
        union_by_name(
            [
                non_hub_pairs,
                _find_hub_candidate_pairs(
                    hub_edges.join(set_stats, "owner"), threshold
                ),
            ]
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("member").alias("direct"))
    )
    for side in "ab":
        pairs = pairs.join(
            set_stats.toDF(*(f"{name}_{side}" for name in set_stats.columns)),
            f"owner_{side}",
        )
    candidates = materialize(
        pairs.filter(_jaccard("direct + least(hubs_a, hubs_b)") >= threshold)
    )

    shared_hubs = (
        candidates.join(hub_edges.toDF("owner_a", "member"), "owner_a")
        .join(hub_edges.toDF("owner_b", "member"), ["owner_b", "member"])
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )
    return (
        candidates.join(shared_hubs, _PAIR_COLUMNS, "left")
        .withColumn("shared", F.expr("direct + nvl(count, 0)"))
        .select(*_PAIR_COLUMNS, "shared", _jaccard("shared").alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def _jaccard(overlap_expr: str) -> Column:
    return F.expr(f"({overlap_expr}) / (size_a + size_b - ({overlap_expr}))")


def _find_hub_candidate_pairs(hub_edges: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs that could reach the threshold through shared hubs alone.

    For threshold t, the overlap must cover at least t of the larger set and 2t / (1 + t) of the
    smaller set.
    """
    hub_ratio = F.expr("hubs / size")
    relaxed_threshold = threshold * (1 - 1e-9)
    larger = hub_edges.filter(hub_ratio >= relaxed_threshold).selectExpr(
        "member", "struct(size, owner) as a"
    )
    smaller = hub_edges.filter(
        hub_ratio >= 2 * relaxed_threshold / (1 + relaxed_threshold)
    )
    return (
        tiled_join(
            larger, smaller.selectExpr("member", "struct(size, owner) as b"), ["member"]
        )
        .filter("a > b")
        .selectExpr(
            "least(a.owner, b.owner) as owner_a",
            "greatest(a.owner, b.owner) as owner_b",
        )
    )
