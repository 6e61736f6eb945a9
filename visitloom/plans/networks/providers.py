"""Provider centrality, care team detection and patient panel similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.operators.communities import find_communities
from visitloom.operators.graphs import page_rank
from visitloom.operators.joins import enrich, join_summary
from visitloom.operators.sets import find_similar_sets
from visitloom.plans.profile.staging import read_visits
from visitloom.plans.utilization.pathways import get_visit_transitions
from visitloom.sources import Source
from visitloom.storage import materialize

# Edge weights are scaled to integers (millionths of a patient) so that their sums are exact.
_PATIENT_WEIGHT_SCALE = 1_000_000


def get_provider_transitions(visits: DataFrame) -> DataFrame:
    """Return ``mrn``, the previous provider ``src`` and the provider ``dst`` per distinct visit."""
    transitions = get_visit_transitions(visits, "visit_prov_id")
    return transitions.selectExpr(
        "mrn", "origin.visit_prov_id as src", "visit_prov_id as dst"
    )


def provider_flow_rank(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT, damping: float = 0.85
) -> DataFrame:
    """Rank providers by PageRank on the graph of patient transitions between providers."""
    visits = read_visits(spark, source, clock, "mrn", "visit_prov_id")
    transition_counts = materialize(
        get_provider_transitions(visits).groupBy("src", "dst").count()
    )
    handovers = transition_counts.filter("src != dst").withColumnRenamed(
        "count", "weight"
    )
    providers = transition_counts.groupBy(F.expr("dst as node")).agg(
        F.expr("sum(if(src != dst, count, 0)) as handovers_in")
    )
    outgoing_counts = handovers.groupBy("src").agg(F.sum("weight").alias("given"))
    return (
        enrich(providers, outgoing_counts, "node", "src")
        .join(page_rank(providers, handovers, damping), "node")
        .selectExpr(
            "node as visit_prov_id",
            "handovers_in",
            "nvl(given, 0) as handovers_out",
            "score",
        )
    )


def provider_care_teams(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    resolution: float = 1.0,
) -> DataFrame:
    """Detect informal care teams: communities of providers who share many patients.

    Community detection runs on the bipartite patient-provider graph, which has at most one edge per
    visit, whereas pairing each patient's providers would be quadratic. Every shared patient has the
    same total weight, split evenly across their providers, so that an MRN used by many people
    cannot merge all teams into one.

    Returns each provider with their team (identified by its smallest provider id), their patient
    count, and the fraction of their edge weight that falls within the team. A provider with no
    shared patients forms a singleton team.
    """
    visits = read_visits(spark, source, clock, "mrn", "visit_prov_id")
    patient_providers = visits.select("mrn", "visit_prov_id").distinct()
    patient_providers = materialize(
        join_summary(
            patient_providers, patient_providers.groupBy("mrn").count(), ["mrn"]
        )
    )
    edges = patient_providers.filter("count > 1").selectExpr(
        "visit_prov_id",
        "concat('provider ', visit_prov_id) as a",
        "concat('patient ', mrn) as b",
        f"ceil({_PATIENT_WEIGHT_SCALE} / count) as weight",
    )
    # Patient nodes double a community's volume, so halve the resolution to compensate.
    communities = materialize(find_communities(edges, resolution / 2))
    members = (
        edges.join(communities.toDF("a", "community"), "a")
        .join(communities.toDF("b", "their_community"), "b")
        .groupBy("visit_prov_id", "community")
        .agg(
            F.expr(
                "sum(if(community = their_community, weight, 0)) / sum(weight) as in_team_share"
            )
        )
    )
    teams = members.groupBy("community").agg(
        F.min("visit_prov_id").alias("team_id"), F.count("*").alias("team_size")
    )
    providers = patient_providers.groupBy("visit_prov_id").agg(
        F.count("*").alias("patients")
    )
    members = join_summary(members, teams, ["community"])
    return enrich(providers, members, "visit_prov_id").selectExpr(
        "visit_prov_id",
        "nvl(team_id, visit_prov_id) as team_id",
        "nvl(team_size, 1) as team_size",
        "patients",
        "in_team_share",
    )


def approx_similar_provider_panels(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    min_similarity: float = 0.1,
) -> DataFrame:
    """Find pairs of providers with similar patient panels, who could cover for each other.

    Uses the Jaccard similarity of the two patient sets. The search prunes only candidates that
    cannot reach ``min_similarity``, so there are no false negatives.
    """
    visits = read_visits(spark, source, clock, "mrn", "visit_prov_id")
    pairs = find_similar_sets(
        visits.selectExpr("visit_prov_id as owner", "mrn as member"), min_similarity
    )
    return pairs.toDF("provider_a", "provider_b", "shared_patients", "similarity")
