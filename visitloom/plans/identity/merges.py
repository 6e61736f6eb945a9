"""Resolve patient identities from the medical record number (MRN) merge log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.operators.graphs import connected_components, find_roots
from visitloom.operators.joins import enrich
from visitloom.operators.rows import first_per_key, filter_not_null
from visitloom.plans.profile.activity import (
    has_churned,
    merge_activity_aggregates,
    aggregate_activity,
    filter_activity_with_visits,
)
from visitloom.sources import Source, Warehouse, read_table
from visitloom.storage import StoredTable, output_folder

PAIR_COLUMNS = ["mrn_a", "mrn_b"]


def get_merged_pairs(mrn_merge: DataFrame) -> DataFrame:
    """Return the MRN pair of each merge with ``mrn_a < mrn_b``, excluding self-merges."""
    return mrn_merge.filter("old_mrn != new_mrn").selectExpr(
        "least(old_mrn, new_mrn) as mrn_a", "greatest(old_mrn, new_mrn) as mrn_b"
    )


def resolve_surviving_mrns(mrn_merge: DataFrame) -> DataFrame:
    """Map each retired MRN to its surviving MRN, following the latest merge at every hop."""
    merges = mrn_merge.filter("old_mrn != new_mrn")
    latest_merges = first_per_key(
        merges, ["old_mrn"], [F.desc("merged_at"), F.desc("merge_id")]
    )
    return find_roots(
        latest_merges.selectExpr("old_mrn as node", "new_mrn as next")
    ).selectExpr(
        "node as old_mrn",
        "root as surviving_mrn",
        "int(hops) as hops",
        "root is null as unresolved",
    )


def mrn_merge_survivors(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write a crosswalk from retired to surviving MRNs, flagging chains that end in a cycle."""
    crosswalk = StoredTable(spark, output_folder(spark, target, "mrn_crosswalk"))
    crosswalk.replace(resolve_surviving_mrns(read_table(spark, source, "mrn_merge")))
    return crosswalk.read()


def person_level_totals(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return visit totals and flags per person, aggregated across all MRNs linked by merges.

    ``person_id`` is the smallest of the person's MRNs.
    """
    tables = Warehouse(spark, source)
    components = connected_components(
        get_merged_pairs(tables["mrn_merge"]).toDF("a", "b")
    )
    mrn_activity = aggregate_activity(
        filter_not_null(tables["appointment"], "mrn"), clock
    )
    person_id = F.coalesce("component", "mrn").alias("person_id")
    person_activity = filter_activity_with_visits(
        merge_activity_aggregates(
            enrich(mrn_activity, components, "mrn", "node"), person_id
        )
    )
    return enrich(
        person_activity,
        components.groupBy("component").count(),
        "person_id",
        "component",
    ).select(
        "person_id",
        F.expr("1 + nvl(count, 0) as record_numbers"),
        "total_visits",
        "last_visit",
        F.expr("is_new as new_patient"),
        has_churned(clock).alias("churned"),
    )
