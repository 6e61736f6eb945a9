"""Source row counts and model outputs: views, tables and a shared staging DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.operators.rows import union_by_name
from visitloom.plans.profile import statements
from visitloom.plans.profile.activity import (
    summarize_patient_activity,
    summarize_by_provider,
    visit_totals,
)
from visitloom.plans.profile.staging import read_visits
from visitloom.sources import Source, Warehouse
from visitloom.sources.schemas import INTENDED_KEYS
from visitloom.storage import StoredTable, output_folder, publish_view


def source_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Count total rows and rows with a non-null key in each of the profile's source tables."""
    tables = Warehouse(spark, source)
    return union_by_name(
        tables[name].selectExpr(
            f"'{name}' as table_name", "count(*) as row_count", f"count({key}) as keyed"
        )
        for name, key in INTENDED_KEYS.items()
    )


def visit_totals_view(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    view: str = "visit_totals",
) -> DataFrame:
    """Publish the visit totals as a view that is recomputed on each read."""
    publish_view(spark, view, statements.visit_totals(Warehouse(spark, source), clock))
    return spark.table(view)


def visit_totals_table(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    target: str | None = None,
) -> DataFrame:
    """Write the visit totals to a table, with a full refresh on each run."""
    table = StoredTable(spark, output_folder(spark, target, "visit_totals"))
    table.replace(visit_totals(spark, source, clock), as_of=clock.as_of.isoformat())
    return table.read()


def provider_visit_shares(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Compute each provider's share of a patient's visits.

    The provider and patient summaries share a staging DataFrame that is not materialized.
    """
    visits = read_visits(spark, source, clock)
    return (
        summarize_by_provider(visits)
        .groupBy("mrn", "visit_prov_id")
        .agg(F.sum("visit_count").alias("visits"))
        .join(summarize_patient_activity(visits, clock), "mrn")
        .selectExpr(
            "mrn", "visit_prov_id", "try_divide(visits, total_visits) as visit_share"
        )
    )
