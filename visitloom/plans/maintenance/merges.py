"""Apply change feeds and deduplicate rows to build current tables, histories and change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import FEED_END, Clock
from visitloom.functions.dates import descending_time_key
from visitloom.operators.changes import apply_changes, build_version_history
from visitloom.plans.profile.activity import has_churned, summarize_patient_activity
from visitloom.sources import Source, Warehouse, read_table
from visitloom.storage import StoredTable, output_folder


def appointment_merge(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the change feed into the appointments and write them to ``appointment_merged``.

    Changes with a null encounter number (``csn``) cannot be applied and are written to
    ``appointment_merged_quarantine``.
    """
    folder = output_folder(spark, target, "appointment_merged")
    tables = Warehouse(spark, source)
    feed = tables["appointment_change"]
    StoredTable(spark, f"{folder}_quarantine").replace(
        feed.filter("csn is null").distinct()
    )
    merged = StoredTable(spark, folder)
    merged.replace(apply_changes(tables["appointment"], feed, "csn"))
    return merged.read()


def dim_patient_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each patient's address and demographics."""
    tables = Warehouse(spark, source)
    versions = build_version_history(
        tables["dim_patient"], tables["dim_patient_change"], "patient_mrn"
    )
    history = StoredTable(spark, output_folder(spark, target, "dim_patient_history"))
    history.replace(versions)
    return history.read()


def deduplicate_encounters(appointment: DataFrame) -> DataFrame:
    """Return the latest loaded row per encounter, with its input row count in ``source_rows``.

    Rows with a null ``csn`` are merged only with exact duplicates. Uses a single scan with partial
    aggregation before the shuffle. The sort key contains all of a row's values, so only the key is
    shuffled and the row is reconstructed from it.
    """
    value_columns = [
        column for column in appointment.columns if column not in ("csn", "loaded_at")
    ]
    sort_columns = map(F.col, ["loaded_at", *value_columns])
    sort_key = F.struct(
        *(part for value in sort_columns for part in (value.isNull(), value))
    )
    row_struct = F.struct(*appointment.columns)
    return (
        appointment.withColumn("loaded_at", descending_time_key("loaded_at"))
        .groupBy("csn", F.when(F.isnull("csn"), row_struct).alias("unnumbered"))
        .agg(F.min(sort_key).alias("row"), F.count("*").alias("source_rows"))
        .select("csn", "row.*", "source_rows")
        # descending_time_key is its own inverse, so this restores the original timestamp.
        .withColumn("loaded_at", descending_time_key("loaded_at"))
        .select(*appointment.columns, "source_rows")
    )


def encounter_dedup(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the latest row per encounter so that duplicates do not inflate visit counts."""
    encounters = StoredTable(spark, output_folder(spark, target, "encounter"))
    encounters.replace(deduplicate_encounters(read_table(spark, source, "appointment")))
    return encounters.read()


def visit_totals_change_log(
    spark: SparkSession,
    source: Source,
    clock: Clock = FEED_END,
    since: Clock | None = None,
) -> DataFrame:
    """Return the patients added, removed or changed between two builds of the visit totals.

    The old build uses the base appointments as of ``since`` (by default the end of the previous
    month). The new build applies the change feed and is computed as of ``clock``.
    """
    tables = Warehouse(spark, source)
    before = tables["appointment"]
    after = apply_changes(before, tables["appointment_change"], "csn")

    def build_totals(appointment: DataFrame, as_of: Clock, prefix: str) -> DataFrame:
        totals = summarize_patient_activity(appointment, as_of).select(
            "mrn", "total_visits", has_churned(as_of)
        )
        return totals.toDF("mrn", f"{prefix}_visits", f"{prefix}_churned")

    return (
        build_totals(before, since or clock.at_month_end(-1), "old")
        .join(build_totals(after, clock, "new"), "mrn", "full")
        .filter("not (old_visits <=> new_visits and old_churned <=> new_churned)")
        .selectExpr(
            "mrn",
            """case when old_visits is null then 'added'
                    when new_visits is null then 'removed'
                    else 'changed' end as difference""",
            "old_visits",
            "new_visits",
            "old_churned",
            "new_churned",
        )
    )
