"""Per-patient appointment aggregates: totals, churn, specialty mix and care cohorts.

Visits and bookings share one scan and one hash aggregation with fixed-size state per patient.
Partial aggregation runs before the shuffle, so an MRN with many rows does not cause skew, and
Spark prunes the measures that a job does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.labels import recode, text_flag
from visitloom.functions.patients import has_status, is_primary_care
from visitloom.operators.rows import filter_not_null
from visitloom.plans.profile.staging import (
    is_visit_or_booking,
    get_latest_visits,
    read_visits,
    stage_visits,
)
from visitloom.rules import (
    CHURN_HORIZONS,
    CHURN_MONTHS,
    COMPLETED,
    FOLLOW_UP,
    NEW,
    STANDARD_RULES,
    Rules,
)
from visitloom.sources import Source, Warehouse
from visitloom.sources.spelling import with_normalized_labels


def aggregate_activity(
    appointments: DataFrame, clock: Clock, *measures: Column
) -> DataFrame:
    """Aggregate counts and min/max dates per MRN with visits or bookings; supports streaming.

    Only ``total_visits`` is limited to counted visits (non-null ``csn``). Rows with a null MRN form
    one group, whose bookings are ignored because they cannot be linked to its visits. Additional
    ``measures`` may reference the ``is_visit`` and ``is_counted`` flags.
    """
    is_visit = has_status(COMPLETED)
    appt_date = F.col("appt_date")
    flags = {
        "is_visit": is_visit,
        "is_counted": is_visit & F.isnotnull("csn"),
        "is_booking": ~is_visit
        & (appt_date >= clock.bookings_start)
        & F.isnotnull("mrn"),
    }
    return (
        appointments.filter(is_visit_or_booking(clock))
        .withColumns(flags)
        .groupBy("mrn")
        .agg(
            F.expr("count_if(is_counted) as total_visits"),
            F.expr(f"count_if(is_visit and appt_group = '{NEW}') as new_visits"),
            F.expr(
                f"count_if(is_visit and appt_group = '{FOLLOW_UP}') as follow_up_visits"
            ),
            F.expr("min(if(is_visit, appt_date, null)) as first_visit"),
            F.expr("max(if(is_visit, appt_date, null)) as last_visit"),
            F.expr("min(if(is_booking, appt_date, null)) as first_booking"),
            F.expr("max(if(is_booking, appt_date, null)) as last_booking"),
            *measures,
        )
    )


def merge_activity_aggregates(aggregates: DataFrame, group_key: Column) -> DataFrame:
    """Merge the activity aggregates of all MRNs that share a grouping key."""
    return aggregates.groupBy(group_key).agg(
        *(
            F.sum(name).alias(name)
            for name in ("total_visits", "new_visits", "follow_up_visits")
        ),
        *(F.min(name).alias(name) for name in ("first_visit", "first_booking")),
        *(F.max(name).alias(name) for name in ("last_visit", "last_booking")),
    )


def filter_activity_with_visits(aggregates: DataFrame) -> DataFrame:
    """Filter to aggregates with a visit and add ``is_new``: a new-patient visit, no follow-ups."""
    is_new = F.expr("new_visits > 0 and follow_up_visits = 0")
    return filter_not_null(aggregates, "last_visit").withColumn("is_new", is_new)


def summarize_activity(
    appointments: DataFrame, clock: Clock, *measures: Column
) -> DataFrame:
    """Return activity aggregates and ``is_new`` for every MRN with visits."""
    return filter_activity_with_visits(
        aggregate_activity(appointments, clock, *measures)
    )


def summarize_patient_activity(
    appointments: DataFrame, clock: Clock, *measures: Column
) -> DataFrame:
    """Apply ``summarize_activity`` to rows with a non-null MRN."""
    return summarize_activity(filter_not_null(appointments, "mrn"), clock, *measures)


def summarize_care_activity(tables: Warehouse, clock: Clock, rules: Rules) -> DataFrame:
    """Extend ``summarize_patient_activity`` with specialty, primary care and panel counted visits."""
    specialty_columns = rules.specialty_columns
    specialties_by_index = {
        index: [name] for index, name in enumerate(specialty_columns.values())
    }
    panel = tables["provider_panel"].select("visit_prov_id")
    flagged_appointments = tables["appointment"].withColumns(
        {
            "on_panel": F.col("visit_prov_id").isin(panel),
            "specialty_slot": recode(
                F.col("dept_specialty_name"), specialties_by_index, None
            ),
            "in_primary_care": is_primary_care(rules),
        }
    )
    return summarize_patient_activity(
        flagged_appointments,
        clock,
        F.expr("count_if(is_counted and on_panel) as panel_visits"),
        F.expr("count_if(is_counted and in_primary_care) as primary_care_visits"),
        *(
            F.expr(f"count_if(is_counted and specialty_slot = {index}) as `{column}`")
            for index, column in enumerate(specialty_columns)
        ),
    )


def with_latest_visit(
    activity: DataFrame, appointments: DataFrame, clock: Clock
) -> DataFrame:
    """Left join the latest visit for each non-null MRN. Both sides are co-partitioned."""
    return activity.join(
        get_latest_visits(stage_visits(appointments, clock, "mrn")), "mrn", "left"
    )


def has_churned(clock: Clock, months: int = CHURN_MONTHS) -> Column:
    """Check whether an activity summary has no booking and a last visit over ``months`` ago."""
    return F.isnull("first_booking") & (F.col("last_visit") < clock.months_ago(months))


def churn_flags(clock: Clock) -> list[Column]:
    """``12_month_churn`` and ``24_month_churn`` of a summarized patient, as text."""
    return [
        text_flag(has_churned(clock, months)).alias(f"{months}_month_churn")
        for months in CHURN_HORIZONS
    ]


def specialty_counts(rules: Rules) -> list[Column]:
    """Return the specialty counts of ``summarize_care_activity``; null with no counted visits."""
    return [
        F.expr(f"if(total_visits > 0, `{c}`, null) as `{c}`")
        for c in rules.specialty_columns
    ]


def cohort_flag(count_column: str) -> Column:
    """Return a text flag for a positive visit count; null for a patient with no counted visits."""
    return F.when(F.expr("total_visits > 0"), text_flag(F.col(count_column) > 0))


def cohort_flags() -> list[Column]:
    """Return the provider panel and primary care cohort flags, aliased to their output names."""
    return [
        cohort_flag("panel_visits").alias("ucop_pcp_population"),
        cohort_flag("primary_care_visits").alias("pcp_population"),
    ]


def first_visit_date() -> Column:
    """Return the first visit as ``min_appt_date``; null for a patient with no counted visits."""
    return F.expr("if(total_visits > 0, first_visit, null) as min_appt_date")


def build_visit_totals(
    tables: Warehouse, clock: Clock, also: Sequence[str] = ()
) -> DataFrame:
    """Return the visit count, new-patient flag (0 or 1), churn flags and aggregates in ``also``."""
    return summarize_activity(tables["appointment"], clock).select(
        "mrn",
        "total_visits",
        F.expr("int(is_new) as new_patient"),
        *churn_flags(clock),
        *also,
    )


def visit_totals(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return each patient's visit count, new-patient flag and 12- and 24-month churn flags."""
    return build_visit_totals(Warehouse(spark, source), clock)


def visit_totals_any_case(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return the visit totals, ignoring case and trailing spaces when matching labels."""
    return build_visit_totals(with_normalized_labels(Warehouse(spark, source)), clock)


def department_counts(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return specialty counts, care cohorts and first visit for patients with a counted visit."""
    activity = summarize_care_activity(Warehouse(spark, source), clock, rules).filter(
        "total_visits > 0"
    )
    return activity.select(
        "mrn", *rules.specialty_columns, *cohort_flags(), first_visit_date()
    )


def first_visit(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return the first visit date in the lookback period for each patient with a counted visit."""
    activity = summarize_patient_activity(read_visits(spark, source, clock), clock)
    return activity.filter("total_visits > 0").select("mrn", first_visit_date())


def summarize_by_provider(visits: DataFrame) -> DataFrame:
    """Aggregate counted visits and the first visit date by patient, provider and specialty."""
    return visits.groupBy("mrn", "visit_prov_id", "dept_specialty_name").agg(
        F.count("csn").alias("visit_count"), F.min("appt_date").alias("min_appt_date")
    )


def provider_specialty_summary(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return the visit count and first visit date per patient, provider and specialty.

    Only patients with a counted visit are included, but individual groups may have a count of 0.
    """
    visits = read_visits(spark, source, clock, "mrn")
    counted_patients = filter_not_null(visits, "csn").select("mrn").distinct()
    return summarize_by_provider(visits).join(counted_patients, "mrn")
