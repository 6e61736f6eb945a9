"""Aggregated counts and dates used to derive the profile's flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import count_month_boundaries, shift_months
from visitloom.functions.labels import first_match, text_flag
from visitloom.functions.patients import is_primary_care
from visitloom.plans.profile.activity import (
    has_churned,
    summarize_activity,
    summarize_by_provider,
)
from visitloom.plans.profile.staging import read_visits, stage_bookings
from visitloom.rules import CHURN_HORIZONS, LONG_CHURN_MONTHS, STANDARD_RULES, Rules
from visitloom.sources import Source, read_table


def _read_activity_summary(
    spark: SparkSession, source: Source, clock: Clock
) -> DataFrame:
    return summarize_activity(read_table(spark, source, "appointment"), clock)


def counted_visits(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Count each patient's visits with a non-null CSN. The count can be 0."""
    return _read_activity_summary(spark, source, clock).select("mrn", "total_visits")


def patients_with_counted_visits(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return MRNs with a visit count greater than 0."""
    return counted_visits(spark, source, clock).filter("total_visits > 0")


def visit_kind_counts(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Count each patient's new, follow-up and recent visits, which determine the profile flags."""
    recency_filters = {
        f"visits_in_{months}_months": F.col("appt_date") >= clock.months_ago(months)
        for months in CHURN_HORIZONS
    }
    agg_exprs = (
        F.count_if(is_recent).alias(name) for name, is_recent in recency_filters.items()
    )
    visit_counts = summarize_activity(
        read_visits(spark, source, clock), clock, *agg_exprs
    )
    return visit_counts.select(
        "mrn", "new_visits", "follow_up_visits", *recency_filters
    )


def visits_by_provider(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return visit count and first visit per MRN, provider and specialty, including null keys."""
    return summarize_by_provider(read_visits(spark, source, clock))


def provider_specialty_counts(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Pivot each provider's visit counts (non-null CSNs) to one column per configured specialty."""
    grouped = read_visits(spark, source, clock).groupBy(
        "visit_prov_id", "dept_specialty_name"
    )
    visit_counts = grouped.agg(F.count("csn").alias("visits"))
    specialty = F.col("dept_specialty_name")
    count = F.col("visits")
    return visit_counts.groupBy("visit_prov_id").agg(
        *(
            F.sum(F.when(specialty == name, count).otherwise(0)).alias(column)
            for column, name in rules.specialty_columns.items()
        )
    )


def primary_care_providers(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Flag providers with a primary care visit, ignoring visits with a null CSN."""
    primary_care_count = F.count_if(is_primary_care(rules) & F.isnotnull("csn"))
    per_provider = read_visits(spark, source, clock).groupBy("visit_prov_id")
    return per_provider.agg((primary_care_count > 0).alias("gives_primary_care"))


def earliest_visits(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return the earliest visit date per MRN, rolled up from the provider and specialty level."""
    per_patient = visits_by_provider(spark, source, clock).groupBy("mrn")
    return per_patient.agg(F.min("min_appt_date").alias("min_appt_date"))


def first_bookings(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return the earliest booking for each MRN that has one, including MRNs with no visits."""
    bookings = stage_bookings(read_table(spark, source, "appointment"), clock)
    return bookings.groupBy("mrn").agg(F.min("appt_date").alias("next_scheduled_appt"))


def booked_flags(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return a string flag indicating whether each patient has an upcoming booking."""
    is_booked_ahead = text_flag(F.col("last_booking") >= clock.now)
    return _read_activity_summary(spark, source, clock).select(
        "mrn", is_booked_ahead.alias("booked_ahead")
    )


def churn_dates(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return the timestamps 12 and 24 months after each patient's last visit."""
    churn_date_columns = (
        shift_months("last_visit", n).alias(f"idle_{n}_months_at")
        for n in CHURN_HORIZONS
    )
    return _read_activity_summary(spark, source, clock).select(
        "mrn", "last_visit", *churn_date_columns
    )


def months_since_last_visit(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Count the month boundaries crossed since each patient's last visit."""
    months_since = count_month_boundaries("last_visit", clock.now).alias("months_since")
    return _read_activity_summary(spark, source, clock).select(
        "mrn", "last_visit", months_since
    )


def engagement_stages(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Classify each patient as lost, churned, new or established."""
    churn_stage = first_match(
        [(has_churned(clock, LONG_CHURN_MONTHS), "lost")], "churned"
    )
    stage = first_match(
        [(has_churned(clock), churn_stage), (F.col("is_new"), "new")], "established"
    )
    return _read_activity_summary(spark, source, clock).select(
        "mrn", stage.alias("stage")
    )
