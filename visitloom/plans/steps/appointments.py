"""Appointment filters, rankings and derived columns used by the patient profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import month_floor
from visitloom.functions.patients import (
    age_years,
    has_status,
    is_primary_care,
    is_trainee,
)
from visitloom.operators.joins import semi_join
from visitloom.operators.rows import filter_not_null
from visitloom.plans.profile.staging import (
    get_latest_visits,
    rank_bookings,
    rank_visits,
    read_visits,
    stage_bookings,
)
from visitloom.rules import CHURN_MONTHS, COMPLETED, SCHEDULED, STANDARD_RULES, Rules
from visitloom.sources import Source, read_table
from visitloom.sources.schemas import ENCOUNTER_SCHEMA

_BASE_COLUMNS = ["mrn", "csn", "appt_date"]


def encounter_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return all appointments with columns selected and renamed to match the staging view."""
    encounters = read_table(spark, source, "appointment").select(*ENCOUNTER_SCHEMA)
    return encounters.withColumnRenamed("csn", "pat_enc_csn_id")


def completed_or_scheduled(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointments with a completed or scheduled status."""
    appointments = read_table(spark, source, "appointment")
    return appointments.filter(has_status(COMPLETED, SCHEDULED)).select(
        *_BASE_COLUMNS, "appt_status"
    )


def appointments_in_lookback(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return appointments of any status dated on or after the start of the lookback window."""
    appointments = read_table(spark, source, "appointment").select(
        *_BASE_COLUMNS, "appt_status"
    )
    return appointments.filter(F.col("appt_date") >= clock.lookback_start)


def identified_appointments(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointments with a non-null MRN, which the profile requires."""
    return filter_not_null(read_table(spark, source, "appointment"), "mrn").select(
        *_BASE_COLUMNS, "appt_status"
    )


def appointments_preventing_churn(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return the recent visits and bookings that prevent a patient from counting as churned."""
    appt_date = F.col("appt_date")
    is_recent_visit = has_status(COMPLETED) & (
        appt_date >= clock.months_ago(CHURN_MONTHS)
    )
    is_booking = (
        has_status(SCHEDULED) & (appt_date >= clock.bookings_start) & ~F.isnull("mrn")
    )
    appointments = read_table(spark, source, "appointment")
    return appointments.filter(is_recent_visit | is_booking).select(
        *_BASE_COLUMNS, "appt_status"
    )


def primary_care_visits(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return visits in a primary care specialty."""
    visits = read_visits(spark, source, clock)
    return visits.filter(is_primary_care(rules)).select(
        *_BASE_COLUMNS, "dept_specialty_name"
    )


def trainee_visits(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return visits with a resident or fellow."""
    visits = read_visits(spark, source, clock)
    return visits.filter(is_trainee(rules)).select(
        *_BASE_COLUMNS, "visit_prov_id", "visit_provider_type"
    )


def visits_of_counted_patients(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return all visits for patients who have at least one visit with a non-null CSN."""
    visits = read_visits(spark, source, clock, "mrn")
    return semi_join(
        visits.select(*_BASE_COLUMNS), filter_not_null(visits, "csn"), "mrn"
    )


def visits_newest_first(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Rank each patient's visits by date, latest first."""
    return rank_visits(read_visits(spark, source, clock).select(*_BASE_COLUMNS))


def bookings_earliest_first(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Rank each patient's bookings by date, earliest first."""
    return rank_bookings(
        stage_bookings(read_table(spark, source, "appointment"), clock)
    )


def latest_visit_rows(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return each patient's latest visit with all encounter columns."""
    return get_latest_visits(
        read_visits(spark, source, clock).select(*ENCOUNTER_SCHEMA)
    )


def appointments_against_clock(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Flag whether each appointment is before the as-of time."""
    return read_table(spark, source, "appointment").select(
        *_BASE_COLUMNS,
        clock.now.alias("as_of"),
        (F.col("appt_date") < clock.now).alias("is_past"),
    )


def visit_months(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return each visit's month start and the time the visit leaves the lookback window."""
    return read_visits(spark, source, clock).select(
        *_BASE_COLUMNS,
        month_floor("appt_date").alias("month_start"),
        month_floor("appt_date", -clock.lookback_months - 1).alias(
            "leaves_lookback_at"
        ),
    )


def visit_ages(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the raw age and the parsed age in years for each visit."""
    visits = read_visits(spark, source, clock)
    return visits.select(*_BASE_COLUMNS, "age", age_years(rules).alias("age_years"))
