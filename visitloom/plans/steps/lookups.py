"""Individual join steps of the profile. Each join preserves all patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.clock import SNAPSHOT, Clock
from visitloom.operators.joins import enrich, flag_matches
from visitloom.plans.profile.activity import department_counts
from visitloom.plans.profile.demographics import (
    latest_visit_demographics,
    seen_patients,
    with_geography,
    with_lookups,
)
from visitloom.plans.profile.staging import stage_bookings
from visitloom.plans.steps.appointments import latest_visit_rows
from visitloom.plans.steps.summaries import counted_visits, first_bookings
from visitloom.rules import UNKNOWN
from visitloom.sources import Source, Warehouse


def _enrich_latest_visits(
    lookup_table: str, tables: Warehouse, clock: Clock
) -> DataFrame:
    latest_visits = latest_visit_rows(tables.spark, tables, clock).select(
        "mrn", "csn", "appt_date"
    )
    return with_lookups(latest_visits, tables, lookup_table)


def latest_visit_with_patient(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Join the source system's sex and race columns to each patient's latest visit."""
    return _enrich_latest_visits("patient", Warehouse(spark, source), clock)


def latest_visit_with_language(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Join the source system's languages to each patient's latest visit, one row per language."""
    return _enrich_latest_visits("patient_language", Warehouse(spark, source), clock)


def source_languages(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return source system languages for each patient with a visit, defaulting to 'Unknown'."""
    tables = Warehouse(spark, source)
    return with_lookups(
        seen_patients(tables, clock), tables, "patient_language"
    ).fillna(UNKNOWN)


def totals_with_identity(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Join the patient dimension's identity, demographics and address to the visit counts."""
    tables = Warehouse(spark, source)
    return with_lookups(counted_visits(spark, tables, clock), tables, "dim_patient")


def totals_with_geography(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Join county, coordinates and population to the visit counts on the patient's ZIP code."""
    tables = Warehouse(spark, source)
    patient_totals = totals_with_identity(spark, tables, clock)
    return with_geography(
        patient_totals.select("patient_zip_code", "mrn", "total_visits"), tables
    )


def totals_with_specialty_counts(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Join specialty counts to the visit counts, leaving them null when ``total_visits`` is 0."""
    totals = counted_visits(spark, source, clock)
    return enrich(totals, department_counts(spark, source, clock), "mrn")


def totals_with_demographics(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Join demographics from each patient's latest visit to the visit counts."""
    totals = counted_visits(spark, source, clock)
    return enrich(totals, latest_visit_demographics(spark, source, clock), "mrn")


def totals_with_next_booking(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Join each patient's earliest booking, if any, to the visit counts."""
    return enrich(
        counted_visits(spark, source, clock),
        first_bookings(spark, source, clock),
        "mrn",
    )


def unbooked_flags(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Flag MRNs that have visits but no booking. A null MRN is always flagged as unbooked."""
    tables = Warehouse(spark, source)
    bookings = stage_bookings(tables["appointment"], clock)
    flagged_totals = flag_matches(
        counted_visits(spark, tables, clock), bookings, ["mrn"], "booked"
    )
    return flagged_totals.selectExpr("mrn", "not booked as unbooked")
