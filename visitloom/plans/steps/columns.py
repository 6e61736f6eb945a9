"""Column-level business rules for the profile. Spark computes only what each column needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.patients import (
    resolved_gender,
    resolved_language,
    resolved_race,
    source_race,
)
from visitloom.plans.profile.activity import department_counts, visit_totals
from visitloom.plans.profile.demographics import (
    latest_visit_columns,
    seen_patients,
    with_age_band,
    with_lookups,
)
from visitloom.plans.steps.appointments import latest_visit_rows
from visitloom.rules import STANDARD_RULES, Rules
from visitloom.sources import Source, Warehouse, read_table


def new_patient_flags(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Set ``new_patient`` to 1 for patients with a new-patient visit and no follow-up."""
    return visit_totals(spark, source, clock).select("mrn", "new_patient")


def one_year_churn(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Flag patients with no booking and no visit in the last 12 months."""
    return visit_totals(spark, source, clock).select("mrn", "12_month_churn")


def two_year_churn(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Flag patients with no booking and no visit in the last 24 months."""
    return visit_totals(spark, source, clock).select("mrn", "24_month_churn")


def specialty_visit_counts(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Count each patient's visits in each configured specialty."""
    return department_counts(spark, source, clock, rules).select(
        "mrn", *rules.specialty_columns
    )


def provider_panel_cohort(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Flag patients with a visit to a panel provider, ignoring visits with a null CSN."""
    return department_counts(spark, source, clock).select("mrn", "ucop_pcp_population")


def primary_care_cohort(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Flag patients with a primary care visit, ignoring visits with a null CSN."""
    return department_counts(spark, source, clock, rules).select(
        "mrn", "pcp_population"
    )


def _read_latest_visits(
    spark: SparkSession, source: Source, clock: Clock, rules: Rules
) -> DataFrame:
    latest_visits = with_age_band(latest_visit_rows(spark, source, clock), rules)
    return latest_visits.select("*", *latest_visit_columns(rules))


def latest_payer_groups(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the payer class and payer group of each patient's latest visit."""
    latest_visits = _read_latest_visits(spark, source, clock, rules)
    return latest_visits.select("mrn", "fin_class_name", "most_recent_financial_class")


def latest_trainee_flags(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Flag patients whose latest visit was with a resident or fellow."""
    return _read_latest_visits(spark, source, clock, rules).select(
        "mrn", "visit_provider_type", "is_resident"
    )


def latest_age_bands(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return each patient's age and age band at their latest visit."""
    return _read_latest_visits(spark, source, clock, rules).select(
        "mrn", "age", "age_bucket"
    )


def latest_age_band_positions(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return each patient's age and age band sort key at their latest visit."""
    return _read_latest_visits(spark, source, clock, rules).select(
        "mrn", "age", "age_bucket_order"
    )


def source_races(spark: SparkSession, source: Source) -> DataFrame:
    """Derive a single race value from the source system's two race columns."""
    patients = read_table(spark, source, "patient")
    return patients.select("mrn", "race_1", "race_2", source_race().alias("race"))


def _read_patient_demographics(
    spark: SparkSession, source: Source, clock: Clock, fallback_table: str
) -> DataFrame:
    tables = Warehouse(spark, source)
    return with_lookups(
        seen_patients(tables, clock), tables, "dim_patient", fallback_table
    )


def gender_resolution(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the sex from both systems and the resolved value for each patient with a visit."""
    return _read_patient_demographics(spark, source, clock, "patient").select(
        "mrn", "patient_sex", "sex_name", resolved_gender(rules).alias("resolved")
    )


def race_resolution(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the ethnic group, race columns and resolved race for each patient with a visit."""
    return _read_patient_demographics(spark, source, clock, "patient").select(
        "mrn",
        "ethnic_group",
        "race",
        "race_1",
        "race_2",
        resolved_race(rules).alias("resolved"),
    )


def language_resolution(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the language from both systems and the resolved value for patients with a visit."""
    return _read_patient_demographics(spark, source, clock, "patient_language").select(
        "mrn", "language", "pt_language", resolved_language(rules).alias("resolved")
    )
