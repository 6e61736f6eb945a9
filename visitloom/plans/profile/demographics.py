"""Patient demographics from two systems, and details of each patient's latest visit.

Duplicate MRNs in a lookup table cause join fan-out. This is intentional: nothing is deduplicated
silently, and ``join_fanout_audit`` reports where it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.labels import text_flag
from visitloom.functions.patients import (
    age_bucket,
    age_bucket_order,
    age_years,
    is_trainee,
    payer_group,
    resolved_gender,
    resolved_language,
    resolved_race,
    source_race,
)
from visitloom.operators.joins import enrich
from visitloom.plans.profile.staging import get_latest_visits, stage_visits
from visitloom.rules import STANDARD_RULES, Rules
from visitloom.sources import Source, Warehouse
from visitloom.sources.schemas import PATIENT_KEYS


def with_lookups(
    patients: DataFrame, tables: Warehouse, *lookup_names: str
) -> DataFrame:
    """Join the named patient lookup tables on ``mrn``."""
    for lookup_name in lookup_names:
        patients = enrich(
            patients, tables[lookup_name], "mrn", PATIENT_KEYS[lookup_name]
        )
    return patients


def with_geography(patients: DataFrame, tables: Warehouse) -> DataFrame:
    """Add county, coordinates and population by joining on ``patient_zip_code``."""
    return enrich(patients, tables["population_zipcode_irs"], "patient_zip_code", "zip")


def with_all_lookups(patients: DataFrame, tables: Warehouse) -> DataFrame:
    """Join all lookup tables. The MRN joins run first so they reuse the same partitioning."""
    return with_geography(with_lookups(patients, tables, *PATIENT_KEYS), tables)


def with_age_band(visits: DataFrame, rules: Rules) -> DataFrame:
    """Add ``age_bucket`` and ``age_bucket_order``, parsing the age only once."""
    age = F.col("age_years")
    return visits.withColumn("age_years", age_years(rules)).withColumns(
        {
            "age_bucket": age_bucket(age, rules),
            "age_bucket_order": age_bucket_order(age, rules),
        }
    )


def latest_visit_columns(rules: Rules) -> list[Column]:
    """Return the latest-visit columns, aliased to their output names."""
    return [
        payer_group(rules).alias("most_recent_financial_class"),
        F.expr("appt_date as most_recent_visit"),
        F.expr("center_name as most_recent_visit_center"),
        # Downstream reports depend on this misspelled column name.
        F.expr("visit_prov_id as most_revent_visit_prov_id"),
        F.expr("visit_provider_name as most_recent_visit_provider_name"),
        F.expr("visit_provider_type as most_recent_visit_provider_type"),
        text_flag(is_trainee(rules)).alias("is_resident"),
    ]


def resolved_columns(rules: Rules) -> list[Column]:
    """Return reconciled gender, race and language; all three patient lookups must be joined."""
    return [
        resolved_gender(rules).alias("gender"),
        resolved_race(rules).alias("race"),
        resolved_language(rules).alias("pt_language"),
    ]


def seen_patients(tables: Warehouse, clock: Clock) -> DataFrame:
    """Return the distinct non-null ``mrn`` values of patients with a visit."""
    return stage_visits(tables["appointment"], clock, "mrn").select("mrn").distinct()


def latest_visit_demographics(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return each patient's latest visit with the source system's sex, race and language."""
    tables = Warehouse(spark, source)
    latest_visits = with_age_band(
        get_latest_visits(stage_visits(tables["appointment"], clock)), rules
    )
    return with_lookups(latest_visits, tables, "patient", "patient_language").select(
        "mrn",
        "fin_class_name",
        *latest_visit_columns(rules),
        "age_bucket",
        "age_bucket_order",
        source_race().alias("race"),
        F.expr("sex_name as gender"),
        "pt_language",
    )


def demographics_compact(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return each patient's latest payer class with the source system's sex and language."""
    demographics = latest_visit_demographics(spark, source, clock)
    return demographics.select("mrn", "fin_class_name", "gender", "pt_language")


def resolved_demographics(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Reconcile gender, race and language, preferring ``dim_patient`` over the source system."""
    tables = Warehouse(spark, source)
    patients = with_lookups(seen_patients(tables, clock), tables, *PATIENT_KEYS)
    return patients.select("mrn", *resolved_columns(rules))
