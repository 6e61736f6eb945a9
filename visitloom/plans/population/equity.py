"""Reports by race, gender and language.

A patient with conflicting lookup rows is counted once per distinct resolved value. Lookups are
deduplicated before joining, so duplicate rows cause neither double counting nor join fan-out.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.patients import (
    resolved_gender,
    resolved_language,
    resolved_race,
)
from visitloom.operators.joins import enrich
from visitloom.plans.profile.activity import has_churned, summarize_patient_activity
from visitloom.plans.profile.staging import stage_bookings
from visitloom.rules import STANDARD_RULES, Rules
from visitloom.sources import Source, Warehouse
from visitloom.sources.schemas import PATIENT_KEYS


def _join_distinct_lookup(
    patients: DataFrame, tables: Warehouse, lookup_name: str, *columns: str
) -> DataFrame:
    join_key = PATIENT_KEYS[lookup_name]
    return enrich(
        patients,
        tables[lookup_name].select(join_key, *columns).distinct(),
        "mrn",
        join_key,
    )


def churn_equity_report(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
    smallest_group: int = 11,
) -> DataFrame:
    """Compare churn by race and gender, suppressing small cells to prevent re-identification."""
    tables = Warehouse(spark, source)
    patients = summarize_patient_activity(tables["appointment"], clock)
    enriched = _join_distinct_lookup(
        patients, tables, "dim_patient", "patient_sex", "ethnic_group", "race"
    )
    enriched = _join_distinct_lookup(
        enriched, tables, "patient", "sex_name", "race_1", "race_2"
    )
    group_members = enriched.select(
        "mrn",
        resolved_race(rules).alias("race"),
        resolved_gender(rules).alias("gender"),
        has_churned(clock).alias("has_churned"),
    ).distinct()
    group_size = F.count("*")
    churn_count = F.count_if("has_churned")
    metrics = {
        "patients": group_size,
        "churned": churn_count,
        "churn_rate": churn_count / group_size,
    }
    return group_members.groupBy("race", "gender").agg(
        *(
            F.when(group_size >= smallest_group, metric).alias(name)
            for name, metric in metrics.items()
        )
    )


def interpreter_demand(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
    working_language: str = "English",
) -> DataFrame:
    """Count upcoming appointments by center, week and patient language for interpreter staffing."""
    tables = Warehouse(spark, source)
    clock = replace(clock, future_bookings_only=True)
    upcoming = stage_bookings(tables["appointment"], clock, "mrn")
    weekly_bookings = upcoming.groupBy(
        "mrn", "center_name", F.trunc("appt_date", "week").alias("week_start")
    ).count()
    enriched = _join_distinct_lookup(weekly_bookings, tables, "dim_patient", "language")
    enriched = _join_distinct_lookup(
        enriched, tables, "patient_language", "pt_language"
    )
    return (
        enriched.select(
            *weekly_bookings.columns, resolved_language(rules).alias("pt_language")
        )
        .filter(F.col("pt_language") != working_language)
        .distinct()
        .groupBy("center_name", "week_start", "pt_language")
        .agg(F.sum("count").alias("bookings"), F.count("*").alias("patients"))
    )
