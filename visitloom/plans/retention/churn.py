"""Churn broken down by payer, age, provider, care cohort and time since the last visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import count_month_boundaries
from visitloom.functions.patients import payer_group
from visitloom.operators.joins import null_safe_join
from visitloom.plans.profile.activity import (
    summarize_care_activity,
    cohort_flag,
    has_churned,
    summarize_patient_activity,
    with_latest_visit,
)
from visitloom.plans.profile.demographics import with_age_band
from visitloom.rules import CHURN_HORIZONS, CHURN_MONTHS, STANDARD_RULES, Rules
from visitloom.sources import Source, Warehouse, read_table
from visitloom.storage import materialize


def churn_by_payer_and_age(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Report churn by the latest visit's payer group and age band, with subtotals under 'All'."""
    appointment = read_table(spark, source, "appointment")
    patients = with_latest_visit(
        summarize_patient_activity(appointment, clock), appointment, clock
    )
    group_cols = ["payer_group", "age_bucket"]
    group_counts = (
        with_age_band(patients, rules)
        .withColumn("payer_group", payer_group(rules))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("patients"),
            *(
                F.count_if(has_churned(clock, n)).alias(f"churned_{n}")
                for n in CHURN_HORIZONS
            ),
        )
    )
    return (
        group_counts.cube(*group_cols)
        .agg(
            *(
                F.sum(column).alias(column)
                for column in group_counts.drop(*group_cols).columns
            )
        )
        .fillna("All", group_cols)
        .withColumn("churn_rate", F.expr(f"churned_{CHURN_MONTHS} / patients"))
    )


def provider_churn_scorecard(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Compare each provider's observed churn with the expected churn for their specialty mix.

    Patients are attributed to the provider of their latest visit. A ``churn_ratio`` above 1 means
    higher churn than expected.
    """
    appointment = read_table(spark, source, "appointment")
    patients = with_latest_visit(
        summarize_patient_activity(appointment, clock), appointment, clock
    )
    caseloads = materialize(
        patients.groupBy("visit_prov_id", "dept_specialty_name").agg(
            F.count("*").alias("patients"),
            F.count_if("is_new").alias("new_patients"),
            F.count_if(has_churned(clock)).alias("churned"),
        )
    )
    baseline_rates = caseloads.groupBy("dept_specialty_name").agg(
        F.expr("sum(churned) / sum(patients) as usual_rate")
    )
    return (
        null_safe_join(caseloads, baseline_rates, ["dept_specialty_name"])
        .groupBy("visit_prov_id")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("patients", "new_patients", "churned")
            ),
            F.expr("sum(patients * usual_rate) as expected_churned"),
        )
        .withColumn("churn_ratio", F.try_divide("churned", "expected_churned"))
    )


def care_cohort_summary(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Summarize patient counts, visits and churn by panel and primary care cohort membership."""
    return (
        summarize_care_activity(Warehouse(spark, source), clock, rules)
        .groupBy(
            cohort_flag("panel_visits").alias("panel_cohort"),
            cohort_flag("primary_care_visits").alias("primary_care_cohort"),
        )
        .agg(
            F.count("*").alias("patients"),
            F.sum("total_visits").alias("visits"),
            F.sum("primary_care_visits").alias("primary_care_visits"),
            F.count_if(has_churned(clock)).alias("churned"),
        )
        .withColumn("churn_rate", F.expr("churned / patients"))
    )


def recency_distribution(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Count total and booked patients by calendar months since their last visit."""
    per_month = (
        summarize_patient_activity(read_table(spark, source, "appointment"), clock)
        .groupBy(count_month_boundaries("last_visit", clock.now).alias("months_since"))
        .agg(
            F.count("*").alias("patients"),
            F.count("first_booking").alias("booked_patients"),
        )
    )
    # Unpartitioned windows are safe here: the input has only one row per calendar month.
    cumulative_patients = F.sum("patients").over(Window.orderBy("months_since"))
    total_patients = F.sum("patients").over(Window.partitionBy())
    return per_month.withColumn(
        "cumulative_share", cumulative_patients / total_patients
    )
