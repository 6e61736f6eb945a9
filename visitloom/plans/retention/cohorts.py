"""Cohort analyses that track patients from their first visit.

Visits are first deduplicated by calendar day or month, so each patient's window partition is
bounded by the date range regardless of how many visits the MRN has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import count_month_boundaries, month_starts
from visitloom.operators.rows import union_by_name, top_per_key
from visitloom.plans.profile.staging import read_visits, get_visits_before
from visitloom.rules import CHURN_MONTHS, FOLLOW_UP, NEW
from visitloom.sources import Source, read_table

_PATIENT_SPECIALTY_KEYS = ["mrn", "dept_specialty_name"]


def _read_visit_months(spark: SparkSession, source: Source, clock: Clock) -> DataFrame:
    """Return each patient's distinct visit months across all complete months of history."""
    visits = get_visits_before(
        read_table(spark, source, "appointment"), clock.month_start()
    )
    return visits.select("mrn", F.trunc("appt_date", "month").alias("month")).distinct()


def cohort_retention(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by first visit month."""
    return (
        _read_visit_months(spark, source, clock)
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("mrn")))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_patients"))
        .select(
            "cohort_month",
            count_month_boundaries("cohort_month", "month").alias("months_after"),
            # Every member is active in the cohort's first month, so the max is the cohort size.
            F.max("active_patients")
            .over(Window.partitionBy("cohort_month"))
            .alias("cohort_size"),
            "active_patients",
        )
        .withColumn("retention", F.expr("active_patients / cohort_size"))
    )


def active_base_monthly(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    active_months: int = CHURN_MONTHS,
) -> DataFrame:
    """Count active, first-time, returning and lapsed patients per month.

    A patient is active if seen in the last ``active_months`` months. The active count is the
    running sum of first-time plus returning minus lapsed patients, which is exact and avoids
    exploding each visit into one row per active month.
    """
    patient_window = Window.partitionBy("mrn").orderBy("month")
    expiry_month = F.add_months("month", active_months)
    active_periods = _read_visit_months(spark, source, clock).select(
        "month",
        expiry_month.alias("expires"),
        F.lag(expiry_month).over(patient_window).alias("expired"),
        F.lead("month").over(patient_window).alias("next_month"),
    )
    per_month = active_periods.groupBy("month", "expires").agg(
        F.expr("count_if(expired is null) as joined"),
        F.expr("count_if(expired < month) as came_back"),
        F.expr("count_if(next_month is null or next_month > expires) as will_lapse"),
    )
    monthly_changes = per_month.selectExpr(
        "stack(2, month, joined, came_back, 0L, expires, 0L, 0L, will_lapse)"
        " as (month_start, first_time, returned, lapsed)"
    )
    report_months = month_starts(clock.lookback_start, clock.month_start(1))
    calendar = spark.range(1).select(F.explode(report_months).alias("month_start"))
    count_cols = ["first_time", "returned", "lapsed"]
    return (
        union_by_name([monthly_changes, calendar])
        .groupBy("month_start")
        .agg(*(F.expr(f"nvl(sum({column}), 0) as {column}") for column in count_cols))
        .selectExpr(
            "month_start",
            "sum(first_time + returned - lapsed) over (order by month_start) as active_patients",
            *count_cols,
        )
        .filter(F.array_contains(report_months, F.col("month_start")))
    )


def new_patient_conversion(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT, within_days: int = 90
) -> DataFrame:
    """Compute the new-patient follow-up conversion rate per specialty and month.

    A patient converts by attending a follow-up within ``within_days`` of their first new-patient
    visit. Only patients whose conversion window has fully elapsed are counted.
    """
    visits = read_visits(spark, source, clock, *_PATIENT_SPECIALTY_KEYS)
    visit_days = visits.filter(F.col("appt_group").isin(NEW, FOLLOW_UP)).select(
        *_PATIENT_SPECIALTY_KEYS,
        F.to_date("appt_date").alias("day"),
        (F.col("appt_group") == NEW).alias("as_new"),
    )
    start_date = F.min(F.expr("if(as_new, day, null)")).over(
        Window.partitionBy(*_PATIENT_SPECIALTY_KEYS)
    )
    new_patients = (
        visit_days.distinct()
        .withColumn("start", start_date)
        .filter(F.datediff(clock.now, "start") > within_days)
        .withColumn("wait", F.expr("if(as_new, null, datediff(day, start))"))
        .groupBy(*_PATIENT_SPECIALTY_KEYS, "start")
        .agg(
            F.min(F.when(F.col("wait").between(1, within_days), F.col("wait"))).alias(
                "wait"
            )
        )
    )
    start_month = F.trunc("start", "month").alias("start_month")
    return new_patients.groupBy("dept_specialty_name", start_month).agg(
        F.count("*").alias("new_patients"),
        F.count("wait").alias("converted"),
        F.expr("count(wait) / count(*) as conversion_rate"),
        F.avg("wait").alias("mean_days"),
    )


def return_time_survival(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days from first to second visit, per specialty.

    Patients who have not returned are right-censored: they remain at risk up to ``clock.now``.
    """
    visits = read_visits(spark, source, clock, *_PATIENT_SPECIALTY_KEYS).filter(
        F.col("appt_date") < clock.now
    )
    visit_days = visits.select(
        *_PATIENT_SPECIALTY_KEYS, F.to_date("appt_date").alias("day")
    ).distinct()
    cases = (
        top_per_key(visit_days, _PATIENT_SPECIALTY_KEYS, ["day"], 2, "visit_no")
        .groupBy(*_PATIENT_SPECIALTY_KEYS)
        .agg(
            F.expr("min(day) as first_day"),
            F.expr("max(if(visit_no = 2, day, null)) as second_day"),
        )
    )
    duration = F.datediff(F.coalesce("second_day", F.to_date(clock.now)), "first_day")
    per_duration = cases.groupBy(
        "dept_specialty_name", duration.alias("days_after")
    ).agg(F.count("*").alias("cases"), F.count("second_day").alias("returned"))
    specialty_window = Window.partitionBy("dept_specialty_name")
    survival_prob = F.product(F.expr("1 - returned / at_risk")).over(
        specialty_window.orderBy("days_after")
    )
    return (
        per_duration.select(
            "dept_specialty_name",
            "days_after",
            F.sum("cases")
            .over(specialty_window.orderBy(F.desc("days_after")))
            .alias("at_risk"),
            "returned",
        )
        .filter("returned > 0")
        .withColumn("share_not_returned", survival_prob)
    )
