"""Predict which specialties a patient will need for the first time.

A candidate specialty's score starts from its base rate in the patient's age band. This is
multiplied by the lift from each specialty the patient already uses: the ratio of observed to
age-expected co-occurrence. Model tables scale only with the number of specialties, and patients
with the same age band and specialties are scored once as a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import within
from visitloom.functions.patients import age_bucket, age_years, plausible_age_or_null
from visitloom.operators.joins import flag_matches
from visitloom.operators.rows import fill_calendar, top_per_key
from visitloom.plans.profile.staging import read_visits
from visitloom.rules import AGE_BANDS, UNKNOWN_AGE
from visitloom.sources import Source
from visitloom.storage import materialize

# Prior weight, in patients, for smoothing lifts toward 1 and age band rates toward the overall rate.
_PRIOR_PATIENTS = 3
_PATIENT_GROUP_KEYS = ["band", "specialties"]


def next_specialty_prediction(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    choices: int = 3,
    test_months: int = 12,
) -> DataFrame:
    """Predict each patient's most likely new specialties as of ``test_months`` months ago.

    ``hit`` indicates whether the patient visited the specialty during the holdout period.
    """
    visits = read_visits(spark, source, clock, "mrn", "dept_specialty_name")
    cutoff = clock.months_ago(test_months)
    patients = materialize(
        visits.filter(F.col("appt_date") < cutoff)
        .withColumn("years", age_years())
        .groupBy("mrn")
        .agg(
            age_bucket(F.max(plausible_age_or_null(F.col("years")))).alias("band"),
            F.sort_array(F.collect_set("dept_specialty_name")).alias("specialties"),
        )
    )
    patient_groups = materialize(patients.groupBy(*_PATIENT_GROUP_KEYS).count())
    rank_order = [F.desc("score"), "candidate"]
    top_candidates = top_per_key(
        _score_candidates(patient_groups),
        _PATIENT_GROUP_KEYS,
        rank_order,
        choices,
        "choice_rank",
    )
    predictions = patients.join(
        materialize(top_candidates), _PATIENT_GROUP_KEYS
    ).selectExpr("mrn", "choice_rank", "candidate as dept_specialty_name")
    holdout_visits = visits.filter(within("appt_date", cutoff, clock.now))
    return flag_matches(
        predictions, holdout_visits, ["mrn", "dept_specialty_name"], "hit"
    )


def _score_candidates(patient_groups: DataFrame) -> DataFrame:
    """Compute the log ``score`` of each specialty that a patient group has not used."""
    usage = patient_groups.withColumn("used", F.explode("specialties"))
    usage_by_band = usage.groupBy("band", "used").agg(F.sum("count").alias("users"))
    rates = _compute_smoothed_band_rates(patient_groups, usage_by_band)

    grouped_pairs = usage.withColumn("candidate", F.explode("specialties")).groupBy(
        "used", "candidate"
    )
    lifts = (
        usage_by_band.join(rates, "band")
        .groupBy("used", "candidate")
        .agg(F.expr("sum(users * rate) as expected"))
        .join(
            grouped_pairs.agg(F.sum("count").alias("observed")),
            ["used", "candidate"],
            "left",
        )
        .selectExpr(
            "used",
            "candidate",
            f"(nvl(observed, 0) + {_PRIOR_PATIENTS}) / (expected + {_PRIOR_PATIENTS}) as lift",
        )
    )
    return (
        usage.join(lifts, "used")
        .filter("not array_contains(specialties, candidate)")
        .join(rates, ["band", "candidate"])
        .groupBy(*_PATIENT_GROUP_KEYS, "candidate")
        .agg(F.expr("round(ln(max(rate)) + sum(ln(lift)), 9) as score"))
    )


def _compute_smoothed_band_rates(
    patient_groups: DataFrame, usage_by_band: DataFrame
) -> DataFrame:
    """Compute each candidate's usage rate per age band, smoothed toward its overall rate."""
    bands = F.lit([*AGE_BANDS, UNKNOWN_AGE])
    band_sizes = patient_groups.groupBy("band").agg(F.sum("count").alias("size"))
    specialty_window = Window.partitionBy("used")
    overall_rate = F.sum("users").over(specialty_window) / F.sum("size").over(
        specialty_window
    )
    rate = (F.col("users") + _PRIOR_PATIENTS * overall_rate) / (
        F.col("size") + _PRIOR_PATIENTS
    )
    return (
        fill_calendar(usage_by_band, ["used"], "band", bands)
        .join(band_sizes, "band")
        .select("band", F.expr("used as candidate"), rate.alias("rate"))
    )
