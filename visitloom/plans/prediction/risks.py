"""Risk models for patient churn and appointment no-shows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import shift_months, within
from visitloom.functions.patients import age_years, has_status, plausible_age_or_null
from visitloom.operators.learning import (
    Features,
    ProbabilityModel,
    fit_probability_model,
)
from visitloom.operators.rows import union_by_name, filter_not_null
from visitloom.operators.sequences import with_daily_window_columns
from visitloom.rules import (
    CHURN_MONTHS,
    COMPLETED,
    FOLLOW_UP,
    NEW,
    NO_SHOW,
    OUTCOMES,
    SCHEDULED,
)
from visitloom.sources import Source, read_table
from visitloom.storage import materialize

_LAPSE_FEATURES = Features(
    numbers={
        "idle": "round(idle_days / 14) / 26",
        "idle_at_first": "sqrt(round(idle_days / 14) / 26)",
        "visits": "round(ln(recent_visits), 1)",
        "earlier_visits": "round(ln(1 + earlier_visits) * 2) / 2",
        "visits_overdue": "round(ln(1 + idle_days * visit_rate) * 4) / 4",
        "single_visit": "int(recent_visits + earlier_visits = 1)",
        "followed_up": "int(follow_ups > 0)",
        "booked_since": "int(last_appointment > last_visit)",
    }
)

_NO_SHOW_FEATURES = Features(
    numbers={
        "past_odds": "round(ln(0.01 + (missed_before + 1) / (kept_before + 6)) * 5) / 5"
    },
    categories={
        "payer": "fin_class_name",
        "specialty": "dept_specialty_name",
        "new": f"appt_group <=> '{NEW}'",
        "decade": "floor(years / 10)",
        "early": "hour(appt_date) < 9",
        "monday": "weekday(appt_date) = 0",
    },
)


def churn_risk_model(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Backtest the risk of a year without a visit for patients who were active a year ago.

    The model is trained on patients who were active two years ago, whose labels were all known
    by the scoring cutoff. ``lapsed`` is the observed outcome.
    """
    appointments = read_table(spark, source, "appointment")
    scored = predict_lapse_risk(
        appointments, clock.months_ago(CHURN_MONTHS), clock.lookback_months
    )
    return scored.select("mrn", "last_visit", "lapsed", "risk")


def current_churn_risk(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Score currently active patients for the risk of no visit in the coming year.

    Uses the model backtested by ``churn_risk_model``, trained on the most recent year's outcomes.
    """
    scored = predict_lapse_risk(
        read_table(spark, source, "appointment"), clock.now, clock.lookback_months
    )
    return scored.select("mrn", "last_visit", "risk")


def predict_lapse_risk(
    appointments: DataFrame, cutoff: Column, history_months: int
) -> DataFrame:
    """Predict ``risk`` for patients active at ``cutoff``, using only rows dated before it."""
    training_set = _build_lapse_features(
        appointments, shift_months(cutoff, -CHURN_MONTHS), history_months
    )
    model = fit_probability_model(training_set, "lapsed", _LAPSE_FEATURES)
    return model.score(
        _build_lapse_features(appointments, cutoff, history_months), "risk"
    )


def _build_lapse_features(
    appointments: DataFrame, cutoff: Column, history_months: int
) -> DataFrame:
    """Build features and the ``lapsed`` label for patients seen in the year before ``cutoff``."""
    recent_start = shift_months(cutoff, -CHURN_MONTHS)
    history_start = shift_months(cutoff, -max(history_months, CHURN_MONTHS))
    in_date_range = within(
        "appt_date", history_start, shift_months(cutoff, CHURN_MONTHS)
    )
    is_completed = has_status(COMPLETED)
    is_past = F.col("appt_date") < cutoff
    is_past_visit = is_completed & is_past
    return (
        filter_not_null(appointments, "mrn")
        .filter(has_status(*OUTCOMES.values()) & in_date_range)
        .withColumn("seen_at", F.when(is_past_visit, F.col("appt_date")))
        .groupBy("mrn")
        .agg(
            F.min("seen_at").alias("first_visit"),
            F.max("seen_at").alias("last_visit"),
            F.max(F.when(is_past, F.col("appt_date"))).alias("last_appointment"),
            F.count_if(F.col("seen_at") >= recent_start).alias("recent_visits"),
            F.count_if(F.col("seen_at") < recent_start).alias("earlier_visits"),
            F.count_if(is_past_visit & (F.col("appt_group") == FOLLOW_UP)).alias(
                "follow_ups"
            ),
            (F.count_if(is_completed & ~is_past) == 0).alias("lapsed"),
        )
        .filter("recent_visits > 0")
        .withColumn("idle_days", F.datediff(cutoff, "last_visit"))
        .withColumn(
            "visit_rate",
            F.expr(
                "(recent_visits + earlier_visits) / (datediff(last_visit, first_visit) + 180)"
            ),
        )
    )


def no_show_risk_model(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT, test_months: int = 6
) -> DataFrame:
    """Backtest no-show risk on the last ``test_months`` months, training on older appointments.

    Features are limited to details known before the appointment and the patient's attendance
    history on earlier days. ``no_show`` is the observed outcome.
    """
    appointments = filter_not_null(read_table(spark, source, "appointment"), "mrn")
    features = _build_no_show_features(
        appointments.filter(_has_attendance_outcome(clock))
    )
    is_test = F.col("appt_date") >= clock.month_start(test_months - 1)
    scored = _fit_no_show_model(features.filter(~is_test)).score(
        features.filter(is_test), "risk"
    )
    return scored.select("mrn", "csn", "appt_date", "no_show", "risk")


def upcoming_no_show_risk(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Score every upcoming booking for no-show risk to prioritize reminder calls.

    Uses the model backtested by ``no_show_risk_model``, trained on all past appointments.
    A booking with a null MRN is scored as if the patient had no attendance history.
    """
    is_upcoming = has_status(SCHEDULED) & (F.col("appt_date") >= clock.now)
    appointments = read_table(spark, source, "appointment")
    features = _build_no_show_features(
        appointments.filter(_has_attendance_outcome(clock) | is_upcoming)
    )
    model = _fit_no_show_model(filter_not_null(features, "mrn", "no_show"))
    scored = model.score(features.filter("no_show is null"), "risk")
    return scored.select("mrn", "csn", "appt_date", "dept_specialty_name", "risk")


def _fit_no_show_model(training_set: DataFrame) -> ProbabilityModel:
    """Fit the no-show model on deduplicated rows, so an appointment loaded twice counts once."""
    return fit_probability_model(training_set.distinct(), "no_show", _NO_SHOW_FEATURES)


def _has_attendance_outcome(clock: Clock) -> Column:
    return has_status(COMPLETED, NO_SHOW) & (F.col("appt_date") < clock.now)


def _build_no_show_features(appointments: DataFrame) -> DataFrame:
    """Build features per appointment and the ``no_show`` label, which is null for bookings."""
    features = appointments.withColumn("years", age_years()).select(
        "mrn",
        "csn",
        "appt_date",
        "fin_class_name",
        "dept_specialty_name",
        "appt_group",
        plausible_age_or_null(F.col("years")).alias("years"),
        F.when(~has_status(SCHEDULED), has_status(NO_SHOW)).alias("no_show"),
    )
    return materialize(_with_attendance_history(features))


def _with_attendance_history(features: DataFrame) -> DataFrame:
    """Add per-patient ``missed_before`` and ``kept_before`` counts, excluding the current day."""
    prior_days_window = (
        Window.partitionBy("mrn")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    indicators = {
        "missed": F.expr("int(mrn is not null and no_show)"),
        "kept": F.expr("int(mrn is not null and not no_show)"),
    }

    def with_prior_totals(df: DataFrame) -> DataFrame:
        totals = {
            f"{name}_before": F.zeroifnull(F.sum(name).over(prior_days_window))
            for name in indicators
        }
        return df.withColumns(totals)

    parts = with_daily_window_columns(
        features.withColumns(indicators),
        ["mrn"],
        "appt_date",
        with_prior_totals,
        list(indicators),
    )
    return union_by_name(parts).drop("day", *indicators)
