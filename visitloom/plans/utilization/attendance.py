"""No-show and cancellation rates, and recovery of missed appointments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import hours_since_epoch, within
from visitloom.functions.patients import has_status
from visitloom.operators.rows import filter_not_null
from visitloom.operators.sequences import SkewAwareWindow, per_sequence
from visitloom.rules import COMPLETED, OUTCOMES
from visitloom.sources import Source, read_table


def _read_appointments_with_outcome(
    spark: SparkSession, source: Source, clock: Clock
) -> DataFrame:
    in_lookback = within("appt_date", clock.lookback_start, clock.now)
    appointments = read_table(spark, source, "appointment")
    return appointments.filter(has_status(*OUTCOMES.values()) & in_lookback)


def missed_appointment_rates(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Compute no-show and cancellation rates by specialty, weekday (1 is Monday) and hour.

    A canceled appointment frees its slot, so it does not count towards the no-show rate.
    """
    return (
        _read_appointments_with_outcome(spark, source, clock)
        .groupBy(
            "dept_specialty_name",
            F.expr("weekday(appt_date) + 1 as day_of_week"),
            F.hour("appt_date").alias("hour_of_day"),
        )
        .agg(
            *(
                F.count_if(has_status(status)).alias(name)
                for name, status in OUTCOMES.items()
            )
        )
        .selectExpr(
            "*",
            "try_divide(no_shows, completed + no_shows) as no_show_rate",
            "canceled / (completed + no_shows + canceled) as cancel_rate",
        )
    )


def missed_visit_recovery(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT, within_days: int = 30
) -> DataFrame:
    """For each missed or canceled appointment, find the patient's next visit to that specialty."""
    partition_keys = ["mrn", "dept_specialty_name"]

    def match_missed_to_next_visit(df: DataFrame, window: SkewAwareWindow) -> DataFrame:
        events = df.select(*partition_keys, "appt_date", "appt_status").distinct()
        # On timestamp ties, visits sort before missed appointments so next_visit is strictly later.
        events = window.following(
            events.withColumn("is_miss", ~has_status(COMPLETED)),
            ["appt_date", "is_miss", "appt_status"],
            F.expr("if(is_miss, null, appt_date)"),
            "next_visit",
        )
        return events.filter("is_miss").drop("is_miss")

    appointments = filter_not_null(
        _read_appointments_with_outcome(spark, source, clock), *partition_keys
    )
    return (
        per_sequence(
            appointments,
            partition_keys,
            [hours_since_epoch("appt_date")],
            match_missed_to_next_visit,
        )
        .withColumn("days_to_visit", F.datediff("next_visit", "appt_date"))
        .withColumn(
            "recovered", F.coalesce(F.col("days_to_visit") <= within_days, F.lit(False))
        )
    )
