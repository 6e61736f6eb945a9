"""Backfill month-start patient snapshots from visits, since no history is retained."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import to_timestamp_ntz_literal, month_floor
from visitloom.plans.profile.staging import get_visits_before
from visitloom.rules import CHURN_HORIZONS, FOLLOW_UP, NEW
from visitloom.sources import Source, read_table
from visitloom.storage import StoredTable, materialize, output_folder


def monthly_snapshot_backfill(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    first_month: date | None = None,
    last_month: date | None = None,
    target: str | None = None,
    rebuild: bool = False,
    months_per_step: int = 6,
) -> DataFrame:
    """Write a patient snapshot for each month start, by default for the last twelve months.

    Each snapshot covers the visits in the preceding lookback window. Bookings are excluded because
    their history is not retained. Months already stored are skipped, so an interrupted backfill
    resumes where it stopped. With ``rebuild``, only the partitions in the range are overwritten.
    """
    months = _months(
        first_month or clock.first_of_month(-11), last_month or clock.first_of_month()
    )
    folder = output_folder(spark, target, "patient_snapshot")
    table = StoredTable(spark, folder, partition_by="snapshot_date")
    completed_months = set(table.version().notes.get("months", []))
    pending_months = [
        month
        for month in months
        if rebuild or month.isoformat() not in completed_months
    ]
    if pending_months:
        appointment = read_table(spark, source, "appointment")
        monthly_activity = materialize(
            _aggregate_monthly_activity(
                appointment, pending_months, clock.lookback_months
            )
        )
        for start in range(0, len(pending_months), months_per_step):
            batch = pending_months[start : start + months_per_step]
            completed_months.update(month.isoformat() for month in batch)
            snapshots = _build_snapshots(monthly_activity, batch, clock.lookback_months)
            table.replace_partitions(snapshots, batch, months=sorted(completed_months))
    return table.read().filter(
        F.array_contains(_to_date_array(months), F.col("snapshot_date"))
    )


def _months(first: date, last: date) -> list[date]:
    month_indices = range(
        first.year * 12 + first.month - 1, last.year * 12 + last.month
    )
    if not month_indices:
        raise ValueError(f"the first month, {first}, is after the last, {last}")
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def _to_date_array(days: Sequence[date]) -> Column:
    return F.array(*(F.expr(f"date '{day}'") for day in days))


def _aggregate_monthly_activity(
    appointment: DataFrame, months: Sequence[date], lookback_months: int
) -> DataFrame:
    """Aggregate visits by patient and calendar month across the snapshots' lookback windows."""
    visits = get_visits_before(appointment, to_timestamp_ntz_literal(max(months)))
    return (
        visits.filter(
            F.col("appt_date")
            >= month_floor(to_timestamp_ntz_literal(min(months)), lookback_months)
        )
        .groupBy("mrn", F.trunc("appt_date", "month").alias("month"))
        .agg(
            F.count("csn").alias("visits"),
            F.max("appt_date").alias("last_visit"),
            F.bool_or(F.col("appt_group").eqNullSafe(NEW)).alias("as_new"),
            F.bool_or(F.col("appt_group").eqNullSafe(FOLLOW_UP)).alias("followed_up"),
        )
    )


def _build_snapshots(
    monthly_activity: DataFrame, months: Sequence[date], lookback_months: int
) -> DataFrame:
    # A patient has at most one row per month. Repartitioning before the explode lets the
    # aggregation run without shuffling the exploded rows.
    snapshots = (
        monthly_activity.withColumn(
            "seen_until", F.add_months("month", lookback_months)
        )
        .repartition("mrn")
        .withColumn("snapshot_date", F.explode(_to_date_array(months)))
        .filter("month < snapshot_date and snapshot_date <= seen_until")
        .groupBy("snapshot_date", "mrn")
        .agg(
            F.sum("visits").alias("total_visits"),
            F.max("last_visit").alias("last_visit"),
            F.expr("bool_or(as_new) and not bool_or(followed_up) as new_patient"),
        )
    )
    return snapshots.withColumns(
        {
            f"idle_{months_idle}_months": F.col("last_visit")
            < month_floor("snapshot_date", months_idle)
            for months_idle in CHURN_HORIZONS
        }
    )
