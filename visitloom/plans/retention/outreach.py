"""Patient outreach lists for staff follow-up."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import hours_since_epoch, within
from visitloom.functions.labels import safe_folder_name
from visitloom.operators.joins import enrich
from visitloom.operators.rows import ascending, first_per_key
from visitloom.operators.sequences import SkewAwareWindow, per_sequence
from visitloom.plans.profile.activity import (
    has_churned,
    summarize_patient_activity,
    with_latest_visit,
)
from visitloom.plans.profile.staging import earliest_first, stage_bookings
from visitloom.rules import CHURN_MONTHS, LONG_CHURN_MONTHS
from visitloom.sources import Source, Warehouse, read_table
from visitloom.storage import StoredTable, materialize, output_folder


def churn_outreach_list(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    target: str | None = None,
) -> DataFrame:
    """Write a ranked call list per center of patients who churned within the last year.

    Patients are assigned to the center of their latest visit and ranked by visit count, then last
    visit date, both descending. The ``call_list`` table is partitioned by center.
    """
    tables = Warehouse(spark, source)
    appointment = tables["appointment"]
    dim_patient = tables["dim_patient"]
    period = clock.months_ago(LONG_CHURN_MONTHS), clock.months_ago(CHURN_MONTHS)
    churned = summarize_patient_activity(appointment, clock).filter(
        has_churned(clock) & within("last_visit", *period)
    )
    # These patients' latest visits fall in the same period, so limit the second scan to it.
    latest_visits = with_latest_visit(
        churned, appointment.filter(within("appt_date", *period)), clock
    )
    contacts = first_per_key(
        dim_patient, ["patient_mrn"], ascending(dim_patient.columns)
    )
    call_list = materialize(
        enrich(latest_visits, contacts, "mrn", "patient_mrn").select(
            "mrn",
            "patient_name",
            "patient_zip_code",
            "center_name",
            "visit_prov_id",
            "last_visit",
            "total_visits",
        )
    )

    def add_call_rank(patients: DataFrame, center_window: SkewAwareWindow) -> DataFrame:
        priority = [F.desc("total_visits"), F.desc("last_visit"), "mrn"]
        return center_window.running_total(patients, priority, F.lit(1), "call_rank")

    priority_bucket = F.struct(-F.col("total_visits"), -hours_since_epoch("last_visit"))
    ranked = per_sequence(
        call_list, ["center_name"], [priority_bucket], add_call_rank
    ).withColumns(
        {
            "call_rank": F.expr("int(call_rank)"),
            "center": safe_folder_name(F.col("center_name")),
        }
    )
    table = StoredTable(
        spark, output_folder(spark, target, "call_list"), partition_by="center"
    )
    table.replace(ranked, as_of=clock.as_of.isoformat())
    return table.read().drop("center")


def churn_due_soon(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT, months_ahead: int = 3
) -> DataFrame:
    """Return patients who will churn by a future month end if they have no new activity.

    Either their last visit passes the churn threshold, or the stale booking that currently
    prevents churn expires.
    """
    future_clock = clock.at_month_end(months_ahead)
    will_be_inactive = within(
        "last_visit", future_clock.lookback_start, future_clock.months_ago(CHURN_MONTHS)
    )
    will_be_unbooked = F.isnull("last_booking") | (
        F.col("last_booking") < future_clock.bookings_start
    )
    activity = summarize_patient_activity(
        read_table(spark, source, "appointment"), clock
    )
    return activity.filter(
        will_be_inactive & will_be_unbooked & ~has_churned(clock)
    ).selectExpr(
        "mrn",
        "last_visit",
        "last_booking",
        "nvl2(last_booking, 'booking_expires', 'visit_ages') as reason",
        "total_visits",
    )


def next_upcoming_appointment(
    spark: SparkSession, source: Source, clock: Clock = SNAPSHOT
) -> DataFrame:
    """Return each patient's next appointment and a churn flag that ignores past bookings."""
    appointment = read_table(spark, source, "appointment")
    clock = replace(clock, future_bookings_only=True)
    upcoming = first_per_key(
        stage_bookings(appointment, clock, "mrn"), ["mrn"], earliest_first()
    )
    return enrich(
        summarize_patient_activity(appointment, clock), upcoming, "mrn"
    ).select(
        "mrn",
        "last_visit",
        F.expr("appt_date as next_appt"),
        "csn",
        "dept_specialty_name",
        "visit_prov_id",
        F.datediff("appt_date", clock.now).alias("days_until"),
        has_churned(clock).alias("churned"),
    )
