"""Alerts for patients who go twelve months without a visit.

Two visits in the same calendar year are less than twelve months apart, so a lapse can only start at
the last visit of one year and end at the first visit of a later year. The state therefore needs
only these two timestamps per patient and year, regardless of visit count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import shift_months
from visitloom.plans.profile.staging import get_visits_before
from visitloom.sources import Source, Warehouse
from visitloom.storage import KeyedTable, cached, output_folder, pin_settings
from visitloom.streaming.buckets import NUM_BUCKETS, BucketedTable
from visitloom.streaming.runner import CATCH_UP, StreamOptions, run_foreach_batch


def stream_lapse_alerts(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    target: str | None = None,
    pace: StreamOptions = CATCH_UP,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Open an alert after twelve months without a visit, and close it when the patient returns.

    Alerts are recomputed for every patient in a batch, so a late-arriving visit that fills a gap
    retracts or corrects the alert for that gap.
    """
    folder = output_folder(spark, target, "live_lapse_alerts")
    pin_settings(spark, folder, as_of=clock.as_of, buckets=buckets)
    alerts = KeyedTable(spark, folder, ["mrn"])
    yearly_spans = BucketedTable(spark, f"{folder}_visit_years", "mrn", buckets)

    def process_batch(visits: DataFrame) -> None:
        spans = visits.selectExpr(
            "mrn", "appt_date as first_visit", "appt_date as last_visit"
        )
        with cached(_merge_spans_by_year(spans)) as new_spans:
            yearly_spans.append(new_spans)
            patients = new_spans.select("mrn").distinct()
            stored_spans = yearly_spans.read(yearly_spans.buckets_of(new_spans)).join(
                patients, "mrn", "left_semi"
            )
            alerts.upsert(
                _find_lapses(_merge_spans_by_year(stored_spans), clock), clear=patients
            )

    appointments = Warehouse(spark, source).stream("appointment", pace.files_per_batch)
    run_foreach_batch(
        get_visits_before(appointments, clock.now).select("mrn", "appt_date"),
        folder,
        process_batch,
        pace,
    )
    return alerts.read()


def _merge_spans_by_year(spans: DataFrame) -> DataFrame:
    return (
        spans.groupBy("mrn", F.year("first_visit").alias("year"))
        .agg(
            F.min("first_visit").alias("first_visit"),
            F.max("last_visit").alias("last_visit"),
        )
        .drop("year")
    )


def _find_lapses(spans: DataFrame, clock: Clock) -> DataFrame:
    patient_window = Window.partitionBy("mrn").orderBy("first_visit")
    gaps = spans.select(
        "mrn",
        "last_visit",
        shift_months("last_visit", 12).alias("lapsed_at"),
        F.lead("first_visit").over(patient_window).alias("returned_at"),
    )
    is_past_lapse_date = F.col("lapsed_at") < clock.now
    return gaps.filter(
        is_past_lapse_date & F.expr("returned_at is null or returned_at > lapsed_at")
    )
