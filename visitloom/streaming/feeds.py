"""Tables maintained from change data capture (CDC) feeds.

Each job tracks the latest change per key, including deletes. An older change that arrives late
therefore has no effect and cannot restore a deleted row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import FEED_END, Clock
from visitloom.functions.patients import has_status
from visitloom.operators.changes import is_upsert
from visitloom.operators.rows import filter_not_null
from visitloom.rules import SCHEDULED
from visitloom.sources import Source, Warehouse
from visitloom.sources.schemas import DIM_PATIENT_SCHEMA
from visitloom.storage import (
    KeyedTable,
    StoredTable,
    cached,
    output_folder,
    pin_settings,
)
from visitloom.streaming.buckets import NUM_BUCKETS, EncounterHistory
from visitloom.streaming.runner import CATCH_UP, StreamOptions, run_foreach_batch

_LOCATION_COLUMNS = ["center_name", "dept_specialty_name"]


def _get_latest_changes(feed: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    latest_change = F.max_by(
        F.struct(*feed.columns), F.struct("changed_at", "change_id")
    )
    return feed.groupBy(*keys).agg(latest_change.alias("change")).select("change.*")


def stream_dim_patient_upsert(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain a stored copy of the patient dimension from its change feed.

    Changes with a null MRN are deduplicated and written to ``live_dim_patient_quarantine``.
    """
    tables = Warehouse(spark, source)
    folder = output_folder(spark, target, "live_dim_patient")
    dimension = KeyedTable(spark, folder, ["patient_mrn"])
    quarantine = KeyedTable(spark, f"{folder}_quarantine", ["change_id"])
    if not dimension.exists():
        dimension.replace(tables["dim_patient"])

    def process_batch(batch: DataFrame) -> None:
        with cached(batch) as changes:
            quarantine.upsert(changes.filter("patient_mrn is null"))
            valid_changes = filter_not_null(changes, "patient_mrn")
            dimension.upsert(
                valid_changes.filter(is_upsert()).select(*DIM_PATIENT_SCHEMA),
                clear=valid_changes,
            )

    # Group null-key changes by change_id so they do not overwrite one another.
    keys = [
        "patient_mrn",
        F.expr("if(patient_mrn is null, change_id, null) as unkeyed"),
    ]
    feed = tables.stream("dim_patient_change", pace.files_per_batch)
    run_foreach_batch(_get_latest_changes(feed, keys), folder, process_batch, pace)
    return dimension.read()


def stream_open_bookings(
    spark: SparkSession,
    source: Source,
    clock: Clock = FEED_END,
    target: str | None = None,
    pace: StreamOptions = CATCH_UP,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain counts of future bookings per center and specialty as they are added and removed.

    Distinct patient counts and earliest times do not support retraction, but they can be merged
    across patient buckets, so only the buckets affected by a batch are recomputed.
    """
    tables = Warehouse(spark, source)
    folder = output_folder(spark, target, "live_open_bookings")
    pin_settings(spark, folder, as_of=clock.as_of, buckets=buckets)
    is_open = has_status(SCHEDULED) & (F.col("appt_date") >= clock.now)
    bookings = EncounterHistory(
        spark, folder, buckets, ["appt_date", *_LOCATION_COLUMNS], is_open, F.lit(0)
    )
    subtotals = KeyedTable(spark, f"{folder}_subtotals", ["bucket"])
    counts = StoredTable(spark, folder)

    def recompute_counts(affected_buckets: Sequence[int]) -> None:
        current = bookings.by_patient.table.read_partitions(affected_buckets).filter(
            "until is null"
        )
        new_subtotals = current.groupBy("bucket", *_LOCATION_COLUMNS).agg(
            F.count("*").alias("bookings"),
            F.count_distinct("mrn").alias("patients"),
            F.min("appt_date").alias("first_booking"),
        )
        all_buckets = spark.range(buckets).selectExpr("int(id) as bucket")
        subtotals.upsert(
            new_subtotals,
            clear=all_buckets.filter(F.col("bucket").isin(*affected_buckets)),
        )
        totals = (F.sum(name).alias(name) for name in ("bookings", "patients"))
        first_booking = F.min("first_booking").alias("first_booking")
        counts.replace(
            subtotals.read().groupBy(*_LOCATION_COLUMNS).agg(*totals, first_booking)
        )

    if not counts.exists():
        bookings.start(tables["appointment"])
        recompute_counts(range(buckets))
    feed = filter_not_null(
        tables.stream("appointment_change", pace.files_per_batch), "csn"
    )
    run_foreach_batch(
        feed, folder, lambda changes: recompute_counts(bookings.apply(changes)), pace
    )
    return counts.read()
