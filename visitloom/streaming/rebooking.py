"""Match cancellations in the change feed to the bookings that replace them.

For a shared MRN, a stream-stream join would pair each cancellation with all of that week's
bookings, and its watermark would drop late rows. Instead, changes are stored in monthly partitions.
Each batch reads back the events for its own patients and time range, and matches them by sorting.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.functions.dates import hours_since_epoch
from visitloom.functions.patients import has_status
from visitloom.operators.rows import filter_not_null
from visitloom.operators.sequences import SkewAwareWindow, per_sequence
from visitloom.rules import CANCELED, SCHEDULED
from visitloom.sources import Source, Warehouse
from visitloom.storage import KeyedTable, StoredTable, output_folder, pin_settings
from visitloom.streaming.runner import CATCH_UP, StreamOptions, run_foreach_batch

_REBOOKING_KEYS = ["mrn", "dept_specialty_name"]


def stream_cancel_rebook(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: StreamOptions = CATCH_UP,
    within_hours: int = 168,
) -> DataFrame:
    """Match each cancellation to the patient's next new booking in the same specialty.

    The booking must be made within ``within_hours``, one week by default. Unmatched cancellations
    identify the patients who need a follow-up call.
    """
    folder = output_folder(spark, target, "live_cancellations")
    pin_settings(spark, folder, within_hours=within_hours)
    matches = KeyedTable(spark, folder, ["change_id"])
    event_log = StoredTable(spark, f"{folder}_events", partition_by="month")
    max_gap = timedelta(hours=within_hours)

    def process_batch(events: DataFrame) -> None:
        candidates = (
            _add_related_events(events, event_log.read(), max_gap)
            if event_log.exists()
            else events
        )
        matches.upsert(match_rebookings(candidates, max_gap))
        event_log.append(events.withColumn("month", F.trunc("changed_at", "month")))
        event_log.compact()

    feed = Warehouse(spark, source).stream("appointment_change", pace.files_per_batch)
    run_foreach_batch(extract_booking_events(feed), folder, process_batch, pace)
    return matches.read()


def extract_booking_events(feed: DataFrame) -> DataFrame:
    """Return a change feed's cancellations and new bookings, distinguished by ``is_booking``."""
    change_kind = F.col("change_kind")
    is_booking = (change_kind == "insert") & has_status(SCHEDULED)
    is_cancellation = (change_kind == "update") & has_status(CANCELED)
    return (
        filter_not_null(feed, *_REBOOKING_KEYS, "csn")
        .filter(is_booking | is_cancellation)
        .select(
            *_REBOOKING_KEYS,
            "csn",
            "changed_at",
            "change_id",
            is_booking.alias("is_booking"),
        )
    )


def _add_related_events(
    events: DataFrame, event_log: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Add the stored cancellations that new events may affect, and their candidate bookings."""
    time_ranges = events.groupBy(*_REBOOKING_KEYS).agg(
        (F.min("changed_at") - max_gap).alias("since"),
        F.max("changed_at").alias("cancellations_until"),
        (F.max("changed_at") + max_gap).alias("bookings_until"),
    )
    month_bounds = time_ranges.selectExpr(
        "trunc(min(since), 'month')", "date(max(bookings_until))"
    ).first()
    stored_events = (
        event_log.filter(F.col("month").between(*month_bounds))
        .join(time_ranges, _REBOOKING_KEYS)
        .filter(
            "changed_at between since and if(is_booking, bookings_until, cancellations_until)"
        )
    )
    return events.unionByName(stored_events.select(*events.columns))


def match_rebookings(events: DataFrame, max_gap: timedelta) -> DataFrame:
    """Match each cancellation to the next booking of a different encounter within ``max_gap``."""
    order_by = ["changed_at", "is_booking", "change_id"]

    def match_cancellations(df: DataFrame, window: SkewAwareWindow) -> DataFrame:
        booking = F.expr("if(is_booking, struct(csn, changed_at), null)")
        df = window.following(df.distinct(), order_by, booking, "next")
        # If the next booking is for the canceled encounter itself, use the first later booking
        # for a different encounter.
        next_other_booking = F.expr("if(is_booking and next.csn != csn, next, null)")
        df = window.following(df, order_by, next_other_booking, "next_other")
        matched_booking = F.expr("if(next.csn = csn, next_other, next)")
        return df.filter("not is_booking").withColumn("taken", matched_booking)

    timestamp_block = F.expr(
        "struct(changed_at, is_booking, shiftright(change_id, 16) as block)"
    )
    return (
        per_sequence(
            events,
            _REBOOKING_KEYS,
            [hours_since_epoch("changed_at"), timestamp_block],
            match_cancellations,
        )
        .withColumn(
            "in_time", F.col("taken.changed_at") <= F.col("changed_at") + max_gap
        )
        .selectExpr(
            "change_id",
            "mrn",
            "csn",
            "dept_specialty_name",
            "changed_at as canceled_at",
            "if(in_time, taken.csn, null) as rebooked_csn",
            "if(in_time, taken.changed_at, null) as rebooked_at",
        )
    )
