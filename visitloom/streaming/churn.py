"""Churn flags computed from a change feed with an as-of time that advances daily."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitloom.clock import FEED_END, Clock
from visitloom.functions.dates import month_floor, shift_months
from visitloom.functions.labels import text_flag
from visitloom.functions.patients import has_status
from visitloom.operators.rows import filter_not_null
from visitloom.plans.profile.staging import is_visit_or_booking
from visitloom.rules import CHURN_HORIZONS, COMPLETED, SCHEDULED
from visitloom.sources import Source, Warehouse
from visitloom.storage import cached, output_folder, pin_settings
from visitloom.streaming.buckets import NUM_BUCKETS, BucketedTable, EncounterHistory
from visitloom.streaming.runner import CATCH_UP, StreamOptions, run_foreach_batch

_FLAGS = {months: f"{months}_month_churn" for months in CHURN_HORIZONS}


def stream_churn_moving_clock(
    spark: SparkSession,
    source: Source,
    clock: Clock = FEED_END,
    since: Clock | None = None,
    target: str | None = None,
    pace: StreamOptions = CATCH_UP,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain daily churn flags and emit an alert whenever a patient's flags change.

    The as-of time advances in daily ticks from ``since``, which defaults to the end of the previous
    month and must be the same on every run. It tracks the latest change received, then advances to
    ``clock`` once the stream has caught up. Each tick reflects the changes made up to that time, so
    late-arriving changes correct earlier alerts. Current flags are in ``live_churn_alerts_flags``.
    """
    tables = Warehouse(spark, source)
    start = since or clock.at_month_end(-1)
    folder = output_folder(spark, target, "live_churn_alerts")
    pin_settings(spark, folder, since=start, buckets=buckets)
    alerts = BucketedTable(spark, folder, "mrn", buckets)
    flags = BucketedTable(spark, f"{folder}_flags", "mrn", buckets)
    elapsed_days = (F.col("changed_at") - start.now).cast("decimal(24, 6)") / (
        24 * 60 * 60
    )
    effective_tick = F.greatest(F.ceil(elapsed_days), F.lit(0)).cast("int")
    history = EncounterHistory(
        spark,
        folder,
        buckets,
        ["appt_status", "appt_date"],
        is_visit_or_booking(start),
        effective_tick,
    )
    last_tick = (clock.as_of - start.as_of).days

    def advance_to_tick(tick: int, affected_buckets: Sequence[int]) -> None:
        """Recompute the affected buckets, or all if the tick advances. Commit the tick last."""
        stored_tick = flags.table.version().notes.get("tick", -1)
        tick, affected_buckets = (
            (tick, range(buckets))
            if tick > stored_tick
            else (stored_tick, affected_buckets)
        )
        if affected_buckets:
            with cached(
                _compute_churn_flags(
                    history.by_patient.read(affected_buckets), start, tick
                )
            ) as churn_states:
                alerts.replace(
                    filter_not_null(churn_states, "alert").drop("tick"),
                    affected_buckets,
                )
                current = filter_not_null(churn_states, "last_visit").filter(
                    F.col("tick") == tick
                )
                as_of = (start.as_of + timedelta(days=tick)).isoformat()
                flags.replace(
                    current.drop("tick", "alert"),
                    affected_buckets,
                    tick=tick,
                    as_of=as_of,
                )

    def process_batch(changes: DataFrame) -> None:
        max_batch_tick = changes.agg(F.max(effective_tick)).first()[0] or 0
        advance_to_tick(min(max_batch_tick, last_tick), history.apply(changes))

    if not flags.table.exists():
        history.start(tables["appointment"])
        advance_to_tick(0, [])
    feed = filter_not_null(
        tables.stream("appointment_change", pace.files_per_batch), "csn"
    )
    run_foreach_batch(feed, folder, process_batch, pace)
    advance_to_tick(last_tick, [])
    return alerts.read(range(buckets))


def _compute_churn_flags(history: DataFrame, start: Clock, last_tick: int) -> DataFrame:
    """Return each patient's flags at the last tick and at every tick that triggers an ``alert``."""
    aggregations = {
        "last_visit": F.max(F.when(has_status(COMPLETED), F.col("appt_date"))),
        "last_booking": F.max(F.when(has_status(SCHEDULED), F.col("appt_date"))),
    }
    as_of = F.timestamp_add("DAY", F.col("tick"), start.now)
    lookback_start = month_floor(as_of, start.lookback_months)
    visited_in_lookback = F.col("last_visit") >= lookback_start
    is_booked = F.col("last_booking") >= (
        as_of if start.future_bookings_only else lookback_start
    )

    def has_churned(months: int) -> Column:
        is_inactive = F.col("last_visit") < shift_months(as_of, -months)
        return F.when(
            visited_in_lookback, is_inactive & ~F.coalesce(is_booked, F.lit(False))
        )

    # Churn over a longer horizon implies churn over shorter ones, so one count encodes all flags.
    churn_level = sum(has_churned(months).cast("int") for months in _FLAGS)
    previous_level = F.lag(churn_level).over(Window.partitionBy("mrn").orderBy("tick"))
    alert = (
        F.when(churn_level.eqNullSafe(previous_level), None)
        .when(previous_level.isNull(), "entered")
        .when(churn_level.isNull(), "left")
        .when(churn_level > previous_level, "lapsed")
        .otherwise("recovered")
    )
    is_valid_at_tick = F.expr("tick >= since and (until is null or tick < until)")
    return (
        # Pre-aggregate to at most one row per patient and pair of ticks, regardless of visit count.
        filter_not_null(history, "mrn")
        .groupBy("mrn", "since", "until")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .repartition("mrn")
        .withColumn("tick", F.explode(F.sequence(F.lit(0), F.lit(last_tick))))
        .groupBy("mrn", "tick")
        .agg(
            *(
                F.max(F.when(is_valid_at_tick, F.col(name))).alias(name)
                for name in aggregations
            )
        )
        .select(
            "mrn",
            "tick",
            as_of.alias("as_of"),
            alert.alias("alert"),
            *(
                F.when(visited_in_lookback, text_flag(has_churned(n))).alias(name)
                for n, name in _FLAGS.items()
            ),
            F.when(visited_in_lookback, F.col("last_visit")).alias("last_visit"),
        )
        .filter(F.isnotnull("alert") | (F.col("tick") == last_tick))
    )
