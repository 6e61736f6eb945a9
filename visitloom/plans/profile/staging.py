"""Staging models for appointments.

Throughout the library a *visit* is a completed appointment in the lookback window, and a *booking*
is a scheduled one. Neither has an upper date bound. A visit is *counted* if its encounter number
(``csn``) is not null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import hours_since_epoch, descending_time_key
from visitloom.functions.patients import has_status
from visitloom.operators.rows import ascending, first_per_key, filter_not_null
from visitloom.operators.sequences import with_row_number
from visitloom.plans.profile import statements
from visitloom.rules import COMPLETED, SCHEDULED
from visitloom.sources import Source, Warehouse, read_table
from visitloom.sources.schemas import TIE_BREAKERS
from visitloom.storage import publish_view


def newest_first(visits: DataFrame) -> list[Column]:
    """Return a newest-first total ordering of visits, so results never depend on partitioning."""
    tie_breakers = [column for column in TIE_BREAKERS if column in visits.columns]
    return [F.desc("appt_date"), F.desc_nulls_last("csn"), *ascending(tie_breakers)]


def earliest_first() -> list[Column]:
    """Return an earliest-first total ordering of a patient's bookings."""
    return ascending(["appt_date", "csn", *TIE_BREAKERS])


def is_visit_or_booking(clock: Clock) -> Column:
    """Return a predicate for completed or scheduled appointments in the lookback window."""
    return has_status(COMPLETED, SCHEDULED) & (
        F.col("appt_date") >= clock.lookback_start
    )


def stage_visits(
    appointment: DataFrame, clock: Clock, *required_columns: str
) -> DataFrame:
    """Return the visits with no nulls in the required columns."""
    is_visit = has_status(COMPLETED) & (F.col("appt_date") >= clock.lookback_start)
    return filter_not_null(appointment.filter(is_visit), *required_columns)


def stage_bookings(
    appointment: DataFrame, clock: Clock, *required_columns: str
) -> DataFrame:
    """Return the bookings with no nulls in the required columns."""
    is_booking = has_status(SCHEDULED) & (F.col("appt_date") >= clock.bookings_start)
    return filter_not_null(appointment.filter(is_booking), *required_columns)


def get_visits_before(appointment: DataFrame, end: Column) -> DataFrame:
    """Return completed appointments with an MRN before ``end``, ignoring the lookback window."""
    return filter_not_null(appointment, "mrn").filter(
        has_status(COMPLETED) & (F.col("appt_date") < end)
    )


def read_visits(
    spark: SparkSession, source: Source, clock: Clock, *required_columns: str
) -> DataFrame:
    """Read the appointment table and stage its visits."""
    return stage_visits(
        read_table(spark, source, "appointment"), clock, *required_columns
    )


def get_latest_visits(visits: DataFrame) -> DataFrame:
    """Return each patient's latest visit row, without filling nulls from earlier visits."""
    return first_per_key(visits, ["mrn"], newest_first(visits))


def rank_visits(visits: DataFrame) -> DataFrame:
    """Add the row number ``rn`` to each patient's visits, newest first."""
    # Bucket by hour, then split any oversized hour by timestamp and encounter number range.
    encounter_block = F.expr(
        "struct(csn is null as missing, shiftright(~csn, 16) as block)"
    )
    bucket_keys = [
        -hours_since_epoch("appt_date"),
        F.struct(descending_time_key("appt_date"), encounter_block),
    ]
    return with_row_number(visits, "mrn", newest_first(visits), bucket_keys, "rn")


def rank_bookings(bookings: DataFrame) -> DataFrame:
    """Return each patient's booking times with the row number ``rn``, earliest first."""
    booking_times = bookings.select("mrn", "appt_date")
    return with_row_number(
        booking_times, "mrn", ["appt_date"], [hours_since_epoch("appt_date")], "rn"
    )


def completed_visits(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    view: str = "completed_visits",
) -> DataFrame:
    """Publish visits in the lookback window as a staging view, ranked newest first per patient."""
    publish_view(
        spark, view, statements.completed_visits(Warehouse(spark, source), clock)
    )
    return spark.table(view)


def scheduled_visits(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    view: str = "scheduled_visits",
) -> DataFrame:
    """Publish bookings as a staging view, ranked earliest first per patient."""
    publish_view(
        spark, view, statements.scheduled_visits(Warehouse(spark, source), clock)
    )
    return spark.table(view)


def publish_staging(tables: Warehouse, clock: Clock, environment: str) -> None:
    """Publish ``<environment>_completed_visits`` and ``<environment>_scheduled_visits``."""
    for model in (statements.completed_visits, statements.scheduled_visits):
        statement = model(tables, clock, paired=True)
        publish_view(tables.spark, f"{environment}_{model.__name__}", statement)
