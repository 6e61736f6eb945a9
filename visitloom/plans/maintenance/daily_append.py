"""Daily incremental loads into an appointment table partitioned by month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.functions.dates import to_timestamp_ntz_literal
from visitloom.operators.rows import union_by_name
from visitloom.sources import Source, read_table
from visitloom.storage import StoredTable, materialize, output_folder


class MonthlyAppointmentTable:
    """Appointments partitioned by ``appt_date`` month, so late-arriving rows land in past months.

    Every write commits the load progress atomically with its rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, partition_by="appt_month")

    def load_initial(self, appointment: DataFrame, before: date) -> None:
        """Load rows whose ``loaded_at`` is null or precedes ``before``, unless the table exists."""
        if not self.table.exists():
            initial_df = _with_incremental_load_day(appointment, before).filter(
                "increment_day is null"
            )
            self._append(
                initial_df, first_increment=before.isoformat(), last_load_day=None
            )

    def append_missing(self, appointment: DataFrame) -> None:
        """Append source rows that are missing from the table, one load day at a time.

        Row counts are reconciled per load day, and only days with more rows in the source are
        compared row by row. This picks up late-arriving rows regardless of their ``loaded_at``.
        The source must be append-only.
        """
        metadata = self.table.version().notes
        source_df = _with_incremental_load_day(
            appointment, date.fromisoformat(metadata["first_increment"])
        )
        target_df = self.table.read().select(*source_df.columns)
        signed_df = union_by_name(
            [
                source_df.withColumn("sign", F.lit(1)),
                target_df.withColumn("sign", F.lit(-1)),
            ]
        )
        missing_count = F.sum("sign").alias("missing")

        load_day = F.to_date("loaded_at")
        missing_by_day = dict(
            signed_df.groupBy(load_day)
            .agg(missing_count)
            .filter("missing > 0")
            .collect()
        )
        if not missing_by_day:
            return
        days = [day for day in missing_by_day if day]
        # The lower bound enables predicate pushdown, skipping the Parquet files of earlier days.
        is_incomplete_day = load_day.isin(days) & (
            F.col("loaded_at") >= to_timestamp_ntz_literal(min([*days, date.max]))
        )
        missing_df = materialize(
            signed_df.filter(
                is_incomplete_day
                | (F.isnull("loaded_at") & F.lit(None in missing_by_day))
            )
            .groupBy(*source_df.columns)
            .agg(missing_count)
            .filter("missing > 0")
            .withColumn("missing", F.expr("explode(sequence(1, missing))"))
            .drop("missing")
        )
        increment_days = (
            missing_df.select("increment_day")
            .distinct()
            .orderBy("increment_day")
            .collect()
        )
        last_day = metadata["last_load_day"]
        for (day,) in increment_days:
            last_day = max(last_day or "", day.isoformat()) if day else last_day
            increment_df = missing_df.filter(F.col("increment_day").eqNullSafe(day))
            self._append(increment_df, last_load_day=last_day)

    def monthly_counts(self) -> DataFrame:
        """Return stored row counts per month, split into initial and incremental loads."""
        return (
            self.table.read()
            .groupBy("appt_month")
            .agg(
                F.expr("count_if(increment_day is null) as initial_rows"),
                F.count("increment_day").alias("appended_rows"),
                F.count_distinct("increment_day").alias("increments"),
                F.max("increment_day").alias("last_increment"),
            )
        )

    def _append(self, df: DataFrame, **metadata: str | None) -> None:
        with_month = df.withColumn("appt_month", F.trunc("appt_date", "month"))
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        self.table.append(with_month.hint("rebalance", "appt_month"), **metadata)


def _with_incremental_load_day(
    appointment: DataFrame, first_increment: date
) -> DataFrame:
    """Add ``increment_day``: the load date if on or after ``first_increment``, otherwise null."""
    is_incremental = F.col("loaded_at") >= to_timestamp_ntz_literal(first_increment)
    return appointment.withColumn(
        "increment_day", F.when(is_incremental, F.to_date("loaded_at"))
    )


def appointment_daily_append(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    target: str | None = None,
    recent_days: int = 7,
) -> DataFrame:
    """Append each new load day to ``appointment_by_month`` and return row counts per month.

    The first run bulk loads everything before the last ``recent_days`` days, then appends those
    days one at a time.
    """
    appointment = read_table(spark, source, "appointment")
    table = MonthlyAppointmentTable(
        spark, output_folder(spark, target, "appointment_by_month")
    )
    table.load_initial(
        appointment, before=clock.as_of.date() - timedelta(days=recent_days - 1)
    )
    table.append_missing(appointment)
    return table.monthly_counts()
