"""Percentiles and heavy hitters, from counts that are partially aggregated before each shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.operators.rows import filter_not_null
from visitloom.plans.profile.staging import read_visits
from visitloom.sources import Source, read_table


def approx_visit_gap_quantiles(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    percentiles: Sequence[int] = (25, 50, 90, 99),
) -> DataFrame:
    """Compute percentiles of the days between a patient's visits to each specialty.

    These show whether the churn horizons suit a specialty. Gaps are whole days, so an exact
    histogram is as small as a sketch. Both windows have at most one row per day in each partition.
    """
    partition_keys = ["mrn", "dept_specialty_name"]
    visits = read_visits(spark, source, clock, *partition_keys)
    visit_days = visits.select(
        *partition_keys, F.to_date("appt_date").alias("day")
    ).distinct()
    previous_visit_day = F.lag("day").over(
        Window.partitionBy(*partition_keys).orderBy("day")
    )
    gaps = filter_not_null(
        visit_days.withColumn("gap_days", F.datediff("day", previous_visit_day)),
        "gap_days",
    )

    specialty_window = Window.partitionBy("dept_specialty_name")
    return (
        gaps.groupBy("dept_specialty_name", "gap_days")
        .count()
        .withColumn("so_far", F.sum("count").over(specialty_window.orderBy("gap_days")))
        .withColumn("gaps", F.sum("count").over(specialty_window))
        .withColumn("percent_point", F.explode(F.lit(list(percentiles))))
        .filter("so_far * 100 >= gaps * percent_point")
        .groupBy("dept_specialty_name", "percent_point", "gaps")
        .agg(F.min("gap_days").alias("gap_days"))
    )


def approx_heavy_record_numbers(
    spark: SparkSession, source: Source, threshold_divisor: int = 10_000
) -> DataFrame:
    """Find MRNs on more than 1 in ``threshold_divisor`` appointments, usually placeholders.

    Counts are exact. Only one column is read, and partial aggregation reduces each MRN to one row
    per input partition before the shuffle.
    """
    appointments = filter_not_null(read_table(spark, source, "appointment"), "mrn")
    return (
        appointments.groupBy("mrn")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", appointments.select(F.count("*")).scalar())
        .filter(f"estimated_rows > total_rows div {threshold_divisor}")
    )
