"""Approximate distinct patient counts for any grouping, from stored HyperLogLog sketches.

Distinct counts are not additive across months or centers, but sketches can be merged, so new
queries do not need to rescan the appointments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.plans.profile.staging import read_visits
from visitloom.sources import Source
from visitloom.storage import StoredTable, output_folder

# 2**14 registers: about 8 KB per sketch at most, and a standard error of 0.8 percent.
_SKETCH_PRECISION = 14
_GROUP_COLUMNS = ["center_name", "dept_specialty_name"]


def build_monthly_sketches(visits: DataFrame) -> DataFrame:
    """Return the visit count and a patient HLL sketch per center, specialty and month."""
    # Hash the MRN first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("mrn"), _SKETCH_PRECISION)
    return visits.groupBy(
        *_GROUP_COLUMNS, F.trunc("appt_date", "month").alias("month_start")
    ).agg(F.count("csn").alias("visits"), sketch.alias("patient_sketch"))


def estimate_patients(sketches: DataFrame) -> DataFrame:
    """Cube visit and patient counts by center, specialty and year; rolled-up columns are null."""
    dimensions = [*_GROUP_COLUMNS, "visit_year"]
    aggregates = [
        F.sum("visits").alias("visits"),
        F.hll_union_agg("patient_sketch").alias("patient_sketch"),
    ]
    return (
        sketches.groupBy(*_GROUP_COLUMNS, F.year("month_start").alias("visit_year"))
        .agg(*aggregates)
        .cube(*dimensions)
        .agg(*aggregates)
        .select(
            *dimensions,
            "visits",
            F.hll_sketch_estimate("patient_sketch").alias("patients"),
        )
    )


def approx_distinct_patients(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    target: str | None = None,
) -> DataFrame:
    """Write monthly patient sketches and estimate distinct patients for every grouping."""
    sketch_table = StoredTable(spark, output_folder(spark, target, "patient_sketch"))
    sketch_table.replace(
        build_monthly_sketches(
            read_visits(spark, source, clock, "mrn", *_GROUP_COLUMNS)
        )
    )
    return estimate_patients(sketch_table.read())
