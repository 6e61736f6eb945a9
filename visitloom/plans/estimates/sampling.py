"""Samples for manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.operators.joins import null_safe_join
from visitloom.operators.rows import top_per_key
from visitloom.plans.profile.staging import read_visits
from visitloom.sources import Source


def chart_audit_sample(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    samples_per_stratum: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible sample of encounters, stratified by center and specialty, with weights.

    Encounters with the smallest hashes are selected, so the sample depends on the seed and the set
    of encounters, but not on row order or duplicates.
    """
    stratum_cols = ["center_name", "dept_specialty_name"]
    encounters = (
        read_visits(spark, source, clock, "csn").select(*stratum_cols, "csn").distinct()
    )
    stratum_sizes = encounters.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    hash_order = [F.xxhash64(F.lit(seed), "csn"), "csn"]
    sample = top_per_key(
        encounters, stratum_cols, hash_order, samples_per_stratum, "draw"
    ).drop("draw")
    weight = F.expr(f"stratum_size / least(stratum_size, {samples_per_stratum})")
    return null_safe_join(sample, stratum_sizes, stratum_cols).withColumn(
        "sample_weight", weight
    )
