"""Patient segmentation by specialty mix, using k-means clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.clock import SNAPSHOT, Clock
from visitloom.operators.clustering import k_means
from visitloom.plans.profile.staging import read_visits
from visitloom.rules import STANDARD_RULES, Rules
from visitloom.sources import Source
from visitloom.storage import StoredTable, materialize, output_folder


def patient_segments(
    spark: SparkSession,
    source: Source,
    clock: Clock = SNAPSHOT,
    rules: Rules = STANDARD_RULES,
    num_segments: int = 8,
    target: str | None = None,
) -> DataFrame:
    """Cluster patients by their share of visits in each profiled specialty.

    Each segment's size and mean shares are written to the ``patient_segment`` table.
    """
    share_columns = {
        f"{prefix}_share": name for prefix, name in rules.specialties.items()
    }
    specialty = F.col("dept_specialty_name")
    patients = materialize(
        read_visits(spark, source, clock, "mrn", "csn")
        .filter(specialty.isin(*share_columns.values()))
        .groupBy("mrn")
        .agg(
            F.count("*").alias("visits"),
            *(
                F.count_if(specialty == name).alias(column)
                for column, name in share_columns.items()
            ),
        )
        .selectExpr(
            "mrn",
            "visits",
            *(f"`{column}` / visits as `{column}`" for column in share_columns),
        )
    )
    initial_segment = _assign_initial_segments(
        patients, list(share_columns), num_segments
    )
    assigned = k_means(patients, list(share_columns), initial_segment).assign(
        patients, "segment"
    )
    StoredTable(spark, output_folder(spark, target, "patient_segment")).replace(
        assigned.groupBy("segment").agg(
            F.count("*").alias("patients"),
            *(F.avg(column).alias(column) for column in share_columns),
        )
    )
    return assigned.select("mrn", "visits", "segment", "squared_distance")


def _assign_initial_segments(
    patients: DataFrame, share_columns: list[str], num_segments: int
) -> Column:
    """Seed one segment for each of the most common dominant specialties; assign the rest to 0."""
    dominant_index = F.array_position(
        F.array(*share_columns), F.array_max(F.array(*share_columns))
    ).cast("int")
    counts = (
        patients.groupBy(dominant_index.alias("main"))
        .count()
        .orderBy(F.desc("count"), "main")
    )
    top_indices = [row.main for row in counts.take(num_segments - 1)]
    return F.array_position(F.lit(top_indices).cast("array<int>"), dominant_index).cast(
        "int"
    )
