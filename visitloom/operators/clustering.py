"""K-means clustering of points stored with one column per feature."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.functions.labels import first_match
from visitloom.storage import materialize


@dataclass(frozen=True)
class Clustering:
    """An expression that assigns each point a cluster id, and the centroid of each cluster."""

    axes: Sequence[str]
    assignment: Column
    means: Mapping[int, Sequence[float]]

    def nearest_mean(self) -> Column:
        """Return an expression for the id of the cluster with the nearest centroid."""
        candidates = ", ".join(
            f"struct({self._distance(n)} as d, {n} as n)" for n in self.means
        )
        return F.expr(f"array_min(array({candidates})).n")

    def assign(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add each point's cluster id and its ``squared_distance`` to that cluster's centroid."""
        cases = (
            (F.col(output_col) == cluster_id, F.expr(self._distance(cluster_id)))
            for cluster_id in self.means
        )
        assigned = _fill_null_coordinates(points, self.axes).withColumn(
            output_col, self.assignment
        )
        return assigned.withColumn(
            "squared_distance", first_match(cases).cast("double")
        )

    def _distance(self, cluster_id: int) -> str:
        coordinates = zip(self.axes, self.means[cluster_id], strict=True)
        return " + ".join(
            f"pow(`{column}` - {mean!r}d, 2)" for column, mean in coordinates
        )


def _fill_null_coordinates(points: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    # With a null check in every term, the generated code would be too long for the JVM to compile.
    return points.fillna(0.0, list(feature_cols))


def k_means(
    points: DataFrame,
    feature_cols: Sequence[str],
    initial_assignment: Column,
    tolerance: float = 0.005,
) -> Clustering:
    """Refine an initial cluster assignment using Lloyd's algorithm.

    Converges when the fraction of points closer to another centroid than their own is at most
    ``tolerance``. Unlike MLlib's k-means, it starts from a given assignment, so the result is
    deterministic and never worse than that assignment. Duplicate points are aggregated into one
    weighted point, and only the centroids are collected to the driver.
    """
    weighted = _fill_null_coordinates(
        materialize(points.groupBy(*feature_cols).count()), feature_cols
    )
    centroid_exprs = [
        F.expr(f"sum(`{column}` * count) / sum(count)") for column in feature_cols
    ]

    def update_centroids(
        assignment: Column, previous: Column
    ) -> tuple[Clustering, bool]:
        clusters = (
            weighted.withColumns({"cluster": assignment, "previous": previous})
            .groupBy("cluster")
            .agg(
                F.array(*centroid_exprs).alias("mean"),
                F.expr("sum(count) as size"),
                F.expr("sum(if(cluster = previous, 0, count)) as moved"),
            )
            .collect()
        )
        converged = sum(c.moved for c in clusters) <= tolerance * sum(
            c.size for c in clusters
        )
        return (
            Clustering(feature_cols, assignment, {c.cluster: c.mean for c in clusters}),
            converged,
        )

    current, _ = update_centroids(initial_assignment, initial_assignment)
    while current.means:
        updated, converged = update_centroids(
            current.nearest_mean(), current.assignment
        )
        if converged:
            break
        current = updated
    return current
