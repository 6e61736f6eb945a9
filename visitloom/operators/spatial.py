"""Spatial joins by great-circle distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.operators.joins import tiled_join

EARTH_RADIUS_KM = 6371.0

# Convert latitude and longitude to Cartesian coordinates on the unit sphere.
_CARTESIAN_EXPRS = {
    "x": "cos(radians(latitude)) * cos(radians(longitude))",
    "y": "cos(radians(latitude)) * sin(radians(longitude))",
    "z": "sin(radians(latitude))",
}


def join_within_radius(
    centers: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Join each center to the points within a great-circle distance of ``radius_km``.

    Both inputs must have ``latitude`` and ``longitude`` in degrees. The result has the center's
    columns, the point's non-coordinate columns and ``distance_km``.

    Uses a 3D grid with cells twice as wide as the radius, so each search covers at most eight
    cells. Unlike a latitude/longitude grid, it needs no special cases at the poles or antimeridian.
    """
    if radius_km <= 0:
        raise ValueError("radius_km must be positive")
    cell_width = 2.001 * radius_km / EARTH_RADIUS_KM
    cell_keys = [f"_cube_{axis}" for axis in _CARTESIAN_EXPRS]
    center_cells, point_cells = centers, points
    for axis, coordinate in _CARTESIAN_EXPRS.items():
        cell_range = f"sequence(floor(_{axis} / {cell_width}d - 0.5), floor(_{axis} / {cell_width}d + 0.5))"
        center_cells = center_cells.selectExpr("*", f"{coordinate} as _{axis}")
        center_cells = center_cells.selectExpr(
            "*", f"explode({cell_range}) as _cube_{axis}"
        )
        point_cells = point_cells.selectExpr(
            "*",
            f"{coordinate} as _to_{axis}",
            f"floor({coordinate} / {cell_width}d) as _cube_{axis}",
        )
    chord = F.sqrt(
        F.expr(" + ".join(f"pow(_{axis} - _to_{axis}, 2)" for axis in _CARTESIAN_EXPRS))
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))
    point_cols = points.drop("latitude", "longitude").columns
    return (
        tiled_join(center_cells, point_cells.drop("latitude", "longitude"), cell_keys)
        .select(*centers.columns, *point_cols, distance.alias("distance_km"))
        .filter(F.col("distance_km") <= radius_km)
    )
