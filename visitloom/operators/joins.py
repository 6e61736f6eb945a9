"""Join operators.

Broadcast hints are used only where the size is bounded by construction. Elsewhere, Spark broadcasts
a side if runtime statistics show it is small, and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.operators.rows import repartition_for_fanout, filter_not_null

_MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized table of fixed-width rows and add a broadcast hint if it is small.

    This avoids shuffling the other side of the join. If the table is too large or broadcasts are
    disabled in the session, a regular shuffle join is used.
    """
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return (
        F.broadcast(df)
        if broadcast_enabled and df.count() <= _MAX_BROADCAST_ROWS
        else df
    )


def enrich(
    df: DataFrame, lookup: DataFrame, key: str, lookup_key: str | None = None
) -> DataFrame:
    """Left join a lookup table. Unmatched or null keys get nulls; multiple matches fan out rows."""
    return df.join(lookup.withColumnRenamed(lookup_key or key, key), key, "left")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " and ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate grouped by the same keys.

    Spark's skew join optimization applies only if both sides come directly from a shuffle, but a
    plain join would reuse the aggregate's partitioning. The null-safe comparison forces the summary
    to be reshuffled so that the optimization applies. Null keys still never match.
    """
    return null_safe_join(df, filter_not_null(summary, *keys), keys, how)


def flag_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Flag rows whose keys exist in ``other``, without fan-out. Null keys never match."""
    distinct_keys = other.select(*keys).distinct().withColumn(output_col, F.lit(True))
    return join_summary(df, distinct_keys, keys, "left").withColumn(
        output_col, F.isnotnull(output_col)
    )


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return rows whose key exists in ``other``. Handles key skew on either side."""
    return join_summary(df, other.select(key).distinct(), [key], "left_semi")


def anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is null or does not exist in ``other``."""
    return join_summary(df, other.select(key).distinct(), [key], "left_anti")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 256
) -> DataFrame:
    """Perform a salted inner join for keys that may be skewed on both sides.

    Such a join has small input and large output, so Spark's skew detection, which is based on input
    size, misses it. Each key's right rows are hashed into tiles of about ``tile_rows`` rows, and
    its left rows are replicated to every tile. The right side is scanned twice.
    """
    tiles = right.groupBy(*keys).agg(F.ceil(F.count("*") / tile_rows).alias("_tiles"))
    tiles = tiles.filter("_tiles > 1")
    tile_count = F.coalesce("_tiles", F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            join_summary(df, tiles, keys, "left")
            .withColumn("_tile", salt)
            .drop("_tiles")
        )
        return repartition_for_fanout(salted, *keys, "_tile")

    replicated_left = salt_and_repartition(
        left, F.explode(F.sequence(F.lit(0), tile_count - 1))
    )
    salted_right = salt_and_repartition(
        right, F.pmod(F.xxhash64(*right.columns), tile_count)
    )
    return replicated_left.join(salted_right, [*keys, "_tile"]).drop("_tile")
