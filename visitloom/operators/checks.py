"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.operators.rows import filter_not_null


def find_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per checked column that is null, identified by ``column_name``."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    violations = df.filter(" or ".join(f"`{name}` is null" for name in columns))
    return violations.select(F.explode(null_columns).alias("column_name"), "*")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once, with their ``row_count``."""
    counts = (
        filter_not_null(df, *keys).groupBy(*keys).agg(F.count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1")


def find_unexpected_values(
    df: DataFrame, column: str, accepted: Sequence[str], *measures: Column
) -> DataFrame:
    """Return each non-null ``found_value`` not in ``accepted``, with ``row_count`` and measures."""
    violations = filter_not_null(df, column).filter(~F.col(column).isin(*accepted))
    by_value = violations.groupBy(F.col(column).alias("found_value"))
    return by_value.agg(F.count("*").alias("row_count"), *measures)
