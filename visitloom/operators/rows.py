"""Helpers for filtering, unioning, ranking and deduplicating rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this allows filter pushdown."""
    return df.filter(
        " and ".join(f"`{column}` is not null" for column in columns) or "true"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, with a fixed count so AQE won't coalesce small partitions."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def ascending(columns: Iterable[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    For limits up to 1,000, Spark applies the limit within each input partition before the
    shuffle (``WindowGroupLimit``), so even a hot key sends few rows to its task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key; null keys form one group."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def most_complete_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the row with the fewest nulls per non-null key, breaking ties by ascending values."""
    null_count = F.expr(" + ".join(f"int(`{column}` is null)" for column in df.columns))
    return first_per_key(
        filter_not_null(df, key), [key], [null_count, *ascending(df.columns)]
    )


def fill_calendar(
    counts: DataFrame, keys: Sequence[str], period_col: str, calendar: Column
) -> DataFrame:
    """Return one row per key and period in the ``calendar`` array, filling missing counts with 0.

    ``counts`` must have at most one row per key and period, so the map collected for each key is
    bounded by the calendar. All other columns are treated as counts.
    """
    measures = [
        column for column in counts.columns if column not in (*keys, period_col)
    ]
    entries = F.collect_list(F.struct(period_col, F.struct(*measures)))
    return (
        counts.groupBy(*keys)
        .agg(F.map_from_entries(entries).alias("_known"))
        .withColumn(period_col, F.explode(calendar))
        .withColumn("_found", F.try_element_at("_known", F.col(period_col)))
        .selectExpr(
            *keys,
            period_col,
            *(f"nvl(_found.{name}, 0) as {name}" for name in measures),
        )
    )
