"""Skew-aware window operations: row numbers, running totals and previous/next values per key.

A standard window sorts all rows of a key in one task, and a shared MRN can account for a large part
of a table. Such *hot* keys are processed separately: their rows are split into consecutive slices,
for example by hour. Each slice is its own window partition, and state from earlier slices is
carried in from a summary with one row per slice. All other keys use standard windows after a
single shuffle. The result does not depend on which keys are classified as hot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitloom.operators.joins import null_safe_join
from visitloom.operators.rows import get_shuffle_partitions, repartition_for_fanout
from visitloom.storage import materialize

# Minimum row count for a hot key. If unset, a key must both reach the default threshold and have
# enough rows to fill an average shuffle partition on its own.
HOT_KEY_ROWS_SETTING = "spark.visitloom.crowdedKeyRows"
_DEFAULT_HOT_KEY_THRESHOLD = 50_000

# A key outside the n most frequent has less than 1/n of the rows. With n at least the number of
# shuffle partitions, it is smaller than an average partition and does not need splitting.
_MIN_CANDIDATE_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 50

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class _WindowAggregator:
    """Functions to aggregate over a running window and over a slice, and to combine the results."""

    running: Callable[[str], Column]
    of_slice: Callable[[str, SortOrder], Column]
    combine: Callable[[str, str], Column]
    backwards: bool = False


def _sort_key_if_not_null(value_col: str, order_by: SortOrder) -> Column:
    return F.when(F.isnotnull(value_col), F.struct(*order_by))


_SUM = _WindowAggregator(
    running=F.sum,
    of_slice=lambda column, order_by: F.sum(column),
    combine=lambda current, carry: F.zeroifnull(current) + F.zeroifnull(carry),
)
_PREVIOUS = _WindowAggregator(
    running=lambda column: F.last(column, ignorenulls=True),
    of_slice=lambda column, order_by: F.max_by(
        column, _sort_key_if_not_null(column, order_by)
    ),
    combine=F.coalesce,
)
_FOLLOWING = _WindowAggregator(
    running=_PREVIOUS.running,
    of_slice=lambda column, order_by: F.min_by(
        column, _sort_key_if_not_null(column, order_by)
    ),
    combine=F.coalesce,
    backwards=True,
)


@dataclass(frozen=True)
class SkewAwareWindow:
    """Ordered window operations per key. Null is treated as a regular key value.

    Attributes:
        keys: The columns to partition by.
        slices: Expressions that subdivide each key, from coarse to fine; if empty, keys are not
            split. Their sort order (ascending, nulls first) must agree with every ``order_by``.
    """

    keys: Sequence[str]
    slices: Sequence[Column] = ()

    def previous(
        self, df: DataFrame, order_by: SortOrder, value: Column, output_col: str
    ) -> DataFrame:
        """Add the previous non-null value. ``order_by`` must be ascending and unique."""
        return self._accumulate(
            df.withColumn(output_col, value), order_by, output_col, _PREVIOUS
        )

    def following(
        self, df: DataFrame, order_by: SortOrder, value: Column, output_col: str
    ) -> DataFrame:
        """Add the next non-null value. ``order_by`` must be ascending and unique."""
        return self._accumulate(
            df.withColumn(output_col, value), order_by, output_col, _FOLLOWING
        )

    def running_total(
        self, df: DataFrame, order_by: SortOrder, value: Column, output_col: str
    ) -> DataFrame:
        """Add the inclusive running total of a non-null value. ``order_by`` must be unique."""
        with_prior_sum = self._accumulate(
            df.withColumn(output_col, value), order_by, output_col, _SUM
        )
        return with_prior_sum.withColumn(output_col, F.zeroifnull(output_col) + value)

    def _accumulate(
        self,
        df: DataFrame,
        order_by: SortOrder,
        value_col: str,
        aggregator: _WindowAggregator,
    ) -> DataFrame:
        """Replace ``value_col`` with its aggregate over the key's preceding rows in scan order."""
        if not self.slices:
            sort_cols = (
                [F.desc(column) for column in order_by]
                if aggregator.backwards
                else order_by
            )
            window = Window.partitionBy(*self.keys).orderBy(*sort_cols)
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return df.withColumn(
                value_col, aggregator.running(value_col).over(preceding_window)
            )

        slice_cols = {f"_cut_{level}": expr for level, expr in enumerate(self.slices)}
        sliced = df.withColumns(slice_cols)
        summary = sliced.groupBy(*self.keys, *slice_cols).agg(
            aggregator.of_slice(value_col, order_by).alias(value_col)
        )
        summary_window = SkewAwareWindow(
            self.keys, [F.col(name) for name in slice_cols][:-1]
        )
        carryover = summary_window._accumulate(
            summary, list(slice_cols), value_col, aggregator
        )

        # A struct key makes the join null-safe and lets it reuse the window's shuffle. The leading
        # hash gives the sort a cheap first comparison.
        slice_id = F.struct(*self.keys, *slice_cols)
        slice_keys = {"_slice_hash": F.xxhash64(slice_id), "_slice": slice_id}
        carryover = carryover.withColumns(slice_keys).select(
            *slice_keys, F.col(value_col).alias("_carried")
        )
        return (
            SkewAwareWindow(list(slice_keys))
            ._accumulate(
                sliced.withColumns(slice_keys), order_by, value_col, aggregator
            )
            .join(carryover, list(slice_keys), "left")
            .withColumn(value_col, aggregator.combine(value_col, "_carried"))
            .select(*df.columns)
        )


def per_sequence(
    df: DataFrame,
    keys: Sequence[str],
    slices: Sequence[Column],
    transform: Callable[[DataFrame, SkewAwareWindow], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with a standard window for regular keys and a sliced one for hot keys.

    ``transform`` receives all rows for a subset of keys and the matching window, and must process
    each key independently. ``slices`` are evaluated on the DataFrames it passes to that window.
    """
    is_hot = detect_hot_keys(df, keys[0])
    regular_rows = df if is_hot is None else df.filter(~is_hot)
    result = transform(regular_rows.repartition(*keys), SkewAwareWindow(keys))
    if is_hot is None:
        return result
    return result.unionByName(
        transform(df.filter(is_hot), SkewAwareWindow(keys, slices))
    )


def with_daily_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    add_window_columns: Callable[[DataFrame], DataFrame],
    sum_cols: Sequence[str] = (),
) -> list[DataFrame]:
    """Add ``day`` (days since the Unix epoch) and window columns that are constant within a day.

    ``add_window_columns`` must produce the same values from raw rows as from daily totals of
    ``sum_cols``. For hot keys it receives the totals, whose row count is bounded by the number of
    calendar days. Regular and hot-key rows are returned separately, so that the former can be
    grouped by key without another shuffle.
    """
    df = df.withColumn("day", F.unix_date(F.to_date(time_col)))
    is_hot = detect_hot_keys(df, keys[0])
    if is_hot is None:
        return [add_window_columns(df)]
    day_keys = [*keys, "day"]
    aggregates = [
        F.count("*").alias("_rows"),
        *(F.sum(column).alias(column) for column in sum_cols),
    ]
    # Materializing gives Spark the size; if it is small, the join avoids shuffling hot-key rows.
    daily = add_window_columns(df.filter(is_hot).groupBy(*day_keys).agg(*aggregates))
    daily = materialize(daily.drop("_rows", *sum_cols))
    return [
        add_window_columns(df.filter(~is_hot)),
        null_safe_join(df.filter(is_hot), daily, day_keys),
    ]


def with_row_number(
    df: DataFrame,
    key: str,
    order_by: SortOrder,
    slices: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key. Duplicate rows get consecutive numbers.

    Slicing cannot separate exact duplicates, so for hot keys they are collapsed into one row with a
    count, then exploded again once their row numbers are known.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    is_hot = detect_hot_keys(df, key)
    if is_hot is None:
        return df.withColumn(output_col, row_number)
    deduplicated = (
        df.filter(is_hot).groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    )
    numbered = SkewAwareWindow([key], slices).running_total(
        deduplicated, order_by, F.col("_copies"), "_last"
    )
    return (
        df.filter(~is_hot)
        .withColumn(output_col, row_number)
        .unionByName(_explode_duplicates(numbered, output_col))
    )


def _explode_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Repeat rows ``_copies`` times, numbered up to ``_last``; large ranges span multiple tasks."""
    chunk_size = get_hot_key_threshold(df.sparkSession)
    chunk_starts = F.explode(
        F.expr(f"sequence(_last - _copies + 1, _last, {chunk_size})")
    )
    row_numbers = F.explode(
        F.expr(f"sequence(int(_start), int(least(_start + {chunk_size - 1}, _last)))")
    )
    chunks = repartition_for_fanout(df.withColumn("_start", chunk_starts), "_start")
    return chunks.withColumn(output_col, row_numbers).drop("_copies", "_last", "_start")


def detect_hot_keys(df: DataFrame, key: str) -> Column | None:
    """Return a never-null predicate matching hot keys, or None if there are none.

    Runs one small Spark job to estimate frequencies from a sample of the key column.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    sample_rollup = df.select(key).sample(fraction, seed=0).rollup(key)
    counts = sample_rollup.agg(
        F.count("*").alias("seen"), F.grouping(key).alias("is_total")
    )
    frequent_keys = counts.filter(f"seen >= {threshold * fraction}").orderBy(
        F.desc("seen")
    )
    top_counts = frequent_keys.take(
        max(_MIN_CANDIDATE_KEYS, get_shuffle_partitions(df)) + 1
    )
    avg_partition_rows = 0
    if top_counts and df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, None) is None:
        avg_partition_rows = top_counts[0].seen / get_shuffle_partitions(df)
    hot_keys = [
        row[key]
        for row in top_counts
        if not row.is_total and row.seen >= avg_partition_rows
    ]
    if not hot_keys:
        return None
    in_hot_keys = F.col(key).isin([value for value in hot_keys if value is not None])
    return (
        F.isnull(key) | in_hot_keys
        if None in hot_keys
        else F.isnotnull(key) & in_hot_keys
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the session's minimum row count for a hot key."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_THRESHOLD)))
