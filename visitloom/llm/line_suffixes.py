"""A distributed suffix array over sequences of line ids, with longest common prefixes (LCP).

The array is built by prefix doubling. A suffix's rank at level l, stored in ``names[l]``, is an
order-preserving id for its first 2**l lines. Ranks are assigned to distinct pairs of ranks from
the previous level, so very frequent lines do not skew the sort.

A line that occurs only once cannot be part of a repeat. Such lines split documents into runs of
repeated lines, and each suffix stops at the end of its run. A run is excluded from further
doubling once the prefix length covers it, so later levels process only the few long runs.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitloom.llm.corpus import ROW_KEY
from visitloom.operators.joins import join_summary
from visitloom.operators.rows import union_by_name
from visitloom.storage import Keep

POSITION_KEY = [*ROW_KEY, "position"]


def build_suffix_array(lines: DataFrame, persist: Keep) -> DataFrame:
    """Build a suffix array of the suffixes that start with a repeated line.

    ``lines`` must be materialized, with one row per ``POSITION_KEY``, a ``digest``, and a
    passthrough ``detail`` column. Each suffix gets its ``index`` in the array, a ``block`` that
    increases with the index, and ``common``, its LCP in lines with the previous suffix.
    """
    suffixes = persist(_find_repeated_line_runs(lines))
    max_run_length = suffixes.agg(F.max("stretch_lines")).first()[0] or 0
    finished, prefix_length = [], 1
    while prefix_length < max_run_length:
        finished.append(suffixes.filter(f"stretch_lines <= {prefix_length}"))
        suffixes = persist(
            _double_prefix_length(
                suffixes.filter(f"stretch_lines > {prefix_length}"), prefix_length
            )
        )
        prefix_length *= 2

    sorted_suffixes = _sort_and_index(union_by_name([*finished, suffixes]), persist)
    lcp = _compute_lcp(sorted_suffixes, max_run_length.bit_length())
    return persist(
        sorted_suffixes.join(lcp, "index", "left").selectExpr(
            "index", "block", *POSITION_KEY, "detail", "nvl(common, 0) as common"
        )
    )


def _assign_ordered_ids(distinct_rows: DataFrame) -> DataFrame:
    """Assign each distinct row an order-preserving id in the ``name`` column.

    The ids are stable across task retries, since a task's range and sort order do not change.
    """
    return distinct_rows.orderBy(*distinct_rows.columns).withColumn(
        "name", F.monotonically_increasing_id()
    )


def _find_repeated_line_runs(lines: DataFrame) -> DataFrame:
    line_ids = _assign_ordered_ids(
        lines.groupBy("digest").count().filter("count > 1").select("digest")
    )
    document_window = Window.partitionBy(*ROW_KEY).orderBy("position")
    run_window = Window.partitionBy(*ROW_KEY, "stretch")
    return (
        join_summary(lines, line_ids, ["digest"])
        .withColumn("stretch", F.col("position") - F.row_number().over(document_window))
        .select(
            *POSITION_KEY,
            "detail",
            F.array("name").alias("names"),
            F.count("*").over(run_window).alias("stretch_lines"),
            (F.max("position").over(run_window) - F.col("position") + 1).alias(
                "remaining"
            ),
        )
    )


def _double_prefix_length(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Append the rank of each suffix's first ``2 * prefix_length`` lines to ``names``."""
    head_rank = F.element_at("names", -1)
    next_rank = F.lead(head_rank, prefix_length).over(
        Window.partitionBy(*ROW_KEY).orderBy("position")
    )
    tail_rank = F.when(F.col("remaining") > prefix_length, next_rank).otherwise(-1)
    pairs = suffixes.withColumns({"head": head_rank, "tail": tail_rank})
    return (
        join_summary(
            pairs,
            _assign_ordered_ids(pairs.select("head", "tail").distinct()),
            ["head", "tail"],
        )
        .withColumn("names", F.array_append("names", F.col("name")))
        .select(*suffixes.columns)
    )


def _sort_and_index(suffixes: DataFrame, persist: Keep) -> DataFrame:
    """Sort the suffixes and index them from 0, collecting only one summary row per partition."""
    sorted_suffixes = persist(
        suffixes.orderBy("names", *POSITION_KEY).withColumns(
            {"block": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    block_stats = sorted(
        sorted_suffixes.groupBy("block").agg(F.min("serial"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in block_stats), initial=0)
    offsets = {
        block: start - min_id for (block, min_id, _), start in zip(block_stats, starts)
    }
    return with_block_values(sorted_suffixes, "shift", offsets).withColumn(
        "index", F.expr("serial + shift")
    )


def with_block_values(
    df: DataFrame, col_name: str, values: dict[int, int]
) -> DataFrame:
    """Add a column with one value per ``block``, by broadcasting one lookup row per partition."""
    lookup = pa.table(
        {
            "block": pa.array(values.keys(), pa.int32()),
            col_name: pa.array(values.values(), pa.int64()),
        }
    )
    return df.join(F.broadcast(df.sparkSession.createDataFrame(lookup)), "block")


def _compute_lcp(sorted_suffixes: DataFrame, num_levels: int) -> DataFrame:
    """Compute each suffix's LCP with the previous suffix as ``common``, omitting zero lengths.

    Uses binary lifting: from the top level down, both suffixes advance whenever their ranks match.
    """

    def select_join_side(prefix: str, index_sql: str) -> DataFrame:
        position_cols = (f"{column} as {prefix}_{column}" for column in POSITION_KEY)
        return sorted_suffixes.selectExpr(
            f"{index_sql} as index", "names[0] as line", *position_cols
        )

    pairs = select_join_side("own", "index").join(
        select_join_side("other", "index + 1"), ["index", "line"]
    )
    pairs = pairs.drop("line").withColumn("common", F.lit(0))
    for level in reversed(range(num_levels)):
        ranks = sorted_suffixes.filter(f"remaining >= {1 << level}").selectExpr(
            *POSITION_KEY, f"names[{level}]"
        )
        for prefix in ("own", "other"):
            join_keys = [f"{prefix}_ordinal", f"{prefix}_tag", "reached"]
            pairs = pairs.withColumn("reached", F.expr(f"{prefix}_position + common"))
            pairs = pairs.join(
                ranks.toDF(*join_keys, f"{prefix}_name"), join_keys, "left"
            )
        matched_length = F.when(
            F.col("own_name") == F.col("other_name"), 1 << level
        ).otherwise(0)
        pairs = pairs.withColumn("common", F.col("common") + matched_length).drop(
            "own_name", "other_name"
        )
    return pairs.select("index", "common")
