"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition produces a sorted run of its distinct digests. Every round merges ``fan_in``
runs into one, as in a binomial-tree reduction, until a single run remains. Runs are split into
blocks by digest prefix, and the prefix lengthens as the runs grow. Each merge therefore handles
about ``block_entries`` entries, and the last round has the same parallelism as the first.

Runs are sorted by a 64-bit digest. At every level, adjacent entries are combined only if their
SHA-256 hashes also match. Finding the groups does not shuffle any text, and a duplicate group has
one entry per run regardless of its size.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.llm.corpus import ROW_KEY, keep_one_per_group, select_keyed_texts
from visitloom.operators.joins import join_summary
from visitloom.storage import materialize

type Survivor = Literal["smallest", "largest"]


def find_exact_duplicates(
    documents: DataFrame,
    keep: Survivor = "smallest",
    ignore_ascii_case: bool = False,
    fan_in: int = 8,
    block_entries: int = 128,
) -> DataFrame:
    """Group documents with identical text and choose which id to keep in each group.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Empty input returns an empty result.

    ``keep`` selects the smallest or largest id. ``ignore_ascii_case`` lowercases only A-Z before
    comparing. Null text is treated as an empty string, and texts are never truncated. A null id is
    kept only if its group has no other id. Duplicate rows each count towards ``group_size`` and
    get the same result.
    """
    groups = _resolve_duplicate_groups(
        documents, keep, ignore_ascii_case, fan_in, block_entries
    )
    return groups.drop(*ROW_KEY, "keep_tag")


def drop_exact_duplicates(
    documents: DataFrame, keep: Survivor = "smallest", ignore_ascii_case: bool = False
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_exact_duplicates``.

    This holds even if the row is duplicated, or if its id has several case variants of the text.
    """
    duplicates = _resolve_duplicate_groups(documents, keep, ignore_ascii_case).filter(
        "group_size > 1"
    )
    is_kept = F.expr("kept and tag = keep_tag")
    return keep_one_per_group(documents, duplicates.withColumn("kept", is_kept))


def _resolve_duplicate_groups(
    documents: DataFrame,
    keep: Survivor,
    ignore_ascii_case: bool,
    fan_in: int = 8,
    block_entries: int = 128,
) -> DataFrame:
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")

    def apply_keep_order(col_name: str) -> Column:
        """Map ids to ranks so that the id to keep sorts first. The mapping is its own inverse."""
        return F.col(col_name) if keep == "smallest" else F.bitwise_not(col_name)

    text = _ascii_lower(F.col("text")) if ignore_ascii_case else F.col("text")
    hashed_rows = materialize(
        select_keyed_texts(documents).select(
            "doc_id",
            *ROW_KEY,
            F.xxhash64(text).alias("digest"),
            F.unhex(F.sha2(text, 256)).alias("sha"),
            F.spark_partition_id().alias("run"),
        )
    )
    rank = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        apply_keep_order("doc_id").alias("id"),
        "tag",
    )
    leaves = hashed_rows.groupBy("run", "digest", "sha").agg(
        F.min(rank).alias("rank"), F.count("*").alias("copies")
    )
    num_runs, max_run_size = (
        hashed_rows.groupBy("run").count().agg(F.max("run") + 1, F.max("count")).first()
    )
    merged_run = merge_runs(
        leaves, num_runs or 1, max_run_size or 1, fan_in, block_entries
    )

    # Join the results back on (run, sha) to avoid skew from large duplicate groups.
    groups_by_run = hashed_rows.select("run", "sha").distinct().join(merged_run, "sha")
    return join_summary(hashed_rows, groups_by_run, ["run", "sha"]).select(
        "doc_id",
        *ROW_KEY,
        apply_keep_order("rank.id").alias("keep_id"),
        F.col("rank.tag").alias("keep_tag"),
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(apply_keep_order("rank.id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def merge_runs(
    leaves: DataFrame, runs: int, longest: int, fan_in: int, block_entries: int
) -> DataFrame:
    """Merge ``runs`` runs of up to ``longest`` entries each into a single run.

    ``leaves`` has the columns ``run`` (zero-based), ``digest``, ``sha``, ``rank`` and ``copies``.
    Returns each ``sha`` with its minimum ``rank`` and total ``copies``.
    """

    def get_prefix_bits(num_entries: int) -> int:
        return max(1, math.ceil(math.log2(num_entries / block_entries)))

    # Field order sets the sort order: digest, then SHA-256, then rank among identical texts.
    entries = leaves.selectExpr("run", "struct(digest, sha, rank, copies) as entry")
    bits = get_prefix_bits(longest * min(runs, fan_in))
    blocks = entries.groupBy(
        "run", F.expr(f"{_digest_prefix_expr(bits)} as block")
    ).agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    while runs > 1:
        longest *= min(runs, fan_in)
        blocks = _split_blocks(blocks, bits, get_prefix_bits(longest))
        blocks = _merge_blocks(blocks.withColumn("run", F.expr(f"run div {fan_in}")))
        runs = math.ceil(runs / fan_in)
        bits = get_prefix_bits(longest)
    return blocks.select(F.inline_outer("entries")).select("sha", "rank", "copies")


def _digest_prefix_expr(bits: int) -> str:
    return f"shiftrightunsigned(entry.digest, {64 - bits})"


def _split_blocks(blocks: DataFrame, current_bits: int, target_bits: int) -> DataFrame:
    """Split each block by a longer digest prefix, preserving the order of its entries."""
    if target_bits == current_bits:
        return blocks
    block_id = F.expr(
        f"explode(array_distinct(transform(entries, entry -> {_digest_prefix_expr(target_bits)})))"
    )
    matching_entries = F.expr(
        f"filter(entries, entry -> {_digest_prefix_expr(target_bits)} = block)"
    )
    return blocks.withColumn("block", block_id).withColumn("entries", matching_entries)


def _merge_blocks(blocks: DataFrame) -> DataFrame:
    """Merge sorted blocks per run and prefix, combining entries with equal digest and SHA-256."""
    # Spark sorts arrays with TimSort, which detects the presorted inputs and only merges them.
    merged = F.sort_array(F.flatten(F.collect_list("entries"))).alias("merged")
    group_starts_sql = """filter(sequence(0, size(merged) - 1),
        i -> i = 0 or merged[i].digest != merged[i - 1].digest or merged[i].sha != merged[i - 1].sha
    )"""
    deduplicated_sql = """transform(firsts, (i, n) -> struct(
        merged[i].digest as digest, merged[i].sha as sha, merged[i].rank as rank,
        aggregate(
            slice(merged, i + 1, nvl(get(firsts, n + 1), size(merged)) - i),
            0L, (copies, entry) -> copies + entry.copies
        ) as copies
    ))"""
    return (
        blocks.groupBy("run", "block")
        .agg(merged)
        .withColumn("firsts", F.expr(group_starts_sql))
        .select("run", "block", F.expr(deduplicated_sql).alias("entries"))
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. For ASCII text, ``lower`` is equivalent and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
