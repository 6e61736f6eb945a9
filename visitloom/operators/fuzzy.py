"""Exact similarity self-join on edit distance.

If a text is split into k + 1 segments, k edits leave at least one intact and only slightly shifted
(Li, Deng, Wang and Feng, "Pass-Join", 2011). Texts therefore only need to be compared within
buckets that share a segment. A frequent segment, such as a common surname, creates a hot bucket.
The *remainders* of two matching texts are also within k edits, so hot buckets are split recursively
by the same rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.operators.joins import tiled_join
from visitloom.operators.rows import union_by_name
from visitloom.storage import materialize

# Each split can multiply a text's buckets. Buckets still hot at this depth use a tiled join.
_MAX_SPLIT_DEPTH = 4

# One bit per letter, set if it occurs an odd number of times. An edit flips at most two bits, so
# most pairs in a bucket can be pruned without computing their edit distance.
_LETTER_PARITIES = (
    "aggregate(split(text, ''), 0L, (bits, c) -> bits ^ shiftleft(1L, ascii(c)))"
)


def find_similar_texts(
    texts: DataFrame, max_edits: int, bucket_size: int = 64
) -> DataFrame:
    """Return all pairs of distinct texts in the same block within ``max_edits`` edits.

    ``texts`` must have distinct rows with non-null ``block`` and ``text``. Returns one row per pair
    with ``block``, ``text_a``, ``text_b`` and ``distance``. An edit inserts, deletes or substitutes
    one code point.
    """
    # Each text is indexed by its own length and probes for texts of equal or slightly greater length.
    texts = materialize(texts.withColumn("letters", F.expr(_LETTER_PARITIES)))
    unsplit = texts.withColumn("rest", F.col("text"))
    bucket = F.expr("xxhash64(block, length(text) + shorter_by)")
    index = unsplit.withColumn("shorter_by", F.lit(0)).withColumn("bucket", bucket)
    probes = unsplit.withColumn(
        "shorter_by", F.expr(f"explode(sequence(0, {max_edits}))")
    )
    probes = probes.withColumn("bucket", bucket)

    candidates = []
    for _ in range(_MAX_SPLIT_DEPTH):
        probes = _split_buckets(probes, max_edits, shifted=True)
        index = _split_buckets(index, max_edits)
        sizes = index.groupBy("bucket").count()
        hot_buckets = materialize(
            sizes.filter(f"count > {bucket_size}").select("bucket")
        )
        if hot_buckets.isEmpty():
            candidates.append(
                _alias_join_side(probes, "a").join(
                    _alias_join_side(index, "b"), "bucket"
                )
            )
            break
        small_bucket_rows = index.join(hot_buckets, "bucket", "left_anti")
        candidates.append(
            _alias_join_side(probes, "a").join(
                _alias_join_side(small_bucket_rows, "b"), "bucket"
            )
        )
        probes = materialize(probes.join(hot_buckets, "bucket", "left_semi"))
        index = materialize(index.join(hot_buckets, "bucket", "left_semi"))
    else:
        candidates.append(
            tiled_join(
                _alias_join_side(probes, "a"), _alias_join_side(index, "b"), ["bucket"]
            )
        )

    return (
        union_by_name(candidates)
        .filter(f"bit_count(letters_a ^ letters_b) <= {2 * max_edits}")
        .filter(
            "block_a = block_b and (length(text_a) < length(text_b) or text_a < text_b)"
        )
        .selectExpr("block_a as block", "text_a", "text_b")
        .withColumn("distance", F.levenshtein("text_a", "text_b", max_edits))
        .filter("distance > 0")
        .distinct()
    )


def _alias_join_side(df: DataFrame, suffix: str) -> DataFrame:
    return df.selectExpr(
        "bucket", *(f"{c} as {c}_{suffix}" for c in ("block", "text", "letters"))
    )


def _split_buckets(df: DataFrame, max_edits: int, shifted: bool = False) -> DataFrame:
    """Explode each row into one sub-bucket per segment of ``rest``, removing that segment from it.

    With ``shifted`` (the probe side), segment i is tried at every offset reachable with at most i
    edits before it and the remaining edits after it.
    """
    num_segments = max_edits + 1
    segment_shifts = ", ".join(
        f"struct({segment} as part, {shift} as shift)"
        for segment in range(num_segments)
        for shift in (range(-segment, segment + 1) if shifted else [0])
    )
    return (
        df.selectExpr("*", "length(rest) as own_length")
        .selectExpr("*", f"inline(array({segment_shifts}))")
        .selectExpr(
            "*",
            f"int(part * (own_length + shorter_by) div {num_segments}) + shift as start",
            f"int((part + 1) * (own_length + shorter_by) div {num_segments}) + shift as stop",
        )
        .filter(f"abs(shift + shorter_by) <= {max_edits} - part")
        .filter("start >= 0 and stop <= own_length")
        .selectExpr(
            "xxhash64(bucket, part, substring(rest, start + 1, stop - start)) as bucket",
            "block",
            "text",
            "letters",
            "concat(substring(rest, 1, start), substring(rest, stop + 1)) as rest",
            "shorter_by",
        )
    )
