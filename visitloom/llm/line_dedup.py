"""Deduplication of repeated line spans using a suffix array of line ids."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitloom.llm.corpus import ROW_KEY, select_keyed_texts
from visitloom.llm.line_suffixes import (
    POSITION_KEY,
    build_suffix_array,
    with_block_values,
)
from visitloom.operators.rows import first_per_key
from visitloom.storage import materialize, scratch_tables

_NON_BLANK_LINES = r"""filter(
    transform(split(text, '\n'), (line, number) -> if(
        line rlike '\\S', struct(unhex(md5(line)) as digest, number, length(line) as chars), null
    )),
    line -> line is not null
)"""


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 2, long_line_chars: int = 50
) -> DataFrame:
    """Remove each span of at least ``min_lines`` lines that also starts earlier in the corpus.

    A line of at least ``long_line_chars`` characters counts as a span by itself, so duplicate
    paragraphs are removed while a lone "Yes." or closing brace is kept. Occurrences are ordered by
    ``corpus.ROW_KEY``, then by position in the document. Spans are matched against the original
    input and never cross documents. Lines must match exactly. Blank lines are always kept and do
    not interrupt a span.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed``,
    the zero-based ``removed_lines``, and ``longest_repeat``, the line count of the longest span
    that also occurs elsewhere. Null text is treated as an empty string, which is one blank line.
    Duplicate rows count as one document and get the same result. Empty input returns an empty
    result.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    texts = select_keyed_texts(documents)
    with scratch_tables(documents.sparkSession) as persist:
        suffixes = build_suffix_array(persist(build_line_sequences(texts)), persist)
        removals = materialize(
            _find_lines_to_remove(suffixes, min_lines, long_line_chars)
        )
    retained_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    return (
        texts.join(removals, ROW_KEY, "left")
        .withColumns(
            {"lines": F.split("text", "\n"), "removed": F.expr("nvl(removed, array())")}
        )
        .selectExpr(
            "doc_id",
            rf"array_join({retained_lines_sql}, '\n') as text",
            "bigint(size(lines)) as n_lines",
            "bigint(size(removed)) as n_removed",
            "removed as removed_lines",
            "nvl(longest_repeat, 0) as longest_repeat",
        )
    )


def build_line_sequences(texts: DataFrame) -> DataFrame:
    """Explode ``select_keyed_texts`` output into non-blank lines for ``build_suffix_array``."""
    sequences = texts.select(*ROW_KEY, F.expr(_NON_BLANK_LINES).alias("lines"))
    return (
        first_per_key(sequences, ROW_KEY, ROW_KEY)
        .select(*ROW_KEY, F.posexplode_outer("lines").alias("position", "line"))
        .filter("position is not null")
        .selectExpr(
            *POSITION_KEY, "line.digest", "struct(line.number, line.chars) as detail"
        )
    )


def _find_lines_to_remove(
    suffixes: DataFrame, min_lines: int, long_line_chars: int
) -> DataFrame:
    """Return each document's ``removed`` line numbers and its ``longest_repeat``."""
    next_lcp = suffixes.selectExpr("index - 1 as index", "common as common_after")
    first_lines = _flag_earliest_in_intervals(suffixes, 1, "first_line")
    flagged = suffixes.join(first_lines, "index", "left").join(
        next_lcp, "index", "left"
    )
    should_remove = F.isnull("first_line")
    if min_lines > 1:
        first_spans = _flag_earliest_in_intervals(suffixes, min_lines, "first_run")
        flagged = flagged.join(first_spans, "index", "left")
        document_window = Window.partitionBy(*ROW_KEY).orderBy("position")
        lookback_window = document_window.rangeBetween(1 - min_lines, 0)
        in_duplicate_span = F.bool_or(F.isnull("first_run")).over(lookback_window)
        should_remove = in_duplicate_span | (
            should_remove & (F.col("detail.chars") >= long_line_chars)
        )
    return (
        flagged.withColumn("goes", should_remove)
        .groupBy(*ROW_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(if(goes, detail.number, null))) as removed"
            ),
            F.expr("max(greatest(common, common_after)) as longest_repeat"),
        )
    )


def _flag_earliest_in_intervals(
    suffixes: DataFrame, min_lcp: int, flag_col: str
) -> DataFrame:
    """Flag the ``index`` of the earliest suffix in each interval sharing ``min_lcp`` leading lines.

    An interval is identified by its start index. This is computed as a running maximum within each
    block, seeded from the preceding blocks, so an interval can span any number of tasks.
    """
    interval_start = F.when(F.col("common") < min_lcp, F.col("index")).otherwise(0)
    last_starts = dict(
        sorted(suffixes.groupBy("block").agg(F.max(interval_start)).collect())
    )
    previous_starts = dict(
        zip(last_starts, accumulate(last_starts.values(), max, initial=0))
    )
    running_max = F.max(interval_start).over(
        Window.partitionBy("block").orderBy("index")
    )
    return (
        with_block_values(suffixes, "carried", previous_starts)
        .withColumn("interval", F.greatest(running_max, "carried"))
        .groupBy("interval")
        .agg(F.min(F.struct(*POSITION_KEY, "index")).alias("earliest"))
        .select("earliest.index", F.lit(True).alias(flag_col))
    )
