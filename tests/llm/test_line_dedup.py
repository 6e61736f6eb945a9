"""Test suffix array correctness, and line deduplication against a brute-force reference."""

import os
import random
from collections import Counter
from itertools import takewhile

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    to_multiset,
    documents,
    collect_in_corpus_order,
    make_edge_case_rows,
    generate_text,
)
from visitloom.llm import queries
from visitloom.llm.corpus import select_keyed_texts
from visitloom.llm.line_dedup import build_line_sequences, remove_repeated_lines
from visitloom.llm.line_suffixes import build_suffix_array
from visitloom.storage import materialize


def brute_force_line_dedup(ordered_rows, min_lines=2, long_line_chars=50):
    """Map each (id, text) row to its deduplicated text, total line count and removed line count."""
    seen, results = set(), {}
    for doc_id, text in ordered_rows:
        lines, removed = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for position, start_index in enumerate(nonblank_indices):
            for window_size in {
                min_lines,
                1 if len(lines[start_index]) >= long_line_chars else min_lines,
            }:
                window_indices = nonblank_indices[position : position + window_size]
                window = tuple(lines[index] for index in window_indices)
                if len(window) == window_size:
                    removed.update(window_indices if window in seen else ())
                    seen.add(window)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id, text] = deduped_text, len(lines), len(removed)
    return results


def generate_random_rows(num_rows):
    rng = random.Random(num_rows)
    choices = ["a", "a", "a", "b", "b", "c", "", generate_text(1, 20)]
    return [
        (n, "\n".join(rng.choices([*choices, f"line {n}"], k=rng.randint(1, 14))))
        for n in range(num_rows)
    ]


def test_suffix_array_is_sorted_with_correct_lcp_lengths(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = materialize(
        build_line_sequences(
            select_keyed_texts(documents(spark, generate_random_rows(60)))
        )
    )
    digests = {(row.ordinal, row.position): row.digest for row in lines_df.collect()}
    counts = Counter(digests.values())
    prev_suffix = []

    entries = build_suffix_array(lines_df, materialize).orderBy("index").collect()
    assert [row["index"] for row in entries] == [
        *range(sum(n for n in counts.values() if n > 1))
    ]
    for entry in entries:
        suffix_digests = (
            digests.get((entry.ordinal, entry.position + offset))
            for offset in range(15)
        )
        suffix = list(takewhile(lambda digest: counts[digest] > 1, suffix_digests))
        assert prev_suffix <= suffix and entry.common == len(
            os.path.commonprefix([prev_suffix, suffix])
        )
        prev_suffix = suffix


@pytest.mark.parametrize("min_lines", [1, 3])
def test_dedup_matches_brute_force(spark, configure, as_if_large, min_lines):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [*generate_random_rows(80), *make_edge_case_rows("x\ny\nz")]
    rows.append((100, "\n".join(str(n) if n % 3 else "a" for n in range(30_000))))
    docs = documents(spark, rows)
    expected = brute_force_line_dedup(
        collect_in_corpus_order(select_keyed_texts(docs)), min_lines
    )
    result_df = remove_repeated_lines(docs, min_lines).drop(
        "removed_lines", "longest_repeat"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *expected[doc_id, text or ""]) for doc_id, text in rows
    )


def test_removes_duplicate_block_spanning_blank_line(spark):
    rows = [(2, "new\nA\n\nB\nC\nown\nA"), (1, "A\nB\nC\nend"), (3, "nothing shared")]
    assert sorted(
        map(tuple, remove_repeated_lines(documents(spark, rows)).collect())
    ) == [
        (1, "A\nB\nC\nend", 4, 0, [], 3),
        (2, "new\n\nown\nA", 7, 3, [1, 3, 4], 3),
        (3, "nothing shared", 1, 0, [], 0),
    ]


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_query_removes_later_duplicates_of_single_short_line(spark, tmp_path):
    # The documents and their legal notice are synthetic test data.
    notice = "All rights reserved."
    rows = [
        (1, f"one\n{notice}"),
        (2, f"two\n{notice}\n\nend"),
        (3, "Yes.\nthree\nYes."),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.texts_without_repeated_lines(spark, str(tmp_path))
    assert sorted(map(tuple, result_df.collect())) == [
        (1, f"one\n{notice}", 2, 0, 1),
        (2, "two\n\nend", 4, 1, 1),
        (3, "Yes.\nthree", 3, 1, 1),
    ]


def test_query_matches_brute_force(spark, sample):
    rows = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    expected = brute_force_line_dedup(
        sorted(tuple(row.values()) for row in rows), min_lines=1
    )
    result_df = queries.texts_without_repeated_lines(spark, sample).drop(
        "longest_repeat"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *values) for (doc_id, _), values in expected.items()
    )
