"""Test BWT-based substring deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from tests.llm.support import (
    to_multiset,
    documents,
    collect_in_corpus_order,
    make_edge_case_rows,
    generate_text,
)
from visitloom.llm import queries
from visitloom.llm.anchors import find_shared_segments
from visitloom.llm.bwt import (
    merge_transforms,
    has_earlier_occurrence,
    build_suffix_array,
)
from visitloom.llm.corpus import select_keyed_texts
from visitloom.llm.substring_dedup import remove_repeated_substrings
from visitloom.storage import materialize


def brute_force_substring_dedup(ordered_rows, window):
    """Return the removed spans and retained bytes for each row, keyed by (doc_id, text)."""
    seen, results = set(), {}
    for doc_id, text in ordered_rows:
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            tuple(run.span() for run in re.finditer(b"\1+", removal_mask)),
            retained_bytes,
        )
    return results


def assert_matches_brute_force(spark, rows, window, **options):
    corpus_df = documents(spark, rows)
    results = brute_force_substring_dedup(
        collect_in_corpus_order(select_keyed_texts(corpus_df)), window
    )
    expected = []
    for doc_id, text in rows:
        size, (spans, retained_bytes) = (
            len((text or "").encode()),
            results[doc_id, text or ""],
        )
        expected.append(
            (doc_id, size, size - len(retained_bytes), spans, retained_bytes)
        )
    actual = remove_repeated_substrings(corpus_df, window, **options).collect()
    assert to_multiset(
        (*row[:3], tuple(map(tuple, row.spans)), row.kept) for row in actual
    ) == to_multiset(expected)


STRINGS = strategies.lists(strategies.text("ab", max_size=9), min_size=1, max_size=4)


@settings(deadline=None, database=None)
@given(strategies.lists(STRINGS, min_size=1, max_size=4))
def test_bwt_merge_matches_naive_suffix_order_and_lcp(shards):
    transforms, suffixes = [], []
    for shard in shards:
        text = "".join(f"{string}\0" for string in shard)
        symbols = np.frombuffer(text.encode(), np.uint8)
        suffix_array = build_suffix_array(symbols)
        transforms.append(symbols[suffix_array - 1])
        suffixes += [text[start:].partition("\0")[0] for start in suffix_array]

    interleave, lcp = merge_transforms(transforms, depth=10)
    assert interleave.tolist() == sorted(range(len(suffixes)), key=suffixes.__getitem__)
    suffixes.sort()
    assert lcp.tolist() == [
        len(os.path.commonprefix(p)) for p in zip(["", *suffixes], suffixes)
    ]


@pytest.mark.parametrize("length", [1, 2, 37, 100, 300])
@pytest.mark.parametrize("shard_symbols", [1, 1000, 100_000])
def test_blocks_with_long_common_prefixes_split_at_correct_depth(length, shard_symbols):
    rng = random.Random(length)
    passage = rng.choices(range(1, 257), k=400)
    strings = [[], [256] * 350, [1, 2] * 200, passage]
    for mutation_index in rng.sample(range(400), 20):
        strings.append(
            [
                *passage[:mutation_index],
                rng.randint(1, 256),
                *passage[mutation_index + 1 :],
            ]
        )
    symbols = [symbol for string in strings for symbol in (*string, 0)]

    first_offsets, expected = {}, []
    for start in range(len(symbols)):
        window = tuple(symbols[start : start + length])
        expected.append(
            0 not in window and first_offsets.setdefault(window, start) < start
        )
    assert (
        has_earlier_occurrence(
            np.array(symbols, np.uint16), length, shard_symbols
        ).tolist()
        == expected
    )


def test_deduplicates_shared_passages_overlaps_and_edge_cases(spark, as_if_large):
    passage = generate_text(0, 80)
    digits = "".join(random.Random(0).choices("0123456789", k=200))
    rows = [
        (50 - n, f"{generate_text(n, n)} {passage[n:]} {generate_text(-n, 9)}")
        for n in range(1, 40)
    ]
    rows += [
        (60, digits),
        (61, f"<{digits[:99]}>"),
        (62, f"({digits[100:]})"),
        (63, digits[:100]),
    ]
    rows += [(64, digits[:50]), (65, digits[50:100])]
    rows += [(66, "é" + digits[:99]), (67, "©" + digits[:99])]
    rows += [(70, "a" * 3000), (71, "abc " * 500), (72, generate_text(7, 60_000) * 2)]
    rows += make_edge_case_rows(generate_text(8, 40))
    assert_matches_brute_force(spark, rows, 100)


@pytest.mark.parametrize("window", [1, 12, 100])
def test_refining_skewed_anchors_preserves_results(spark, window):
    rng = random.Random(window)
    shared_text = generate_text(1, 30)[: window * 4 // 5]

    def generate_noise():
        return "".join(rng.choices("ab", [9, 1], k=rng.randint(0, 40)))

    rows = [
        (
            n,
            generate_noise()
            + shared_text
            + generate_noise()
            + shared_text
            + generate_noise(),
        )
        for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, window, group_segments=3)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample):
    rows = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    results = brute_force_substring_dedup(
        sorted(tuple(row.values()) for row in rows), 100
    )
    expected = []
    for (doc_id, text), (spans, retained_bytes) in results.items():
        size = len(text.encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append((doc_id, size, size - len(retained_bytes), len(spans), digest))
    assert to_multiset(
        queries.repeated_substring_removals(spark, sample)
    ) == to_multiset(expected)


def test_heavily_duplicated_row_is_segmented_once_per_task(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    first_row = (1, generate_text(1, 80))
    repeated_row = (None, f"{generate_text(2, 30)} {generate_text(1, 80)}")

    def count_segments(num_copies):
        texts_df = select_keyed_texts(
            documents(spark, [first_row, *[repeated_row] * num_copies])
        )
        texts_df = materialize(
            texts_df.selectExpr("ordinal", "tag", "binary(text)").coalesce(1)
        )
        return find_shared_segments(texts_df, 100, 64, materialize).count()

    assert 0 < count_segments(2000) == count_segments(1)
    assert_matches_brute_force(spark, [first_row, *[repeated_row] * 2000], 100)
