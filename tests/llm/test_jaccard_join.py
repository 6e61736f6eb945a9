"""Test that the Jaccard similarity join finds exactly the same pairs as an all-pairs comparison."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    to_multiset,
    documents,
    compute_link_summary,
    make_edge_case_rows,
    generate_text,
)
from visitloom.llm import queries
from visitloom.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    find_near_duplicates,
    filter_candidate_pairs,
)


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


ROWS = [
    *((n, apply_random_edits(generate_text(0, 200), n, n % 6)) for n in range(90)),
    *(
        (100 + n, " ".join(generate_text(1, 400).split()[8 * n :][:100]))
        for n in range(30)
    ),
    *(
        (200 + n, f"{generate_text(2, 60)} {generate_text(200 + n, 40)}")
        for n in range(60)
    ),
    *(
        (300 + n, apply_random_edits(generate_text(3, 30_000), n, 200 * n))
        for n in range(3)
    ),
    *enumerate(
        ["Two words", "two\n WORDS", "two words more", "a b c d e f g h"], start=400
    ),
    (404, "a b c d e f g h i"),
    *make_edge_case_rows(generate_text(4, 30)),
]


def brute_force_near_duplicates(rows, shingle_size=5, threshold=0.8):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").lower().replace("\x00", " ").split()
        num_shingles = max(len(words) - shingle_size + 1, bool(words))
        shingle_sets.append(
            {" ".join(words[i : i + shingle_size]) for i in range(num_shingles)}
        )

    def is_linked(i, j):
        min_size, max_size = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        overlap = min_size >= threshold * max_size and len(
            shingle_sets[i] & shingle_sets[j]
        )
        return overlap and overlap / (min_size + max_size - overlap) >= threshold

    return compute_link_summary([doc_id for doc_id, _ in rows], is_linked)


@pytest.mark.parametrize(
    "settings",
    [JaccardSettings(), JaccardSettings(words=3, threshold=0.5, part_size=7)],
)
def test_links_and_clusters_match_brute_force(spark, as_if_large, settings):
    result_df = find_near_duplicates(documents(spark, ROWS), settings)
    expected = brute_force_near_duplicates(ROWS, settings.words, settings.threshold)
    assert to_multiset(
        result_df.select("doc_id", "n_links", "class_id")
    ) == to_multiset(expected)


def test_pruning_threshold_matches_beta_posterior():
    settings = JaccardSettings(tolerance=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(matches):
        density = grid**matches * (1 - grid) ** (64 - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = settings.least_matches(64)
    assert compute_posterior(min_matches - 1) < 1e-3 <= compute_posterior(min_matches)


@pytest.mark.parametrize(("similarity", "surviving"), [(0.8, 2000), (0.5, 0)])
def test_pruning_drops_only_low_similarity_pairs(similarity, surviving):
    signatures = np.random.default_rng(0).random((2001, 256)) > similarity
    signatures[0] = False
    min_matches = {
        num_hashes: JaccardSettings().least_matches(num_hashes)
        for num_hashes in range(32, 257, 32)
    }
    candidates = np.arange(1, 2001)
    assert (
        len(filter_candidate_pairs(signatures, 0 * candidates, candidates, min_matches))
        == surviving
    )


def test_dedup_keeps_one_full_row_per_cluster(spark):
    text = generate_text(5, 200)
    rows = [(2, text), (2, text), (None, text), (3, apply_random_edits(text, 1, 1))]
    rows += [(4, generate_text(6, 9)), (5, None)]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert to_multiset(deduped_df) == to_multiset(
        documents(spark, [rows[0], *rows[-2:]])
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample):
    rows = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    result_df = queries.near_duplicate_classes(spark, sample).select(
        "doc_id", "n_links", "class_id"
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_near_duplicates([tuple(row.values()) for row in rows])
    )
