"""Test that LSH finds the same pairs as an all-pairs comparison, with no false positives."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    to_multiset,
    compute_link_summary,
    table,
    with_conflicting_columns,
)
from visitloom.llm import queries
from visitloom.llm.embedding_dedup import ProjectionSettings, find_embedding_duplicates


def embeddings(spark, rows):
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    return with_conflicting_columns(table(spark, rows, **column_types))


@pytest.mark.parametrize("part_size", [256, 9])
def test_clusters_match_brute_force(spark, as_if_large, part_size):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 32))[np.maximum(rng.integers(-8, 12, 240), 0)]
    vectors = (centres + 0.13 * rng.standard_normal(centres.shape)) * rng.random(
        (240, 1)
    )
    vectors[200:], labels = vectors[:40], rng.integers(2, size=240)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)

    df = embeddings(spark, list(zip(range(240), vectors.tolist(), labels.tolist())))
    settings = ProjectionSettings(miss_rate=1e-8, projections=7, part_size=part_size)
    expected = compute_link_summary(range(240), lambda i, j: adjacency[i, j])
    assert to_multiset(find_embedding_duplicates(df, settings)) == to_multiset(
        (*r, r[0] == r[2]) for r in expected
    )


def test_recall_at_similarity_threshold(spark):
    rng, rows = np.random.default_rng(2), []
    for pair in range(2000):
        first, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        cosine = 0.980001 if pair < 1000 else 0.979999
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        rows += [(2 * pair, first.tolist(), 0), (2 * pair + 1, second.tolist(), 0)]
    dropped = (
        find_embedding_duplicates(embeddings(spark, rows)).filter("not kept").collect()
    )
    assert len(dropped) >= 990 and all(
        row.component_id + 1 == row.vec_id < 2000 for row in dropped
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (32, [1.0, 2.0], 2)]
    singletons += [(33, [1.0, 2.0, 0.0], 1), (34, [1.0] * 5000, 1)]
    duplicates = [(2, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (None, [2.0, 4.0], 1)]
    duplicates += [(3, [1e300, 2e300], 1), (4, [1e-300, 2e-300], 1)]
    assert to_multiset(
        find_embedding_duplicates(embeddings(spark, singletons + duplicates))
    ) == to_multiset(
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
        + [(vec_id, 4, 2, vec_id == 2) for vec_id, _, _ in duplicates]
    )


def test_empty_input(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).isEmpty()


def test_query_returns_one_row_per_vector(spark, sample):
    result_df = queries.embedding_components(spark, sample)
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert (
        result_df.count() == spark.read.parquet(f"{sample}/embeddings.parquet").count()
    )
