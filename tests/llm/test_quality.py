"""Test ordinal regression parameter recovery and classifier accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)
from visitloom.llm import queries
from visitloom.llm.corpus import read_table
from visitloom.llm.ordinal import SparseRows, fit_cumulative_link
from visitloom.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    fit_quality_model,
    grade_documents,
    grades_from_labels,
    select_documents,
)


def make_ratings_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), grade=pa.int32())


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, -1.0, 0.0]
    thresholds = [-2.0, 0.0, 0.5, 3.0]
    features = rng.standard_normal((40_000, 3))
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        np.arange(0, features.size + 1, 3),
        np.arange(features.size) % 3,
        features.ravel(),
    )
    fitted_params = fit_cumulative_link(
        rows, grades, top_grade=4, width=3, penalty=1e-3
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.07
    )


def test_grades_held_out_documents_accurately(spark, data_dir):
    corpus_df = read_table(spark, data_dir / "sf0.1", "documents")
    grades_df = grades_from_labels(read_table(spark, data_dir / "sf0.1", "labels"))
    is_held_out = F.xxhash64("text") % 4 == 0
    model = fit_quality_model(corpus_df.where(~is_held_out), grades_df)
    graded_pdf = (
        grade_documents(corpus_df.where(is_held_out), model)
        .join(grades_df, "doc_id")
        .toPandas()
    )
    grade_means = graded_pdf.groupby("grade").mean()
    assert (
        grade_means.kept[CLEAN] > 0.98 and grade_means.kept[[TOXIC, JUNK]].max() < 0.05
    )
    assert grade_means.expected_grade.tolist() == pytest.approx(
        [TOXIC, JUNK, CLEAN], abs=0.25
    )


def test_five_grade_model_handles_edge_case_ratings_and_documents(spark):
    def generate_noisy_text(seed, grade, num_words=80):
        words = generate_text(seed, num_words).split()
        return " ".join(
            w if n % 4 < grade else f"{w.upper()}!!" for n, w in enumerate(words)
        )

    train_df = documents(
        spark,
        [(n, generate_noisy_text(n, n % 5)) for n in range(300)]
        + make_edge_case_rows("text"),
    )
    edge_case_ratings = [
        (None, 1),
        (1, None),
        (2, 9),
        (3, 4),
        (7777, 0),
        (9001, 0),
        (9004, 2),
    ]
    ratings_df = make_ratings_df(
        spark, [(n, n % 5) for n in range(300)] + edge_case_ratings
    )
    model = fit_quality_model(train_df, ratings_df, top_grade=4, max_training_rows=250)
    assert (np.diff(model.thresholds) > 0).all()

    rows = [
        (grade, generate_noisy_text(1000 + grade, grade, 60_000)) for grade in range(5)
    ]
    corpus_df = documents(spark, rows + make_edge_case_rows(generate_text(1, 50)))
    graded_rows = grade_documents(corpus_df, model, min_grade=3).collect()
    by_id = {row.doc_id: row for row in graded_rows}
    assert [round(by_id[grade].expected_grade) for grade in range(5)] == [0, 1, 2, 3, 4]
    assert [by_id[grade].kept for grade in range(5)] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert (
        by_id[9001][1:] == by_id[9002][1:] == by_id[9003][1:] and not by_id[9001].kept
    )
    assert len(graded_rows) == corpus_df.count() and all(
        0 <= row.tail_probability <= 1 for row in graded_rows
    )

    selected_df = select_documents(corpus_df, model, min_grade=3)
    assert selected_df.columns == corpus_df.columns
    assert to_multiset(selected_df.select("doc_id")) == to_multiset(
        row[:1] for row in graded_rows if row.kept
    )


@pytest.mark.parametrize("given", [[], [(1, CLEAN)]], ids=["no ratings", "one grade"])
def test_keeps_all_documents_when_trained_without_negative_examples(spark, given):
    corpus_df = documents(spark, [(1, generate_text(1, 20)), (2, generate_text(2, 20))])
    model = fit_quality_model(corpus_df, make_ratings_df(spark, given))
    assert select_documents(corpus_df, model).count() == 2
    assert grade_documents(documents(spark, []), model).isEmpty()


def test_quality_query_grades_every_document(spark, sample):
    graded_df = queries.quality_grades(spark, sample).select("doc_id")
    assert to_multiset(graded_df) == to_multiset(
        read_table(spark, sample, "documents").select("doc_id")
    )
