"""Document quality classifier using cumulative-link ordinal regression on hashed text features.

The model is trained on a bounded sample of rated documents. Its weights are a fixed-size vector,
so scoring a corpus takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    iter_chunk_slices,
)
from visitloom.llm.corpus import select_texts, text_or_empty
from visitloom.llm.hashing import RangeHasher
from visitloom.llm.ordinal import SparseRows, fit_cumulative_link
from visitloom.llm.text_features import (
    NUM_SHAPE_FEATURES,
    NUM_FEATURES,
    extract_hashed_features,
)
from visitloom.operators.rows import first_per_key, filter_not_null

TOXIC, JUNK, CLEAN = range(3)

# A larger feature scale means weaker regularization. A stem's scale is proportional to the mean
# grade deviation of documents containing it, smoothed with a pseudo-count of average documents.
_SHAPE_SCALE = 6
_STEM_SCALE = 50
_AVERAGE_DOCUMENTS = 10
_STANDARD_ERRORS = 3


class QualityModel(NamedTuple):
    """Feature weights shared by all grades, and a score threshold for each grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the latent score of ``text``, which must not be null."""
        weights = self.weights

        def score_texts(texts: pa.Array) -> pa.Array:
            hasher = RangeHasher()
            scores = np.empty(len(texts))
            for row_slice in iter_chunk_slices(texts):
                scores[row_slice] = extract_hashed_features(
                    texts[row_slice], hasher
                ).dot(weights)
            return pa.array(scores)

        return F.arrow_udf(score_texts, "double")(text)

    def chance_of_at_least(self, grade: int, score: Column) -> Column:
        """Return the probability of ``grade`` or higher, for a grade from 1 to the top grade."""
        if not 1 <= grade <= len(self.thresholds):
            raise ValueError(f"the grade must be from 1 to {len(self.thresholds)}")
        return 1 / (1 + F.exp(float(self.thresholds[grade - 1]) - score))


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Convert the ``quality`` and ``toxic`` flags to an ordinal ``grade``: toxic < junk < clean.

    A null ``toxic`` is treated as non-toxic. Non-toxic rows with null ``quality`` get a null grade.
    """
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, JUNK)
    return labels.select(
        "doc_id", grade.when(F.col("quality") == 1, CLEAN).alias("grade")
    )


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    top_grade: int = CLEAN,
    max_training_rows: int = 10_000,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit a model on at most ``max_training_rows`` rated documents, sampled by id hash.

    ``ratings`` maps ``doc_id`` to a ``grade`` from 0 to ``top_grade``. Ratings with nulls, an
    out-of-range grade or no matching document are ignored. Duplicate ids use the lowest grade and
    the first text in sort order. With no training examples, the model always predicts ``top_grade``.
    """
    sample = (
        filter_not_null(ratings, "doc_id")
        .filter(F.col("grade").between(0, top_grade))
        .groupBy("doc_id")
        .agg(F.min("grade").cast("int").alias("grade"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    examples = select_texts(documents).join(F.broadcast(sample), "doc_id")
    examples = limit_arrow_batch_size(first_per_key(examples, ["doc_id"], ["text"]))
    schema = "doc_id long, grade int, columns array<int>, values array<float>"
    table = examples.mapInArrow(_featurize, schema).toArrow().sort_by("doc_id")
    if not table.num_rows:
        return QualityModel(np.zeros(NUM_FEATURES), np.full(top_grade, -np.inf))

    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    features = SparseRows(
        *map(np.asarray, (columns.offsets, columns.values, values.values))
    )
    return _fit(features, table["grade"].to_numpy(), top_grade, penalty)


def _fit(
    features: SparseRows, grades: np.ndarray, top_grade: int, penalty: float
) -> QualityModel:
    """Fit with stems scaled by univariate predictive strength, following Wang and Manning (2012).

    Without this scaling, the model would overfit to the many words seen in only one document.
    """
    deviations = np.repeat(grades.astype(np.float32), np.diff(features.offsets))
    deviations -= deviations.mean()
    feature_counts = np.bincount(features.columns, minlength=NUM_FEATURES)
    total_deviation = np.abs(np.bincount(features.columns, deviations, NUM_FEATURES))
    is_significant = total_deviation > _STANDARD_ERRORS * deviations.std() * np.sqrt(
        feature_counts
    )
    scales = (
        is_significant
        * _STEM_SCALE
        * total_deviation
        / (feature_counts + _AVERAGE_DOCUMENTS)
    )
    scales[:NUM_SHAPE_FEATURES] = _SHAPE_SCALE

    selected = np.flatnonzero(scales)
    entry_mask = (scales > 0)[features.columns]
    scaled = SparseRows(
        lengths_to_offsets(entry_mask)[features.offsets],
        np.searchsorted(selected, features.columns[entry_mask]),
        features.values[entry_mask] * scales[features.columns[entry_mask]],
    )
    weights = np.zeros(NUM_FEATURES)
    weights[selected], thresholds = fit_cumulative_link(
        scaled, grades, top_grade, len(selected), penalty
    )
    return QualityModel(weights * scales, thresholds)


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` per row.

    A row is kept if its tail probability, P(grade >= ``min_grade``), is at least
    ``min_probability``. Texts are never truncated. Null and blank texts get the same grade and are
    never kept. Rows with null or duplicate ids are graded normally.
    """
    texts = limit_arrow_batch_size(select_texts(documents))
    scored = texts.withColumn("score", model.score(F.col("text")))
    grades = range(1, len(model.thresholds) + 1)
    tail_probs = [
        model.chance_of_at_least(grade, F.col("score"))
        for grade in (min_grade, *grades)
    ]
    return scored.select(
        "doc_id",
        "score",
        sum(tail_probs[1:]).alias("expected_grade"),
        tail_probs[0].alias("tail_probability"),
        _passes_quality_filter(tail_probs[0], min_probability).alias("kept"),
    )


def select_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that ``grade_documents`` marks as ``kept``, preserving all columns."""
    probability = model.chance_of_at_least(min_grade, model.score(text_or_empty()))
    return limit_arrow_batch_size(documents).filter(
        _passes_quality_filter(probability, min_probability)
    )


def _passes_quality_filter(probability: Column, min_probability: float) -> Column:
    return text_or_empty().rlike(r"[^\x00-\x20]") & (probability >= min_probability)


def _featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = RangeHasher()
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"])
    ):
        offsets, columns, values = extract_hashed_features(chunk["text"], hasher)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "grade": chunk["grade"],
                "columns": pa.ListArray.from_arrays(offsets, columns),
                "values": pa.ListArray.from_arrays(offsets, values),
            }
        )
