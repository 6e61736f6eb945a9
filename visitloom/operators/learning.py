"""Logistic regression helpers for predicting outcome probabilities with MLlib."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.storage import materialize

# The largest vocabulary that MLlib can index, so that every observed category gets a coefficient.
_ALL_CATEGORIES = 2**31 - 1


@dataclass(frozen=True)
class Features:
    """Model features as named SQL expressions. Only categorical features may be null."""

    numbers: Mapping[str, str]
    categories: Mapping[str, str] = field(default_factory=dict)

    def columns(self) -> dict[str, Column]:
        """Return the feature columns, prefixed with ``_`` to avoid clashing with input columns."""
        expressions = {**self.numbers, **self.categories}
        return {f"_{name}": F.expr(expr) for name, expr in expressions.items()}

    def stages(self) -> list[Estimator | Transformer]:
        """Return the pipeline stages that assemble ``columns`` into the ``features`` vector."""
        input_cols = [f"_{name}" for name in self.numbers]
        stages = []
        if self.categories:
            tokens = ", ".join(
                f"concat_ws('=', '{n}', string(_{n}))" for n in self.categories
            )
            stages = [
                SQLTransformer(
                    statement=f"select *, array({tokens}) _labels from __THIS__"
                ),
                CountVectorizer(
                    inputCol="_labels", outputCol="_flags", vocabSize=_ALL_CATEGORIES
                ),
            ]
            input_cols.append("_flags")
        return [*stages, VectorAssembler(inputCols=input_cols, outputCol="features")]


@dataclass(frozen=True)
class ProbabilityModel:
    """A fitted logistic regression, or a constant base rate if training saw only one class."""

    features: Features
    base_rate: float
    regression: PipelineModel | None = None

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability, rounded to remove noise caused by summation order."""
        if self.regression is None:
            return df.withColumn(output_col, F.lit(self.base_rate))
        predictions = self.regression.transform(df.withColumns(self.features.columns()))
        probability = vector_to_array(F.col("probability"))[1]
        return predictions.select(
            *df.columns, F.round(probability, 9).alias(output_col)
        )


def fit_probability_model(
    df: DataFrame, label_col: str, features: Features
) -> ProbabilityModel:
    """Fit a logistic regression on binary or probabilistic labels, with light L2 regularization.

    Rows with identical features are pre-aggregated. With low-cardinality features, this bounds the
    data scanned by each training iteration, regardless of the input size.
    """
    feature_cols = features.columns()
    aggregated = materialize(
        df.withColumns(feature_cols)
        .groupBy(*feature_cols)
        .agg(
            F.count("*").alias("cases"),
            F.avg(F.col(label_col).cast("double")).alias("rate"),
        )
    )
    total, positives = aggregated.selectExpr(
        "nvl(sum(cases), 0)", "nvl(sum(cases * rate), 0)"
    ).first()
    base_rate = (positives + 1) / (total + 2)
    if positives in (0, total):
        return ProbabilityModel(features, base_rate)

    weighted_labels = (
        "stack(2, 1d, rate * cases, 0d, (1 - rate) * cases) as (label, weight)"
    )
    training_data = aggregated.selectExpr(*feature_cols, weighted_labels).filter(
        "weight > 0"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1 / total, standardization=False, tol=1e-4
    )
    regression = Pipeline(stages=[*features.stages(), estimator]).fit(training_data)
    return ProbabilityModel(features, base_rate, regression)
