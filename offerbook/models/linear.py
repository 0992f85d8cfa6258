"""Linear models fitted with MLlib and scored as native column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerbook.functions.numbers import total
from offerbook.scratch import materialize


def fit_linear_regression(
    training: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the least-squares prediction of ``label``, or 0 if there is no training data."""
    examples = _build_weighted_examples(training, features, label)
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    # A small ridge penalty keeps the one-pass solver stable with constant or collinear features.
    return _fit_linear_predictor(
        LinearRegression(solver="normal", regParam=1e-6), examples, features
    )


def fit_logistic_regression(
    training: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the predicted probability of ``label``, or its smoothed base rate if it is constant."""
    examples = _build_weighted_examples(training, features, label)
    weight = F.col("weight")
    positives, count = (
        examples.agg(F.sum(weight * F.col("label")), F.sum(weight)).fillna(0).first()
    )
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    logit = _fit_linear_predictor(
        LogisticRegression(regParam=1e-3, tol=1e-5), examples, features
    )
    return 1 / (1 + F.exp(-logit))


def log_scaled(value: Column | str) -> Column:
    """Return ``ln(1 + value)`` to compress long tails. Negative values are clamped to 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def _build_weighted_examples(
    training: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    """Deduplicate examples into weighted rows, so that each iteration processes them only once.

    Rows are sorted so that floating-point sums do not depend on the input order.
    """
    feature_cols = [
        feature.cast("double").alias(f"x{i}") for i, feature in enumerate(features)
    ]
    label_col = label.cast("double").alias("label")
    weighted = training.groupBy(*feature_cols, label_col).agg(
        F.count("*").alias("weight")
    )
    return materialize(weighted.sortWithinPartitions(*weighted.columns))


def _fit_linear_predictor(
    estimator: Estimator, examples: DataFrame, features: Sequence[Column]
) -> Column:
    assembler = VectorAssembler(
        inputCols=examples.columns[: len(features)], outputCol="features"
    )
    model = estimator.setWeightCol("weight").fit(assembler.transform(examples))
    coefficients = model.coefficients.toArray().tolist()
    return model.intercept + total(
        coef * feature for coef, feature in zip(coefficients, features)
    )
