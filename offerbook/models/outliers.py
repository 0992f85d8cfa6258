"""Outlier detection that ranks anomalous nodes for review."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from offerbook.functions.numbers import constant_array, total
from offerbook.functions.records import node
from offerbook.functions.times import HOUR, day_number
from offerbook.models.linear import log_scaled
from offerbook.operators.ordering import with_global_row_number
from offerbook.schemas import CAPACITY_COLUMNS, OFFER_COLUMNS
from offerbook.scratch import materialize

# Added to every variance so that a near-constant feature cannot dominate the distance.
VARIANCE_FLOOR = 0.01


def unusual_node_scores(requests: DataFrame) -> DataFrame:
    """Rank all nodes by the Mahalanobis distance of their features from the population mean.

    The distance accounts for correlated features: a high price is normal for large hardware but
    anomalous for small. ``main_reason`` is the feature that contributes most to the distance.
    """
    nodes = materialize(_build_node_features(requests))
    feature_names = [
        name for name in nodes.columns if name not in ("dproc", "requests")
    ]
    means, covariance = _compute_mean_and_covariance(nodes, feature_names)
    precision = np.linalg.inv(
        covariance + VARIANCE_FLOOR * np.eye(len(feature_names))
    ).tolist()
    values = F.array(*feature_names)
    deviations = F.zip_with(
        values, constant_array(means, DoubleType()), lambda x, mean: x - mean
    )
    matrix = constant_array(precision, ArrayType(DoubleType()))
    contributions = F.zip_with(
        "offsets", matrix, lambda x, row: x * _dot_product(row, F.col("offsets"))
    )
    distance = F.sqrt(F.greatest(_array_sum(F.col("shares")), F.lit(0.0)))
    top_feature_index = F.array_position("shares", F.array_max("shares")).cast("int")
    scores = (
        nodes.withColumn("offsets", deviations)
        .withColumn("shares", contributions)
        .select(
            "dproc",
            "requests",
            F.round(distance, 6).alias("unusual_score"),
            F.element_at(F.lit(feature_names), top_feature_index).alias("main_reason"),
        )
    )
    ranked = with_global_row_number(
        scores, [F.desc("unusual_score"), "dproc"], "rank_no"
    )
    return ranked.select("rank_no", *scores.columns)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _dot_product(left: Column, right: Column) -> Column:
    return _array_sum(F.zip_with(left, right, lambda x, y: x * y))


def _build_node_features(requests: DataFrame) -> DataFrame:
    """Build log-scaled timing, offer and price features for each node."""
    created_at = F.nullif(F.col("createdAt"), F.lit(0))
    daily_stats = requests.groupBy(node(), day_number(created_at).alias("day")).agg(
        F.count("*").alias("made"),
        (F.max(created_at) - F.min(created_at)).alias("seconds_spanned"),
        *[F.avg(name).alias(name) for name in OFFER_COLUMNS],
    )
    days_spanned = F.max("day") - F.min("day") + 1
    requests_per_hour = F.col("made") / (1 + F.col("seconds_spanned") / HOUR)
    features = {
        "request_volume": log_scaled(F.sum("made")),
        "fastest_posting": log_scaled(F.max(requests_per_hour)),
        "days_between_posts": log_scaled(F.try_divide(days_spanned, F.count("day"))),
        **{f"usual_{name}": F.avg(log_scaled(name)) for name in OFFER_COLUMNS},
        "capacity_changes": total(
            F.stddev_pop(log_scaled(name)) for name in CAPACITY_COLUMNS
        ),
        "price_changes": F.stddev_pop(log_scaled("minPrice")),
    }
    return daily_stats.groupBy("dproc").agg(
        F.sum("made").alias("requests"),
        *[value.alias(name) for name, value in features.items()],
    )


def _compute_mean_and_covariance(
    nodes: DataFrame, feature_names: list[str]
) -> tuple[list[float], np.ndarray]:
    """Compute the means and covariance matrix in one aggregation. Empty input yields zeros."""
    pairs = list(combinations_with_replacement(range(len(feature_names)), 2))
    means, pair_covariances = nodes.agg(
        F.array(*[F.avg(name) for name in feature_names]),
        F.array(
            *[
                F.covar_pop(feature_names[row], feature_names[column])
                for row, column in pairs
            ]
        ),
    ).first()
    covariance = np.zeros((len(feature_names), len(feature_names)))
    for (row, column), value in zip(pairs, pair_covariances):
        covariance[row, column] = covariance[column, row] = value or 0.0
    return [mean or 0.0 for mean in means], covariance
