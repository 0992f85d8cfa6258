"""K-means clustering into hardware tiers, initialised at quantiles for deterministic results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from offerbook.analytics.offers import current_offers
from offerbook.functions.numbers import constant_array, total
from offerbook.operators.ordering import with_preceding_aggregates
from offerbook.schemas import HARDWARE_COLUMNS
from offerbook.scratch import materialize

CENTROID_COLUMNS = ("centre_cpu", "centre_memory", "centre_storage", "centre_bandwidth")

Centroids = list[list[float]]


def hardware_tiers(
    requests: DataFrame, num_tiers: int = 5, max_iterations: int = 20
) -> DataFrame:
    """Return each node's ``tier``, based on its latest hardware offer, and that tier's centroid.

    Nodes with identical hardware always share a tier, so k-means runs on distinct points weighted
    by node count. Each iteration is one aggregation that returns a row per tier. An empty tier
    keeps its previous centroid.
    """
    nodes = materialize(current_offers(requests).select("dproc", *HARDWARE_COLUMNS))
    points = materialize(
        nodes.groupBy(*HARDWARE_COLUMNS).agg(F.count("*").alias("weight"))
    )
    nearest_tier = _nearest_centroid().alias("tier")
    mean = _weighted_mean()
    prev_centroids = centroids = _initial_centroids(points, num_tiers, nodes.count())
    for _ in range(max_iterations):
        means = dict(
            _with_centroids(points, centroids).groupBy(nearest_tier).agg(mean).collect()
        )
        prev_centroids = centroids
        centroids = [
            means.get(tier, centroid) for tier, centroid in enumerate(centroids)
        ]
        if centroids == prev_centroids:
            break
    assigned = _with_centroids(nodes, prev_centroids).select("dproc", nearest_tier)
    tier_centroid = F.col("centres")[F.col("tier")]
    return _with_centroids(assigned, centroids).select(
        "dproc",
        "tier",
        *[tier_centroid[axis].alias(name) for axis, name in enumerate(CENTROID_COLUMNS)]
    )


def _initial_centroids(points: DataFrame, num_tiers: int, node_count: int) -> Centroids:
    """Return the median point of each of ``num_tiers`` equal-sized buckets of the sorted nodes."""
    ranks = [
        (2 * tier + 1) * node_count // (2 * num_tiers) for tier in range(num_tiers)
    ]
    cumulative = with_preceding_aggregates(
        points, HARDWARE_COLUMNS, sums={"before": "weight"}
    )
    point = F.array(*HARDWARE_COLUMNS).cast("array<double>")
    seeds = cumulative.agg(
        *[F.max(F.when(F.col("before") <= rank, point)) for rank in ranks]
    )
    return [seed or [0.0] * len(HARDWARE_COLUMNS) for seed in seeds.first()]


def _with_centroids(df: DataFrame, centroids: Centroids) -> DataFrame:
    return df.withColumn("centres", constant_array(centroids, ArrayType(DoubleType())))


def _nearest_centroid() -> Column:
    """Return the index of the nearest centroid in ``centres``. Ties go to the lowest index."""

    def squared_distance(centroid: Column) -> Column:
        deltas = [
            F.col(name) - centroid[axis] for axis, name in enumerate(HARDWARE_COLUMNS)
        ]
        return total(delta * delta for delta in deltas)

    distances = F.transform("centres", squared_distance)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _weighted_mean() -> Column:
    weight = F.col("weight")
    return F.array(
        *[F.sum(F.col(name) * weight) / F.sum(weight) for name in HARDWARE_COLUMNS]
    )
