"""Approximate metrics from bounded-size sketches, which merge without rescanning the requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from offerbook.analytics.activity import with_request_day
from offerbook.analytics.timing import filter_timestamped_requests
from offerbook.functions.times import month_start, utc_date, week_start
from offerbook.schemas import LONG, build_schema

DAILY_SKETCHES_SCHEMA = build_schema(
    utc_day=DateType(), requests=LONG, nodes=BinaryType()
)
WEEKLY_SKETCHES_SCHEMA = build_schema(week=DateType(), nodes=BinaryType())

# Sketches keep 2 ** 14 entries, for a standard error of about 0.8%.
SKETCH_BITS = 14


def daily_node_sketches(requests: DataFrame) -> DataFrame:
    """Compute the request count and a HyperLogLog sketch of the active nodes for each day."""
    return (
        with_request_day(requests)
        .groupBy("utc_day")
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg(_node_sketch_key(), SKETCH_BITS).alias("nodes"),
        )
    )


def approx_active_nodes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct nodes per day, week, month and overall from `daily_node_sketches`."""
    day = F.col("utc_day")
    periods = {
        "day": day,
        "week": week_start(day),
        "month": month_start(day),
        "all": F.lit(None),
    }
    period_by_grain = F.map_from_arrays(
        F.lit(list(periods)), F.array(*periods.values())
    )
    return (
        sketches.select("*", F.explode(period_by_grain).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min(day)).alias("period_start"),
            F.sum("requests").alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("nodes")).alias("nodes_estimate"),
        )
        .drop("period")
    )


def weekly_node_sketches(requests: DataFrame) -> DataFrame:
    """Build weekly theta sketches of active nodes. Unlike HyperLogLog, these can be intersected."""
    return (
        with_request_day(requests)
        .groupBy(week_start(F.col("utc_day")).alias("week"))
        .agg(F.theta_sketch_agg(_node_sketch_key(), SKETCH_BITS).alias("nodes"))
    )


def approx_weekly_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate node intersection and union sizes per pair of weeks from `weekly_node_sketches`."""
    weeks = sketches.select(
        F.col("week").alias("week_a"),
        sketches.agg(F.max("week")).scalar().alias("last_week"),
    )
    week_range = F.sequence("week_a", "last_week", F.expr("INTERVAL 7 DAYS"))
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("nodes_a", "nodes_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("nodes_a", "nodes_b", SKETCH_BITS)
    )
    return (
        weeks.withColumn("week_b", F.explode(week_range))
        .filter(F.col("week_b") > F.col("week_a"))
        .join(sketches.toDF("week_b", "nodes_b"), "week_b")
        .join(sketches.toDF("week_a", "nodes_a"), "week_a")
        .select(
            "week_a",
            "week_b",
            F.least(intersection_size, union_size).alias("both_estimate"),
            union_size.alias("either_estimate"),
        )
    )


def approx_ingestion_lag(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate percentiles of the seconds from request creation to ingestion, per ingestion day.

    The rank error of each percentile is at most about ``1 / accuracy`` of the day's row count.
    """
    percentiles = (50, 90, 99)
    lag = F.col("local_created_at") - F.col("createdAt")
    lag_percentiles = F.percentile_approx(lag, [p / 100 for p in percentiles], accuracy)
    return (
        filter_timestamped_requests(requests)
        .groupBy(utc_date(F.col("local_created_at")).alias("stored_day"))
        .agg(
            F.count("*").alias("requests"),
            *[lag_percentiles[i].alias(f"lag_p{p}") for i, p in enumerate(percentiles)],
            F.max(lag).alias("lag_max"),
        )
    )


def _node_sketch_key() -> Column:
    """Hash the node address, because sketches skip empty strings and an empty address is valid."""
    return F.xxhash64("dproc")
