"""Sketch, sampling and ML queries. Their tests check error bounds rather than exact rows."""

from pyspark.sql import DataFrame, SparkSession

from offerbook.analytics import concentration, profiles, sketches
from offerbook.functions.times import DAY, Day
from offerbook.models import churn, forecast, outliers, prices, statuses, tiers
from offerbook.queries.setting import (
    TRAINING_CUTOFF,
    create_table,
    read_stored_requests,
)
from offerbook.sources.datasets import read_dataset


def approx_active_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate the distinct node count for each period."""
    sketch_table = create_table(spark, "daily_sketches", sketches.DAILY_SKETCHES_SCHEMA)
    sketch_table.replace(
        sketches.daily_node_sketches(read_stored_requests(spark, data_dir))
    )
    return sketches.approx_active_nodes(sketch_table.read())


def approx_weekly_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly sketches and use them to estimate the node overlap for each pair of weeks."""
    sketch_table = create_table(
        spark, "weekly_sketches", sketches.WEEKLY_SKETCHES_SCHEMA
    )
    sketch_table.replace(
        sketches.weekly_node_sketches(read_stored_requests(spark, data_dir))
    )
    return sketches.approx_weekly_overlap(sketch_table.read())


def approx_ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag from request creation to ingestion, per ingestion day."""
    return sketches.approx_ingestion_lag(read_stored_requests(spark, data_dir))


def heavy_hitter_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes that each account for at least 0.1% of all ledger requests."""
    return concentration.heavy_hitter_nodes(
        read_dataset(spark, data_dir, "ledger_requests")
    )


HEAVY_HITTER_NODES_SQL = """
    SELECT lower(dproc) AS dproc, count(*) AS requests_estimate,
           CAST(sum(count(*)) OVER () AS BIGINT) AS total_requests
    FROM ledger_requests GROUP BY lower(dproc) QUALIFY 1000 * requests_estimate >= total_requests"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to three stored requests per node to check against the source."""
    return profiles.audit_sample(read_stored_requests(spark, data_dir))


def hardware_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all nodes into at most five tiers by the hardware in their latest offer."""
    return tiers.hardware_tiers(read_stored_requests(spark, data_dir))


def node_churn_model(
    spark: SparkSession, data_dir: str, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each recently active node is inactive for two weeks."""
    return churn.node_churn_scores(read_stored_requests(spark, data_dir), cutoff)


def offer_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's actual price and the estimated market price for its resources."""
    return prices.offer_price_estimates(read_stored_requests(spark, data_dir))


def status_change_model(
    spark: SparkSession, data_dir: str, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each recent request stored with status 0 has changed status."""
    ledger_df = read_dataset(spark, data_dir, "ledger_requests")
    return statuses.status_change_scores(
        read_stored_requests(spark, data_dir), ledger_df, cutoff
    )


def active_nodes_forecast(
    spark: SparkSession, data_dir: str, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Return two weeks of forecast and actual daily active nodes per core count."""
    return forecast.active_nodes_forecast(
        read_stored_requests(spark, data_dir), Day(cutoff // DAY)
    )


def unusual_node_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all nodes by an outlier score based on their request timing, offers and prices."""
    return outliers.unusual_node_scores(read_stored_requests(spark, data_dir))
