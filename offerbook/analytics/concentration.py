"""Metrics for how concentrated the ledger's traffic is across nodes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerbook.analytics.activity import with_request_day, daily_requests_per_node
from offerbook.functions.numbers import ceil_div, clamp, floor_div
from offerbook.functions.records import node
from offerbook.functions.times import week_start


def top_nodes_per_day(requests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top nodes by request count, with their share. Break ties by address."""
    rank_window = Window.partitionBy("utc_day").orderBy(F.desc("requests"), "dproc")
    # Spark pushes the rank limit below the shuffle, so no task receives all of a day's nodes.
    top_nodes = (
        daily_requests_per_node(requests)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
    )
    totals = (
        with_request_day(requests)
        .groupBy("utc_day")
        .agg(F.count("*").alias("day_total"))
    )
    share = F.col("requests") / F.col("day_total")
    return top_nodes.join(totals, "utc_day").select(
        "utc_day", "rank_no", "dproc", "requests", share.alias("request_share")
    )


def request_concentration(requests: DataFrame) -> DataFrame:
    """Compute the weekly Gini index of requests per node and the fewest nodes making a majority.

    Nodes with equal request counts are grouped into one histogram bucket. T requests produce at
    most sqrt(2T) buckets, so each weekly window partition stays small.
    """
    histogram = (
        with_request_day(requests)
        .groupBy(week_start(F.col("utc_day")).alias("week_start"), "dproc")
        .agg(F.count("*").alias("each"))
        .groupBy("week_start", "each")
        .agg(F.count("*").alias("peers"))
    )
    node_requests = F.col("each")
    bucket_size = F.col("peers")
    week_window = Window.partitionBy("week_start")
    desc_window = week_window.orderBy(F.desc("each"))
    cumulative = histogram.withColumns(
        {
            "nodes": F.sum(bucket_size).over(week_window),
            "requests": F.sum(node_requests * bucket_size).over(week_window),
            "nodes_above": F.sum(bucket_size).over(desc_window) - bucket_size,
            "requests_above": F.sum(node_requests * bucket_size).over(desc_window)
            - node_requests * bucket_size,
        }
    )
    total_nodes = F.col("nodes")
    total_requests = F.col("requests")
    nodes_above = F.col("nodes_above")
    nodes_below = total_nodes - nodes_above - bucket_size
    # The sum of (2i - n - 1) * x(i) over the ranks i that the bucket covers among the n nodes.
    gini_term = (node_requests * bucket_size).cast("decimal(19, 0)") * (
        nodes_below - nodes_above
    )
    majority_shortfall = floor_div(total_requests, 2) + 1 - F.col("requests_above")
    return cumulative.groupBy("week_start", "nodes", "requests").agg(
        (
            F.sum(gini_term).cast("double")
            / (total_nodes.cast("double") * total_requests)
        ).alias("gini"),
        (F.max(node_requests) / total_requests).alias("top_share"),
        F.sum(clamp(ceil_div(majority_shortfall, node_requests), 0, bucket_size)).alias(
            "majority_nodes"
        ),
    )


def heavy_hitter_nodes(requests: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the nodes that account for at least ``1 / share_denominator`` of all requests.

    Partial aggregation combines a hot key's rows before the shuffle, so exact counts are feasible.
    """
    total = requests.count()
    return (
        requests.groupBy(node())
        .agg(F.count("*").alias("requests_estimate"))
        .filter(F.col("requests_estimate") * share_denominator >= total)
        .withColumn("total_requests", F.lit(total).cast("long"))
    )
