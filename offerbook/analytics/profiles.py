"""Top-N requests per node: the latest for detail pages, and a random sample for audits.

Spark pushes the row-number limit below the shuffle, so no task receives all of a hot node's rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from offerbook.functions.records import node
from offerbook.schemas import INT, LONG, TEXT, build_schema

NODE_DOCUMENTS_SCHEMA = build_schema(
    dproc=TEXT,
    requests=LONG,
    updated_at=LONG,
    status_counts=ArrayType(build_schema(status=LONG, requests=LONG)),
    recent=ArrayType(build_schema(dpRequestId=LONG, createdAt=LONG, minPrice=INT)),
)


def node_documents(requests: DataFrame, num_recent: int = 5) -> DataFrame:
    """Build one nested row per node, with its request counts by status and its latest requests."""
    totals = (
        requests.groupBy(node(), "status")
        .agg(F.count("*").alias("requests"), F.max("createdAt").alias("updated_at"))
        .groupBy("dproc")
        .agg(
            F.sum("requests").alias("requests"),
            F.max("updated_at").alias("updated_at"),
            F.sort_array(F.collect_list(F.struct("status", "requests"))).alias(
                "status_counts"
            ),
        )
    )
    request_list = F.collect_list(F.struct("dpRequestId", "createdAt", "minPrice"))
    latest_requests = (
        _top_n_per_node(requests, F.desc("dpRequestId"), num_recent)
        .groupBy("dproc")
        .agg(F.sort_array(request_list, asc=False).alias("recent"))
    )
    return totals.join(latest_requests, "dproc")


def audit_sample(requests: DataFrame, per_node: int = 3, seed: int = 0) -> DataFrame:
    """Sample up to ``per_node`` requests per node uniformly, with inverse-probability weights.

    The sample takes the lowest hashes of the request id, so it depends only on the data and seed.
    """
    sampled = _top_n_per_node(
        requests, F.xxhash64(F.lit(seed), "dpRequestId"), per_node
    )
    request_counts = requests.groupBy(node()).agg(F.count("*").alias("node_requests"))
    node_requests = F.col("node_requests")
    return sampled.join(request_counts, "dproc").select(
        "dproc",
        F.row_number()
        .over(Window.partitionBy("dproc").orderBy("dpRequestId"))
        .alias("pick_no"),
        "dpRequestId",
        node_requests,
        (node_requests / F.least(node_requests, F.lit(per_node))).alias("weight"),
    )


def _top_n_per_node(requests: DataFrame, order_by: Column, top_n: int) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("dproc").orderBy(order_by))
    ranked = requests.withColumn("dproc", node()).withColumn("place", row_number)
    return ranked.filter(F.col("place") <= top_n)
