"""Build the node table (one profile per wallet address) and the daily report derived from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerbook.functions.records import latest_value_aggs, node
from offerbook.functions.times import Day, format_iso_time
from offerbook.operators.ordering import with_global_row_number
from offerbook.schemas import NODES_SCHEMA, OFFER_COLUMNS, REPORT_SCHEMA

PICK_STRATEGIES = ("default", "first", "latest")
_PICKED_COLUMNS = (*OFFER_COLUMNS, "createdAt", "local_created_at")
_PROFILE_COLUMNS = [name for name in NODES_SCHEMA.names if name != "dproc"]


def node_rollup(requests: DataFrame, pick: str = "default") -> DataFrame:
    """Aggregate requests into one profile per node.

    The ids and status are per-node maxima, ``updated_at`` is the latest request time and
    ``nodes_count`` is the request count. ``pick`` selects which request supplies the offer and the
    other two timestamps: the ``first`` or the ``latest`` by index. ``default`` uses the latest,
    but sets ``createdAt`` to the node's earliest request time.
    """
    return _aggregate_node_metrics(requests).select(*_get_profile_columns(pick))


def build_node_rollups(requests: DataFrame) -> DataFrame:
    """Compute `node_rollup` for every ``pick`` strategy in a single pass over the requests."""
    variants = [
        F.struct(F.lit(pick).alias("pick"), *_get_profile_columns(pick))
        for pick in PICK_STRATEGIES
    ]
    return _aggregate_node_metrics(requests).select(F.inline(F.array(*variants)))


def combine_rollups(rollups: DataFrame) -> DataFrame:
    """Merge default rollups of disjoint sets of requests into the rollup of their union."""
    combined_df = rollups.groupBy("dproc").agg(
        *[
            F.max(name).alias(name)
            for name in ("id", "dpRequestId", "status", "updated_at")
        ],
        *latest_value_aggs(*OFFER_COLUMNS, "local_created_at"),
        F.min("createdAt").alias("createdAt"),
        F.sum("nodes_count").alias("nodes_count"),
    )
    return combined_df.select(*NODES_SCHEMA.names)


def merge_nodes(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert a rollup into a node table: replace matches in full, insert new nodes, keep the rest.

    Existing rows are deduplicated by normalized address, keeping the row with the highest id.
    """
    deduplicated_df = existing_df.groupBy(node()).agg(
        *[F.max_by(name, "id").alias(name) for name in _PROFILE_COLUMNS]
    )

    def nest_profile(nodes: DataFrame, name: str) -> DataFrame:
        return nodes.select("dproc", F.struct(*_PROFILE_COLUMNS).alias(name))

    joined_df = nest_profile(updates_df, "fresh").join(
        nest_profile(deduplicated_df, "kept"), "dproc", "full"
    )
    merged_df = joined_df.select("dproc", F.coalesce("fresh", "kept").alias("profile"))
    return merged_df.select("dproc", "profile.*").select(*NODES_SCHEMA.names)


def filter_previous_day_requests(requests: DataFrame, as_of: int) -> DataFrame:
    """Keep requests from the UTC day before ``as_of``, excluding any made at exactly midnight."""
    return requests.filter(Day.before(as_of).contains(F.col("createdAt")))


def active_addresses(requests: DataFrame, as_of: int) -> DataFrame:
    """Return the distinct addresses of nodes that made a request on the previous day."""
    return filter_previous_day_requests(requests, as_of).select(node()).distinct()


def active_nodes(nodes: DataFrame, requests: DataFrame, as_of: int) -> DataFrame:
    """Return the all-time profiles of nodes that made a request on the previous day."""
    active_df = nodes.join(active_addresses(requests, as_of), "dproc", "left_semi")
    return active_df.select(*nodes.columns)


def build_active_rollup(requests: DataFrame, as_of: int) -> DataFrame:
    """Compute `active_nodes` directly from the requests, with one scan and one aggregation."""
    is_active = F.bool_or(Day.before(as_of).contains(F.col("createdAt"))).alias(
        "active"
    )
    return (
        _aggregate_node_metrics(requests, is_active)
        .filter("active")
        .select(*_get_profile_columns("default"))
    )


def format_report_rows(
    nodes: DataFrame, timezone: str = "UTC", updated_from: str = "updated_at"
) -> DataFrame:
    """Project profiles to the report's twelve columns, with ISO-formatted timestamps.

    Pass ``updated_from="local_created_at"`` to show when the node's latest request was stored
    rather than when it was made.
    """
    timestamp_cols = {
        "createdAt": format_iso_time(F.col("createdAt"), timezone),
        "updated_at": format_iso_time(F.col(updated_from), timezone),
    }
    return nodes.withColumns(timestamp_cols).select(*REPORT_SCHEMA.names)


def rank_nodes_by_recency(nodes: DataFrame) -> DataFrame:
    """Rank nodes by first-seen time, newest first."""
    projected_df = nodes.select("dproc", "createdAt", "updated_at", "nodes_count")
    ranked_df = with_global_row_number(
        projected_df, [F.desc("createdAt"), "dproc"], "rank_no"
    )
    return ranked_df.select("rank_no", *projected_df.columns)


def summarize_nodes(requests: DataFrame, nodes: DataFrame, as_of: int) -> DataFrame:
    """Return one row counting the nodes in either table and those active on the previous day."""
    is_previous_day = Day.before(as_of).contains(F.col("createdAt"))
    activity_df = requests.select(node(), is_previous_day.alias("active")).unionByName(
        nodes.select(node(), F.lit(False).alias("active"))
    )
    return (
        activity_df.groupBy("dproc")
        .agg(F.bool_or("active").alias("active"))
        .agg(
            F.count("*").alias("total_nodes"),
            F.count_if("active").alias("active_nodes"),
        )
    )


def _aggregate_node_metrics(requests: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the aggregates for all pick strategies. The optimizer prunes the unused ones."""
    return requests.groupBy(node()).agg(
        *[F.max(name).alias(name) for name in ("id", "dpRequestId", "status")],
        *[
            F.min_by(name, "dpRequestId").alias(f"first_{name}")
            for name in _PICKED_COLUMNS
        ],
        *[
            F.max_by(name, "dpRequestId").alias(f"latest_{name}")
            for name in _PICKED_COLUMNS
        ],
        F.min("createdAt").alias("earliest_time"),
        F.max("createdAt").alias("updated_at"),
        F.count("*").alias("nodes_count"),
        *extra_aggs,
    )


def _get_profile_columns(pick: str) -> list[Column]:
    if pick not in PICK_STRATEGIES:
        raise ValueError(f"pick must be one of {PICK_STRATEGIES}, not {pick!r}")
    prefix = "first" if pick == "first" else "latest"
    source_cols = {name: f"{prefix}_{name}" for name in _PICKED_COLUMNS}
    if pick == "default":
        source_cols["createdAt"] = "earliest_time"
    return [
        F.col(source_cols.get(name, name)).alias(name) for name in NODES_SCHEMA.names
    ]
