"""Per-second request timing metrics: inter-arrival times, bursts, concurrency and inactivity.

Requests are pre-aggregated per node and second, and windows are partitioned by node and day. This
caps a window partition at about 86,400 rows regardless of skew. Wait times are computed in a single
per-node window only for nodes known to occupy a small fraction of a shuffle partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerbook.functions.numbers import ceil_div, floor_div, floor_to_multiple
from offerbook.functions.records import node
from offerbook.functions.times import DAY, HOUR, MAX_EPOCH_SECOND, day_number, utc_date
from offerbook.operators.ordering import with_preceding_aggregates
from offerbook.scratch import materialize
from offerbook.session import configured, get_shuffle_partitions

_COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


def filter_timestamped_requests(requests: DataFrame) -> DataFrame:
    """Return requests with a known timestamp, with the node address normalized in ``dproc``."""
    return requests.filter(F.col("createdAt") != 0).withColumn("dproc", node())


def request_cadence(requests: DataFrame) -> DataFrame:
    """Compute the exact mean, median, p95 and maximum wait between each node's requests.

    Most requests are shuffled once, keyed by a node hash that is much smaller than the address.
    Skewed nodes and nodes with colliding hashes are partitioned by address and day instead.
    """
    nodes = materialize(
        filter_timestamped_requests(requests).groupBy("dproc").count()
    ).select("*", _node_hash())
    is_skewed_or_colliding = F.xxhash64(node()).isin(
        _find_skewed_or_colliding_hashes(nodes)
    )
    by_address = _aggregate_wait_stats(
        _wait_counts(requests.filter(is_skewed_or_colliding)), "dproc"
    )
    by_hash = _aggregate_wait_stats(
        _wait_counts_by_hash(requests.filter(~is_skewed_or_colliding)), "node_hash"
    )
    # Both paths shuffle so few bytes per row that AQE's size-based coalescing would overload tasks.
    with configured(requests.sparkSession, {_COALESCE_PARTITIONS_CONF: "false"}):
        by_address, by_hash = materialize(by_address), materialize(by_hash)
    return by_address.unionByName(
        by_hash.join(nodes, "node_hash").drop("node_hash", "count")
    )


def request_bursts(
    requests: DataFrame, seconds: int = 900, threshold: int = 10
) -> DataFrame:
    """Return nodes with at least ``threshold`` requests within ``seconds``, and their peak load."""
    created_at = F.col("createdAt")
    load = F.col("load")
    request_count = F.col("made")
    # Replicate end-of-day rows into the next day so sliding windows that cross midnight count them.
    overlapping_days = F.sequence(
        day_number(created_at), day_number(created_at + seconds - 1)
    )
    day_window = Window.partitionBy("dproc", "day").orderBy(created_at)

    def cumulative_count(offset: int) -> Column:
        running_total = F.sum(request_count).over(
            day_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return F.coalesce(running_total, F.lit(0))

    # Rank by highest load, then earliest time. Packing both into one numeric key avoids a sort.
    daily_peak_key = load * DAY - created_at
    overall_peak_key = load.cast("decimal(19, 0)") * (MAX_EPOCH_SECOND + 1) - created_at
    daily_stats = (
        _request_counts_per_second(requests)
        .withColumn("day", F.explode(overlapping_days))
        .withColumn("load", cumulative_count(0) - cumulative_count(-seconds))
        .filter(F.col("day") == day_number(created_at))
        .groupBy("dproc", "day")
        .agg(
            F.max(load).alias("load"),
            F.max_by(created_at, daily_peak_key).alias("createdAt"),
            F.sum(F.when(load >= threshold, request_count)).alias("in_bursts"),
            F.sum(request_count).alias("made"),
        )
    )
    return (
        daily_stats.groupBy("dproc")
        .agg(
            F.max(load).alias("peak_load"),
            F.max_by(created_at, overall_peak_key).alias("peak_at"),
            F.sum("in_bursts").alias("burst_requests"),
            F.sum(request_count).alias("requests"),
        )
        .filter(F.col("peak_load") >= threshold)
    )


def peak_online_nodes(requests: DataFrame) -> DataFrame:
    """Compute the daily peak and mean number of concurrently online nodes.

    A node counts as online for one hour after each request. Within a clock hour, it is online until
    its last request from the previous hour expires, and again from its first request onward. The
    sweep-line pass can therefore process each hour independently.
    """
    hour = floor_to_multiple(F.col("createdAt"), HOUR)
    second = F.pmod("createdAt", F.lit(HOUR))
    null_long = F.lit(None).cast("long")
    online_intervals = filter_timestamped_requests(requests).select(
        "dproc",
        F.stack(
            F.lit(2), hour, second, null_long, hour + HOUR, null_long, second
        ).alias("hour", "on_from", "on_until"),
    )
    on_from = F.col("on_from")
    on_until = F.col("on_until")
    node_hours = online_intervals.groupBy("dproc", "hour").agg(
        F.coalesce(F.min(on_from), F.lit(HOUR)).alias("on_from"),
        F.coalesce(F.max(on_until), F.lit(0)).alias("on_until"),
    )
    increment = F.lit(1)
    decrement = F.lit(-1)
    hour_start = F.lit(0).cast("long")
    events = F.stack(
        F.lit(3),
        hour_start,
        increment,
        F.least(on_until, on_from),
        decrement,
        on_from,
        increment,
    )
    deltas = (
        node_hours.select("hour", events.alias("second", "step"))
        .filter(F.col("second") < HOUR)
        .groupBy("hour", "second")
        .agg(F.sum("step").alias("step"))
    )
    hour_window = Window.partitionBy("hour").orderBy("second")
    online_counts = deltas.select(
        (F.col("hour") + F.col("second")).alias("since"),
        (F.lead("second", 1, HOUR).over(hour_window) - F.col("second")).alias("lasts"),
        F.sum("step").over(hour_window).alias("online"),
    )
    online, since = F.col("online"), F.col("since")
    return (
        online_counts.filter(online > 0)
        .groupBy(utc_date(since).alias("utc_day"))
        .agg(
            F.max(online).alias("peak_nodes"),
            F.max_by(since, online * DAY - since).alias("peak_at"),
            (F.sum(online * F.col("lasts")) / DAY).alias("mean_nodes"),
        )
    )


def network_silences(
    requests: DataFrame, heads: DataFrame, seconds: int = 1800
) -> DataFrame:
    """Find gaps longer than ``seconds`` with no requests, and count the blocks seen in each.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are needed. Polled blocks are unioned and sorted with the buckets to avoid a range join.
    """
    buckets = (
        filter_timestamped_requests(requests)
        .groupBy(floor_div(F.col("createdAt"), seconds).alias("bucket"))
        .agg(F.min("createdAt").alias("at"), F.max("createdAt").alias("busy_until"))
    )
    blocks = (
        heads.filter((F.col("block_number") > 0) & F.col("block_time").isNotNull())
        .select(F.col("block_time").alias("at"), "block_number")
        .distinct()
    )
    timeline = with_preceding_aggregates(
        buckets.unionByName(blocks, allowMissingColumns=True),
        ["at", F.asc_nulls_first("block_number")],
        maxima={"last_before": "busy_until"},
    )
    gap_end = F.max(F.when(F.col("bucket").isNotNull(), F.col("at")))
    return (
        timeline.filter(F.col("at") > F.col("last_before"))
        .groupBy("last_before")
        .agg(
            gap_end.alias("first_after"),
            (gap_end - F.col("last_before")).alias("silent_seconds"),
            F.count_distinct("block_number").alias("blocks_seen"),
        )
        .filter(F.col("silent_seconds") > seconds)
    )


def _request_counts_per_second(requests: DataFrame) -> DataFrame:
    return (
        filter_timestamped_requests(requests)
        .groupBy("dproc", "createdAt")
        .agg(F.count("*").alias("made"))
    )


def _wait_counts(requests: DataFrame) -> DataFrame:
    """Count occurrences (``times``) of each ``wait`` per node; a wait may appear in multiple rows.

    A day's distinct waits sum to less than a day, so there are at most 415 of them. The wait for a
    day's first request is measured from the last request of the node's previous active day.
    """
    created_at = F.col("createdAt")
    wait = F.col("wait")
    day_window = Window.partitionBy("dproc", "day").orderBy(created_at)
    daily_counts = (
        _request_counts_per_second(requests)
        .withColumn("day", day_number(created_at))
        .withColumn("wait", created_at - F.lag(created_at).over(day_window))
        .groupBy("dproc", "day", "wait")
        .agg(
            F.count("*").alias("times"),
            F.sum(F.col("made") - 1).alias("ties"),
            F.max(created_at).alias("createdAt"),
        )
    )
    cross_day_wait = created_at - F.lag(created_at).over(
        Window.partitionBy("dproc").orderBy(created_at)
    )
    waits_with_ties = F.stack(F.lit(2), wait, "times", F.lit(0).cast("long"), "ties")
    return (
        daily_counts.withColumn("wait", F.coalesce(wait, cross_day_wait))
        .select("dproc", waits_with_ties.alias("wait", "times"))
        .filter(wait.isNotNull() & (F.col("times") > 0))
    )


def _node_hash() -> Column:
    return F.xxhash64("dproc").alias("node_hash")


def _find_skewed_or_colliding_hashes(nodes: DataFrame) -> list[int]:
    """Return node hashes that collide or whose requests exceed a quarter of an average partition.

    The result is small enough to collect: fewer than four hashes per shuffle partition can exceed
    the threshold, and 64-bit collisions are rare.
    """
    skew_threshold = nodes.agg(F.sum("count")).scalar() / (
        4 * get_shuffle_partitions(nodes.sparkSession)
    )
    hash_stats = nodes.groupBy("node_hash").agg(
        F.sum("count").alias("requests"), F.count("*").alias("nodes")
    )
    skewed_or_colliding = hash_stats.filter(
        (F.col("requests") > skew_threshold) | (F.col("nodes") > 1)
    )
    return [row.node_hash for row in skewed_or_colliding.collect()]


def _wait_counts_by_hash(requests: DataFrame) -> DataFrame:
    """Like `_wait_counts`, but keyed by ``node_hash``, with one window per node and one row per wait."""
    created_at = F.col("createdAt")
    wait = created_at - F.lag(created_at).over(
        Window.partitionBy("node_hash").orderBy(created_at)
    )
    return (
        filter_timestamped_requests(requests)
        .select(_node_hash(), created_at)
        .select("node_hash", wait.alias("wait"), F.lit(1).alias("times"))
        .filter(F.col("wait").isNotNull())
    )


def _aggregate_wait_stats(wait_counts: DataFrame, key: str) -> DataFrame:
    node_window = Window.partitionBy(key)
    ranked = wait_counts.withColumns(
        {
            "reached": F.sum("times").over(node_window.orderBy("wait")),
            "waits": F.sum("times").over(node_window),
        }
    )

    def percentile(percent: int) -> Column:
        target_rank = ceil_div(F.col("waits") * percent, 100)
        return F.min(F.when(F.col("reached") >= target_rank, F.col("wait")))

    return ranked.groupBy(key, "waits").agg(
        (F.sum(F.col("wait") * F.col("times")) / F.col("waits")).alias("mean_wait"),
        percentile(50).alias("median_wait"),
        percentile(95).alias("p95_wait"),
        F.max("wait").alias("max_wait"),
    )
