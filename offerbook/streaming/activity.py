"""Streaming aggregations of node activity. Rows may arrive out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerbook.analytics.timing import filter_timestamped_requests
from offerbook.functions.numbers import floor_div
from offerbook.functions.records import latest_value_aggs, node
from offerbook.functions.times import DAY, HOUR
from offerbook.operators import bitsets
from offerbook.operators.skew import salted_join
from offerbook.schemas import HARDWARE_COLUMNS, INT, LONG, TEXT, build_schema
from offerbook.scratch import materialize
from offerbook.sources.tables import KeyedTable, Table
from offerbook.streaming.batches import StreamSettings

COUNTED_WINDOWS_SCHEMA = build_schema(dproc=TEXT, word=LONG, bits=LONG)
WINDOWS_SCHEMA = build_schema(window_start=LONG, requests=LONG, active_nodes=LONG)
SESSIONS_SCHEMA = build_schema(
    dproc=TEXT, session_start=LONG, session_end=LONG, requests=LONG
)
BASELINES_SCHEMA = build_schema(
    dproc=TEXT, dpRequestId=LONG, **dict.fromkeys(HARDWARE_COLUMNS, INT)
)
ALERTS_SCHEMA = build_schema(
    dproc=TEXT, resource=TEXT, baseline_value=INT, lowest_value=INT, first_request=LONG
)


def stream_sliding_activity(
    requests: DataFrame,
    counted: Table,
    windows: KeyedTable,
    settings: StreamSettings,
    slide: int = 6 * HOUR,
    slides_per_window: int = 4,
) -> StreamingQuery:
    """Maintain exact request and distinct node counts per sliding window.

    ``counted`` stores a bitset per node of the windows in which that node has been counted. Each
    micro-batch reads only the bitset words for the windows it affects and adds the deltas to them.
    """
    slot = F.col("slot")
    exploded_windows = F.explode(F.sequence(slot - slides_per_window + 1, slot))

    def update_window_counts(batch_df: DataFrame, label: str) -> None:
        slot_counts_df = batch_df.groupBy("slot").agg(F.count("*").alias("requests"))
        window_requests_df = materialize(
            slot_counts_df.select(exploded_windows.alias("window"), "requests")
        )
        # Safe to collect: there is one index per 64 windows, so the time span bounds the list.
        word_indexes = window_requests_df.agg(
            F.collect_set(bitsets.word_index(F.col("window")))
        ).first()[0]
        batch_bitset_df = bitsets.to_bitset_words(
            batch_df.withColumn("window", exploded_windows), "window", "dproc"
        )
        counted_bitset_df = counted.read().filter(F.col("word").isin(word_indexes))
        counted.append(
            bitsets.difference(batch_bitset_df, counted_bitset_df).sortWithinPartitions(
                "word"
            ),
            label,
        )
        new_node_windows_df = bitsets.unpack_bitset(counted.read_batch(label), "window")
        deltas_df = (
            window_requests_df.unionByName(
                new_node_windows_df, allowMissingColumns=True
            )
            .groupBy((F.col("window") * slide).alias("window_start"))
            .agg(
                F.sum("requests").alias("requests"),
                F.count("dproc").alias("active_nodes"),
            )
        )
        windows.upsert(_aggregate_window_totals(windows.with_current(deltas_df)), label)

    slots_df = filter_timestamped_requests(requests).select(
        "dproc", floor_div(F.col("createdAt"), slide).alias("slot")
    )
    return settings.start(slots_df, update_window_counts)


def stream_node_sessions(
    requests: DataFrame,
    sessions: KeyedTable,
    settings: StreamSettings,
    max_pause: int = DAY,
) -> StreamingQuery:
    """Sessionize each node's requests into a table keyed by node only.

    Each micro-batch replaces all sessions of the nodes it contains, so no stale rows remain when
    a late request merges two sessions. Requests in the same ``max_pause`` time bucket always share
    a session, so they are pre-aggregated into one row before partitioning by node.
    """

    def upsert_sessions(batch_df: DataFrame, label: str) -> None:
        partial_sessions_df = (
            batch_df.groupBy("dproc", floor_div(F.col("createdAt"), max_pause))
            .agg(
                F.min("createdAt").alias("session_start"),
                F.max("createdAt").alias("session_end"),
                F.count("*").alias("requests"),
            )
            .select(*SESSIONS_SCHEMA.names)
        )
        sessions.upsert(
            _merge_sessions(sessions.with_current(partial_sessions_df), max_pause),
            label,
        )

    return settings.start(
        filter_timestamped_requests(requests).select("dproc", "createdAt"),
        upsert_sessions,
    )


def stream_capacity_drop_alerts(
    feed: DataFrame,
    stored: DataFrame,
    baselines: Table,
    alerts: KeyedTable,
    settings: StreamSettings,
) -> StreamingQuery:
    """Maintain one alert per node and resource for which a later request falls below the baseline.

    A node's baseline is its request with the highest ID in ``stored`` when the job first starts.
    """
    comparison_columns = ["dpRequestId", *HARDWARE_COLUMNS]
    if baselines.is_new():
        baselines.replace(
            stored.groupBy(node()).agg(*latest_value_aggs(*comparison_columns))
        )
    baselines_df = baselines.read().select(
        "dproc", F.struct(*comparison_columns).alias("baseline")
    )
    resource_structs = [
        F.struct(
            F.lit(name).alias("resource"),
            F.col(f"baseline.{name}").alias("baseline_value"),
            F.col(name).alias("lowest_value"),
            F.col("dpRequestId").alias("first_request"),
        )
        for name in HARDWARE_COLUMNS
    ]

    def upsert_alerts(batch_df: DataFrame, label: str) -> None:
        drops_df = (
            salted_join(
                batch_df.distinct(), baselines_df, ["dproc"], spread_by="dpRequestId"
            )
            .filter(F.col("dpRequestId") > F.col("baseline.dpRequestId"))
            .select("dproc", F.inline(F.array(*resource_structs)))
            .filter(
                (F.col("lowest_value") >= 0)
                & (F.col("lowest_value") < F.col("baseline_value"))
            )
        )
        alerts.upsert(
            _aggregate_capacity_drops(
                alerts.with_current(_aggregate_capacity_drops(drops_df))
            ),
            label,
        )

    offers_df = feed.dropna(subset=["dproc", "dpRequestId"]).select(
        node(), *comparison_columns
    )
    return settings.start(offers_df, upsert_alerts)


def _aggregate_window_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("window_start").agg(
        F.sum("requests").alias("requests"), F.sum("active_nodes").alias("active_nodes")
    )


def _merge_sessions(sessions_df: DataFrame, max_pause: int) -> DataFrame:
    node_window = Window.partitionBy("dproc").orderBy("session_start", "session_end")
    previous_max_end = F.max("session_end").over(
        node_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_pause", F.col("session_start") - previous_max_end > max_pause
        )
        .withColumn("session", F.count_if("after_pause").over(node_window))
        .groupBy("dproc", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("requests").alias("requests"),
        )
    )


def _aggregate_capacity_drops(drops_df: DataFrame) -> DataFrame:
    return drops_df.groupBy("dproc", "resource", "baseline_value").agg(
        F.min("lowest_value").alias("lowest_value"),
        F.min("first_request").alias("first_request"),
    )
