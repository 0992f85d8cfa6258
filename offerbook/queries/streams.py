"""Queries that replay recorded tables through the streaming jobs.

Each table is replayed unchanged in several batches, and the job restarts from its checkpoint for
each batch. The result is the final contents of the job's output table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerbook.queries import fragments as sql
from offerbook.queries.setting import (
    SYNC_TIME,
    create_keyed_table,
    create_table,
    read_stored_requests,
    create_table_from_dataset,
)
from offerbook.schemas import NODES_SCHEMA, REQUESTS_SCHEMA
from offerbook.scratch import new_scratch_path
from offerbook.sources.datasets import SCHEMAS, read_dataset
from offerbook.streaming import activity, fetcher, store
from offerbook.streaming.batches import Recording, StreamSettings, replay


def _load_recording(
    spark: SparkSession, data_dir: str, name: str, arrived_at: str = "local_created_at"
) -> Recording:
    landing_table = create_table(spark, f"landed_{name}", SCHEMAS[name])
    return Recording(read_dataset(spark, data_dir, name), arrived_at, landing_table)


def _replay(job: Callable, *recordings: Recording) -> None:
    checkpoint_path = new_scratch_path(recordings[0].rows.sparkSession, "checkpoint")
    replay(job, *recordings, settings=StreamSettings(checkpoint_path))


def stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a new store, deduplicating by request ID, and return the store."""
    store_table = create_table(spark, "dp_requests", REQUESTS_SCHEMA)
    job = partial(store.stream_sync, store=store_table)
    _replay(job, _load_recording(spark, data_dir, "request_feed"))
    return store_table.read()


STREAM_SYNC_SQL = (
    f"SELECT * FROM {sql.deduplicate_by_first_arrival(sql.CONFORMED_FEED)}"
)


def running_node_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the node table as stored requests arrive, and return it."""
    nodes_table = create_keyed_table(
        spark, "dp_unique_requests", NODES_SCHEMA, ["dproc"]
    )
    job = partial(store.running_node_state, nodes=nodes_table)
    _replay(job, _load_recording(spark, data_dir, "dp_requests"))
    return nodes_table.read()


RUNNING_NODE_STATE_SQL = f"""
    SELECT *, max(createdAt) OVER node AS updated_at, count(*) OVER node AS nodes_count
    FROM {sql.STORED_REQUESTS} WINDOW node AS (PARTITION BY dproc)
    QUALIFY dpRequestId = max(dpRequestId) OVER node"""


def stream_active_nodes(
    spark: SparkSession, data_dir: str, as_of: int = SYNC_TIME
) -> DataFrame:
    """Update the store and node tables from the feed and return the previous day's active nodes."""
    active_table = create_keyed_table(spark, "active_nodes", NODES_SCHEMA, ["dproc"])
    job = partial(
        store.stream_active_nodes,
        store=create_table_from_dataset(spark, data_dir, "dp_requests"),
        nodes=create_keyed_table(spark, "dp_unique_requests", NODES_SCHEMA, ["dproc"]),
        active=active_table,
        clock=lambda: as_of,
    )
    _replay(job, _load_recording(spark, data_dir, "request_feed"))
    return active_table.read().drop("id", "local_created_at")


_FED_STORE = sql.union_new_requests(
    sql.deduplicate_by_first_arrival(sql.CONFORMED_FEED)
)
STREAM_ACTIVE_NODES_SQL = f"""
    SELECT * EXCLUDE (id, local_created_at)
    FROM {sql.rollup(_FED_STORE, sql.previous_day_predicate(SYNC_TIME))}"""


def stream_gap_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track missing ID ranges as records arrive, and return the gaps that remain open."""
    unknown_ranges_table = create_table(
        spark, "unknown_ranges", store.UNKNOWN_RANGES_SCHEMA
    )
    job = partial(
        store.stream_gap_tracker,
        stored=read_stored_requests(spark, data_dir),
        unknown=unknown_ranges_table,
    )
    _replay(job, _load_recording(spark, data_dir, "request_feed"))
    return store.get_open_gaps(unknown_ranges_table)


_KNOWN_IDS = """(
    SELECT dpRequestId FROM dp_requests
    UNION SELECT dpRequestId FROM request_feed WHERE dpRequestId IS NOT NULL)"""
STREAM_GAP_TRACKER_SQL = f"SELECT * FROM {sql.select_gap_ranges(_KNOWN_IDS)}"


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and exact distinct nodes in 24-hour windows that slide every six hours."""
    windows_table = create_keyed_table(
        spark, "windows", activity.WINDOWS_SCHEMA, ["window_start"]
    )
    job = partial(
        activity.stream_sliding_activity,
        counted=create_table(spark, "counted_windows", activity.COUNTED_WINDOWS_SCHEMA),
        windows=windows_table,
    )
    _replay(job, _load_recording(spark, data_dir, "dp_requests"))
    return windows_table.read()


STREAM_SLIDING_ACTIVITY_SQL = f"""
    SELECT window_start, count(*) AS requests, count(DISTINCT dproc) AS active_nodes
    FROM (SELECT dproc, (createdAt // 21600 - unnest([0, 1, 2, 3])) * 21600 AS window_start
          FROM {sql.TIMESTAMPED_REQUESTS})
    GROUP BY window_start"""


def stream_node_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each node's requests, merging sessions that a late-arriving request connects."""
    sessions_table = create_keyed_table(
        spark, "sessions", activity.SESSIONS_SCHEMA, ["dproc"]
    )
    job = partial(activity.stream_node_sessions, sessions=sessions_table)
    _replay(job, _load_recording(spark, data_dir, "dp_requests"))
    return sessions_table.read()


STREAM_NODE_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT dproc, createdAt,
               createdAt - lag(createdAt) OVER (PARTITION BY dproc ORDER BY createdAt) > 86400
                   AS after_pause
        FROM {sql.TIMESTAMPED_REQUESTS})
    SELECT dproc, min(createdAt) AS session_start, max(createdAt) AS session_end,
           count(*) AS requests
    FROM (SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY dproc ORDER BY createdAt)
                    AS pauses
          FROM marked)
    GROUP BY dproc, pauses"""


def stream_capacity_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert per node and resource when a new request offers less than the latest stored one."""
    alerts_table = create_keyed_table(
        spark, "alerts", activity.ALERTS_SCHEMA, ["dproc", "resource"]
    )
    job = partial(
        activity.stream_capacity_drop_alerts,
        stored=read_stored_requests(spark, data_dir),
        baselines=create_table(spark, "baselines", activity.BASELINES_SCHEMA),
        alerts=alerts_table,
    )
    _replay(job, _load_recording(spark, data_dir, "request_feed"))
    return alerts_table.read()


STREAM_CAPACITY_DROP_ALERTS_SQL = " UNION ALL ".join(f"""
    SELECT kept.dproc, '{name}' AS resource, kept.{name} AS baseline_value,
           min(feed.{name}) AS lowest_value, min(feed.dpRequestId) AS first_request
    FROM {sql.select_latest_request(sql.STORED_REQUESTS, "dproc")} kept
    JOIN request_feed feed ON lower(feed.dproc) = kept.dproc
    WHERE feed.dpRequestId > kept.dpRequestId AND feed.{name} >= 0 AND feed.{name} < kept.{name}
    GROUP BY ALL""" for name in sql.OFFER_COLUMN_NAMES[:4])


def stream_lost_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful fetch calls whose record did not arrive within ten minutes."""
    pending_table = create_table(spark, "waiting", fetcher.PENDING_EVENTS_SCHEMA)
    lost_table = create_keyed_table(
        spark, "lost_fetches", fetcher.LOST_FETCHES_SCHEMA, ["call_id"]
    )
    job = partial(fetcher.stream_lost_fetches, waiting=pending_table, lost=lost_table)
    calls_recording = _load_recording(spark, data_dir, "fetch_calls", "called_at")
    _replay(job, calls_recording, _load_recording(spark, data_dir, "request_feed"))
    fetcher.flush_lost_fetches(pending_table, lost_table)
    return lost_table.read()


STREAM_LOST_FETCHES_SQL = """
    SELECT DISTINCT call_id, dpRequestId, called_at FROM fetch_calls
    WHERE error IS NULL AND NOT EXISTS (
        SELECT 1 FROM request_feed
        WHERE request_feed.dpRequestId = fetch_calls.dpRequestId
        AND local_created_at BETWEEN called_at AND called_at + 600)"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remote source's hourly error rate and latency from the fetch log."""
    hourly_table = create_keyed_table(
        spark, "hours", fetcher.HOURLY_COUNTERS_SCHEMA, ["hour_start"]
    )
    job = partial(
        fetcher.stream_fetch_health,
        counted=create_table(spark, "counted_calls", fetcher.COUNTED_CALLS_SCHEMA),
        hours=hourly_table,
    )
    _replay(job, _load_recording(spark, data_dir, "fetch_calls", "called_at"))
    return fetcher.compute_fetch_health(hourly_table)


STREAM_FETCH_HEALTH_SQL = """
    SELECT called_at // 3600 * 3600 AS hour_start, count(*) AS calls,
           count(*) FILTER (contains(error, 'Connection aborted')) AS aborted,
           count(*) FILTER (NOT contains(error, 'Connection aborted')) AS failed,
           count(error) / count(*) AS error_rate, avg(elapsed_ms) AS mean_ms
    FROM (SELECT DISTINCT * FROM fetch_calls) GROUP BY hour_start"""
