"""Tests for streaming jobs with late data, duplicates, and crashes between writes."""

import re
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from offerbook import schemas
from offerbook.operators.nodes import node_rollup
from offerbook.queries import streams as stream_queries
from offerbook.sources.tables import KeyedTable, Table
from offerbook.streaming import activity, fetcher, store
from offerbook.streaming.batches import StreamSettings
from tests.support import (
    DAY,
    HOUR,
    NEW_YEAR,
    call,
    column,
    create_df,
    request,
    collect_sorted_tuples,
)


class StreamHarness:
    """Create tables in a test directory and feed input batches to a streaming job."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.settings = StreamSettings(str(base_dir / "checkpoint"))

    def table(self, name, schema, *keys):
        if keys:
            return KeyedTable(self.spark, self.folder / name, schema, keys)
        return Table(self.spark, self.folder / name, schema)

    def deliver(self, job, *inputs):
        """Write each ``(schema, rows)`` input to its own stream and run the job to completion."""
        streams = []
        for index, (schema, rows) in enumerate(inputs):
            landing = self.table(f"landing_{index}", schema)
            if rows:
                landing.append(create_df(self.spark, rows, schema).coalesce(1))
            streams.append(landing.read_stream(self.settings.checkpoint))
        job(*streams, settings=self.settings).awaitTermination()

    def deliver_with_stop(self, job, table, *inputs):
        """Like `deliver`, but crash the job right after it commits to ``table``, then restart it."""
        original_commit = table._commit

        def commit_and_fail(*args):
            original_commit(*args)
            raise RuntimeError("power cut")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(table, "_commit", commit_and_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                self.deliver(job, *inputs)
        self.deliver(job, *[(schema, []) for schema, _ in inputs])


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def feed_input(*rows):
    return schemas.FEED_SCHEMA, rows


def store_input(*rows):
    return schemas.REQUESTS_SCHEMA, rows


def calls(*rows):
    return schemas.FETCH_CALLS_SCHEMA, rows


def test_replayed_batch_is_stored_exactly_once(rig):
    requests = rig.table("store", schemas.REQUESTS_SCHEMA)
    job = partial(store.stream_sync, store=requests)
    rig.deliver_with_stop(job, requests, feed_input(request(5), request(5), request(1)))
    assert column(requests.read()) == [1, 5]


def test_running_query_processes_out_of_order_micro_batches(rig, awkward):
    rows = awkward["dp_requests"]
    landing = rig.table("landing", schemas.REQUESTS_SCHEMA)
    nodes = rig.table("nodes", schemas.NODES_SCHEMA, "dproc")
    settings = StreamSettings(
        rig.settings.checkpoint, every="1 second", state_partitions=2
    )
    stream_df = landing.read_stream(settings.checkpoint, max_bytes_per_trigger=1)
    query = store.running_node_state(stream_df, nodes, settings)
    for start in range(3):
        landing.append(create_df(rig.spark, rows[start::3]).coalesce(1))
    query.processAllAvailable()
    query.stop()
    expected_df = node_rollup(create_df(rig.spark, rows), pick="latest")
    assert len(nodes.batches()) == 3
    assert collect_sorted_tuples(nodes.read().drop("status")) == collect_sorted_tuples(
        expected_df.drop("status")
    )
    assert rig.spark.conf.get("spark.sql.shuffle.partitions") != "2"


def test_node_state_counts_late_request_once_and_keeps_latest_offer(rig):
    nodes = rig.table("nodes", schemas.NODES_SCHEMA, "dproc")
    job = partial(store.running_node_state, nodes=nodes)
    rig.deliver_with_stop(
        job, nodes, store_input(request(9, at=50, cpuRequest=8), request(8))
    )
    rig.deliver(job, store_input(request(2, "A", at=NEW_YEAR + 7, status=3)))
    columns = (
        "dpRequestId",
        "cpuRequest",
        "status",
        "createdAt",
        "updated_at",
        "nodes_count",
    )
    assert collect_sorted_tuples(nodes.read(), *columns) == [
        (9, 8, 0, 50, NEW_YEAR + 7, 3)
    ]


def test_store_nodes_and_active_tables_are_consistent_after_crashes_between_writes(rig):
    requests = rig.table("store", schemas.REQUESTS_SCHEMA)
    nodes, active = (
        rig.table(name, schemas.NODES_SCHEMA, "dproc") for name in ("nodes", "active")
    )
    tables = {"store": requests, "nodes": nodes, "active": active}
    job = partial(store.stream_active_nodes, **tables, clock=lambda: NEW_YEAR + DAY)
    rig.deliver_with_stop(
        job, requests, feed_input(request(1, "a"), request(2, "b", at=5))
    )
    rig.deliver_with_stop(
        job, nodes, feed_input(request(3, "a", at=NEW_YEAR + DAY), request(1, "c"))
    )
    assert collect_sorted_tuples(nodes.read()) == collect_sorted_tuples(
        node_rollup(requests.read())
    )
    assert collect_sorted_tuples(active.read(), "dpRequestId", "nodes_count") == [
        (3, 2)
    ]

    next_day_job = partial(job, clock=lambda: NEW_YEAR + 2 * DAY)
    rig.deliver(next_day_job, feed_input(request(4, "b", at=NEW_YEAR + DAY + 1)))
    assert collect_sorted_tuples(active.read(), "dpRequestId", "nodes_count") == [
        (4, 2)
    ]


def test_node_state_uses_session_shuffle_partitions(spark, awkward_dir):
    files = stream_queries.running_node_state(spark, awkward_dir).inputFiles()
    partition_ids = {re.search(r"part-(\d+)", file)[1] for file in files}
    assert len(partition_ids) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_gap_tracker_opens_splits_and_closes_gaps(rig):
    unknown_ranges = rig.table("unknown", store.UNKNOWN_RANGES_SCHEMA)
    job = partial(
        store.stream_gap_tracker,
        stored=create_df(rig.spark, []),
        unknown=unknown_ranges,
    )
    rig.deliver(job, feed_input(request(10), request(12), request(200), request(None)))
    assert collect_sorted_tuples(store.get_open_gaps(unknown_ranges)) == [
        (11, 11, 1),
        (13, 199, 187),
    ]
    late_input = feed_input(*map(request, [7, 10, 11, 64, 199, 202]))
    rig.deliver_with_stop(job, unknown_ranges, late_input)
    assert collect_sorted_tuples(
        store.get_open_gaps(unknown_ranges), "first_id", "last_id"
    ) == [
        (8, 9),
        (13, 63),
        (65, 198),
        (201, 201),
    ]


def test_sliding_windows_deduplicate_nodes_across_batches(rig):
    counted = rig.table("counted", activity.COUNTED_WINDOWS_SCHEMA)
    windows = rig.table("windows", activity.WINDOWS_SCHEMA, "window_start")
    job = partial(activity.stream_sliding_activity, counted=counted, windows=windows)
    rig.deliver(job, store_input(request(2, at=NEW_YEAR + 6 * HOUR), request(3, at=0)))
    late_input = store_input(request(0, "A", NEW_YEAR), request(1, "b", NEW_YEAR))
    rig.deliver_with_stop(job, counted, late_input)
    assert [row[1:] for row in collect_sorted_tuples(windows.read())] == [
        (2, 2),
        (3, 2),
        (3, 2),
        (3, 2),
        (1, 1),
    ]


def test_late_request_merges_two_sessions(rig):
    sessions = rig.table("sessions", activity.SESSIONS_SCHEMA, "dproc")
    job = partial(activity.stream_node_sessions, sessions=sessions)
    rig.deliver(
        job,
        store_input(
            request(0, at=DAY), request(2, at=3 * DAY), request(3, at=4 * DAY + 1)
        ),
    )
    rig.deliver_with_stop(job, sessions, store_input(request(1, at=2 * DAY)))
    assert collect_sorted_tuples(sessions.read().drop("dproc")) == [
        (DAY, 3 * DAY, 3),
        (4 * DAY + 1, 4 * DAY + 1, 1),
    ]


def test_alerts_keep_initial_baseline(rig):
    alerts = rig.table("alerts", activity.ALERTS_SCHEMA, "dproc", "resource")
    baselines = rig.table("baselines", activity.BASELINES_SCHEMA)

    def create_job(cores):
        stored_df = create_df(rig.spark, [request(5, cpuRequest=cores)])
        return partial(
            activity.stream_capacity_drop_alerts,
            stored=stored_df,
            baselines=baselines,
            alerts=alerts,
        )

    rig.deliver_with_stop(
        create_job(8), alerts, feed_input(request(9, cpuRequest=2), request(4))
    )
    rig.deliver(
        create_job(1), feed_input(request(7, cpuRequest=4), request(6, cpuRequest=-1))
    )
    assert collect_sorted_tuples(alerts.read().drop("dproc")) == [
        ("cpuRequest", 8, 2, 7)
    ]


def test_fetch_health_deduplicates_calls_across_batches(rig):
    counted = rig.table("counted", fetcher.COUNTED_CALLS_SCHEMA)
    hourly_counters = rig.table("hours", fetcher.HOURLY_COUNTERS_SCHEMA, "hour_start")
    job = partial(fetcher.stream_fetch_health, counted=counted, hours=hourly_counters)
    aborted_call = call(1, 7, "Connection aborted", elapsed_ms=None)
    rig.deliver(job, calls(aborted_call))
    rig.deliver_with_stop(job, counted, calls(aborted_call, call(0, 7), call(0, 7)))
    assert collect_sorted_tuples(fetcher.compute_fetch_health(hourly_counters)) == [
        (NEW_YEAR, 2, 1, 0, 0.5, 10.0)
    ]


@pytest.mark.parametrize("calls_run_ahead", [True, False])
def test_lost_fetches_are_independent_of_stream_arrival_order(rig, calls_run_ahead):
    pending_events = rig.table("waiting", fetcher.PENDING_EVENTS_SCHEMA)
    lost_fetches = rig.table("lost", fetcher.LOST_FETCHES_SCHEMA, "call_id")
    job = partial(
        fetcher.stream_lost_fetches, waiting=pending_events, lost=lost_fetches
    )
    call_batch = calls(
        *[call(n, 7, at=at) for n, at in enumerate([399, 400, 1000, 1001, 4900])]
    )
    feed_batch = feed_input(
        request(7, local_created_at=1000), request(8, local_created_at=5000)
    )
    calls_only = (call_batch, feed_input())
    feed_only = (calls(), feed_batch)
    rig.deliver(job, *(calls_only if calls_run_ahead else feed_only))
    rig.deliver_with_stop(
        job, lost_fetches, *(feed_only if calls_run_ahead else calls_only)
    )
    assert column(lost_fetches.read(), "call_id") == [0, 3]
    assert collect_sorted_tuples(pending_events.read(), "call_id", "at") == [
        (None, 5000),
        (4, 4900),
    ]
    fetcher.flush_lost_fetches(pending_events, lost_fetches)
    assert column(lost_fetches.read(), "call_id") == [0, 3, 4]
