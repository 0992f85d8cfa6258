"""Streaming sync jobs that update the store, its gaps and its node tables as records arrive."""

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerbook.functions.records import latest_value_aggs, node
from offerbook.functions.times import Day
from offerbook.operators.gaps import closed_ranges, uncovered_ranges
from offerbook.operators.idsets import get_run_boundaries
from offerbook.operators.nodes import active_addresses, active_nodes
from offerbook.plans.ingest import append_new_requests
from offerbook.plans.refresh import refresh_rollup_incrementally
from offerbook.schemas import LONG, REQUESTS_SCHEMA, build_schema
from offerbook.scratch import materialize
from offerbook.sources.tables import KeyedTable, Storage, Table
from offerbook.streaming.batches import StreamSettings

UNKNOWN_RANGES_SCHEMA = build_schema(first_id=LONG, last_id=LONG)


def stream_sync(
    feed: DataFrame, store: Storage, settings: StreamSettings
) -> StreamingQuery:
    """Append incoming records to the store, skipping request IDs that already exist.

    Records are deduplicated against the store itself, so even very late duplicates are dropped.
    """
    store.create()
    return settings.start(
        feed, lambda batch_df, _label: append_new_requests(store, batch_df)
    )


def running_node_state(
    requests: DataFrame, nodes: KeyedTable, settings: StreamSettings
) -> StreamingQuery:
    """Maintain each node's highest-ID request, latest timestamp and request count.

    ``requests`` is a stream of the store. The state holds one row per node, and each micro-batch
    writes only the nodes that changed.
    """
    node_state_df = requests.groupBy(node()).agg(
        *latest_value_aggs(
            *[name for name in REQUESTS_SCHEMA.names if name != "dproc"]
        ),
        F.max("createdAt").alias("updated_at"),
        F.count("*").alias("nodes_count"),
    )

    def upsert_changes(changes_df: DataFrame, label: str) -> None:
        if nodes.has(label):
            # Already committed, but Spark only advances its state store if the batch is computed.
            changes_df.write.format("noop").mode("append").save()
        else:
            nodes.upsert(changes_df, label)

    return settings.start(node_state_df, upsert_changes, mode="update")


def stream_active_nodes(
    feed: DataFrame,
    store: Table,
    nodes: KeyedTable,
    active: KeyedTable,
    settings: StreamSettings,
    clock: Callable[[], float] = time.time,
) -> StreamingQuery:
    """Keep the store, the node table and the table of yesterday's active nodes in sync.

    Each derived table tracks its own position in the store, so it catches up if the job stops
    between any two writes. The active node table is rebuilt on the first batch or startup after
    midnight according to ``clock``, which returns epoch seconds.
    """

    def get_changed_active_nodes(appended_df: DataFrame, as_of: int) -> DataFrame:
        already_active_df = active.read(
            matching=appended_df.select(node()).distinct()
        ).select("dproc")
        return nodes.read(
            matching=materialize(
                already_active_df.union(active_addresses(appended_df, as_of))
            )
        )

    def refresh_derived_tables() -> None:
        refresh_rollup_incrementally(nodes, store)
        as_of = int(clock())
        active.follow(
            store,
            lambda stored: active_nodes(nodes.read(), stored, as_of),
            partial(get_changed_active_nodes, as_of=as_of),
            topic=f"{Day.before(as_of).date}.",
        )

    def ingest_batch(batch_df: DataFrame, _label: str) -> None:
        append_new_requests(store, batch_df)
        refresh_derived_tables()

    refresh_derived_tables()
    return settings.start(feed, ingest_batch)


def stream_gap_tracker(
    feed: DataFrame, stored: DataFrame, unknown: Table, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the ranges of request IDs that are not in ``stored`` and have not arrived since.

    The store is read only once, so the cost of a batch scales with the missing ranges plus its own
    IDs. The two unbounded ranges below the lowest and above the highest known ID each have a null
    endpoint; see `get_open_gaps`.
    """
    if unknown.is_new():
        unknown.replace(uncovered_ranges(get_run_boundaries(stored)))

    def update_gaps(batch_df: DataFrame, label: str) -> None:
        stacked_boundaries = F.stack(
            F.lit(2), "first_id", F.lit(-1), F.col("last_id") + 1, F.lit(1)
        )
        known_boundaries_df = (
            unknown.read().select(stacked_boundaries.alias("at", "step")).dropna()
        )
        unknown.replace(
            uncovered_ranges(known_boundaries_df.union(get_run_boundaries(batch_df))),
            label,
        )

    return settings.start(feed.select("dpRequestId"), update_gaps)


def get_open_gaps(unknown: Table) -> DataFrame:
    """Return the gaps between the lowest and highest request IDs seen by `stream_gap_tracker`."""
    return closed_ranges(unknown.read())
