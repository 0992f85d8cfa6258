"""Streaming jobs that monitor the fetcher using its call log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerbook.functions.numbers import floor_div, floor_to_multiple
from offerbook.functions.records import is_aborted
from offerbook.functions.times import HOUR
from offerbook.operators import bitsets
from offerbook.operators.idsets import prune_to_batch_ranges
from offerbook.operators.skew import salted_join
from offerbook.schemas import LONG, build_schema
from offerbook.scratch import materialize
from offerbook.sources.tables import KeyedTable, Table
from offerbook.streaming.batches import StreamSettings

_COUNTER_COLUMNS = ("calls", "aborted", "failed", "timed_calls", "total_ms")

HOURLY_COUNTERS_SCHEMA = build_schema(
    hour_start=LONG, **dict.fromkeys(_COUNTER_COLUMNS, LONG)
)
COUNTED_CALLS_SCHEMA = build_schema(word=LONG, bits=LONG)
LOST_FETCHES_SCHEMA = build_schema(call_id=LONG, dpRequestId=LONG, called_at=LONG)
# Each row is a pending call or, if ``call_id`` is null, a landed record that may still match one.
PENDING_EVENTS_SCHEMA = build_schema(call_id=LONG, dpRequestId=LONG, at=LONG)


def stream_fetch_health(
    calls: DataFrame, counted: Table, hours: KeyedTable, settings: StreamSettings
) -> StreamingQuery:
    """Maintain hourly source error and latency counters, read by `compute_fetch_health`.

    ``counted`` is a bitset of all call IDs seen so far, so duplicate log rows are ignored no
    matter how late they arrive.
    """
    error = F.col("error")
    elapsed = F.col("elapsed_ms")
    call_metrics_df = calls.select(
        "call_id",
        floor_to_multiple(F.col("called_at"), HOUR).alias("hour_start"),
        F.lit(1).alias("calls"),
        is_aborted(error).cast("long").alias("aborted"),
        (error.isNotNull() & ~is_aborted(error)).cast("long").alias("failed"),
        elapsed.isNotNull().cast("long").alias("timed_calls"),
        F.coalesce(elapsed, F.lit(0)).alias("total_ms"),
    )

    def update_hourly_counters(batch_df: DataFrame, label: str) -> None:
        batch_bitset_df = bitsets.to_bitset_words(batch_df, "call_id")
        new_bitset_df = bitsets.difference(
            batch_bitset_df,
            prune_to_batch_ranges(counted.read(), batch_bitset_df, "word"),
        )
        counted.append(new_bitset_df.sortWithinPartitions("word"), label)
        new_call_ids_df = materialize(
            bitsets.unpack_bitset(counted.read_batch(label), "call_id")
        )
        deltas_df = _aggregate_hourly_counters(
            batch_df.dropDuplicates(["call_id"]).join(
                new_call_ids_df, "call_id", "left_semi"
            )
        )
        hours.upsert(_aggregate_hourly_counters(hours.with_current(deltas_df)), label)

    return settings.start(call_metrics_df, update_hourly_counters)


def compute_fetch_health(hours: KeyedTable) -> DataFrame:
    """The error rate and mean latency of each hour that `stream_fetch_health` has counted."""
    return hours.read().select(
        "hour_start",
        "calls",
        "aborted",
        "failed",
        ((F.col("aborted") + F.col("failed")) / F.col("calls")).alias("error_rate"),
        F.try_divide("total_ms", "timed_calls").alias("mean_ms"),
    )


def stream_lost_fetches(
    calls: DataFrame,
    feed: DataFrame,
    waiting: Table,
    lost: KeyedTable,
    settings: StreamSettings,
    patience: int = 600,
) -> StreamingQuery:
    """Flag successful calls whose record does not land within ``patience`` seconds.

    Each stream must arrive in time order, but either may run ahead of the other. A call is flagged
    once the feed's watermark passes its deadline, and a landed record is evicted once the call
    watermark passes it, so ``waiting`` only holds events between the two watermarks. Use
    `flush_lost_fetches` to flag the calls still pending at the end.
    """
    successful_calls_df = calls.filter(F.col("error").isNull()).select(
        "call_id", "dpRequestId", "called_at"
    )
    arrivals_df = feed.select(
        F.lit(None).cast("long"), "dpRequestId", "local_created_at"
    )
    is_call = F.col("call_id").isNotNull()
    event_time = F.col("at")

    def match_batch(batch_df: DataFrame, label: str) -> None:
        events_df = materialize(waiting.read().unionByName(batch_df).distinct())
        calls_watermark, feed_watermark = events_df.agg(
            F.max(F.when(is_call, event_time)), F.max(F.when(~is_call, event_time))
        ).first()
        valid_arrivals_df = events_df.filter(
            ~is_call & F.col("dpRequestId").isNotNull()
        )
        unmatched_calls_df = materialize(
            _find_unmatched_calls(
                events_df.filter(is_call), valid_arrivals_df, patience
            )
        )
        is_overdue = (event_time + patience < feed_watermark).eqNullSafe(True)
        is_expired = (event_time < calls_watermark).eqNullSafe(True)
        lost.upsert(
            unmatched_calls_df.filter(is_overdue).toDF(*LOST_FETCHES_SCHEMA.names),
            label,
        )
        waiting.replace(
            unmatched_calls_df.filter(~is_overdue).unionByName(
                valid_arrivals_df.filter(~is_expired)
            ),
            label,
        )

    return settings.start(
        successful_calls_df.union(arrivals_df).toDF(*PENDING_EVENTS_SCHEMA.names),
        match_batch,
    )


def flush_lost_fetches(waiting: Table, lost: KeyedTable) -> None:
    """Flag all pending calls as lost. Call only after both streams have permanently ended."""
    lost.upsert(
        waiting.read().dropna(subset=["call_id"]).toDF(*LOST_FETCHES_SCHEMA.names)
    )


def _aggregate_hourly_counters(counters_df: DataFrame) -> DataFrame:
    return counters_df.groupBy("hour_start").agg(
        *[F.sum(name).alias(name) for name in _COUNTER_COLUMNS]
    )


def _find_unmatched_calls(
    calls: DataFrame, arrivals_df: DataFrame, patience: int
) -> DataFrame:
    """Return the calls whose record did not arrive in time, avoiding a many-to-many join.

    Time is bucketed into slots of ``patience`` seconds. A call is matched if the last arrival in
    its own slot is at or after the call, or the first arrival in the next slot meets its deadline.
    """
    event_time = F.col("at")
    slot = floor_div(F.col("at"), patience)
    null_time = F.lit(None).cast("long")
    stacked_slots = F.stack(
        F.lit(2), slot, event_time, null_time, slot - 1, null_time, event_time
    )
    slot_arrivals_df = (
        arrivals_df.select("dpRequestId", stacked_slots.alias("slot", "own", "next"))
        .groupBy("dpRequestId", "slot")
        .agg(F.max("own").alias("own"), F.min("next").alias("next"))
    )
    is_matched = (F.col("own") >= event_time) | (F.col("next") <= event_time + patience)
    return (
        salted_join(
            calls.withColumn("slot", slot),
            slot_arrivals_df,
            slot_arrivals_df.columns[:2],
            "call_id",
            "left",
        )
        .filter(~is_matched.eqNullSafe(True))
        .select(*PENDING_EVENTS_SCHEMA.names)
    )
