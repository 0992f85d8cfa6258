"""Helpers for idempotent micro-batch processing and for replaying historical data as a stream."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerbook.scratch import scratch_scope
from offerbook.session import configured
from offerbook.sources.folders import Folder
from offerbook.sources.tables import Table

# State grows with the number of nodes, so store it in RocksDB rather than on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Runtime configuration for a streaming job.

    Attributes:
        checkpoint: The checkpoint directory on shared storage, used to resume after a restart.
        every: The trigger interval, such as ``"1 minute"``. If unset, the job processes all
            available data and stops.
        state_partitions: The number of state store partitions, for stateful jobs. It is fixed at
            the first start and defaults to the session's shuffle partitions.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler(batch_df, label)`` for each micro-batch.

        The label is an idempotency key, unique across all batches and streams. A batch replayed
        after a restart gets the same label, so tables can skip writes it already committed.
        """
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(
                Folder(spark, self.checkpoint).read_text("metadata")
            )["id"]
            with scratch_scope(spark):
                batch_handler(batch_df, f"{stream_id}.{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        with configured(spark, self._state_settings(spark)):
            return writer.start()

    def _state_settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the query's startup config. The session's state store settings take precedence."""
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_CONFIG.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


@dataclass(frozen=True)
class Recording:
    """Historical rows to replay, with their arrival time column and target landing table."""

    rows: DataFrame
    arrived_at: str
    landing: Table

    def deliveries(self, count: int) -> list[DataFrame]:
        """Split the rows into ``count`` consecutive time ranges with roughly equal row counts."""
        arrival_time = F.col(self.arrived_at)
        quantiles = [i / count for i in range(1, count + 1)]
        cutoffs = (
            self.rows.agg(F.percentile_approx(arrival_time, quantiles, 100)).first()[0]
            or [0] * count
        )
        lower_filters = [
            F.lit(True),
            *[arrival_time > cutoff for cutoff in cutoffs[:-1]],
        ]
        upper_filters = [
            *[arrival_time <= cutoff for cutoff in cutoffs[:-1]],
            F.lit(True),
        ]
        return [
            self.rows.filter(lower & upper)
            for lower, upper in zip(lower_filters, upper_filters)
        ]


def replay(
    job: Callable[..., StreamingQuery],
    *recordings: Recording,
    settings: StreamSettings,
    deliveries: int = 3,
) -> None:
    """Replay recorded rows in arrival order through a job that takes one stream per recording.

    The job restarts from its checkpoint after each delivery, simulating scheduled runs.
    """
    streams = [
        recording.landing.read_stream(settings.checkpoint) for recording in recordings
    ]
    for delivery_dfs in zip(
        *[recording.deliveries(deliveries) for recording in recordings]
    ):
        for recording, delivery_df in zip(recordings, delivery_dfs):
            recording.landing.append(delivery_df)
        job(*streams, settings=settings).awaitTermination()
