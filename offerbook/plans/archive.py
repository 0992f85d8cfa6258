"""Archive old requests from a store while preserving the nodes' all-time aggregates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerbook.operators.idsets import prune_to_batch_ranges, filter_new_records
from offerbook.plans.rollup import refresh_rollup_incrementally
from offerbook.schemas import NODES_SCHEMA, REQUESTS_SCHEMA
from offerbook.scratch import scratch_scope
from offerbook.sources.tables import KeyedTable, Storage, Table


@dataclass(frozen=True)
class Archive:
    """Archived requests, plus a rollup of them that avoids rescanning the archive.

    Requests are archived from the lowest ID up, so the store keeps its resume point and gains no
    gaps. Rows are copied before they are deleted, and every operation completes an interrupted move.
    """

    requests: Table
    rollup: KeyedTable

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> "Archive":
        rollup = KeyedTable(spark, f"{path}/rollup", NODES_SCHEMA, ["dproc"])
        return cls(Table(spark, f"{path}/dp_requests", REQUESTS_SCHEMA), rollup)

    def take_from(self, store: Storage, cutoff: int) -> None:
        """Archive IDs below the first created at or after ``cutoff``, always keeping the max ID."""
        request_id = F.col("dpRequestId")
        first_recent_id = F.min(F.when(F.col("createdAt") >= cutoff, request_id))
        self._move(
            store,
            store.read().agg(F.coalesce(first_recent_id, F.max(request_id))).first()[0],
        )

    def settled_rollup(self, store: Storage) -> DataFrame:
        """Return the archive's rollup, after ensuring no archived requests remain in the store."""
        refresh_rollup_incrementally(self.rollup, self.requests)
        self._move(store, self.rollup.read().agg(F.max("dpRequestId") + 1).first()[0])
        return self.rollup.read()

    def _move(self, store: Storage, boundary_id: int | None) -> None:
        stored = store.read()
        is_old = F.col("dpRequestId") < boundary_id
        old_df = stored.filter(is_old)
        if not old_df.isEmpty():
            with scratch_scope(store.spark):
                self.requests.append(
                    filter_new_records(
                        old_df, prune_to_batch_ranges(self.requests.read(), old_df)
                    )
                )
            store.replace(stored.filter(~is_old))
            refresh_rollup_incrementally(self.rollup, self.requests)
