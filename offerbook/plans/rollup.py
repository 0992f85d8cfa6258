"""Incrementally maintain a materialized rollup of a requests table to avoid full recomputes."""

from pyspark.sql import DataFrame

from offerbook.operators.nodes import combine_rollups, node_rollup
from offerbook.scratch import scratch_scope
from offerbook.sources.tables import KeyedTable, Table


def refresh_rollup_incrementally(rollup: KeyedTable, store: Table) -> None:
    """Update ``rollup`` to match the store's default rollup, reading only newly added rows."""

    def compute_updated_nodes(new_df: DataFrame) -> DataFrame:
        return combine_rollups(rollup.with_current(node_rollup(new_df)))

    with scratch_scope(store.spark):
        rollup.follow(store, node_rollup, compute_updated_nodes)
