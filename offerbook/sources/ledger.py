"""The ledger interface used by sync jobs, and an implementation backed by an archived table."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerbook.operators.bitsets import split_by_bitset
from offerbook.operators.idsets import (
    subtract_packed_ids,
    get_id_range,
    filter_by_id_range,
)
from offerbook.schemas import RECORD_SCHEMA


class Ledger(Protocol):
    """A sequence of records indexed by ``dpRequestId``.

    ``ids_per_commit`` is the preferred number of IDs to fetch per commit; ``None`` means no limit.
    """

    ids_per_commit: int | None

    def head_block(self) -> int:
        """Return the chain's latest block number."""

    def length(self, block: int | None = None) -> int:
        """Return the current record count, or the count as of ``block``."""

    def span_from(self, start: int) -> range:
        """Return an ID range covering every record from ``start`` to the latest."""

    def unstored_ids(self, packed_ids_df: DataFrame, id_range: range) -> DataFrame:
        """Return the IDs to fetch: candidates in ``id_range`` missing from ``packed_ids_df``."""

    def fetch(self, id_range: range, ids_df: DataFrame | None = None) -> DataFrame:
        """Fetch the records in ``id_range``, optionally restricted to the IDs in ``ids_df``.

        The IDs must be distinct. Each row has an ``attempts`` count, and an ``error`` if the
        fetch failed.
        """


class ArchivedLedger:
    """A ledger backed by a table of records, each with the number of the block that added it.

    ``heads`` holds polls of the chain's latest block. It is only needed for the first-run lookback.
    """

    ids_per_commit = None

    def __init__(self, records: DataFrame, heads: DataFrame | None = None):
        self.records = records
        self.heads = heads

    def head_block(self) -> int:
        latest_block = (
            None
            if self.heads is None
            else self.heads.agg(F.max("block_number")).first()[0]
        )
        if latest_block is None:
            raise LookupError(
                "the chain's latest block is unknown, so there is no looking back"
            )
        return latest_block

    def length(self, block: int | None = None) -> int:
        if block is None:
            return self.records.count()
        return self.records.filter(F.col("block_number") <= block).count()

    def span_from(self, start: int) -> range:
        return get_id_range(self.records.filter(F.col("dpRequestId") >= start))

    def unstored_ids(self, packed_ids_df: DataFrame, id_range: range) -> DataFrame:
        return subtract_packed_ids(
            filter_by_id_range(self.records, id_range), packed_ids_df
        )

    def fetch(self, id_range: range, ids_df: DataFrame | None = None) -> DataFrame:
        outcome_columns = {"attempts": F.lit(1), "error": F.lit(None).cast("string")}
        return self.read(id_range, ids_df).withColumns(outcome_columns)

    def read(self, id_range: range, ids_df: DataFrame | None = None) -> DataFrame:
        """Return the same rows as `fetch`, with only the record columns.

        Records are prefiltered with a bitset, because the join would otherwise shuffle all of
        them when ``ids_df`` is large.
        """
        records_df = filter_by_id_range(self.records, id_range).select(
            *RECORD_SCHEMA.names
        )
        if ids_df is None:
            return records_df
        candidates_df, _ = split_by_bitset(
            records_df, filter_by_id_range(ids_df, id_range), "dpRequestId"
        )
        return candidates_df.join(ids_df, "dpRequestId", "left_semi")
