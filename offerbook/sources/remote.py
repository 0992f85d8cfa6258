"""A live ledger, fetched one record at a time on the executors with a caller-supplied client."""

import operator
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from offerbook.functions.records import (
    MAX_RETRIES,
    RETRYABLE_ERROR,
    RETRY_DELAY_SECONDS,
)
from offerbook.operators.idsets import find_missing_ids_in_range, filter_by_id_range
from offerbook.schemas import FETCH_RESULTS_SCHEMA, NUMERIC_COLUMNS, SOURCE_BITS
from offerbook.scratch import materialize

DEFAULT_CONNECTIONS = 30
# About one minute of calls with the default connection count, at 200 ms per call.
IDS_PER_COMMIT = 9000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LedgerClient(Protocol):
    """A single connection to the ledger source."""

    def head_block(self) -> int:
        """Return the chain's latest block number."""

    def length(self, block: int | None = None) -> int:
        """Return the current record count, or the count as of ``block``."""

    def record(self, index: int) -> Sequence:
        """Return a record's address and eight numeric fields, in schema order."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retry and error-handling settings for client calls.

    An aborted connection is retried with a new client, even if it aborts while connecting. A
    ``fatal`` error means the source does not support the read method, so it fails the job. Any
    other error fails only the affected record.
    """

    max_retries: int = MAX_RETRIES
    delay_seconds: float = RETRY_DELAY_SECONDS
    fatal: tuple[type[Exception], ...] = (NotImplementedError,)


class _FetchResult(NamedTuple):
    value: Any
    error: Exception | None
    attempts: int


class _LazyConnection:
    """A client wrapper that connects on first use and reconnects after an aborted connection."""

    def __init__(self, connect: Callable[[], LedgerClient], policy: RetryPolicy):
        self._connect = connect
        self._policy = policy
        self._client = None

    def call(self, method_name: str, *args) -> _FetchResult:
        attempts = 0
        while True:
            attempts += 1
            try:
                return _FetchResult(self._method(method_name)(*args), None, attempts)
            except self._policy.fatal:
                raise
            except Exception as error:
                if RETRYABLE_ERROR in str(error):
                    self._client = None
                if (
                    RETRYABLE_ERROR not in str(error)
                    or attempts > self._policy.max_retries
                ):
                    return _FetchResult(None, error, attempts)
            time.sleep(self._policy.delay_seconds)

    def fetch(self, request_id: int) -> dict:
        """Return a row with the attempt count and either the record or the last error."""
        response, error, attempts = self.call("record", request_id)
        row = {"dpRequestId": request_id, "attempts": attempts}
        try:
            return row | (
                _validate_response(response) if error is None else {"error": str(error)}
            )
        except (TypeError, ValueError) as validation_error:
            return row | {"error": str(validation_error)}

    def _method(self, name: str) -> Callable:
        if self._client is None:
            self._client = self._connect()
        if not hasattr(self._client, name):
            raise NotImplementedError(f"the client has no method {name!r}")
        return getattr(self._client, name)


def fetch_records(
    ids_df: DataFrame,
    connect: Callable[[], LedgerClient],
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch the record for each ``dpRequestId``, using one connection per partition.

    Each ID produces one row, with either its record or an ``error``. Calls are nondeterministic,
    so the result is materialized before any downstream use.
    """
    arrow_schema = to_arrow_schema(FETCH_RESULTS_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = _LazyConnection(connect, policy)
        for batch in batches:
            rows = [
                connection.fetch(request_id)
                for request_id in batch.column(0).to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return materialize(
        ids_df.select("dpRequestId").mapInArrow(fetch_partition, FETCH_RESULTS_SCHEMA)
    )


@dataclass(frozen=True)
class RemoteLedger:
    """A ledger read through a client. ``connect`` runs on the executors, so it must be picklable.

    At most ``connections`` tasks call the source concurrently. A record that cannot be fetched
    leaves a gap for the next backfill.
    """

    spark: SparkSession
    connect: Callable[[], LedgerClient]
    connections: int = DEFAULT_CONNECTIONS
    policy: RetryPolicy = RetryPolicy()
    ids_per_commit: int = IDS_PER_COMMIT

    def head_block(self) -> int:
        return self._ask("head_block")

    def length(self, block: int | None = None) -> int:
        is_before_genesis = block is not None and block < 0
        return 0 if is_before_genesis else self._ask("length", block)

    def span_from(self, start: int) -> range:
        return range(start, self.length())

    def unstored_ids(self, packed_ids_df: DataFrame, id_range: range) -> DataFrame:
        return find_missing_ids_in_range(
            range(max(id_range.start, 0), min(id_range.stop, self.length())),
            packed_ids_df,
        )

    def fetch(self, id_range: range, ids_df: DataFrame | None = None) -> DataFrame:
        if ids_df is None:
            request_ids_df = self.spark.range(
                id_range.start, id_range.stop, 1, self.connections
            )
        else:
            partitioned_df = filter_by_id_range(ids_df, id_range).repartitionByRange(
                self.connections, "dpRequestId"
            )
            request_ids_df = partitioned_df.sortWithinPartitions("dpRequestId")
        return fetch_records(
            request_ids_df.toDF("dpRequestId"), self.connect, self.policy
        )

    def _ask(self, method_name: str, *args) -> int:
        value, error, _ = _LazyConnection(self.connect, self.policy).call(
            method_name, *args
        )
        if error is not None:
            raise error
        return value


def _validate_response(response: Sequence) -> dict:
    """Map a response to named fields, raising if it does not match the source's types."""
    address, *numeric_values = response
    if not isinstance(address, str):
        raise TypeError("the address is not text")
    fields = dict(
        zip(NUMERIC_COLUMNS, map(operator.index, numeric_values), strict=True)
    )
    for name, value in fields.items():
        if value >> SOURCE_BITS[name]:
            raise ValueError(f"{name} does not fit {SOURCE_BITS[name]} bits")
    return {"dproc": address, **fields}
