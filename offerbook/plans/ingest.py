"""Ingest externally fetched data: records, raw payloads and call logs.

A ``delivery_id`` identifies an input batch. Ingesting the same batch again is a no-op.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerbook.operators.conform import (
    conform_requests,
    decode_requests,
    new_requests,
    split_by_validity,
)
from offerbook.operators.fetches import fetch_outcomes
from offerbook.scratch import materialize, scratch_scope
from offerbook.sources.tables import Storage, Table


def append_new_requests(
    store: Storage, records: DataFrame, ingested_at: int | None = None
) -> int:
    """Conform records, append those with a new request ID, and return the number appended.

    The first write wins, so stored rows never change and replays are idempotent.
    """
    with scratch_scope(records.sparkSession):
        return store.append(
            new_requests(conform_requests(records, ingested_at), store.read())
        )


def ingest_payloads(
    store: Storage,
    quarantine: Table,
    payloads: DataFrame,
    ingested_at: int,
    delivery_id: str,
) -> int:
    """Decode raw payloads, append the new requests and quarantine invalid payloads."""
    is_valid = F.col("valid")
    decoded_df = decode_requests(payloads).withColumn(
        "payload", F.when(~is_valid, F.col("payload"))
    )
    with scratch_scope(payloads.sparkSession):
        materialized_df = materialize(decoded_df)
        quarantine.append(materialized_df.filter(~is_valid), delivery_id)
        return append_new_requests(store, materialized_df.filter(is_valid), ingested_at)


def validate_feed(
    accepted: Table, quarantine: Table, feed: DataFrame, delivery_id: str
) -> None:
    """Accept the records that fit the source's types, and quarantine the rest unchanged."""
    valid_df, invalid_df = split_by_validity(feed)
    accepted.append(valid_df, delivery_id)
    quarantine.append(invalid_df, delivery_id)


def route_fetch_results(
    successes: Table, dead_letters: Table, calls: DataFrame, delivery_id: str
) -> None:
    """Route each logged fetch to the success or dead-letter table based on its outcome."""
    with scratch_scope(calls.sparkSession):
        outcomes = materialize(fetch_outcomes(calls))
        successes.append(outcomes.filter(F.col("outcome") == "ok"), delivery_id)
        dead_letters.append(outcomes.filter(F.col("outcome") != "ok"), delivery_id)
