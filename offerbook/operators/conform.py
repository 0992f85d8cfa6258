"""Transform source records into store rows: decode, validate, conform, clamp and deduplicate."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerbook.functions.numbers import clamp
from offerbook.functions.payloads import payload_error, payload_field
from offerbook.functions.records import fits_source_type, matching_condition_names
from offerbook.operators.idsets import prune_to_batch_ranges, filter_new_records
from offerbook.schemas import (
    NARROW_RANGES,
    NUMERIC_COLUMNS,
    RECORD_SCHEMA,
    REQUESTS_SCHEMA,
    VALUE_COLUMNS,
)


def decode_requests(payloads: DataFrame) -> DataFrame:
    """Add the nine decoded fields, ``valid`` and ``error`` to rows that have a ``payload``.

    A malformed payload never fails the job: its fields are null and ``error`` gives the reason.
    """
    payload = F.col("payload")
    is_valid = F.col("error").isNull()
    fields = [
        F.when(is_valid, payload_field(payload, name)).alias(name)
        for name in VALUE_COLUMNS
    ]
    validated_df = payloads.withColumn("error", payload_error(payload))
    return validated_df.select(
        *payloads.columns, *fields, is_valid.alias("valid"), "error"
    )


def split_by_validity(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into those that fit the source types and rejects with their ``bad_columns``."""
    violations = {name: ~fits_source_type(name) for name in RECORD_SCHEMA.names}
    is_invalid = reduce(or_, violations.values())
    rejected_df = records.filter(is_invalid).withColumn(
        "bad_columns", matching_condition_names(violations)
    )
    return records.filter(~is_invalid), rejected_df


def conform_requests(records: DataFrame, ingested_at: int | None = None) -> DataFrame:
    """Conform fetched records to the store schema.

    Records without an index are dropped, other nulls are filled with the store's defaults, and the
    address is lower-cased. Pass ``ingested_at`` for records that have no ingestion timestamp.
    """
    index = F.col("dpRequestId").cast("long")
    ingestion_time = (
        F.col("local_created_at") if ingested_at is None else F.lit(ingested_at)
    )
    return records.filter(index.isNotNull()).select(
        F.try_add(index, F.lit(1)).alias("id"),
        index.alias("dpRequestId"),
        F.coalesce(F.lower("dproc"), F.lit("")).alias("dproc"),
        *[
            F.coalesce(name, F.lit(0)).cast(RECORD_SCHEMA[name].dataType).alias(name)
            for name in NUMERIC_COLUMNS
        ],
        ingestion_time.cast("long").alias("local_created_at"),
    )


def clamp_to_storage(requests: DataFrame) -> DataFrame:
    """Clamp conformed rows to a narrow store's column ranges; ``clipped`` flags changed rows."""
    clamped_cols = {
        name: clamp(F.col(name), *bounds) for name, bounds in NARROW_RANGES.items()
    }
    is_clamped = reduce(
        or_, [value != F.col(name) for name, value in clamped_cols.items()]
    )
    return requests.withColumn("clipped", is_clamped).withColumns(clamped_cols)


def first_writes(requests: DataFrame) -> DataFrame:
    """Deduplicate by index, keeping the earliest ingested row and breaking ties by lowest values."""
    earliest_row = F.min(F.struct("local_created_at", *VALUE_COLUMNS, "id")).alias(
        "first"
    )
    deduplicated_df = requests.groupBy("dpRequestId").agg(earliest_row)
    return deduplicated_df.select("dpRequestId", "first.*").select(
        *REQUESTS_SCHEMA.names
    )


def new_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the conformed rows to insert into the store under first-write-wins semantics."""
    return filter_new_records(
        requests, prune_to_batch_ranges(stored, requests), per_id=first_writes
    )
