"""Column expressions for normalizing, validating and aggregating request and call log fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerbook.schemas import SOURCE_BITS

ADDRESS_PATTERN = r"\A0x\p{XDigit}{40}\z"

# Retry policy: retry a call only if its error contains this text, up to MAX_RETRIES times.
RETRYABLE_ERROR = "Connection aborted"
MAX_RETRIES = 30
RETRY_DELAY_SECONDS = 1.0


def node() -> Column:
    """Return the node address, lowercased because wallet addresses are case-insensitive."""
    return F.lower("dproc").alias("dproc")


def latest_value_aggs(*names: str) -> list[Column]:
    """Build aggregates that take each column from the row with the group's highest ``dpRequestId``.

    One aggregate per column keeps the buffer fixed-width, so Spark uses hash aggregation rather
    than sort aggregation.
    """
    return [F.max_by(name, "dpRequestId").alias(name) for name in names]


def fits_source_type(name: str) -> Column:
    """Return whether a record column's value is valid for its source type. Never null."""
    value = F.col(name)
    if name == "dproc":
        is_valid = value.rlike(ADDRESS_PATTERN)
    elif name == "dpRequestId":
        is_valid = value >= 0
    else:
        is_valid = value.between(0, 2 ** SOURCE_BITS[name] - 1)
    return value.isNotNull() & is_valid


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def is_aborted(error: Column) -> Column:
    """Return whether the error is an aborted connection, the only retryable error. Never null."""
    return error.isNotNull() & error.contains(RETRYABLE_ERROR)
