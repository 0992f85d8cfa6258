"""Single-row store statistics: id bounds, coverage and the sync resume point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerbook.functions.numbers import ceil_div

# Reported progress is reduced by one percentage point while at least this many records remain.
NEAR_COMPLETION_THRESHOLD = 1000


def compute_store_stats(stored: DataFrame) -> DataFrame:
    """Compute id bounds and row count. ``missing_count`` includes every index below the lowest."""
    return stored.agg(
        F.min("dpRequestId").alias("lowest_request"),
        F.max("dpRequestId").alias("highest_request"),
        F.max("id").alias("highest_id"),
        F.count("*").alias("row_count"),
        (F.coalesce(F.max("id"), F.lit(0)) - F.count("*")).alias("missing_count"),
    )


def missing_count(stored: DataFrame) -> DataFrame:
    """Count the records missing between index 0 and the store's highest index."""
    return compute_store_stats(stored).select("missing_count")


def compute_sync_progress(stored: DataFrame, ledger_length: Column) -> DataFrame:
    """Compute a store's sync progress as an integer percentage of ``ledger_length``."""
    return (
        compute_store_stats(stored)
        .select(
            ledger_length.cast("long").alias("ledger_length"),
            F.greatest("row_count", "highest_request").alias("done"),
        )
        .withColumn(
            "percent_done", percent_done_column(F.col("done"), F.col("ledger_length"))
        )
    )


def percent_done(completed: int, total: int) -> int:
    """Return the percentage completed, rounded up, minus one unless near completion."""
    if completed == 0 or total == 0:
        return 0
    return -(-100 * completed // total) - (
        total - completed >= NEAR_COMPLETION_THRESHOLD
    )


def percent_done_column(completed: Column, total: Column) -> Column:
    """Compute `percent_done` as a column expression."""
    adjustment = (total - completed >= NEAR_COMPLETION_THRESHOLD).cast("long")
    return F.when((completed == 0) | (total == 0), 0).otherwise(
        ceil_div(100 * completed.cast("decimal(19, 0)"), total) - adjustment
    )


def get_resume_point(
    stored: DataFrame, start_from_zero: bool, lookback_start: Column
) -> DataFrame:
    """Return the start indexes for ingestion (``start_id``) and gap repair (``gap_floor``).

    A store resumes at its highest index and is repaired from its lowest. An empty store starts at
    ``lookback_start``. ``start_from_zero`` sets the floor, and an empty store's start, to 0.
    ``first_new`` is the first index at or after ``start_id`` that is not in the store.
    """
    default_start = F.lit(0) if start_from_zero else lookback_start
    gap_floor = (
        default_start
        if start_from_zero
        else F.coalesce("lowest_request", default_start)
    )
    return compute_store_stats(stored).select(
        F.coalesce("highest_request", default_start).alias("start_id"),
        gap_floor.cast("long").alias("gap_floor"),
        F.coalesce(F.col("highest_request") + 1, default_start).alias("first_new"),
    )
