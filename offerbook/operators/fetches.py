"""Analyze the fetcher's call log. A fetch consists of all calls for one index in one run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerbook.functions.records import MAX_RETRIES, is_aborted, node
from offerbook.operators.gaps import gap_count
from offerbook.operators.idsets import (
    get_id_range,
    filter_new_records,
    filter_by_id_range,
)
from offerbook.operators.ordering import with_preceding_aggregates
from offerbook.operators.skew import salted_join
from offerbook.schemas import NUMERIC_COLUMNS
from offerbook.scratch import materialize


def fetch_outcomes(calls: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Return each fetch's outcome under the retry policy, with its attempt count and last error.

    The outcome is ``ok``, ``failed`` on a non-retryable error, ``exhausted`` at the retry limit,
    or ``interrupted`` if the log ends before then. Calls after the final attempt are ignored.
    """
    fetch_window = Window.partitionBy("dpRequestId", "run_no")
    attempts = F.col("attempts")
    error = F.col("error")
    terminal_attempt = F.min(F.when(~is_aborted(error), attempts)).over(fetch_window)
    outcome = (
        F.when(error.isNull(), "ok")
        .when(~is_aborted(error), "failed")
        .when(attempts > max_retries, "exhausted")
        .otherwise("interrupted")
    )
    # Spark applies the row number limit before the shuffle, which bounds skew from runaway retries.
    return (
        calls.select("dpRequestId", "run_no", "call_id", "error")
        .distinct()
        .withColumn("attempts", F.row_number().over(fetch_window.orderBy("call_id")))
        .filter(attempts <= max_retries + 1)
        .withColumn(
            "last_taken",
            F.coalesce(terminal_attempt, F.max(attempts).over(fetch_window)),
        )
        .filter(attempts == F.col("last_taken"))
        .select("dpRequestId", "run_no", outcome.alias("outcome"), attempts, error)
    )


def live_outcomes(fetched_df: DataFrame) -> DataFrame:
    """Build a sync's fetch log: each fetch is ``ok`` with its record, ``exhausted`` or ``failed``."""
    error = F.col("error")
    outcome = (
        F.when(error.isNull(), "ok")
        .when(is_aborted(error), "exhausted")
        .otherwise("failed")
    )
    return fetched_df.select(
        "dpRequestId",
        outcome.alias("outcome"),
        "attempts",
        error,
        node(),
        *NUMERIC_COLUMNS
    )


def gap_causes(stored: DataFrame, calls: DataFrame) -> DataFrame:
    """Count the store's gaps, and the calls made for them, by failure cause in the call log."""
    classified_df = (
        filter_new_records(
            filter_by_id_range(calls, get_id_range(stored)),
            stored,
            per_id=_classify_failure_causes,
        )
        .groupBy("cause")
        .agg(F.count("*").alias("gaps"), F.sum("calls").alias("calls"))
    )
    # Count every gap as never called, then subtract those that have a logged cause.
    never_called = F.lit("never_called")
    zero_calls = F.lit(0).cast("long")
    baseline_df = stored.sparkSession.range(1).select(
        never_called, gap_count(stored), zero_calls
    )
    adjustments_df = classified_df.select(
        F.stack(
            F.lit(2), "cause", "gaps", "calls", never_called, -F.col("gaps"), zero_calls
        )
    )
    return (
        baseline_df.union(adjustments_df)
        .toDF("cause", "gaps", "calls")
        .groupBy("cause")
        .agg(F.sum("gaps").alias("gaps"), F.sum("calls").alias("calls"))
        .filter(F.col("gaps") > 0)
    )


def repair_attempts(stored: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each logged gap's ``tries`` up to its first success, and whether it was recovered."""
    return filter_new_records(
        filter_by_id_range(calls, get_id_range(stored)), stored, per_id=_count_attempts
    )


def repair_passes(stored: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute per-pass statistics for a repair that tries every open gap once per pass.

    A gap with ``n`` tries in `repair_attempts` is included in the first ``n`` passes, so any
    number of passes can be derived from a single histogram.
    """
    histogram_df = attempts.groupBy(F.col("tries").alias("round_no")).agg(
        F.count("*").alias("ended"), F.count_if("recovered").alias("recovered")
    )
    num_passes, num_attempted_gaps = attempts.agg(F.max("tries"), F.count("*")).first()
    passes_df = attempts.sparkSession.range(1, (num_passes or 0) + 1).toDF("round_no")
    cumulative_df = with_preceding_aggregates(
        passes_df.join(histogram_df, "round_no", "left").fillna(0),
        ["round_no"],
        sums={"ended_before": "ended", "recovered_before": "recovered"},
    )
    return cumulative_df.select(
        F.col("round_no").cast("int"),
        (num_attempted_gaps - F.col("ended_before")).alias("tried"),
        "recovered",
        (gap_count(stored) - F.col("recovered_before") - F.col("recovered")).alias(
            "remaining"
        ),
    )


def _classify_failure_causes(calls: DataFrame) -> DataFrame:
    error = F.col("error")
    cause = (
        F.when(F.bool_or("succeeded"), "fetched_not_stored")
        .when(F.max_by("aborted", "call_id"), "aborted")
        .otherwise("failed")
    )
    return (
        calls.withColumns({"succeeded": error.isNull(), "aborted": is_aborted(error)})
        .select("dpRequestId", "call_id", "succeeded", "aborted")
        .distinct()
        .groupBy("dpRequestId")
        .agg(cause.alias("cause"), F.count("*").alias("calls"))
    )


def _count_attempts(calls: DataFrame) -> DataFrame:
    succeeded = (F.col("outcome") == "ok").alias("succeeded")
    fetches_df = materialize(
        fetch_outcomes(calls).select("dpRequestId", "run_no", succeeded)
    )
    first_success_df = fetches_df.groupBy("dpRequestId").agg(
        F.min(F.when(F.col("succeeded"), F.col("run_no"))).alias("closing_run")
    )
    return (
        salted_join(fetches_df, first_success_df, ["dpRequestId"], spread_by="run_no")
        .filter(
            F.col("closing_run").isNull() | (F.col("run_no") <= F.col("closing_run"))
        )
        .groupBy("dpRequestId")
        .agg(F.count("*").alias("tries"), F.bool_or("succeeded").alias("recovered"))
    )
