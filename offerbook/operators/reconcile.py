"""Reconcile and merge requests across stores, the ledger and status update feeds."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerbook.functions.numbers import floor_to_multiple
from offerbook.functions.records import node
from offerbook.operators.bitsets import split_by_bitset
from offerbook.operators.idsets import filter_new_records
from offerbook.operators.ordering import with_previous_value
from offerbook.schemas import NARROW_RANGES, OFFER_COLUMNS, REQUESTS_SCHEMA, SOURCE_BITS

# Upper bounds of the columns whose source values can overflow a narrow store's column types.
CLIP_LIMITS = {
    name: max_value
    for name, (_, max_value) in NARROW_RANGES.items()
    if max_value < 2 ** SOURCE_BITS[name] - 1
}
COMPARISON_CATEGORIES = (
    "only_main",
    "only_mirror",
    "same",
    "clipped",
    "status_differs",
    "other_differs",
)


def audit_store(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one ``finding`` per request ID on which the store and the ledger disagree."""

    def select_comparison_columns(df: DataFrame, prefix: str) -> DataFrame:
        status = F.col("status").alias(f"{prefix}_status")
        return df.select("dpRequestId", _hash_row().alias(f"{prefix}_digest"), status)

    finding = (
        F.when(F.col("stored_digest").isNull(), "not_stored")
        .when(F.col("ledger_digest").isNull(), "not_in_ledger")
        .when(F.col("stored_digest") != F.col("ledger_digest"), "differs")
        .when(F.col("stored_status") != F.col("ledger_status"), "stale_status")
    )
    return (
        select_comparison_columns(stored, "stored")
        .join(select_comparison_columns(ledger, "ledger"), "dpRequestId", "full")
        .select(
            "dpRequestId", finding.alias("finding"), "stored_status", "ledger_status"
        )
        .dropna(subset=["finding"])
    )


def reconcile_stores(
    main: DataFrame, mirror: DataFrame, range_size: int = 1000
) -> DataFrame:
    """Compare a full-width store with a narrow mirror and count each category per ID range."""
    clipped_cols = {
        name: F.least(name, F.lit(max_value)) for name, max_value in CLIP_LIMITS.items()
    }
    main_digests = main.select(
        "dpRequestId",
        _hash_row().alias("digest"),
        "status",
        _hash_row(clipped_cols).alias("capped_digest"),
        clipped_cols["status"].alias("capped_status"),
    )
    mirror_digests = mirror.select(
        "dpRequestId",
        _hash_row().alias("mirror_digest"),
        F.col("status").alias("mirror_status"),
    )
    mirror_digest = F.col("mirror_digest")
    mirror_status = F.col("mirror_status")
    comparison = (
        F.when(mirror_digest.isNull(), "only_main")
        .when(F.col("digest").isNull(), "only_mirror")
        .when(
            (mirror_digest == F.col("digest")) & (mirror_status == F.col("status")),
            "same",
        )
        .when(mirror_digest != F.col("capped_digest"), "other_differs")
        .when(mirror_status == F.col("capped_status"), "clipped")
        .otherwise("status_differs")
    )
    return (
        main_digests.join(mirror_digests, "dpRequestId", "full")
        .withColumn("comparison", comparison)
        .groupBy(
            floor_to_multiple(F.col("dpRequestId"), range_size).alias("range_start")
        )
        .agg(
            *[
                F.count_if(F.col("comparison") == name).alias(name)
                for name in COMPARISON_CATEGORIES
            ]
        )
    )


def merge_stores(main: DataFrame, mirror: DataFrame, ledger: DataFrame) -> DataFrame:
    """Union the main store with mirror-only rows, restoring clipped values from the ledger.

    The main store's rows are not shuffled. Ledger records are shuffled only if they exceed a limit.
    """
    exceeds_limit = reduce(
        or_, [F.col(name) > max_value for name, max_value in CLIP_LIMITS.items()]
    )
    original_values = ledger.filter(exceeds_limit).select(
        "dpRequestId", F.struct(*CLIP_LIMITS).alias("full")
    )
    was_clipped = {
        name: (F.col(name) == max_value) & (F.col(f"full.{name}") > max_value)
        for name, max_value in CLIP_LIMITS.items()
    }
    restored_cols = {
        name: F.when(is_clipped, F.col(f"full.{name}")).otherwise(F.col(name))
        for name, is_clipped in was_clipped.items()
    }
    mirror_only_df = (
        filter_new_records(mirror, main)
        .join(original_values, "dpRequestId", "left")
        .withColumn("restored", reduce(or_, was_clipped.values()).eqNullSafe(True))
        .withColumns({**restored_cols, "origin": F.lit("mirror")})
        .drop("full")
    )
    main_df = main.withColumns({"origin": F.lit("main"), "restored": F.lit(False)})
    return main_df.unionByName(mirror_only_df).withColumn("dproc", node())


def merge_status_updates(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply the latest status read after each row was stored, and set ``status_read_at``.

    ``stored`` may be the output of an earlier merge, in which case stale updates are ignored.
    Rows without an update bypass the join, which avoids shuffling them but costs a second scan.
    """
    was_merged = "status_read_at" in stored.columns
    read_at = F.coalesce(
        "status_read_at" if was_merged else F.lit(None), "local_created_at"
    )
    current_state = F.struct(read_at.alias("local_created_at"), "status")
    valid_updates = feed.filter(
        F.col("dpRequestId").isNotNull() & (F.col("status") >= 0)
    )
    latest_update = F.max(F.struct("local_created_at", "status")).alias("update")
    latest_updates_df = valid_updates.groupBy("dpRequestId").agg(latest_update)
    matched_df, unmatched_df = split_by_bitset(stored, valid_updates, "dpRequestId")
    newer_update = F.when(
        F.col("update.local_created_at") > F.col("local_created_at"), F.col("update")
    )
    merged_state = F.greatest(current_state, newer_update)
    return (
        matched_df.join(latest_updates_df, "dpRequestId", "left")
        .withColumns(
            {
                "status": merged_state["status"],
                "status_read_at": merged_state["local_created_at"],
            }
        )
        .select(*REQUESTS_SCHEMA.names, "status_read_at")
        .union(unmatched_df.select(*REQUESTS_SCHEMA.names, read_at))
    )


def status_transitions(feed: DataFrame) -> DataFrame:
    """Return the count and mean duration of transitions between consecutively observed statuses.

    Rows with the same request ID and second are deduplicated, keeping the highest status.
    """
    observations_df = (
        feed.dropna(subset=["dpRequestId", "status"])
        .groupBy("dpRequestId", "local_created_at")
        .agg(F.max("status").alias("status"))
    )
    observation = F.struct("local_created_at", "status")
    elapsed_seconds = F.col("local_created_at") - F.col("before.local_created_at")
    return (
        with_previous_value(
            observations_df, "dpRequestId", "local_created_at", observation, "before"
        )
        .filter(F.col("before").isNotNull())
        .groupBy(
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("pairs"),
            F.count_distinct("dpRequestId").alias("requests"),
            F.avg(elapsed_seconds).alias("mean_seconds"),
        )
    )


def _hash_row(overrides: dict[str, Column] | None = None) -> Column:
    """Return a 64-bit hash of all fields except the status, so comparisons shuffle less data.

    Digests are only compared for the same request ID, so the probability that a collision hides
    a difference is 2 ** -64, regardless of table size.
    """
    fields = [
        (overrides or {}).get(name, F.col(name))
        for name in (*OFFER_COLUMNS, "createdAt")
    ]
    return F.xxhash64(node(), *fields)
