"""Maintenance jobs for a store and its derived tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from offerbook.analytics.activity import daily_summary, with_request_day
from offerbook.functions.numbers import build_range_filter
from offerbook.functions.times import DAY, day_number, utc_date
from offerbook.operators.fetches import repair_attempts, repair_passes
from offerbook.operators.gaps import gap_ranges
from offerbook.schemas import (
    INT,
    LONG,
    REQUEST_ID_SCHEMA,
    REQUESTS_SCHEMA,
    TEXT,
    build_schema,
)
from offerbook.scratch import materialize
from offerbook.sources.folders import Folder
from offerbook.sources.tables import KeyedTable, Table

MERGED_STORE_SCHEMA = build_schema(REQUESTS_SCHEMA, origin=TEXT, restored=BooleanType())
UPDATED_STORE_SCHEMA = build_schema(REQUESTS_SCHEMA, status_read_at=LONG)
STORE_BY_DAY_SCHEMA = build_schema(REQUESTS_SCHEMA, utc_day=DateType())
DAILY_SUMMARY_SCHEMA = build_schema(
    utc_day=DateType(), requests=LONG, active_nodes=LONG, added=LONG
)
RECOVERED_IDS_SCHEMA = build_schema(REQUEST_ID_SCHEMA, round_no=INT)

_MAX_DAY_RANGES = 64


class CopyMismatchError(RuntimeError):
    """Raised when a rewritten table's row count or checksum does not match its source."""


def partition_store_by_day(
    stored: DataFrame, base_dir: str, name: str = "by_day"
) -> DataFrame:
    """Publish the store as ``base_dir/name/utc_day=...`` and return a manifest of the partitions.

    The new copy replaces the previous one only after its row count and checksum match the store's.
    """
    spark = stored.sparkSession
    # Rebalancing writes one file for a small partition and splits a large one across tasks.
    by_day_df = stored.withColumn("utc_day", utc_date(F.col("createdAt"))).hint(
        "rebalance", "utc_day"
    )
    with Folder(spark, base_dir).edition(name) as path:
        by_day_df.write.partitionBy("utc_day").parquet(path)
        manifest = materialize(
            _build_manifest(spark.read.schema(STORE_BY_DAY_SCHEMA).parquet(path))
        )
        actual = manifest.agg(F.sum("row_count"), F.sum("checksum")).first()
        expected = stored.agg(F.sum(F.lit(1)), _checksum()).first()
        if tuple(actual) != tuple(expected):
            raise CopyMismatchError(
                f"rows and checksum are {(*actual,)}, not {(*expected,)}"
            )
    return manifest.drop("checksum")


def refresh_daily_summary(summary: KeyedTable, store: Table) -> None:
    """Incrementally refresh the daily summary, rewriting only the days with new rows.

    ``added`` counts the requests that arrived after the summary was first built.
    """

    def build_initial_summary(stored: DataFrame) -> DataFrame:
        return daily_summary(stored).withColumn("added", F.lit(0))

    def recompute_affected_days(new_df: DataFrame) -> DataFrame:
        new_counts = (
            with_request_day(new_df).groupBy("utc_day").agg(F.count("*").alias("added"))
        )
        prev_counts = summary.read(matching=new_counts).select(*new_counts.columns)
        added_counts = (
            new_counts.union(prev_counts)
            .groupBy("utc_day")
            .agg(F.sum("added").alias("added"))
        )
        return daily_summary(store.read().filter(_build_day_filter(new_df))).join(
            added_counts, "utc_day"
        )

    summary.follow(store, build_initial_summary, recompute_affected_days)


def backfill_until_stable(
    recovered: Table, still_missing: Table, stored: DataFrame, calls: DataFrame
) -> DataFrame:
    """Replay the logged fetches against a store's gaps in passes, until none are left to retry.

    Writes the recovered IDs with their pass number and the remaining gaps as ranges, and returns
    per-pass metrics.
    """
    attempts = materialize(repair_attempts(stored, calls))
    recovered_df = attempts.filter("recovered")
    recovered.replace(
        recovered_df.select("dpRequestId", F.col("tries").alias("round_no"))
    )
    still_missing.replace(
        gap_ranges(
            stored.select("dpRequestId").union(recovered_df.select("dpRequestId"))
        )
    )
    return repair_passes(stored, attempts)


def _build_manifest(by_day_df: DataFrame) -> DataFrame:
    return by_day_df.groupBy("utc_day").agg(
        F.count("*").alias("row_count"),
        F.min("dpRequestId").alias("lowest_request"),
        F.max("dpRequestId").alias("highest_request"),
        F.max("local_created_at").alias("last_stored_at"),
        _checksum().alias("checksum"),
    )


def _checksum() -> Column:
    return F.sum(F.xxhash64(*REQUESTS_SCHEMA.names).cast("decimal(38, 0)"))


def _build_day_filter(requests: DataFrame) -> Column:
    """Build a filter for the days in ``requests``; 32-bit timestamps allow fewer than 50,000."""
    created_at = F.col("createdAt")
    days = (
        with_request_day(requests).agg(F.collect_set(day_number(created_at))).first()[0]
    )
    time_ranges = [(day * DAY, (day + 1) * DAY - 1) for day in days]
    return build_range_filter(created_at, time_ranges, _MAX_DAY_RANGES) & day_number(
        created_at
    ).isin(days)
