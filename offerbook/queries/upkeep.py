"""Maintenance queries that audit, merge, partition and archive request stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerbook.operators import reconcile
from offerbook.plans import refresh, upkeep
from offerbook.plans.ingest import append_new_requests
from offerbook.queries import fragments as sql
from offerbook.queries.setting import (
    ARCHIVE_CUTOFF,
    create_keyed_table,
    create_empty_site,
    create_table,
    read_stored_requests,
    create_table_from_dataset,
)
from offerbook.scratch import new_scratch_path
from offerbook.sources.datasets import get_dataset_path, read_dataset


def audit_store_against_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store/ledger discrepancies: missing rows, mismatched fields and stale statuses."""
    ledger_df = read_dataset(spark, data_dir, "ledger_requests")
    return reconcile.audit_store(read_stored_requests(spark, data_dir), ledger_df)


_FIXED_FIELDS = f"(lower(dproc), {sql.OFFER_COLUMNS_SQL}, createdAt)"
AUDIT_STORE_AGAINST_LEDGER_SQL = f"""
    SELECT dpRequestId,
           CASE WHEN kept.status IS NULL THEN 'not_stored'
                WHEN truth.status IS NULL THEN 'not_in_ledger'
                WHEN kept.fields <> truth.fields THEN 'differs'
                WHEN kept.status <> truth.status THEN 'stale_status' END AS finding,
           kept.status AS stored_status, truth.status AS ledger_status
    FROM (SELECT dpRequestId, status, {_FIXED_FIELDS} AS fields FROM dp_requests) kept
    FULL JOIN (SELECT dpRequestId, status, {_FIXED_FIELDS} AS fields FROM ledger_requests) truth
    USING (dpRequestId)
    WHERE finding IS NOT NULL"""


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main store with the narrow-typed mirror in buckets of 1,000 request IDs."""
    mirror_df = read_dataset(spark, data_dir, "mirror_requests")
    return reconcile.reconcile_stores(read_stored_requests(spark, data_dir), mirror_df)


RECONCILE_STORES_SQL = f"""
    WITH main AS (
        SELECT dpRequestId, status, {_FIXED_FIELDS} AS fields,
               (lower(dproc), cpuRequest, memoryRequest, storageRequest, bandwidthRequest,
                least(duration, 255), minPrice, least(createdAt, 2147483647)) AS capped
        FROM dp_requests),
    mirror AS (SELECT dpRequestId, status, {_FIXED_FIELDS} AS fields FROM mirror_requests),
    classed AS (
        SELECT dpRequestId // 1000 * 1000 AS range_start,
               CASE WHEN mirror.status IS NULL THEN 1
                    WHEN main.status IS NULL THEN 2
                    WHEN main.fields = mirror.fields AND main.status = mirror.status THEN 3
                    WHEN capped = mirror.fields AND least(main.status, 255) = mirror.status THEN 4
                    WHEN capped = mirror.fields THEN 5
                    ELSE 6 END AS class
        FROM main FULL JOIN mirror USING (dpRequestId))
    SELECT range_start,
           count(*) FILTER (class = 1) AS only_main, count(*) FILTER (class = 2) AS only_mirror,
           count(*) FILTER (class = 3) AS same, count(*) FILTER (class = 4) AS clipped,
           count(*) FILTER (class = 5) AS status_differs,
           count(*) FILTER (class = 6) AS other_differs
    FROM classed GROUP BY range_start"""


def merge_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both stores into one table, restoring clipped values from the ledger, and return it."""
    dataset_names = ("dp_requests", "mirror_requests", "ledger_requests")
    main_df, mirror_df, ledger_df = (
        read_dataset(spark, data_dir, name) for name in dataset_names
    )
    merged_table = create_table(spark, "merged_requests", upkeep.MERGED_STORE_SCHEMA)
    merged_table.replace(reconcile.merge_stores(main_df, mirror_df, ledger_df))
    return merged_table.read()


MERGE_STORES_SQL = f"""
    SELECT *, 'main' AS origin, false AS restored FROM {sql.STORED_REQUESTS}
    UNION ALL
    SELECT m.* REPLACE (
               lower(m.dproc) AS dproc,
               if(m.duration = 255, greatest(m.duration, l.duration), m.duration) AS duration,
               if(m.status = 255, greatest(m.status, l.status), m.status) AS status,
               if(m.createdAt = 2147483647, greatest(m.createdAt, l.createdAt), m.createdAt)
                   AS createdAt),
           'mirror',
           coalesce(m.duration = 255 AND l.duration > 255 OR m.status = 255 AND l.status > 255
                    OR m.createdAt = 2147483647 AND l.createdAt > 2147483647, false)
    FROM {sql.select_new_requests("mirror_requests")} m LEFT JOIN ledger_requests l USING (dpRequestId)"""


def merge_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store with each request's latest status from the feed and return it."""
    store = create_table(spark, "dp_requests", upkeep.UPDATED_STORE_SCHEMA)
    store.adopt(get_dataset_path(data_dir, "dp_requests"))
    feed_df = read_dataset(spark, data_dir, "request_feed")
    store.replace(reconcile.merge_status_updates(store.read(), feed_df))
    return store.read()


MERGE_STATUS_UPDATES_SQL = """
    SELECT kept.* REPLACE (coalesce(feed.status, kept.status) AS status),
           coalesce(feed.local_created_at, kept.local_created_at) AS status_read_at
    FROM dp_requests kept LEFT JOIN request_feed feed
        ON feed.dpRequestId = kept.dpRequestId AND feed.status >= 0
        AND feed.local_created_at > kept.local_created_at
    QUALIFY row_number() OVER (
        PARTITION BY kept.dpRequestId ORDER BY feed.local_created_at DESC, feed.status DESC) = 1"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean duration of status transitions between consecutive feed records."""
    return reconcile.status_transitions(read_dataset(spark, data_dir, "request_feed"))


STATUS_TRANSITIONS_SQL = """
    SELECT from_status, to_status, count(*) AS pairs, count(DISTINCT dpRequestId) AS requests,
           avg(seconds) AS mean_seconds
    FROM (
        SELECT dpRequestId, max(status) AS from_status, lead(max(status)) OVER later AS to_status,
               lead(local_created_at) OVER later - local_created_at AS seconds
        FROM request_feed WHERE dpRequestId IS NOT NULL AND status IS NOT NULL
        GROUP BY dpRequestId, local_created_at
        WINDOW later AS (PARTITION BY dpRequestId ORDER BY local_created_at))
    WHERE to_status IS NOT NULL GROUP BY ALL"""


def partition_store_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store partitioned by day, validate the copy, and return its manifest."""
    stored_df = read_stored_requests(spark, data_dir)
    return upkeep.partition_store_by_day(stored_df, new_scratch_path(spark, "store"))


PARTITION_STORE_BY_DAY_SQL = f"""
    SELECT {sql.epoch_to_date("createdAt")} AS utc_day, count(*) AS row_count,
           min(dpRequestId) AS lowest_request, max(dpRequestId) AS highest_request,
           max(local_created_at) AS last_stored_at
    FROM dp_requests GROUP BY ALL"""


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary, ingest the feed, refresh the affected days, and return all days."""
    store = create_table_from_dataset(spark, data_dir, "dp_requests")
    summary_table = create_keyed_table(
        spark, "daily_summary", upkeep.DAILY_SUMMARY_SCHEMA, ["utc_day"]
    )
    upkeep.refresh_daily_summary(summary_table, store)
    append_new_requests(store, read_dataset(spark, data_dir, "request_feed"))
    upkeep.refresh_daily_summary(summary_table, store)
    return summary_table.read()


REFRESH_DAILY_SUMMARY_SQL = f"""
    SELECT utc_day, count(*) AS requests, count(DISTINCT lower(dproc)) AS active_nodes,
           count(*) FILTER (dpRequestId NOT IN (SELECT dpRequestId FROM dp_requests)) AS added
    FROM {sql.with_day_and_week(sql.union_new_requests(sql.deduplicate_by_first_arrival(sql.CONFORMED_FEED)))}
    GROUP BY utc_day"""


def archive_old_requests(
    spark: SparkSession, data_dir: str, cutoff: int = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive old requests and return the node table with its all-time aggregates."""
    site = create_empty_site(spark)
    site.store.adopt(get_dataset_path(data_dir, "dp_requests"))
    refresh.archive_old_requests(site, cutoff)
    nodes_df = site.nodes.read()
    archive_rollup_df = site.archive.rollup.read()
    counts_df = archive_rollup_df.select(
        "dproc", F.col("nodes_count").alias("archived_requests")
    )
    return (
        nodes_df.join(counts_df, "dproc", "left")
        .fillna(0)
        .select(*nodes_df.columns, "archived_requests")
    )


ARCHIVE_OLD_REQUESTS_SQL = f"""
    SELECT * FROM {sql.rollup("dp_requests")} JOIN (
        SELECT dproc, count(*) FILTER (dpRequestId < (
                   SELECT coalesce(min(dpRequestId) FILTER (createdAt >= {ARCHIVE_CUTOFF}),
                                   max(dpRequestId))
                   FROM dp_requests)) AS archived_requests
        FROM {sql.STORED_REQUESTS} GROUP BY dproc) USING (dproc)"""
