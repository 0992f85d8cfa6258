"""Queries that run the main sync job and its individual stages."""

from pyspark.sql import DataFrame, SparkSession

from offerbook.plans import refresh
from offerbook.plans.sync import Sync, SyncSettings
from offerbook.queries import fragments as sql
from offerbook.queries.setting import (
    REPORT_TIME,
    SYNC_TIME,
    load_archived_ledger,
    create_empty_site,
    create_table,
    create_site_from_datasets,
    create_table_from_dataset,
)
from offerbook.schemas import ID_RANGES_SCHEMA
from offerbook.sources.datasets import read_dataset
from offerbook.sources.ledger import ArchivedLedger
from offerbook.sources.reports import read_report
from offerbook.sources.tables import Table

_NO_LOOKBACK = SyncSettings(hours_back=None)
_LOWEST_STORED = "(SELECT min(dpRequestId) FROM dp_requests)"
_HIGHEST_STORED = "(SELECT max(dpRequestId) FROM dp_requests)"


def refresh_report(
    spark: SparkSession, data_dir: str, as_of: int = SYNC_TIME
) -> DataFrame:
    """Sync and backfill the store, refresh the node table, and return the written report."""
    site = create_site_from_datasets(spark, data_dir)
    ledger = load_archived_ledger(spark, data_dir)
    result = refresh.refresh_report(site, ledger, as_of, _NO_LOOKBACK)
    return read_report(spark, result.report_path)


REFRESH_REPORT_SQL = sql.select_report(
    sql.union_new_requests(sql.select_ledger_from(_LOWEST_STORED, SYNC_TIME)), SYNC_TIME
)


def first_run_lookback(
    spark: SparkSession,
    data_dir: str,
    as_of: int = SYNC_TIME,
    settings: SyncSettings = SyncSettings(),
) -> DataFrame:
    """Load roughly the last day of the ledger into an empty store and return the report."""
    ledger = ArchivedLedger(
        read_dataset(spark, data_dir, "ledger_requests"),
        read_dataset(spark, data_dir, "chain_heads"),
    )
    result = refresh.refresh_report(create_empty_site(spark), ledger, as_of, settings)
    return read_report(spark, result.report_path)


FIRST_RUN_LOOKBACK_SQL = sql.select_report(
    sql.select_ledger_from(sql.LOOKBACK_START, SYNC_TIME), SYNC_TIME
)


def first_run_from_zero(
    spark: SparkSession, data_dir: str, as_of: int = SYNC_TIME
) -> DataFrame:
    """Load the full ledger into an empty store, write the report, and return the node table."""
    site = create_empty_site(spark)
    ledger = load_archived_ledger(spark, data_dir)
    refresh.refresh_report(site, ledger, as_of, SyncSettings(start_from_zero=True))
    return site.nodes.read()


FIRST_RUN_FROM_ZERO_SQL = (
    f"SELECT * FROM {sql.rollup(sql.select_ledger_from('0', SYNC_TIME))}"
)


def export_report(
    spark: SparkSession, data_dir: str, as_of: int = REPORT_TIME
) -> DataFrame:
    """Refresh the node table without syncing and return the written report."""
    result = refresh.export_report(create_site_from_datasets(spark, data_dir), as_of)
    return read_report(spark, result.report_path)


EXPORT_REPORT_SQL = sql.select_report("dp_requests", REPORT_TIME)


def upsert_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new rollup of the store into the node table and return the updated table."""
    site = create_site_from_datasets(spark, data_dir)
    refresh.upsert_nodes(site)
    return site.nodes.read()


UPSERT_NODES_SQL = f"""
    SELECT * FROM {sql.rollup("dp_requests")}
    UNION ALL
    SELECT * REPLACE (lower(dproc) AS dproc) FROM dp_unique_requests
    WHERE lower(dproc) NOT IN (SELECT lower(dproc) FROM dp_requests)
    QUALIFY row_number() OVER (PARTITION BY lower(dproc) ORDER BY id DESC) = 1"""


def incremental_sync(
    spark: SparkSession, data_dir: str, as_of: int = SYNC_TIME
) -> DataFrame:
    """Append ledger records above the highest stored request ID and return the store."""
    store = create_table_from_dataset(spark, data_dir, "dp_requests")
    Sync(
        store, load_archived_ledger(spark, data_dir), as_of, _NO_LOOKBACK
    ).incremental_sync()
    return store.read()


INCREMENTAL_SYNC_SQL = f"""
    SELECT * FROM {sql.union_new_requests(sql.select_ledger_from(_HIGHEST_STORED, SYNC_TIME))}"""


def backfill_gaps(
    spark: SparkSession, data_dir: str, as_of: int = SYNC_TIME
) -> DataFrame:
    """Backfill ID gaps from the ledger, record any that remain, and return the appended rows."""
    store = create_table_from_dataset(spark, data_dir, "dp_requests")
    remaining_gaps = create_table(spark, "still_missing", ID_RANGES_SCHEMA)
    Sync(store, load_archived_ledger(spark, data_dir), as_of).backfill_gaps(
        remaining_gaps
    )
    return store.read_appended()


BACKFILL_GAPS_SQL = f"""
    SELECT * FROM {sql.select_ledger_from("0", SYNC_TIME)} WHERE dpRequestId IN {sql.GAPS}"""


def sync_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    as_of: int = SYNC_TIME,
    pause_seconds: int = 3600,
) -> DataFrame:
    """Interrupt a sync after its first non-empty commit, resume it, and return the store."""
    store = create_table_from_dataset(spark, data_dir, "dp_requests")
    ledger = load_archived_ledger(spark, data_dir)
    settings = SyncSettings(hours_back=None, commits=2)
    for commit in Sync(store, ledger, as_of, settings).commits():
        if commit.added:
            break
    reopened_store = Table(spark, store.folder.path, store.schema)
    Sync(reopened_store, ledger, as_of + pause_seconds, settings).catch_up()
    return reopened_store.read()


def sync_narrow_store(
    spark: SparkSession, data_dir: str, as_of: int = SYNC_TIME
) -> DataFrame:
    """Sync and backfill the narrow-typed mirror, clipping out-of-range values, and return it."""
    store = create_table_from_dataset(spark, data_dir, "mirror_requests")
    ledger = load_archived_ledger(spark, data_dir)
    Sync(store, ledger, as_of, SyncSettings(hours_back=None, narrow=True)).catch_up()
    return store.read()


_CLIPPED_LEDGER = f"""(
    SELECT * REPLACE (least(duration, 255) AS duration, least(status, 255) AS status,
                      least(createdAt, 2147483647) AS createdAt)
    FROM {sql.select_ledger_from("(SELECT min(dpRequestId) FROM mirror_requests)", SYNC_TIME)})"""
SYNC_NARROW_STORE_SQL = (
    f"SELECT * FROM {sql.union_new_requests(_CLIPPED_LEDGER, 'mirror_requests')}"
)
