"""Queries that read the ledger and compare a store against it."""

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerbook.operators import chain, lookups, progress
from offerbook.operators.idsets import get_id_range
from offerbook.queries import fragments as sql
from offerbook.queries.setting import load_archived_ledger, read_stored_requests
from offerbook.schemas import REQUESTS_SCHEMA
from offerbook.sources.datasets import read_dataset
from offerbook.sources.tables import create_empty_df


def request_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ledger records from the store's resume point (inclusive) to the ledger head."""
    ledger = load_archived_ledger(spark, data_dir)
    id_range = get_id_range(read_stored_requests(spark, data_dir))
    return ledger.read(ledger.span_from(id_range[-1] if id_range else 0))


REQUEST_RANGE_SCAN_SQL = """
    SELECT * EXCLUDE (block_number) FROM ledger_requests
    WHERE dpRequestId >= (SELECT coalesce(max(dpRequestId), 0) FROM dp_requests)"""


def request_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger record for each distinct request ID that users looked up."""
    lookups_df = read_dataset(spark, data_dir, "id_lookups")
    return lookups.request_lookup(
        read_dataset(spark, data_dir, "ledger_requests"),
        lookups_df.select(F.col("wanted_id").alias("dpRequestId")),
    )


REQUEST_LOOKUP_SQL = """
    SELECT * EXCLUDE (block_number) FROM ledger_requests
    WHERE dpRequestId IN (SELECT wanted_id FROM id_lookups)"""


def request_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user lookup, return the requested ``id`` if it exists in the store, otherwise 0."""
    lookups_df = read_dataset(spark, data_dir, "id_lookups")
    return lookups.request_exists(lookups_df, read_stored_requests(spark, data_dir))


REQUEST_EXISTS_SQL = """
    SELECT lookup_no, wanted_id, coalesce(id, 0) AS found_id
    FROM id_lookups LEFT JOIN dp_requests ON id = wanted_id"""


def count_as_of_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger's records as of each polled block."""
    return chain.count_as_of_block(
        read_dataset(spark, data_dir, "chain_heads"),
        read_dataset(spark, data_dir, "ledger_requests"),
    )


_LEDGER_LENGTHS = """(
    SELECT block_number AS block, CAST(sum(count(*)) OVER (ORDER BY block_number) AS BIGINT) AS n
    FROM ledger_requests GROUP BY block_number)"""
COUNT_AS_OF_BLOCK_SQL = f"""
    SELECT poll_id, block_number, coalesce(n, 0) AS ledger_length
    FROM (SELECT *, coalesce(nullif(block_number, 0), 9223372036854775807) AS asked
          FROM chain_heads)
    ASOF LEFT JOIN {_LEDGER_LENGTHS} ON asked >= block"""


def lookback_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records an initial sync at each poll time would miss or read unnecessarily."""
    return chain.lookback_calibration(
        read_dataset(spark, data_dir, "chain_heads"),
        read_dataset(spark, data_dir, "ledger_requests"),
    )


LOOKBACK_CALIBRATION_SQL = f"""
    WITH polls AS (SELECT * FROM chain_heads WHERE block_number > 0),
    earlier AS (
        SELECT polled_at + 86400 AS usable_from, arg_max(block_number, poll_id) AS true_block
        FROM polls GROUP BY polled_at),
    compared AS (
        SELECT poll_id, block_number - 13292 AS assumed_block, true_block
        FROM polls ASOF JOIN earlier ON polled_at >= usable_from)
    SELECT compared.*, coalesce(assumed.n, 0) - coalesce(actual.n, 0) AS missed_records
    FROM compared
    ASOF LEFT JOIN {_LEDGER_LENGTHS} assumed ON assumed_block >= assumed.block
    ASOF LEFT JOIN {_LEDGER_LENGTHS} actual ON true_block >= actual.block"""


def resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync and backfill start IDs for populated and empty stores in both start modes."""
    lookback_start = chain.lookback_start(
        read_dataset(spark, data_dir, "ledger_requests"),
        read_dataset(spark, data_dir, "chain_heads"),
        chain.lookback_blocks(),
    )
    stores = {
        "kept": read_stored_requests(spark, data_dir),
        "empty": create_empty_df(spark, REQUESTS_SCHEMA),
    }
    scenario_dfs = [
        progress.get_resume_point(stores[state], from_zero, lookback_start).select(
            F.lit(state).alias("store_state"),
            F.lit(from_zero).alias("start_from_zero"),
            "*",
        )
        for state, from_zero in product(stores, (True, False))
    ]
    return reduce(DataFrame.union, scenario_dfs).drop("first_new")


RESUME_POINT_SQL = f"""
    WITH stores AS (
        SELECT 'kept' AS store_state, min(dpRequestId) AS lowest, max(dpRequestId) AS highest
        FROM dp_requests
        UNION ALL SELECT 'empty', NULL, NULL)
    SELECT store_state, true AS start_from_zero, coalesce(highest, 0) AS start_id,
           CAST(0 AS BIGINT) AS gap_floor
    FROM stores
    UNION ALL
    SELECT store_state, false, coalesce(highest, {sql.LOOKBACK_START}),
           coalesce(lowest, {sql.LOOKBACK_START})
    FROM stores"""


def sync_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync progress of the main store and the mirror as a percentage of the ledger."""
    ledger_length = (
        read_dataset(spark, data_dir, "ledger_requests").agg(F.count("*")).scalar()
    )
    main_df, mirror_df = (
        progress.compute_sync_progress(
            read_dataset(spark, data_dir, name), ledger_length
        ).select(F.lit(name).alias("store_name"), "*")
        for name in ("dp_requests", "mirror_requests")
    )
    return main_df.union(mirror_df)


SYNC_PROGRESS_SQL = """
    WITH stores AS (
        SELECT 'dp_requests' AS store_name, greatest(count(*), max(dpRequestId)) AS done
        FROM dp_requests
        UNION ALL
        SELECT 'mirror_requests', greatest(count(*), max(dpRequestId)) FROM mirror_requests)
    SELECT store_name, ledger_length, done,
           CASE WHEN done = 0 OR ledger_length = 0 THEN 0
                ELSE (100 * done + ledger_length - 1) // ledger_length
                     - CAST(ledger_length - done >= 1000 AS BIGINT) END AS percent_done
    FROM (SELECT *, (SELECT count(*) FROM ledger_requests) AS ledger_length FROM stores)"""


def date_undated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing request creation times from block numbers."""
    input_dfs = (
        read_dataset(spark, data_dir, name)
        for name in ("ledger_requests", "chain_heads")
    )
    return chain.date_undated_requests(*input_dfs)


DATE_UNDATED_REQUESTS_SQL = """
    WITH anchors AS (
        SELECT block_number AS block, coalesce(min(createdAt), min(block_time)) AS time
        FROM (SELECT block_number, createdAt FROM ledger_requests WHERE createdAt <> 0
              UNION ALL BY NAME
              SELECT block_number, block_time FROM chain_heads
              WHERE block_number > 0 AND block_time > 0)
        GROUP BY block),
    placed AS (
        SELECT dpRequestId, lower(dproc) AS dproc, block_number, low.block AS block_before,
               high.block AS block_after, coalesce(low.time, high.time) AS base,
               CAST(high.time - low.time AS HUGEINT) * (block_number - low.block) AS rise,
               nullif(high.block - low.block, 0) AS run
        FROM (SELECT * FROM ledger_requests WHERE createdAt = 0)
        ASOF LEFT JOIN anchors low ON block_number >= low.block
        ASOF LEFT JOIN anchors high ON block_number <= high.block)
    SELECT * EXCLUDE (base, rise, run),
           CAST(base + coalesce((rise - (rise % run + run) % run) // run, 0) AS BIGINT)
               AS estimated_at
    FROM placed"""
