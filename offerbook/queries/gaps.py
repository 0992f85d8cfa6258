"""Queries that detect, diagnose and backfill gaps in the store."""

from pyspark.sql import DataFrame, SparkSession

from offerbook.operators import fetches, gaps, progress
from offerbook.operators.idsets import get_id_range
from offerbook.plans import upkeep
from offerbook.queries import fragments as sql
from offerbook.queries.ingest import FETCH_OUTCOMES_SQL
from offerbook.queries.setting import create_table, read_stored_requests
from offerbook.schemas import ID_RANGES_SCHEMA
from offerbook.sources.datasets import read_dataset
from offerbook.sql import register_views_and_functions


def store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's ID bounds, row count and missing record count."""
    return progress.compute_store_stats(read_stored_requests(spark, data_dir))


STORE_STATS_SQL = """
    SELECT min(dpRequestId) AS lowest_request, max(dpRequestId) AS highest_request,
           max(id) AS highest_id, count(*) AS row_count,
           coalesce(max(id), 0) - count(*) AS missing_count
    FROM dp_requests"""


def missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records missing between request ID 0 and the highest stored request ID."""
    return progress.missing_count(read_stored_requests(spark, data_dir))


MISSING_COUNT_SQL = (
    "SELECT coalesce(max(id), 0) - count(*) AS missing_count FROM dp_requests"
)


def missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request ID missing within the store's ID range."""
    return gaps.missing_ids(read_stored_requests(spark, data_dir))


MISSING_IDS_SQL = f"SELECT * FROM {sql.GAPS}"


def missing_ids_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the missing IDs, 30 per page, with the current and next cursor for each page."""
    return gaps.gap_pages(read_stored_requests(spark, data_dir))


MISSING_IDS_PAGE_SQL = f"""
    WITH pages AS (
        SELECT page_no, list(dpRequestId ORDER BY dpRequestId) AS gap_ids,
               CAST(count(*) AS INTEGER) AS gap_count, max(dpRequestId) + 1 AS next_cursor
        FROM (SELECT *, (row_number() OVER (ORDER BY dpRequestId) + 29) // 30 AS page_no
              FROM {sql.GAPS})
        GROUP BY page_no)
    SELECT page_no,
           coalesce(lag(next_cursor) OVER (ORDER BY page_no),
                    (SELECT min(dpRequestId) FROM dp_requests)) AS page_cursor,
           gap_ids, gap_count, next_cursor, (SELECT max(id) FROM dp_requests) AS highest_id
    FROM pages"""


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing ID ranges with the adjacent records' creation times, to plan a backfill."""
    return gaps.missing_id_ranges(read_stored_requests(spark, data_dir))


MISSING_ID_RANGES_SQL = f"""
    SELECT holes.*, below.createdAt AS created_before, above.createdAt AS created_after
    FROM {sql.select_gap_ranges("dp_requests")} holes
    JOIN dp_requests below ON below.dpRequestId = first_id - 1
    JOIN dp_requests above ON above.dpRequestId = last_id + 1"""


def gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gaps by cause: never requested, failed, aborted, or fetched but not stored."""
    calls_df = read_dataset(spark, data_dir, "fetch_calls")
    return fetches.gap_causes(read_stored_requests(spark, data_dir), calls_df)


GAP_CAUSES_SQL = f"""
    SELECT cause, count(*) AS gaps, CAST(sum(calls) AS BIGINT) AS calls
    FROM (
        SELECT count(DISTINCT call_id) AS calls,
               CASE WHEN count(call_id) = 0 THEN 'never_called'
                    WHEN bool_or(error IS NULL) THEN 'fetched_not_stored'
                    WHEN contains(arg_max(error, call_id), 'Connection aborted') THEN 'aborted'
                    ELSE 'failed' END AS cause
        FROM {sql.GAPS} LEFT JOIN fetch_calls USING (dpRequestId)
        GROUP BY dpRequestId)
    GROUP BY cause"""


def backfill_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps from the fetch log until no attempts remain, and return one row per round."""
    return upkeep.backfill_until_stable(
        create_table(spark, "recovered", upkeep.RECOVERED_IDS_SCHEMA),
        create_table(spark, "still_missing", ID_RANGES_SCHEMA),
        read_stored_requests(spark, data_dir),
        read_dataset(spark, data_dir, "fetch_calls"),
    )


BACKFILL_UNTIL_STABLE_SQL = f"""
    WITH RECURSIVE turns AS (
        SELECT dpRequestId, outcome = 'ok' AS closed,
               row_number() OVER (PARTITION BY dpRequestId ORDER BY run_no) AS turn
        FROM ({FETCH_OUTCOMES_SQL}) WHERE dpRequestId IN {sql.GAPS}),
    tries AS (
        SELECT * FROM turns WHERE turn = 1
        UNION ALL
        SELECT turns.* FROM tries JOIN turns USING (dpRequestId)
        WHERE NOT tries.closed AND turns.turn = tries.turn + 1)
    SELECT CAST(turn AS INTEGER) AS round_no, count(*) AS tried,
           count(*) FILTER (closed) AS recovered,
           CAST((SELECT count(*) FROM {sql.GAPS})
                - sum(count(*) FILTER (closed)) OVER (ORDER BY turn) AS BIGINT) AS remaining
    FROM tries GROUP BY turn"""


def sql_surface(
    spark: SparkSession, data_dir: str, per_page: int = gaps.PAGE_SIZE
) -> DataFrame:
    """Query the missing count, first page of gaps and node rollup by their registered SQL names."""
    stored_df = read_stored_requests(spark, data_dir)
    register_views_and_functions(stored_df)
    return spark.sql(
        """
        SELECT 'missing_count' AS routine_name, '' AS item, missing_count() AS amount
        UNION ALL
        SELECT 'missing_ids', CAST(place AS STRING), dpRequestId
        FROM missing_ids({cursor}, {per_page})
        UNION ALL
        SELECT 'node_rollup', dproc, nodes_count FROM node_rollup
        """,
        cursor=get_id_range(stored_df).start,
        per_page=per_page,
    )


SQL_SURFACE_SQL = f"""
    SELECT 'missing_count' AS routine_name, '' AS item, ({MISSING_COUNT_SQL}) AS amount
    UNION ALL
    SELECT 'missing_ids', CAST(row_number() OVER (ORDER BY dpRequestId) AS VARCHAR), dpRequestId
    FROM (SELECT * FROM {sql.GAPS} ORDER BY dpRequestId LIMIT 30)
    UNION ALL
    SELECT 'node_rollup', dproc, count(*) FROM {sql.STORED_REQUESTS} GROUP BY dproc"""
