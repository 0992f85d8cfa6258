"""Daily and weekly network activity queries."""

from pyspark.sql import DataFrame, SparkSession

from offerbook.analytics import activity, concentration
from offerbook.queries import fragments as sql
from offerbook.queries.setting import read_stored_requests

_NODE_DAYS = f"(SELECT dproc, utc_day, count(*) AS requests FROM {sql.DATED_REQUESTS} GROUP BY ALL)"


def daily_node_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of requests and of active, new, returning, lapsed and total nodes."""
    return activity.daily_node_growth(read_stored_requests(spark, data_dir))


DAILY_NODE_GROWTH_SQL = f"""
    WITH standings AS (
        SELECT days.utc_day,
               coalesce(sum(requests) FILTER (seen.utc_day = days.utc_day), 0) AS made,
               min(seen.utc_day) = days.utc_day AS is_new,
               bool_or(seen.utc_day = days.utc_day - 1) AS was_active
        FROM {sql.CALENDAR} days JOIN {_NODE_DAYS} seen ON seen.utc_day <= days.utc_day
        GROUP BY days.utc_day, dproc)
    SELECT utc_day, CAST(sum(made) AS BIGINT) AS requests,
           count(*) FILTER (made > 0) AS active_nodes, count(*) FILTER (is_new) AS new_nodes,
           count(*) FILTER (made > 0 AND NOT is_new AND NOT was_active) AS returned_nodes,
           count(*) FILTER (made = 0 AND was_active) AS lapsed_nodes, count(*) AS total_nodes
    FROM standings GROUP BY utc_day"""


def rolling_active_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact rolling 1-, 7- and 30-day active node counts for each day."""
    return activity.rolling_active_nodes(read_stored_requests(spark, data_dir))


ROLLING_ACTIVE_NODES_SQL = f"""
    SELECT days.utc_day,
           count(DISTINCT dproc) FILTER (seen.utc_day = days.utc_day) AS nodes_1d,
           count(DISTINCT dproc) FILTER (seen.utc_day > days.utc_day - 7) AS nodes_7d,
           count(DISTINCT dproc) AS nodes_30d
    FROM {sql.CALENDAR} days
    LEFT JOIN {_NODE_DAYS} seen ON seen.utc_day BETWEEN days.utc_day - 29 AND days.utc_day
    GROUP BY days.utc_day"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-by-week retention for each weekly cohort of new nodes."""
    return activity.cohort_retention(read_stored_requests(spark, data_dir))


COHORT_RETENTION_SQL = f"""
    WITH weeks AS (
        SELECT DISTINCT dproc, week_start, min(week_start) OVER (PARTITION BY dproc) AS cohort_week
        FROM {sql.DATED_REQUESTS}),
    grid AS (
        SELECT cohort_week, cohort_nodes, CAST(unnest(generate_series(
                   ((SELECT max(week_start) FROM weeks) - cohort_week) // 7)) AS INTEGER)
                   AS weeks_later
        FROM (SELECT cohort_week, count(DISTINCT dproc) AS cohort_nodes FROM weeks GROUP BY ALL))
    SELECT grid.cohort_week, weeks_later, cohort_nodes, count(dproc) AS active_nodes,
           count(dproc) / cohort_nodes AS retention
    FROM grid LEFT JOIN weeks
        ON weeks.cohort_week = grid.cohort_week AND week_start = grid.cohort_week + 7 * weeks_later
    GROUP BY grid.cohort_week, weeks_later, cohort_nodes"""


def node_uptime_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's share of active days and its longest streak of consecutive active days."""
    return activity.node_uptime_streaks(read_stored_requests(spark, data_dir))


NODE_UPTIME_STREAKS_SQL = f"""
    WITH marked AS (
        SELECT *, lag(utc_day) OVER (PARTITION BY dproc ORDER BY utc_day)
                  IS DISTINCT FROM utc_day - 1 AS begins
        FROM {_NODE_DAYS}),
    runs AS (
        SELECT *, max(utc_day) FILTER (begins) OVER (PARTITION BY dproc ORDER BY utc_day) AS since
        FROM marked)
    SELECT dproc, CAST(count(*) AS INTEGER) AS active_days,
           count(*) / (max(utc_day) - min(utc_day) + 1) AS uptime,
           CAST(count(DISTINCT since) AS INTEGER) AS streaks,
           CAST(max(utc_day - since + 1) AS INTEGER) AS longest_streak,
           first(since ORDER BY utc_day - since DESC, since) AS longest_start
    FROM runs GROUP BY dproc"""


def late_rows_missed_by_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and nodes each day's noon report missed due to late-arriving records."""
    return activity.late_rows_missed_by_reports(read_stored_requests(spark, data_dir))


LATE_ROWS_MISSED_BY_REPORTS_SQL = f"""
    SELECT utc_day, count(*) AS requests, count(*) FILTER (late) AS late_requests,
           count(DISTINCT dproc) AS active_nodes,
           count(DISTINCT dproc) - count(DISTINCT dproc) FILTER (NOT late) AS missed_nodes
    FROM (SELECT *, local_created_at > epoch(utc_day) + 36 * 3600 AS late FROM {sql.DATED_REQUESTS})
    GROUP BY utc_day"""


def top_nodes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten nodes by request count, with their share of that day's requests."""
    return concentration.top_nodes_per_day(read_stored_requests(spark, data_dir))


TOP_NODES_PER_DAY_SQL = f"""
    SELECT utc_day,
           CAST(row_number() OVER (PARTITION BY utc_day ORDER BY requests DESC, dproc) AS INTEGER)
               AS rank_no,
           dproc, requests, requests / sum(requests) OVER (PARTITION BY utc_day) AS request_share
    FROM {_NODE_DAYS} QUALIFY rank_no <= 10"""


def request_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly metrics of request concentration across nodes, such as the Gini coefficient."""
    return concentration.request_concentration(read_stored_requests(spark, data_dir))


REQUEST_CONCENTRATION_SQL = f"""
    WITH placed AS (
        SELECT week_start, made, row_number() OVER rising AS place,
               sum(made) OVER rising AS up_to_here,
               count(*) OVER (PARTITION BY week_start) AS nodes,
               CAST(sum(made) OVER (PARTITION BY week_start) AS BIGINT) AS requests
        FROM (SELECT week_start, dproc, count(*) AS made FROM {sql.DATED_REQUESTS} GROUP BY ALL)
        WINDOW rising AS (PARTITION BY week_start ORDER BY made, dproc))
    SELECT week_start, nodes, requests,
           sum((2 * place - nodes - 1) * made) / (nodes * requests) AS gini,
           max(made) / requests AS top_share,
           count(*) FILTER (2 * (requests - up_to_here) <= requests) AS majority_nodes
    FROM placed GROUP BY week_start, nodes, requests"""
