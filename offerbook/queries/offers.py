"""Queries on offered capacity and pricing."""

from pyspark.sql import DataFrame, SparkSession

from offerbook.analytics import offers
from offerbook.functions.times import DAY, Day
from offerbook.queries import fragments as sql
from offerbook.queries.setting import REPORT_TIME, read_stored_requests

_ACTIVE = f"(SELECT dproc FROM {sql.STORED_REQUESTS} WHERE {sql.previous_day_predicate(REPORT_TIME)})"
_ACTIVE_BEFORE = f"(SELECT dproc FROM {sql.STORED_REQUESTS} WHERE {sql.previous_day_predicate(REPORT_TIME - DAY)})"
_CURRENT_OFFERS = f"(SELECT dproc, {sql.OFFER_COLUMNS_SQL} FROM {sql.select_latest_request(sql.STORED_REQUESTS, 'dproc')})"
_OFFERS_AS_MUCH = " AND ".join(
    f"other.{name} >= own.{name}" for name in sql.OFFER_COLUMN_NAMES[:-1]
)


def daily_offered_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total cores, memory, storage and bandwidth offered per day."""
    return offers.daily_offered_capacity(read_stored_requests(spark, data_dir))


DAILY_OFFERED_CAPACITY_SQL = f"""
    SELECT utc_day, count(*) AS nodes, sum(cpuRequest)::BIGINT AS cpu_total,
           sum(memoryRequest)::BIGINT AS memory_total, sum(storageRequest)::BIGINT AS storage_total,
           sum(bandwidthRequest)::BIGINT AS bandwidth_total, avg(minPrice) AS mean_price
    FROM {sql.select_latest_request(sql.DATED_REQUESTS, "utc_day, dproc")} GROUP BY utc_day"""


def active_report_diff(
    spark: SparkSession, data_dir: str, as_of: int = REPORT_TIME
) -> DataFrame:
    """Diff the two days before ``as_of`` to find nodes that joined, left or changed their offer."""
    yesterday = Day.before(as_of)
    stored_df = read_stored_requests(spark, data_dir)
    return offers.active_report_diff(stored_df, yesterday.previous, yesterday)


_CHANGES = ", ".join(
    f"if(was.{name} <> now.{name}, ['{name}'], [])" for name in sql.OFFER_COLUMN_NAMES
)
ACTIVE_REPORT_DIFF_SQL = f"""
    WITH offers AS {sql.select_latest_request(sql.DATED_REQUESTS, "utc_day, dproc")}
    SELECT dproc,
           CASE WHEN was.id IS NULL THEN 'joined' WHEN now.id IS NULL THEN 'left'
                WHEN len(flatten([{_CHANGES}])) > 0 THEN 'changed' ELSE 'same' END AS change_kind,
           was.dpRequestId AS old_request, now.dpRequestId AS new_request,
           flatten([{_CHANGES}]) AS changed_columns
    FROM (SELECT * FROM offers WHERE {sql.previous_day_predicate(REPORT_TIME - DAY)}) was
    FULL JOIN (SELECT * FROM offers WHERE {sql.previous_day_predicate(REPORT_TIME)}) now USING (dproc)"""


def offer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, distinct nodes and mean price over a cube of month, cores and status."""
    return offers.offer_cube(read_stored_requests(spark, data_dir))


OFFER_CUBE_SQL = f"""
    SELECT CAST(grouping(month_start, cpuRequest, status) AS INTEGER) AS rolled_up,
           month_start, cpuRequest, status,
           count(*) AS requests, count(DISTINCT dproc) AS nodes, avg(minPrice) AS mean_price
    FROM (SELECT *, CAST(date_trunc('month', utc_day) AS DATE) AS month_start FROM {sql.DATED_REQUESTS})
    GROUP BY CUBE (month_start, cpuRequest, status) HAVING requests > 0"""


def price_percentiles_by_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly price percentiles per core count, counting each node once per week."""
    return offers.price_percentiles_by_cpu(read_stored_requests(spark, data_dir))


PRICE_PERCENTILES_BY_CPU_SQL = f"""
    SELECT week_start, cpuRequest, count(*) AS nodes, quantile_cont(minPrice, 0.1) AS price_p10,
           quantile_cont(minPrice, 0.5) AS price_p50, quantile_cont(minPrice, 0.9) AS price_p90
    FROM {sql.select_latest_request(sql.DATED_REQUESTS, "week_start, dproc")} GROUP BY ALL"""


def best_offer_frontier(
    spark: SparkSession, data_dir: str, as_of: int = REPORT_TIME
) -> DataFrame:
    """Return the previous day's active nodes on the Pareto frontier of resources and price."""
    return offers.best_offer_frontier(read_stored_requests(spark, data_dir), as_of)


BEST_OFFER_FRONTIER_SQL = f"""
    WITH active AS (SELECT * FROM {_CURRENT_OFFERS} WHERE dproc IN {_ACTIVE})
    SELECT * FROM active own WHERE NOT EXISTS (
        SELECT 1 FROM active other
        WHERE {_OFFERS_AS_MUCH} AND other.minPrice <= own.minPrice
        AND ({" OR ".join(f"other.{name} <> own.{name}" for name in sql.OFFER_COLUMN_NAMES)}))"""


def replacement_nodes(
    spark: SparkSession, data_dir: str, as_of: int = REPORT_TIME
) -> DataFrame:
    """Find the three cheapest replacements for each node that became inactive on the previous day.

    A replacement must be active and offer at least the same resources.
    """
    return offers.replacement_nodes(read_stored_requests(spark, data_dir), as_of)


REPLACEMENT_NODES_SQL = f"""
    WITH offers AS {_CURRENT_OFFERS},
    own AS (SELECT * FROM offers WHERE dproc IN {_ACTIVE_BEFORE} AND dproc NOT IN {_ACTIVE}),
    other AS (SELECT * FROM offers WHERE dproc IN {_ACTIVE})
    SELECT own.dproc,
           CAST(count(other.dproc) OVER (
               PARTITION BY own.dproc ORDER BY other.minPrice, other.dproc) AS INTEGER) AS rank_no,
           other.dproc AS replacement, other.minPrice
    FROM own LEFT JOIN other ON {_OFFERS_AS_MUCH} QUALIFY rank_no <= 3"""
