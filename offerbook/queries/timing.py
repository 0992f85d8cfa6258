"""Queries on the timing of node requests, at one-second resolution."""

from pyspark.sql import DataFrame, SparkSession

from offerbook.analytics import timing
from offerbook.queries import fragments as sql
from offerbook.queries.setting import read_stored_requests
from offerbook.sources.datasets import read_dataset


def request_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, p95 and maximum interval between requests for each node."""
    return timing.request_cadence(read_stored_requests(spark, data_dir))


REQUEST_CADENCE_SQL = f"""
    SELECT dproc, count(*) AS waits, avg(wait) AS mean_wait,
           list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_wait,
           list(wait ORDER BY wait)[(95 * count(*) + 99) // 100] AS p95_wait, max(wait) AS max_wait
    FROM (SELECT dproc,
                 createdAt - lag(createdAt) OVER (PARTITION BY dproc ORDER BY createdAt) AS wait
          FROM {sql.TIMESTAMPED_REQUESTS})
    WHERE wait IS NOT NULL GROUP BY dproc"""


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nodes with request bursts and their peak load in a 15-minute sliding window."""
    return timing.request_bursts(read_stored_requests(spark, data_dir))


REQUEST_BURSTS_SQL = f"""
    SELECT dproc, max(recent) AS peak_load,
           first(createdAt ORDER BY recent DESC, createdAt) AS peak_at,
           count(*) FILTER (recent >= 10) AS burst_requests, count(*) AS requests
    FROM (SELECT dproc, createdAt, count(*) OVER (
              PARTITION BY dproc ORDER BY createdAt RANGE 899 PRECEDING) AS recent
          FROM {sql.TIMESTAMPED_REQUESTS})
    GROUP BY dproc HAVING peak_load >= 10"""


def peak_online_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak and mean number of concurrently online nodes per day."""
    return timing.peak_online_nodes(read_stored_requests(spark, data_dir))


PEAK_ONLINE_NODES_SQL = f"""
    WITH spells AS (
        SELECT createdAt AS opens, least(createdAt + 3600, lead(createdAt) OVER node) AS closes
        FROM {sql.TIMESTAMPED_REQUESTS} WINDOW node AS (PARTITION BY dproc ORDER BY createdAt)),
    steps AS (
        SELECT opens AS moment, 1 AS step FROM spells
        UNION ALL SELECT closes, -1 FROM spells
        UNION ALL SELECT closes // 86400 * 86400, 0 FROM spells),
    levels AS (
        SELECT moment, CAST(sum(sum(step)) OVER (ORDER BY moment) AS BIGINT) AS online,
               lead(moment) OVER (ORDER BY moment) - moment AS lasts
        FROM steps GROUP BY moment)
    SELECT {sql.epoch_to_date("moment")} AS utc_day, max(online) AS peak_nodes,
           first(moment ORDER BY online DESC, moment) AS peak_at,
           sum(online * lasts) / 86400 AS mean_nodes
    FROM levels WHERE online > 0 GROUP BY utc_day"""


def network_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals with no requests from any node and the number of blocks seen in each."""
    return timing.network_silences(
        read_dataset(spark, data_dir, "ledger_requests"),
        read_dataset(spark, data_dir, "chain_heads"),
    )


NETWORK_SILENCES_SQL = """
    SELECT *, first_after - last_before AS silent_seconds,
           (SELECT count(DISTINCT block_number) FROM chain_heads
            WHERE block_number > 0 AND block_time > last_before AND block_time < first_after)
               AS blocks_seen
    FROM (SELECT createdAt AS last_before, lead(createdAt) OVER (ORDER BY createdAt) AS first_after
          FROM ledger_requests WHERE createdAt <> 0)
    WHERE first_after - last_before > 1800"""
