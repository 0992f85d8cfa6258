"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

OFFER_COLUMNS_SQL = (
    "cpuRequest, memoryRequest, storageRequest, bandwidthRequest, duration, minPrice"
)
OFFER_COLUMN_NAMES = OFFER_COLUMNS_SQL.split(", ")
NUMERIC_COLUMN_NAMES = [*OFFER_COLUMN_NAMES, "status", "createdAt"]

STORED_REQUESTS = "(SELECT * REPLACE (lower(dproc) AS dproc) FROM dp_requests)"
TIMESTAMPED_REQUESTS = f"(SELECT * FROM {STORED_REQUESTS} WHERE createdAt <> 0)"


def epoch_to_date(epoch_seconds: str) -> str:
    """Build an expression that converts non-negative epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + CAST({epoch_seconds} // 86400 AS INTEGER))"


def with_day_and_week(requests: str) -> str:
    """Build a subquery that adds ``utc_day`` and ``week_start`` to requests.

    Requests whose ``createdAt`` is out of range or exactly midnight UTC are excluded.
    """
    return f"""(
        SELECT *, {epoch_to_date("createdAt")} AS utc_day,
               CAST(date_trunc('week', {epoch_to_date("createdAt")}) AS DATE) AS week_start
        FROM {requests} WHERE createdAt BETWEEN 1 AND 4294967295 AND createdAt % 86400 <> 0)"""


DATED_REQUESTS = with_day_and_week(STORED_REQUESTS)

CALENDAR = f"""(
    SELECT CAST(unnest(generate_series(min(utc_day), max(utc_day), INTERVAL 1 DAY)) AS DATE)
        AS utc_day
    FROM {DATED_REQUESTS})"""

GAPS = """(
    SELECT unnest(range(min(dpRequestId), max(dpRequestId))) AS dpRequestId FROM dp_requests
    EXCEPT SELECT dpRequestId FROM dp_requests)"""

CONFORMED_FEED = f"""(
    SELECT dpRequestId + 1 AS id, dpRequestId, lower(coalesce(dproc, '')) AS dproc,
           {", ".join(f"coalesce({name}, 0) AS {name}" for name in NUMERIC_COLUMN_NAMES)},
           local_created_at
    FROM request_feed WHERE dpRequestId IS NOT NULL)"""

LOOKBACK_START = """(
    SELECT CASE WHEN head IS NOT NULL THEN
        (SELECT count(*) FROM ledger_requests WHERE block_number <= head - 13292) END
    FROM (SELECT max(block_number) AS head FROM chain_heads))"""


def previous_day_predicate(as_of: int) -> str:
    """Build a predicate matching requests created strictly inside the UTC day before ``as_of``."""
    midnight = as_of - as_of % 86400
    return f"(createdAt > {midnight - 86400} AND createdAt < {midnight})"


def select_latest_request(requests: str, partition_by: str) -> str:
    """Build a subquery that selects the row with the highest request ID in each partition."""
    return f"""(
        SELECT * FROM {requests}
        QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY dpRequestId DESC) = 1)"""


def deduplicate_by_first_arrival(requests: str) -> str:
    """Build a subquery that keeps the first row to arrive per request ID, as the store does."""
    return f"""(
        SELECT * FROM {requests}
        QUALIFY row_number() OVER (
            PARTITION BY dpRequestId
            ORDER BY local_created_at, dproc, {OFFER_COLUMNS_SQL}, status, createdAt) = 1)"""


def select_new_requests(requests: str, store: str = "dp_requests") -> str:
    """Build a subquery that selects the requests whose ID is not in ``store``."""
    return f"(SELECT * FROM {requests} WHERE dpRequestId NOT IN (SELECT dpRequestId FROM {store}))"


def union_new_requests(requests: str, store: str = "dp_requests") -> str:
    """Build a subquery that unions ``store`` with new requests, which must have distinct IDs."""
    return f"(SELECT * FROM {store} UNION ALL SELECT * FROM {select_new_requests(requests, store)})"


def select_ledger_from(start_id: str, ingested_at: int) -> str:
    """Build a subquery that selects ledger records from ``start_id`` onward, in the store schema.

    A null ``start_id`` is treated as 0.
    """
    return f"""(
        SELECT dpRequestId + 1 AS id, dpRequestId, lower(dproc) AS dproc, {OFFER_COLUMNS_SQL}, status,
               createdAt, CAST({ingested_at} AS BIGINT) AS local_created_at
        FROM ledger_requests WHERE dpRequestId >= coalesce({start_id}, 0))"""


def rollup(requests: str, predicate: str = "true") -> str:
    """Build a subquery that aggregates requests into one row per node.

    Only nodes with at least one request matching ``predicate`` are included.
    """
    return f"""(
        SELECT max(id) AS id, max(dpRequestId) AS dpRequestId, lower(dproc) AS dproc,
               {", ".join(f"arg_max({name}, dpRequestId) AS {name}" for name in OFFER_COLUMN_NAMES)},
               max(status) AS status, min(createdAt) AS createdAt,
               arg_max(local_created_at, dpRequestId) AS local_created_at,
               max(createdAt) AS updated_at, count(*) AS nodes_count
        FROM (SELECT *, {predicate} AS wanted FROM {requests})
        GROUP BY lower(dproc) HAVING bool_or(wanted))"""


def format_iso_timestamp(epoch_seconds: str) -> str:
    """Build an expression that formats epoch seconds as ISO 8601 for the report, or '0' if zero."""
    iso_expr = (
        f"strftime(make_timestamp({epoch_seconds} * 1000000), '%Y-%m-%dT%H:%M:%S')"
    )
    return f"CASE WHEN {epoch_seconds} = 0 THEN '0' ELSE {iso_expr} END"


def select_report(requests: str, as_of: int) -> str:
    """Build the report query for nodes active on the day before ``as_of``."""
    return f"""
        SELECT id, dpRequestId, dproc, {OFFER_COLUMNS_SQL}, status,
               {format_iso_timestamp("createdAt")} AS createdAt, {format_iso_timestamp("updated_at")} AS updated_at
        FROM {rollup(requests, previous_day_predicate(as_of))}"""


def select_gap_ranges(known_ids: str) -> str:
    """Build a subquery that selects the missing ID ranges between the distinct ``known_ids``."""
    return f"""(
        SELECT previous + 1 AS first_id, dpRequestId - 1 AS last_id,
               dpRequestId - previous - 1 AS missing
        FROM (SELECT dpRequestId, lag(dpRequestId) OVER (ORDER BY dpRequestId) AS previous
              FROM {known_ids})
        WHERE dpRequestId - previous > 1)"""
