"""Node profile and active-node report queries, computed directly from the store."""

from pyspark.sql import DataFrame, SparkSession

from offerbook.analytics import fleets, history, profiles
from offerbook.operators import nodes
from offerbook.queries import fragments as sql
from offerbook.queries.setting import REPORT_TIME, create_table, read_stored_requests
from offerbook.scratch import new_scratch_path
from offerbook.sources import reports
from offerbook.sources.datasets import read_dataset


def node_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's profile for every offer selection strategy: default, first and latest."""
    return nodes.build_node_rollups(read_stored_requests(spark, data_dir))


NODE_ROLLUP_SQL = f"""
    WITH nodes AS {sql.rollup("dp_requests")},
    picked AS (
        SELECT 'first' AS pick, * FROM {sql.STORED_REQUESTS}
        QUALIFY dpRequestId = min(dpRequestId) OVER (PARTITION BY dproc)
        UNION ALL SELECT 'latest', * FROM {sql.select_latest_request(sql.STORED_REQUESTS, "dproc")})
    SELECT 'default' AS pick, * FROM nodes
    UNION ALL
    SELECT picked.* REPLACE (
               nodes.id AS id, nodes.dpRequestId AS dpRequestId, nodes.status AS status),
           updated_at, nodes_count
    FROM picked JOIN nodes USING (dproc)"""


def previous_day_requests(
    spark: SparkSession, data_dir: str, as_of: int = REPORT_TIME
) -> DataFrame:
    """Return the stored requests created on the day before ``as_of``."""
    return nodes.filter_previous_day_requests(
        read_stored_requests(spark, data_dir), as_of
    )


PREVIOUS_DAY_REQUESTS_SQL = (
    f"SELECT * FROM dp_requests WHERE {sql.previous_day_predicate(REPORT_TIME)}"
)


def active_addresses(
    spark: SparkSession, data_dir: str, as_of: int = REPORT_TIME
) -> DataFrame:
    """Return the distinct node addresses with a request on the day before ``as_of``."""
    return nodes.active_addresses(read_stored_requests(spark, data_dir), as_of)


ACTIVE_ADDRESSES_SQL = f"SELECT DISTINCT dproc FROM {sql.STORED_REQUESTS} WHERE {sql.previous_day_predicate(REPORT_TIME)}"


def active_nodes(
    spark: SparkSession, data_dir: str, as_of: int = REPORT_TIME
) -> DataFrame:
    """Return the nodes active on the day before ``as_of``, with their offers."""
    return nodes.build_active_rollup(read_stored_requests(spark, data_dir), as_of)


ACTIVE_NODES_SQL = f"SELECT * FROM {sql.rollup('dp_requests', sql.previous_day_predicate(REPORT_TIME))}"


def report_rows(
    spark: SparkSession, data_dir: str, as_of: int = REPORT_TIME
) -> DataFrame:
    """Format the previous day's active nodes as report rows, without writing the report."""
    return nodes.format_report_rows(active_nodes(spark, data_dir, as_of))


REPORT_ROWS_SQL = sql.select_report("dp_requests", REPORT_TIME)


def nodes_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all nodes by first-seen time, newest first."""
    return nodes.rank_nodes_by_recency(
        nodes.node_rollup(read_stored_requests(spark, data_dir))
    )


NODES_BY_RECENCY_SQL = f"""
    SELECT row_number() OVER (ORDER BY createdAt DESC, dproc) AS rank_no,
           dproc, createdAt, updated_at, nodes_count
    FROM {sql.rollup("dp_requests")}"""


def node_summary(
    spark: SparkSession, data_dir: str, as_of: int = REPORT_TIME
) -> DataFrame:
    """Count all known nodes and those active on the day before ``as_of``."""
    known_nodes_df = read_dataset(spark, data_dir, "dp_unique_requests")
    return nodes.summarize_nodes(
        read_stored_requests(spark, data_dir), known_nodes_df, as_of
    )


NODE_SUMMARY_SQL = f"""
    SELECT count(*) AS total_nodes, (SELECT count(*) FROM ({ACTIVE_ADDRESSES_SQL})) AS active_nodes
    FROM (SELECT lower(dproc) FROM dp_requests UNION SELECT lower(dproc) FROM dp_unique_requests)"""


def daily_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an end-of-day report snapshot for every past day and read them all back."""
    history_df = history.daily_report_history(read_stored_requests(spark, data_dir))
    path = reports.write_daily_reports(history_df, new_scratch_path(spark, "documents"))
    return reports.read_report(spark, path, reports.DAILY_REPORTS_SCHEMA)


DAILY_REPORT_HISTORY_SQL = f"""
    SELECT utc_day, max(id) AS id, max(dpRequestId) AS dpRequestId, dproc,
           {", ".join(f"arg_max({name}, dpRequestId) AS {name}" for name in sql.OFFER_COLUMN_NAMES)},
           max(status) AS status,
           {sql.format_iso_timestamp("min(createdAt)")} AS createdAt, {sql.format_iso_timestamp("max(createdAt)")} AS updated_at
    FROM (SELECT DISTINCT utc_day, dproc FROM {sql.DATED_REQUESTS}) JOIN {sql.STORED_REQUESTS} USING (dproc)
    WHERE {sql.epoch_to_date("createdAt")} <= utc_day
    GROUP BY utc_day, dproc"""


def node_offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history (SCD Type 2) of each node's offer."""
    history_table = create_table(spark, "offer_history", history.OFFER_HISTORY_SCHEMA)
    history_table.replace(
        history.node_offer_history(read_stored_requests(spark, data_dir))
    )
    return history_table.read()


NODE_OFFER_HISTORY_SQL = f"""
    WITH marked AS (
        SELECT *, [{sql.OFFER_COLUMNS_SQL}] IS DISTINCT FROM
                  lag([{sql.OFFER_COLUMNS_SQL}]) OVER (PARTITION BY dproc ORDER BY dpRequestId) AS begins
        FROM {sql.STORED_REQUESTS}),
    numbered AS (
        SELECT *, sum(begins::INTEGER) OVER (PARTITION BY dproc ORDER BY dpRequestId)::BIGINT
                  AS version_no
        FROM marked),
    versions AS (
        SELECT dproc, version_no, {sql.OFFER_COLUMNS_SQL}, min(dpRequestId) AS from_request,
               arg_min(createdAt, dpRequestId) AS valid_from, count(*) AS requests
        FROM numbered GROUP BY ALL)
    SELECT dproc, version_no, {sql.OFFER_COLUMNS_SQL}, from_request,
           lead(from_request) OVER later AS to_request,
           valid_from, lead(valid_from) OVER later AS valid_to, requests
    FROM versions WINDOW later AS (PARTITION BY dproc ORDER BY version_no)"""


def node_profile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON document per node and read the documents back."""
    documents_df = profiles.node_documents(read_stored_requests(spark, data_dir))
    path = reports.write_node_documents(
        documents_df, new_scratch_path(spark, "documents")
    )
    return spark.read.schema(profiles.NODE_DOCUMENTS_SCHEMA).json(path, mode="FAILFAST")


NODE_PROFILE_DOCUMENTS_SQL = f"""
    WITH statuses AS (
        SELECT dproc, list({{'status': status, 'requests': made}} ORDER BY status) AS status_counts
        FROM (SELECT dproc, status, count(*) AS made FROM {sql.STORED_REQUESTS} GROUP BY ALL)
        GROUP BY dproc),
    totals AS (
        SELECT dproc, count(*) AS requests, max(createdAt) AS updated_at,
               list(struct_pack(dpRequestId, createdAt, minPrice) ORDER BY dpRequestId DESC)[:5]
                   AS recent
        FROM {sql.STORED_REQUESTS} GROUP BY dproc)
    SELECT dproc, requests, updated_at, status_counts, recent
    FROM totals JOIN statuses USING (dproc)"""


def lockstep_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each node to a fleet.

    A fleet is a connected component of wallets, where two wallets are linked if they repeatedly
    post identical offers at the same time.
    """
    return fleets.lockstep_fleets(read_stored_requests(spark, data_dir))


LOCKSTEP_FLEETS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT one.dproc, other.dproc AS partner
        FROM {sql.TIMESTAMPED_REQUESTS} one JOIN {sql.TIMESTAMPED_REQUESTS} other USING (createdAt, {sql.OFFER_COLUMNS_SQL})
        WHERE one.dproc <> other.dproc
        GROUP BY ALL HAVING count(DISTINCT createdAt) >= 3),
    reached(dproc, origin) AS (
        SELECT DISTINCT dproc, dproc FROM {sql.STORED_REQUESTS}
        UNION SELECT partner, origin FROM reached JOIN links USING (dproc)),
    members AS (SELECT dproc, min(origin) AS fleet FROM reached GROUP BY dproc)
    SELECT dproc, fleet, count(*) OVER (PARTITION BY fleet) AS fleet_nodes,
           (SELECT count(*) FROM links WHERE links.dproc = members.dproc) AS links
    FROM members"""
