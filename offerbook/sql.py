"""SQL views and functions for querying the store, its gaps and the node rollup."""

from pyspark.sql import DataFrame

from offerbook.operators.gaps import gap_ranges, explode_id_ranges
from offerbook.operators.nodes import node_rollup
from offerbook.operators.progress import compute_store_stats

_MISSING_COUNT_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION missing_count() RETURNS BIGINT
RETURN SELECT max(missing_count) FROM store_stats
"""

# Take the lowest ranges from each of 64 hash buckets, then expand only those on the page into IDs.
_MISSING_IDS_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION missing_ids(page_cursor BIGINT, per_page INT)
RETURNS TABLE (place BIGINT, dpRequestId BIGINT)
RETURN
WITH ahead AS (
    SELECT greatest(first_id, page_cursor) AS low, last_id AS high,
           row_number() OVER (PARTITION BY pmod(hash(last_id), 64) ORDER BY last_id) AS turn
    FROM store_gap_ranges
    WHERE last_id >= page_cursor
), offered AS (
    SELECT sort_array(collect_list(struct(low, high))) AS ranges FROM ahead WHERE turn <= per_page
), page AS (
    SELECT aggregate(ranges, CAST(array() AS ARRAY<BIGINT>), (taken, next) -> if(
        size(taken) < per_page,
        taken || sequence(next.low, least(next.high, next.low + per_page - size(taken) - 1)),
        taken)) AS gaps
    FROM offered
)
SELECT earlier + 1, gap FROM page LATERAL VIEW posexplode(gaps) AS earlier, gap
"""


def register_views_and_functions(
    stored: DataFrame, nodes: DataFrame | None = None
) -> None:
    """Register temporary views and SQL functions over a store snapshot. Call again after a sync.

    Evaluation is lazy: nothing is computed until a query runs.

    Views:
        ``store_requests``, ``store_stats``, ``store_gaps``, ``store_gap_ranges``,
        ``node_rollup`` and, if the node table is given, ``store_nodes``.

    Functions:
        ``missing_count()``, and ``missing_ids(page_cursor, per_page)``, which returns the lowest
        missing IDs at or above the cursor with their position on the page.
    """
    gap_ranges_df = gap_ranges(stored)
    views = {
        "store_requests": stored,
        "store_stats": compute_store_stats(stored),
        "store_gaps": explode_id_ranges(gap_ranges_df),
        "store_gap_ranges": gap_ranges_df,
        "node_rollup": node_rollup(stored),
    }
    if nodes is not None:
        views["store_nodes"] = nodes
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for ddl in (_MISSING_COUNT_DDL, _MISSING_IDS_DDL):
        stored.sparkSession.sql(ddl)
