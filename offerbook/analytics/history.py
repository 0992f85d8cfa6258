"""Reconstruct node history, since the node table stores only the latest row per node."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerbook.functions.records import latest_value_aggs, node
from offerbook.functions.times import is_reportable_time, format_iso_time, utc_date
from offerbook.operators.ordering import RANGE_PARTITION_COL, with_range_partition_id
from offerbook.schemas import (
    LONG,
    OFFER_SCHEMA,
    OFFER_COLUMNS,
    REPORT_SCHEMA,
    TEXT,
    build_schema,
)
from offerbook.scratch import materialize

OFFER_HISTORY_SCHEMA = build_schema(
    build_schema(dproc=TEXT, version_no=LONG),
    OFFER_SCHEMA,
    from_request=LONG,
    to_request=LONG,
    valid_from=LONG,
    valid_to=LONG,
    requests=LONG,
)


def daily_report_history(requests: DataFrame) -> DataFrame:
    """Return an end-of-day snapshot of the active-node report for every ``utc_day``.

    Requests are aggregated per node and day, then accumulated with a running window.
    """
    max_columns = ("id", "dpRequestId", "status")
    daily = requests.groupBy(node(), utc_date(F.col("createdAt")).alias("utc_day")).agg(
        *[F.max(name).alias(name) for name in max_columns],
        *latest_value_aggs(*OFFER_COLUMNS),
        F.min("createdAt").alias("first_time"),
        F.max("createdAt").alias("last_time"),
    )
    node_window = Window.partitionBy("dproc").orderBy("utc_day")
    running_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily.select(
            "utc_day",
            "dproc",
            "last_time",
            *[F.max(name).over(running_window).alias(name) for name in max_columns],
            *[
                F.max_by(name, "dpRequestId").over(running_window).alias(name)
                for name in OFFER_COLUMNS
            ],
            format_iso_time(F.min("first_time").over(running_window)).alias(
                "createdAt"
            ),
        )
        .filter(is_reportable_time(F.col("last_time")))
        .withColumn("updated_at", format_iso_time(F.col("last_time")))
        .select("utc_day", *REPORT_SCHEMA.names)
    )


def node_offer_history(requests: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per node and run of consecutive identical offers.

    Requests are ordered by request id and range-partitioned into equal-sized slices, which spreads
    a hot node over many tasks. Runs are detected within each slice, then merged for the few nodes
    that cross a slice boundary.
    """
    runs = materialize(_offer_runs_per_slice(requests))
    # Safe to broadcast: at most one node crosses each slice boundary, so there are fewer than two
    # links per shuffle partition.
    boundary_links = F.broadcast(_slice_boundary_links(runs))
    linked_runs = runs.join(
        boundary_links, ["dproc", RANGE_PARTITION_COL], "left"
    ).fillna({"carries_on": False, "versions_before": 0, "carried_on_for": 0})
    continuation_count = F.when(
        F.col("next_start").isNull(), F.col("carried_on_for")
    ).otherwise(0)
    start = F.col("start")
    end = F.coalesce("next_start", "next_version_start")
    return linked_runs.filter((F.col("run_no") > 1) | ~F.col("carries_on")).select(
        "dproc",
        (F.col("versions_before") + F.col("run_no")).alias("version_no"),
        "offer.*",
        start["dpRequestId"].alias("from_request"),
        end["dpRequestId"].alias("to_request"),
        start["createdAt"].alias("valid_from"),
        end["createdAt"].alias("valid_to"),
        (F.col("requests") + continuation_count).alias("requests"),
    )


def _offer_runs_per_slice(requests: DataFrame) -> DataFrame:
    """Find runs of identical offers per node and slice. The last run has a null ``next_start``."""
    offer = F.struct(*OFFER_COLUMNS).alias("offer")
    offers = requests.select(node(), "dpRequestId", "createdAt", offer)
    slice_window = Window.partitionBy("dproc", RANGE_PARTITION_COL).orderBy(
        "dpRequestId"
    )
    start = F.struct("dpRequestId", "createdAt")
    position = F.col("place")
    flagged = with_range_partition_id(offers, ["dproc", "dpRequestId"]).withColumns(
        {
            "place": F.row_number().over(slice_window),
            "begins": ~F.col("offer").eqNullSafe(F.lag("offer").over(slice_window)),
            "is_last": F.lead("dpRequestId").over(slice_window).isNull(),
        }
    )
    end_position = F.coalesce(
        F.lead(position - F.col("begins").cast("int")).over(slice_window), position
    )
    return (
        flagged.filter(F.col("begins") | F.col("is_last"))
        .withColumns(
            {
                "run_no": F.row_number().over(slice_window),
                "next_start": F.lead(F.when(F.col("begins"), start)).over(slice_window),
                "requests": end_position - position + 1,
            }
        )
        .filter("begins")
        .select(
            "dproc",
            RANGE_PARTITION_COL,
            "run_no",
            "offer",
            start.alias("start"),
            "next_start",
            "requests",
        )
    )


def _slice_boundary_links(runs: DataFrame) -> DataFrame:
    """Link runs across adjacent slices, for nodes that span multiple slices.

    ``carries_on`` is true if the slice's first run continues a run from the previous slice. The
    last run extends into later slices for ``carried_on_for`` requests, until
    ``next_version_start``.
    """
    is_first = F.col("run_no") == 1
    is_last = F.col("next_start").isNull()
    run = F.struct("offer", "start", "next_start", "requests")
    boundaries = (
        runs.filter(is_first | is_last)
        .repartition("dproc")
        .groupBy("dproc", RANGE_PARTITION_COL)
        .agg(
            F.max("run_no").alias("runs"),
            F.min_by(run, "run_no").alias("first"),
            F.max_by("offer", "run_no").alias("last_offer"),
        )
    )
    asc_window = Window.partitionBy("dproc").orderBy(RANGE_PARTITION_COL)
    is_continuation = F.col("carries_on")
    first_run = F.col("first")
    versioned = boundaries.withColumn(
        "carries_on",
        first_run["offer"].eqNullSafe(F.lag("last_offer").over(asc_window)),
    ).withColumns(
        {
            "last_version": F.sum(F.col("runs") - is_continuation.cast("int")).over(
                asc_window
            ),
            "slices": F.count("*").over(Window.partitionBy("dproc")),
        }
    )
    desc_window = Window.partitionBy("dproc").orderBy(F.desc(RANGE_PARTITION_COL))
    version_window = Window.partitionBy("dproc", "last_version").orderBy(
        F.desc(RANGE_PARTITION_COL)
    )
    new_version_start = F.when(is_continuation, first_run["next_start"]).otherwise(
        first_run["start"]
    )
    continuation_count = F.when(is_continuation, first_run["requests"])
    return (
        versioned.filter(F.col("slices") > 1)
        .withColumns(
            {
                "start_in_next": F.lag(new_version_start).over(desc_window),
                "rows_in_next": F.lag(continuation_count).over(desc_window),
            }
        )
        .select(
            "dproc",
            RANGE_PARTITION_COL,
            is_continuation,
            (F.col("last_version") - F.col("runs")).alias("versions_before"),
            F.min("start_in_next").over(version_window).alias("next_version_start"),
            F.sum("rows_in_next").over(version_window).alias("carried_on_for"),
        )
    )
