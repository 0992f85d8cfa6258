"""Daily node activity metrics.

Requests are first reduced to one row per node and day, so the size of a per-node window partition
is bounded by the number of calendar days, regardless of the node's request volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offerbook.functions.numbers import floor_div, floor_to_multiple
from offerbook.functions.records import node
from offerbook.functions.times import (
    DAY,
    HOUR,
    is_reportable_time,
    utc_date,
    week_start,
)
from offerbook.operators import bitsets
from offerbook.operators.ordering import with_preceding_aggregates
from offerbook.scratch import materialize


def with_request_day(requests: DataFrame) -> DataFrame:
    """Keep requests with a reportable timestamp, and set ``dproc`` (the node) and ``utc_day``."""
    created_at = F.col("createdAt")
    reportable = requests.filter(is_reportable_time(created_at))
    return reportable.withColumns({"dproc": node(), "utc_day": utc_date(created_at)})


def daily_requests_per_node(requests: DataFrame) -> DataFrame:
    """Count ``requests`` per node for each day on which the node is active."""
    return (
        with_request_day(requests)
        .groupBy("dproc", "utc_day")
        .agg(F.count("*").alias("requests"))
    )


def daily_summary(requests: DataFrame) -> DataFrame:
    """Count requests and distinct nodes per day."""
    return (
        daily_requests_per_node(requests)
        .groupBy("utc_day")
        .agg(F.sum("requests").alias("requests"), F.count("*").alias("active_nodes"))
    )


def daily_node_growth(requests: DataFrame) -> DataFrame:
    """Count requests and active, new, returning, lapsed and total nodes for every calendar day."""
    gap_days = F.date_diff("utc_day", F.lag("utc_day").over(_node_window()))
    node_counts = (
        _active_days(requests)
        .withColumn("pause", gap_days)
        .groupBy("utc_day")
        .agg(
            F.count("*").alias("active_nodes"),
            F.count_if(F.col("pause").isNull()).alias("new_nodes"),
            F.count_if(F.col("pause") > 1).alias("returned_nodes"),
        )
    )
    request_counts = (
        with_request_day(requests)
        .groupBy("utc_day")
        .agg(F.count("*").alias("requests"))
    )
    daily = materialize(request_counts.join(node_counts, "utc_day"))
    prev_active = daily.select(
        F.date_add("utc_day", 1).alias("utc_day"),
        F.col("active_nodes").alias("active_before"),
    )
    series = (
        _date_spine(daily)
        .join(daily, "utc_day", "left")
        .join(prev_active, "utc_day", "left")
    )
    retained_nodes = (
        F.col("active_nodes") - F.col("new_nodes") - F.col("returned_nodes")
    )
    return with_preceding_aggregates(
        series.fillna(0), ["utc_day"], sums={"known": "new_nodes"}
    ).select(
        *daily.columns,
        (F.col("active_before") - retained_nodes).alias("lapsed_nodes"),
        (F.col("known") + F.col("new_nodes")).alias("total_nodes"),
    )


def rolling_active_nodes(
    requests: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact distinct node counts over each trailing window, for every calendar day.

    Each active day is forward-filled until the node's next active day. A node therefore appears at
    most once per day, with its latest activity, so plain sums give distinct counts.
    """
    days_to_next = F.date_diff(F.lead("utc_day").over(_node_window()), "utc_day")
    intervals = materialize(
        _active_days(requests)
        .withColumn("lasts", F.least(days_to_next, F.lit(max(window_days))))
        .groupBy("utc_day", "lasts")
        .agg(F.count("*").alias("nodes"))
    )
    age, nodes = F.col("age"), F.col("nodes")
    counts = (
        intervals.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .groupBy(F.date_add("utc_day", age).alias("utc_day"))
        .agg(
            *[
                F.sum(F.when(age < days, nodes)).alias(f"nodes_{days}d")
                for days in window_days
            ]
        )
    )
    return _date_spine(intervals).join(counts, "utc_day", "left").fillna(0)


def cohort_retention(requests: DataFrame) -> DataFrame:
    """Compute weekly retention for node cohorts, grouped by their first active week."""
    node_weeks = (
        with_request_day(requests)
        .select("dproc", week_start(F.col("utc_day")).alias("week"))
        .distinct()
    )
    cohort_activity = materialize(
        node_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("dproc"))
        )
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active_nodes"))
    )
    cohorts = cohort_activity.filter(F.col("week") == F.col("cohort_week")).select(
        "cohort_week",
        F.col("active_nodes").alias("cohort_nodes"),
        cohort_activity.agg(F.max("week")).scalar().alias("last_week"),
    )
    week_range = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    return (
        cohorts.withColumn("week", F.explode(week_range))
        .join(cohort_activity, ["cohort_week", "week"], "left")
        .fillna({"active_nodes": 0})
        .select(
            "cohort_week",
            floor_div(F.date_diff("week", "cohort_week"), 7)
            .cast("int")
            .alias("weeks_later"),
            "cohort_nodes",
            "active_nodes",
            (F.col("active_nodes") / F.col("cohort_nodes")).alias("retention"),
        )
    )


def node_uptime_streaks(requests: DataFrame) -> DataFrame:
    """Compute each node's share of active days and its longest streak (the earliest on a tie)."""
    epoch_day = F.unix_date("utc_day")
    streaks = (
        _active_days(requests)
        .withColumn("streak", epoch_day - F.row_number().over(_node_window()))
        .groupBy("dproc", "streak")
        .agg(
            F.min(epoch_day).alias("first"),
            F.max(epoch_day).alias("last"),
            F.count("*").alias("days"),
        )
    )
    longest_then_earliest = F.shiftleft("days", 32) - F.col("first")
    return streaks.groupBy("dproc").agg(
        F.sum("days").cast("int").alias("active_days"),
        (F.sum("days") / (F.max("last") - F.min("first") + 1)).alias("uptime"),
        F.count("*").cast("int").alias("streaks"),
        F.max("days").cast("int").alias("longest_streak"),
        F.date_from_unix_date(F.max_by("first", longest_then_earliest)).alias(
            "longest_start"
        ),
    )


def late_rows_missed_by_reports(
    requests: DataFrame, report_hour: int = 12
) -> DataFrame:
    """Count each day's requests and nodes that arrived too late for the next-day report."""
    report_time = floor_to_multiple(F.col("createdAt"), DAY) + DAY + report_hour * HOUR
    late_count = F.count_if(F.col("local_created_at") > report_time)
    return (
        with_request_day(requests)
        .groupBy("utc_day", "dproc")
        .agg(F.count("*").alias("made"), late_count.alias("late"))
        .groupBy("utc_day")
        .agg(
            F.sum("made").alias("requests"),
            F.sum("late").alias("late_requests"),
            F.count("*").alias("active_nodes"),
            F.count_if(F.col("late") == F.col("made")).alias("missed_nodes"),
        )
    )


def _active_days(requests: DataFrame) -> DataFrame:
    """Return each node's distinct active days, partitioned by node.

    Days are packed into 64-bit bitsets to reduce shuffle size.
    """
    with_epoch_day = with_request_day(requests).withColumn(
        "day", F.unix_date("utc_day")
    )
    days = bitsets.unpack_bitset(
        bitsets.packed(with_epoch_day, "day", "dproc").repartition("dproc"), "day"
    )
    return days.select("dproc", F.date_from_unix_date("day").alias("utc_day"))


def _node_window() -> WindowSpec:
    return Window.partitionBy("dproc").orderBy("utc_day")


def _date_spine(df: DataFrame) -> DataFrame:
    """Return one row per date from the minimum to the maximum ``utc_day`` in ``df``."""
    dates = df.agg(F.sequence(F.min("utc_day"), F.max("utc_day")).alias("dates"))
    return dates.select(F.explode("dates").alias("utc_day"))
