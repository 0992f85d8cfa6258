"""Capacity and pricing analytics for node offers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerbook.analytics.activity import with_request_day
from offerbook.functions.numbers import total
from offerbook.functions.records import (
    latest_value_aggs,
    matching_condition_names,
    node,
)
from offerbook.functions.times import Day, month_start, week_start
from offerbook.operators.dominance import cheapest_covering_offers
from offerbook.operators.skew import salted_join
from offerbook.schemas import CAPACITY_COLUMNS, OFFER_COLUMNS
from offerbook.scratch import materialize


def current_offers(requests: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each node's latest offer by request id, along with any extra aggregates."""
    return requests.groupBy(node()).agg(*latest_value_aggs(*OFFER_COLUMNS), *extra_aggs)


def daily_offered_capacity(requests: DataFrame) -> DataFrame:
    """Sum the offered capacity per day, using only each node's latest offer of the day."""
    offers = (
        with_request_day(requests)
        .groupBy("utc_day", "dproc")
        .agg(*latest_value_aggs(*OFFER_COLUMNS))
    )
    return offers.groupBy("utc_day").agg(
        F.count("*").alias("nodes"),
        F.sum("cpuRequest").alias("cpu_total"),
        F.sum("memoryRequest").alias("memory_total"),
        F.sum("storageRequest").alias("storage_total"),
        F.sum("bandwidthRequest").alias("bandwidth_total"),
        F.avg("minPrice").alias("mean_price"),
    )


def active_report_diff(requests: DataFrame, old_day: Day, new_day: Day) -> DataFrame:
    """Compare offers between two days, classifying each node as joined, left, changed or same."""

    def get_offer_snapshot(day: Day, alias: str) -> DataFrame:
        day_requests = requests.filter(day.contains(F.col("createdAt")))
        offers = current_offers(day_requests, F.max("dpRequestId").alias("request"))
        return offers.select("dproc", F.struct("request", *OFFER_COLUMNS).alias(alias))

    old, new = F.col("old"), F.col("new")
    changed_columns = matching_condition_names(
        {name: old[name] != new[name] for name in OFFER_COLUMNS}
    )
    change_kind = (
        F.when(old.isNull(), "joined")
        .when(new.isNull(), "left")
        .when(F.size(changed_columns) > 0, "changed")
        .otherwise("same")
    )
    return (
        get_offer_snapshot(old_day, "old")
        .join(get_offer_snapshot(new_day, "new"), "dproc", "full")
        .select(
            "dproc",
            change_kind.alias("change_kind"),
            old["request"].alias("old_request"),
            new["request"].alias("new_request"),
            changed_columns.alias("changed_columns"),
        )
    )


def offer_cube(requests: DataFrame) -> DataFrame:
    """Build a cube of requests, exact distinct nodes and mean price by month, cores and status.

    Requests are pre-aggregated per node, so the cube expands node-level rows, not raw requests.
    """
    dimensions = ["month_start", "cpuRequest", "status"]
    return (
        with_request_day(requests)
        .withColumn("month_start", month_start(F.col("utc_day")))
        .groupBy(*dimensions, "dproc")
        .agg(F.count("*").alias("made"), F.sum("minPrice").alias("asked"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("made").alias("requests"),
            F.count_distinct("dproc").alias("nodes"),
            (F.sum("asked") / F.sum("made")).alias("mean_price"),
        )
        .select("rolled_up", *dimensions, "requests", "nodes", "mean_price")
    )


def price_percentiles_by_cpu(requests: DataFrame) -> DataFrame:
    """Compute weekly price percentiles per core count, from each node's latest offer of the week.

    Exact percentiles are cheap here: the aggregate stores one count per distinct price, and a
    one-byte price has at most 256 values.
    """
    percentiles = (10, 50, 90)
    prices = F.percentile("minPrice", [p / 100 for p in percentiles])
    return (
        with_request_day(requests)
        .groupBy(week_start(F.col("utc_day")).alias("week_start"), "dproc")
        .agg(*latest_value_aggs("cpuRequest", "minPrice"))
        .groupBy("week_start", "cpuRequest")
        .agg(
            F.count("*").alias("nodes"),
            *[prices[i].alias(f"price_p{p}") for i, p in enumerate(percentiles)],
        )
    )


def best_offer_frontier(requests: DataFrame, as_of: int) -> DataFrame:
    """Return the capacity/price Pareto frontier of the nodes active on the day before ``as_of``.

    An offer is on the frontier if, among all offers with at least its capacity, it has the lowest
    price and, at that price, the largest total capacity.
    """
    offers = current_offers(requests, _is_active_on(Day.before(as_of)).alias("active"))
    total_capacity = total(F.col(name).cast("long") for name in CAPACITY_COLUMNS)
    active_offers = materialize(offers.filter("active")).withColumn(
        "cost", F.struct("minPrice", (-total_capacity).alias("smallness"))
    )
    best_offers = cheapest_covering_offers(
        active_offers, active_offers, CAPACITY_COLUMNS, count=1
    )
    return (
        salted_join(active_offers, best_offers, CAPACITY_COLUMNS, spread_by="dproc")
        .filter(F.col("best")[0] == F.col("cost"))
        .select("dproc", *OFFER_COLUMNS)
    )


def replacement_nodes(requests: DataFrame, as_of: int, top_n: int = 3) -> DataFrame:
    """Find the cheapest active replacements for each node that lapsed the day before ``as_of``.

    A replacement must offer at least the same capacity. A node with no replacement gets one row
    with ``rank_no`` 0.
    """
    yesterday = Day.before(as_of)
    recent_offers = materialize(
        current_offers(
            requests,
            _is_active_on(yesterday).alias("active"),
            _is_active_on(yesterday.previous).alias("was_active"),
        ).filter(F.col("active") | F.col("was_active"))
    )
    lapsed_nodes = recent_offers.filter(~F.col("active")).select(
        "dproc", *CAPACITY_COLUMNS
    )
    candidates = recent_offers.filter("active").withColumn(
        "cost", F.struct("minPrice", "dproc")
    )
    best_offers = cheapest_covering_offers(
        lapsed_nodes, candidates, CAPACITY_COLUMNS, top_n
    )
    return (
        salted_join(
            lapsed_nodes, best_offers, CAPACITY_COLUMNS, spread_by="dproc", how="left"
        )
        .select("dproc", F.posexplode_outer("best").alias("place", "candidate"))
        .select(
            "dproc",
            F.coalesce(F.col("place") + 1, F.lit(0)).alias("rank_no"),
            F.col("candidate.dproc").alias("replacement"),
            "candidate.minPrice",
        )
    )


def _is_active_on(day: Day) -> Column:
    return F.bool_or(day.contains(F.col("createdAt")))
