"""Gaps: the ids between a store's lowest and highest that it does not hold."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerbook.functions.numbers import floor_div
from offerbook.operators import bitsets
from offerbook.operators.idsets import get_id_range, pack_ids, find_missing_ids_in_range
from offerbook.operators.ordering import (
    with_preceding_aggregates,
    with_global_row_number,
)
from offerbook.session import get_shuffle_partitions

PAGE_SIZE = 30

# Ids that agree in all but so many low bits form a block, at each of three levels.
_BLOCK_BITS = (18, 33, 48)
_IDS_PER_ROW = 2**16


def gap_count(stored: DataFrame) -> Column:
    """The number of gaps, as a scalar subquery that lists none of them."""
    spanned = F.max("dpRequestId") - F.min("dpRequestId") + 1
    return stored.agg(F.coalesce(spanned - F.count("*"), F.lit(0))).scalar()


def missing_ids(stored: DataFrame, floor: int | None = None) -> DataFrame:
    """One ``dpRequestId`` per gap. With a ``floor``, the search starts there instead."""
    span = get_id_range(stored)
    return find_missing_ids_in_range(
        span if floor is None else range(floor, span.stop), pack_ids(stored)
    )


def gap_ranges(stored: DataFrame) -> DataFrame:
    """The longest runs of gaps. The cost does not depend on how long they are."""
    return gap_ranges_from_bitset(pack_ids(stored))


def gap_ranges_from_bitset(held: DataFrame) -> DataFrame:
    """`gap_ranges` of a packed set of ids. No job runs until the result is used.

    The runs of one block of ids are put in order to find the gaps between them. Each block then
    counts as a single run of a larger block, so no group has more than 2^17 members.
    """
    runs = bitsets.bitset_runs(bitsets.merge_bitset_words(held))
    found = []
    for block in [*([F.shiftright("first", bits)] for bits in _BLOCK_BITS), []]:
        in_order = F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs")
        blocks = runs.groupBy(*block).agg(in_order)
        inner = F.greatest(F.size("runs") - 1, F.lit(0))
        sides = F.arrays_zip(
            F.slice("runs.last", 1, inner), F.slice("runs.first", 2, inner)
        )
        found.append(blocks.select(F.inline(sides)).toDF("before", "after"))
        ends = F.array_min("runs.first").alias("first"), F.array_max("runs.last").alias(
            "last"
        )
        runs = blocks.select(*ends)
    ranges = reduce(DataFrame.union, found).select(
        F.col("before") + 1, F.col("after") - 1
    )
    return closed_ranges(ranges.toDF("first_id", "last_id")).filter(
        F.col("missing") > 0
    )


def explode_id_ranges(ranges: DataFrame) -> DataFrame:
    """One ``dpRequestId`` per id of some ranges. A long range is spread over many tasks."""
    starts = F.explode(
        F.sequence("first_id", "last_id", F.lit(_IDS_PER_ROW).cast("long"))
    )
    tasks = get_shuffle_partitions(ranges.sparkSession)
    parts = ranges.withColumn("first_id", starts).repartition(tasks, "first_id")
    end = F.least("last_id", F.try_add("first_id", F.lit(_IDS_PER_ROW - 1)))
    return parts.select(F.explode(F.sequence("first_id", end)).alias("dpRequestId"))


def uncovered_ranges(edges: DataFrame) -> DataFrame:
    """The ``(first_id, last_id)`` ranges that none of the runs in ``edges`` covers.

    The runs may overlap. The ranges below the first run and above the last have one null end.
    """
    steps = (
        edges.groupBy("at").agg(F.sum("step").alias("step")).filter(F.col("step") != 0)
    )
    end_of_ids = edges.sparkSession.range(1).select(
        F.lit(None).cast("long").alias("at")
    )
    swept = with_preceding_aggregates(
        steps.unionByName(end_of_ids, allowMissingColumns=True),
        [F.asc_nulls_last("at")],
        sums={"depth": "step"},
        maxima={"first_id": "at"},
    )
    return swept.filter(F.col("depth") == 0).select(
        "first_id", (F.col("at") - 1).alias("last_id")
    )


def closed_ranges(ranges: DataFrame) -> DataFrame:
    """The ranges that have both ends, with their length as ``missing``."""
    length = F.col("last_id") - F.col("first_id") + 1
    return ranges.dropna(subset=["first_id", "last_id"]).withColumn("missing", length)


def missing_id_ranges(stored: DataFrame) -> DataFrame:
    """The runs of gaps, with the ``createdAt`` of the stored request on either side."""
    sides = F.explode(F.array(F.col("first_id") - 1, F.col("last_id") + 1))
    return (
        gap_ranges(stored)
        .withColumn("dpRequestId", sides)
        .join(stored.select("dpRequestId", "createdAt"), "dpRequestId")
        .groupBy("first_id", "last_id", "missing")
        .agg(
            F.min_by("createdAt", "dpRequestId").alias("created_before"),
            F.max_by("createdAt", "dpRequestId").alias("created_after"),
        )
    )


def gap_page(stored: DataFrame, cursor: int, per_page: int = PAGE_SIZE) -> DataFrame:
    """The ``per_page`` lowest gaps at or above a cursor, in order.

    The next cursor is the last of them plus one.
    """
    first = F.greatest("first_id", F.lit(cursor))
    return (
        gap_ranges(stored)
        .filter(F.col("last_id") >= cursor)
        .orderBy("first_id")
        .limit(per_page)
        .select(F.explode(F.sequence(first, F.least("last_id", first + per_page - 1))))
        .toDF("dpRequestId")
        .orderBy("dpRequestId")
        .limit(per_page)
    )


def gap_pages(stored: DataFrame, per_page: int = PAGE_SIZE) -> DataFrame:
    """Every page that a walk with `gap_page` from the lowest stored id yields, computed at once."""
    span = get_id_range(stored)
    numbered = with_global_row_number(
        find_missing_ids_in_range(span, pack_ids(stored)), ["dpRequestId"], "place"
    )
    place, gap = F.col("place"), F.col("dpRequestId")
    members = numbered.select(
        (floor_div(place - 1, per_page) + 1).alias("page_no"), gap
    )
    cursors = numbered.filter(place % per_page == 0).select(
        (floor_div(place, per_page) + 1).alias("page_no"),
        (gap + 1).alias("page_cursor"),
    )
    return (
        members.unionByName(cursors, allowMissingColumns=True)
        .groupBy("page_no")
        .agg(
            F.coalesce(F.max("page_cursor"), F.lit(span.start)).alias("page_cursor"),
            F.sort_array(F.collect_list(gap)).alias("gap_ids"),
            F.count(gap).cast("int").alias("gap_count"),
            (F.max(gap) + 1).alias("next_cursor"),
        )
        .filter(F.col("gap_count") > 0)
        .withColumn("highest_id", F.lit(span.stop).cast("long"))
    )
