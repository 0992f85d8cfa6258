"""Test the distributed ordering, join and graph operators against brute-force results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from offerbook.operators.components import connected_components
from offerbook.operators.dominance import cheapest_covering_offers
from offerbook.operators.ordering import (
    with_preceding_aggregates,
    with_previous_value,
    with_global_row_number,
)
from offerbook.operators.skew import salted_join
from offerbook.schemas import INT, LONG, build_schema
from tests.support import DAY, create_df, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def table(spark, rows, columns, data_type=LONG):
    schema = build_schema(**dict.fromkeys(columns, data_type))
    return create_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def test_global_row_numbers_are_consecutive_across_partitions_and_ties(spark):
    rows = [(0 if serial % 3 else serial, serial) for serial in range(300)]
    ranked_df = with_global_row_number(
        table(spark, rows, ["key", "serial"]), [F.desc("key"), "serial"], "rank"
    )
    expected = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert collect_sorted_tuples(ranked_df, "rank", "key", "serial") == [
        (rank, *row) for rank, row in enumerate(expected, 1)
    ]


def test_preceding_aggregates_carry_across_all_null_partitions(spark):
    values = [None] * 80 + [5, -9, 7, 2] + [None] * 150 + [1, 30, None, 4]
    df = table(spark, enumerate(values), ["at", "value"])
    result_df = with_preceding_aggregates(
        df, ["at"], sums={"sum": "value"}, maxima={"max": "value"}
    )
    sums = accumulate((value or 0 for value in values), initial=0)
    maxima = [
        max(filter(None, values[:index]), default=None) for index in range(len(values))
    ]
    assert collect_sorted_tuples(result_df, "at", "sum", "max") == list(
        zip(range(len(values)), sums, maxima)
    )


def test_previous_value_is_found_within_and_across_days(spark):
    timestamps = [
        5,
        6,
        7,
        DAY - 1,
        DAY,
        4 * DAY + 1,
        4 * DAY + 2,
        9 * DAY,
        9 * DAY + 1,
        9 * DAY + 2,
    ]
    df = table(spark, [(key, ts) for key in (1, 2) for ts in timestamps], ["key", "at"])
    assert collect_sorted_tuples(
        with_previous_value(df, "key", "at", F.col("at"), "before")
    ) == [
        (key, ts, previous_ts)
        for key in (1, 2)
        for ts, previous_ts in zip(timestamps, [None, *timestamps])
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = table(spark, [([7, None, n][n % 3], n) for n in range(600)], ["key", "serial"])
    lookup_df = table(spark, [(7, 1), (7, 2), (8, 3), (None, 4)], ["key", "answer"])
    joined_df = salted_join(df, lookup_df, ["key"], "serial", how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = table(spark, [(n if n % 3 else -1, n) for n in range(3000)], ["key", "serial"])
    joined_df = salted_join(
        df, table(spark, [(-1, 0)], ["key", "answer"]), ["key"], "serial"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 500


@pytest.mark.parametrize(("values", "count"), [(3, 1), (40, 3)])
def test_cheapest_covering_offers_match_brute_force(spark, values, count):
    rng = random.Random(values)
    columns = ["w", "x", "y", "z"]
    requirements, offers = (
        [tuple(rng.randrange(-1, values) for _ in columns) for _ in range(150)]
        for _ in range(2)
    )
    offers = [(*offer, rng.randrange(60)) for offer in offers]
    expected = []
    for requirement in sorted(set(requirements)):
        costs = [
            offer[-1]
            for offer in offers
            if all(a >= b for a, b in zip(offer, requirement))
        ]
        if costs:
            expected.append((*requirement, sorted(costs)[:count]))
    result_df = cheapest_covering_offers(
        table(spark, requirements, columns, INT),
        table(spark, offers, [*columns, "cost"], INT),
        columns,
        count,
    )
    assert collect_sorted_tuples(result_df) == expected


def test_connected_components_handle_long_chains(spark):
    chain = list(range(40))
    random.Random(0).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *[(100, leaf) for leaf in range(101, 130)],
        (200, 201),
    ]
    members = {}
    for vertex, component in collect_sorted_tuples(
        connected_components(table(spark, edges, ["a", "b"]))
    ):
        members.setdefault(component, []).append(vertex)
    assert sorted(members.values()) == [
        list(range(40)),
        list(range(100, 130)),
        [200, 201],
    ]
