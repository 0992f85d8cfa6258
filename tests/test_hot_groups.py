"""Tests for queries that split skewed groups, using data and plans that force the split."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from offerbook.analytics.fleets import lockstep_fleets
from offerbook.queries import nodes, timing
from tests.events import SparkEventLog
from tests.support import (
    NEW_YEAR,
    assert_matches_sql,
    create_df,
    request,
    collect_sorted_tuples,
    write_tables,
)


def test_offer_versions_are_merged_across_slices(spark, as_if_large, tmp_path):
    prices = [1] * 5 + [2] * 130 + [1, 2] * 30 + [3] * 20
    rows = [request(n, at=n % 7, minPrice=price) for n, price in enumerate(prices)]
    rows += [request(900, "0"), request(901, "f")]
    data_dir = write_tables(tmp_path, {"dp_requests": rows})
    history_df = nodes.node_offer_history(spark, data_dir)
    assert_matches_sql(history_df, nodes.NODE_OFFER_HISTORY_SQL, data_dir)


@pytest.mark.parametrize("crowd_size", [2, 4])
def test_fleets_are_independent_of_crowd_size_threshold(spark, tmp_path, crowd_size):
    rng = random.Random(0)
    posts = [
        (node, second, 0) for node in range(60) for second in range(2 + (node < 6))
    ]
    for node in range(6, 50):
        node_events = [(rng.randrange(1, 14), rng.randrange(25)) for _ in range(3)]
        posts += [
            (member, *event)
            for member in range(node, 200, 70)[: 1 + node % 3]
            for event in node_events
        ]
    posts += product((300, 301), (7, 8), (98, 99))
    rows = [
        request(index, at=NEW_YEAR + second, minPrice=price, dproc=f"0x{node:03}")
        for index, (node, second, price) in enumerate(posts)
    ]
    data_dir = write_tables(tmp_path, {"dp_requests": rows})
    fleets_df = lockstep_fleets(create_df(spark, rows), crowd_size=crowd_size)
    assert_matches_sql(fleets_df, nodes.LOCKSTEP_FLEETS_SQL, data_dir)


def test_large_fleet_and_hot_key_avoid_pairwise_join(spark):
    """A pairwise self-join of either group would produce hundreds of millions of rows."""
    size = 20_000
    posts = [
        (f"fleet{n:05}", at) for n in range(size) for at in (1, 2, 3, 10**6 + n // 2)
    ]
    posts += [
        (f"crowd{n:05}", at)
        for n in range(size)
        for at in (4, 10 + n, 10 + (n + 1) % size)
    ]
    rows = (request(index, at=at, dproc=node) for index, (node, at) in enumerate(posts))
    sizes_df = (
        lockstep_fleets(create_df(spark, rows)).groupBy("fleet_nodes", "links").count()
    )
    assert collect_sorted_tuples(sizes_df) == [(1, 0, size), (size, size - 1, size)]


def generate_fleet_with_dropouts(num_wallets, timestamps, post_probability, prefix="w"):
    """Generate ``(wallet, timestamp)`` posts for a fleet whose wallets randomly skip timestamps."""
    rng = random.Random(prefix)
    posts = product(range(num_wallets), timestamps)
    return [
        (f"{prefix}{wallet:04}", at)
        for wallet, at in posts
        if rng.random() < post_probability
    ]


def posts_to_requests(posts):
    return [request(index, at=at, dproc=node) for index, (node, at) in enumerate(posts)]


def test_fleet_with_dropouts_scales_linearly(spark):
    rows_written_by_size = {}
    for size in (500, 2000):
        events = SparkEventLog(spark)
        requests_df = create_df(
            spark,
            posts_to_requests(generate_fleet_with_dropouts(size, range(1, 41), 0.9)),
        )
        sizes_df = lockstep_fleets(requests_df).groupBy("fleet_nodes", "links").count()
        assert collect_sorted_tuples(sizes_df) == [(size, size - 1, size)]
        rows_written_by_size[size] = sum(map(sum, events.rows_written()))
    assert rows_written_by_size[2000] < 4.5 * rows_written_by_size[500]


def test_dense_sparse_and_overlapping_fleets_match_brute_force(spark, tmp_path, events):
    posts = generate_fleet_with_dropouts(
        60, range(1, 13), 0.8, "a"
    ) + generate_fleet_with_dropouts(50, range(9, 21), 0.8, "b")
    posts += generate_fleet_with_dropouts(400, range(15, 35), 0.35, "c")
    posts += [(f"twin of {node}", at) for node, at in posts[:100]]
    data_dir = write_tables(tmp_path, {"dp_requests": posts_to_requests(posts)})
    assert_matches_sql(
        nodes.lockstep_fleets(spark, data_dir), nodes.LOCKSTEP_FLEETS_SQL, data_dir
    )

    pairs_per_task = next(
        task_rows
        for task_rows in events.rows_written()
        if sum(task_rows) > 20 * len(posts)
    )
    assert max(pairs_per_task) < sum(pairs_per_task) / 2


def generate_steady_posts(num_wallets, posts_per_wallet):
    rng = random.Random(0)
    timestamps = range(NEW_YEAR, NEW_YEAR + 10**6)
    return [
        (f"w{wallet:04}", at)
        for wallet in range(num_wallets)
        for at in rng.sample(timestamps, posts_per_wallet)
    ]


def test_cadence_is_exact_for_hot_sparse_and_edge_case_nodes(
    spark, as_if_large, tmp_path
):
    posts = generate_steady_posts(100, 5) + [
        ("busy", NEW_YEAR + n // 2 * 977) for n in range(600)
    ]
    posts += product((None, "", " ", "Mixed", "mIXED"), (-90_000, 0, 7, 7, NEW_YEAR))
    posts += [("once", 5), ("once", 0), ("never", 0), ("never", 0)]
    rows = posts_to_requests(posts)
    rows += rows[::50] + [row | {"createdAt": None} for row in rows[-30:]]
    data_dir = write_tables(tmp_path, {"dp_requests": rows})
    cadence_df = timing.request_cadence(spark, data_dir)
    assert_matches_sql(cadence_df, timing.REQUEST_CADENCE_SQL, data_dir)


def test_cadence_separates_nodes_with_colliding_hashes(spark, tmp_path):
    # Synthetic addresses constructed to have the same xxhash64 value.
    colliding_posts = [("twintwintwintwin", at) for at in (10, 30)]
    colliding_posts += [("mx9d4due3s7x0xrs", at) for at in (20, 70)]
    assert (
        create_df(spark, posts_to_requests(colliding_posts))
        .select(F.xxhash64("dproc"))
        .distinct()
        .count()
        == 1
    )
    data_dir = write_tables(
        tmp_path,
        {
            "dp_requests": posts_to_requests(
                generate_steady_posts(100, 5) + colliding_posts
            )
        },
    )
    cadence_df = timing.request_cadence(spark, data_dir)
    assert_matches_sql(cadence_df, timing.REQUEST_CADENCE_SQL, data_dir)


@pytest.mark.parametrize("posts", [[], [("a", 0), ("a", 0)]])
def test_cadence_is_empty_without_timestamps(spark, tmp_path, posts):
    data_dir = write_tables(tmp_path, {"dp_requests": posts_to_requests(posts)})
    assert timing.request_cadence(spark, data_dir).collect() == []


def test_cadence_shuffles_requests_once_and_preaggregates_bursts(
    spark, tmp_path, events
):
    steady_posts = generate_steady_posts(100, 50)
    burst_posts = [("flood", NEW_YEAR)] * 2500
    data_dir = write_tables(
        tmp_path, {"dp_requests": posts_to_requests(steady_posts + burst_posts)}
    )
    cadence_df = timing.request_cadence(spark, data_dir)
    assert_matches_sql(cadence_df, timing.REQUEST_CADENCE_SQL, data_dir)
    assert events.rows_shuffled() < 1.2 * len(steady_posts)
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
