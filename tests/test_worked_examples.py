"""Small test cases with expected results calculated by hand, independently of any SQL."""

from dataclasses import replace
from datetime import date

import pytest

from offerbook import schemas
from offerbook.plans import ingest, upkeep
from offerbook.plans.refresh import Site, archive_old_requests, upsert_nodes
from offerbook.queries.catalog import all_queries
from offerbook.sources.tables import Table
from tests.support import (
    DAY,
    NEW_YEAR,
    make_address,
    call,
    column,
    create_df,
    request,
    collect_sorted_tuples,
    write_tables,
)

ABORTED_ERROR = "('Connection aborted.', reset)"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: all_queries()[query_name](
        spark, write_tables(tmp_path, tables)
    )


def make_chain_head(poll_id, block_number, polled_at=0, block_time=None):
    return dict(
        zip(
            schemas.CHAIN_HEADS_SCHEMA.names,
            (poll_id, polled_at, block_number, block_time),
        )
    )


def make_requests_in_blocks(*block_numbers):
    return [
        request(index, block_number=block) for index, block in enumerate(block_numbers)
    ]


def test_count_as_of_block_is_inclusive_and_treats_zero_as_latest(run):
    polls = [
        make_chain_head(poll_id, block)
        for poll_id, block in enumerate([4, 5, 8, 9, 0, None])
    ]
    counts_df = run(
        "count_as_of_block",
        ledger_requests=make_requests_in_blocks(9, 5, 5),
        chain_heads=polls,
    )
    assert [row[-1] for row in collect_sorted_tuples(counts_df)] == [0, 2, 2, 3, 3, 3]


def test_lookback_misses_records_on_fast_chain_and_overshoots_on_slow_chain(run):
    polls = [
        make_chain_head(1, 90),
        make_chain_head(2, 100),
        make_chain_head(3, 0, 1),
        make_chain_head(4, 7, DAY - 1),
    ]
    polls += [
        make_chain_head(5, 13292 + 110, DAY),
        make_chain_head(6, 13292 + 95, DAY + 1),
    ]
    ledger_rows = make_requests_in_blocks(95, 100, 101, 110, 111)
    result_df = run(
        "lookback_calibration", ledger_requests=ledger_rows, chain_heads=polls
    )
    assert collect_sorted_tuples(result_df) == [(5, 110, 100, 2), (6, 95, 100, -1)]


def test_missing_request_times_are_linearly_interpolated_between_anchor_blocks(run):
    times_by_block = {10: [500, 400, 0], 13: [300], 5: [0], 11: [0], 15: [0], 30: [0]}
    block_time_pairs = [
        (block, ts) for block, timestamps in times_by_block.items() for ts in timestamps
    ]
    ledger_rows = [
        request(index, at=ts, block_number=block)
        for index, (block, ts) in enumerate(block_time_pairs)
    ]
    polls = [
        make_chain_head(1, 13, block_time=1),
        make_chain_head(2, 20, block_time=1000),
        make_chain_head(3, 16, block_time=0),
    ]
    result_df = run(
        "date_undated_requests", ledger_requests=ledger_rows, chain_heads=polls
    )
    assert collect_sorted_tuples(result_df.drop("dpRequestId", "dproc")) == [
        (5, None, 10, 400),
        (10, 10, 10, 400),
        (11, 10, 13, 366),
        (15, 13, 20, 500),
        (30, 20, None, 1000),
    ]


def test_request_exists_matches_on_id_not_index(run):
    lookups = [
        {"lookup_no": lookup_no, "wanted_id": id_}
        for lookup_no, id_ in enumerate([63, 64, 64, None, -1])
    ]
    result_df = run("request_exists", dp_requests=[request(63)], id_lookups=lookups)
    assert [row[-1] for row in collect_sorted_tuples(result_df)] == [0, 64, 64, 0, 0]


def test_fetch_results_are_routed_by_outcome(spark, tmp_path):
    error_sequences = [
        [ABORTED_ERROR, None, "late"],
        [ABORTED_ERROR, ""],
        [ABORTED_ERROR] * 31 + [None],
        [ABORTED_ERROR] * 2,
    ]
    responses = [
        (index, error)
        for index, errors in enumerate(error_sequences)
        for error in errors
    ]
    calls = [call(call_id, *response) for call_id, response in enumerate(responses)]
    success_table, failure_table = (
        Table(spark, tmp_path / name, schemas.FETCH_OUTCOMES_SCHEMA)
        for name in ("good", "bad")
    )
    ingest.route_fetch_results(
        success_table,
        failure_table,
        create_df(spark, calls * 2, schemas.FETCH_CALLS_SCHEMA),
        "log",
    )
    assert collect_sorted_tuples(success_table.read()) == [(0, 1, "ok", 2, None)]
    assert collect_sorted_tuples(failure_table.read()) == [
        (1, 1, "failed", 2, ""),
        (2, 1, "exhausted", 31, ABORTED_ERROR),
        (3, 1, "interrupted", 2, ABORTED_ERROR),
    ]


def test_gap_cause_prefers_any_successful_call_over_latest_call(run):
    calls = [
        call(1, 1),
        call(2, 1, "x"),
        call(3, 2, "x"),
        call(4, 2, ABORTED_ERROR),
        call(5, 0, "x"),
    ]
    calls += [call(6, 3, ABORTED_ERROR), *[call(7, 3, "connection aborted")] * 2]
    assert collect_sorted_tuples(
        run("gap_causes", dp_requests=[request(0), request(6)], fetch_calls=calls)
    ) == [
        ("aborted", 1, 2),
        ("failed", 1, 2),
        ("fetched_not_stored", 1, 2),
        ("never_called", 2, 0),
    ]


def test_backfill_writes_recovered_ids_and_remaining_gaps(spark, tmp_path):
    calls = [call(1, 1), call(2, 1, run_no=2), call(3, 2, "x"), call(4, 2, run_no=7)]
    calls += [call(5 + n, 4, "x", run_no=n) for n in range(3)]
    recovered_table = Table(spark, tmp_path / "recovered", upkeep.RECOVERED_IDS_SCHEMA)
    remaining_table = Table(spark, tmp_path / "left", schemas.ID_RANGES_SCHEMA)
    requests_df = create_df(spark, [request(0), request(6)])
    calls_df = create_df(spark, calls, schemas.FETCH_CALLS_SCHEMA)
    pass_stats_df = upkeep.backfill_until_stable(
        recovered_table, remaining_table, requests_df, calls_df
    )
    assert collect_sorted_tuples(pass_stats_df) == [
        (1, 3, 1, 4),
        (2, 2, 1, 3),
        (3, 1, 0, 3),
    ]
    assert collect_sorted_tuples(recovered_table.read()) == [(1, 1), (2, 2)]
    assert collect_sorted_tuples(remaining_table.read()) == [(3, 5, 3)]


def test_reconcile_distinguishes_clipped_values_from_real_mismatches(run):
    main_rows = [request(0), request(2, "A"), request(3, duration=600)]
    main_rows += [
        request(4, duration=600, status=1),
        request(999, status=1, minPrice=9),
        request(1000),
    ]
    mirror_rows = [request(1), request(2, local_created_at=0), request(3, duration=255)]
    mirror_rows += [request(4, duration=255), request(999)]
    summary_df = run(
        "reconcile_stores", dp_requests=main_rows, mirror_requests=mirror_rows
    )
    assert collect_sorted_tuples(summary_df) == [
        (0, 1, 1, 1, 1, 1, 1),
        (1000, 1, 0, 0, 0, 0, 0),
    ]


def test_merge_restores_only_clipped_values_in_mirror_rows(run):
    merged_df = run(
        "merge_stores",
        dp_requests=[request(0, duration=255)],
        mirror_requests=[request(n, duration=254 if n == 2 else 255) for n in range(5)],
        ledger_requests=[
            request(n, duration=9 if n == 3 else 600) for n in (0, 1, 2, 3, 7)
        ],
    )
    assert collect_sorted_tuples(
        merged_df, "dpRequestId", "duration", "origin", "restored"
    ) == [
        (0, 255, "main", False),
        (1, 600, "mirror", True),
        (2, 254, "mirror", False),
        (3, 255, "mirror", False),
        (4, 255, "mirror", False),
    ]


def make_requests_at_times(**times_by_node):
    node_time_pairs = [
        (node, ts) for node, timestamps in times_by_node.items() for ts in timestamps
    ]
    return [
        request(index, node, ts) for index, (node, ts) in enumerate(node_time_pairs)
    ]


def test_request_intervals_include_ties_and_skip_missing_timestamps(run):
    cadence_df = run(
        "request_cadence",
        dp_requests=make_requests_at_times(a=[0, 10, 10, 40], A=[20, DAY + 40], b=[5]),
    )
    assert collect_sorted_tuples(cadence_df) == [
        (make_address("a"), 4, (DAY + 30) / 4, 10, DAY, DAY)
    ]


def test_burst_requires_ten_requests_in_under_900_seconds(run):
    request_rows = make_requests_at_times(
        a=[100] * 9 + [999, 999, 1000, 0], b=[100] * 9 + [1000]
    )
    assert collect_sorted_tuples(run("request_bursts", dp_requests=request_rows)) == [
        (make_address("a"), 11, 999, 2, 12)
    ]


def test_online_intervals_merge_overlaps_and_span_midnight(run):
    request_rows = make_requests_at_times(
        a=[NEW_YEAR - 1800, NEW_YEAR - 900], b=[NEW_YEAR + 2699], c=[NEW_YEAR + 2700]
    )
    assert collect_sorted_tuples(
        run("peak_online_nodes", dp_requests=request_rows)
    ) == [
        (date(2023, 12, 31), 1, NEW_YEAR - 1800, pytest.approx(1800 / DAY)),
        (date(2024, 1, 1), 2, NEW_YEAR + 2699, pytest.approx((2700 + 7200) / DAY)),
    ]


def test_inactivity_gap_exceeds_30_minutes_and_excludes_boundary_blocks(run):
    block_time_pairs = [
        (1, 1900),
        (2, 1901),
        (2, 1902),
        (3, 3700),
        (4, 3701),
        (0, 2000),
    ]
    polls = [
        make_chain_head(poll_id, block, block_time=ts)
        for poll_id, (block, ts) in enumerate(block_time_pairs)
    ]
    ledger_rows = make_requests_at_times(a=[0, 100, 3701], b=[1900])
    assert collect_sorted_tuples(
        run("network_silences", ledger_requests=ledger_rows, chain_heads=polls)
    ) == [(1900, 3701, 1801, 2)]


@pytest.mark.parametrize("stop_in_between", [False, True])
def test_archive_preserves_all_time_stats_without_losing_or_duplicating_rows(
    spark, tmp_path, stop_in_between
):
    site = Site.in_folder(spark, str(tmp_path))
    site.store.append(
        create_df(spark, make_requests_at_times(a=[10], b=[20, 50, 5, 70]))
    )
    if stop_in_between:
        failing_store = Table(spark, site.store.folder.path, schemas.REQUESTS_SCHEMA)
        failing_store.replace = lambda df: 1 / 0
        with pytest.raises(ZeroDivisionError):
            archive_old_requests(replace(site, store=failing_store), cutoff=50)
        upsert_nodes(site)
        assert column(site.nodes.read(), "nodes_count") == [1, 4]

    for cutoff, retained_ids in ((50, [2, 3, 4]), (50, [2, 3, 4]), (99, [4])):
        archive_old_requests(site, cutoff)
        assert column(site.store.read()) == retained_ids
        assert column(site.archive.requests.read()) == list(range(retained_ids[0]))
    assert len(site.archive.requests.batches()) == 2

    site.store.append(create_df(spark, [request(5, "a", at=80)]))
    upsert_nodes(site)
    node_stats = collect_sorted_tuples(
        site.nodes.read(), "createdAt", "updated_at", "nodes_count"
    )
    assert node_stats == [(5, 70, 4), (10, 80, 2)]
