from itertools import pairwise

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerbook.operators import gaps, idsets, progress
from offerbook.schemas import REQUEST_ID_SCHEMA
from offerbook.sql import register_views_and_functions
from tests.support import column, create_df, request, collect_sorted_tuples

ID_SETS = st.sets(st.integers(-130, 200), min_size=20)


def create_store_df(spark, ids):
    return create_df(spark, [request(index) for index in ids])


def test_split_range_covers_range_without_empty_splits():
    assert idsets.split_range(range(3, 10), 3) == [
        range(3, 5),
        range(5, 7),
        range(7, 10),
    ]
    assert idsets.split_range(range(4, 6), 9) == [range(4, 5), range(5, 6)]
    assert idsets.split_range(range(0), 2) == idsets.split_range(range(9, 2), 2) == []


@given(ID_SETS)
@example(set())
@example({63})
@example({-65, -64, *range(-1, 129), 191, 192})
def test_gaps_are_complement_of_stored_ids(spark, as_if_large, ids):
    stored_df = create_store_df(spark, ids)
    expected = sorted(set(range(min(ids, default=0), max(ids, default=0))) - ids)
    ranges = collect_sorted_tuples(gaps.gap_ranges(stored_df))
    assert column(gaps.missing_ids(stored_df)) == expected
    assert [
        missing_id for first, last, _ in ranges for missing_id in range(first, last + 1)
    ] == expected
    assert all(first - 1 in ids and last + 1 in ids for first, last, _ in ranges)


@given(ID_SETS, ID_SETS)
def test_bitset_subtraction_matches_set_difference(spark, batch_ids, stored_ids):
    batch_df = create_store_df(spark, batch_ids)
    stored_df = create_store_df(spark, stored_ids)
    assert column(
        idsets.subtract_packed_ids(batch_df, idsets.pack_ids(stored_df))
    ) == sorted(batch_ids - stored_ids)
    assert column(idsets.filter_new_records(batch_df, stored_df)) == sorted(
        batch_ids - stored_ids
    )
    assert idsets.materialize_id_bitset(stored_df)[1] == (
        range(min(stored_ids), max(stored_ids) + 1),
        len(stored_ids),
    )


def test_finds_gaps_within_and_across_blocks_at_every_level(spark):
    boundaries = [sign * 2**bits for sign in (-1, 1) for bits in (6, 18, 33, 48, 60)]
    ids = sorted(
        {boundary + offset for boundary in boundaries for offset in (-3, -1, 0, 2)}
    )
    expected = [(a + 1, b - 1, b - a - 1) for a, b in pairwise(ids) if b > a + 1]
    assert (
        collect_sorted_tuples(gaps.gap_ranges(create_store_df(spark, ids))) == expected
    )
    assert idsets.materialize_id_bitset(create_store_df(spark, [-1, 63]))[1] == (
        range(-1, 64),
        2,
    )


def test_late_arriving_id_does_not_cause_full_store_scan(spark):
    batch_df = create_store_df(spark, [3, None, 996, 998])
    assert column(
        idsets.prune_to_batch_ranges(create_store_df(spark, range(1000)), batch_df)
    ) == [3, 996, 998]


def test_large_gap_is_not_fully_enumerated(spark):
    max_id = 2**63 - 1
    stored_df = create_df(
        spark, [{"dpRequestId": index} for index in (0, 2, max_id)], REQUEST_ID_SCHEMA
    )
    assert collect_sorted_tuples(gaps.gap_ranges(stored_df)) == [
        (1, 1, 1),
        (3, max_id - 1, max_id - 3),
    ]
    assert column(gaps.gap_page(stored_df, cursor=0, per_page=3)) == [1, 3, 4]


def test_missing_record_count_matches_missing_ids_from_zero(spark):
    stored_df = create_store_df(spark, [2, 5, 6, 9])
    assert column(gaps.missing_ids(stored_df, floor=0)) == [0, 1, 3, 4, 7, 8]
    assert collect_sorted_tuples(progress.missing_count(stored_df)) == [(6,)]


def test_pagination_covers_all_missing_ids(spark, as_if_large):
    stored_df = create_store_df(spark, [0, 1, 2, 6, 8, 9])
    assert collect_sorted_tuples(gaps.gap_pages(stored_df, per_page=2)) == [
        (1, 0, [3, 4], 2, 5, 10),
        (2, 5, [5, 7], 2, 8, 10),
    ]
    assert [
        row.dpRequestId for row in gaps.gap_page(stored_df, 5, per_page=2).collect()
    ] == [5, 7]


def test_sql_missing_ids_accepts_cursor_and_page_size(spark, events):
    register_views_and_functions(create_store_df(spark, [1, 2, 6, 8, 10**15]))
    assert events.job_count() == 0
    assert collect_sorted_tuples(spark.sql("SELECT * FROM missing_ids(4, 4)")) == [
        (1, 4),
        (2, 5),
        (3, 7),
        (4, 9),
    ]
    assert (
        collect_sorted_tuples(spark.sql(f"SELECT * FROM missing_ids({10**15}, 4)"))
        == []
    )
    assert collect_sorted_tuples(spark.sql("SELECT missing_count()")) == [(10**15 - 4,)]
    assert collect_sorted_tuples(spark.sql("SELECT nodes_count FROM node_rollup")) == [
        (5,)
    ]


def test_sync_progress_is_exact_and_reduced_for_large_backlog(spark):
    def compute_percent_done(stored_ids, ledger_length):
        row = progress.compute_sync_progress(
            create_store_df(spark, stored_ids), F.lit(ledger_length)
        ).first()
        assert progress.percent_done(row.done, ledger_length) == row.percent_done
        return row.percent_done

    assert compute_percent_done([7], 100) == 7
    assert compute_percent_done([1001], 2000) == 51
    assert compute_percent_done([1000], 2000) == 49
    assert compute_percent_done([30], 10) == 300
    assert compute_percent_done([], 5000) == compute_percent_done([5], 0) == 0
