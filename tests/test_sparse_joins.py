"""Tests that selective joins against a large table avoid shuffling its unmatched rows."""

from offerbook import schemas
from offerbook.operators.bitsets import _FILTER_BITS, split_by_bitset
from offerbook.queries import sync, upkeep
from offerbook.sources.ledger import ArchivedLedger
from tests.support import assert_matches_sql, column, create_df, request, write_tables

SIZE = 5000


def ids(spark, values):
    return create_df(
        spark, [{"dpRequestId": value} for value in values], schemas.REQUEST_ID_SCHEMA
    )


def test_bitset_split_matches_all_members_and_preserves_all_rows(spark):
    members = [-(2**63), -1, 0, 0, 63, 64, 1023, 1024, 2**63 - 1]
    non_members = [None, -2, 1, 65, 128, 5000]
    split_dfs = split_by_bitset(
        ids(spark, members + non_members), ids(spark, [*members, None]), "dpRequestId"
    )
    assert [column(df) for df in split_dfs] == [members, non_members]


def test_fetch_excludes_bitset_false_positives(spark):
    ledger = ArchivedLedger(
        create_df(spark, map(request, [7, 7 + _FILTER_BITS]), schemas.LEDGER_SCHEMA)
    )
    assert column(ledger.fetch(range(2 * _FILTER_BITS), ids(spark, [7]))) == [7]


def test_backfill_does_not_shuffle_ledger(spark, as_if_large, tmp_path, events):
    tables = {
        "ledger_requests": [request(index, duration=600) for index in range(SIZE)],
        "mirror_requests": [
            request(index) for index in range(SIZE - 9) if index % 100 != 1
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    store_df = sync.sync_narrow_store(spark, data_dir)
    assert_matches_sql(store_df, sync.SYNC_NARROW_STORE_SQL, data_dir)
    assert events.rows_shuffled() < SIZE / 5


def test_status_merge_does_not_shuffle_store(spark, as_if_large, tmp_path, events):
    updates = [
        (index, index % 3 + 9)
        for index in [*range(0, SIZE + 200, 100), 1 + _FILTER_BITS]
    ]
    tables = {
        "dp_requests": [request(index, local_created_at=10) for index in range(SIZE)],
        "request_feed": [
            request(index, local_created_at=at, status=2) for index, at in updates
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    store_df = upkeep.merge_status_updates(spark, data_dir)
    assert_matches_sql(store_df, upkeep.MERGE_STATUS_UPDATES_SQL, data_dir)
    assert events.rows_shuffled() < SIZE / 5
