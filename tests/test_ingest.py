import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from offerbook import schemas
from offerbook.operators import conform
from offerbook.operators.reconcile import merge_status_updates
from offerbook.plans import ingest, upkeep
from offerbook.sources.tables import KeyedTable, Table
from tests.events import SparkEventLog
from tests.support import (
    DAY,
    NEW_YEAR,
    column,
    collect_dicts,
    encode,
    create_df,
    request,
    collect_sorted_tuples,
)

RECORDS = st.fixed_dictionaries(
    {
        "dproc": st.binary(min_size=20, max_size=20).map(lambda raw: "0x" + raw.hex()),
        **{
            name: st.integers(0, 2**bits - 1) | st.just(2**bits - 1)
            for name, bits in schemas.SOURCE_BITS.items()
        },
    }
)


@pytest.fixture
def store(spark, tmp_path):
    return Table(spark, tmp_path / "store", schemas.REQUESTS_SCHEMA)


@given(st.lists(RECORDS, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, records):
    payloads = [
        {"dpRequestId": n, "payload": encode(record)}
        for n, record in enumerate(records)
    ]
    decoded_df = conform.decode_requests(
        create_df(spark, payloads, schemas.PAYLOADS_SCHEMA)
    )
    assert (
        collect_dicts(decoded_df.orderBy("dpRequestId").select(*schemas.VALUE_COLUMNS))
        == records
    )


def test_clamp_to_storage_is_idempotent(spark, awkward):
    conformed_df = conform.conform_requests(
        create_df(spark, awkward["request_feed"], schemas.FEED_SCHEMA)
    )
    clamped_df = conform.clamp_to_storage(conformed_df)
    reclamped_df = conform.clamp_to_storage(clamped_df)
    assert collect_sorted_tuples(reclamped_df.drop("clipped")) == collect_sorted_tuples(
        clamped_df.drop("clipped")
    )
    assert any(column(clamped_df, "clipped")) and not any(
        column(reclamped_df, "clipped")
    )


def test_append_keeps_first_write_and_ignores_replays(spark, store):
    first_batch = [request(1, status=5), request(1, status=4), request(None)]
    second_batch = [request(1, status=0, local_created_at=0), request(2)]
    added_counts = [
        ingest.append_new_requests(store, create_df(spark, batch, schemas.FEED_SCHEMA))
        for batch in (first_batch, second_batch, second_batch, [])
    ]
    assert added_counts == [1, 1, 0, 0]
    assert collect_sorted_tuples(store.read(), "dpRequestId", "status") == [
        (1, 4),
        (2, 0),
    ]


def test_ingest_payloads_is_idempotent(spark, store, tmp_path):
    quarantine = Table(
        spark, tmp_path / "quarantine", schemas.PAYLOAD_QUARANTINE_SCHEMA
    )
    rows = [
        {"dpRequestId": 1, "payload": payload}
        for payload in (encode(request(1)), "0x", "0x")
    ]
    payloads_df = create_df(spark, rows, schemas.PAYLOADS_SCHEMA)
    assert (
        ingest.ingest_payloads(store, quarantine, payloads_df, NEW_YEAR, "first") == 1
    )
    assert (
        ingest.ingest_payloads(store, quarantine, payloads_df, NEW_YEAR, "first") == 0
    )
    assert (
        collect_sorted_tuples(quarantine.read())
        == [(1, "0x", "is not 578 characters long")] * 2
    )


def test_union_of_accepted_and_quarantined_rows_equals_feed(spark, awkward, tmp_path):
    accepted = Table(spark, tmp_path / "accepted", schemas.FEED_SCHEMA)
    quarantine = Table(spark, tmp_path / "quarantine", schemas.FEED_QUARANTINE_SCHEMA)
    feed_df = create_df(spark, awkward["request_feed"], schemas.FEED_SCHEMA)
    ingest.validate_feed(accepted, quarantine, feed_df, "first")
    assert collect_sorted_tuples(
        accepted.read().union(quarantine.read().drop("bad_columns"))
    ) == collect_sorted_tuples(feed_df)


def test_status_merge_ignores_duplicate_and_stale_updates(spark):
    def create_feed_df(*updates):
        rows = [
            request(1, local_created_at=at, status=status) for at, status in updates
        ]
        return create_df(spark, rows, schemas.FEED_SCHEMA)

    stored_df = create_df(spark, [request(1, local_created_at=10)])
    merged_df = merge_status_updates(
        stored_df, create_feed_df((30, 1), (30, 2), (40, -1), (50, None))
    )
    remerged_df = merge_status_updates(
        merged_df, create_feed_df((20, 9), (30, 1), (30, 2))
    )
    assert collect_sorted_tuples(merged_df, "status", "status_read_at") == [(2, 30)]
    assert collect_sorted_tuples(remerged_df) == collect_sorted_tuples(merged_df)


def test_daily_summary_rewrites_only_days_with_new_requests(spark, store, tmp_path):
    summary = KeyedTable(
        spark, tmp_path / "summary", upkeep.DAILY_SUMMARY_SCHEMA, ["utc_day"]
    )
    store.append(
        create_df(
            spark, [request(day, at=NEW_YEAR + day * DAY + 1) for day in range(3)]
        )
    )
    upkeep.refresh_daily_summary(summary, store)
    feed_df = create_df(
        spark, [request(0), request(7, "b", NEW_YEAR + DAY + 5)], schemas.FEED_SCHEMA
    )
    for _ in range(2):
        ingest.append_new_requests(store, feed_df)
        upkeep.refresh_daily_summary(summary, store)
    assert collect_sorted_tuples(summary.read_appended().drop("utc_day")) == [(2, 2, 1)]
    assert column(summary.read(), "requests") == [1, 1, 2]


def test_daily_summary_pushes_down_filters_for_late_and_new_days(
    spark, store, tmp_path
):
    summary = KeyedTable(
        spark, tmp_path / "summary", upkeep.DAILY_SUMMARY_SCHEMA, ["utc_day"]
    )
    store.append(
        create_df(
            spark, [request(day, at=NEW_YEAR + day * DAY + 1) for day in range(30)]
        )
    )
    upkeep.refresh_daily_summary(summary, store)
    day_starts = [NEW_YEAR, NEW_YEAR + 30 * DAY]
    store.append(
        create_df(spark, [request(start, at=start + 5) for start in day_starts])
    )
    events = SparkEventLog(spark)
    upkeep.refresh_daily_summary(summary, store)
    late_day_filter, new_day_filter = (
        f"And(GreaterThanOrEqual(createdAt,{start}),LessThanOrEqual(createdAt,{start + DAY - 1}))"
        for start in day_starts
    )
    pushed_filters = re.findall(
        r"PushedFilters: \[.*?\], ReadSchema", "".join(events.plans())
    )
    assert any(
        f"Or({late_day_filter},{new_day_filter})" in filters
        for filters in pushed_filters
    )


def test_append_shuffles_full_rows_once(spark, as_if_large, store, events):
    ingest.append_new_requests(
        store, create_df(spark, map(request, range(9)), schemas.FEED_SCHEMA)
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\((?!wanted_id)", events.plans()[-1]))
        == 1
    )


def test_partition_store_by_day_is_idempotent(spark, tmp_path):
    stored_df = create_df(
        spark, [request(0, at=0), request(1, at=NEW_YEAR), request(2, at=NEW_YEAR - 1)]
    )
    for _ in range(2):
        manifest_df = upkeep.partition_store_by_day(stored_df, str(tmp_path))
    partitions = sorted(path.name for path in (tmp_path / "by_day").glob("utc_day=*"))
    assert partitions == [
        "utc_day=1970-01-01",
        "utc_day=2023-12-31",
        "utc_day=2024-01-01",
    ]
    assert column(manifest_df, "row_count") == [1, 1, 1]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "by_day")).drop("utc_day")
    ) == collect_sorted_tuples(stored_df)
