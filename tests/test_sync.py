import logging
import sys
from collections import Counter
from dataclasses import replace
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from offerbook import schemas
from offerbook.plans.journal import JOURNAL_SCHEMA, iter_journaled_commits
from offerbook.plans.refresh import Site, export_report, refresh_report, upsert_nodes
from offerbook.plans.sync import Sync, SyncSettings
from offerbook.queries.setting import SYNC_TIME
from offerbook.queries.sync import sync_restart_after_stop
from offerbook.sources.ledger import ArchivedLedger
from offerbook.sources.remote import RemoteLedger, RetryPolicy
from offerbook.sources.reports import read_report
from offerbook.sources.tables import KeyedTable, Table
from tests.support import (
    DAY,
    NEW_YEAR,
    column,
    create_df,
    request,
    collect_sorted_tuples,
    write_tables,
)

AS_OF = NEW_YEAR + DAY + 60

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ScriptedClient:
    """Fake client for a source of ten records that becomes unusable after a connection error.

    ``script`` maps a record index, or ``"connect"``, to the exceptions to raise or responses
    to return on successive calls. Once those are exhausted, calls succeed.
    """

    def __init__(self, script, call_counts):
        self.script = script
        self.calls = call_counts
        self.is_broken = False
        self._turn("connect")

    def head_block(self):
        return 13292 + 4

    def length(self, block=None):
        return 10 if block is None else block

    def record(self, index):
        assert not self.is_broken
        return self._turn(index) or ("0xAB", 1, 2, 3, 4, 600, 5, index, NEW_YEAR + 1)

    def _turn(self, key):
        responses = self.script.get(key, [])[self.calls[key] :]
        self.calls[key] += 1
        if responses and isinstance(responses[0], Exception):
            self.is_broken = isinstance(responses[0], ConnectionError)
            raise responses[0]
        return responses[0] if responses else None


def create_remote_ledger(spark, script=None, **settings):
    connect = partial(ScriptedClient, script or {}, Counter())
    policy = RetryPolicy(delay_seconds=0)
    return RemoteLedger(spark, connect, connections=2, policy=policy, **settings)


def archive(spark, ids):
    return ArchivedLedger(
        create_df(spark, [request(n, "ab"[n % 2]) for n in ids], schemas.LEDGER_SCHEMA)
    )


@pytest.fixture
def store(spark, tmp_path):
    return Table(spark, tmp_path / "store", schemas.REQUESTS_SCHEMA)


def test_fetch_retries_only_aborted_connections_up_to_max_retries(spark):
    abort_error = ConnectionError("Connection aborted.")
    script = {
        1: [abort_error] * 2,
        2: [abort_error] * 30,
        3: [abort_error] * 31,
        4: [ValueError("connection aborted")],
        5: [abort_error, ValueError()],
        6: [("0xAB", 1, 2, 3, 4, 5, 6, 2**63, 8)],
        7: [("0xAB", 1)],
    }
    fetched_df = create_remote_ledger(spark, script).fetch(range(8))
    assert collect_sorted_tuples(
        fetched_df.selectExpr("dpRequestId", "attempts", "error IS NULL")
    ) == [
        (0, 1, True),
        (1, 3, True),
        (2, 31, True),
        (3, 31, False),
        (4, 1, False),
        (5, 2, False),
        (6, 1, False),
        (7, 1, False),
    ]


def test_sync_fails_when_read_method_is_missing(spark, store):
    ledger = create_remote_ledger(spark, {8: [NotImplementedError("no such method")]})
    with pytest.raises(PythonException, match="no such method"):
        Sync(store, ledger, AS_OF).catch_up()
    assert store.is_new()


def test_abort_while_connecting_is_retried(spark):
    ledger = create_remote_ledger(
        spark, {"connect": [ConnectionError("Connection aborted.")] * 2}
    )
    fetched_rows = collect_sorted_tuples(
        ledger.fetch(range(4)), "dpRequestId", "attempts", "error"
    )
    assert fetched_rows == [(0, 3, None), (1, 1, None), (2, 3, None), (3, 1, None)]
    assert ledger.length() == 10


def test_crash_keeps_earlier_commits_and_restart_fetches_only_remaining_ids(
    spark, store, tmp_path, caplog
):
    settings = SyncSettings(start_from_zero=True)
    failing_ledger = create_remote_ledger(
        spark, {9: [NotImplementedError("power cut")]}, ids_per_commit=4
    )
    with caplog.at_level(logging.INFO, "offerbook"), pytest.raises(PythonException):
        Sync(store, failing_ledger, AS_OF, settings).catch_up()
    assert column(store.read()) == list(range(8))
    assert [line[-3:] for line in caplog.messages if line.endswith("%")] == [
        "40%",
        "80%",
    ]

    fetch_log = Table(spark, tmp_path / "log", schemas.FETCH_RESULTS_SCHEMA)
    assert (
        Sync(
            store, create_remote_ledger(spark), AS_OF, settings, fetch_log=fetch_log
        ).catch_up()
        == 2
    )
    assert column(fetch_log.read()) == [8, 9]


def test_backfill_batches_by_missing_id_count_and_records_failures(
    spark, store, tmp_path
):
    store.append(create_df(spark, map(request, [0, 4, 5, 6, 7, 9])))
    still_missing = Table(spark, tmp_path / "missing", schemas.ID_RANGES_SCHEMA)
    ledger = create_remote_ledger(spark, {3: [LookupError()]}, ids_per_commit=2)
    assert Sync(store, ledger, AS_OF).backfill_gaps(still_missing) == 3
    assert len(store.batches()) == 3 and collect_sorted_tuples(
        still_missing.read()
    ) == [(3, 3, 1)]


def test_store_and_journal_are_consistent_after_crash_between_writes(
    spark, store, tmp_path
):
    fetch_log = Table(spark, tmp_path / "log", schemas.FETCH_RESULTS_SCHEMA)
    ledger = create_remote_ledger(
        spark, {n: [LookupError()] for n in (5, 6, 7, 8)}, ids_per_commit=5
    )
    sync = Sync(store, ledger, AS_OF, fetch_log=fetch_log)
    journal, failing_journal = (
        KeyedTable(spark, tmp_path / "j", JOURNAL_SCHEMA, ["batch_no"])
        for _ in range(2)
    )
    failing_journal.upsert = lambda rows: 1 / 0
    with pytest.raises(ZeroDivisionError):
        list(iter_journaled_commits(sync, failing_journal, batch_size=3))
    list(iter_journaled_commits(sync, journal, batch_size=3))
    assert collect_sorted_tuples(journal.read()) == [
        (1, 0, 2, 3, 0, 3, 3, 30),
        (2, 3, 5, 2, 1, 5, 5, 50),
        (3, 6, 8, 0, 3, 5, 5, 50),
        (4, 9, 9, 1, 0, 6, 9, 90),
    ]
    assert column(fetch_log.read()) == sorted([*range(10), 5, 6, 7, 8])


def test_adaptive_batch_size_follows_source_throughput(spark, store, monkeypatch):
    clock, batch_sizes = Mock(return_value=0), []
    monkeypatch.setattr("offerbook.plans.sync.monotonic", clock)
    settings = SyncSettings(ids_per_commit=2, seconds_per_commit=60)
    commits = Sync(store, archive(spark, range(35)), AS_OF, settings).scan(range(35))
    for commit, elapsed_seconds in zip(commits, [0, 30, 160, 600, 60, 60], strict=True):
        batch_sizes.append(commit.added)
        clock.return_value += elapsed_seconds
    assert batch_sizes == [2, 8, 16, 6, 2, 1]
    assert column(store.read()) == list(range(35))


def test_adaptive_backfill_respects_minimum_commit_count(spark, store):
    store.append(create_df(spark, map(request, [0, 10])))
    settings = SyncSettings(commits=3, ids_per_commit=1, seconds_per_commit=DAY)
    commits = Sync(store, archive(spark, range(11)), AS_OF, settings).commits()
    assert [commit.added for commit in commits] == [1, 2] * 3
    assert column(store.read()) == list(range(11))


def test_restart_extends_journal_without_rereading_it_per_commit(
    spark, store, tmp_path
):
    ledger = create_remote_ledger(
        spark, {n: [LookupError()] for n in (2, 3, 4, 5)}, ids_per_commit=2
    )
    sync = Sync(store, ledger, AS_OF, SyncSettings(seconds_per_commit=DAY))
    journal = KeyedTable(spark, tmp_path / "journal", JOURNAL_SCHEMA, ["batch_no"])
    next(iter_journaled_commits(sync, journal, batch_size=2))
    journal.read = Mock(wraps=journal.read)
    commits = iter_journaled_commits(sync, journal, batch_size=2)
    id_ranges, read_counts = zip(
        *[(commit.span, journal.read.call_count) for commit in commits]
    )
    assert id_ranges == (range(2, 4), range(4, 10), range(2, 4), range(4, 6))
    assert len(set(read_counts)) == 1
    assert collect_sorted_tuples(journal.read(), "batch_no", "store_rows", "done") == [
        (1, 2, 2),
        (2, 2, 2),
        (3, 2, 2),
        (4, 4, 7),
        (5, 6, 9),
    ]


def test_live_sync_uses_lookback_and_next_run_backfills_gaps(spark, store, tmp_path):
    dead_letters = Table(spark, tmp_path / "dead", schemas.DEAD_LETTERS_SCHEMA)
    flaky_ledger = create_remote_ledger(spark, {6: [LookupError("reverted")]})
    assert Sync(store, flaky_ledger, AS_OF, dead_letters=dead_letters).catch_up() == 5
    assert collect_sorted_tuples(dead_letters.read()) == [
        (6, AS_OF, "repair", 1, "reverted"),
        (6, AS_OF, "scan", 1, "reverted"),
    ]

    assert (
        Sync(
            store, create_remote_ledger(spark), AS_OF, SyncSettings(narrow=True)
        ).catch_up()
        == 1
    )
    assert collect_sorted_tuples(store.read(), "dpRequestId", "dproc", "duration") == [
        (index, "0xab", 255 if index == 6 else 600) for index in range(4, 10)
    ]


def test_start_from_zero_backfills_below_lowest_stored_id(spark, store):
    store.append(create_df(spark, [request(3), request(6)]))
    ledger = archive(spark, range(8))
    assert Sync(store, ledger, AS_OF).backfill_gaps() == 2
    assert (
        Sync(store, ledger, AS_OF, SyncSettings(start_from_zero=True)).catch_up() == 4
    )
    assert column(store.read()) == list(range(8))


def test_unfilled_gaps_are_recorded_and_reruns_are_idempotent(spark, store, tmp_path):
    still_missing = Table(spark, tmp_path / "missing", schemas.ID_RANGES_SCHEMA)
    store.append(create_df(spark, [request(1), request(6)]))
    sync = Sync(store, archive(spark, [0, 2, 5, 6, 7]), AS_OF)
    assert [sync.incremental_sync(), sync.incremental_sync()] == [1, 0]
    assert [sync.backfill_gaps(still_missing), sync.backfill_gaps()] == [2, 0]
    assert collect_sorted_tuples(still_missing.read()) == [(3, 4, 2)]
    assert len(store.batches()) == 3


def test_lookback_requires_head_block(spark, store):
    with pytest.raises(LookupError, match="latest block"):
        Sync(store, archive(spark, range(3)), AS_OF).catch_up()


@pytest.mark.parametrize("held", [[1, 4], [1, 3], []])
def test_restarted_sync_matches_uninterrupted_sync(spark, tmp_path, held):
    tables = {
        "ledger_requests": [request(index, "A", status=1) for index in range(1, 5)],
        "dp_requests": [request(index, "A") for index in held],
    }
    rows = sync_restart_after_stop(spark, write_tables(tmp_path, tables)).collect()
    assert sorted((row.dpRequestId, row.dproc[-1], row.status) for row in rows) == [
        (index, "A", 0) if index in held else (index, "a", 1) for index in range(1, 5)
    ]
    assert {row.local_created_at for row in rows if row.status} == {
        SYNC_TIME,
        SYNC_TIME + 3600,
    }


def test_empty_site_reports_no_nodes(spark, tmp_path):
    result = export_report(Site.in_folder(spark, str(tmp_path)), AS_OF)
    assert (result.total_nodes, result.active_nodes) == (0, 0)


def test_upsert_nodes_rolls_up_incrementally_and_overwrites_existing_counts(
    spark, tmp_path
):
    site = Site.in_folder(spark, str(tmp_path))
    existing_rows = [
        request(90 + n, node, updated_at=1, nodes_count=99)
        for n, node in enumerate("cd")
    ]
    site.nodes.append(create_df(spark, existing_rows, schemas.NODES_SCHEMA))
    for batch in (
        [request(0, "a"), request(1, "b")],
        [request(2, "A"), request(3, "c")],
    ):
        site.store.append(create_df(spark, batch))
        upsert_nodes(site)
    counts = collect_sorted_tuples(site.nodes.read(), "dpRequestId", "nodes_count")
    assert counts == [(1, 1), (2, 2), (3, 1), (91, 99)]
    assert column(site.rollup.read_appended()) == [2, 3]
