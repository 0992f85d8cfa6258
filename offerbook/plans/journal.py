"""A long-running initial sync that checkpoints its progress in a journal table.

The ledger is scanned from ID 0 in fixed-size batches. Each commit stores whole batches and then
journals them. Journal rows are derived from the store, so if the job is interrupted between the
two writes, they are written on the next run and nothing is fetched twice.
"""

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import functions as F

from offerbook.functions.numbers import floor_div
from offerbook.operators.idsets import Extent, pack_ids, filter_by_id_range
from offerbook.operators.ordering import with_preceding_aggregates
from offerbook.operators.progress import percent_done_column
from offerbook.plans.sync import Commit, Sync
from offerbook.schemas import LONG, build_schema
from offerbook.scratch import observe_metrics, scratch_scope
from offerbook.sources.tables import KeyedTable, Storage

BATCH_SIZE = 900

JOURNAL_SCHEMA = build_schema(
    batch_no=LONG,
    first_id=LONG,
    last_id=LONG,
    stored=LONG,
    lost=LONG,
    store_rows=LONG,
    done=LONG,
    percent_done=LONG,
)


class _JournalTotals(NamedTuple):
    """Running totals of a journal row, carried forward into subsequent rows."""

    store_rows: int = 0
    done: int = 0


def iter_journaled_commits(
    sync: Sync, journal: KeyedTable, batch_size: int = BATCH_SIZE
) -> Iterator[Commit]:
    """Scan the uncommitted batches, then retry the gaps once. Safe to stop after any commit.

    ``journal`` is keyed by ``batch_no``. The sync's commit size is rounded up to whole batches.
    """

    def round_up_to_batch(count: int) -> int:
        return -(-count // batch_size) * batch_size

    ledger_length = sync.ledger.span_from(0).stop
    commit_size = round_up_to_batch(
        sync.settings.ids_per_commit or sync.ledger.ids_per_commit or ledger_length + 1
    )
    settings = replace(sync.settings, commits=1, ids_per_commit=commit_size)
    sync = replace(
        sync, settings=settings, extent=Extent.of(sync.store.create().read())
    )

    resume_id = journal.read().agg(F.max(F.col("last_id") + 1)).first()[0] or 0
    last_full_batch = journal.read().filter(
        F.col("batch_no") == resume_id // batch_size
    )
    totals = _JournalTotals(
        *(last_full_batch.select(*_JournalTotals._fields).first() or ())
    )
    if sync.extent.span.stop > resume_id:
        unjournaled_range = range(
            resume_id, min(round_up_to_batch(sync.extent.span.stop), ledger_length)
        )
        totals = _write_journal_entries(
            journal, sync.store, unjournaled_range, totals, batch_size, ledger_length
        )
        resume_id = unjournaled_range.stop
    for commit in sync.scan(range(resume_id, ledger_length)):
        totals = _write_journal_entries(
            journal, sync.store, commit.span, totals, batch_size, ledger_length
        )
        yield commit
    yield from sync.repair(range(ledger_length), pack_ids(sync.store.read()))


def _write_journal_entries(
    journal: KeyedTable,
    store: Storage,
    id_range: range,
    prev_totals: _JournalTotals,
    batch_size: int,
    ledger_length: int,
) -> _JournalTotals:
    """Upsert a row for each batch overlapping ``id_range`` and return the last batch's totals."""
    prev_batch_no = id_range.start // batch_size
    last_batch_no = -(-id_range.stop // batch_size)
    prev_store_rows, prev_done = prev_totals

    batch_stats = (
        filter_by_id_range(
            store.read(), range(prev_batch_no * batch_size, id_range.stop)
        )
        .groupBy((floor_div(F.col("dpRequestId"), batch_size) + 1).alias("batch_no"))
        .agg(F.count("*").alias("stored"), F.max("dpRequestId").alias("highest"))
    )
    batches = store.spark.range(prev_batch_no + 1, last_batch_no + 1).toDF("batch_no")
    first_id = (F.col("batch_no") - 1) * batch_size
    last_id = F.least(first_id + batch_size, F.lit(id_range.stop)) - 1
    store_rows = prev_store_rows + F.col("stored_before") + F.col("stored")
    done = F.greatest(store_rows, "highest", "highest_before", F.lit(prev_done))
    journal_cols = {
        "first_id": first_id,
        "last_id": last_id,
        "lost": last_id - first_id + 1 - F.col("stored"),
        "store_rows": store_rows,
        "done": done,
        "percent_done": percent_done_column(done, F.lit(ledger_length).cast("long")),
    }
    with scratch_scope(store.spark):
        cumulative_df = with_preceding_aggregates(
            batches.join(batch_stats, "batch_no", "left").fillna(0),
            ["batch_no"],
            sums={"stored_before": "stored"},
            maxima={"highest_before": "highest"},
        )
        max_aggs = {name: F.max(name) for name in _JournalTotals._fields}
        entries_df, observation = observe_metrics(
            cumulative_df.withColumns(journal_cols), **max_aggs
        )
        journal.upsert(entries_df)
    return _JournalTotals(**observation.get)
