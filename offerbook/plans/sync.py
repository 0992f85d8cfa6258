"""Sync a store with a ledger: load new records first, then backfill gaps.

All progress is derived from the store itself, so an interrupted run needs no cleanup.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from time import monotonic
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerbook.operators.chain import BLOCK_SECONDS, HOURS_BACK, lookback_blocks
from offerbook.operators.conform import clamp_to_storage, conform_requests
from offerbook.operators.gaps import gap_ranges_from_bitset
from offerbook.operators.idsets import (
    Extent,
    split_range_at_multiples,
    split_range_by_quantiles,
    pack_ids,
    materialize_id_bitset,
    split_range,
    materialize_ids,
)
from offerbook.operators.progress import percent_done
from offerbook.scratch import observe_metrics
from offerbook.sources.ledger import Ledger
from offerbook.sources.tables import Storage

log = logging.getLogger(__name__)

# With adaptive commit sizing, the maximum ratio of a commit's size to the previous one's.
_MAX_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class SyncSettings:
    """Settings for a sync's starting point and write behavior.

    Attributes:
        start_from_zero: Cover the ledger from ID 0, including IDs below the store's minimum.
        hours_back: Lookback window for an empty store; ``None`` loads the whole ledger.
        block_seconds: Assumed block time, used to convert ``hours_back`` into blocks.
        narrow: Clip values to the ranges of a store with narrow column types.
        commits: Minimum number of commits per pass.
        ids_per_commit: Approximate maximum number of IDs fetched per commit, which bounds the work
            lost on interruption. Defaults to the ledger's own setting.
        overlap: Number of the store's highest IDs to refetch. They are not written again.
        seconds_per_commit: Target duration of a commit. If set, each pass starts with
            ``ids_per_commit`` and then uses the multiple of it that the source can serve in this
            time, so that per-commit overhead does not throttle a fast source.
    """

    start_from_zero: bool = False
    hours_back: float | None = HOURS_BACK
    block_seconds: float = BLOCK_SECONDS
    narrow: bool = False
    commits: int = 1
    ids_per_commit: int | None = None
    overlap: int = 0
    seconds_per_commit: float | None = None

    def __post_init__(self):
        must_be_positive = (
            self.commits,
            self.block_seconds,
            self.ids_per_commit,
            self.seconds_per_commit,
        )
        has_non_positive = any(
            value is not None and value <= 0 for value in must_be_positive
        )
        if has_non_positive or min(self.hours_back or 0, self.overlap) < 0:
            raise ValueError(f"settings out of range: {self}")


class Commit(NamedTuple):
    """Result of one commit: its ID range, the number of rows added and the failed fetches."""

    span: range
    added: int
    failed: DataFrame


@dataclass
class Sync:
    """A single sync run. Every row it writes is timestamped with ``ingested_at``.

    ``dead_letters`` receives a row for each failed fetch, and ``fetch_log`` one for every fetch.
    ``extent`` holds the store's last known ID range and row count.
    """

    store: Storage
    ledger: Ledger
    ingested_at: int
    settings: SyncSettings = SyncSettings()
    dead_letters: Storage | None = None
    fetch_log: Storage | None = None
    extent: Extent = Extent(range(0), 0)

    def catch_up(self) -> int:
        """Append new records, backfill gaps and return the number of rows added."""
        return _count_added_rows(self.commits())

    def commits(self) -> Iterator[Commit]:
        """Run `catch_up` one commit at a time. Safe to stop after any commit."""
        stored_bitset, self.extent = materialize_id_bitset(self.store.read())
        first_new_id = self._first_new()
        backfill_start = self._gap_floor(first_new_id)
        scan_range = self._news(first_new_id)
        yield from self.scan(scan_range)
        scanned_df = self.store.read().filter(F.col("dpRequestId") >= first_new_id)
        backfill_range = range(backfill_start, max(first_new_id, scan_range.stop))
        yield from self.repair(
            backfill_range, stored_bitset.union(pack_ids(scanned_df))
        )

    def incremental_sync(self) -> int:
        """Append the records above the store's highest ID, without backfilling gaps."""
        self.extent = Extent.of(self.store.read())
        return _count_added_rows(self.scan(self._news(self._first_new())))

    def backfill_gaps(self, still_missing: Storage | None = None) -> int:
        """Fetch every missing ID from the ledger once.

        Unfilled gaps are left for the next run and written to ``still_missing`` as ranges.
        """
        stored_bitset, self.extent = materialize_id_bitset(self.store.read())
        gaps = self.ledger.unstored_ids(
            stored_bitset, range(self._gap_floor(0), self.extent.span.stop)
        )
        missing_ids, extent = materialize_ids(gaps)
        commits = list(self._fill(missing_ids, extent))
        if still_missing is not None:
            failed_dfs = [commit.failed.select("dpRequestId") for commit in commits]
            filled_ids = missing_ids.join(
                reduce(DataFrame.union, failed_dfs, missing_ids.limit(0)),
                "dpRequestId",
                "anti",
            )
            still_missing.replace(
                gap_ranges_from_bitset(stored_bitset.union(pack_ids(filled_ids)))
            )
        return _count_added_rows(commits)

    def scan(self, id_range: range) -> Iterator[Commit]:
        """Fetch a full ID range and append the records above the store's ``extent``."""
        commit_size = self.settings.ids_per_commit or self.ledger.ids_per_commit
        for subrange in split_range(id_range, self.settings.commits):
            for commit_range in self._paced(
                split_range_at_multiples(subrange, commit_size)
                if commit_size
                else [subrange]
            ):
                min_id = (
                    self.extent.span.stop if self.extent.count else commit_range.start
                )
                commit = self._commit(
                    self.ledger.fetch(commit_range), commit_range, min_id, "scan"
                )
                log.info(
                    "the scan has come through %d%%", self.percent_done(id_range.stop)
                )
                yield commit

    def repair(self, id_range: range, stored_bitset: DataFrame) -> Iterator[Commit]:
        """Fetch the IDs in ``id_range`` missing from ``stored_bitset`` and append the results."""
        if id_range:
            yield from self._fill(
                *materialize_ids(self.ledger.unstored_ids(stored_bitset, id_range))
            )

    def percent_done(self, ledger_length: int) -> int:
        """Return the store's sync progress as a percentage of the ledger length."""
        return percent_done(
            max(self.extent.count, self.extent.span.stop - 1), ledger_length
        )

    def _first_new(self) -> int:
        """Return the scan's start ID. Queries the ledger only for an empty store's lookback."""
        settings = self.settings
        if self.extent.count or settings.start_from_zero or settings.hours_back is None:
            return self.extent.span.stop
        num_blocks = lookback_blocks(settings.hours_back, settings.block_seconds)
        return self.ledger.length(self.ledger.head_block() - num_blocks)

    def _news(self, first_new_id: int) -> range:
        return self.ledger.span_from(
            first_new_id - min(self.settings.overlap, self.extent.count)
        )

    def _gap_floor(self, default_id: int) -> int:
        if self.settings.start_from_zero:
            return 0
        return self.extent.span.start if self.extent.count else default_id

    def _fill(self, missing_ids: DataFrame, extent: Extent) -> Iterator[Commit]:
        commit_size = self.settings.ids_per_commit or self.ledger.ids_per_commit
        num_ranges = max(
            self.settings.commits, -(-extent.count // commit_size) if commit_size else 1
        )
        id_ranges = split_range_by_quantiles(missing_ids, extent.span, num_ranges)
        for indices in split_range(range(len(id_ranges)), self.settings.commits):
            for commit_range in self._paced(id_ranges[indices.start : indices.stop]):
                yield self._commit(
                    self.ledger.fetch(commit_range, missing_ids),
                    commit_range,
                    commit_range.start,
                    "repair",
                )

    def _paced(self, id_ranges: Iterable[range]) -> Iterator[range]:
        """Merge consecutive ranges into commits, sized by the previous commit's duration."""
        id_ranges = iter(id_ranges)
        ranges_per_commit = 1
        target_seconds = self.settings.seconds_per_commit
        while batch := list(islice(id_ranges, ranges_per_commit)):
            start_time = monotonic()
            yield range(batch[0].start, batch[-1].stop)
            if target_seconds:
                elapsed = max(
                    monotonic() - start_time, target_seconds / _MAX_GROWTH_FACTOR
                )
                ranges_per_commit = max(
                    int(ranges_per_commit * target_seconds / elapsed), 1
                )

    def _commit(
        self, fetched_df: DataFrame, id_range: range, min_id: int, sync_pass: str
    ) -> Commit:
        """Append records from ``min_id`` up. They are known to be new, so no anti-join is needed."""
        error = F.col("error")
        audit_cols = {"run_at": F.lit(self.ingested_at), "sync_pass": F.lit(sync_pass)}
        fetched_df = fetched_df.withColumns(audit_cols)
        failed_df = fetched_df.filter(error.isNotNull())
        for table, df in ((self.fetch_log, fetched_df), (self.dead_letters, failed_df)):
            if table is not None:
                table.append(df)

        new_df = fetched_df.filter(error.isNull() & (F.col("dpRequestId") >= min_id))
        df, observation = observe_metrics(
            conform_requests(new_df, self.ingested_at), **Extent.figures()
        )
        added_count = self.store.append(
            clamp_to_storage(df) if self.settings.narrow else df
        )
        if added_count:
            self.extent = self.extent.plus(Extent.from_figures(**observation.get))
        log.info(
            "stored %d requests between %d and %d",
            added_count,
            id_range.start,
            id_range.stop - 1,
        )
        return Commit(id_range, added_count, failed_df)


def _count_added_rows(commits: Iterable[Commit]) -> int:
    return sum(commit.added for commit in commits)
