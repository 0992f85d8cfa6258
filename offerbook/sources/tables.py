"""Parquet tables with atomic, batch-level commits.

A table is a directory of numbered batches such as ``00000003-append``. Each batch is committed
with a single rename, so an interrupted job never leaves a partial write visible. Batches are
never modified or deleted, so a job can read a table while writing its next batch.

Consecutive small appends are merged into a *fold* batch such as ``00000016-fold-00000009``, which
readers use instead. This keeps the number of directories to scan low as appends accumulate.
"""

import hashlib
import re
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple, Protocol, Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerbook.scratch import materialize, observe_metrics
from offerbook.sources.folders import Folder

_BATCH_NAME = re.compile(r"(\d+)-(adopt|append|replace|compact|fold)(?:-(.+))?")
_LABEL = re.compile(r"[\w.-]+", re.ASCII)
_ADOPTED_PATH_FILE = "_adopted_path"
_STREAMED_PATHS_FILE = "paths"
_POSITION_PREFIX = "source-batch-"

# Merge this many consecutive batches if all are small and cover a similar number of appends.
_FOLD_AT = 8
_SMALL_BYTES = 64 * 2**20

# Used unless the session configures a codec. Spark's default cannot compress hex addresses, which
# dominate row size once their cardinality is too high for dictionary encoding.
_CODEC = "zstd"

Transform = Callable[[DataFrame], DataFrame]


class Storage(Protocol):
    """Table interface used by the sync and report jobs, backed by files or a database."""

    spark: SparkSession

    def create(self) -> Self:
        """Create the table if it does not exist, preserving any existing rows."""

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist."""

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""

    def replace(self, df: DataFrame) -> int:
        """Atomically overwrite the table with ``df`` and return the number of rows written."""


class ConcurrentWriteError(RuntimeError):
    """Another job wrote to the table after this job read it. Retrying is safe."""


class BrokenStreamError(RuntimeError):
    """Rows were overwritten, or expired before the stream read them. Use a new checkpoint."""


class Batch(NamedTuple):
    """A committed batch covering writes ``first`` to ``number``. Only folds span several writes."""

    name: str
    first: int
    number: int
    kind: str
    label: str | None

    @property
    def tier(self) -> int:
        """The compaction tier: roughly how many times the batch's rows have been merged."""
        return ((self.number - self.first + 1).bit_length() - 1) // (
            _FOLD_AT.bit_length() - 1
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_row_df = spark.range(1).select(F.lit(None).cast(schema).alias("row"))
    return null_row_df.select("row.*").limit(0)


class Table:
    """A table with a declared schema. It reads as empty until the first write.

    Writes accept an optional ``label`` as an idempotency key: a second write with the same label
    is skipped, so a replayed delivery or micro-batch is applied only once. The table assumes a
    single writer at a time and rejects writes based on a stale read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self._read_up_to: int | None = None

    def create(self) -> Self:
        """Create the table if it does not exist, preserving any existing rows."""
        self.folder.create()
        return self

    def adopt(self, parquet_path: str) -> Self:
        """Initialize the table from existing Parquet files without copying or modifying them.

        Does nothing if the table has already been written to.
        """
        if self.is_new():
            source = Folder(self.spark, parquet_path)
            if not source.exists():
                raise FileNotFoundError(parquet_path)
            with self.folder.draft() as staging_dir:
                staging_dir.write_text(_ADOPTED_PATH_FILE, source.absolute_path())
                self._commit(staging_dir, "adopt")
        return self

    def is_new(self) -> bool:
        """Return whether the table has no committed batches."""
        return not self.batches()

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        if label is None:
            return False
        if not _LABEL.fullmatch(label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        return any(batch.label == label for batch in self.batches())

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows, unaffected by later writes."""
        return self._read(self._snapshot())

    def read_appended(self) -> DataFrame:
        """Return the rows appended since the table was adopted or last rewritten."""
        return self._read(
            [batch for batch in self._snapshot() if _is_append_batch(batch)]
        )

    def read_batch(self, label: str) -> DataFrame:
        """Return the rows appended with the given label."""
        appends = [batch for batch in self.batches() if batch.kind == "append"]
        return self._read([batch for batch in appends if batch.label == label])

    def read_stream(
        self, checkpoint: str, max_bytes_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream the table's snapshot as of the stream's first start, plus all later appends.

        The start position is saved in ``checkpoint``, so a restart does not reprocess rows that
        were compacted or merged in the meantime. A restart that would miss rows is rejected.
        """
        checkpoint_dir = Folder(self.spark, checkpoint)
        start, *patterns = self._stream_start(checkpoint_dir).splitlines()
        if not self._can_resume(checkpoint_dir, int(start)):
            raise BrokenStreamError(self.folder.path)
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
        return reduce(DataFrame.union, map(reader.parquet, patterns))

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append ``df`` and return the row count. An empty batch is committed only if labeled."""
        if self.has(label):
            return 0
        self._fold()
        with self.folder.draft() as staging_dir:
            row_count = self._write(df, staging_dir)
            if row_count or label:
                self._commit(staging_dir, "append", label)
        return row_count

    def replace(self, df: DataFrame, label: str | None = None) -> int:
        """Overwrite the table with ``df``, which may derive from it, and return the row count."""
        return 0 if self.has(label) else self._add_batch(df, "replace", label)

    def compact(self, *sort_columns: str) -> None:
        """Rewrite the table as a single batch of sorted files to enable data skipping.

        The new batch inherits the last write's label, so the label survives when older batches
        expire.
        """
        sorted_df = (
            self.read()
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
        self._add_batch(sorted_df, "compact", self._last_label())

    def batches(self) -> list[Batch]:
        """List all committed batches, oldest first. A fold sorts after the batches it covers."""
        batches = []
        for match in filter(None, map(_BATCH_NAME.fullmatch, self.folder.names())):
            number, kind, suffix = match.groups()
            first, label = (suffix, None) if kind == "fold" else (number, suffix)
            batches.append(Batch(match[0], int(first), int(number), kind, label))
        return sorted(batches, key=lambda batch: (batch.number, -batch.first))

    def superseded_paths(self) -> list[str]:
        """List the batch paths that new readers do not need, for a retention policy to expire."""
        batches = self.batches()
        live_batches = set(_get_live_batches(batches))
        return [
            f"{self.folder.path}/{batch.name}"
            for batch in batches
            if batch not in live_batches
        ]

    def _fold(self) -> None:
        """Merge the latest small batches. A row is rewritten once per 8x growth of its batch."""
        while len(candidates := self._foldable()) >= _FOLD_AT:
            with self.folder.draft() as staging_dir:
                self._write(self._read(candidates).coalesce(1), staging_dir)
                staging_dir.rename(
                    self.folder
                    / f"{candidates[0].number:08d}-fold-{candidates[-1].first:08d}"
                )

    def _foldable(self) -> list[Batch]:
        """Return the trailing small batches at or below the latest batch's tier, newest first."""
        live_batches = _get_live_batches(self.batches())[::-1]
        candidates = list(
            takewhile(
                lambda batch: _is_append_batch(batch)
                and batch.tier <= live_batches[0].tier,
                live_batches,
            )
        )
        if len(candidates) < _FOLD_AT:
            return []
        return list(
            takewhile(
                lambda batch: (self.folder / batch.name).size() < _SMALL_BYTES,
                candidates,
            )
        )

    def _stream_start(self, checkpoint: Folder) -> str:
        """Return the stream's start position and source globs, saving them on the first call."""
        path = self.create().folder.absolute_path()
        manifest_dir = (
            checkpoint / f"start-{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        )
        if not manifest_dir.exists():
            live_batches = _get_live_batches(self.batches())
            adopted_globs = [
                _to_literal_glob(self._location(batch))
                for batch in live_batches
                if batch.kind == "adopt"
            ]
            batch_globs = [
                batch.name for batch in live_batches if batch.kind != "adopt"
            ]
            batch_globs += [
                f"{number_glob}-append*"
                for number_glob in _build_globs_above(
                    _get_last_batch_number(live_batches)
                )
            ]
            lines = [
                str(_get_last_batch_number(live_batches)),
                f"{path}/{{{','.join(batch_globs)}}}",
                *adopted_globs,
            ]
            with checkpoint.draft() as staging_dir:
                staging_dir.write_text(_STREAMED_PATHS_FILE, "\n".join(lines))
                staging_dir.rename(manifest_dir)
        return manifest_dir.read_text(_STREAMED_PATHS_FILE)

    def _can_resume(self, checkpoint: Folder, start: int) -> bool:
        """Check that every change since ``start`` is an append the stream has read or can read."""
        later_batches = [
            batch
            for batch in self.batches()
            if batch.number > start and batch.kind != "fold"
        ]
        if any(batch.kind in ("adopt", "replace") for batch in later_batches):
            return False
        expired_numbers = set(
            range(start + 1, _get_last_batch_number(later_batches))
        ) - {batch.number for batch in later_batches}
        file_log = checkpoint / "sources"
        if not expired_numbers or not file_log.exists():
            return not expired_numbers
        append_pattern = (
            rf"/{re.escape(quote(self.folder.path.rpartition('/')[2]))}/(\d+)-append"
        )
        batch_number = F.regexp_extract("value", append_pattern, 1).try_cast("long")
        file_log_df = self.spark.read.text(file_log.path, recursiveFileLookup=True)
        return not file_log_df.filter(batch_number >= max(expired_numbers)).isEmpty()

    def _snapshot(self) -> list[Batch]:
        batches = self.batches()
        self._read_up_to = _get_last_batch_number(batches)
        return _get_live_batches(batches)

    def _last_label(self) -> str | None:
        batches = self.batches()
        return batches[-1].label if batches else None

    def _location(self, batch: Batch) -> str:
        if batch.kind == "adopt":
            return (self.folder / batch.name).read_text(_ADOPTED_PATH_FILE)
        return f"{self.folder.path}/{batch.name}"

    def _read(self, batches: Sequence[Batch]) -> DataFrame:
        if not batches:
            return create_empty_df(self.spark, self.schema)
        locations = map(self._location, batches)
        return self.spark.read.schema(self.schema).parquet(
            *locations, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, folder: Folder) -> int:
        df, observation = observe_metrics(
            df.select(*self.schema.names).to(self.schema), n=F.count("*")
        )
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", _CODEC)
        df.write.parquet(folder.path, compression=codec)
        return observation.get["n"]

    def _add_batch(self, df: DataFrame, kind: str, label: str | None) -> int:
        with self.folder.draft() as staging_dir:
            row_count = self._write(df, staging_dir)
            self._commit(staging_dir, kind, label)
        return row_count

    def _commit(self, staging_dir: Folder, kind: str, label: str | None = None) -> None:
        position = _get_last_batch_number(self.batches())
        if self._read_up_to not in (None, position):
            raise ConcurrentWriteError(self.folder.path)
        staging_dir.rename(
            self.folder / "-".join(filter(None, [f"{position + 1:08d}", kind, label]))
        )
        if self._read_up_to is not None:
            self._read_up_to += 1


class KeyedTable(Table):
    """A merge-on-read table that supports upserts by key, writing only the changed rows.

    Reads take each key's rows from the latest batch containing that key. The table is compacted
    into a single batch whenever it has more than ``max_batches`` live batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_batches: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_batches = max_batches

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys present in ``matching``."""
        batches = self._snapshot()
        if not batches:
            return create_empty_df(self.spark, self.schema)
        batch_dfs = [
            self._read([batch]).withColumn("batch", F.lit(batch.number))
            for batch in batches
        ]
        df = reduce(DataFrame.union, batch_dfs)
        if matching is not None:
            df = df.join(matching.select(*self.keys), self.keys, "left_semi")
        if len(batches) > 1:
            latest_first_window = Window.partitionBy(*self.keys).orderBy(
                F.desc("batch")
            )
            df = df.withColumn("age", F.rank().over(latest_first_window)).filter(
                "age = 1"
            )
        return df.to(self.schema)

    def read_stream(
        self, checkpoint: str, max_bytes_per_trigger: int | None = None
    ) -> DataFrame:
        raise TypeError("a stream cannot take back the rows that an upsert replaces")

    def with_current(self, changes_df: DataFrame) -> DataFrame:
        """Union ``changes_df`` with the current rows for the same keys, ready to be merged."""
        if self.is_new():
            return changes_df
        changes_df = materialize(changes_df)
        return self.read(matching=changes_df).unionByName(changes_df)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Replace all rows for each key in ``df``, leaving other keys unchanged."""
        if not self.has(label):
            self._add_batch(df, "append", label)
        if len(_get_live_batches(self.batches())) > self.max_batches:
            self.compact(*self.keys)

    def follow(
        self, source: Table, build: Transform, update: Transform, topic: str = ""
    ) -> None:
        """Incrementally refresh this derived table from ``source``.

        ``update`` transforms the rows appended to the source since the last call into rows to
        upsert. On the first call, after the source is overwritten, or when ``topic`` changes,
        ``build`` recomputes the whole table from the full source instead. The source position is
        committed atomically with the rows.
        """
        batches = source.batches()
        prefix = f"{topic}{_POSITION_PREFIX}"
        label = f"{prefix}{_get_last_batch_number(batches)}"
        last_label = self._last_label() or ""
        appends = None
        if last_label.startswith(prefix):
            appends = _get_appends_after(batches, int(last_label.removeprefix(prefix)))
        if appends is None:
            self._add_batch(
                build(source._read(_get_live_batches(batches))), "replace", label
            )
        elif appends:
            self.upsert(update(source._read(appends)), label)

    def _foldable(self) -> list[Batch]:
        """Disable merging, because batch numbers identify the latest version of each key."""
        return []


def _get_last_batch_number(batches: list[Batch]) -> int:
    return batches[-1].number if batches else 0


def _is_append_batch(batch: Batch) -> bool:
    return batch.kind in ("append", "fold")


def _get_live_batches(batches: list[Batch]) -> list[Batch]:
    """Return the latest full-snapshot batch and the appends committed after it."""
    base = [batch for batch in batches if not _is_append_batch(batch)][-1:]
    appends = _get_appends_after(batches, _get_last_batch_number(base))
    if appends is None:
        raise FileNotFoundError(
            f"a batch before {batches[-1].name} is needed but was removed"
        )
    return base + appends


def _get_appends_after(batches: list[Batch], position: int) -> list[Batch] | None:
    """Return the fewest batches that cover the appends after ``position``.

    Returns ``None`` if the table was overwritten since then, or if some of those appends are only
    available in a batch that also contains earlier rows.
    """
    selected_batches = []
    cursor = _get_last_batch_number(batches)
    for batch in reversed(batches):
        preserves_rows = batch.kind not in ("adopt", "replace")
        if preserves_rows and batch.number == cursor and batch.first > position:
            selected_batches.append(batch)
            cursor = batch.first - 1
    return (
        list(filter(_is_append_batch, reversed(selected_batches)))
        if cursor == position
        else None
    )


def _build_globs_above(number: int) -> list[str]:
    """Build globs for batch numbers above ``number``, one per first differing digit position."""
    digits = f"{number:08d}"
    return [
        f"{digits[:index]}[{int(digit) + 1}-9]{'?' * (len(digits) - index - 1)}"
        for index, digit in enumerate(digits)
        if digit != "9"
    ]


def _to_literal_glob(path: str) -> str:
    """Return a glob matching only ``path``. File streams accept a single file only as a glob."""
    return f"{path[:-1]}[{path[-1]}]"
