"""Sequence packing that gives each training sequence the target mixture of sources.

Each source is a token queue, and deficit round-robin allocates its tokens to sequences. The
schedule depends only on the queue lengths and weights, so each document's block of sequences can
be computed independently. Each block is then packed by a separate task, starting from the deficits
left by the preceding blocks. Token ids are shuffled once, in equal-sized blocks regardless of
source or document size.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from offerbook.functions.numbers import constant_array
from offerbook.llm.arrays import (
    iter_batch_chunks,
    limit_arrow_batch_size,
    lengths_to_offsets,
    broadcast_worker_singleton,
    run_offsets,
)
from offerbook.llm.corpus import text_or_empty
from offerbook.llm.round_robin import DeficitRoundRobin
from offerbook.llm.token_ids import Encoder
from offerbook.scratch import materialize
from offerbook.session import get_shuffle_partitions

_QUEUED_DOCS_SCHEMA = (
    "doc_id bigint, source string, queue int, ids binary, doc_tokens bigint"
)
_SEQUENCES_SCHEMA = """
    sequence_id bigint,
    pieces array<struct<doc_id: bigint, source: string, start: bigint, length: bigint,
                        doc_tokens: bigint, offset: bigint, ids: binary>>"""


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = 4096,
    weights: Mapping[str, float] | None = None,
    most_queues: int = 64,
    block_sequences: int = 256,
) -> DataFrame:
    """Tokenize documents and pack every token exactly once into rows of ``(sequence_id, pieces)``.

    Each piece contains its ``doc_id`` and ``source``, its ``start`` in the document, its ``length``,
    the document's ``doc_tokens``, its ``offset`` in the sequence, and its ``ids`` as little-endian
    unsigned 32-bit integers. Sequence ids start at 0, and all sequences but the last are full.

    ``weights`` gives the target token proportions by ``source``. Unlisted and null sources share
    one queue with the smallest weight. When a source is exhausted, its share is redistributed to
    the others. Without weights, each sequence follows the corpus distribution, and only sources
    outside the ``most_queues`` most frequent share a queue.

    ``end_id`` is appended to every document and is the only token for null or empty text. Duplicate
    rows are not removed. Within a source, documents keep the input partition and row order.
    Other columns are ignored.
    """
    if weights is not None and min(weights.values(), default=0) <= 0:
        raise ValueError("weights must be positive")
    sources = list(weights) if weights else _get_top_sources(docs, most_queues)
    tokenized = materialize(
        _tokenize_documents(
            docs, sources, Path(tokenizer_file).read_text("utf-8"), end_id
        )
    )

    queue_window = Window.partitionBy("queue").orderBy("part")
    partitions = tokenized.groupBy("queue", "part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    partitions = materialize(
        partitions.withColumn(
            "before", F.sum("tokens").over(queue_window) - F.col("tokens")
        )
    )
    tokens_by_queue = dict(partitions.groupBy("queue").sum("tokens").collect())
    queue_lengths = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    schedule = _PackingSchedule(
        _quanta(weights, queue_lengths), queue_lengths, length, block_sequences
    )

    return (
        tokenized.join(partitions, ["queue", "part"])
        .withColumn("position", F.col("before") + F.col("position"))
        .select("doc_id", "source", "queue", "ids", "doc_tokens", "position")
        .mapInArrow(
            schedule.cut_at_blocks,
            f"{_QUEUED_DOCS_SCHEMA}, position long, start long, block int",
        )
        .repartitionById(get_shuffle_partitions(docs.sparkSession), "block")
        .groupBy("block")
        .applyInArrow(lambda block: schedule.fill_block(block), _SEQUENCES_SCHEMA)
    )


def with_padded_ids(sequences: DataFrame, pad_id: int, length: int = 4096) -> DataFrame:
    """Add ``ids``, the concatenated pieces of each sequence padded to ``length`` tokens."""
    concatenated = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(4, "little"))
    return sequences.withColumn("ids", F.rpad(concatenated, 4 * length, padding))


def _get_top_sources(docs: DataFrame, limit: int) -> list[str]:
    source_counts = docs.select("source").dropna().groupBy("source").count()
    return sorted(
        row.source
        for row in source_counts.orderBy(F.desc("count"), "source").take(limit)
    )


def _quanta(weights: Mapping[str, float] | None, queue_lengths: list[int]) -> list[int]:
    """Return integer weights for the shared queue, followed by each source's queue."""
    if not weights:
        return [num_tokens or max(*queue_lengths, 1) for num_tokens in queue_lengths]
    queue_weights = [min(weights.values()), *weights.values()]
    return [
        max(round(2**32 * weight / max(queue_weights)), 1) for weight in queue_weights
    ]


def _tokenize_documents(
    docs: DataFrame, sources: list[str], tokenizer_json: str, end_id: int
) -> DataFrame:
    """Tokenize each document and record its queue ``position`` within its input partition (``part``)."""
    limit_arrow_batch_size(docs.sparkSession)
    get_encoder = broadcast_worker_singleton(
        docs.sparkSession, lambda: Encoder(tokenizer_json, end_id)
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue_lengths = np.zeros(len(sources) + 1, np.int64)
        for batch in iter_batch_chunks(batches, 2**22, "text"):
            encoder = get_encoder()
            ids = encoder.encode(batch["text"])
            queues = batch["queue"].to_numpy()
            token_counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64)
                // encoder.dtype.itemsize
            )
            positions = np.zeros_like(token_counts)
            for queue in np.unique(queues):
                offsets = queue_lengths[queue] + lengths_to_offsets(
                    token_counts[queues == queue]
                )
                positions[queues == queue], queue_lengths[queue] = (
                    offsets[:-1],
                    offsets[-1],
                )
            partition_ids = np.full(len(batch), TaskContext.get().partitionId())
            input_columns = {
                name: batch[name] for name in ("doc_id", "source", "queue")
            }
            new_columns = {
                "ids": ids,
                "doc_tokens": token_counts,
                "position": positions,
                "part": partition_ids,
            }
            yield pa.record_batch(input_columns | new_columns)

    source_position = F.array_position(
        constant_array(sources, StringType()), F.col("source")
    )
    queue = F.coalesce(source_position, F.lit(0)).cast("int").alias("queue")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), "source", queue, text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize, f"{_QUEUED_DOCS_SCHEMA}, position bigint, part bigint"
    )


@dataclass(frozen=True)
class _PackingSchedule:
    quanta: list[int]
    lengths: list[int]
    sequence_length: int
    block_sequences: int

    def cut_at_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Assign documents to blocks, splitting them into segments at block boundaries."""
        cached_blocks = [(0, range(0))] * len(self.lengths)
        for batch in iter_batch_chunks(batches, 2**22, "ids"):
            segments = []
            for row in batch.to_pylist():
                queue = row["queue"]
                start = 0
                itemsize = len(row["ids"]) // row["doc_tokens"]
                while start < row["doc_tokens"]:
                    if row["position"] + start not in cached_blocks[queue][1]:
                        cached_blocks[queue] = self._block_of(
                            queue, row["position"] + start
                        )
                    block, token_range = cached_blocks[queue]
                    stop = token_range.stop - row["position"]
                    ids = row["ids"][start * itemsize : stop * itemsize]
                    segments.append(row | {"ids": ids, "start": start, "block": block})
                    start = stop
            schema = pa.schema(
                [*batch.schema, ("start", pa.int64()), ("block", pa.int32())]
            )
            yield pa.RecordBatch.from_pylist(segments, schema)

    def fill_block(self, segments: pa.Table) -> pa.Table:
        """Pack one block's document segments into sequences using deficit round-robin."""
        block = segments["block"][0].as_py()
        scheduler, _ = self._resumed(block)
        allocations = np.array(
            [scheduler.fill(self.sequence_length) for _ in range(self._size_of(block))]
        )

        # With the queues concatenated, a piece ends at every segment or allocation boundary.
        segments = segments.sort_by([("queue", "ascending"), ("position", "ascending")])
        token_bytes = b"".join(segments["ids"].to_pylist())
        itemsize = len(token_bytes) // allocations.sum()
        segment_bounds = (
            lengths_to_offsets(pc.binary_length(segments["ids"]).to_numpy()) // itemsize
        )
        alloc_bounds = lengths_to_offsets(allocations.T.ravel())
        piece_bounds = np.union1d(segment_bounds, alloc_bounds)
        segment_idx, alloc_idx = (
            np.searchsorted(bounds, piece_bounds[:-1], "right") - 1
            for bounds in (segment_bounds, alloc_bounds)
        )
        queue, sequence = np.divmod(alloc_idx, len(allocations))
        offset = (
            (allocations.cumsum(axis=1) - allocations)[sequence, queue]
            + piece_bounds[:-1]
            - alloc_bounds[alloc_idx]
        )

        metadata = (
            segments.drop_columns("ids")
            .take(segment_idx)
            .combine_chunks()
            .to_batches()[0]
        )
        buffers = [
            4 * piece_bounds.astype(np.int32),
            np.frombuffer(token_bytes, f"u{itemsize}").astype("<u4"),
        ]
        ids = pa.Array.from_buffers(
            pa.binary(), len(alloc_idx), [None, *map(pa.py_buffer, buffers)]
        )
        pieces = {
            "doc_id": metadata["doc_id"],
            "source": metadata["source"],
            "start": metadata["start"].to_numpy()
            + piece_bounds[:-1]
            - segment_bounds[segment_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": metadata["doc_tokens"],
            "offset": offset,
            "ids": ids,
        }
        order = np.argsort(sequence, kind="stable")
        sorted_pieces = pa.record_batch(pieces).take(order).to_struct_array()
        return pa.table(
            {
                "sequence_id": block * self.block_sequences
                + np.arange(len(allocations)),
                "pieces": pa.ListArray.from_arrays(
                    run_offsets(sequence[order]), sorted_pieces
                ),
            }
        )

    def _resumed(self, block: int) -> tuple[DeficitRoundRobin, list[int]]:
        """Return the scheduler advanced to the start of a block, and the tokens consumed per queue."""
        scheduler = DeficitRoundRobin(self.quanta, self.lengths)
        return scheduler, scheduler.fill(
            block * self.block_sequences * self.sequence_length
        )

    def _block_of(self, queue: int, position: int) -> tuple[int, range]:
        """Return the block containing a token, and the range of queue positions in that block."""
        global_position = DeficitRoundRobin(self.quanta, self.lengths).place_of(
            queue, position
        )
        block = global_position // (self.block_sequences * self.sequence_length)
        return block, range(
            self._resumed(block)[1][queue], self._resumed(block + 1)[1][queue]
        )

    def _size_of(self, block: int) -> int:
        num_sequences = -(-sum(self.lengths) // self.sequence_length)
        return min(self.block_sequences, num_sequences - block * self.block_sequences)
