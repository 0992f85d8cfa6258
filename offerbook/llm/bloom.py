"""Detect candidate duplicate hashes with a pair of Bloom filters.

One filter tracks bits set at least once, the other bits set at least twice. Pairs can be merged in
any order: a bit is seen twice if it is seen twice in either pair, or seen once in both. All bits for
a hash fall in one 64-bit word, so a task shuffles only the words it touched. The filters are split
into segments that are merged on the executors, and only the seen-twice filter is collected.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerbook.llm.arrays import mix64, run_offsets

_SEGMENT_WORDS = 4096
_HASHES_PER_WORD = 4
_BITS_PER_HASH = 4


def build_duplicate_filter(
    df: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray],
    expected_count: int,
    max_bytes: int,
) -> np.ndarray:
    """Build both filters for about ``expected_count`` hashes and return the seen-twice filter.

    That filter is sparse, so its segments are ORed together to fit ``max_bytes``, with a minimum
    of one 32 KiB segment. This adds false positives but never false negatives.
    """
    min_segments = expected_count // (_HASHES_PER_WORD * _SEGMENT_WORDS) + 1
    num_slots = min(min_segments, max(max_bytes // (8 * _SEGMENT_WORDS), 1))
    num_segments = -(-min_segments // num_slots) * num_slots

    def build_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _build_partial_filters(hash_fn(batch), num_segments * _SEGMENT_WORDS)

    merged = (
        df.mapInArrow(build_partials, "segment bigint, words binary")
        .withColumn("slot", F.col("segment") % num_slots)
        .repartition("slot")
        .sortWithinPartitions("slot", "segment")
        .mapInArrow(_merge_segments, "slot bigint, twice binary")
    )
    bloom_filter = np.zeros((num_slots, _SEGMENT_WORDS), np.uint64)
    for slot, seen_twice in merged.collect():
        bloom_filter[slot] = np.frombuffer(seen_twice, np.uint64)
    return bloom_filter.ravel()


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that may be in the filter. There are no false negatives."""
    masks = _bit_masks(hashes)
    return bloom_filter[hashes % len(bloom_filter)] & masks == masks


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    mixed_hashes = mix64(hashes)
    bits = [np.uint64(1) << (mixed_hashes >> 6 * i & 63) for i in range(_BITS_PER_HASH)]
    return np.bitwise_or.reduce(bits)


def _build_partial_filters(hashes: np.ndarray, num_words: int) -> pa.RecordBatch:
    """Build both filters for ``hashes``, as ``(word_index, seen_once, seen_twice)`` packed by segment."""
    hashes, counts = np.unique(hashes, return_counts=True)
    word_indices, inverse = np.unique(hashes % num_words, return_inverse=True)
    masks = _bit_masks(hashes)
    seen_once, seen_twice = np.zeros((2, len(word_indices)), np.uint64)
    np.bitwise_or.at(seen_twice, inverse[counts > 1], masks[counts > 1])
    while len(inverse):
        # Each iteration inserts one hash into every word that still has pending hashes.
        pending_words, first_indices = np.unique(inverse, return_index=True)
        seen_twice[pending_words] |= seen_once[pending_words] & masks[first_indices]
        seen_once[pending_words] |= masks[first_indices]
        inverse = np.delete(inverse, first_indices)
        masks = np.delete(masks, first_indices)
    segments, word_indices = np.divmod(word_indices, _SEGMENT_WORDS)
    entries = np.column_stack([word_indices, seen_once, seen_twice])
    offsets = run_offsets(segments)
    packed = pa.array(
        [entries[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )
    return pa.record_batch(
        {"segment": segments[offsets[:-1]].astype(np.int64), "words": packed}
    )


def _merge_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for slot, slot_rows in groupby(rows, itemgetter("slot")):
        seen_twice = np.zeros(_SEGMENT_WORDS, np.uint64)
        for _, segment_rows in groupby(slot_rows, itemgetter("segment")):
            seen_once = np.zeros(_SEGMENT_WORDS, np.uint64)
            for row in segment_rows:
                word_indices, partial_once, partial_twice = (
                    np.frombuffer(row["words"], np.uint64).reshape(-1, 3).T
                )
                seen_twice[word_indices] |= partial_twice | (
                    seen_once[word_indices] & partial_once
                )
                seen_once[word_indices] |= partial_once
        yield pa.record_batch({"slot": [slot], "twice": [seen_twice.tobytes()]})
