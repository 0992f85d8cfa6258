"""Cross-document line deduplication for boilerplate such as menus, footers and pasted passages.

The first pass builds Bloom filters of the line hashes seen once and seen twice. The second pass
uses the seen-twice filter to select candidate lines. Their text is shuffled once to check for hash
collisions, and counting then runs on hashes. The result is therefore exact despite false positives
and collisions. Documents with no dropped lines are not shuffled.
"""

from collections.abc import Iterable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerbook.llm.arrays import iter_batch_chunks, limit_arrow_batch_size
from offerbook.llm.bloom import might_contain, build_duplicate_filter
from offerbook.llm.corpus import (
    row_key,
    split_by_bitmap,
    text_or_empty,
    join_sparse_annotations,
)
from offerbook.llm.expressions import drop_at_positions
from offerbook.operators.skew import salted_join
from offerbook.scratch import materialize


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    filter_bytes: int = 2**26,
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_lines`` (original count) and ``n_dropped``.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A to Z. A line of at least ``min_length`` code points that appears in at least ``min_documents``
    documents is kept only in the one with the lowest (``first``) or highest (``last``) id.

    Null or empty text counts as one empty line and is left unchanged. Rows that share an id count
    as one document. Rows with a null id are not counted and never retain a repeated line.
    ``filter_bytes`` caps the size of the broadcast Bloom filter; 0.25 bytes per line is sufficient.
    """
    if min_documents < 2:
        raise ValueError("a repeated line occurs in at least two documents")
    keep_agg = {"first": F.min, "last": F.max}[keep]
    candidates = materialize(
        _verify_line_hashes(
            materialize(suspected_lines(docs, min_length, filter_bytes))
        )
    )
    doc_id = F.col("key")[0]
    repeated_lines = (
        candidates.groupBy("hash", "line")
        .agg(
            F.count_distinct(doc_id).alias("documents"),
            keep_agg(doc_id).alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    lines_to_drop = materialize(
        salted_join(candidates, repeated_lines, ["hash", "line"], spread_by="key")
        .filter(~doc_id.eqNullSafe(F.col("keeper")))
        .groupBy("key")
        .agg(F.collect_set("line_no").alias("line_nos"))
    )
    return join_sparse_annotations(docs, lines_to_drop, _deduplicated_columns)


def suspected_lines(docs: DataFrame, min_length: int, filter_bytes: int) -> DataFrame:
    """Return ``(key, line_no, line, hash)`` for every repeated line, plus a few false positives."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    line_count = texts.agg(F.sum(F.size(_split_lines()))).first()[0] or 0

    def hash_batch(batch: pa.RecordBatch) -> np.ndarray:
        return _hashes(_extract_long_lines(batch, min_length))

    duplicate_filter = docs.sparkSession.sparkContext.broadcast(
        build_duplicate_filter(texts, hash_batch, line_count, filter_bytes)
    )

    def filter_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_chunks(batches, 2**22, "text"):
            lines = _extract_long_lines(batch, min_length)
            hashes = _hashes(lines)
            hashed_lines = lines.append_column("hash", pa.array(hashes.view(np.int64)))
            yield hashed_lines.filter(might_contain(duplicate_filter.value, hashes))

    return texts.mapInArrow(
        filter_candidates, "key array<bigint>, line_no int, line string, hash bigint"
    )


def _verify_line_hashes(candidates: DataFrame) -> DataFrame:
    """Clear ``line`` where its hash has no collision. ``(hash, line)`` still identifies a line."""
    lines_per_hash = (
        candidates.select("hash", "line").distinct().groupBy("hash").count()
    )
    collisions = materialize(lines_per_hash.filter(F.col("count") > 1).select("hash"))
    colliding, non_colliding = split_by_bitmap(candidates, collisions, "hash")
    return colliding.union(non_colliding.withColumn("line", F.lit("")))


def _extract_long_lines(batch: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    line_lists = pc.split_pattern(batch["text"].cast(pa.string()), "\n")
    row_indices = pc.list_parent_indices(line_lists).to_numpy()
    line_nos = (
        np.arange(len(row_indices)) - line_lists.offsets.to_numpy()[row_indices]
    ).astype(np.int32)
    lines = pc.ascii_lower(pc.ascii_trim_whitespace(line_lists.flatten()))
    numbered_lines = pa.record_batch(
        {"key": batch["key"].take(row_indices), "line_no": line_nos, "line": lines}
    )
    return numbered_lines.filter(pc.greater_equal(pc.utf8_length(lines), min_length))


def _hashes(lines: pa.RecordBatch) -> np.ndarray:
    encoded = lines["line"].cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _deduplicated_columns(found: Column) -> dict[str, Column]:
    deduplicated_text = F.array_join(
        drop_at_positions(_split_lines(), found["line_nos"]), "\n"
    )
    return {
        "text": F.when(found.isNull(), F.col("text")).otherwise(deduplicated_text),
        "n_lines": F.size(_split_lines()).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(found["line_nos"]), F.lit(0)).cast(
            "bigint"
        ),
    }
