"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

1. Texts with identical word sequences are deduplicated before any comparison.
2. Each signature band is hashed to a bucket. Texts that share a bucket are candidates.
3. Buckets with the same minimum document id (``home``) form a candidate group. Each group is split
   into blocks of bounded size, and each block is verified together with that document. This
   resolves small groups, as well as very large groups of true duplicates, in linear time.
4. If a group spans multiple blocks and a bucket still contains multiple clusters, texts outside
   the bucket's largest cluster are compared with all the others, one block pair at a time, so no
   candidate is skipped. This is the only step that can be superlinear, and only in the number of
   texts that resemble a large cluster without belonging to it.

Each task emits one edge per document rather than all matching pairs. The clusters (``class_id``)
are the connected components of those edges.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerbook.llm.arrays import (
    iter_batch_chunks,
    limit_arrow_batch_size,
    mix64,
    lengths_to_offsets,
)
from offerbook.llm.corpus import (
    prefilter_by_doc_ids,
    unique_column_name,
    split_by_bitmap,
    text_or_empty,
    join_annotations,
)
from offerbook.llm.probminhash import Shingles
from offerbook.llm.words import hash_ngrams, hash_words
from offerbook.operators.components import connected_components
from offerbook.operators.skew import salted_join
from offerbook.scratch import materialize
from offerbook.session import get_shuffle_partitions

_TEXT = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class Settings:
    """Similarity and LSH parameters for near-duplicate detection.

    A pair with similarity s is missed with probability (1 - s^band_rows)^bands, or 3 in a million
    at 0.8 with the defaults. A block holds about ``block_shingles`` shingles or ``block_texts``
    texts, whichever limit is reached first. Block size affects partitioning but not the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 2**17
    block_texts: int = 512


def with_duplicate_classes(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` among a document and its transitive near duplicates.

    Case and punctuation are ignored. Text shorter than one shingle matches only the same word
    sequence, and text with no words (including null or empty text) matches only identical text.
    Rows that share an id form one document, which can match on any of its texts. Rows with a null
    id are not compared and get a null ``class_id``.
    """

    def build_columns(annotation: Column) -> dict[str, Column]:
        return {"class_id": F.coalesce(annotation["class_id"], F.col("doc_id"))}

    return join_annotations(
        docs, _find_duplicates(docs, settings), F.col("doc_id"), build_columns
    )


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Keep the row with the lowest id in each cluster, breaking ties by ascending text.

    Rows with a null id are deduplicated by exact text. Non-duplicate rows with a unique id are
    not shuffled.
    """
    duplicate_ids = materialize(
        _find_duplicates(docs, settings).select(F.col("key").alias("doc_id"))
    )
    non_unique_ids = (
        docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    affected, unaffected = split_by_bitmap(docs, duplicate_ids.union(non_unique_ids))

    key_col, rank_col, match_col = (
        unique_column_name(docs, name) for name in ("_key", "_rank", "_found")
    )
    keys_to_drop = duplicate_ids.select(_document_key(F.lit("")).alias(match_col))
    # Rank before joining so that a skewed id is reduced to one row per task before the shuffle.
    # The join uses the same key, so it needs no additional shuffle.
    return (
        affected.withColumn(key_col, _document_key(text_or_empty()))
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy("text"))
        )
        .filter(F.col(rank_col) == 1)
        .join(keys_to_drop, F.col(key_col) == F.col(match_col), "left_anti")
        .drop(key_col, rank_col)
        .union(unaffected)
    )


def _document_key(text: Column) -> Column:
    return F.coalesce(F.col("doc_id").cast("string"), F.sha2(text, 256))


def _find_duplicates(docs: DataFrame, settings: Settings) -> DataFrame:
    """Return ``(key, class_id)`` for every document except the lowest id in each cluster."""
    rows = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).dropna()
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    sketches = materialize(_compute_sketches(rows, settings))
    representatives = materialize(
        sketches.groupBy("digest")
        .agg(
            F.min(F.struct(*_TEXT, "load", "buckets")).alias("first"),
            F.count("*").alias("rows"),
        )
        .select("digest", "rows", "first.*")
    )
    duplicate_digests = representatives.filter(F.col("rows") > 1).select(
        "digest", F.col("doc_id").alias("b")
    )
    doc_digests = sketches.select("digest", F.col("doc_id").alias("a"))
    exact_edges = salted_join(
        doc_digests, duplicate_digests, ["digest"], spread_by="a"
    ).select("a", "b")

    edges = materialize(
        exact_edges.union(_near_duplicate_edges(rows, representatives, settings))
    )
    components = materialize(connected_components(edges))
    class_ids = components.groupBy("component").agg(F.min("vertex").alias("class_id"))
    labeled = salted_join(components, class_ids, ["component"], spread_by="vertex")
    return labeled.select(F.col("vertex").alias("key"), "class_id").filter(
        "key != class_id"
    )


def _compute_sketches(rows: DataFrame, settings: Settings) -> DataFrame:
    """Compute each text's ``digest``, LSH ``buckets`` and ``load`` (its contribution to block size)."""

    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_chunks(batches, 2**18, "text"):
            sketch_columns = _sketch_batch(batch["text"].to_pylist(), settings)
            yield pa.record_batch(
                {name: batch[name] for name in _TEXT} | sketch_columns
            )

    schema = "doc_id bigint, text_hash bigint, digest binary, load bigint, buckets array<bigint>"
    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(sketch_partition, schema)


def _sketch_batch(texts: list[str], settings: Settings) -> dict:
    words = hash_words(texts)
    shingles = Shingles.of(words, settings.shingle_words)
    sizes = np.diff(shingles.offsets)
    signatures = shingles.signatures(settings.bands * settings.band_rows)[sizes > 0]
    bands = hash_ngrams(signatures.ravel(), settings.band_rows)[:: settings.band_rows]
    buckets = mix64(
        bands + np.arange(len(bands), dtype=np.uint64) % settings.bands
    ).view(np.int64)
    contents = (
        words.hashes[start:end].tobytes() for start, end in pairwise(words.offsets)
    )
    digests = [
        xxhash.xxh3_128_digest(content or text.encode())
        for content, text in zip(contents, texts)
    ]
    min_load = settings.block_shingles // settings.block_texts
    return {
        "digest": digests,
        "load": sizes.clip(min_load, settings.block_shingles),
        "buckets": pa.ListArray.from_arrays(
            lengths_to_offsets((sizes > 0) * settings.bands), buckets
        ),
    }


def _near_duplicate_edges(
    rows: DataFrame, representatives: DataFrame, settings: Settings
) -> DataFrame:
    entries = representatives.select(
        *_TEXT, "load", F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("home"), F.count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter(F.col("n") > 1).drop("n"))
    members = materialize(
        salted_join(entries, shared_buckets, ["bucket"], spread_by="doc_id")
    )
    candidate_keys = members.select(*_TEXT).distinct()
    texts = materialize(
        prefilter_by_doc_ids(rows, members)
        .join(candidate_keys, _TEXT, "left_semi")
        .distinct()
    )

    blocked = _assign_blocks(members.withColumn("label", F.col("doc_id")), settings)
    edges = materialize(_verify(blocked, texts, settings, among_outsiders=False))
    large_groups = blocked.filter(F.col("outer_blocks") > 1).select("home").distinct()
    if large_groups.isEmpty():
        return edges

    labels = edges.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("label"))
    large_group_members = salted_join(
        members, large_groups, ["home"], "doc_id", "left_semi"
    ).drop("home")
    labeled = large_group_members.join(labels, "doc_id", "left")
    labeled = materialize(labeled.withColumn("label", F.coalesce("label", "doc_id")))
    unresolved = salted_join(
        labeled, _find_mixed_label_buckets(labeled), ["bucket"], spread_by="doc_id"
    )
    remaining_edges = _verify(
        _assign_blocks(unresolved, settings), texts, settings, among_outsiders=True
    )
    return edges.union(remaining_edges)


def _find_mixed_label_buckets(labeled: DataFrame) -> DataFrame:
    """Return the buckets that have multiple labels, with the most frequent label as ``home``."""
    most_frequent = F.max_by("label", F.struct("count", -F.col("label")))
    label_counts = labeled.groupBy("bucket", "label").count()
    buckets = label_counts.groupBy("bucket").agg(
        most_frequent.alias("home"), F.count("*").alias("n")
    )
    return buckets.filter(F.col("n") > 1).drop("n")


def _assign_blocks(members: DataFrame, settings: Settings) -> DataFrame:
    """Hash-partition each candidate group into numbered blocks.

    Outer blocks hold the texts outside the ``home`` cluster and are numbered before inner blocks.
    """
    is_outer = F.col("label") != F.col("home")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load"))) / settings.block_shingles)

    group_members = materialize(members.drop("bucket").distinct())
    block_counts = group_members.groupBy("home").agg(
        count_blocks(is_outer).alias("outer_blocks"),
        count_blocks(~is_outer).alias("inner_blocks"),
    )
    row_hash = F.xxhash64("home", *_TEXT)
    num_outer = F.col("outer_blocks")
    num_inner = F.col("inner_blocks")
    block = F.when(is_outer, F.pmod(row_hash, num_outer)).otherwise(
        num_outer + F.pmod(row_hash, num_inner)
    )
    with_counts = salted_join(
        group_members, block_counts.dropna(), ["home"], spread_by="doc_id"
    )
    return materialize(with_counts.withColumn("block", block))


def _verify(
    blocked: DataFrame, texts: DataFrame, settings: Settings, among_outsiders: bool
) -> DataFrame:
    """Verify candidates one block pair at a time and return the edges ``(a, b)``.

    Each outer block is paired with every inner block and, if ``among_outsiders`` is set, with every
    other outer block.
    """
    block = F.col("block")
    num_outer = F.col("outer_blocks")
    outer_partners = F.sequence(
        F.lit(0) if among_outsiders else num_outer,
        num_outer + F.col("inner_blocks") - 1,
    )
    partners = F.when(block < num_outer, outer_partners).otherwise(
        F.sequence(F.lit(0), num_outer - 1)
    )
    block_pair_key = F.xxhash64(
        "home", F.least(block, "partner"), F.greatest(block, "partner")
    )

    def find_edges(block_pair: pa.Table) -> pa.Table:
        shingles = Shingles.of(
            hash_words(block_pair["text"].to_pylist()), settings.shingle_words
        )
        labels = block_pair["label"].to_numpy()
        merged_labels = shingles.merge_similar(labels, settings.threshold)
        return pa.table({"a": labels, "b": merged_labels}).filter(
            labels != merged_labels
        )

    return (
        blocked.join(texts, _TEXT)
        .withColumn("partner", F.explode(F.array_remove(partners, block)))
        .select(block_pair_key.alias("meeting"), "label", "text")
        .repartition(get_shuffle_partitions(texts.sparkSession), "meeting")
        .groupBy("meeting")
        .applyInArrow(find_edges, "a bigint, b bigint")
    )
