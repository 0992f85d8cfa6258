from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerbook.llm import queries
from offerbook.llm.sharding import with_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    collect_and_check_passthrough,
    create_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_tuples

DOCS = [(n, generate_text(n, n % 60)) for n in range(300)]


def reference_extendible_hashing(rows, max_bytes):
    """Bucket ``(bits, size)`` rows by extendible hashing and return the rows for each prefix."""
    buckets = {"": []}
    for bits, size in rows:
        prefix = next(bits[:depth] for depth in range(64) if bits[:depth] in buckets)
        buckets[prefix].append((bits, size))
        pending = [prefix]
        while pending:
            bucket = buckets[prefix := pending.pop()]
            if sum(size for _, size in bucket) > max_bytes and len(dict(bucket)) > 1:
                del buckets[prefix]
                for child_prefix in (prefix + "0", prefix + "1"):
                    buckets[child_prefix] = [
                        row for row in bucket if row[0].startswith(child_prefix)
                    ]
                    pending.append(child_prefix)
    return buckets


@pytest.mark.parametrize("level_bits", [12, 4])
def test_shards_match_reference_extendible_hashing(spark, as_if_large, level_bits):
    docs = [*DOCS, *[(None, text) for text in EDGE_CASE_TEXTS]]
    docs += [(-1, "é" * 500_000), *[(-2, "x" * 90)] * 30]
    df = with_conflicting_columns(create_df(spark, docs)).withColumnRenamed(
        "lang", "shard"
    )
    hashed_df = df.withColumn(
        "digits", F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0")
    )
    sharded_rows = collect_and_check_passthrough(
        with_shards(hashed_df, 2000, level_bits=level_bits)
    )

    sizes = [(row.digits, len((row.text or "").encode())) for row in sharded_rows]
    expected = Counter(
        (bits, f"s{prefix}", len(prefix), sum(size for _, size in bucket))
        for prefix, bucket in reference_extendible_hashing(sizes, 2000).items()
        for bits, _ in bucket
    )
    actual = Counter(
        (row.digits, row.shard, row.depth, row.shard_bytes) for row in sharded_rows
    )
    assert actual == expected
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(docs)
    assert {row.doc_id for row in sharded_rows if row.oversized} == {-1, -2}


def test_adding_documents_only_splits_existing_shards(spark):
    before, after = (
        dict(
            with_shards(create_df(spark, docs), 3000)
            .select("doc_id", "shard")
            .collect()
        )
        for docs in (DOCS[:240], DOCS)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] == shard for doc_id, shard in before.items()) < 240


def test_write_shards_round_trips_with_one_file_per_shard(spark, tmp_path, events):
    written_df = write_shards(create_df(spark, DOCS), str(tmp_path / "shards"), 10_000)
    assert collect_sorted_tuples(written_df, "doc_id", "text") == DOCS
    partition_dirs = [
        file.parent.name for file in (tmp_path / "shards").glob("*/*.parquet")
    ]
    assert sorted(partition_dirs) == [
        f"shard={name}"
        for (name,) in collect_sorted_tuples(written_df[["shard"]].distinct())
    ]
    assert events.unscalable_steps() == []


def test_shard_at_size_limit_is_not_split(spark):
    sharded_df = with_shards(create_df(spark, [(1, "ab"), (2, "é")]), 4)
    assert (
        collect_sorted_tuples(sharded_df, "shard", "shard_bytes", "oversized")
        == [("s", 4, False)] * 2
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.shard_assignments(spark, write_corpus(tmp_path)).collect() == []
