import random

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from offerbook.llm.simhash import (
    find_similar_fingerprints,
    hamming_similarity,
    with_fingerprints,
    with_neighbour_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    collect_and_check_passthrough,
    create_df,
    generate_text,
)
from tests.support import collect_sorted_tuples


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(first, second):
    return ((first ^ second) % 2**64).bit_count()


def reference_simhash(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    votes = np.zeros(64, np.int64)
    for term in [" ".join(pair) for pair in zip(words, words[1:])] or words:
        bits = (
            np.uint64(xxhash.xxh64_intdigest(term.encode(), 42))
            >> np.arange(64, dtype="u8")
            & 1
        )
        votes += np.where(bits, 1, -1) * min(len(term), 31)
    return to_signed_int64(sum(1 << int(bit) for bit in np.flatnonzero(votes > 0)))


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab cd ef",
        generate_text(1, 40_000),
        ("x" * 40 + " ") * 5000,
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts * 2])
    )
    actual = collect_and_check_passthrough(
        with_fingerprints(docs_df.withColumnRenamed("lang", "fingerprint"))
    )
    assert len(actual) == 2 * len(texts)
    expected = {(text, reference_simhash(text)) for text in texts}
    assert {(row.text, row.fingerprint) for row in actual} == expected


def test_similarity_decreases_with_less_text_overlap(spark):
    original_df = with_fingerprints(
        create_df(spark, [(n, generate_text(n, 400)) for n in range(20)])
    )
    edited_docs = [
        (
            n,
            f"{generate_text(n, shared_words)} {generate_text(n + 0.5, 400 - shared_words)}",
            shared_words,
        )
        for shared_words in (0, 200, 390, 400)
        for n in range(20)
    ]
    edited_df = with_fingerprints(
        spark.createDataFrame(edited_docs, ["doc_id", "text", "shared"])
    )
    similarity = hamming_similarity(
        original_df["fingerprint"], edited_df["fingerprint"]
    )
    means_df = (
        original_df.join(edited_df, "doc_id").groupBy("shared").agg(F.avg(similarity))
    )
    assert [mean for _, mean in collect_sorted_tuples(means_df)] == pytest.approx(
        [0.5, 0.67, 0.93, 1], abs=0.04
    )


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 7), (1, 2)])
def test_similar_fingerprints_match_brute_force(spark, as_if_large, radius, blocks):
    rng = random.Random(0)
    fingerprints = [
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
        for centre in (0, 2**63, rng.getrandbits(64))
        for _ in range(100)
    ]
    df = spark.createDataFrame(
        [(value,) for value in [*fingerprints, None]], "fingerprint long"
    )
    expected = {
        (a, b, hamming_distance(a, b))
        for a in fingerprints
        for b in fingerprints
        if 0 < hamming_distance(a, b) <= radius
    }
    assert collect_sorted_tuples(
        find_similar_fingerprints(df, radius, blocks)
    ) == sorted(expected)


def test_neighbour_counts_avoid_pairwise_join_of_duplicates(spark, events):
    unique_df = spark.createDataFrame([(7,), (15,), (-1,), (None,)], "fingerprint long")
    df = with_conflicting_columns(unique_df.union(spark.range(50_000).select(F.lit(0))))
    counts_df = with_neighbour_counts(df.withColumn("n_near", F.lit("old"))).distinct()
    actual = {
        row.fingerprint: row.n_near for row in collect_and_check_passthrough(counts_df)
    }
    assert actual == {0: 50_000, 7: 50_001, 15: 1, -1: 0, None: 0}
    assert events.unscalable_steps() == []


def test_empty_input_returns_no_rows(spark):
    assert (
        with_neighbour_counts(with_fingerprints(create_df(spark, []))).collect() == []
    )
