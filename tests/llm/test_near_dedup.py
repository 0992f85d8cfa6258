import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerbook.llm import near_dedup, queries
from offerbook.llm.arrays import mix64
from offerbook.llm.near_dedup import (
    Settings,
    drop_near_duplicates,
    with_duplicate_classes,
)
from offerbook.llm.probminhash import Shingles
from offerbook.llm.words import hash_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    collect_and_check_passthrough,
    create_df,
    generate_text,
    read_texts,
)
from tests.support import collect_sorted_tuples


def build_shingles(texts, width=5):
    return Shingles.of(hash_words(texts), width)


def compute_shingle_weights(text, width=5):
    words = re.findall(r"[^\W_]+", text.lower())
    shingles = [
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    ]
    return {
        shingle: 1 + math.log(count) for shingle, count in Counter(shingles).items()
    }


def reference_similarity(x, y):
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        count
        / sum(
            other_count * max(c / a, d / b)
            for (c, d), other_count in weight_pair_counts.items()
        )
        for (a, b), count in weight_pair_counts.items()
        if a and b
    )


def brute_force_duplicate_classes(texts):
    weights, classes = {
        doc_id: compute_shingle_weights(text) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        low, high = sorted((classes[a], classes[b]))
        if low != high and reference_similarity(weights[a], weights[b]) > 0.8 - 1e-9:
            classes = {
                doc_id: low if class_id == high else class_id
                for doc_id, class_id in classes.items()
            }
    return sorted(classes.items())


def mutate_text(text, num_changes, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"x{rng.random():.9f}".replace(".", "")
    return " ".join(words)


def generate_weighted_texts(count):
    rng = random.Random(0)
    word_lists = (
        rng.choices("abcdefghijkl", range(12, 0, -1), k=4 + 9 * n) for n in range(count)
    )
    return list(map(" ".join, word_lists))


def test_exact_and_estimated_similarity_match_reference():
    texts = generate_weighted_texts(8)
    shingles = build_shingles(texts, width=1)
    signatures = shingles.signatures(4096)
    for a, b in combinations(range(len(texts)), 2):
        expected = reference_similarity(
            compute_shingle_weights(texts[a], 1), compute_shingle_weights(texts[b], 1)
        )
        assert shingles.similarity(a, b) == pytest.approx(expected)
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.035
        )


def test_early_stopping_does_not_change_signatures():
    texts = ["one", "", generate_text(0, 9) * 3, generate_text(1, 300)]
    for text, signature in zip(texts, build_shingles(texts).signatures(16)):
        shingles = build_shingles([text])
        bits = mix64(
            shingles.hashes[:, None] + 0x9E3779B97F4A7C15 * np.arange(400, dtype="u8")
        )
        arrival_times = (
            np.cumsum(-np.log(((bits >> 24) + 0.5) / 2**40), axis=1)
            / shingles.weights[:, None]
        )
        slots = (bits & 0xFFFFFF) >> 20
        for slot in range(16 * bool(text)):
            earliest_index = (
                np.where(slots == slot, arrival_times, np.inf).min(axis=1).argmin()
            )
            assert signature[slot] == shingles.hashes[earliest_index]


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.85])
def test_similarity_bound_never_prunes_similar_pairs(threshold):
    for pair in combinations(generate_weighted_texts(12), 2):
        labels = build_shingles(list(pair), width=1).merge_similar(
            np.array([0, 1]), threshold
        )
        similarity = reference_similarity(
            *(compute_shingle_weights(text, 1) for text in pair)
        )
        assert (labels[1] == 0) == (similarity >= threshold)


@pytest.mark.parametrize("block_texts", [512, 6])
def test_classes_match_brute_force_regardless_of_block_size(
    spark, as_if_large, block_texts
):
    rng = random.Random(0)
    base_text = generate_text("base", 200)
    chain_words = generate_text("chain", 400).split()
    texts = [mutate_text(base_text, rng.randrange(1, 8), rng) for _ in range(120)]
    texts += [mutate_text(text, 2, rng) for text in texts[:40]]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 8)]
    texts += [
        f"{generate_text('footer', 60)} {generate_text(n, 12)}" for n in range(30)
    ]
    texts += [
        generate_text("tie", 12),
        generate_text("tie", 14),
        generate_text("apart", 11),
        generate_text("apart", 13),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts) + 20), texts + texts[:20]))
    result_df = with_duplicate_classes(
        create_df(spark, texts.items()), Settings(block_texts=block_texts)
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "class_id"
    ) == brute_force_duplicate_classes(texts)


def test_large_duplicate_group_is_verified_in_one_pass(spark, monkeypatch):
    original_verify = near_dedup._verify
    verified_counts = []

    def verify_spy(blocked_df, *args, **kwargs):
        verified_counts.append(blocked_df.count())
        return original_verify(blocked_df, *args, **kwargs)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    text_col = F.concat_ws(
        " ", F.lit(generate_text(0, 100)), F.least("id", F.lit(4000))
    )
    docs_df = spark.range(12_000).select(
        F.col("id").alias("doc_id"), text_col.alias("text")
    )
    assert collect_sorted_tuples(
        with_duplicate_classes(docs_df).groupBy("class_id").count()
    ) == [(0, 12_000)]
    assert verified_counts[0] < 3 * 4000 and verified_counts[1] == 0


def test_classifies_edge_case_rows_and_keeps_one_row_per_class(spark):
    long_text = generate_text("long", 150_000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "ONE!"),
        (11, "one two"),
        (12, long_text),
        (13, long_text + " end"),
    ]
    docs += [(20, generate_text(1, 9))] * 2 + [
        (20, generate_text(2, 9)),
        (21, generate_text(2, 9)),
        *[(None, "one")] * 2,
    ]
    docs_df = with_conflicting_columns(create_df(spark, docs)).withColumnRenamed(
        "lang", "class_id"
    )
    duplicate_to_class = {1: 0, 10: 5, 13: 12, 21: 20}
    actual = [
        (row.doc_id, row.class_id)
        for row in collect_and_check_passthrough(with_duplicate_classes(docs_df))
    ]
    assert Counter(actual) == Counter(
        (doc[0], duplicate_to_class.get(doc[0], doc[0])) for doc in docs
    )

    retained_ids = [
        row.doc_id
        for row in collect_and_check_passthrough(drop_near_duplicates(docs_df))
    ]
    assert Counter(retained_ids) == Counter(dict(docs).keys() - duplicate_to_class)


def test_handles_empty_input(spark):
    assert with_duplicate_classes(create_df(spark, [])).collect() == []


def test_classes_match_brute_force_on_sample_data(spark, samples):
    result_df = queries.near_duplicate_classes(spark, str(samples / "sf0.001"))
    expected = brute_force_duplicate_classes(read_texts(samples / "sf0.001"))
    assert collect_sorted_tuples(result_df) == [
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in expected
    ]
