import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from offerbook.llm import queries
from offerbook.llm.textcnn import TextCNN
from offerbook.llm.toxicity import ToxicityFilter, language_thresholds
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    collect_and_check_passthrough,
    create_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_tuples

# Made-up words used as placeholders for insults.
TOXIC_WORDS = ["zorblax", "quuxwit", "fizzgob"]


def make_example_text(doc_id, phrase=None):
    phrase = phrase or (
        random.Random(doc_id).choice(TOXIC_WORDS) if doc_id % 4 == 0 else ""
    )
    return f"{generate_text(doc_id, 20)} {phrase} {generate_text(-doc_id - 0.5, 20)}"


DOCS = [(doc_id, make_example_text(doc_id), "en") for doc_id in range(300)]
TRUE_LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]


@pytest.fixture(scope="module")
def fitted(spark):
    edge_case_labels = [(0, 0), (0, None), (None, 1), (1, None), (999, 1)]
    docs_df = with_conflicting_columns(
        create_df(spark, [*DOCS, DOCS[0], (None, None), (3, None)])
    )
    return ToxicityFilter.fit(
        docs_df,
        with_conflicting_columns(
            create_df(spark, TRUE_LABELS + edge_case_labels, LABELS_SCHEMA)
        ),
    )


def test_wide_conv_filters_learn_word_order():
    phrases = ["you rotten egg", "egg you rotten", "rotten egg you", "you egg rotten"]
    texts = [make_example_text(n, phrases[n % 4]) for n in range(1200)]
    labels = np.arange(1200) % 4 == 0
    model = TextCNN.fit(texts[:1000], labels[:1000])
    assert np.mean((model.score(texts[1000:]) >= 0.5) == labels[1000:]) > 0.95


def test_scores_edge_cases_and_does_not_truncate_long_text(spark, fitted):
    long_text = " ".join([DOCS[1][1]] * 3000)
    rows = [(1, text, None) for text in EDGE_CASE_TEXTS] * 2
    rows += [(None, long_text, "en"), (2, long_text + " zorblax", "xx")]
    docs_df = with_conflicting_columns(create_df(spark, rows)).withColumnRenamed(
        "source", "score"
    )
    scored_rows = collect_and_check_passthrough(fitted.with_verdicts(docs_df))
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.rejected] == [2]
    assert len({row.score for row in scored_rows if row.text in (None, "", "?!")}) == 1

    filtered_df = fitted.drop_toxic(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and len(collect_and_check_passthrough(filtered_df)) == len(rows) - 1
    )
    assert fitted.drop_toxic(create_df(spark, [])).isEmpty()


def test_filtering_scores_each_text_once(spark, fitted, events):
    fitted.drop_toxic(create_df(spark, DOCS)).collect()
    assert events.plans()[-1].count("ArrowEvalPython") == 1


def test_rejects_nothing_when_fitted_without_labels(spark):
    docs_df = create_df(spark, DOCS)
    assert ToxicityFilter.fit(docs_df, create_df(spark, [], LABELS_SCHEMA)).drop_toxic(
        docs_df
    ).count() == len(DOCS)


def test_training_sample_respects_size_limits(spark, monkeypatch):
    fit_calls = []
    monkeypatch.setattr(
        TextCNN,
        "fit",
        lambda texts, labels, config: fit_calls.append((texts, labels))
        or TextCNN(config),
    )
    for limits in ({"most_examples": 7}, {"most_bytes": 1000}):
        ToxicityFilter.fit(
            create_df(spark, DOCS * 2),
            create_df(spark, TRUE_LABELS, LABELS_SCHEMA),
            **limits,
        )
    (count_limited_texts, labels), (byte_limited_texts, _) = fit_calls
    assert (
        len(set(count_limited_texts)) == len(count_limited_texts) == 14
        and sum(labels) == 7
    )
    assert 1500 < sum(map(len, byte_limited_texts)) <= 2000


def test_thresholds_are_tuned_per_language(spark):
    def make_scored_rows(lang, clean_score, toxic_score, count=50):
        return [(lang, clean_score, False), (lang, toxic_score, True)] * count

    rows = (
        make_scored_rows("en", 0.1, 0.9)
        + make_scored_rows("de", 0.05, 0.305)
        + make_scored_rows(None, 0.705, 1.0)
    )
    rows += make_scored_rows("fr", 0.1, 0.2, count=1)
    thresholds_df = language_thresholds(
        spark.createDataFrame(rows, ["lang", "score", "toxic"])
    )
    assert dict(thresholds_df.collect()) == {
        "en": 0.5,
        "de": 0.3,
        None: 0.71,
        "fr": 0.5,
    }


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    flipped_labels = [
        (n, toxic ^ (zlib.crc32(str(n).encode()) % 5 == 0)) for n, toxic in TRUE_LABELS
    ]
    data_dirs = [
        write_corpus(tmp_path_factory.mktemp("data"), DOCS, labels)
        for labels in (TRUE_LABELS, flipped_labels)
    ]
    original_scores, flipped_scores = (
        collect_sorted_tuples(queries.toxicity_scores(spark, data_dir))
        for data_dir in data_dirs
    )
    assert original_scores == flipped_scores and len(original_scores) == len(DOCS)


def test_held_out_recall_and_precision_on_sample_data(spark, samples):
    labels = pq.read_table(samples / "sf0.1/labels.parquet").to_pandas()
    scores = (
        queries.toxicity_scores(spark, str(samples / "sf0.1")).toArrow().to_pandas()
    )
    held_out = scores[scores.held_out].merge(labels)
    true_positives = (held_out.predicted * held_out.toxic).sum()
    assert (
        true_positives / held_out.toxic.sum() > 0.85
        and true_positives / held_out.predicted.sum() > 0.9
    )
