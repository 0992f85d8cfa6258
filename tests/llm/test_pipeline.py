from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from offerbook.llm.corpus import resolve_tokenizer_path
from offerbook.llm.queries import PACKING_TOKENIZER
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    create_df,
    generate_text,
    write_corpus,
)

FOOTER = generate_text("footer", 60)
QUESTION = generate_text("question", 20)
STORY = generate_text("story", 300)
# "zorblax" is a made-up placeholder for a toxic word.
LABELLED_DOCS = [
    (n, generate_text(n, 40) + " zorblax" * (n % 4 == 0), "en", "web")
    for n in range(100, 400)
]
LABELS = [(n, int(n % 4 == 0)) for n, *_ in LABELLED_DOCS]
PLANTED_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, f"{generate_text(10, 30)} zorblax"),
    *[(n, f"{generate_text(n, 30)}\n{FOOTER}") for n in (20, 21, 22)],
    (30, STORY),
    (31, STORY + " again"),
    (40, f"{generate_text(40, 30)} {QUESTION}"),
    *[(50, LABELLED_DOCS[1][1] + " " + LABELLED_DOCS[2][1])] * 2,
    (60, " ".join([LABELLED_DOCS[3][1], LABELLED_DOCS[5][1]] * 1500)),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        corpus_dir, LABELLED_DOCS + PLANTED_DOCS, LABELS, [(1, QUESTION)]
    )


def test_each_stage_removes_only_expected_content(spark, data_dir, tmp_path):
    docs_df, removed_ids_by_stage, texts = (
        create_df(spark, LABELLED_DOCS + PLANTED_DOCS),
        {},
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_id_counts = Counter(row.doc_id for row in docs_df.collect())
        stage(spark, with_conflicting_columns(docs_df), data_dir).write.parquet(
            str(tmp_path / name)
        )
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert (
            docs_df.toArrow().schema.types == DOCUMENTS_SCHEMA.types
            and docs_df.columns == DOCUMENTS_SCHEMA.names
        )
        removed_ids_by_stage[name] = sorted(
            input_id_counts - Counter(row.doc_id for row in docs_df.collect())
        )
        texts = {row.doc_id: row.text or "" for row in docs_df.collect()}
    assert removed_ids_by_stage == {
        "toxicity": [10, *range(100, 400, 4)],
        "line_dedup": [],
        "near_dedup": [1, 31, 50],
        "decontamination": [40],
    }
    assert [doc_id for doc_id, text in texts.items() if FOOTER in text] == [22]
    assert docs_df.filter("doc_id = 20").first().n_chars == len(generate_text(20, 30))

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    staged_token_counts_df = (
        corpus_pipeline.pack(spark, with_conflicting_columns(docs_df), data_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    expected = {
        doc_id: len(tokenizer.encode(text)) + 1 for doc_id, text in texts.items()
    }
    assert dict(staged_token_counts_df.collect()) == expected
    pipeline_token_counts_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    )
    assert dict(pipeline_token_counts_df.collect()) == expected


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
