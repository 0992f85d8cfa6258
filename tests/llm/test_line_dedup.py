import random
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from offerbook.llm import line_dedup, queries
from offerbook.llm.line_dedup import drop_repeated_lines, suspected_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    with_conflicting_columns,
    collect_and_check_passthrough,
    create_df,
    generate_text,
    write_corpus,
)

FOOTER = "Twenty characters ok"
LINES = [
    FOOTER,
    f"\t {FOOTER.upper()}\r",
    FOOTER[:-1],
    f"{FOOTER} ",
    f"{FOOTER}\x1f",
    "",
]
LINES += [
    "😀" * 19,
    "😀" * 20,
    "É" * 20,
    "é" * 20,
    *(generate_text(n, 8) for n in range(60)),
]


def generate_edge_case_documents():
    rng = random.Random(0)
    docs = [(n, "\n".join(rng.choices(LINES, k=rng.randint(1, 6)))) for n in range(50)]
    docs += [(50 + n, "\n".join(LINES[:10])) for n in range(2)] + [
        (52, f"{FOOTER}\n{FOOTER}\n")
    ]
    docs += [(60, text) for text in EDGE_CASE_TEXTS] + [
        (None, FOOTER),
        (-1, FOOTER),
        (-1, FOOTER),
    ]
    docs += [
        (doc_id, generate_text("two ids only", 8)) for doc_id in (70, 70, 71, None)
    ]
    return [*docs, (-2, "\n".join(LINES * 300))]


def brute_force_line_dedup(docs, select_doc_id):
    def normalize(line):
        ascii_lower_table = str.maketrans(
            string.ascii_uppercase, string.ascii_lowercase
        )
        return line.strip(" \t\n\v\f\r").translate(ascii_lower_table)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    canonical_id_by_line = {
        line: select_doc_id(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(("keep", "choose"), [("first", min), ("last", max)])
def test_line_dedup_matches_brute_force(spark, as_if_large, keep, choose):
    docs = generate_edge_case_documents()
    docs_df = with_conflicting_columns(create_df(spark, docs)).withColumnRenamed(
        "lang", "n_lines"
    )
    rows = collect_and_check_passthrough(drop_repeated_lines(docs_df, keep=keep))
    actual = Counter((row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows)
    assert actual == Counter(brute_force_line_dedup(docs, choose))


def test_distinguishes_lines_with_colliding_hashes(spark, monkeypatch):
    def with_colliding_hashes(*args):
        return suspected_lines(*args).withColumn("hash", F.pmod("hash", 64))

    monkeypatch.setattr(line_dedup, "suspected_lines", with_colliding_hashes)
    docs = generate_edge_case_documents()
    deduped_df = drop_repeated_lines(create_df(spark, docs)).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        brute_force_line_dedup(docs, min)
    )


@pytest.mark.parametrize(("filter_bytes", "false_share"), [(2**26, 0.01), (1, 0.15)])
def test_filters_have_no_false_negatives_and_few_false_positives(
    spark, filter_bytes, false_share
):
    docs = [(n, "\n".join(f"line {n} {i}" for i in range(1000))) for n in range(100)]
    docs += [(100, "\n".join(f"line {n} 7" for n in range(100)))]
    candidates = suspected_lines(create_df(spark, docs), 1, filter_bytes).collect()
    candidate_counts = Counter(row.line for row in candidates)
    assert all(candidate_counts.pop(f"line {n} 7") == 2 for n in range(100))
    assert len(candidate_counts) < false_share * 100_000


def test_handles_empty_input_and_rejects_invalid_min_documents(spark):
    assert drop_repeated_lines(create_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two documents"):
        drop_repeated_lines(create_df(spark, []), min_documents=1)


def test_query_matches_sql(spark, tmp_path):
    data_dir = write_corpus(tmp_path, generate_edge_case_documents())
    result_df = queries.repeated_lines(spark, data_dir)
    assert_matches_sql(result_df, queries.REPEATED_LINES_SQL, data_dir)


def test_query_matches_sql_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.01")
    result_df = queries.repeated_lines(spark, data_dir)
    assert_matches_sql(result_df, queries.REPEATED_LINES_SQL, data_dir)
