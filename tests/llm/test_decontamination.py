import re
from collections import Counter

import pytest

from offerbook.llm import queries
from offerbook.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    with_contamination,
)
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    with_conflicting_columns,
    collect_and_check_passthrough,
    create_df,
    generate_text,
    write_corpus,
)

PASSAGE = generate_text("passage", 25)
WORDS = PASSAGE.split()
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (9, " ".join(WORDS[5:17])),
    (9, "Tiny Ítem"),
    (2, "one"),
    (2, "one"),
]
BENCHMARK_ITEMS += [(3, None), (4, "?!"), (None, "no id 7"), (5, "k")]
DOCS = [
    (1, f"{generate_text(1, 30)} {PASSAGE.upper()} {generate_text(2, 5)}"),
    (2, "_,\n".join(WORDS[:10])),
    (3, " ".join(WORDS[:9] + WORDS[10:19])),
    (4, "tiny Ítem, tiny ítem, TINY Ítem; no id 7"),
    (4, "nothing here"),
    (5, " ".join(WORDS)),
    (6, f"{generate_text(3, 100_000)} {PASSAGE}"),
    (7, " ".join([PASSAGE] * 400)),
    *[(None, PASSAGE)] * 2,
    *[(8, text) for text in EDGE_CASE_TEXTS],
]


def brute_force_contamination(text):
    def extract_words(raw_text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), raw_text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)

    words = extract_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = extract_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                item_ids.add(item_id)
    return len(words), tuple(sorted(hit_positions)), tuple(sorted(item_ids - {None}))


@pytest.mark.parametrize("most_hashes", [1000, 8])
def test_hits_match_brute_force_regardless_of_benchmark_chunking(
    spark, as_if_large, most_hashes
):
    docs_df = with_conflicting_columns(create_df(spark, DOCS)).withColumnRenamed(
        "lang", "hit_words"
    )
    annotated_df = with_contamination(
        docs_df,
        with_conflicting_columns(create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)),
        10,
        most_hashes,
    )
    actual = [
        (row.doc_id, row.n_words, tuple(row.hit_words), tuple(row.item_ids))
        for row in collect_and_check_passthrough(annotated_df)
    ]
    assert Counter(actual) == Counter(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in DOCS
    )


def test_every_character_is_a_separator_or_word_character(spark):
    chars = [*map(chr, range(256)), "\u212a", "\u2028", "\U0001f600"]
    texts = [
        template.format(char)
        for char in chars
        for template in ("{0}", "{0}NO{0}{0}id{0}7{0}")
    ]
    rows = [(1, text) for text in texts + EDGE_CASE_TEXTS] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ] * 2
    annotated_df = with_contamination(
        create_df(spark, rows), create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    actual = [
        (row.doc_id, row.text, row.n_words, tuple(row.hit_words), tuple(row.item_ids))
        for row in annotated_df.collect()
    ]
    assert Counter(actual) == Counter(
        (*row, *brute_force_contamination(row[1])) for row in rows
    )


def test_tokenizes_with_split_instead_of_regexp_extract_all(spark, tmp_path, events):
    queries.benchmark_overlap(
        spark, write_corpus(tmp_path, DOCS[:3], benchmark=BENCHMARK_ITEMS)
    ).collect()
    plans = "\n".join(events.plans())
    assert "split(" in plans and "regexp_extract_all" not in plans


def test_drops_only_contaminated_rows(spark):
    clean_df = drop_contaminated(
        with_conflicting_columns(create_df(spark, DOCS)),
        create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    expected = [doc for doc in DOCS if not brute_force_contamination(doc[1])[1]]
    assert Counter(
        (row.doc_id, row.text) for row in collect_and_check_passthrough(clean_df)
    ) == Counter(expected)


def test_span_removal_preserves_surrounding_text(spark):
    texts = [f"  Keep: É!\n{PASSAGE}.\nAnd, THIS ", PASSAGE, "Clean.", None]
    docs_df = with_conflicting_columns(create_df(spark, enumerate(texts)))
    clean_df = cut_contaminated_spans(
        docs_df, create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).sort("doc_id")
    actual = [row.text for row in collect_and_check_passthrough(clean_df)]
    assert actual == ["  Keep: É!\nAnd, THIS ", "", *texts[2:]]


def test_handles_empty_documents_or_benchmark(spark):
    assert drop_contaminated(
        create_df(spark, DOCS), create_df(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(DOCS)
    assert (
        with_contamination(
            create_df(spark, []), create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_sql_without_unscalable_steps(spark, tmp_path, events):
    data_dir = write_corpus(tmp_path, DOCS, benchmark=BENCHMARK_ITEMS)
    result_df = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(result_df, queries.BENCHMARK_OVERLAP_SQL, data_dir)
    assert events.unscalable_steps() == []


def test_query_matches_sql_on_sample_data(spark, samples):
    result_df = queries.benchmark_overlap(spark, str(samples / "sf0.01"))
    assert_matches_sql(result_df, queries.BENCHMARK_OVERLAP_SQL, samples / "sf0.01")
