import random
import re
from itertools import combinations, pairwise

import pytest

from offerbook.llm import queries
from offerbook.llm.license_texts import TEMPLATES, Template
from offerbook.llm.licenses import with_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    collect_and_check_passthrough,
    create_df,
    generate_text,
    read_texts,
)
from tests.support import collect_sorted_tuples


def scan(spark, texts, **kwargs):
    result_df = with_licenses(create_df(spark, enumerate(texts)), **kwargs)
    return [
        licenses
        for _, licenses in collect_sorted_tuples(result_df, "doc_id", "licenses")
    ]


def brute_force_max_dice(words, template):
    """Return the maximum bigram Dice coefficient over all word spans, without bounds or pruning."""
    template_bigrams = set(pairwise(template.split()))
    span_bigrams = [
        set(pairwise(words[start:end]))
        for start, end in combinations(range(len(words) + 1), 2)
    ]
    return max(
        2 * len(template_bigrams & bigrams) / (len(template_bigrams) + len(bigrams))
        for bigrams in span_bigrams
    )


def test_pruned_search_matches_brute_force(spark):
    rng, texts = random.Random(0), []
    templates = [
        Template(f"L{n}", generate_text(n, size)) for n, size in enumerate((4, 12, 30))
    ]
    for n in range(150):
        mutated_words = [
            rng.choices([word, "", f"{word} zz{i}", f"yy{i}"], [30, 1, 1, 1])[0]
            for i, word in enumerate(templates[n % 3].text.split())
        ]
        texts.append(" ".join(["before", "it", *mutated_words, "after", "it"]))
    expected = [
        brute_force_max_dice(text.split(), templates[n % 3].text)
        for n, text in enumerate(texts)
    ]
    actual = scan(spark, texts, templates=templates, threshold=0.8)
    assert [
        [(match.license, match.similarity) for match in matches] for matches in actual
    ] == [
        [(f"L{n % 3}", pytest.approx(dice))] * (dice >= 0.8)
        for n, dice in enumerate(expected)
    ]
    assert 10 < sum(dice < 0.8 for dice in expected) < 100


def test_identifies_each_template_embedded_in_text(spark):
    texts = [
        f"{generate_text(0, 50)}\n{template.text.upper()}\n{generate_text(1, 50)}"
        for template in TEMPLATES
    ]
    actual = [
        [(match.license, match.similarity) for match in matches]
        for matches in scan(spark, texts)
    ]
    assert actual == [[(template.license, 1)] for template in TEMPLATES]


def test_reports_code_point_offsets_for_adjacent_notices(spark):
    notices = [
        "All rights reserved",
        "Licenced under the “MIT” licence",
        "All rights reserved",
    ]
    text = f"😀 {generate_text(0, 100_000)} {'. '.join(notices)}. Licensed under the terms you like."
    [matches] = scan(spark, [text])
    assert [text[match.start : match.end] for match in matches] == notices


def test_breaks_ties_by_license_name(spark):
    templates = [Template(name, "same words here") for name in "BAC"]
    assert scan(spark, ["same words here"], templates=templates) == [
        [("A", 1.0, 0, 15)]
    ]


def test_no_matches_in_edge_case_rows_or_across_row_boundaries(spark):
    docs = [(None, text) for text in [*EDGE_CASE_TEXTS, "all", "rights reserved"] * 2]
    docs_df = with_conflicting_columns(create_df(spark, docs)).withColumnRenamed(
        "lang", "licenses"
    )
    assert [
        row.licenses for row in collect_and_check_passthrough(with_licenses(docs_df))
    ] == [[]] * len(docs)
    assert scan(spark, []) == []


def test_detects_exactly_the_sample_documents_with_license_keywords(spark, samples):
    texts = read_texts(samples / "sf0.01")
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)under\\b|rights", text)
    }
    rows = queries.license_notices(spark, str(samples / "sf0.01")).collect()
    assert len(rows) == len(texts)
    assert {row.doc_id for row in rows if row.license} == expected_ids != set()
