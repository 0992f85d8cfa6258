from collections import Counter

from pyspark.sql import functions as F

from offerbook.llm.corpus import (
    row_key,
    split_by_bitmap,
    join_sparse_annotations,
    drop_annotated_rows,
)
from tests.llm.support import (
    with_conflicting_columns,
    collect_and_check_passthrough,
    create_df,
)

# This ID maps to the same bit as ID 7 in the bitmap filter.
COLLIDING_DOC_ID = 7 + 2**26 - 5
DOCS = [
    (7, "hit"),
    (7, "hit"),
    (7, "other"),
    (COLLIDING_DOC_ID, "hit"),
    (None, "hit"),
    (None, None),
]
DOCS += [(-(2**63), "hit"), (8, "hit"), (9, None)]
FLAGGED_DOCS = [(7, "hit"), (None, "hit"), (-(2**63), "hit")]


def count_id_text_pairs(df) -> Counter:
    return Counter((row.doc_id, row.text) for row in collect_and_check_passthrough(df))


def create_findings_df(spark, flagged_docs):
    return create_df(spark, flagged_docs).select(
        row_key().alias("key"), F.lit(True).alias("flag")
    )


def test_bitmap_split_preserves_rows_and_has_no_false_negatives(spark):
    candidates_df, unmatched_df = split_by_bitmap(
        with_conflicting_columns(create_df(spark, DOCS)), create_df(spark, FLAGGED_DOCS)
    )
    assert count_id_text_pairs(unmatched_df) == Counter([(8, "hit"), (9, None)])
    assert count_id_text_pairs(candidates_df) + count_id_text_pairs(
        unmatched_df
    ) == Counter(DOCS)


def test_annotations_apply_only_to_matching_rows(spark, as_if_large):
    docs_df = with_conflicting_columns(create_df(spark, DOCS))
    annotations_df = create_findings_df(spark, FLAGGED_DOCS)
    flagged_df = join_sparse_annotations(
        docs_df, annotations_df, lambda annotation: {"flag": annotation["flag"]}
    )
    actual = Counter(
        (row.doc_id, row.text, row.flag)
        for row in collect_and_check_passthrough(flagged_df)
    )
    assert actual == Counter((*doc, doc in FLAGGED_DOCS or None) for doc in DOCS)
    assert count_id_text_pairs(drop_annotated_rows(docs_df, annotations_df)) == Counter(
        doc for doc in DOCS if doc not in FLAGGED_DOCS
    )


def test_keeps_all_rows_when_annotations_are_empty(spark):
    docs_df = with_conflicting_columns(create_df(spark, DOCS))
    assert count_id_text_pairs(
        drop_annotated_rows(docs_df, create_findings_df(spark, []))
    ) == Counter(DOCS)
