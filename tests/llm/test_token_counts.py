import random
from itertools import product

import pytest
from tokenizers.models import Unigram

from offerbook.llm import queries
from offerbook.llm.corpus import resolve_tokenizer_path
from offerbook.llm.token_counts import (
    SPACE_MARKER,
    UnigramVocabulary,
    with_token_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    collect_and_check_passthrough,
    create_df,
    generate_text,
    read_texts,
)
from tests.support import collect_sorted_tuples


def reference_token_counts(vocabulary, texts):
    """Count the tokens in each full text with the ``tokenizers`` Unigram model."""
    pieces = [("<unk>", 0.0), *vocabulary.scores.items()]
    pieces += [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram(pieces, 0, vocabulary.byte_fallback)
    return [len(model.tokenize(vocabulary.normalize(text or ""))) for text in texts]


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("across_words", [False, True])
def test_counts_match_tokenizer_for_ties_and_unknown_characters(
    spark, byte_fallback, across_words
):
    rng = random.Random(0)
    suffixes = [
        "".join(chars) for size in range(5) for chars in product("abé", repeat=size)
    ]
    pieces = [
        prefix + suffix
        for prefix in ("", SPACE_MARKER, 2 * SPACE_MARKER)
        for suffix in rng.sample(suffixes, 50)
    ]
    pieces += ["a", "b", SPACE_MARKER, *[f"a{SPACE_MARKER}b"] * across_words]
    # Use coarse scores so most words have tied best segmentations with different token counts.
    scores = {
        piece: -len(piece) - rng.choice([0.0, 0.0, 1.0]) for piece in pieces if piece
    }
    scores.pop("é", None)
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    texts = [
        "".join(rng.choices("aaabbbé😀 ", k=rng.randrange(25))) for _ in range(3000)
    ]
    counts_df = with_token_counts(create_df(spark, enumerate(texts)), vocabulary)
    assert [row.n_tokens for row in counts_df.collect()] == reference_token_counts(
        vocabulary, texts
    )


def test_counts_match_tokenizer_for_edge_cases_with_real_vocabulary(spark):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        f"a   b{SPACE_MARKER} {SPACE_MARKER}c  ",
        "x" * 50_000,
        generate_text(0, 200_000),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts])
    )
    counts_df = with_token_counts(
        docs_df.withColumnRenamed("lang", "n_tokens"), vocabulary
    )
    actual = [row.n_tokens for row in collect_and_check_passthrough(counts_df)]
    assert actual == reference_token_counts(vocabulary, texts) and actual[:2] == [0, 0]
    assert with_token_counts(create_df(spark, []), vocabulary).collect() == []


def test_counts_match_tokenizer_on_sample_data(spark, samples):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    texts = read_texts(samples / "sf0.01")
    actual = collect_sorted_tuples(queries.token_counts(spark, str(samples / "sf0.01")))
    assert actual == sorted(
        zip(texts, reference_token_counts(vocabulary, texts.values()))
    )
