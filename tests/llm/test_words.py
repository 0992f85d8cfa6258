import numpy as np
import pyarrow as pa

from offerbook.llm.arrays import WordCache, iter_chunk_slices
from offerbook.llm.corpus import prefilter_by_doc_ids
from offerbook.llm.words import hash_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    collect_and_check_passthrough,
    create_df,
    generate_text,
)


def extract_words(text):
    words = hash_words([text])
    return [text[start:end] for start, end in zip(words.starts, words.ends)]


def test_words_are_letters_marks_and_digits_or_single_ideographs():
    assert extract_words("“Don’t”—été_2x 😀日本a") == [
        "Don",
        "t",
        "été",
        "2x",
        "日",
        "本",
        "a",
    ]


def test_word_hash_is_independent_of_case_position_and_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(0, 150_000),
        "ÉTÉ, été",
    ]
    batched = hash_words(texts, stem_length=2)
    per_text_hashes = [hash_words([text]).hashes for text in texts]
    assert np.array_equal(batched.hashes, np.concatenate(per_text_hashes))
    assert np.diff(batched.offsets).tolist() == [
        len(hashes) for hashes in per_text_hashes
    ]
    assert (
        len(set(per_text_hashes[-2])) == len(set(texts[-2].split()))
        and len(set(per_text_hashes[-1])) == 1
    )
    assert batched.stems[-1] == hash_words(["ét"]).hashes[0]


def test_chunks_cover_batch_without_splitting_texts():
    texts = pa.array(["x" * size for size in (0, 5000, 300, 300, 300, 300, 1)])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 1000)
    ]
    assert sum(chunks, []) == texts.to_pylist() and len(chunks) == 3
    assert not list(iter_chunk_slices(texts[:0], 1000))


def test_word_cache_reuses_results_and_stays_correct_when_full():
    cache_misses = []

    def compute_length(word):
        cache_misses.append(word)
        return len(word)

    cache = WordCache(compute_length, pa.int64(), most_bytes=200)
    for words in (["a", "bb", "a"], ["bb", "c" * 50], ["c" * 50, "a", ""]):
        assert cache(pa.array(words)).to_pylist() == [len(word) for word in words]
    assert cache_misses == ["a", "bb", "c" * 50, "c" * 50, ""]


def test_prefilter_keeps_all_requested_doc_ids(spark):
    ids = [-(2**63), -1, 0, 63, 64, 2**63 - 1]
    docs_df = with_conflicting_columns(
        create_df(spark, [(doc_id,) for doc_id in [*ids, 1, 65, None]])
    )
    filtered_df = prefilter_by_doc_ids(
        docs_df, create_df(spark, [(doc_id,) for doc_id in [*ids, 0, None]])
    )
    assert (
        sorted(row.doc_id for row in collect_and_check_passthrough(filtered_df)) == ids
    )
