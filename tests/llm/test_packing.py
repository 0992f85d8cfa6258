import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offerbook.llm import queries
from offerbook.llm.corpus import resolve_tokenizer_path
from offerbook.llm.packing import pack_sequences, with_padded_ids
from offerbook.llm.round_robin import DeficitRoundRobin
from offerbook.llm.token_ids import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    create_df,
    generate_text,
    read_texts,
)

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]


def reference_deficit_round_robin(quanta, lengths):
    """Yield the queue index of each token in the order a naive deficit round-robin schedules it."""
    deficits = [0] * len(quanta)
    remaining = list(lengths)
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            if remaining[queue] and deficits[queue] >= max(quanta):
                deficits[queue] -= max(quanta)
                remaining[queue] -= 1
                yield queue


@settings(max_examples=200)
@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(0, 40)), min_size=1),
    st.integers(1, 20),
)
def test_windows_match_reference_round_robin_from_any_offset(queues, window_size):
    quanta, lengths = zip(*queues)
    order = list(reference_deficit_round_robin(quanta, lengths))
    scheduler = DeficitRoundRobin(quanta, lengths)
    for start in range(0, len(order), window_size):
        resumed_scheduler = DeficitRoundRobin(quanta, lengths)
        assert (
            resumed_scheduler.place_of(order[start], order[:start].count(order[start]))
            == start
        )
        resumed_scheduler.fill(start)
        expected = [
            order[start : start + window_size].count(queue)
            for queue in range(len(queues))
        ]
        assert (
            scheduler.fill(window_size)
            == resumed_scheduler.fill(window_size)
            == expected
        )


def test_schedule_is_exact_for_trillions_of_tokens():
    lengths = [3 * 10**13 + 1, 10**13 + 7, 11]
    scheduler = DeficitRoundRobin(lengths, lengths)
    scheduler.fill(3 * 10**13)
    assert scheduler.fill(4096) == [3072, 1024, 0]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    fragments = [
        *"aB.,!'s7é́Σİ日😀<|> \n\t\v\x1c\x85  ",
        "<|endoftext|>",
        "'ll",
        "word",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str(), EOS_TOKEN_ID)
    for batch in (
        pa.array([""]),
        pa.array(texts),
        pa.array([*texts, generate_text(0, 2000)])[1500:],
    ):
        encoded = [
            np.frombuffer(ids, "u2").tolist()
            for ids in encoder.encode(batch).to_pylist()
        ]
        assert encoded == [
            encode_with_eos(tokenizer, text) for text in batch.to_pylist()
        ]


def test_packing_preserves_all_tokens_in_order_for_edge_case_rows(
    spark, as_if_large, path
):
    docs = [(n, generate_text(n, n % 40), None, "abcd"[n % 7 % 4]) for n in range(120)]
    docs += [(200 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [(None, generate_text("long", 30_000), None, "a")]
    docs_df = with_conflicting_columns(create_df(spark, docs))
    packed_df = pack_sequences(
        docs_df, path, EOS_TOKEN_ID, length=64, most_queues=2, block_sequences=5
    )
    sequences = (
        with_padded_ids(packed_df, pad_id=70_000, length=64)
        .sort("sequence_id")
        .collect()
    )

    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    unpacked_ids, token_counts = defaultdict(list), {}
    for row in sequences:
        ids, offset = np.frombuffer(row.ids, "<u4").tolist(), 0
        for piece in row.pieces:
            assert (piece.offset, piece.start) == (
                offset,
                len(unpacked_ids[piece.doc_id]),
            )
            unpacked_ids[piece.doc_id] += ids[offset : offset + piece.length]
            offset, token_counts[piece.doc_id] = offset + piece.length, piece.doc_tokens
        assert ids[offset:] == [70_000] * (64 - offset) and (
            offset == 64 or row is sequences[-1]
        )
    tokenizer = Tokenizer.from_file(path)
    assert unpacked_ids == {doc[0]: encode_with_eos(tokenizer, doc[1]) for doc in docs}
    assert token_counts == {doc_id: len(ids) for doc_id, ids in unpacked_ids.items()}


def test_sequences_match_target_mixture_until_sources_are_exhausted(spark, path):
    weights = {"web": 0.55, "code": 0.35, "books": 0.1}
    docs = [(n, "a " * 99, None, source) for n in range(40) for source in weights]
    packed_df = pack_sequences(
        create_df(spark, docs), path, EOS_TOKEN_ID, 64, weights, block_sequences=3
    )
    cumulative_tokens = Counter()
    for row in packed_df.sort("sequence_id").collect()[:-1]:
        active_weights = {
            source: weight
            for source, weight in weights.items()
            if cumulative_tokens[source] < 4000
        }
        mixture = sum(
            (Counter({piece.source: piece.length}) for piece in row.pieces), Counter()
        )
        cumulative_tokens += mixture
        if all(cumulative_tokens[source] < 4000 for source in active_weights):
            expected_mixture = {
                source: 64 * weight / sum(active_weights.values())
                for source, weight in active_weights.items()
            }
            assert mixture == pytest.approx(expected_mixture, abs=1.5)
        if max(cumulative_tokens.values()) < 4000:
            expected_cumulative = {
                source: weight * cumulative_tokens.total()
                for source, weight in weights.items()
            }
            assert cumulative_tokens == pytest.approx(expected_cumulative, abs=1.5)


def test_keeps_duplicates_handles_empty_input_and_rejects_zero_weight(spark, path):
    [row] = pack_sequences(
        create_df(spark, [(1, "a b")] * 2), path, EOS_TOKEN_ID
    ).collect()
    spans = [(piece.start, piece.length, piece.offset) for piece in row.pieces]
    assert spans == [(0, 3, 0), (0, 3, 3)]
    assert pack_sequences(create_df(spark, []), path, EOS_TOKEN_ID).collect() == []
    with pytest.raises(ValueError, match="positive"):
        pack_sequences(create_df(spark, []), path, EOS_TOKEN_ID, weights={"web": 0})


def test_checksums_match_on_sample_data(spark, samples, path):
    tokenizer = Tokenizer.from_file(path)
    ids_by_doc = {
        doc_id: encode_with_eos(tokenizer, text)
        for doc_id, text in read_texts(samples / "sf0.01").items()
    }
    pieces = queries.packed_pieces(spark, str(samples / "sf0.01")).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (
            piece.ids_crc32 == zlib.crc32(expected_ids)
            and piece.offset + piece.length <= 4096
        )
