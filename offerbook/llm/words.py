"""Vectorised tokenization of text batches into 64-bit word hashes.

A word is a lowercased run of letters, marks and digits. Chinese and Japanese are written
without spaces, so each of their characters is treated as a word.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from offerbook.llm.arrays import mix64, lengths_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
# Kana and CJK unified ideographs in the Basic Multilingual Plane.
_CJK_CODE_POINTS = range(0x3040, 0xA000)
_CHUNK_SIZE = 2**18


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.

    ``starts`` and ``ends`` are code point offsets relative to the text containing the word.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stems: np.ndarray | None = None


def hash_words(texts: list[str], stem_length: int | None = None) -> Words:
    """Hash every word and, optionally, its first ``stem_length`` characters."""
    chunk_results = [
        _hash_chunk(*chunk, stem_length)
        for chunk in _iter_text_chunks(" ".join(["", *texts, ""]))
    ]
    starts, ends, hashes, *stems = map(np.concatenate, zip(*chunk_results))
    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
    offsets = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
    return Words(hashes, offsets, starts - base_offsets, ends - base_offsets, *stems)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash for each n-gram of ``ngram_size`` consecutive words."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(ngram_size):
        combined = combined * np.uint64(_HASH_BASE) + hashes[shift : shift + count]
    return mix64(combined)


def _iter_text_chunks(text: str) -> Iterator[tuple[str, int]]:
    """Yield ``(chunk, offset)`` pairs to bound memory use. Chunks begin and end with a space."""
    start = 0
    while (stop := text.find(" ", start + _CHUNK_SIZE)) >= 0:
        yield text[start : stop + 1], start
        start = stop
    yield text[start:], start


def _hash_chunk(
    text: str, base_offset: int, stem_length: int | None
) -> list[np.ndarray]:
    chars = _fold(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    in_word = chars != 0
    is_joinable = in_word & (
        (chars < _CJK_CODE_POINTS.start) | (chars >= _CJK_CODE_POINTS.stop)
    )
    is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
    starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
    ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1

    # The polynomial hash of any substring can be derived from two prefix sums and an inverse power.
    prefix_sums = np.cumsum(chars * _powers(_HASH_BASE, len(chars)))
    start_sums = prefix_sums[starts - 1]
    scale = _powers(_HASH_BASE_INVERSE, len(chars))[starts]
    stops = [ends, np.minimum(ends, starts + stem_length)] if stem_length else [ends]
    hashes = [mix64((prefix_sums[stop - 1] - start_sums) * scale) for stop in stops]
    return [base_offset + starts, base_offset + ends, *hashes]


def _fold(code_points: np.ndarray) -> np.ndarray:
    """Lowercase word characters and map all other code points to 0."""
    code_points = code_points.astype(np.intp)
    table = np.zeros(code_points.max() + 1, np.uint32)
    table[code_points] = 1
    for code_point in np.flatnonzero(table).tolist():
        character = chr(code_point)
        in_word = unicodedata.category(character)[0] in "LMN"
        table[code_point] = ord(character.lower()[0]) if in_word else 0
    return table[code_points]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
