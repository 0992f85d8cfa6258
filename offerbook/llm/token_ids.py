"""Batch text encoding with a ``tokenizers`` tokenizer, caching the token IDs of each word."""

import re
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from offerbook.llm.arrays import WordCache

_PUNCTUATION = ".,;:!?"
# Letters that take one or two bytes in UTF-8. No two of them combine under normalisation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x800))))


class Encoder:
    """Encode each text as token IDs plus ``end_id``, packed in the smallest ``dtype`` that fits.

    If the tokenizer uses an end-of-word suffix, drops whitespace and splits letters from
    punctuation, a word's IDs are independent of context and are cached. Otherwise, each text is
    tokenized in full.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._ids = _PackedIdTokenizer(tokenizer_json, end_id)
        self.dtype, self._end = self._ids.dtype, self._ids.packed([end_id])
        self._memo = WordCache(self._ids.of_word, pa.binary())
        self._ends_in_letter = _build_letter_suffix_table(self._ids.letters)

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._ids.letters:
            words, offsets = self._split(texts.cast(pa.string()))
            ids = pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._memo(words)), b""
            )
        else:
            ids = pa.array(map(self._ids.of_text, texts.to_pylist()), pa.binary())
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split on ASCII whitespace and before trailing punctuation that follows a letter."""
        chunks = pc.ascii_split_whitespace(texts)
        _, bounds, data = chunks.values.buffers()
        bounds = np.frombuffer(bounds, "i4", len(chunks.values) + 1)
        raw = np.frombuffer(data, "u1")
        splits = np.flatnonzero(np.diff(bounds) >= 3)
        splits = splits[
            np.isin(raw[bounds[splits + 1] - 1], list(_PUNCTUATION.encode()))
        ]
        splits = splits[
            self._ends_in_letter[
                raw[bounds[splits + 1] - 3], raw[bounds[splits + 1] - 2]
            ]
        ]
        bounds = np.insert(bounds, splits + 1, bounds[splits + 1] - 1)
        words = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), data)
        offsets = chunks.offsets.to_numpy()
        return words, offsets + np.searchsorted(splits, offsets)


class _PackedIdTokenizer:
    """Tokenizer wrapper that returns token IDs as packed bytes.

    ``letters`` is empty unless words can be tokenized independently.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.min_scalar_type(
            max(end_id, *self._tokenizer.get_vocab().values())
        )
        self._pieces = self._tokenizer.model.tokenize
        self._spellings = self._model_spellings() if self._ignores_context() else {}
        self.letters = "".join(map(chr, self._spellings))
        self._plain = re.compile(self.letters and f"[{self.letters}]+")

    def of_word(self, word: str) -> bytes:
        """Encode a word. Letter-only words skip the costly normalizer and pre-tokenizer."""
        if self._plain.fullmatch(word):
            tokens = self._pieces(word.translate(self._spellings))
            return self.packed([token.id for token in tokens])
        return self.of_text(word)

    def of_text(self, text: str) -> bytes:
        return self.packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def packed(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def _ignores_context(self) -> bool:
        tokenizer, encode = self._tokenizer, self.of_text
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        return bool(
            word_suffix and tokenizer.normalizer and tokenizer.pre_tokenizer
        ) and all(
            encode(f"a{punct}{space}b") == encode("a") + encode(punct) + encode("b")
            for punct, space in zip(_PUNCTUATION, string.whitespace, strict=True)
        )

    def _model_spellings(self) -> dict[int, str]:
        """Map each letter to its preprocessed form, omitting letters that cause a word split."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        probes = {
            ord(letter): pre_tokenize(normalize(f"a{letter}a")) for letter in _LETTERS
        }
        return {
            code: parts[0][0][1:-1] for code, parts in probes.items() if len(parts) == 1
        }


def _build_letter_suffix_table(letters: str) -> np.ndarray:
    """Build a lookup table from a text's last two bytes to whether it ends in one of ``letters``."""
    table = np.zeros((256, 256), bool)
    for letter in letters:
        *lead_bytes, last_byte = letter.encode()
        table[lead_bytes or slice(None), last_byte] = True
    return table
