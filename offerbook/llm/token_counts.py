"""Count the tokens a unigram tokenizer would produce, without materializing them.

Aho-Corasick finds every vocabulary piece that occurs in a word. A Viterbi pass over those matches
tracks only the best score and its token count at each position, so it needs no lattice or
backtracking. Each distinct word is computed once per worker, and no shuffle is required.

Behavior matches the Unigram model of the ``tokenizers`` library. Scores are summed as doubles, and
ties are broken in favor of the longer last piece. An out-of-vocabulary character scores 10 below
the lowest-scoring piece. With byte fallback it counts as one token per UTF-8 byte; otherwise a run
of such characters counts as one token.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from offerbook.llm.arrays import (
    TextFunction,
    WordCache,
    apply_text_udf,
    lengths_to_offsets,
)

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10.0


def mark_spaces(text: str) -> str:
    """Replace spaces with ``SPACE_MARKER`` and prepend one marker to non-empty text."""
    return text and SPACE_MARKER + text.replace(" ", SPACE_MARKER)


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces with their scores, and the normalizer applied before segmentation."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = mark_spaces

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the pieces, scores and normalizer of a SentencePiece model.

        The model is treated as a unigram model regardless of how it was trained, so counts for a
        BPE model reflect its highest-scoring segmentation rather than its merges.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        return cls(
            scores, any(map(model.is_byte, ids)), lambda text: model.normalize(text)
        )


def with_token_counts(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add a bigint ``n_tokens``, excluding BOS and EOS tokens. Null or empty text yields 0."""
    counts = apply_text_udf(
        docs, "bigint", lambda: _make_token_counter(vocabulary), most_bytes=2**22
    )
    return docs.withColumn("n_tokens", counts)


def _make_token_counter(vocabulary: UnigramVocabulary) -> TextFunction:
    counter = _PieceCounter(vocabulary.scores, vocabulary.byte_fallback)
    count_cache = WordCache(counter.count, pa.int64())
    has_multiword_pieces = any(
        re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece)
        for piece in vocabulary.scores
    )

    def count_tokens(texts: list[str]) -> pa.Array:
        normalized = [vocabulary.normalize(text).encode() for text in texts]
        words, offsets = _split_at_piece_boundaries(normalized, has_multiword_pieces)
        return pa.array(
            np.diff(lengths_to_offsets(count_cache(words).to_numpy())[offsets])
        )

    return count_tokens


def _split_at_piece_boundaries(
    texts: list[bytes], has_multiword_pieces: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no piece can cross. Return the segments and per-text offsets."""
    data = b"".join(texts)
    text_offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    is_boundary = np.zeros(len(data) + 1, bool)
    if not has_multiword_pieces:
        raw, (first, second, third) = (
            np.frombuffer(data, np.uint8),
            SPACE_MARKER.encode(),
        )
        marker_offsets = np.flatnonzero(
            (raw[:-2] == first) & (raw[1:-1] == second) & (raw[2:] == third)
        )
        is_boundary[marker_offsets] = True
        is_boundary[marker_offsets + 3] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
    )
    return segments, np.searchsorted(boundaries, text_offsets)


class _PieceCounter:
    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown = (1, min(scores.values()) - _UNKNOWN_PENALTY)
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()

    def count(self, word: str) -> int:
        best_scores = [0.0] + [-np.inf] * len(word)
        token_counts = [0] * (len(word) + 1)
        unknown_run_end = None
        for last_index, match in self._matches(word):
            length, score = match
            start = last_index + 1 - length
            end = last_index + 1
            if best_scores[start] + score > best_scores[end]:
                best_scores[end] = best_scores[start] + score
                if match is not self._unknown:
                    token_counts[end] = token_counts[start] + 1
                elif self._byte_fallback:
                    token_counts[end] = token_counts[start] + len(
                        word[last_index].encode()
                    )
                else:
                    token_counts[end] = token_counts[start] + (unknown_run_end != start)
                    unknown_run_end = end
        return token_counts[-1]

    def _matches(self, word: str):
        """Return matches ordered by end position, then longest first to break ties."""
        matches = self._pieces.iter(word)
        if self._characters.issuperset(word):
            return matches
        unknown_indices = [
            i for i, character in enumerate(word) if character not in self._characters
        ]
        unknown_matches = [(i, self._unknown) for i in unknown_indices]
        return sorted([*matches, *unknown_matches], key=lambda match: match[0])
