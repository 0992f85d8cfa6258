"""License detection using the Dice coefficient over word bigrams.

A license is usually a small part of a document, so templates are matched against passages rather
than the full text. Two sets can reach a coefficient t only if their size ratio is at most
(2 - t) / t. This bound prunes templates that are too large for the number of template bigrams
found in a text, and limits the candidate passages for the rest. No shuffle is required.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerbook.llm.arrays import apply_text_udf, lengths_to_offsets
from offerbook.llm.license_texts import TEMPLATES, Template
from offerbook.llm.words import Words, hash_ngrams, hash_words

_MATCHES_TYPE = (
    "array<struct<license: string, similarity: double, start: bigint, end: bigint>>"
)
_ARROW_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "similarity": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)

# Variants are normalized to their canonical spelling before matching.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "https": "http",
}
_PREFILTER_BITS = 20


def with_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.85
) -> DataFrame:
    """Add ``licenses``, an array of ``(license, similarity, start, end)`` ordered by start.

    Matching ignores case, punctuation, whitespace and a few spelling variants. Offsets are in code
    points, end exclusive. When passages overlap, the one with the highest score (matching bigrams
    minus differing bigrams) is kept. Ties are broken by smallest template, then by license name.
    Null or empty text has no matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    matches = apply_text_udf(
        docs, _MATCHES_TYPE, lambda: _LicenseMatcher(templates, threshold).scan
    )
    return docs.withColumn("licenses", matches)


class _Passage(NamedTuple):
    evidence: int
    template: int
    similarity: float
    first_word: int
    last_word: int


class _LicenseMatcher:
    def __init__(self, templates: Sequence[Template], threshold: float):
        self._threshold = threshold - 1e-9
        self._ratio = (2 - self._threshold) / self._threshold
        self._variants = (
            hash_words([*_SPELLING_VARIANTS, *_SPELLING_VARIANTS.values()])
            .hashes.reshape(2, -1)
            .T
        )
        _, bigrams = self._bigrams([template.text for template in templates])
        sizes = np.array(
            [len(np.unique(template_bigrams)) for template_bigrams in bigrams]
        )
        if not len(sizes) or not sizes.all():
            raise ValueError("there must be templates, each of at least two words")

        order = sorted(
            range(len(templates)), key=lambda i: (sizes[i], templates[i].license)
        )
        self._names = [templates[i].license for i in order]
        self._sizes = sizes[order]
        self._reaches = [int(len(bigrams[i]) * self._ratio) for i in order]
        self._known = np.unique(np.concatenate(bigrams))
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[self._known >> 64 - _PREFILTER_BITS] = True
        self._holds = np.zeros((len(self._known), len(order)), bool)
        for template_idx, input_idx in enumerate(order):
            self._holds[
                np.searchsorted(self._known, bigrams[input_idx]), template_idx
            ] = True

    def scan(self, texts: list[str]) -> pa.Array:
        return pa.array(self._find(texts), _ARROW_MATCHES_TYPE)

    def _find(self, texts: list[str]) -> Iterator[list[tuple]]:
        words, bigrams = self._bigrams(texts)
        for offset, text_bigrams in zip(words.offsets, bigrams):
            starts, ends = words.starts[offset:], words.ends[offset:]
            yield [
                (
                    self._names[p.template],
                    p.similarity,
                    starts[p.first_word],
                    ends[p.last_word],
                )
                for p in _select_non_overlapping(
                    self._passages(text_bigrams), "evidence", len(text_bigrams) + 1
                )
            ]

    def _bigrams(self, texts: list[str]) -> tuple[Words, list[np.ndarray]]:
        words = hash_words(texts)
        for variant, canonical in self._variants:
            words.hashes[words.hashes == variant] = canonical
        bigrams = hash_ngrams(words.hashes, 2)
        return words, [
            bigrams[start : max(end - 1, start)]
            for start, end in pairwise(words.offsets)
        ]

    def _passages(self, bigrams: np.ndarray) -> Iterator[_Passage]:
        positions = np.flatnonzero(self._sieve[bigrams >> 64 - _PREFILTER_BITS])
        vocab_ids = np.searchsorted(self._known, bigrams[positions]) % len(self._known)
        in_vocab = self._known[vocab_ids] == bigrams[positions]
        positions = positions[in_vocab]
        vocab_ids = vocab_ids[in_vocab]
        if len(vocab_ids) * self._ratio < self._sizes[0]:
            return
        distinct_ids = np.unique(vocab_ids)
        num_candidates = np.searchsorted(
            self._sizes, len(distinct_ids) * self._ratio, "right"
        )
        overlaps = self._holds[distinct_ids, :num_candidates].sum(axis=0)
        for template_idx in np.flatnonzero(
            overlaps * self._ratio >= self._sizes[:num_candidates]
        ):
            is_match = np.zeros(len(bigrams), bool)
            is_match[positions] = self._holds[vocab_ids, template_idx]
            passages = self._passages_like(template_idx, bigrams, is_match)
            yield from _select_non_overlapping(passages, "similarity", len(bigrams) + 1)

    def _passages_like(
        self, template_idx: int, bigrams: np.ndarray, is_match: np.ndarray
    ) -> Iterator[_Passage]:
        """Yield the best passage starting at each run of matching bigrams, if it meets the threshold."""
        size = self._sizes[template_idx]
        window = self._reaches[template_idx]
        starts = np.flatnonzero(np.diff(is_match, prepend=False) & is_match)
        prefix_sums = lengths_to_offsets(is_match)
        window_matches = (
            prefix_sums[np.minimum(starts + window, len(is_match))]
            - prefix_sums[starts]
        )
        for start in starts[window_matches * self._ratio >= size]:
            first_seen = start + np.sort(
                np.unique(bigrams[start : start + window], return_index=True)[1]
            )
            overlaps = np.cumsum(is_match[first_seen])
            total_sizes = size + np.arange(1, len(first_seen) + 1)
            best = np.argmax(overlaps / total_sizes)
            similarity = 2 * overlaps[best] / total_sizes[best]
            if similarity >= self._threshold:
                score = 3 * overlaps[best] - total_sizes[best]
                yield _Passage(
                    score, template_idx, similarity, start, first_seen[best] + 1
                )


def _select_non_overlapping(
    passages: Iterable[_Passage], rank_by: str, word_count: int
) -> list[_Passage]:
    selected = []
    is_covered = np.zeros(word_count, bool)
    for passage in sorted(passages, key=attrgetter(rank_by), reverse=True):
        span_mask = is_covered[passage.first_word : passage.last_word + 1]
        if not span_mask.any():
            span_mask[:] = True
            selected.append(passage)
    return sorted(selected, key=lambda passage: passage.first_word)
