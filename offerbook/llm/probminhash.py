"""Weighted shingles, probability Jaccard similarity and ProbMinHash signatures (Ertl, 2020).

Similarity follows Moulton and Jiang (2018). It is the probability that two signatures match in any
given slot, and reduces to the standard Jaccard index when no shingle repeats.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from offerbook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from offerbook.llm.words import Words, hash_ngrams

_STRIDE = np.uint64(0x9E3779B97F4A7C15)
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles for a batch of texts. Per text, hashes are sorted and weights sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words, shingle_size: int) -> "Shingles":
        """Build word n-grams weighted by 1 + ln(count). A shorter text becomes a single shingle."""
        lengths = np.diff(words.offsets)
        padded = np.insert(
            words.hashes, np.repeat(words.offsets[1:], shingle_size - 1), 0
        )
        counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
        hashes = hash_ngrams(padded, shingle_size)[
            concat_ranges(lengths_to_offsets(lengths + shingle_size - 1)[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()

        text_ids = offsets_to_parent_indices(offsets)
        run_bounds = run_offsets(text_ids, hashes)
        text_ids = text_ids[run_bounds[:-1]]
        weights = 1 + np.log(np.diff(run_bounds))
        weights /= np.bincount(text_ids, weights)[text_ids]
        return cls(
            hashes[run_bounds[:-1]], weights, np.searchsorted(run_bounds, offsets)
        )

    def signatures(self, size: int) -> np.ndarray:
        """Compute a signature of ``size`` slots per text, each holding the first shingle to arrive.

        Each shingle is a Poisson process seeded by its hash, with its weight as the rate, and each
        arrival is assigned to a random slot. Sampling stops once a shingle's arrival time exceeds
        the largest per-slot minimum for its text, so most shingles in a long text need one draw.
        """
        min_times = np.full((len(self.offsets) - 1, size), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        hashes = self.hashes
        rates = self.weights
        text_ids = offsets_to_parent_indices(self.offsets)
        last_times, num_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            draws = np.arange(
                num_draws, num_draws + num_draws // 2 + 1, dtype=np.uint64
            )
            random_bits = mix64(hashes + _STRIDE * draws[:, None])
            intervals = -np.log(((random_bits >> 24).astype(np.int64) + 0.5) / 2**40)
            times = last_times + intervals.cumsum(axis=0) / rates
            slots = text_ids * size + ((random_bits & 0xFFFFFF) * size >> 24).astype(
                np.int64
            )
            np.minimum.at(min_times.ravel(), slots.ravel(), times.ravel())
            draw_idx, shingle_idx = np.nonzero(times == min_times.take(slots))
            signatures.put(slots[draw_idx, shingle_idx], hashes[shingle_idx])

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_ids])
            hashes = hashes[active]
            rates = rates[active]
            text_ids = text_ids[active]
            last_times = times[-1, active]
            num_draws = num_draws + len(draws)
        return signatures

    def similarity(self, left: int, right: int) -> float:
        """Return the exact probability Jaccard similarity of two texts."""
        left_slice, right_slice = (
            slice(*self.offsets[text_id : text_id + 2]) for text_id in (left, right)
        )
        _, left_idx, right_idx = np.intersect1d(
            self.hashes[left_slice], self.hashes[right_slice], True, True
        )
        x = self.weights[left_slice][left_idx]
        y = self.weights[right_slice][right_idx]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        # Each shared shingle i contributes 1 / sum(max(x_j / x_i, y_j / y_i)). After sorting by
        # x / y, the maximum is the y term for j <= i and the x term for j > i.
        return float(
            np.sum(1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y))
        )

    def merge_similar(self, labels: np.ndarray, threshold: float) -> np.ndarray:
        """Merge the clusters of texts whose similarity meets ``threshold``, keeping the lower label.

        If shared shingles account for fractions a and b of two texts' weights, their similarity is
        at most ab / (a + b - ab). This upper bound is vectorized over all preceding texts and
        prunes nearly all pairs before the exact comparison.
        """
        labels = labels.copy()
        threshold = threshold - _TOLERANCE
        _, terms, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        text_ids = offsets_to_parent_indices(self.offsets)
        is_shared = doc_freqs[terms] > 1
        mask = is_shared & (
            np.bincount(text_ids, self.weights * is_shared)[text_ids] >= threshold
        )
        terms = terms[mask]
        weights = self.weights[mask]
        offsets = run_offsets(text_ids[mask])
        candidate_ids = text_ids[mask][offsets[:-1]]

        dense_weights = np.zeros(len(doc_freqs))
        for i, text_id in enumerate(candidate_ids):
            previous_ids = candidate_ids[:i]
            text_slice = slice(offsets[i], offsets[i + 1])
            label_differs = labels[previous_ids] != labels[text_id]
            if not label_differs.any():
                continue
            dense_weights[terms[text_slice]] = weights[text_slice]
            shared_weights = dense_weights.take(terms[: text_slice.start])
            dense_weights[terms[text_slice]] = 0
            a = np.add.reduceat(shared_weights, offsets[:i])
            b = np.add.reduceat(
                weights[: text_slice.start] * (shared_weights > 0), offsets[:i]
            )
            for other_id in previous_ids[
                label_differs & (a * b > threshold * (a + b - a * b))
            ]:
                min_label, max_label = sorted((labels[text_id], labels[other_id]))
                if (
                    min_label != max_label
                    and self.similarity(text_id, other_id) >= threshold
                ):
                    labels[labels == max_label] = min_label
        return labels
