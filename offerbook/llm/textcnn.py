"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

A word's vector is the sum of two rows of a hashed embedding table: one for the word and one for its
stem (a fixed-length prefix), which its inflections share. Filters of several widths are convolved
over the vectors, followed by global max pooling and a logistic output layer.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, compress, pairwise

import numpy as np

from offerbook.llm.arrays import mix64
from offerbook.llm.words import hash_words

_PADDING_ID = 0
_CHUNK_SIZE = 2**15
_LEAKY_RELU_SLOPE = 0.2
# Noisy-OR leak: the assumed fraction of texts that are labelled positive regardless of their words.
_LABEL_NOISE_RATE = 0.01


@dataclass(frozen=True)
class Settings:
    """Architecture and training hyperparameters.

    Training runs for ``steps`` batches, clamped to the ``(min, max)`` range in ``epochs``. Word
    dropout applies to all words at rate ``dropout``, and more often to rare ones to prevent
    memorization: a word that occurs in ``rare_texts`` texts is additionally dropped half the time.
    """

    table_rows: int = 2**18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    stem_length: int = 5
    steps: int = 600
    epochs: tuple[int, int] = (4, 100)
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.01
    dropout: float = 0.1
    rare_texts: int = 4
    seed: int = 0


class TextCNN:
    """Binary classifier that scores texts from 0 to 1. Use ``fit`` to create a trained model."""

    def __init__(self, settings: Settings):
        self._settings = settings
        self._random = np.random.default_rng(settings.seed)
        self._span = max(settings.widths)
        # Each embedding row is reserved for a single hash. Otherwise, under max pooling, one hash
        # collision with a predictive word could determine the score of a whole text.
        self._owners = np.zeros(settings.table_rows, np.uint64)
        self._table = np.zeros((settings.table_rows, settings.dimensions), np.float32)

        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._taps = (np.arange(self._span) < widths[:, None])[:, :, None]
        self._filters = self._noise(0.3, len(widths), self._span, settings.dimensions)
        self._filters[:, :, 0] = 1
        self._filters *= self._taps
        self._biases = np.zeros(len(widths), np.float32)
        self._weights = np.full(len(widths), 4 / len(widths), np.float32)
        self._intercept = np.full(1, -2, np.float32)

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        labels: Sequence[bool],
        settings: Settings = Settings(),
    ) -> "TextCNN":
        """Train a model by backpropagation. With no training examples, every text scores low."""
        model = cls(settings)
        if len(texts):
            labels = np.asarray(labels, bool)
            model._claim_rows(texts, labels)
            examples = [
                ids for batch in batched(texts, 128) for ids in model._encode(batch)
            ]
            doc_freq = np.zeros(settings.table_rows, np.float32)
            for ids in examples:
                doc_freq[ids] += 1
            doc_freq[_PADDING_ID] = 0
            model._start_weights(examples, labels, doc_freq)
            model._descend(examples, labels, doc_freq)
        return model

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Return the positive-class probability of each text."""
        windows = np.array(
            [self._strongest_windows(ids) for ids in self._encode(texts)]
        )
        return self._forward(windows)[-1]

    def _hashes(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = hash_words(list(texts), self._settings.stem_length)
        hashes = np.column_stack([words.hashes, mix64(words.stems)])
        return (
            hashes,
            (hashes % (len(self._owners) - 1) + 1).astype(np.int32),
            words.offsets,
        )

    def _claim_rows(self, texts: Sequence[str], labels: np.ndarray) -> None:
        """Assign each embedding row to one training hash, preferring those from positive texts."""
        counts = np.zeros(len(self._owners), np.int64)
        for batch in batched(range(len(texts)), 128):
            hashes, ids, offsets = self._hashes([texts[i] for i in batch])
            for i, (start, end) in zip(batch, pairwise(offsets)):
                # Weighted Boyer-Moore majority vote, with one vote per text and embedding row.
                text_hashes = hashes[start:end]
                text_ids = ids[start:end]
                weight = 64 if labels[i] else 1
                margin = counts[text_ids] + np.where(
                    self._owners[text_ids] == text_hashes, weight, -weight
                )
                self._owners[text_ids[margin < 0]] = text_hashes[margin < 0]
                counts[text_ids] = np.abs(margin)

    def _encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Encode each text as (word, stem) embedding IDs, followed by one window of padding."""
        hashes, ids, offsets = self._hashes(texts)
        ids[self._owners[ids] != hashes] = _PADDING_ID
        padding = np.full((self._span, 2), _PADDING_ID, ids.dtype)
        return (
            np.concatenate([ids[start:end], padding])
            for start, end in pairwise(offsets)
        )

    def _start_weights(
        self, examples: list, labels: np.ndarray, doc_freq: np.ndarray
    ) -> None:
        """Initialize frequent words with larger norms so pooling selects their phrases first."""
        scales = np.sqrt(doc_freq / len(examples))[:, None]
        self._table[:] = scales * self._noise(1, *self._table.shape)
        if labels.any():
            self._table[:, 0] = _estimate_label_probabilities(
                compress(examples, labels), doc_freq
            )
        windows = np.array([self._strongest_windows(ids) for ids in examples[:256]])
        self._biases -= np.median(self._forward(windows)[1], axis=0)

    def _strongest_windows(self, ids: np.ndarray) -> np.ndarray:
        """Convolve and max-pool, returning the embedding IDs of each filter's argmax window."""
        filters = self._filters.reshape(len(self._filters), -1)
        running_max = np.full(len(filters), -np.inf)
        best_starts = np.zeros(len(filters), np.intp)
        for start in range(0, len(ids) - self._span + 1, _CHUNK_SIZE):
            word_ids, stem_ids = ids[start : start + _CHUNK_SIZE + self._span - 1].T
            vectors = self._table.take(word_ids, axis=0) + self._table.take(
                stem_ids, axis=0
            )
            num_windows = len(vectors) - self._span + 1
            windows = np.hstack(
                [vectors[offset : offset + num_windows] for offset in range(self._span)]
            )
            activations = filters @ windows.T
            chunk_max = activations.max(axis=1)
            best_starts = np.where(
                chunk_max > running_max, start + activations.argmax(axis=1), best_starts
            )
            running_max = np.maximum(running_max, chunk_max)
        return ids[best_starts[:, None] + np.arange(self._span)]

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = self._table[windows].sum(axis=3)
        preactivations = (vectors * self._filters).sum(axis=(2, 3)) + self._biases
        pooled = np.maximum(preactivations, _LEAKY_RELU_SLOPE * preactivations)
        logits = (pooled * self._weights).sum(
            axis=1, dtype=np.float64
        ) + self._intercept
        return vectors, pooled, np.exp(-np.logaddexp(0, -logits))

    def _descend(
        self, examples: list, labels: np.ndarray, doc_freq: np.ndarray
    ) -> None:
        """Minimize the log loss, using Adam for the layers and plain SGD for the embeddings."""
        settings = self._settings
        optimizer = _Adam([self._filters, self._biases, self._weights, self._intercept])
        batch_size = min(settings.batch_size, len(examples))
        min_steps, max_steps = (
            epochs * len(examples) // batch_size for epochs in settings.epochs
        )
        steps = min(max(settings.steps, min_steps), max_steps)
        keep_probs = (
            (1 - settings.dropout) * doc_freq / (doc_freq + settings.rare_texts)
        )
        for step in range(steps):
            batch = self._random.choice(len(examples), batch_size, replace=False)
            masked_examples = [self._thinned(examples[i], keep_probs) for i in batch]
            windows = np.array(
                [self._strongest_windows(ids) for ids in masked_examples]
            )
            vectors, pooled, scores = self._forward(windows)

            errors = scores - labels[batch]
            grad_conv = (
                errors[:, None]
                * self._weights
                * np.where(pooled > 0, 1, _LEAKY_RELU_SLOPE)
            )
            grad_vectors = grad_conv[:, :, None, None] * self._filters
            grad_filters = (grad_conv[:, :, None, None] * vectors).sum(
                axis=0
            ) * self._taps
            lr_decay = 1 - step / steps
            update = (
                -lr_decay * settings.embedding_rate * grad_vectors[:, :, :, None, :]
            )
            np.add.at(self._table, windows, update.astype(np.float32))
            self._table[_PADDING_ID] = 0
            gradients = [
                grad_filters,
                grad_conv.sum(axis=0),
                errors @ pooled,
                errors.sum(),
            ]
            optimizer.step(gradients, lr_decay * settings.learning_rate)

    def _thinned(self, ids: np.ndarray, keep_probs: np.ndarray) -> np.ndarray:
        return ids * (self._random.random(ids.shape, np.float32) < keep_probs[ids])

    def _noise(self, std: float, *shape: int) -> np.ndarray:
        return std * self._random.standard_normal(shape, np.float32)


class _Adam:
    def __init__(self, parameters: list[np.ndarray]):
        self._states = [(param, *np.zeros((2, *param.shape))) for param in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._states, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


def _estimate_label_probabilities(
    positives: Iterable[np.ndarray], doc_freq: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each embedding ID alone causes a positive label.

    Used to initialize one embedding dimension. Max pooling passes gradients to only one window per
    filter, so from a random initialization it rarely finds a few predictive words among thousands.
    The estimates are the weights of a noisy-OR model fitted by expectation-maximization, in which
    IDs that account for many positive texts explain away those that merely co-occur with them.
    """
    ids_per_text = [ids[ids != _PADDING_ID] for ids in map(np.unique, positives)]
    probs = np.full(len(doc_freq), 1e-3)
    for _ in range(20):
        log_complements = np.log1p(-probs)
        attribution = np.zeros(len(probs))
        for ids in ids_per_text:
            attribution[ids] -= 1 / np.expm1(
                log_complements[ids].sum() - _LABEL_NOISE_RATE
            )
        probs *= attribution / (doc_freq + 2)
    return probs
