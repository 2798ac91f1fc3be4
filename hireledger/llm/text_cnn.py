"""A convolutional text classifier (Kim 2014), with training and inference in NumPy.

Each word has several hashed features: the whole word, its prefixes and its suffixes. Its vector is the sum of
their learned embeddings, concatenated with one static "evidence" channel per hash that measures its association
with the positive class in the training set. Convolution filters of several widths feed k-max pooling over the
whole text, followed by a logistic output unit. The static channels make a few dozen positive examples
sufficient, and pooling the top k activations distinguishes an isolated word from a repeated pattern.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from hireledger.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    expand_run_lengths,
)
from hireledger.llm.words import Words

_PREFIX_CHARS, _SUFFIX_CHARS = (3, 4, 5), (4,)
_HASHES_PER_WORD = 1 + len(_PREFIX_CHARS) + len(_SUFFIX_CHARS)
_WORDS_PER_BATCH = 2**13
_MAX_EVIDENCE, _DEVIATIONS_OF_DOUBT = 4, 3

# Trained weights are quantized to this step so that sums are exact and a score is independent of its batch.
_QUANTIZATION_STEP = 2**-7


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters.

    Hashes are 64-bit, and embeddings are stored only for the `max_hashes` most frequent ones that occur at least
    `min_uses` times in the training set. Out-of-vocabulary hashes map to the zero vector, which avoids collisions.
    """

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    maxima: int = 3
    min_uses: int = 3
    max_hashes: int = 2**17
    steps: int = 500
    texts_per_step: int = 16
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    seed: int = 0


class _Example(NamedTuple):
    """A training example. Its embedding indices (`rows`) and `evidence` have shape (hashes per word, words)."""

    rows: np.ndarray
    evidence: np.ndarray
    label: int


class TextCnn:
    """A binary text classifier, trained on construction from texts labelled 0 or 1."""

    def __init__(
        self,
        texts: Sequence[bytes],
        labels: Sequence[int],
        settings: CnnSettings = CnnSettings(),
    ):
        self._settings = settings
        self._gap = max(settings.widths) - 1
        rng = np.random.default_rng(settings.seed)
        num_positive = sum(labels)
        hashes, hash_counts = _count_hashes_by_label(texts, labels, settings)
        prior = (hash_counts[1].sum() + 1) / (hash_counts.sum() + 2)

        # The last row of each table is the zero vector, used for unknown hashes and the padding between texts.
        self._index = pd.Index(hashes)
        self._evidence = _evidence(*hash_counts, prior)
        self._embeddings = np.zeros((len(hashes) + 1, settings.dimensions), np.float32)
        self._filters = [
            _init_filters(width, settings, rng) for width in settings.widths
        ]
        self._thresholds = np.zeros(len(settings.widths) * settings.filters, np.float32)
        self._output = np.zeros((len(self._thresholds), settings.maxima), np.float32)
        self._bias = np.array(
            [np.log((num_positive + 0.5) / (len(labels) - num_positive + 1))],
            np.float32,
        )

        if 0 < num_positive < len(labels):
            self._train(
                [
                    self._example(*pair, hash_counts, prior)
                    for pair in zip(texts, labels, strict=True)
                ],
                rng,
            )
        for weights in (self._embeddings, self._evidence, *self._dense()):
            weights[...] = np.rint(weights / _QUANTIZATION_STEP) * _QUANTIZATION_STEP

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict each text's probability of label 1, without truncation. A text with no words activates no filter."""
        words = Words(texts)
        word_ids, unique_indices = words.kinds()
        rows = self._rows(words, unique_indices)
        vectors = np.pad(self._vectors(rows, self._evidence[rows]), ((0, 1), (0, 0)))
        word_ids, text_ids = self._spaced(
            np.array([word_ids, words.owners()]), words.counts, -1
        )

        pooled = np.zeros((len(texts), *self._output.shape), np.float32)
        for start in range(0, len(text_ids) - self._gap, _WORDS_PER_BATCH):
            responses = self._responses(
                vectors.take(
                    word_ids[start : start + _WORDS_PER_BATCH + self._gap], axis=0
                )
            )
            for begin, end in pairwise(
                find_run_offsets(text_ids[start : start + responses.shape[1]]).tolist()
            ):
                if (text_id := text_ids[start + begin]) >= 0:
                    pooled[text_id] = np.sort(
                        np.hstack([pooled[text_id], responses[:, begin:end]])
                    )[:, -pooled.shape[2] :]
        return self._probabilities(pooled)

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = (pooled.astype(np.float64) * self._output).sum(
            axis=(1, 2)
        ) + self._bias
        return np.exp(-np.logaddexp(0, -logits))

    def _dense(self) -> list[np.ndarray]:
        return [*self._filters, self._thresholds, self._output, self._bias]

    def _rows(self, words: Words, word_indices: np.ndarray) -> np.ndarray:
        hashes = _hash_words(words, word_indices)
        return (
            self._index.get_indexer(hashes.ravel())
            .reshape(hashes.shape)
            .astype(np.int32)
        )

    def _spaced(
        self, values: np.ndarray, lengths: np.ndarray, pad_value: int
    ) -> np.ndarray:
        """Pad `values`, which has one column per word, after each text so that no filter spans two texts."""
        text_ids = expand_run_lengths(lengths)[0]
        padded = np.full(
            (len(values), len(text_ids) + self._gap * len(lengths)),
            pad_value,
            values.dtype,
        )
        padded[:, np.arange(len(text_ids)) + self._gap * text_ids] = values
        return padded

    def _vectors(self, rows: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        return np.hstack([evidence.T, self._embeddings.take(rows, axis=0).sum(axis=0)])

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each convolution filter's response to the window starting at each word."""
        shifted = [
            vectors[shift : len(vectors) - self._gap + shift].T
            for shift in range(self._gap + 1)
        ]
        responses = np.vstack(
            [sum(map(np.matmul, filters, shifted)) for filters in self._filters]
        )
        return responses - self._thresholds[:, None]

    def _example(
        self, text: bytes, label: int, hash_counts: np.ndarray, prior: float
    ) -> _Example:
        """Build a training example with leave-one-out evidence, so its own label does not leak into its features."""
        words = Words([text])
        word_ids, unique_indices = words.kinds()
        rows = self._rows(words, unique_indices)
        _, inverse, own_counts = np.unique(
            rows, return_inverse=True, return_counts=True
        )
        other_counts = hash_counts[:, rows]
        other_counts[label] -= own_counts[inverse] * (rows >= 0)
        return _Example(
            rows[:, word_ids],
            _evidence(*other_counts, prior).astype(np.float16)[:, word_ids],
            label,
        )

    def _train(self, examples: list[_Example], rng: np.random.Generator) -> None:
        """Minimize log loss, using Adam for the dense weights and plain SGD for the sparse embeddings."""
        settings = self._settings
        labels = [example.label for example in examples]
        self._thresholds[:] = rng.uniform(-0.1, 1, len(self._thresholds))
        self._output[:], self._bias[:] = 0.1 / settings.maxima, -2
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights))
            for weights in self._dense()
        ]
        # Oversample the minority class, and correct the bias for it after training.
        class_weights = np.bincount(labels) ** -0.5
        sample_weights = class_weights[labels]
        for step in range(1, settings.steps + 1):
            batch_indices = rng.choice(
                len(examples),
                settings.texts_per_step,
                p=sample_weights / sample_weights.sum(),
            )
            gradients, rows, embedding_grads = self._gradients(
                [examples[index] for index in batch_indices]
            )
            lr_decay = min(1, 2 * (1 - step / (settings.steps + 1)))
            np.subtract.at(
                self._embeddings,
                rows,
                lr_decay * settings.embedding_rate * embedding_grads,
            )
            self._embeddings[-1] = 0
            step_size = (
                lr_decay
                * settings.learning_rate
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weights, gradient, (exp_avg, exp_avg_sq) in zip(
                self._dense(), gradients, moments, strict=True
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
                weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
        self._bias -= np.log(class_weights[1] / class_weights[0])

    def _gradients(
        self, examples: list[_Example]
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the dense gradients, embedding indices and embedding gradients for the mean log loss.

        Gradients flow only through the windows selected by k-max pooling.
        """
        rows, evidence, labels = zip(*examples, strict=True)
        lengths = np.array([text_rows.shape[1] for text_rows in rows])
        rows = self._spaced(np.hstack(rows), lengths, -1)
        vectors = self._vectors(rows, self._spaced(np.hstack(evidence), lengths, 0))
        responses = self._responses(vectors)
        shape = (len(lengths), *self._output.shape)
        top_indices = np.zeros(shape, np.int64)
        pooled = np.zeros(shape)
        for text_id, start in enumerate(lengths_to_offsets(lengths + self._gap)[:-1]):
            if k := min(lengths[text_id], shape[2]):
                top_indices[text_id, :, -k:] = start + _top_k_indices(
                    responses[:, start : start + lengths[text_id]], k
                )
                pooled[text_id, :, -k:] = np.take_along_axis(
                    responses, top_indices[text_id, :, -k:], axis=1
                ).clip(0)

        logit_grads = (self._probabilities(pooled) - labels) / len(lengths)
        pooled_grads = logit_grads[:, None, None] * self._output * (pooled > 0)
        filter_grads = []
        positions = []
        position_grads = []
        width_groups = zip(
            np.hsplit(top_indices, len(self._filters)),
            np.hsplit(pooled_grads, len(self._filters)),
            strict=True,
        )
        for filters, (starts, response_grads) in zip(
            self._filters, width_groups, strict=True
        ):
            window = np.minimum(
                np.add.outer(np.arange(len(filters)), starts), len(vectors) - 1
            )
            filter_grads.append(
                np.einsum("tfk,wtfkc->wfc", response_grads, vectors[window])
            )
            positions.append(window.ravel())
            vector_grads = np.einsum(
                "tfk,wfc->wtfkc", response_grads, filters[:, :, _HASHES_PER_WORD:]
            )
            position_grads.append(vector_grads.reshape(window.size, -1))
        gradients = [
            *filter_grads,
            -pooled_grads.sum(axis=(0, 2)),
            np.tensordot(logit_grads, pooled, 1),
            logit_grads.sum(keepdims=True),
        ]
        embedding_grads = np.tile(
            np.vstack(position_grads), (_HASHES_PER_WORD, 1)
        ).astype(np.float32)
        return gradients, rows[:, np.concatenate(positions)].ravel(), embedding_grads


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` largest values in each row, in ascending order of value."""
    values, indices = values.copy(), []
    for _ in range(k):
        indices.append(values.argmax(axis=1))
        values[np.arange(len(values)), indices[-1]] = -np.inf
    return np.column_stack(indices[::-1])


def _hash_words(words: Words, word_indices: np.ndarray) -> np.ndarray:
    """Hash the selected words, returning one row per feature: the whole word, each prefix and each suffix."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    prefixes = [(starts, np.minimum(starts + chars, ends)) for chars in _PREFIX_CHARS]
    suffixes = [(np.maximum(ends - chars, starts), ends) for chars in _SUFFIX_CHARS]
    spans = [(starts, ends), *prefixes, *suffixes]
    return np.array([words.span_hashes(*span, salt) for salt, span in enumerate(spans)])


def _count_hashes_by_label(
    texts: Sequence[bytes], labels: Sequence[int], settings: CnnSettings
) -> tuple[np.ndarray, ...]:
    """Return the vocabulary hashes and their counts per label, with a trailing zero column for unknown hashes.

    Within a text, a hash is counted once per distinct word that produces it.
    """
    counts_by_label = []
    for target_label in (0, 1):
        hashes = [np.empty(0, np.uint64)]
        for batch in batched(
            (
                text
                for text, label in zip(texts, labels, strict=True)
                if label == target_label
            ),
            64,
        ):
            words = Words(batch)
            _, first_indices = np.unique(
                words.owners() << 32 | words.kinds()[0], return_index=True
            )
            hashes.append(_hash_words(words, first_indices).ravel())
        counts_by_label.append(pd.Series(np.concatenate(hashes)).value_counts())
    hash_counts = pd.concat(counts_by_label, axis=1, sort=True).fillna(0)
    totals = hash_counts.sum(axis=1).to_numpy()
    most_frequent = np.argsort(-totals, kind="stable")[: settings.max_hashes]
    hash_counts = hash_counts.iloc[
        most_frequent[totals[most_frequent] >= settings.min_uses]
    ]
    return hash_counts.index.to_numpy(np.uint64), np.pad(
        hash_counts.to_numpy(np.float64).T, ((0, 0), (0, 1))
    )


def _evidence(negative: np.ndarray, positive: np.ndarray, prior: float) -> np.ndarray:
    """Score each hash by how far the Wilson lower bound of its positive rate exceeds the prior."""
    total = negative + positive
    z_squared = _DEVIATIONS_OF_DOUBT**2
    margin = np.sqrt(
        z_squared * (positive * negative / np.maximum(total, 1) + z_squared / 4)
    )
    lower_bound = (positive + z_squared / 2 - margin) / (total + z_squared)
    return (_MAX_EVIDENCE * np.maximum(lower_bound - prior, 0) / (1 - prior)).astype(
        np.float32
    )


def _init_filters(
    width: int, settings: CnnSettings, rng: np.random.Generator
) -> np.ndarray:
    filters = rng.normal(
        0,
        0.3 / np.sqrt(width),
        (width, settings.filters, _HASHES_PER_WORD + settings.dimensions),
    )
    filters[:, :, :_HASHES_PER_WORD] = np.abs(filters[:, :, :_HASHES_PER_WORD])
    return filters.astype(np.float32)
