"""A convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word's vector is the sum of the hashed embeddings of the word and a few of its prefixes, so unseen
inflections resemble known ones. Filters of several widths are convolved over the whole text, followed by
k-max pooling. A logistic output layer scores the pooled activations together with the text length, so one
suspicious word in a long text carries less weight than several in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweir.llm.batches import (
    WordSpans,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_finalize,
    to_utf8_bytes,
)
from tallyweir.llm.optimizer import Adam

_PREFIX_BYTES = (4, 5, 6)
_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
# Prior probability that a hash bucket indicates the positive class, and the candidate precisions of such a marker.
_MARKER_ODDS = 1 / 3000
_MARKER_PRECISIONS = np.array([0.7, 0.99])


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters."""

    hash_bits: int = 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 4
    peaks: int = 6
    steps: int = 300
    batch_texts: int = 24
    rate: float = 0.04
    embedding_rate: float = 0.005
    seed: int = 0


def hash_words(texts: pa.Array, hash_bits: int) -> list[np.ndarray]:
    """Return each text's embedding indices, with one row per word. Case and punctuation are ignored."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    words = WordSpans(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in to_utf8_bytes(normalized)]
    )
    prefixes = words.prefixes(max(_PREFIX_BYTES))
    prefix_hashes = [
        splitmix64_finalize(prefixes << np.uint64(64 - 8 * length) | np.uint64(length))
        for length in _PREFIX_BYTES
    ]
    buckets = [
        (hashes >> np.uint64(64 - hash_bits)).astype(np.int32)
        for hashes in (words.hashes(), *prefix_hashes)
    ]
    return np.split(np.column_stack(buckets), words.first[1:-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class TextCnn:
    """A binary text classifier whose size depends only on its settings. An untrained model scores every text 0.5."""

    def __init__(self, settings: CnnSettings = CnnSettings()):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        self.embeddings = np.zeros(
            (1 << settings.hash_bits, settings.dimensions), np.float32
        )
        n_filters = settings.filters * len(settings.widths)
        max_width = max(settings.widths)
        # All filters are stored at the maximum width, with taps beyond their own width masked to zero.
        self._taps = (
            np.arange(max_width)[:, None] < np.repeat(settings.widths, settings.filters)
        )[:, :, None]
        kernels = rng.normal(0, 0.3, (max_width, n_filters, settings.dimensions))
        kernels[:, :, 0] = np.abs(kernels[:, :, 0])
        self.weights = {
            "kernels": (kernels * self._taps).astype(np.float32),
            "biases": np.full(n_filters, 0.01, np.float32),
            "output": np.zeros(n_filters * settings.peaks + 2, np.float32),
        }
        self._typical_length = 1.0

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncation. Null is treated as empty."""
        hashed_texts = hash_words(texts, self.settings.hash_bits)
        feature_maps, offsets = self._convolve(hashed_texts)[2:]
        k = self.settings.peaks
        top_k = np.stack(
            [
                np.partition(feature_maps[:, start:end], -k)[:, -k:]
                for start, end in pairwise(offsets)
            ]
        )
        return self._classify(np.sort(top_k), hashed_texts)[1]

    def _convolve(self, texts: Sequence[np.ndarray]):
        """Concatenate the embedded texts with zero padding and apply all filters at every position."""
        pad = len(self._taps) - 1
        lengths = np.array([len(text) for text in texts])
        offsets = lengths_to_offsets(lengths + pad + self.settings.peaks)
        positions = concat_ranges(offsets[:-1] + pad, lengths)
        buckets = np.concatenate(texts)
        vectors = np.zeros(
            (offsets[-1] + pad, self.settings.dimensions), self.embeddings.dtype
        )
        vectors[positions] = sum(
            self.embeddings.take(column, axis=0) for column in buckets.T
        )
        feature_maps = self.weights["kernels"][0] @ vectors[: offsets[-1]].T
        for tap in range(1, pad + 1):
            feature_maps += (
                self.weights["kernels"][tap] @ vectors[tap : tap + offsets[-1]].T
            )
        return (positions, buckets), vectors, feature_maps, offsets

    def _classify(
        self, top_k: np.ndarray, texts: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the output layer's input features and scores. `top_k` has shape (text, filter, rank)."""
        pooled = np.maximum(top_k + self.weights["biases"][:, None], 0).reshape(
            len(texts), -1
        )
        log_length = np.log(
            [(1 + len(text) / self._typical_length) / 2 for text in texts]
        )
        features = np.column_stack([pooled, log_length, np.ones(len(texts))])
        return features, _sigmoid(features @ self.weights["output"])

    def gradients(self, texts: Sequence[np.ndarray], labels: np.ndarray):
        """Return the mean log loss, dense gradients for `weights`, and sparse (indices, gradients) for `embeddings`."""
        (positions, buckets), vectors, feature_maps, offsets = self._convolve(texts)
        k = self.settings.peaks
        filters = np.arange(len(feature_maps))[:, None]
        top_indices = np.stack(
            [
                start + feature_maps[:, start:end].argpartition(-k)[:, -k:]
                for start, end in pairwise(offsets)
            ]
        )
        top_indices = np.take_along_axis(
            top_indices, feature_maps[filters, top_indices].argsort(), axis=2
        )
        features, scores = self._classify(feature_maps[filters, top_indices], texts)
        logit_grads = (scores - labels) / len(labels)
        pooled_grads = (logit_grads[:, None] * self.weights["output"] * (features > 0))[
            :, :-2
        ].reshape(top_indices.shape)
        # Only the words in a filter's top-k windows contribute to its output.
        windows = top_indices + np.arange(len(self._taps))[:, None, None, None]
        dense_grads = {
            "kernels": np.einsum("bfk,tbfkd->tfd", pooled_grads, vectors[windows])
            * self._taps,
            "biases": pooled_grads.sum(axis=(0, 2)),
            "output": logit_grads @ features,
        }
        word_indices = np.full(len(vectors), -1)
        word_indices[positions] = np.arange(len(positions))
        is_word = word_indices[windows] >= 0
        word_grads = np.einsum("bfk,tfd->tbfkd", pooled_grads, self.weights["kernels"])[
            is_word
        ]
        loss = -np.log(np.where(labels == 1, scores, 1 - scores).clip(1e-12)).mean()
        return (
            loss,
            dense_grads,
            (buckets[word_indices[windows][is_word]], word_grads[:, None]),
        )

    def fit(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> TextCnn:
        """Train on `hash_words` output and 0/1 labels in class-balanced batches. No-op if a class is missing."""
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            return self
        settings = self.settings
        rng = np.random.default_rng(settings.seed)
        self.embeddings[:, 0] = self._marker_evidence(texts, labels)
        self._typical_length = max(np.median([len(text) for text in texts]), 1.0)
        optimizer = Adam(self.weights, settings.rate, settings.steps)
        for _ in range(settings.steps):
            batch = np.concatenate(
                [
                    rng.choice(indices, settings.batch_texts // 2)
                    for indices in class_indices
                ]
            )
            _, dense_grads, (buckets, sparse_grads) = self.gradients(
                [texts[index] for index in batch], labels[batch]
            )
            optimizer.update(dense_grads)
            # Plain SGD updates a word in proportion to how often it contributes, which avoids overfitting rare words.
            np.subtract.at(
                self.embeddings,
                buckets,
                (settings.embedding_rate * sparse_grads).astype(np.float32),
            )
        return self

    def _marker_evidence(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Score each hash bucket from 0 (neutral) to 1 (a reliable indicator of the positive class).

        Max pooling propagates gradients to only a few words per text, so training can be slow to find the
        predictive ones. Initializing one embedding dimension with these scores guides it to them.
        """

        def iter_labelled_buckets() -> Iterator[tuple[np.ndarray, int]]:
            return zip(
                (
                    text[np.unique(text[:, 0], return_index=True)[1]].ravel()
                    for text in texts
                ),
                labels,
            )

        counts = np.zeros((2, len(self.embeddings)))
        for buckets, label in iter_labelled_buckets():
            np.add.at(counts[label], buckets, 1.0)
        totals = counts.sum(axis=0)
        global_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
        log_odds = np.full((len(_MARKER_PRECISIONS), len(totals)), np.log(_MARKER_ODDS))
        for buckets, label in iter_labelled_buckets():
            # Use the positive rate of the text's common words as the neutral baseline to control for language and topic.
            common = buckets[totals[buckets] >= 5]
            base_rate = (
                np.sum(counts[1, common] / totals[common]) + 20 * global_rate
            ) / (len(common) + 20)
            for odds, precision in zip(
                log_odds, np.maximum(_MARKER_PRECISIONS, (1 + base_rate) / 2)
            ):
                np.add.at(
                    odds,
                    buckets,
                    np.log(
                        precision / base_rate
                        if label
                        else (1 - precision) / (1 - base_rate)
                    ),
                )
        return _MARKER_PRECISIONS @ np.exp(
            log_odds - np.logaddexp.reduce(log_odds, initial=0)
        )
