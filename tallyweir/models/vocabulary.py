"""Small bag-of-words models whose parameters are stored in a single Parquet table.

The table has one row per `token`, with its `special` flag, its `weights` and the `successors` that may
follow it. These models are substitutes for jobs that must run without a neural model.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow.parquet as pq

from tallyweir.sources.storage import resolve_arrow_path

_WORD_PATTERN = re.compile(rb"[a-z0-9]+")
_TOKEN_PATTERN = re.compile(r"[^ \t\r\n]+")


class Vocabulary:
    """An in-memory vocabulary table that implements `Encoder`, `Classifier`, `Tokenizer` and `LanguageModel`."""

    def __init__(self, location: str, n_classes: int = 4):
        filesystem, path = resolve_arrow_path(location)
        table = pq.read_table(path, filesystem=filesystem, use_threads=False)
        if table.num_rows == 0:
            raise ValueError(f"The vocabulary at {location} is empty")
        self.n_classes = n_classes
        self.tokens = table["token"].to_pylist()
        self.special = table["special"].to_pylist()
        self.weights = np.stack(table["weights"].to_numpy()).astype(np.float64)
        self.ids = {token: index for index, token in enumerate(self.tokens)}
        self._word_ids = {token.encode(): index for token, index in self.ids.items()}
        successors = [self._known(tokens) for tokens in table["successors"].to_pylist()]
        self._n_successors = np.array(
            [len(successor_ids) for successor_ids in successors]
        )
        self._successors = np.zeros(
            (len(successors), self._n_successors.max()), dtype=int
        )
        for row, successor_ids in zip(self._successors, successors):
            # Pad the row by repeating the list, which does not change the candidate that argmax selects.
            row[:] = np.resize(successor_ids or [0], len(row))

    def _known(self, tokens: Sequence[str]) -> list[int]:
        return [self.ids[token] for token in tokens if token in self.ids]

    def _summed(self, id_lists: Sequence[list[int]]) -> np.ndarray:
        return np.array(
            [self.weights.take(ids, axis=0).sum(axis=0) for ids in id_lists]
        )

    def encode(self, sentences: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean weights and count of each sentence's known words (case-insensitive ASCII alphanumerics)."""
        word_lists = (
            _WORD_PATTERN.findall(sentence.encode().lower()) for sentence in sentences
        )
        id_lists = [
            [index for index in map(self._word_ids.get, words) if index is not None]
            for words in word_lists
        ]
        token_counts = np.array([len(ids) for ids in id_lists])
        return (
            self._summed(id_lists) / np.maximum(token_counts, 1)[:, None],
            token_counts,
        )

    def class_scores(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Use element k of each text's embedding as its score for class k."""
        vectors, token_counts = self.encode(texts)
        return vectors[:, : self.n_classes], token_counts

    def to_ids(self, text: str) -> list[int]:
        return self._known(_TOKEN_PATTERN.findall(text))

    def to_text(self, ids: Sequence[int]) -> str:
        return " ".join(self.tokens[index] for index in ids if not self.special[index])

    def generate(
        self, prompts: Sequence[list[int]], max_new_tokens: int
    ) -> list[list[int]]:
        """Decode greedily, scoring the last token's successors by dot product with the sequence's summed weights."""
        sequences = [list(prompt) for prompt in prompts]
        context = self._summed(prompts)
        last_ids = np.array([prompt[-1] if prompt else 0 for prompt in prompts])
        active = np.flatnonzero([len(prompt) for prompt in prompts])
        for _ in range(max_new_tokens):
            active = active[self._n_successors[last_ids[active]] > 0]
            if not len(active):
                break
            candidates = self._successors[
                last_ids[active], : self._n_successors[last_ids[active]].max()
            ]
            scores = np.einsum("pcw,pw->pc", self.weights[candidates], context[active])
            last_ids[active] = candidates[np.arange(len(active)), scores.argmax(axis=1)]
            context[active] += self.weights[last_ids[active]]
            for index, token in zip(active.tolist(), last_ids[active].tolist()):
                sequences[index].append(token)
        return sequences
