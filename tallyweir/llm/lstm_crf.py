"""A character-level BiLSTM-CRF sequence tagger (Huang, Xu and Yu, 2015).

Tags use the BIO scheme: tag 0 is O, and entity kind `i` has B tag `2i + 1` and I tag `2i + 2`. The activation
is softsign, x / (1 + |x|), which NumPy computes about ten times faster than tanh. Arrays have shape
(time, feature, window), so one time step over a batch of windows is a few operations on contiguous memory.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tallyweir.llm.optimizer import Adam

_N_CODES = 128
# Normalize digits and whitespace: the specific digit or whitespace character does not affect a span's format.
_CHAR_NORMALIZATION_TABLE = bytes.maketrans(b"123456789\t\n\r", b"000000000   ")
_FORBIDDEN_TRANSITION_SCORE = -1e4
_CACHED_WINDOWS = 1152


@dataclass(frozen=True)
class LstmSettings:
    """Model and training hyperparameters."""

    dimensions: int = 6
    hidden: int = 12
    steps: int = 400
    batch_windows: int = 48
    rate: float = 0.06
    seed: int = 0


def encode(text: str) -> np.ndarray:
    """Encode text as one code per character. All non-ASCII characters map to the last code."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.frombuffer(
        np.minimum(code_points, _N_CODES - 1)
        .astype(np.uint8)
        .tobytes()
        .translate(_CHAR_NORMALIZATION_TABLE),
        np.uint8,
    )


class _LstmCells:
    """LSTM cells for a batch of windows. Steps run in place to keep the arrays in the CPU cache."""

    def __init__(self, weights: np.ndarray, n_windows: int):
        self._weights = weights
        self._one = np.array(1, weights.dtype)
        self._half = np.array(0.5, weights.dtype)
        self.gates, self._scale = np.empty(
            (2, *weights.shape[:-1], n_windows), weights.dtype
        )
        self._admit, self._keep, self._emit, self._candidate = np.split(
            self.gates, 4, axis=-2
        )
        self._opening = self.gates[..., : 3 * self._admit.shape[-2], :]
        self.state, self.squashed = np.zeros_like(self._admit), np.empty_like(
            self._admit
        )

    def step(self, inputs: np.ndarray, output: np.ndarray) -> None:
        """Run one time step. The input, forget and output `gates` range from 0 to 2 to avoid halving each one."""
        np.matmul(self._weights, inputs, self.gates)
        self.gates /= np.add(np.abs(self.gates, self._scale), self._one, self._scale)
        self._opening += self._one
        self.state *= self._keep
        self.state += np.multiply(self._admit, self._candidate, self.squashed)
        self.state *= self._half
        np.divide(
            self.state,
            np.add(np.abs(self.state, self.squashed), self._one, self.squashed),
            self.squashed,
        )
        np.multiply(self.squashed, self._emit, output)
        output *= self._half


class LstmCrf:
    """A BiLSTM-CRF model. Its size depends only on its configuration, and it predicts no spans until trained."""

    def __init__(self, n_kinds: int, settings: LstmSettings = LstmSettings()):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        hidden_size = settings.hidden
        n_tags = 2 * n_kinds + 1
        # A cell's input is the previous hidden state, the character embedding and a constant 1 for the bias.
        # Forget gates are initialized with a positive bias.
        lstm_weights = rng.normal(
            0, 0.4, (2, 4 * hidden_size, hidden_size + settings.dimensions + 1)
        )
        lstm_weights[:, :, -1] = np.repeat([0, 1.5, 0, 0], hidden_size)
        # Initialize all letters with the same embedding so the model learns a span's format before its spelling.
        embedding_ids = [
            ord("a") if chr(code).isalpha() or code == _N_CODES - 1 else code
            for code in range(_N_CODES)
        ]
        weights = {
            "characters": rng.normal(0, 1.5, (settings.dimensions, _N_CODES))[
                :, embedding_ids
            ],
            "cells": lstm_weights,
            "output": np.zeros((2, n_tags, hidden_size)),
            "biases": np.eye(n_tags, 1) * 2,
            "transitions": np.zeros((n_tags, n_tags)),
        }
        self.weights = {
            name: values.astype(np.float32, order="C")
            for name, values in weights.items()
        }
        from_tag, to_tag = np.indices((n_tags, n_tags))
        is_forbidden = (
            (to_tag > 0) & (to_tag % 2 == 0) & ((from_tag + 1) // 2 != to_tag // 2)
        )
        self._barriers = np.where(is_forbidden, _FORBIDDEN_TRANSITION_SCORE, 0).astype(
            np.float32
        )

    @property
    def transitions(self) -> np.ndarray:
        """The tag transition scores, with forbidden transitions penalized."""
        return self.weights["transitions"] + self._barriers

    def emissions(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return emission scores relative to tag 0 for `codes` (time, window). Padding has no effect."""
        hidden_size, (n_steps, n_windows) = self.settings.hidden, codes.shape
        output_weights, biases = (
            self.weights[name] - self.weights[name][..., :1, :]
            for name in ("output", "biases")
        )
        scores = np.empty((n_steps, len(biases), n_windows), np.float32)
        embeddings = [
            self.weights["characters"].take(step_codes, axis=1) for step_codes in codes
        ]
        for direction, time_steps in enumerate(
            (range(n_steps), reversed(range(n_steps)))
        ):
            cells = _LstmCells(self.weights["cells"][direction], n_windows)
            inputs = np.ones((self.weights["cells"].shape[2], n_windows), np.float32)
            hidden = inputs[:hidden_size]
            embedding = inputs[hidden_size:-1]
            projection = output_weights[direction]
            hidden[:], padding_start = 0, lengths.min() if direction else n_steps
            for t in time_steps:
                embedding[:] = embeddings[t]
                cells.step(inputs, hidden)
                if t >= padding_start:
                    mask = (t < lengths).astype(np.float32)
                    hidden *= mask
                    cells.state *= mask
                np.add(
                    projection @ hidden, scores[t] if direction else biases, scores[t]
                )
        return scores

    def decode(
        self, codes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Viterbi tags (time, window) and each tag's emission margin over the O tag."""
        transitions = self.transitions - self.transitions[0, 0]
        candidate_indices = []
        candidate_scores = []
        for start in range(0, len(lengths), _CACHED_WINDOWS):
            chunk = slice(start, start + _CACHED_WINDOWS)
            scores = self.emissions(
                np.ascontiguousarray(codes[: lengths[chunk].max(), chunk]),
                lengths[chunk],
            )
            # The all-O path scores 0, so only windows with a higher-scoring path need backtracking.
            positive_indices = np.flatnonzero(
                best_path_scores(scores, transitions, lengths[chunk]) > 0
            )
            candidate_indices += (start + positive_indices).tolist()
            candidate_scores.append(
                np.pad(
                    scores[:, :, positive_indices],
                    ((0, len(codes) - len(scores)), (0, 0), (0, 0)),
                )
            )
        tags = np.zeros(codes.shape, np.int8)
        margins = np.zeros(codes.shape, np.float32)
        if candidate_indices:
            scores = np.concatenate(candidate_scores, axis=2)
            tags[:, candidate_indices] = path = viterbi(
                scores, transitions, lengths[candidate_indices]
            )
            margins[:, candidate_indices] = np.take_along_axis(
                scores, path[:, None], axis=1
            )[:, 0]
        return tags, margins

    def gradients(
        self, codes: np.ndarray, tags: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the mean negative log-likelihood per window and its gradients, using backpropagation through time."""
        weights, hidden_size, (n_steps, n_windows) = (
            self.weights,
            self.settings.hidden,
            codes.shape,
        )
        # Run both directions in one pass; the second processes the windows in reverse.
        bidirectional_codes = np.stack([codes, codes[::-1]], axis=1)
        inputs = np.ones(
            (n_steps + 1, 2, weights["cells"].shape[2], n_windows),
            weights["cells"].dtype,
        )
        inputs[0, :, :hidden_size] = 0
        inputs[:-1, :, hidden_size:-1] = weights["characters"][
            :, bidirectional_codes
        ].transpose(1, 2, 0, 3)
        cells = _LstmCells(weights["cells"], n_windows)
        activations = []
        for t in range(n_steps):
            prev_state = cells.state.copy()
            cells.step(inputs[t], inputs[t + 1, :, :hidden_size])
            activations.append(
                np.concatenate([cells.gates, prev_state, cells.squashed], axis=1)
            )
        outputs = inputs[1:, :, :hidden_size]
        direction_scores = weights["output"] @ outputs
        scores = direction_scores[:, 0] + direction_scores[::-1, 1] + weights["biases"]
        loss, grad_scores, grad_transitions = _crf_gradients(
            scores, self.transitions, tags
        )

        input_gate, forget_gate, output_gate, candidate, prev_state, cell_activation = (
            np.split(np.stack(activations), 6, axis=2)
        )
        cell_derivative = output_gate / 2 * (1 - np.abs(cell_activation)) ** 2
        gate_value_pairs = (
            (input_gate, candidate),
            (forget_gate, prev_state),
            (output_gate, cell_activation),
        )
        gate_derivatives = [
            value / 2 * np.minimum(gate, 2 - gate) ** 2
            for gate, value in gate_value_pairs
        ]
        grad_gates = np.concatenate(
            [*gate_derivatives, input_gate / 2 * (1 - np.abs(candidate)) ** 2], axis=2
        )
        grad_direction_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        grad_outputs = weights["output"].mT @ grad_direction_scores
        grad_inputs, grad_cell = np.zeros_like(inputs), 0
        for t in reversed(range(n_steps)):
            grad_hidden = grad_outputs[t] + grad_inputs[t + 1, :, :hidden_size]
            grad_cell = grad_cell + grad_hidden * cell_derivative[t]
            grad_gates[t] *= np.concatenate(
                [grad_cell, grad_cell, grad_hidden, grad_cell], axis=1
            )
            grad_inputs[t] = weights["cells"].mT @ grad_gates[t]
            grad_cell = grad_cell * forget_gate[t] / 2
        grad_embeddings = grad_inputs[:-1, :, hidden_size:-1].transpose(2, 0, 1, 3)
        return loss, {
            "characters": np.stack(
                [
                    np.bincount(bidirectional_codes.ravel(), grad.ravel(), _N_CODES)
                    for grad in grad_embeddings
                ]
            ),
            "cells": (grad_gates @ inputs[:-1].mT).sum(axis=0),
            "output": (grad_direction_scores @ outputs.mT).sum(axis=0),
            "biases": grad_scores.sum(axis=(0, 2))[:, None],
            "transitions": grad_transitions,
        }

    def fit(self, batches: Iterable[tuple[np.ndarray, np.ndarray]]) -> LstmCrf:
        """Run one optimizer step on each of the first `steps` batches of (codes, tags)."""
        optimizer = Adam(self.weights, self.settings.rate, self.settings.steps)
        for _, (codes, tags) in zip(range(self.settings.steps), batches):
            gradients = self.gradients(codes, tags)[1]
            grad_norm = np.sqrt(
                sum((gradient**2).sum() for gradient in gradients.values())
            )
            optimizer.update(
                {
                    name: gradient / max(grad_norm, 1)
                    for name, gradient in gradients.items()
                }
            )
        return self


def best_path_scores(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each window's `viterbi` path score, evaluating only allowed transitions and storing only one step."""
    begin_tags = np.arange(1, len(transitions), 2)
    inside_tags = np.arange(2, len(transitions), 2)
    from_any = transitions[:, [0, *begin_tags], None]
    from_begin = transitions[begin_tags, inside_tags, None]
    from_inside = transitions[inside_tags, inside_tags, None]
    best = scores[0].copy()
    final_scores = scores[0].max(axis=0)
    last_steps = set((lengths - 1).tolist())
    for t in range(1, len(scores)):
        best_from_any = (best[:, None] + from_any).max(axis=0)
        best[2::2] = np.maximum(best[1::2] + from_begin, best[2::2] + from_inside)
        best[0], best[1::2] = best_from_any[0], best_from_any[1:]
        best += scores[t]
        if t in last_steps:
            np.copyto(final_scores, best.max(axis=0), where=lengths - 1 == t)
    return final_scores


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags (time, window) for `scores` (time, tag, window). Padding gets tag 0."""
    best = scores.copy()
    for t in range(1, lengths.max()):
        best[t] += (best[t - 1][:, None] + transitions[:, :, None]).max(axis=0)
    path = np.zeros((len(scores) + 1, len(lengths)), np.int64)
    for t in reversed(range(lengths.max())):
        transition_scores = transitions[:, path[t + 1]] * (t + 1 < lengths)
        path[t] = (best[t] + transition_scores).argmax(axis=0) * (t < lengths)
    return path[:-1]


def _crf_gradients(scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray):
    """Compute the mean loss per window and its gradients with the forward-backward algorithm.

    The emission and transition gradients are the expected counts minus the observed counts.
    """
    n_steps, n_tags, n_windows = scores.shape
    shifted = scores.astype(float) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(float))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty((n_steps, 1, n_windows))
    for t in range(n_steps):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_scores /= scales
    for t in range(n_steps - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])
    observed = tags[:, None] == np.arange(n_tags)[:, None]
    observed_pairs = np.bincount(
        (tags[:-1] * n_tags + tags[1:]).ravel(), minlength=n_tags**2
    ).reshape(n_tags, n_tags)
    expected_pairs = exp_transitions * (
        forward[:-1] @ (exp_scores[1:] * backward[1:]).mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - shifted[observed].sum()
        - (observed_pairs * transitions).sum()
    )
    grad_scores = ((forward * backward - observed) / n_windows).astype(scores.dtype)
    return loss / n_windows, grad_scores, (expected_pairs - observed_pairs) / n_windows
