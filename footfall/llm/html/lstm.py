"""A NumPy bidirectional LSTM for binary sequence labelling.

Variable-length sequences are packed instead of padded. Rows are sorted by time step and then by descending
sequence length, so the sequences active at each step are a prefix of those active at the previous step.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from footfall.llm.common.arrays import lengths_to_bounds, run_indices, concat_ranges

_BOTH_DIRECTIONS = np.arange(2)[:, None]


class _ForwardCache(NamedTuple):
    """Forward-pass values cached for backpropagation. Axis 0 of the state arrays is the direction."""

    order: np.ndarray
    steps: list[tuple[slice, slice]]
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    hidden: np.ndarray
    joined: np.ndarray
    probabilities: np.ndarray


class BiLSTM:
    """A dense layer, forward and backward LSTMs, and a sigmoid layer over the concatenated outputs of all three."""

    def __init__(
        self, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> None:
        def init_weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        self.weights = {
            "embed": init_weights(input_size, hidden_size),
            "embed_bias": np.zeros(hidden_size, np.float32),
            "input": init_weights(2, hidden_size, 4 * hidden_size),
            "recurrent": init_weights(2, hidden_size, 4 * hidden_size),
            # Gate order: input, forget, output, candidate. The forget bias starts at 1 to retain cell state.
            "gate_bias": np.tile(
                np.repeat(np.float32([0, 1, 0, 0]), hidden_size), (2, 1, 1)
            ),
            "output": init_weights(3 * hidden_size, 1),
            "output_bias": np.zeros(1, np.float32),
        }

    def predict(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Predict a probability for each row, conditioned on its entire sequence."""
        return self._forward(features, bounds).probabilities

    def fit(
        self,
        features: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        n_steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Minimize cross-entropy with AdamW, using mini-batches of 32 sequences and linear learning rate decay."""
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch_idx = rng.integers(len(bounds) - 1, size=32)
            lengths = np.diff(bounds)[batch_idx]
            rows = concat_ranges(bounds[batch_idx], lengths)
            lr = (
                0.02
                * (1 - (step - 1) / n_steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, grad in self.gradients(
                features[rows], lengths_to_bounds(lengths), labels[rows]
            ).items():
                exp_avg[name] += 0.1 * (grad - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
                self.weights[name] -= lr * (
                    exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-7)
                    + 0.02 * self.weights[name]
                )

    def gradients(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        weights = self.weights
        cache = self._forward(features, bounds)
        d_logits = ((cache.probabilities - labels) / len(labels))[:, None]
        d_embedded, *d_directions = np.hsplit(d_logits @ weights["output"].T, 3)
        d_hidden = np.stack(d_directions)[_BOTH_DIRECTIONS, cache.order]

        prev_cells = np.zeros_like(cache.cells)
        prev_hidden = np.zeros_like(cache.hidden)
        for curr, prev in cache.steps[1:]:
            prev_cells[:, curr], prev_hidden[:, curr] = (
                cache.cells[:, prev],
                cache.hidden[:, prev],
            )
        in_gate, forget_gate, out_gate, candidate = np.split(cache.gates, 4, axis=2)
        tanh_cells = np.tanh(cache.cells)
        dh_dc = out_gate * (1 - tanh_cells**2)
        gate_partials = [
            candidate * in_gate * (1 - in_gate),
            prev_cells * forget_gate * (1 - forget_gate),
        ]
        d_gates = np.concatenate(
            [
                *gate_partials,
                tanh_cells * out_gate * (1 - out_gate),
                in_gate * (1 - candidate**2),
            ],
            axis=2,
        )

        d_cells = np.zeros_like(cache.cells)
        for curr, prev in reversed(cache.steps):
            d_cell = d_cells[:, curr] + d_hidden[:, curr] * dh_dc[:, curr]
            d_gates[:, curr] *= np.concatenate(
                [d_cell, d_cell, d_hidden[:, curr], d_cell], axis=2
            )
            if curr.start:
                d_cells[:, prev] = d_cell * forget_gate[:, curr]
                d_hidden[:, prev] += d_gates[:, curr] @ weights["recurrent"].mT

        for order, grad in zip(cache.order, d_gates @ weights["input"].mT):
            d_embedded[order] += grad
        d_embedded = d_embedded * (cache.embedded > 0)
        return {
            "embed": features.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "input": cache.embedded[cache.order].mT @ d_gates,
            "recurrent": prev_hidden.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": cache.joined.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _forward(self, features: np.ndarray, bounds: np.ndarray) -> _ForwardCache:
        weights, (order, steps) = self.weights, _schedule(bounds)
        embedded = np.maximum(features @ weights["embed"] + weights["embed_bias"], 0)
        gates = embedded[order] @ weights["input"] + weights["gate_bias"]
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        sigmoid_gates = gates[:, :, : 3 * embedded.shape[1]]
        cells = np.zeros_like(in_gate)
        hidden = np.zeros_like(in_gate)
        for curr, prev in steps:
            if curr.start:
                gates[:, curr] += hidden[:, prev] @ weights["recurrent"]
            sigmoid_gates[:, curr], candidate[:, curr] = _sigmoid(
                sigmoid_gates[:, curr]
            ), np.tanh(candidate[:, curr])
            cells[:, curr] = in_gate[:, curr] * candidate[:, curr] + (
                forget_gate[:, curr] * cells[:, prev] if curr.start else 0
            )
            hidden[:, curr] = out_gate[:, curr] * np.tanh(cells[:, curr])

        unpacked_hidden = np.empty_like(hidden)
        unpacked_hidden[_BOTH_DIRECTIONS, order] = hidden
        joined = np.hstack([embedded, *unpacked_hidden])
        probabilities = _sigmoid(joined @ weights["output"] + weights["output_bias"])[
            :, 0
        ]
        return _ForwardCache(
            order, steps, embedded, gates, cells, hidden, joined, probabilities
        )


def _schedule(bounds: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the packed row order for each direction and the ``(current, previous)`` slices for each time step."""
    seq_idx = run_indices(bounds)
    length = np.diff(bounds)[seq_idx]
    step = np.arange(bounds[-1]) - bounds[seq_idx]
    order = np.stack(
        [np.lexsort((-length, position)) for position in (step, length - 1 - step)]
    )
    starts = lengths_to_bounds(np.bincount(step)).tolist()
    spans = zip([0, *starts], pairwise(starts))
    return order, [
        (slice(start, end), slice(prev_start, prev_start + end - start))
        for prev_start, (start, end) in spans
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
