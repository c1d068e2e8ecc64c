"""A bidirectional LSTM for sequence labelling, implemented in NumPy.

Sequences are concatenated in one matrix, with their lengths in a separate array. They are processed as a batch, in both
directions at once and without padding: time step t covers the sequences longer than t.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class BiLstm:
    """BiLSTM weights. Axis 0 is the direction, except in ``direct``; gate order is input, forget, output, cell."""

    entry: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    readout: np.ndarray
    direct: np.ndarray

    @classmethod
    def untrained(
        cls, num_features: int, units: int, rng: np.random.Generator
    ) -> "BiLstm":
        """Initialise a model with small random weights and a forget-gate bias of 1."""
        bias = np.zeros((2, 1, 4 * units))
        bias[..., units : 2 * units] = 1
        kernel, recurrent_kernel = (
            rng.normal(0, 0.1, (2, fan_in, 4 * units))
            for fan_in in (num_features, units)
        )
        weights = (
            kernel,
            recurrent_kernel,
            bias,
            rng.normal(0, 0.1, (2, units, 1)),
            np.zeros(num_features),
        )
        return cls(*[weight.astype(np.float32) for weight in weights])

    def predict(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each element."""
        return self._forward(features, *_build_step_schedule(lengths))[0]

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy for each weight matrix."""
        order, steps = _build_step_schedule(lengths)
        probabilities, gates, cells, hidden = self._forward(features, order, steps)
        d_logits = ((probabilities - labels) / len(labels)).astype(features.dtype)

        d_hidden = d_logits[order][..., None] * self.readout.mT
        d_cells = np.zeros_like(cells)
        d_gates = np.zeros_like(gates)
        d_recurrent = np.zeros_like(self.recurrent)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        d_input_gate, d_forget_gate, d_output_gate, d_candidate = np.split(
            d_gates, 4, axis=2
        )
        tanh_cells = np.tanh(cells)
        gate_derivatives = gates * (1 - gates)
        np.split(gate_derivatives, 4, axis=2)[3][:] = 1 - candidate**2
        dh_dc = output_gate * (1 - tanh_cells**2)

        for curr, prev in reversed(steps):
            d_cell_total = d_cells[:, curr] + d_hidden[:, curr] * dh_dc[:, curr]
            d_input_gate[:, curr] = d_cell_total * candidate[:, curr]
            d_output_gate[:, curr] = d_hidden[:, curr] * tanh_cells[:, curr]
            d_candidate[:, curr] = d_cell_total * input_gate[:, curr]
            if prev:
                d_forget_gate[:, curr] = d_cell_total * cells[:, prev]
            d_gates[:, curr] *= gate_derivatives[:, curr]
            if prev:
                d_cells[:, prev] = d_cell_total * forget_gate[:, curr]
                d_hidden[:, prev] += d_gates[:, curr] @ self.recurrent.mT
                d_recurrent += hidden[:, prev].mT @ d_gates[:, curr]

        d_bias = d_gates.sum(axis=1, keepdims=True)
        d_readout = hidden.mT @ d_logits[order][..., None]
        return [
            features[order].mT @ d_gates,
            d_recurrent,
            d_bias,
            d_readout,
            d_logits @ features,
        ]

    def fit(
        self,
        batches: Iterable[Batch],
        steps: int,
        lr: float = 0.02,
        weight_decay: float = 0.02,
    ) -> None:
        """Train with AdamW on ``steps`` batches of features, lengths and labels, with learning rate decay."""
        weights = list(vars(self).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step, batch in zip(range(1, steps + 1), batches):
            step_lr = lr * min(1.0, 2 * (1 - (step - 1) / steps))
            for weight, m, v, gradient in zip(
                weights, first_moments, second_moments, self.gradients(*batch)
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                weight -= step_lr * (update + weight_decay * weight)

    def _forward(
        self, features: np.ndarray, order: np.ndarray, steps: list
    ) -> tuple[np.ndarray, ...]:
        units = self.recurrent.shape[1]
        gates = features[order] @ self.entry + self.bias
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        cells = np.empty_like(candidate)
        hidden = np.empty_like(candidate)
        for curr, prev in steps:
            if prev:
                gates[:, curr] += hidden[:, prev] @ self.recurrent
            gates[:, curr, : 3 * units] = _sigmoid(gates[:, curr, : 3 * units])
            candidate[:, curr] = np.tanh(candidate[:, curr])
            cells[:, curr] = input_gate[:, curr] * candidate[:, curr]
            if prev:
                cells[:, curr] += forget_gate[:, curr] * cells[:, prev]
            hidden[:, curr] = output_gate[:, curr] * np.tanh(cells[:, curr])

        logits = features @ self.direct
        for positions, contribution in zip(order, hidden @ self.readout):
            logits[positions] += contribution[:, 0]
        return _sigmoid(logits), gates, cells, hidden


def _build_step_schedule(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice | None]]]:
    """Return time-major element indices for both directions, and each step's current and previous slices."""
    longest_first = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[longest_first]
    lengths = lengths[longest_first]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    offsets = np.cumsum(batch_sizes) - batch_sizes
    step_indices = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    sequence_indices = np.arange(len(step_indices)) - offsets[step_indices]
    order = np.stack(
        [
            (ends - lengths)[sequence_indices] + step_indices,
            ends[sequence_indices] - 1 - step_indices,
        ]
    )
    steps = [
        (
            slice(start, start + count),
            slice(offsets[index - 1], offsets[index - 1] + count) if index else None,
        )
        for index, (start, count) in enumerate(
            zip(offsets.tolist(), batch_sizes.tolist())
        )
    ]
    return order, steps


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
