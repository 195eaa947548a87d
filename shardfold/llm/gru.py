"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The network processes windows of word embeddings in both directions. At each position, two linear heads on the
combined hidden state produce an attention score and a logit. A window's log-odds is the mean of the logits weighted
by the softmax of the scores. This equals a linear layer on the attention-pooled state, but avoids storing states.

The first axis of parameters and hidden states is the direction. The last axis of hidden states is the window (batch).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from shardfold.llm.arrays import sigmoid

# Embedding index used to pad windows. Padded positions are masked out of the attention.
PADDING = 0


@dataclass
class AttentiveGru:
    """`inputs`, `recurrent` and `bias` stack the rows of the reset gate, the update gate and the candidate state."""

    inputs: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    heads: np.ndarray
    offset: np.ndarray

    @classmethod
    def initial(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> AttentiveGru:
        def init_weights(rows: int, columns: int) -> np.ndarray:
            return rng.normal(0, columns**-0.5, (2, rows, columns)).astype(np.float32)

        gate_size = 3 * hidden_size
        bias = np.zeros((2, gate_size, 1), np.float32)
        offset = np.zeros(1, np.float32)
        return cls(
            init_weights(gate_size, input_size),
            0.5 * init_weights(gate_size, hidden_size),
            bias,
            init_weights(2, hidden_size),
            offset,
        )

    def log_odds(self, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return log-odds per window. `windows[position, window]` indexes `embeddings`; no window may be all padding."""
        attention, logits = self._read(embeddings, windows)
        return (attention * logits).sum(axis=0) + self.offset

    def gradients(
        self, embeddings: np.ndarray, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Backpropagate the summed cross-entropy through time and return the parameter and embedding gradients."""
        cache: list[tuple] = []
        attention, logits = self._read(embeddings, windows, cache)
        pooled = (attention * logits).sum(axis=0)
        error = sigmoid(pooled + self.offset) - labels
        d_outputs = np.stack(
            [error * attention * (logits - pooled), error * attention], axis=1
        )

        grads = {
            name: np.zeros_like(parameter) for name, parameter in vars(self).items()
        }
        grads["offset"] += error.sum()
        d_embedded = np.zeros((*windows.shape, embeddings.shape[1]), embeddings.dtype)
        d_state = 0
        for (
            positions,
            embedded,
            prev_state,
            reset,
            update,
            recurrent_term,
            candidate,
            state,
        ) in reversed(cache):
            grads["heads"] += d_outputs[positions] @ state.mT
            d_state = d_state + self.heads.mT @ d_outputs[positions]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            grads["inputs"] += d_input_proj @ embedded
            grads["recurrent"] += d_hidden_proj @ prev_state.mT
            grads["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            for position, gradient in zip(positions, d_input_proj.mT @ self.inputs):
                d_embedded[position] += gradient
            d_state = d_state * update + self.recurrent.mT @ d_hidden_proj
        return grads, _sum_rows_by_group(
            d_embedded.reshape(windows.size, -1), windows.ravel(), len(embeddings)
        )

    def _read(
        self, embeddings: np.ndarray, windows: np.ndarray, cache: list | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return per-position attention weights and logits. `cache` collects activations for the backward pass."""
        (seq_len, batch_size), hidden_size = windows.shape, self.heads.shape[2]
        state = np.zeros((2, hidden_size, batch_size), embeddings.dtype)
        outputs = np.zeros((seq_len, 2, batch_size), embeddings.dtype)
        for step in range(seq_len):
            positions = [step, seq_len - 1 - step]
            prev_state = state
            embedded = embeddings.take(windows[positions], axis=0)
            input_proj = self.inputs @ embedded.mT
            hidden_proj = self.recurrent @ prev_state
            input_proj += self.bias
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            recurrent_term = hidden_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :] + reset * recurrent_term
            )
            state = candidate + update * (prev_state - candidate)
            for position, output in zip(positions, self.heads @ state):
                outputs[position] += output
            if cache is not None:
                cache.append(
                    (
                        positions,
                        embedded,
                        prev_state,
                        reset,
                        update,
                        recurrent_term,
                        candidate,
                        state,
                    )
                )
        scores = np.where(windows == PADDING, -np.inf, outputs[:, 0])
        exp_scores = np.exp(scores - scores.max(axis=0))
        return exp_scores / exp_scores.sum(axis=0), outputs[:, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Mapping[str, np.ndarray]) -> None:
        self._parameters, self._steps = parameters, 0
        self._means = dict.fromkeys(parameters, 0.0)
        self._squares = dict.fromkeys(parameters, 0.0)

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, parameter in self._parameters.items():
            self._means[name] = 0.9 * self._means[name] + 0.1 * gradients[name]
            self._squares[name] = (
                0.999 * self._squares[name] + 0.001 * gradients[name] ** 2
            )
            parameter -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )


class SparseAdagrad:
    """Adagrad with dual averaging (Duchi, Hazan and Singer, 2011) for the rows of an embedding table.

    A row stays zero until its normalized gradient sum exceeds a noise threshold. This prevents the
    model from overfitting to the many words that are unrelated to the label.
    """

    _NOISE = 2.0
    _DAMPING = 1e-3

    def __init__(self, table: np.ndarray, learning_rate: float) -> None:
        self._table, self._rate = table, learning_rate
        self._sums, self._squares = np.zeros_like(table), np.full(
            len(table), self._DAMPING, table.dtype
        )

    def step(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        rows, group_ids = np.unique(rows, return_inverse=True)
        gradients = _sum_rows_by_group(gradients, group_ids, len(rows))
        self._sums[rows] += gradients
        self._squares[rows] += (gradients**2).sum(axis=1)
        normalized_sums = self._sums[rows] / np.sqrt(self._squares[rows])[:, None]
        clamped_norms = np.maximum(
            np.linalg.norm(normalized_sums, axis=1, keepdims=True), self._NOISE
        )
        self._table[rows] = (
            -self._rate * normalized_sums * (1 - self._NOISE / clamped_norms)
        )


def _sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum rows by group ID, returning one row for each of the `num_groups` groups."""
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T], axis=1
    ).astype(rows.dtype)
