"""A bidirectional GRU that classifies each byte of a sequence."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# Pads sequences in a batch to equal length. Padding leaves the hidden state unchanged and gets no class.
PADDING_ID = 256

_CLOSED_GATE_LOGIT = -100.0
_LEARNING_RATE = 0.03
_MOMENTUM, _VARIANCE_DECAY = 0.9, 0.99


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax in place over the class axis of logits shaped (position, class, sequence)."""
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


class ByteGru:
    """Byte-level GRU with weights for both directions. Gates are stacked as reset, update and candidate.

    Batches of symbols are shaped (position, sequence). The gate activation, sigmoid(2x), is
    computed as (1 + tanh x) / 2.
    """

    def __init__(
        self, num_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> None:
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.inputs = init_weights(0.3, 2, 3, PADDING_ID + 1, hidden_size)
        self.inputs[:, 1] -= 0.5
        self.inputs[:, 1, PADDING_ID] = _CLOSED_GATE_LOGIT
        self.recurrent = init_weights(
            0.5 / hidden_size**0.5, 2, 3, hidden_size, hidden_size
        )
        self.outputs = init_weights(0.1, 2, num_classes, hidden_size)

    def _step(
        self, direction: int, symbols: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next hidden state, the three gate activations and the candidate's recurrent term."""
        gates = self.inputs[direction].take(symbols, axis=1)
        hidden_proj = state @ self.recurrent[direction]
        sigmoid_gates, candidate = gates[:2], gates[2]
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        hidden_proj[2] *= sigmoid_gates[0]
        candidate += hidden_proj[2]
        np.tanh(candidate, out=candidate)
        next_state = candidate - state
        next_state *= sigmoid_gates[1]
        next_state += state
        return next_state, gates, hidden_proj[2]

    def _forward(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        (seq_len, batch_size), (num_classes, hidden_size) = (
            symbols.shape,
            self.outputs.shape[1:],
        )
        logits = np.zeros((seq_len, num_classes, batch_size), np.float32)
        for direction, positions in enumerate(
            (range(seq_len), reversed(range(seq_len)))
        ):
            state = np.zeros((batch_size, hidden_size), np.float32)
            for t in positions:
                prev_state, (state, gates, recurrent_term) = state, self._step(
                    direction, symbols[t], state
                )
                logits[t] += self.outputs[direction] @ state.T
                if tape is not None:
                    tape.append(
                        (direction, t, prev_state, state, gates, recurrent_term)
                    )
        probabilities = _softmax(logits)
        probabilities *= (symbols != PADDING_ID)[:, None]
        return probabilities

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities at each position, shaped (position, class, sequence)."""
        return self._forward(symbols)

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate through time the mean cross-entropy of all positions against their sequence's label."""
        tape, valid_mask = [], symbols != PADDING_ID
        d_logits = self._forward(symbols, tape)
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= valid_mask.sum()
        d_inputs, d_recurrent, d_outputs = map(np.zeros_like, self.weights)
        hidden_size = self.outputs.shape[2]
        d_next_state = np.zeros((2, len(labels), hidden_size), np.float32)
        d_gates = np.empty((2, 3, *symbols.shape, hidden_size), np.float32)
        for (
            direction,
            t,
            prev_state,
            state,
            (reset, update, candidate),
            recurrent_term,
        ) in reversed(tape):
            d_outputs[direction] += d_logits[t] @ state
            d_state = d_next_state[direction] + d_logits[t].T @ self.outputs[direction]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_carry = d_state * (1 - update)
            d_reset = d_candidate * recurrent_term * 2 * (1 - reset)
            d_hidden_proj = np.array(
                [d_reset, d_carry * 2 * (state - prev_state), d_candidate]
            )
            d_gates[direction, :, t] = d_hidden_proj
            d_hidden_proj[2] *= reset
            d_recurrent[direction] += prev_state.T @ d_hidden_proj
            d_next_state[direction] = d_carry + (
                d_hidden_proj @ self.recurrent[direction].mT
            ).sum(axis=0)
        unique_symbols = np.unique(symbols[valid_mask])
        one_hot = (unique_symbols[:, None] == symbols.ravel()).astype(np.float32)
        d_inputs[:, :, unique_symbols] = one_hot @ d_gates.reshape(
            2, 3, -1, hidden_size
        )
        return [d_inputs, d_recurrent, d_outputs]

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs]

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], num_steps: int
    ) -> None:
        """Train with Adam on `num_steps` batches of (symbols, labels), with linear learning rate decay to zero."""
        means, variances = ([*map(np.zeros_like, self.weights)] for _ in range(2))
        for step, (symbols, labels) in zip(range(1, num_steps + 1), batches):
            bias_correction = (1 - _VARIANCE_DECAY**step) ** 0.5 / (1 - _MOMENTUM**step)
            learning_rate = (
                _LEARNING_RATE * bias_correction * (1 - (step - 1) / num_steps)
            )
            gradients = self.gradients(symbols, labels)
            for weight, gradient, mean, variance in zip(
                self.weights, gradients, means, variances
            ):
                mean += (1 - _MOMENTUM) * (gradient - mean)
                variance += (1 - _VARIANCE_DECAY) * (gradient * gradient - variance)
                weight -= learning_rate * mean / (np.sqrt(variance) + 1e-7)
