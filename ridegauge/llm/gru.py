"""A NumPy bidirectional GRU that labels every byte of a window.

The cell follows Cho et al., "Learning phrase representations using RNN encoder-decoder" (2014). It uses the softsign
activation, x / (1 + |x|), at a fifth of the cost of tanh. Both directions are computed together, so arrays have
the axes (gate, direction, window, unit), with gates ordered as update, reset and candidate.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Token used to right-pad a window. Its embedding is fixed at zero, so the backward state stays zero over padding.
PAD = 256
_VOCAB_SIZE = PAD + 1


class _StepState(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


class BiGru(NamedTuple):
    """Model weights. `embedding` has a row per direction and token, and combines the input weights and biases."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "BiGru":
        """Initialize a model with small random weights."""
        shapes = (
            (3, 2 * _VOCAB_SIZE, hidden_size),
            (3, 2, hidden_size, hidden_size),
            (2, num_classes, hidden_size),
            (num_classes, 1, 1),
        )
        model = cls(
            *[
                rng.normal(0, hidden_size**-0.5, shape).astype(np.float32)
                for shape in shapes
            ]
        )
        model.embedding[:, PAD::_VOCAB_SIZE] = 0
        return model

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map tokens shaped (window, position) to probabilities shaped (class, position, window), zero at padding."""
        probabilities = self._read_out(
            self._steps(_bidirectional_indices(windows)), windows.T.shape
        )
        probabilities *= np.ascontiguousarray(windows.T != PAD, probabilities.dtype)
        return probabilities

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "BiGru":
        """Compute the gradient of the mean per-byte cross-entropy loss using backpropagation through time."""
        embedding_indices = _bidirectional_indices(windows)
        byte_mask = windows.T != PAD
        steps = list(self._steps(embedding_indices))
        states = np.stack([step.after for step in steps], axis=1)
        d_logits = self._read_out(steps, byte_mask.shape)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= byte_mask / byte_mask.sum()

        num_classes, hidden_size = self.output.shape[1:]
        d_logits_by_direction = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, num_classes, -1
        )
        d_states_from_output = (
            d_logits_by_direction.swapaxes(1, 2) @ self.output
        ).reshape(states.shape)
        d_inputs = np.empty((3, *embedding_indices.shape, hidden_size), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for t, step in reversed(list(enumerate(steps))):
            update_gate, reset_gate = step.gates
            d_state = d_state + d_states_from_output[:, t]
            d_candidate = d_state * update_gate * (1 - np.abs(step.candidate)) ** 2
            d_preactivations = np.stack(
                [
                    d_state * (step.candidate - step.before),
                    d_candidate * step.recalled,
                    d_candidate,
                ]
            )
            d_preactivations[:2] *= 2 * np.minimum(step.gates, 1 - step.gates) ** 2
            d_inputs[:, t] = d_preactivations
            d_preactivations[2] *= reset_gate
            d_recurrent += step.before.swapaxes(1, 2) @ d_preactivations
            d_state = d_state * (1 - update_gate) + (
                d_preactivations @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        flat_indices = (
            embedding_indices[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        d_embedding = np.stack(
            [
                np.bincount(flat_indices, d_gate.ravel(), self.embedding[0].size)
                for d_gate in d_inputs
            ]
        )
        d_embedding = d_embedding.reshape(self.embedding.shape)
        d_embedding[:, PAD::_VOCAB_SIZE] = 0
        d_output = d_logits_by_direction @ states.reshape(2, -1, hidden_size)
        return BiGru(
            d_embedding, d_recurrent, d_output, d_logits.sum(axis=(1, 2), keepdims=True)
        )

    def _steps(self, embedding_indices: np.ndarray) -> Iterator[_StepState]:
        state = np.zeros(
            (*embedding_indices.shape[1:], self.recurrent.shape[-1]),
            self.recurrent.dtype,
        )
        for step_indices in embedding_indices:
            input_proj = self.embedding.take(step_indices, axis=1, mode="clip")
            hidden_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            _activate_in_place(gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            _activate_in_place(candidate)
            prev_state, state = state, candidate - state
            state *= gates[0]
            state += prev_state
            yield _StepState(prev_state, gates, hidden_proj[2], candidate, state)

    def _read_out(
        self, steps: Iterable[_StepState], shape: tuple[int, int]
    ) -> np.ndarray:
        """Compute the softmax at each position, consuming hidden states incrementally to avoid storing them."""
        logits = np.tile(self.bias[:, 0], (shape[0], 1, shape[1]))
        for step, forward_logits, backward_logits in zip(steps, logits, logits[::-1]):
            forward_logits += self.output[0] @ step.after[0].T
            backward_logits += self.output[1] @ step.after[1].T
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits.swapaxes(0, 1)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return embedding row indices shaped (time, direction, window)."""
    return np.stack([windows.T, windows.T[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.int32, order="C"
    )


def _activate_in_place(values: np.ndarray) -> None:
    denominator = np.abs(values)
    denominator += 1
    values /= denominator
