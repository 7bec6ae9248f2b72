"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (step, window, feature). Internally, both directions are computed together in
arrays of shape (step, direction, unit, window), with the second direction reversed in time.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


@dataclass(frozen=True)
class AttentiveGru:
    """Computes one logit per window as the attention-weighted mean of projected hidden states."""

    weights: Weights

    @classmethod
    def initial(
        cls, input_size: int, units: int, rng: np.random.Generator
    ) -> "AttentiveGru":
        """Create a network with random weights. The three gates are stacked, as are both heads."""
        shapes = {
            "input": (2, 3 * units, input_size),
            "state": (2, 3 * units, units),
            "heads": (2, 2, units),
        }
        weights = {
            name: rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape)
            for name, shape in shapes.items()
        }
        weights |= {"gate_bias": np.zeros((2, 3 * units, 1)), "bias": np.zeros(1)}
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return each window's logit. Steps where ``mask`` is false are ignored as padding."""
        return self._pool(self._states(inputs, mask), mask)[0] + self.weights["bias"]

    def differentiate(
        self, inputs: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        """Return the logits and a function that backpropagates to the weights and inputs."""
        cache: list[tuple[np.ndarray, ...]] = []
        states = self._states(inputs, mask, cache)
        pooled, attention, values = self._pool(states, mask)

        def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
            d_values = attention * d_logits
            d_heads = _stack_directions(
                np.stack([d_values * (values - pooled), d_values], axis=1)
            )
            d_input_proj, d_hidden_proj = self._unroll(
                self.weights["heads"].mT @ d_heads, cache
            )
            gradients = {
                "input": (d_input_proj @ _stack_directions(inputs)).sum(axis=0),
                "state": (d_hidden_proj[1:] @ states[:-1].mT).sum(axis=0),
                "heads": (d_heads @ states.mT).sum(axis=0),
                "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
                "bias": d_logits.sum(keepdims=True),
            }
            return gradients, _sum_directions(d_input_proj.mT @ self.weights["input"])

        return pooled + self.weights["bias"], backward

    def _states(
        self, inputs: np.ndarray, mask: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        units = self.weights["state"].shape[-1]
        states = np.empty((len(inputs), 2, units, inputs.shape[1]), inputs.dtype)
        state = np.zeros_like(states[0])
        update_mask = _stack_directions(mask[:, None, :].astype(inputs.dtype))
        for step, features in enumerate(_stack_directions(inputs)):
            input_proj = self.weights["input"] @ features.mT + self.weights["gate_bias"]
            hidden_proj = self.weights["state"] @ state
            gates = sigmoid(input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units])
            update = gates[:, :units] * update_mask[step]
            reset = gates[:, units:]
            candidate = np.tanh(
                input_proj[:, 2 * units :] + reset * hidden_proj[:, 2 * units :]
            )
            if cache is not None:
                cache.append(
                    (state, update, reset, candidate, hidden_proj[:, 2 * units :])
                )
            states[step] = state = state + update * (candidate - state)
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        scores, values = _sum_directions(self.weights["heads"] @ states).swapaxes(0, 1)
        scores = np.where(mask, scores, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        return (attention * values).sum(axis=0), attention, values

    def _unroll(
        self, d_states: np.ndarray, cache: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time, returning gradients of the input and hidden projections."""
        d_input_projs, d_hidden_projs = [], []
        d_state = np.zeros_like(d_states[0])
        for d_output, (prev_state, update, reset, candidate, hidden_proj) in zip(
            d_states[::-1], cache[::-1]
        ):
            d_state = d_state + d_output
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_projs.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_hidden_projs.append(
                np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            )
            d_state = (
                d_state * (1 - update) + self.weights["state"].mT @ d_hidden_projs[-1]
            )
        return np.array(d_input_projs[::-1]), np.array(d_hidden_projs[::-1])


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._steps)
            second_moment = self._squares[name] / (1 - 0.99**self._steps)
            self._weights[name] -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)


class Adagrad:
    """Sparse Adagrad with per-row learning rates (Duchi et al., 2011). Updates rows in place."""

    def __init__(self, matrix: np.ndarray) -> None:
        self._matrix = matrix
        self._squares = np.zeros(len(matrix))

    def step(self, rows: np.ndarray, gradients: np.ndarray, lr: float) -> None:
        self._squares[rows] += (gradients**2).mean(axis=1)
        self._matrix[rows] -= (
            lr * gradients / (np.sqrt(self._squares[rows, None]) + 1e-6)
        )


class PolyakAverage:
    """Averages parameter arrays over training steps (Polyak and Juditsky, 1992)."""

    def __init__(self, arrays: list[np.ndarray]) -> None:
        self._arrays, self._count = arrays, 0
        self._sums = [np.zeros_like(values) for values in arrays]

    def record(self) -> None:
        self._count += 1
        for total, values in zip(self._sums, self._arrays):
            total += values

    def apply(self) -> None:
        """Overwrite the arrays with their averages. No-op if nothing was recorded."""
        for total, values in zip(self._sums, self._arrays):
            np.divide(total, self._count, out=values, where=self._count > 0)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _stack_directions(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _sum_directions(sequence: np.ndarray) -> np.ndarray:
    return sequence[:, 0] + sequence[::-1, 1]
