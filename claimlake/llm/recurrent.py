"""A small bidirectional GRU network with attention pooling, and its optimiser.

The GRU cell follows Cho et al. (2014). Arrays are batch-last (windows on the last axis), so each
time step operates on long contiguous rows. Both directions are computed in the same step.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(inputs: int, hidden_size: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights, with rows stacked as update gate, reset gate and candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, inputs),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a batch of windows. ``logits`` holds one logit per window.

    Args:
        inputs: input features with shape (position, feature, window).
        attention_mask: mask with shape (position, window), true where attention is allowed.
    """

    def __init__(
        self, weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
    ) -> None:
        units = weights["recurrent"].shape[-1]
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = np.zeros(
            (len(inputs) + 1, 2, units, inputs.shape[-1]), inputs.dtype
        )
        self._steps = []
        for position, state in enumerate(self._states[:-1]):
            x_proj = weights["input"] @ self._inputs[position] + weights["gate_bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, :-units] + h_proj[:, :-units])
            update = gates[:, :units]
            reset = gates[:, units:]
            recurrent_term = h_proj[:, -units:]
            candidate = np.tanh(x_proj[:, -units:] + reset * recurrent_term)
            self._states[position + 1] = state + update * (candidate - state)
            self._steps.append((update, reset, recurrent_term, candidate))

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = np.where(attention_mask, weights["attention"] @ self._outputs, -1e9)
        exp_scores = np.exp(scores - scores.max(axis=0))
        self._attention = exp_scores / exp_scores.sum(axis=0)
        self._values = weights["output"] @ self._outputs
        self._pooled = (self._attention * self._values).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def backward(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the logit gradients and return the weight and input gradients."""
        weights = self._weights
        d_values = self._attention * d_logits
        d_scores = d_values * (self._values - self._pooled)
        d_outputs = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_forward, d_backward = np.split(d_outputs, 2, axis=1)
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

        d_x_proj, d_h_proj, d_state = [], [], 0
        for position in reversed(range(len(self._steps))):
            update, reset, recurrent_term, candidate = self._steps[position]
            d_state = d_state + d_states[position]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = (
                d_state * (candidate - self._states[position]) * update * (1 - update)
            )
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_x_proj.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
            d_h_proj.append(
                np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            )
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_h_proj[-1]
        d_x_proj = np.stack(d_x_proj[::-1])
        d_h_proj = np.stack(d_h_proj[::-1])

        gradients = {
            "input": (d_x_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (d_h_proj @ self._states[:-1].mT).sum(axis=0),
            "attention": np.einsum("pfw,pw->f", self._outputs, d_scores),
            "output": np.einsum("pfw,pw->f", self._outputs, d_values),
            "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = weights["input"].mT @ d_x_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    _MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += (1 - self._MEAN_DECAY) * (gradient - self._means[name])
            self._squares[name] += (1 - self._SQUARE_DECAY) * (
                gradient**2 - self._squares[name]
            )
            first_moment = self._means[name] / (1 - self._MEAN_DECAY**self._steps)
            second_moment = self._squares[name] / (1 - self._SQUARE_DECAY**self._steps)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
