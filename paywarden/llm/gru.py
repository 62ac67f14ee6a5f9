"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (step, window, feature). Internally, the window axis comes last and both directions are stacked,
so each time step processes all windows and both directions with a few operations on contiguous arrays.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights for `hidden_size` units per direction. Gate order is reset, update, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return {
        **weights,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Return per-window logits and a backward function mapping logit gradients to weight and input gradients.

    Steps where `mask` is false are padding and have no effect. Each window needs at least one non-padding step.
    """
    num_steps, num_windows, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    transposed_inputs = inputs.transpose(0, 2, 1)
    input_proj = _stack_bidirectional(
        weights["input"][0] @ transposed_inputs, weights["input"][1] @ transposed_inputs
    )
    step_mask = _stack_bidirectional(mask, mask)[:, :, None, :].astype(inputs.dtype)
    states = np.zeros((num_steps + 1, 2, hidden_size, num_windows), inputs.dtype)
    cache = []
    for step in range(num_steps):
        gate_inputs = input_proj[step] + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(
            gate_inputs[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        reset, update, candidate_proj = (
            gates[:, :hidden_size],
            gates[:, hidden_size:],
            hidden_proj[:, 2 * hidden_size :],
        )
        candidate = np.tanh(gate_inputs[:, 2 * hidden_size :] + reset * candidate_proj)
        states[step + 1] = states[step] + step_mask[step] * update * (
            candidate - states[step]
        )
        cache.append((reset, update, candidate_proj, candidate))
    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ outputs
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_scores = d_step_logits * (step_logits - pooled)
        d_outputs = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_states = _stack_bidirectional(
            d_outputs[:, :hidden_size], d_outputs[:, hidden_size:]
        )
        d_gate_inputs = np.empty_like(input_proj)
        d_hidden_proj = np.empty_like(input_proj)
        d_state = 0
        for step, (reset, update, candidate_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_state + d_states[step]
            d_delta = d_state * step_mask[step] * update
            d_candidate = d_delta * (1 - candidate**2)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_update = d_delta * (candidate - states[step]) * (1 - update)
            np.concatenate(
                [d_reset, d_update, d_candidate], axis=1, out=d_gate_inputs[step]
            )
            np.concatenate(
                [d_reset, d_update, d_candidate * reset],
                axis=1,
                out=d_hidden_proj[step],
            )
            d_state = d_state - d_delta + weights["recurrent"].mT @ d_hidden_proj[step]
        d_gate_inputs = _stack_bidirectional(d_gate_inputs[:, 0], d_gate_inputs[:, 1])
        gradients = {
            "input": (d_gate_inputs @ inputs[:, None]).sum(axis=0),
            "recurrent": (d_hidden_proj @ states[:-1].mT).sum(axis=0),
            "attention": np.einsum("shw,sw->h", outputs, d_scores),
            "output": np.einsum("shw,sw->h", outputs, d_step_logits),
            "gate_bias": d_gate_inputs.sum(axis=(0, 3))[:, :, None],
            "bias": d_logits.sum(keepdims=True),
        }
        return gradients, (d_gate_inputs.mT @ weights["input"]).sum(axis=1)

    return pooled + weights["bias"], backward


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Perform one optimisation step using `gradients`."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            denominator = np.sqrt(self._squares[name] / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * self._means[name] / (1 - 0.9**self._steps) / denominator
            )


def _stack_bidirectional(
    forward_values: np.ndarray, backward_values: np.ndarray
) -> np.ndarray:
    return np.stack([forward_values, backward_values[::-1]], axis=1)
