"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The model maps a window of word embeddings to one logit, using the cell from Cho et al. (2014). Inputs have shape
(step, batch, feature) and states have shape (step, feature, batch), which keeps each gate contiguous in memory.
"""

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]

_DIRECTIONS = (1, -1)


def init_parameters(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Parameters:
    """Initialize small random weights. Each direction stacks its gates in the order reset, update, candidate."""
    params = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "output_bias": np.array([-3.0]),
    }
    return {name: values.astype(np.float32) for name, values in params.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def logits(params: Parameters, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the logit for each window. `mask` is 1 for words and 0 for trailing padding."""
    return _attention_pool(params, _states(params, inputs, mask, None), mask)[0]


def logits_with_gradients(
    params: Parameters, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Parameters, np.ndarray]]]:
    """Return the logits and a backward function that maps logit gradients to parameter and input gradients."""
    cache: list[tuple] = []
    states = _states(params, inputs, mask, cache)
    pooled_logits, weights, values = _attention_pool(params, states, mask)
    hidden_size = states.shape[1] // 2

    def backward(d_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        d_values = d_logits * weights
        d_scores = d_values * (values - pooled_logits)
        gradients = {name: np.zeros_like(param) for name, param in params.items()}
        gradients["output_bias"] += d_logits.sum()
        gradients["output"] += np.einsum("tb,thb->h", d_values, states)
        gradients["attention"] += np.einsum("tb,thb->h", d_scores, states)
        d_states = d_values[:, None] * params["output"][:, None]
        d_states += d_scores[:, None] * params["attention"][:, None]

        d_inputs, d_h_next = np.zeros_like(inputs), [0, 0]
        for direction, step, h_prev, reset, update, candidate, h_proj in reversed(
            cache
        ):
            d_state = (
                d_h_next[direction]
                + d_states[
                    step, direction * hidden_size : (direction + 1) * hidden_size
                ]
            )
            d_delta = d_state * update * mask[step]
            d_candidate = d_delta * (1 - candidate**2)
            d_gates = [
                d_candidate * h_proj * reset * (1 - reset),
                d_delta * (candidate - h_prev) * (1 - update),
            ]
            d_x_proj = np.concatenate([*d_gates, d_candidate])
            d_h_proj = np.concatenate([*d_gates, d_candidate * reset])
            gradients["input"][direction] += d_x_proj @ inputs[step]
            gradients["gate_bias"][direction] += d_x_proj.sum(axis=1, keepdims=True)
            gradients["recurrent"][direction] += d_h_proj @ h_prev.T
            d_inputs[step] += d_x_proj.T @ params["input"][direction]
            d_h_next[direction] = (
                d_state - d_delta + params["recurrent"][direction].T @ d_h_proj
            )
        return gradients, d_inputs

    return pooled_logits, backward


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates `params` in place."""

    def __init__(self, params: Parameters):
        self._parameters, self._steps = params, 0
        self._means = {name: np.zeros_like(values) for name, values in params.items()}
        self._squares = {name: np.zeros_like(values) for name, values in params.items()}

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._parameters[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )


def _states(
    params: Parameters, inputs: np.ndarray, mask: np.ndarray, cache: list | None
) -> np.ndarray:
    """Compute the hidden states of both directions at each step. Padded steps leave the state unchanged."""
    seq_len, batch_size, _ = inputs.shape
    hidden_size = params["recurrent"].shape[2]
    states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
    for direction, stride in enumerate(_DIRECTIONS):
        state = np.zeros((hidden_size, batch_size), inputs.dtype)
        for step in range(seq_len)[::stride]:
            x_proj = (
                params["input"][direction] @ inputs[step].T
                + params["gate_bias"][direction]
            )
            h_proj = params["recurrent"][direction] @ state
            gates = sigmoid(x_proj[: 2 * hidden_size] + h_proj[: 2 * hidden_size])
            reset = gates[:hidden_size]
            update = gates[hidden_size:]
            candidate = np.tanh(
                x_proj[2 * hidden_size :] + reset * h_proj[2 * hidden_size :]
            )
            if cache is not None:
                cache.append(
                    (
                        direction,
                        step,
                        state,
                        reset,
                        update,
                        candidate,
                        h_proj[2 * hidden_size :],
                    )
                )
            state = state + update * mask[step] * (candidate - state)
            states[step, direction * hidden_size : (direction + 1) * hidden_size] = (
                state
            )
    return states


def _attention_pool(
    params: Parameters, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pooled logits, the attention weights and the per-step logits."""
    scores = params["attention"] @ states + (mask - 1) * 1e4
    weights = np.exp(scores - scores.max(axis=0))
    weights /= weights.sum(axis=0)
    values = params["output"] @ states + params["output_bias"]
    return (weights * values).sum(axis=0), weights, values
