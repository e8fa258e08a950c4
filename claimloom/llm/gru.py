"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (steps, windows, features). Internally, windows are the last axis so that each
gate is contiguous in memory.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from claimloom.llm.core.learning import sigmoid

Parameters = dict[str, np.ndarray]

# Maps the loss gradient with respect to the logits to the parameter and input gradients.
Backward = Callable[[np.ndarray], tuple[Parameters, np.ndarray]]

_DIRECTION_SLICES = (slice(None), slice(None, None, -1))
_RECURRENT_PARAMETERS = ("input", "state", "gate_bias")


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize random weights and zero biases for ``hidden_size`` units per direction."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": init_weights(2, 3 * hidden_size, input_size),
        "state": init_weights(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": init_weights(hidden_size, 2 * hidden_size),
        "query": init_weights(hidden_size),
        "output": init_weights(2 * hidden_size),
        "bias": np.zeros(1, np.float32),
    }


def forward(
    params: Parameters, inputs: np.ndarray, mask: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, Backward]:
    """Compute one logit per window, attending only to the steps where ``mask`` is true.

    The returned backward function requires ``learning=True``, which caches each step's activations.
    """
    caches = [[] if learning else None for _ in _DIRECTION_SLICES]
    hidden_size = len(params["query"])
    states = np.empty((len(inputs), 2 * hidden_size, inputs.shape[1]), inputs.dtype)
    for direction, (order, direction_states) in enumerate(
        zip(_DIRECTION_SLICES, np.split(states, 2, axis=1))
    ):
        _forward_direction(
            params, direction, inputs[order], direction_states[order], caches[direction]
        )
    keys = np.tanh(params["attention"] @ states)
    attention_scores = np.where(mask, params["query"] @ keys, -1e9)
    attention_weights = np.exp(attention_scores - attention_scores.max(axis=0))
    attention_weights /= attention_weights.sum(axis=0)
    step_logits = params["output"] @ states
    pooled = (attention_weights * step_logits).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        grad_step_logits = grad_logits * attention_weights
        grad_scores = grad_step_logits * (step_logits - pooled)
        grad_keys = grad_scores[:, None] * params["query"][:, None] * (1 - keys**2)
        grad_states = grad_step_logits[:, None] * params["output"][:, None]
        grad_states += params["attention"].T @ grad_keys
        gradients = {
            **{name: np.zeros_like(params[name]) for name in _RECURRENT_PARAMETERS},
            "attention": np.tensordot(grad_keys, states, ([0, 2], [0, 2])),
            "query": np.einsum("tw,tuw->u", grad_scores, keys),
            "output": np.einsum("tw,tuw->u", grad_step_logits, states),
            "bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs = np.zeros_like(inputs)
        for direction, (order, grad_outputs) in enumerate(
            zip(_DIRECTION_SLICES, np.split(grad_states, 2, axis=1))
        ):
            grad_input_proj = _backward_direction(
                params, direction, caches[direction], grad_outputs[order], gradients
            )[order]
            gradients["input"][direction] = np.tensordot(
                grad_input_proj, inputs, ([0, 2], [0, 1])
            )
            gradients["gate_bias"][direction] = grad_input_proj.sum(axis=(0, 2))[
                :, None
            ]
            grad_inputs += (
                grad_input_proj.transpose(0, 2, 1) @ params["input"][direction]
            )
        return gradients, grad_inputs

    return pooled + params["bias"], backward


def _forward_direction(
    params: Parameters,
    direction: int,
    inputs: np.ndarray,
    states: np.ndarray,
    cache: list | None,
) -> None:
    """Run the GRU in one direction, writing the hidden states to ``states`` in place."""
    input_weights, state_weights, bias = (
        params[name][direction] for name in _RECURRENT_PARAMETERS
    )
    state = np.zeros_like(states[0])
    hidden_size = states.shape[1]
    for step, features in enumerate(inputs):
        input_proj = input_weights @ features.T + bias
        state_proj = state_weights @ state
        gates = sigmoid(input_proj[:-hidden_size] + state_proj[:-hidden_size])
        update = gates[:hidden_size]
        reset = gates[hidden_size:]
        candidate = np.tanh(
            input_proj[-hidden_size:] + reset * state_proj[-hidden_size:]
        )
        if cache is not None:
            cache.append((state, update, reset, candidate, state_proj[-hidden_size:]))
        state = states[step] = candidate + update * (state - candidate)


def _backward_direction(
    params: Parameters,
    direction: int,
    cache: list,
    grad_outputs: np.ndarray,
    gradients: Parameters,
) -> np.ndarray:
    """Backpropagate through time and return the gradient with respect to each step's input projection."""
    grad_input_proj, grad_state = [], 0
    for (state, update, reset, candidate, state_proj), grad_output in zip(
        cache[::-1], grad_outputs[::-1]
    ):
        grad_state = grad_state + grad_output
        grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
        grad_update = grad_state * (state - candidate) * update * (1 - update)
        grad_reset = grad_candidate * state_proj * reset * (1 - reset)
        grad_state_proj = np.concatenate(
            (grad_update, grad_reset, grad_candidate * reset)
        )
        grad_input_proj.append(
            np.concatenate((grad_update, grad_reset, grad_candidate))
        )
        gradients["state"][direction] += grad_state_proj @ state.T
        grad_state = (
            grad_state * update + params["state"][direction].T @ grad_state_proj
        )
    return np.stack(grad_input_proj[::-1])
