"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (time, window, feature). Hidden states have shape (time, direction, unit, window),
which keeps each gate contiguous. The reverse direction is stored in processing order.
"""

from typing import NamedTuple

import numpy as np

from riskloom.llm.adam import Weights, random_matrix


class ForwardCache(NamedTuple):
    """One logit per window, and the activations needed for backpropagation."""

    logits: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    attention: np.ndarray
    pooled: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def initial_weights(rng: np.random.Generator, input_size: int, units: int) -> Weights:
    """Initialise random weights. Gate rows are ordered: update, reset, candidate state."""
    return {
        "input": random_matrix(rng, 2, 3 * units, input_size, inputs=input_size),
        "recurrent": random_matrix(rng, 2, 3 * units, units, inputs=units),
        "gate_bias": np.zeros((2, 3 * units, 1), np.float32),
        "attention": random_matrix(rng, 2, 1, units, inputs=2 * units),
        "output": random_matrix(rng, 2, units, 1, inputs=2 * units),
        "output_bias": np.zeros(1, np.float32),
    }


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack((sequence, sequence[::-1]), axis=1)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, keep: bool = False
) -> ForwardCache:
    """Run the forward pass, attending only to positions where ``mask`` is true.

    Set ``keep`` to cache each time step's gate activations for ``backward``.
    """
    seq_len, batch_size, _ = inputs.shape
    units = weights["recurrent"].shape[2]
    states = np.zeros((seq_len + 1, 2, units, batch_size), inputs.dtype)
    steps = []
    for t in range(seq_len):
        x_t = inputs[[t, seq_len - 1 - t]]
        input_proj = weights["input"] @ x_t.transpose(0, 2, 1)
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[t]
        gates = sigmoid(input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units])
        update = gates[:, :units]
        reset = gates[:, units:]
        candidate_proj = hidden_proj[:, 2 * units :]
        candidate = np.tanh(input_proj[:, 2 * units :] + reset * candidate_proj)
        np.add(candidate, update * (states[t] - candidate), out=states[t + 1])
        if keep:
            steps.append((x_t, update, reset, candidate_proj, candidate))
    scores = (weights["attention"] @ states[1:])[:, :, 0]
    scores = np.where(mask, scores[:, 0] + scores[::-1, 1], -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tduw,tdw->duw", states[1:], _stack_bidirectional(attention))
    logits = (weights["output"] * pooled).sum(axis=(0, 1)) + weights["output_bias"]
    return ForwardCache(logits, states, steps, attention, pooled)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the gradients of the weights and the inputs."""
    states, attention = cache.states, cache.attention
    d_pooled = weights["output"] * d_logits
    d_attention = np.einsum("tduw,duw->tdw", states[1:], d_pooled)
    d_attention = d_attention[:, 0] + d_attention[::-1, 1]
    d_scores = _stack_bidirectional(
        attention * (d_attention - (attention * d_attention).sum(axis=0))
    )
    d_states = _stack_bidirectional(attention)[:, :, None] * d_pooled
    d_states += d_scores[:, :, None] * weights["attention"].transpose(0, 2, 1)
    gradients = {name: np.zeros_like(value) for name, value in weights.items()} | {
        "attention": np.einsum("tduw,tdw->du", states[1:], d_scores)[:, None],
        "output": (cache.pooled * d_logits).sum(axis=2, keepdims=True),
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_state, d_inputs = 0, []
    for t in reversed(range(len(cache.steps))):
        x_t, update, reset, candidate_proj, candidate = cache.steps[t]
        d_state = d_state + d_states[t]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (states[t] - candidate) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_input_proj = np.concatenate((d_update, d_reset, d_candidate), axis=1)
        d_hidden_proj = np.concatenate((d_update, d_reset, d_candidate * reset), axis=1)
        gradients["input"] += d_input_proj @ x_t
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        gradients["recurrent"] += d_hidden_proj @ states[t].transpose(0, 2, 1)
        d_inputs.append(d_input_proj.transpose(0, 2, 1) @ weights["input"])
        d_state = (
            d_state * update + weights["recurrent"].transpose(0, 2, 1) @ d_hidden_proj
        )
    d_inputs_reversed = np.stack(d_inputs)
    return gradients, d_inputs_reversed[::-1, 0] + d_inputs_reversed[:, 1]
