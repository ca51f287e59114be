"""A bidirectional gated recurrent unit (GRU) network for per-byte classification, in NumPy.

Inputs are *windows*: a byte matrix with one text segment per row, padded with `PAD`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. It saturates the update gate, leaving the hidden state unchanged.
PAD = 0xFF

_KEEP, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))
_SATURATION_LIMIT = 20.0
_MOMENTUM, _SECOND_MOMENTUM = 0.9, 0.99
_GRADIENT_CLIP_THRESHOLD = 1.0


class Network(NamedTuple):
    """The weights of a network, or their gradients."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    readout: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class, 1


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


def init_network(n_units: int, n_classes: int, rng: np.random.Generator) -> Network:
    input_weights = rng.normal(0, 0.2, (2, 3, 256, n_units))
    # Bias the update gates so that initial memory spans range from two bytes to a few dozen.
    input_weights[:, _KEEP] += np.linspace(0, 2, n_units)
    input_weights[:, _KEEP, PAD] = _SATURATION_LIMIT
    recurrent_weights = rng.normal(0, 0.5 / n_units**0.5, (2, 3, n_units, n_units))
    readout_weights = rng.normal(0, 1 / n_units**0.5, (2, n_classes, n_units))
    weights = (
        input_weights,
        recurrent_weights,
        readout_weights,
        np.zeros((n_classes, 1)),
    )
    return Network(*(array.astype(np.float32) for array in weights))


def position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return class probabilities indexed by (position, class, window), with zeros at padding."""
    symbols = np.ascontiguousarray(windows.T)
    logits = np.tile(network.bias, (len(symbols), 1, len(windows)))
    for direction, order in enumerate(_DIRECTIONS):
        for step_logits, step in zip(
            logits[order], _forward_steps(network, direction, symbols[order])
        ):
            step_logits += network.readout[direction] @ step.after.T
    return _softmax(logits, symbols != PAD)


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
    symbols = np.ascontiguousarray(windows.T)
    is_text = symbols != PAD
    forward_passes = [
        _Step(*map(np.stack, zip(*_forward_steps(network, direction, symbols[order]))))
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = [steps.after[order] for steps, order in zip(forward_passes, _DIRECTIONS)]
    logits = network.bias + sum(
        weights @ state.mT for weights, state in zip(network.readout, states)
    )
    logit_grads = _softmax(logits, is_text)
    logit_grads[:, labels, np.arange(len(labels))] -= is_text
    logit_grads /= max(is_text.sum(), 1)

    input_grads, recurrent_grads = zip(
        *(
            _backprop_through_time(
                network,
                direction,
                symbols[order],
                forward_passes[direction],
                logit_grads[order],
            )
            for direction, order in enumerate(_DIRECTIONS)
        )
    )
    readout_grads = [(logit_grads @ state).sum(axis=0) for state in states]
    bias_grads = logit_grads.sum(axis=(0, 2))[:, None]
    return Network(
        np.stack(input_grads),
        np.stack(recurrent_grads),
        np.stack(readout_grads),
        bias_grads,
    )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    n_classes: int,
    n_units: int,
    n_steps: int,
    batch_size: int = 48,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> Network:
    """Train a network with Adam, using class-balanced sampling for the batches."""
    rng = np.random.default_rng(seed)
    network = init_network(n_units, n_classes, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (n_steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    for step, batch in enumerate(batches, 1):
        grads = compute_gradients(network, windows[batch], labels[batch])
        clip_divisor = max(
            np.sqrt(sum((grad**2).sum() for grad in grads)) / _GRADIENT_CLIP_THRESHOLD,
            1,
        )
        bias_correction = (1 - _SECOND_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        step_size = (
            learning_rate * bias_correction * min(1, 2 * (1 - (step - 1) / n_steps))
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (grad / clip_divisor - first_moment)
            second_moment += (1 - _SECOND_MOMENTUM) * (
                (grad / clip_divisor) ** 2 - second_moment
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
    return network


def _forward_steps(
    network: Network, direction: int, symbols: np.ndarray
) -> Iterator[_Step]:
    """Yield one direction's step per row of symbols. Gates use the sigmoid `(1 + tanh(x)) / 2`."""
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    state = np.zeros((symbols.shape[1], input_weights.shape[-1]), input_weights.dtype)
    for symbol in symbols:
        gates = input_weights.take(symbol, axis=1)
        recurrent_proj = state @ recurrent_weights
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += recurrent_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[_RESET] * recurrent_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        next_state = state - candidate
        next_state *= gates[_KEEP]
        next_state += candidate
        yield _Step(state, gates, recurrent_proj[_CANDIDATE], next_state)
        state = next_state


def _backprop_through_time(
    network: Network,
    direction: int,
    symbols: np.ndarray,
    steps: _Step,
    logit_grads: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of one direction's input and recurrent weights."""
    update, reset, candidate = steps.gates.swapaxes(0, 1)
    d_candidate = (1 - update) * (1 - candidate**2)
    d_update = (steps.before - candidate) * 2 * update * (1 - update)
    d_reset = d_candidate * steps.recalled * 2 * reset * (1 - reset)
    input_proj_grads = np.stack([d_update, d_reset, d_candidate], axis=1)
    recurrent_proj_grads = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

    recurrent_transposed = np.ascontiguousarray(network.recurrent[direction].mT)
    state_grads = logit_grads.mT @ network.readout[direction]
    carried_grad = 0
    for t in reversed(range(len(symbols))):
        state_grads[t] += carried_grad
        recurrent_proj_grads[t] *= state_grads[t]
        carried_grad = state_grads[t] * update[t] + (
            recurrent_proj_grads[t] @ recurrent_transposed
        ).sum(axis=0)
    input_proj_grads *= state_grads[:, None]

    unique_symbols, symbol_indices = np.unique(symbols.ravel(), return_inverse=True)
    one_hot = np.eye(len(unique_symbols), dtype=input_proj_grads.dtype)[symbol_indices]
    input_grads = np.zeros_like(network.inputs[direction])
    input_grads[:, unique_symbols] = one_hot.T @ input_proj_grads.swapaxes(
        0, 1
    ).reshape(3, symbols.size, -1)
    return input_grads, (steps.before.mT[:, None] @ recurrent_proj_grads).sum(axis=0)


def _softmax(logits: np.ndarray, is_text: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= is_text[:, None] / logits.sum(axis=1, keepdims=True)
    return logits
