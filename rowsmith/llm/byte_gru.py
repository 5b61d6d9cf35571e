"""A bidirectional gated recurrent network over bytes, trained with numpy.

The network reads a segment of bytes in both directions and gives a class distribution at
every position. Training is backpropagation through time with Adam steps.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]
DIRECTIONS = ("ahead", "back")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def new_weights(classes: int, hidden: int = 16, embedding: int = 8, seed: int = 3) -> Weights:
    """Byte 256 stands for padding; biases are the last row of each input matrix."""
    random = np.random.default_rng(seed)

    def normal(rows: int, columns: int) -> np.ndarray:
        return (random.normal(size=(rows, columns)) / np.sqrt(rows)).astype(np.float32)

    weights = {"bytes": normal(257, embedding) * 16, "out": normal(2 * hidden + 1, classes)}
    for way in DIRECTIONS:
        weights |= {f"{way}_in": normal(embedding + 1, 3 * hidden), f"{way}_state": normal(hidden, 3 * hidden)}
    return weights


def gate_inputs(weights: Weights, way: str) -> np.ndarray:
    """What each byte adds to the gates, as a table by byte."""
    return weights["bytes"] @ weights[f"{way}_in"][:-1] + weights[f"{way}_in"][-1]


def read(weights: Weights, way: str, segments: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (position, segment, unit); padding leaves the state unchanged."""
    table, recurrent = gate_inputs(weights, way), weights[f"{way}_state"]
    size = len(recurrent)
    count, length = segments.shape
    states = np.zeros((length, count, size), np.float32)
    state = np.zeros((count, size), np.float32)
    for t in range(length) if way == "ahead" else range(length - 1, -1, -1):
        given, carried = table[segments[:, t]], state @ recurrent
        gates = sigmoid(given[:, : 2 * size] + carried[:, : 2 * size])
        keep, reset = gates[:, :size], gates[:, size:]
        fresh = np.tanh(given[:, 2 * size :] + reset * carried[:, 2 * size :])
        real = (segments[:, t] < 256)[:, None]
        if trace is not None:
            trace.append((t, state, keep, reset, fresh, carried[:, 2 * size :], real))
        state = np.where(real, keep * state + (1 - keep) * fresh, state)
        states[t] = state
    return states


def position_probabilities(weights: Weights, segments: np.ndarray) -> np.ndarray:
    """Class distribution (segment, position, class) for padded byte segments."""
    states = np.concatenate([read(weights, way, segments) for way in DIRECTIONS], axis=2)
    scores = states @ weights["out"][:-1] + weights["out"][-1]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return (scores / scores.sum(axis=2, keepdims=True)).transpose(1, 0, 2)


def sum_by_byte(read_bytes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows summed by the byte that they belong to."""
    order = np.argsort(read_bytes, kind="stable")
    values, first = np.unique(read_bytes[order], return_index=True)
    out = np.zeros((257, rows.shape[1]), rows.dtype)
    out[values] = np.add.reduceat(rows[order], first, axis=0)
    return out


def gradients(weights: Weights, segments: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradients of the mean cross entropy over all positions, each labelled like its segment."""
    traces: dict[str, list] = {way: [] for way in DIRECTIONS}
    states = np.concatenate([read(weights, way, segments, traces[way]) for way in DIRECTIONS], axis=2)
    scores = states @ weights["out"][:-1] + weights["out"][-1]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    error = scores / scores.sum(axis=2, keepdims=True)
    error[:, np.arange(len(labels)), labels] -= 1
    real = (segments.T < 256)[:, :, None]
    error = error * real / real.sum()
    flat = error.reshape(-1, error.shape[2])
    grads = {"out": np.vstack([states.reshape(-1, states.shape[2]).T @ flat, flat.sum(0)]),
             "bytes": np.zeros_like(weights["bytes"])}
    back = error @ weights["out"][:-1].T
    size = back.shape[2] // 2
    for i, way in enumerate(DIRECTIONS):
        recurrent, carry = weights[f"{way}_state"], np.zeros((len(labels), size), np.float32)
        on_inputs = []
        on_state = np.zeros_like(recurrent)
        for t, before, keep, reset, fresh, carried, real in reversed(traces[way]):
            carry = carry + back[t, :, i * size : (i + 1) * size]
            moved = carry * real
            on_fresh = moved * (1 - keep) * (1 - fresh**2)
            on_keep = moved * (before - fresh) * keep * (1 - keep)
            on_reset = on_fresh * carried * reset * (1 - reset)
            through = np.hstack([on_keep, on_reset, on_fresh * reset])
            on_state += before.T @ through
            on_inputs.append(np.hstack([on_keep, on_reset, on_fresh]))
            carry = np.where(real, carry * keep, carry) + through @ recurrent.T
        read_bytes = np.concatenate([segments[:, step[0]] for step in reversed(traces[way])])
        by_byte = sum_by_byte(read_bytes, np.concatenate(on_inputs))
        inputs = np.hstack([weights["bytes"], np.ones((257, 1), np.float32)])
        grads[f"{way}_in"], grads[f"{way}_state"] = inputs.T @ by_byte, on_state
        grads["bytes"] += by_byte @ weights[f"{way}_in"][:-1].T
    return grads


def train(segments: np.ndarray, labels: np.ndarray, classes: int, steps: int, batch: int = 256, rate: float = 0.02) -> Weights:
    """Fit a network to padded segments with one label each."""
    weights, random = new_weights(classes), np.random.default_rng(11)
    first = {k: np.zeros_like(w) for k, w in weights.items()}
    second = {k: np.zeros_like(w) for k, w in weights.items()}
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(labels), batch)
        part = segments[chosen]
        part = part[:, : max(1, int((part < 256).sum(1).max()))]
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in gradients(weights, part, labels[chosen]).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            weights[k] = (weights[k] - now * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return weights
