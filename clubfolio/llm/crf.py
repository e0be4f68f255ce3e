"""A linear-chain conditional random field over many sequences at once.

Rows of features are stored sequence after sequence.  Every recursion walks
all sequences side by side, longest first, so Python runs once per position.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Field(NamedTuple):
    """Weights of features by state, and of a state after another."""

    emission: np.ndarray
    transition: np.ndarray


def _steps(offsets: np.ndarray):
    """For each position, the rows of all sequences that reach it, longest sequences first."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    return [starts[:int(np.searchsorted(-lengths, -at, "left"))] + at for at in range(int(lengths.max(initial=0)))]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit(features: np.ndarray, offsets: np.ndarray, states: np.ndarray, n_states: int = 2,
        steps: int = 120, rate: float = 0.15, decay: float = 1e-3) -> Field:
    """Maximise the conditional likelihood of ``states`` by gradient steps with forward-backward."""
    emission = np.zeros((features.shape[1], n_states))
    transition = np.zeros((n_states, n_states))
    walk = _steps(offsets)
    truth = np.eye(n_states)[states]
    pairs = np.zeros((n_states, n_states))
    for before, here in zip(walk, walk[1:], strict=False):
        np.add.at(pairs, (states[before[:len(here)]], states[here]), 1)
    moments = [np.zeros_like(emission), np.zeros_like(transition), np.zeros_like(emission), np.zeros_like(transition)]
    for step in range(1, steps + 1):
        scores = features @ emission
        forward, backward = scores.copy(), np.zeros_like(scores)
        for before, here in zip(walk, walk[1:], strict=False):
            forward[here] += _log_sum(forward[before[:len(here)], :, None] + transition, 1)
        for before, here in zip(walk[-2::-1], walk[:0:-1], strict=False):
            backward[before[:len(here)]] = _log_sum(transition + (scores[here] + backward[here])[:, None, :], 2)
        total = _log_sum(forward + backward, 1)
        expected = np.zeros_like(pairs)
        for before, here in zip(walk, walk[1:], strict=False):
            rows = before[:len(here)]
            joint = forward[rows, :, None] + transition + (scores[here] + backward[here])[:, None, :] - total[here][:, None, None]
            expected += np.exp(joint).sum(axis=0)
        gradients = [features.T @ (truth - np.exp(forward + backward - total[:, None])) / len(states) - decay * emission,
                     (pairs - expected) / len(states) - decay * transition]
        for i, (weights, g) in enumerate(zip((emission, transition), gradients, strict=True)):
            moments[i] = 0.9 * moments[i] + 0.1 * g
            moments[i + 2] = 0.99 * moments[i + 2] + 0.01 * g * g
            weights += rate * (moments[i] / (1 - 0.9**step)) / (np.sqrt(moments[i + 2] / (1 - 0.99**step)) + 1e-8)
    return Field(emission, transition)


def decode(field: Field, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The most likely states of every sequence (Viterbi)."""
    best = features @ field.emission
    came = np.zeros(best.shape, np.int8)
    walk = _steps(offsets)
    for before, here in zip(walk, walk[1:], strict=False):
        ways = best[before[:len(here)], :, None] + field.transition
        came[here] = ways.argmax(axis=1)
        best[here] += ways.max(axis=1)
    states = best.argmax(axis=1)
    for before, here in zip(walk[-2::-1], walk[:0:-1], strict=False):
        states[before[:len(here)]] = came[here, states[here]]
    return states
