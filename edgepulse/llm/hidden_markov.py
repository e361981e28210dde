"""A hidden Markov model over symbols: scaled forward recursion and Baum-Welch counts.

Sequences advance together, one position at a time, as numpy arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SEGMENT = 256
SEGMENTS_AT_ONCE = 2048


@dataclass
class HiddenMarkov:
    """Start (S), step (S x S) and symbol (S x V) probabilities."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    def log10_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each whole sequence of symbols; 0 for an empty one."""
        out = np.zeros(len(sequences))
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        by_symbol = np.ascontiguousarray(self.emit.T)
        state = None
        for symbols, rows in _positions([sequences[i] for i in order]):
            state = self.start[None, :] if state is None else state[:rows] @ self.step
            state = state * by_symbol[symbols]
            total = state.sum(axis=1)
            state /= total[:, None]
            out[order[:rows]] += np.log10(total)
        return out

    def counts(self, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected starts, steps and symbols by state over segments of the sequences, and the segments' log10 likelihood."""
        start, step, emit, likelihood = np.zeros_like(self.start), np.zeros_like(self.step), np.zeros_like(self.emit.T), 0.0
        segments = [s[a : a + SEGMENT] if len(s) > SEGMENT else s for s in sequences for a in range(0, max(len(s), 1), SEGMENT)]
        segments = sorted((s for s in segments if len(s)), key=len, reverse=True)
        by_symbol = np.ascontiguousarray(self.emit.T)
        # A product with ones adds up short rows faster than a sum along them.
        ones = np.ones((len(self.start), 1))
        for at in range(0, len(segments), SEGMENTS_AT_ONCE):
            steps = list(_positions(segments[at : at + SEGMENTS_AT_ONCE]))
            forward, seen = [], []
            for symbols, rows in steps:
                state = forward[-1][:rows] @ self.step if forward else self.start[None, :]
                seen.append(by_symbol[symbols])
                state = state * seen[-1]
                total = state @ ones
                likelihood += float(np.log10(total).sum())
                forward.append(state / total)
            weights = [None] * len(steps)
            behind = np.ones((steps[-1][1], len(self.start)))
            for t in range(len(steps) - 1, -1, -1):
                rows = steps[t][1]
                if len(behind) < rows:
                    behind = np.concatenate((behind, np.ones((rows - len(behind), len(self.start)))))
                share = forward[t] * behind
                share /= share @ ones
                weights[t] = share
                if t:
                    ahead = seen[t] * behind
                    scale = ((forward[t - 1][:rows] @ self.step) * ahead) @ ones
                    ahead /= scale
                    step += self.step * (forward[t - 1][:rows].T @ ahead)
                    behind = ahead @ self.step.T
            start += weights[0].sum(axis=0)
            symbols, shares = np.concatenate([s for s, _ in steps]), np.concatenate(weights)
            for k in range(len(self.start)):
                emit[:, k] += np.bincount(symbols, weights=shares[:, k], minlength=len(emit))
        return start, step, emit.T, likelihood


def _positions(sequences: list[np.ndarray]):
    """For each position, the symbols there of the sequences that reach it; longest sequences come first."""
    lengths = np.array([len(s) for s in sequences])
    if not len(lengths) or not lengths[0]:
        return
    flat = np.concatenate(sequences)
    starts = np.cumsum(lengths) - lengths
    rows = len(lengths)
    for t in range(lengths[0]):
        while lengths[rows - 1] <= t:
            rows -= 1
        yield flat[starts[:rows] + t], rows


def from_counts(start: np.ndarray, step: np.ndarray, emit: np.ndarray, background: np.ndarray, smoothing: float = 50.0) -> HiddenMarkov:
    """The next model; symbols get ``smoothing`` counts spread by the background distribution."""
    part = lambda x, extra: (x + extra) / (x + extra).sum(axis=-1, keepdims=True)
    return HiddenMarkov(part(start, 1.0), part(step, 1.0), part(emit, smoothing * background[None, :]))


def first_guess(states: int, background: np.ndarray, seed: int = 11) -> HiddenMarkov:
    """States that tend to last, each with a random tilt of the background distribution."""
    tilt = background[None, :] * np.random.default_rng(seed).gamma(1.0, 1.0, (states, len(background)))
    step = np.full((states, states), 0.05 / max(states - 1, 1))
    np.fill_diagonal(step, 0.95 if states > 1 else 1.0)
    return HiddenMarkov(np.full(states, 1 / states), step, tilt / tilt.sum(axis=1, keepdims=True))
