"""Fill equal bins with items of few sizes by column generation.

The linear program over filling patterns starts from a greedy solution. Its dual
values price new patterns: an unbounded knapsack finds the most valuable one, which
enters the basis until none is worth noticeably more than the bin it fills. Pattern
counts are rounded down and the remaining items fill further bins greedily.
"""

from __future__ import annotations

import numpy as np

MAX_PATTERNS = 300
# The best new pattern's worth also bounds how far the solution is from the optimum.
NEAR_OPTIMAL = 1.001


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items that fits, item i having size i + 1."""
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    sizes = np.arange(1, len(values) + 1)
    for room in range(1, capacity + 1):
        fits = min(room, len(values))
        totals = best[room - sizes[:fits]] + values[:fits]
        i = int(totals.argmax())
        best[room], last[room] = max((best[room - 1], -1), (totals[i], i))
    pattern, room = np.zeros(len(values), np.int64), capacity
    while room:
        if (i := last[room]) >= 0:
            pattern[i] += 1
            room -= i + 1
        else:
            room -= 1
    return float(best[capacity]), pattern


def _enter(inverse: np.ndarray, change: np.ndarray, at: int) -> None:
    """Update a basis's inverse after column ``at`` was replaced by one that is ``change`` in terms of the basis."""
    row = inverse[at] / change[at]
    inverse -= change[:, None] * row
    inverse[at] = row


def greedy_basis(need: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns filled with the largest items first, each used until a size runs out, and their inverse.

    Column i is the pattern with which size i ran out. It occurs in no later pattern,
    so entering the columns from the last to the first never meets a zero.
    """
    left, columns = need.copy(), []
    while (held := np.flatnonzero(left > 1e-9)).size:
        pattern, room = np.zeros(len(sizes)), capacity
        for i in held[::-1]:
            pattern[i] = room // sizes[i]
            room -= pattern[i] * sizes[i]
        used = np.flatnonzero(pattern)
        amount = left[used] / pattern[used]
        left[used] -= pattern[used] * amount.min()
        out = used[amount <= amount.min() * (1 + 1e-12)]
        left[out] = 0
        columns.append((out[0], pattern))
        columns += [(i, np.eye(len(sizes))[i] * (capacity // sizes[i])) for i in out[1:]]
    basis, inverse = np.eye(len(sizes)), np.eye(len(sizes))
    for i, pattern in reversed(columns):
        basis[:, i] = pattern
        _enter(inverse, (inverse * pattern).sum(axis=1), i)
    return basis, inverse


def plan_bins(counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many bins take each, holding exactly ``counts[i]`` items of size i + 1."""
    left = counts.astype(np.int64).copy()
    used = np.flatnonzero(left)
    plan: list[tuple[np.ndarray, int]] = []
    if not len(used):
        return plan
    need = left[used].astype(float)
    basis, inverse = greedy_basis(need, used + 1, capacity)
    for _ in range(MAX_PATTERNS):
        amount = np.maximum((inverse * need).sum(axis=1), 0)
        duals = np.zeros(len(left))
        duals[used] = np.maximum(inverse.sum(axis=0), 0)
        worth, pattern = best_pattern(duals, capacity)
        if worth <= NEAR_OPTIMAL:
            break
        change = (inverse * pattern[used]).sum(axis=1)
        ratio = np.where(change > 1e-9, amount / np.maximum(change, 1e-9), np.inf)
        leaving = int(ratio.argmin())
        basis[:, leaving] = pattern[used]
        _enter(inverse, change, leaving)
    for column, bins in zip(basis.T, np.floor((inverse * need).sum(axis=1) + 1e-6), strict=True):
        pattern = np.zeros(len(left), np.int64)
        pattern[used] = np.round(column)
        held = pattern > 0
        whole = int(min(bins, (left[held] // pattern[held]).min())) if held.any() else 0
        if whole > 0:
            plan.append((pattern, whole))
            left -= pattern * whole
    while left.any():
        pattern, room = np.zeros(len(left), np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // (i + 1))
            room -= pattern[i] * (i + 1)
        held = pattern > 0
        whole = int((left[held] // pattern[held]).min())
        plan.append((pattern, whole))
        left -= pattern * whole
    return plan
