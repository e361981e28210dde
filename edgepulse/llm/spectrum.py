"""Leading eigenpairs of a symmetric matrix by slicing its spectrum.

Factoring ``A - s I`` as L D Lᵀ keeps the signs of the eigenvalues (Sylvester's law of
inertia), so the signs of D count the eigenvalues above any number ``s``. Bisection with such
counts closes an interval around the eigenvalue of a given rank, Rayleigh quotient iteration
converges to it cubically, and two more counts certify that it has that rank.
"""

from __future__ import annotations

import numpy as np

# A diagonal pivot is taken when it is at least this share of the largest entry beside the
# diagonal; this bounds how much entries grow (Bunch and Parlett).
PIVOT_SHARE = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues greater than ``shift``, from the signs of D in L D Lᵀ."""
    a = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).tiny
    count = 0
    while len(a):
        diagonal = np.abs(a.diagonal())
        beside = np.abs(a) - np.diag(diagonal)
        p = int(diagonal.argmax())
        i, j = divmod(int(beside.argmax()), len(a))
        if diagonal[p] >= PIVOT_SHARE * beside[i, j]:
            if diagonal[p] <= tiny:
                return count  # what is left is zero
            count += int(a[p, p] > 0)
            rest = np.delete(np.arange(len(a)), p)
            column = a[rest, p]
            a = a[np.ix_(rest, rest)] - np.outer(column, column / a[p, p])
        else:
            # A two-by-two block whose corner entries are the smaller ones has one eigenvalue of each sign.
            count += 1
            pair, rest = [i, j], np.delete(np.arange(len(a)), [i, j])
            columns = a[np.ix_(rest, pair)]
            a = a[np.ix_(rest, rest)] - columns @ np.linalg.solve(a[np.ix_(pair, pair)], columns.T)
            a = (a + a.T) / 2
    return count


def leading_eigenpairs(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Fewer where the matrix has fewer eigenvalues above rounding error. Equal eigenvalues get
    orthogonal vectors of their common space. Each vector's largest entry is positive.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0.0))  # no eigenvalue is larger
    noise = bound * size * np.finfo(float).eps
    random = np.random.default_rng(0)
    values, vectors = [], np.empty((size, 0))
    for rank in range(1, min(number, eigenvalues_above(matrix, noise)) + 1 if bound else 1):
        low, high = noise, bound + noise
        while True:
            # The eigenvalue of this rank lies above low and not above high.
            middle = (low + high) / 2
            closed = high - low <= 4 * noise
            if not closed:
                if eigenvalues_above(matrix, middle) >= rank:
                    low = middle
                else:
                    high = middle
                if high - low > bound / 1024 and eigenvalues_above(matrix, low) - eigenvalues_above(matrix, high) > 1:
                    continue
            value, vector = _iterate(matrix, (low + high) / 2, vectors, random.standard_normal(size))
            certain = eigenvalues_above(matrix, value - 8 * noise) >= rank > eigenvalues_above(matrix, value + 8 * noise)
            if certain or closed:
                break
        values.append(value)
        vectors = np.column_stack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


def _iterate(matrix: np.ndarray, shift: float, found: np.ndarray, vector: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, orthogonal to ``found``."""
    identity = np.eye(len(matrix))
    nudge = np.finfo(float).eps * np.abs(matrix).sum(axis=1).max()
    best = (np.inf, shift, vector)
    for step in range(30):
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
            vector = vector / np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if step > 3 and error >= best[0] / 2:
            break
        best = min(best, (error, quotient, vector), key=lambda x: x[0])
        # Two steps with the given shift settle on the nearest eigenvalue before the quotient leads.
        # A shift that is an eigenvalue to the last bit is moved by as little as rounding errors.
        near = shift if step < 2 else quotient
        for at in (near, near + nudge):
            try:
                ahead = np.linalg.solve(matrix - at * identity, vector)
            except np.linalg.LinAlgError:
                continue
            if np.isfinite(ahead).all():
                vector = ahead
                break
    return best[1], best[2]
