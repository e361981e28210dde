"""Spectrum slicing and whitening against numpy's own decomposition."""

import numpy as np
import pytest

from edgepulse.llm.spectrum import eigenvalues_above, leading_eigenpairs
from edgepulse.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n string, component int"


def _symmetric(random, values):
    basis = np.linalg.qr(random.standard_normal((len(values), len(values))))[0]
    matrix = (basis * values) @ basis.T
    return (matrix + matrix.T) / 2


def test_inertia_counts():
    random = np.random.default_rng(1)
    for size in range(1, 30):
        values = np.round(random.standard_normal(size) * 3)
        matrix = _symmetric(random, values)
        for shift in (-2.5, -0.5, 0.5, 1.5):
            assert eigenvalues_above(matrix, shift) == (values > shift).sum()
    # Zeros on the diagonal need pivots of two rows.
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize("values", [[5.0] * 12, [7, 7, 7 - 1e-10, 3, 3, 1, 0, 0, 0, 0], [4.0], [9, 2, 0, 0], [0.0, 0.0], list(np.linspace(1, 2, 40))])
def test_leading_eigenpairs(values):
    values = np.array(values, float)
    matrix = _symmetric(np.random.default_rng(2), values)
    found, vectors = leading_eigenpairs(matrix, 8)
    expected = np.sort(values[values > 0])[::-1][:8]
    assert np.allclose(found, expected, rtol=0, atol=1e-13 * max(values.max(), 1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_whitened_vectors(spark):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((300, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    rows = [(i, v.tolist(), 0, "a", "b", 1) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist(), None, None, None, None)] * 2
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf"), *[0.0] * 11], [1.0, 2.0], [3e38] * 12]
    frame = spark.createDataFrame(rows + [(900 + i, v, 0, "", "", 0) for i, v in enumerate(odd)], SCHEMA).repartition(4)
    got = whiten(frame).toPandas()
    x = np.floor(1024 * np.array([r[1] for r in rows])).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    matrix = centred.T @ centred / len(x)
    values, basis = np.linalg.eigh(matrix)
    expected = (centred @ basis / np.sqrt(values))[:, ::-1][:, :8]
    assert len(got) == len(rows) * 8 and set(got.n) == {len(rows)}
    for k in range(8):
        part = got[got.component == k + 1].sort_values("vec_id", kind="stable")
        ours, theirs = part.whitened.to_numpy(), expected[np.argsort([r[0] for r in rows], kind="stable"), k]
        assert min(np.abs(ours - theirs).max(), np.abs(ours + theirs).max()) < 1e-10
        assert np.allclose(part.explained, values[::-1][k] / np.trace(matrix), rtol=1e-12)
    exact = {i: sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for i, row in zip((r[0] for r in rows), x)}
    assert all(exact[i] == d for i, d in zip(got.vec_id, got.deviation))
    assert got.identity_error.max() < 1e-12


def test_vectors_that_do_not_vary(spark):
    frame = spark.createDataFrame([(i, [1.0, 2.0], 0, "", "", 0) for i in range(5)], SCHEMA)
    assert whiten(frame).count() == 0 and whiten(frame.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], 0, "", "", 0) for i in range(3)], SCHEMA)
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in whiten(line).collect()) == [(0, 1, 1.224744871), (1, 1, 0.0), (2, 1, 1.224744871)]


def test_large_entries_stay_exact(spark):
    vectors = [[1e9, 0.5], [-1e9, 0.25], [1e9 + 64, 0.0]]
    got = whiten(spark.createDataFrame([(i, v, 0, "", "", 0) for i, v in enumerate(vectors)], SCHEMA.replace("float", "double"))).collect()
    x = [[int(1024 * c // 1) + 100_000 for c in v] for v in vectors]
    exact = [sum((3 * a - sum(column)) ** 2 for a, column in zip(row, zip(*x))) for row in x]
    assert {r.vec_id: r.deviation for r in got} == {i: d if d < 2**63 else None for i, d in enumerate(exact)}
