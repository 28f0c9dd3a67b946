"""Whitening against a dense eigendecomposition of exact numbers."""

import math
from fractions import Fraction

import numpy as np
import pytest

from geopulse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, deviation string"


def plain(vectors, size):
    """Usable whole-number vectors by row, the distinct ones, and their variances and directions."""
    whole = {i: v for i, v in enumerate(vectors) if v and len(v) == size and all(c is not None and math.isfinite(c) for c in v)}
    usable = {i: tuple(math.floor(256 * c) for c in v) for i, v in whole.items()}
    distinct = np.array(sorted(set(usable.values())), float)
    centred = distinct - distinct.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    return usable, distinct, variances[::-1], directions[:, ::-1]


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(4)
    made = (random.standard_normal((300, 9)) * [3, 2.9, 2, 1, 1, 1, 0.5, 0.5, 0.1]).astype(np.float32).astype(float).tolist()
    # Copies, a vector that differs only below the resolution, and unusable ones, made up for the test.
    near = [math.floor(256 * c) / 256 for c in made[0]]
    return [*made, *made[:50], near, *[made[1]] * 400, None, [None] * 9, [math.nan] * 9, [*made[0][:8], math.inf], [], [1.0, 2.0]]


def test_whitening_equals_a_dense_decomposition(spark, vectors):
    usable, distinct, variances, directions = plain(vectors, 9)
    model = whitening.fit(frame(spark, vectors))
    assert model.n == len(distinct) == 300
    assert model.variances == pytest.approx(variances[:4], rel=1e-12)
    assert model.explained == pytest.approx(variances[:4] / variances.sum(), rel=1e-12)
    assert np.abs(np.abs(np.sum(model.directions * directions[:, :4], axis=0)) - 1).max() < 1e-12
    assert model.identity_error < 1e-10
    signs = np.sign(np.sum(model.directions * directions[:, :4], axis=0))
    sums = [sum(int(c) for c in column) for column in distinct.T]
    rows = whitening.whiten(frame(spark, vectors), model).collect()
    assert sorted((row.vec_id, row.component) for row in rows) == [(i, c) for i in sorted(usable) for c in range(1, 5)]
    for row in rows:
        x, k = usable[row.vec_id], row.component - 1
        assert row.deviation == sum((300 * a - s) ** 2 for a, s in zip(x, sums, strict=True))
        shifted = [float(a - Fraction(s, 300)) for a, s in zip(x, sums, strict=True)]
        assert row.whitened == pytest.approx(signs[k] * np.dot(shifted, directions[:, k]) / math.sqrt(variances[k]), abs=1e-9)


def test_equal_variances_are_all_found(spark):
    corners = [[float(i == j) * s for j in range(6)] for i in range(6) for s in (1, -1)]
    model = whitening.fit(frame(spark, corners))
    assert model.variances == pytest.approx([256**2 / 6] * 4)
    assert model.directions.T @ model.directions == pytest.approx(np.eye(4), abs=1e-12)


def test_a_tolerance_saves_passes(spark):
    random = np.random.default_rng(2)
    rows = (random.standard_normal((200, 3)) * [9, 5, 3]) @ random.standard_normal((3, 30)) + random.standard_normal((200, 30)) / 50
    x = np.floor(rows * 256)
    x -= x.mean(axis=0)
    steps = []

    def multiply(q):
        steps.append(q)
        return float((x @ q) @ (x @ q)), x.T @ (x @ q)

    v, b = whitening.bidiagonalise(multiply, 30, 3, tolerance=1e-9)
    assert len(steps) < 15 and np.allclose(np.linalg.svd(b)[1][:3], np.linalg.svd(x)[1][:3], rtol=1e-9)


def test_vectors_without_variance(spark):
    assert whitening.fit(frame(spark, [])) is None and whitening.fit(frame(spark, [None, []])) is None
    alone = frame(spark, [[1.0, 2.0]] * 3)
    model = whitening.fit(alone)
    rows = whitening.whiten(alone, model).collect()
    assert model.n == 1 and model.identity_error is None and len(rows) == 6
    assert {(row.deviation, row.whitened) for row in rows} == {(0, None)}
    line = whitening.fit(frame(spark, [[float(i), 2.0 * i, 0.0] for i in range(5)]))
    assert (line.variances > 0).tolist() == [True, False, False] and line.explained[0] == pytest.approx(1)
