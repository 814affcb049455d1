import math

import numpy as np
import pytest

from haulage.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, key string"
RNG = np.random.default_rng(8)


@pytest.mark.parametrize(
    "matrix",
    [
        RNG.standard_normal((40, 40)),
        RNG.standard_normal((30, 30)) * np.logspace(0, -12, 30),
        RNG.standard_normal((20, 6)) @ RNG.standard_normal((6, 20)),
        np.eye(12),
        np.diag([3.0, 3.0, 1.0, 1.0, 1.0, 0.0]),
        np.linalg.qr(RNG.standard_normal((25, 25)))[0] * np.repeat([5.0, 5.0 + 1e-13, 1.0, 1.0, 0.1], 5),
        np.diag(np.abs(np.arange(21) - 10.0)) + np.diag(np.ones(20), 1),
        np.array([[2.0]]),
        np.triu(np.ones((64, 64))),
    ],
    ids=["random", "graded", "rank 6", "identity", "repeated values", "clusters", "close pairs", "one", "triangle"],
)
def test_directions_are_singular_vectors(matrix):
    squares, vectors = whitening.principal_directions(matrix, len(matrix))
    known = np.linalg.svd(matrix, compute_uv=False)
    assert len(squares) >= np.linalg.matrix_rank(matrix)
    np.testing.assert_allclose(np.sqrt(squares), known[: len(squares)], atol=1e-13 * known[0])
    assert np.abs(vectors.T @ vectors - np.eye(len(squares))).max() < 1e-11
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * squares).max() < 1e-12 * known[0] ** 2


def test_directions_of_equal_values_are_apart():
    for seed in range(40):
        rng = np.random.default_rng(seed)
        turns = [np.linalg.qr(rng.standard_normal((24, 24)))[0] for _ in range(2)]
        matrix = turns[0] * np.repeat([5.0, 5.0 + 1e-13, 1.0, 0.1], 6) @ turns[1]
        squares, vectors = whitening.principal_directions(matrix, len(matrix))
        assert np.abs(vectors.T @ vectors - np.eye(24)).max() < 1e-11
        assert np.abs(matrix.T @ (matrix @ vectors) - vectors * squares).max() < 1e-11


def table(spark, vectors, parts=7):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA).repartition(parts)


def test_components_match_a_plain_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    mixed = RNG.standard_normal((600, 12)) @ (RNG.standard_normal((12, 12)) * np.logspace(1, -1, 12)) + 5
    vectors = [v.tolist() for v in mixed] + [mixed[0].tolist()] * 50
    odd = [None, [], [1.0] * 11 + [None], [math.nan] * 12, [math.inf] * 12, [1.0] * 5, [3e38] * 12]
    rows = whitening.whiten(table(spark, vectors + odd), most=9).toPandas()
    assert len(rows) == len(vectors) * 9 and rows.vec_id.max() < len(vectors)
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int) + 1_000_000
    n = len(x)
    centred = n * x - x.sum(0)
    assert (rows.n == n).all()
    values, directions = np.linalg.eigh(np.cov(centred.T / n, bias=True))
    for (vec_id, component), row in rows.set_index(["vec_id", "component"]).iloc[::7].iterrows():
        assert int(row.deviation) == sum(int(v) ** 2 for v in centred[vec_id])
        plain = centred[vec_id] / n @ directions[:, -component] / np.sqrt(values[-component])
        assert abs(abs(row.whitened) - abs(plain)) < 1e-9
        assert math.isclose(row.explained, values[-component] / values.sum(), rel_tol=1e-9)
    white = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    error = np.abs(np.cov(white.T, bias=True) - np.eye(9)).max()
    assert error < 1e-9 and rows.identity_error.nunique() == 1 and rows.identity_error[0] < 1e-9


def test_deviations_beyond_a_long_are_exact(spark):
    rows = whitening.whiten(table(spark, [[0.0, 1e11], [0.0, -1e11], [1.0, 0.0]]), most=1).collect()
    x = [[math.floor(64 * float(np.float32(a))) for a in v] for v in ([0.0, 1e11], [0.0, -1e11], [1.0, 0.0])]
    sums = [sum(c) for c in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in rows} == {i: sum((3 * a - s) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(x)}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 9, [[]]])
def test_nothing_to_whiten(spark, vectors):
    assert whitening.whiten(table(spark, vectors)).count() == 0
