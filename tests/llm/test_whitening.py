"""Whitening against numpy's own decompositions and exact integers."""

import math

import numpy as np
import pytest

from tickerbook.llm.whitening import components, whiten

DRAW = np.random.default_rng(3)
MATRICES = {
    "plain": DRAW.normal(size=(90, 24)),
    "graded": DRAW.normal(size=(90, 12)) * 10.0 ** -np.arange(12),
    "equal values": np.linalg.qr(DRAW.normal(size=(24, 24)))[0] * 3,
    "fewer rows than columns": DRAW.normal(size=(4, 9)),
    "constant columns": np.hstack([DRAW.normal(size=(30, 4)), np.zeros((30, 2))]),
    "pairs of close values": np.diag(np.abs(np.arange(-10, 11.0)) + 1) + np.diag(np.ones(20), 1),
    "one column": DRAW.normal(size=(5, 1)),
    "zero": np.zeros((3, 3)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_components_equal_the_singular_value_decomposition(name):
    rows = MATRICES[name]
    squares, directions, whole = components(np.linalg.qr(rows, mode="r"), 16)
    values = np.linalg.svd(rows, compute_uv=False) ** 2
    m = min(16, int((values > 1e-24 * values.max()).sum())) if values.max() else 0
    assert len(squares) == m and directions.shape == (rows.shape[1], m)
    assert np.allclose(squares, values[:m], rtol=1e-12) and math.isclose(whole, values.sum(), rel_tol=1e-12)
    assert np.allclose(directions.T @ directions, np.eye(m), atol=1e-10)
    assert np.allclose(rows.T @ (rows @ directions), directions * squares, atol=1e-12 * values.max(initial=1))


def table(spark, vectors):
    rows = [(i, [None if c is None else float(c) for c in v] if v is not None else None, 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")


def test_rows_are_white_and_deviations_exact(spark):
    vectors = DRAW.normal(size=(200, 5)).round(2).tolist()
    vectors += [vectors[0]] * 150 + [None, [1, None, 1, 1, 1], [math.nan] * 5, [math.inf, 0, 0, 0, 0], [0.5, 0.25]]
    found = whiten(table(spark, vectors).repartition(40), most=3).collect()

    steps = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in enumerate(vectors[:350])}
    steps[354] = [1_000_032, 1_000_016, 1_000_000, 1_000_000, 1_000_000]
    fitted = sorted({tuple(x) for x in steps.values()})
    n, sums = len(fitted), [sum(column) for column in zip(*fitted)]
    assert {(r["vec_id"], r["component"]) for r in found} == {(i, c) for i in steps for c in (1, 2, 3)} and len(found) == 3 * len(steps)
    for row in found:
        assert (row["n"], row["deviation"]) == (n, sum((n * x - s) ** 2 for x, s in zip(steps[row["vec_id"]], sums)))
        assert row["identity_error"] < 1e-10

    first_with = {tuple(x): i for i, x in steps.items()}
    white = {(r["vec_id"], r["component"]): r["whitened"] for r in found}
    matrix = np.array([[white[first_with[x], c] for c in (1, 2, 3)] for x in fitted])
    assert np.allclose(np.cov(matrix.T, bias=True), np.eye(3), atol=1e-10)
    variances = np.linalg.eigvalsh(np.cov(np.array(fitted, float).T - 1_000_000, bias=True))[::-1]
    explained = {r["component"]: r["explained"] for r in found}
    assert np.allclose([explained[c] for c in (1, 2, 3)], variances[:3] / variances.sum(), rtol=1e-9)


def test_tables_without_variance_give_no_rows(spark):
    for vectors in ([], [None], [[]], [[1.0, 2.0]] * 5):
        assert whiten(table(spark, vectors)).collect() == []


def test_values_beyond_64_bits_have_no_deviation(spark):
    found = whiten(table(spark, [[2.0**40, 0], [0, 1], [0, 2], [2.0**20, 3]]), most=1).orderBy("vec_id").collect()
    steps = [[math.floor(64 * c) for c in v] for v in ([2.0**40, 0], [0, 1], [0, 2], [2.0**20, 3])]
    exact = [sum((4 * x - s) ** 2 for x, s in zip(v, map(sum, zip(*steps)))) for v in steps]
    assert [r["deviation"] for r in found] == [e if e < 2**63 else None for e in exact]
    assert math.isclose(sum(r["whitened"] ** 2 for r in found), 4, rel_tol=1e-9)
