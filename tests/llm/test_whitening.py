"""Whitening against NumPy's own eigenvectors, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rxledger.llm import queries, whitening


def check_components(matrix: np.ndarray, most: int) -> None:
    values, vectors = whitening.leading_components(matrix, most)
    size = np.linalg.norm(matrix, 2) or 1
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:most]).max() < 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * size


@pytest.mark.parametrize("size", [1, 2, 3, 16, 100])
def test_components_of_a_covariance(size):
    rng = np.random.default_rng(size)
    rows = rng.normal(size=(3 * size + 2, size)) * rng.lognormal(size=size)
    check_components(rows.T @ rows, 16)
    check_components(rows.T @ rows, size)


@pytest.mark.parametrize("values", [[0, 0, 0], [1, 1, 1, 5], [0, 1, 2], [3, 3, 3, 3], [1e-12, 1, 1, 2, 2, 2, 1e6]])
def test_equal_and_missing_variances(values):
    """Also eigenvalues right at the mean, where the first shift can't part them."""
    turned, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))
    for matrix in (np.diag(np.array(values, float)), (turned * values) @ turned.T):
        check_components((matrix + matrix.T) / 2, len(values))


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(5)
    rows = [(i, v, "clash") for i, v in enumerate((rng.normal(size=(60, 5)) * [1, 2, 3, 4, 5] + 7).tolist())]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [1.0, math.nan, 1.0, 1.0, 1.0], [1.0, math.inf, 1.0, 1.0, 1.0], [1.0, 2.0]]
    return [*rows, *rows[:30], (None, rows[0][1], None), *((100 + i, v, None) for i, v in enumerate(odd))]


def test_whitened_vectors_equal_numpy(spark, scratch):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, _usable string")
    found, model = whitening.with_whitened(table.repartition(4), "embedding", "found", 3)
    x = np.floor(64 * np.array([r[1] for r in rows[:60]])).astype(np.int64) + 1_000_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    scale = directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert model.n == 60 and model.identity_error < 1e-12
    assert np.allclose(model.explained, values[::-1][:3] / values.sum(), rtol=1e-12)
    seen = 0
    for row in found.collect():
        usable = len(row.embedding or []) == 5 and all(v is not None and math.isfinite(v) for v in row.embedding)
        assert (row.found is not None) == usable
        if usable:
            own = np.floor(64 * np.array(row.embedding)).astype(np.int64) + 1_000_000
            assert row.found.deviation == sum(int(v) ** 2 for v in 60 * own - x.sum(axis=0))
            assert np.allclose(np.abs(row.found.whitened), np.abs((own - x.mean(axis=0)) @ scale), atol=1e-9)
            seen += 1
    assert seen == 91

    table.select("vec_id", "embedding").write.parquet(f"{scratch}/embeddings.parquet")
    report = queries.whitened_vectors(spark, scratch).collect()
    assert len(report) == 91 * 5 and {r.component for r in report} == {1, 2, 3, 4, 5}
    assert {r.n for r in report} == {60} and math.isclose(sum(r.explained for r in report), 91, rel_tol=1e-9)


def test_vectors_without_variance(spark):
    """One vector, an entry that never changes, huge entries, and no vector at all."""
    schema = "embedding array<double>"
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, schema)
    found, model = whitening.with_whitened(same, "embedding", "found")
    assert model.n == 1 and [tuple(r.found) for r in found.collect()] == [([None, None], 0)] * 3
    flat = spark.createDataFrame([([float(i), 2.0],) for i in range(4)], schema)
    found, model = whitening.with_whitened(flat, "embedding", "found")
    assert [[v is None for v in r.found.whitened] for r in found.collect()] == [[False, True]] * 4
    huge = spark.createDataFrame([([1e300, 2.0],), ([-1e300, 2.0],), ([0.0, 1.0],)], schema)
    assert {r.embedding[0]: r.found.deviation for r in whitening.with_whitened(huge, "embedding", "found")[0].collect()} == {1e300: None, -1e300: None, 0.0: 128**2}
    for empty in (same.where("false"), spark.createDataFrame([(None,), ([],)], schema)):
        found, model = whitening.with_whitened(empty, "embedding", "found")
        assert model is None and {r.found for r in found.collect()} <= {None}
