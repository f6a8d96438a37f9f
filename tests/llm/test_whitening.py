"""Whitened vectors against a covariance formed directly."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pytest

from clickflow.llm.bidiagonal import principal_axes
from clickflow.llm.whitening import fit, on_grid, whitening_report

SCHEMA = "vec_id long, embedding array<float>, n int, grid string"


def _invented(count: int, width: int = 6) -> list[np.ndarray]:
    draw = np.random.default_rng(5)
    mix = draw.normal(size=(width, width)) * np.logspace(0, -1, width)
    return [(draw.normal(size=width) @ mix + 3).astype(np.float32) for _ in range(count)]


@pytest.mark.parametrize(
    "matrix",
    [
        np.random.default_rng(1).normal(size=(40, 40)),
        np.random.default_rng(2).normal(size=(30, 30)) * np.logspace(0, -9, 30),
        np.diag([3.0, 3, 2, 1, 1, 1]),
        np.eye(5),
        np.array([[2.0]]),
    ],
)
def test_axes_are_the_singular_vectors(matrix):
    values, axes = principal_axes(matrix, len(matrix))
    assert np.allclose(np.sqrt(values), np.linalg.svd(matrix)[1], rtol=1e-10)
    assert np.allclose(axes.T @ axes, np.eye(len(matrix)), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ axes), axes * values, atol=1e-12 * values[0])


def test_values_without_variance_are_left_out():
    values, axes = principal_axes(np.diag([3.0, 3, 2, 0, 0]), 5)
    assert np.allclose(values, [9, 9, 4]) and np.allclose(axes.T @ axes, np.eye(3))
    assert len(principal_axes(np.zeros((3, 3)), 3)[0]) == 0


def test_report_whitens_all_usable_rows(spark, tmp_path):
    vectors = _invented(300)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), 1, "x")]
    bad = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v, 1, "x") for i, v in enumerate(bad)], SCHEMA).repartition(40)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitening_report(spark, str(tmp_path)).toPandas()

    x = np.floor(64 * np.array([*vectors, vectors[7]], float)).astype(np.int64)
    n, ids = len(x), np.array([r[0] for r in rows])
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    assert len(found) == n * 6 and (found.n == n).all() and (found.identity_error < 1e-9).all()
    for k in range(6):
        part = found[found.component == k + 1].sort_values(["vec_id", "whitened"])
        order = np.lexsort((white[:, k], ids))
        assert np.allclose(np.abs(part.whitened), np.abs(white[order, k]), atol=1e-8)
        assert abs(np.corrcoef(part.whitened, white[order, k])[0, 1]) > 1 - 1e-9
        assert np.allclose(part.explained, values[k] / values.sum())
        assert part.deviation.tolist() == [sum(int(d) ** 2 for d in n * x[i] - x.sum(axis=0)) for i in order]


def test_fewer_components_with_falling_variance(spark):
    model = fit(on_grid(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(_invented(50))], "vec_id long, embedding array<float>")), 2)
    assert len(model.values) == 2 and all(a >= b for a, b in pairwise(model.values))


def test_no_rows_and_equal_rows(spark, tmp_path):
    for name, rows in {"none": [], "equal": [(1, [1.0, 2.0]), (2, [1.0, 2.0])], "far": [(1, [3e38]), (1, [-3e38])]}.items():
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert whitening_report(spark, str(tmp_path / name)).count() == (2 if name == "far" else 0)
