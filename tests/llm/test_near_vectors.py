"""Linked vectors against a comparison of all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from clickflow.llm import near_vectors
from clickflow.llm.flat_graph import FlatGraph
from clickflow.llm.near_vectors import LEAST_COSINE, linked_vectors, near_vectors_report

SCHEMA = "vec_id long, embedding array<float>, label int, node string, copies int"


def _invented(labels: int, singles: int, groups: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Random vectors and groups of near copies around some of them, one of them large and with equal vectors."""
    draw = np.random.default_rng(3)
    rows = [draw.normal(size=(singles, 32))]
    for g in range(groups):
        middle = draw.normal(size=32)
        rows.append(middle + 0.12 * draw.normal(size=(size if g else 12 * size, 32)))
    rows.append(np.repeat(rows[1][:2], 30, axis=0))
    rows.append(2 * rows[1][:5])
    vectors = np.concatenate(rows).astype(np.float32)
    return vectors, draw.integers(0, labels, len(vectors))


def _plain(vectors: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= LEAST_COSINE) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    first = np.arange(len(vectors))
    while True:
        lower = np.minimum(first, np.where(near, first, len(first)).min(axis=1))
        if (lower == first).all():
            return near.sum(axis=1), first
        first = lower


@pytest.mark.parametrize("shard_rows", [4096, 300])
def test_links_and_groups_equal_those_of_all_pairs(spark, shard_rows):
    vectors, labels = _invented(2, 1500, 12, 20)
    table = spark.createDataFrame([(i, v.tolist(), int(l), "x", 1) for i, (v, l) in enumerate(zip(vectors, labels))], SCHEMA)
    links, first = _plain(vectors, labels)
    found = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(table, shard_rows=shard_rows).collect()}
    assert len(found) == len(vectors)
    counts = np.array([found[i][0] for i in range(len(vectors))])
    assert (counts <= links).all() and counts.sum() >= 0.99 * links.sum()
    assert np.mean([found[i][1] == f for i, f in enumerate(first)]) > 0.995


def test_searches_meet_only_a_part_of_the_points():
    vectors, _ = _invented(1, 4000, 40, 10)
    vectors = np.unique(vectors, axis=0).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    graph = FlatGraph(unit)
    asked = np.arange(0, len(unit), 10)
    real = unit[asked] @ unit.T >= LEAST_COSINE
    found = graph.within(unit[asked], asked, LEAST_COSINE, 16)
    assert not (found & ~real).any() and found.sum() >= 0.99 * real.sum()
    assert graph._beam(unit[asked], 16)[1].mean() < 0.25


def test_an_audit_widens_searches_that_miss_links():
    unit = np.linalg.qr(np.random.default_rng(1).normal(size=(200, 200)))[0]
    unit = np.concatenate([unit, unit])
    lonely = FlatGraph(unit, np.arange(400, dtype=np.int32)[:, None])  # no point leads to another
    assert near_vectors._audited_width(lonely, unit, np.arange(400), 0.93) >= 400


def test_odd_rows(spark, tmp_path):
    near, apart = [1.0, 0.0, 0.1], [0.0, 1.0, 0.0]
    rows = [
        (1, near, 1), (2, near, 1), (3, [2.0, 0.0, 0.2], 1), (4, near, 2), (5, near, None), (6, apart, 1), (6, near, 1),
        (7, None, 1), (8, [0.0] * 3, 1), (9, [float("nan")] * 3, 1), (10, [1.0, None, 0.0], 1), (11, [], 1), (None, near, 1),
        (12, [1e-30, 0.0, 1e-31], 1), (13, [3e38, 0.0, 3e37], 1), (14, [1.0, 0.0], 1),
    ]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = sorted((tuple(r) for r in near_vectors_report(spark, str(tmp_path)).collect()), key=str)
    linked = {1: 5, 2: 5, 3: 5, 12: 5, 13: 5}
    expected = [(i, n, 1, i == 1) for i, n in linked.items()] + [(6, 5, 1, False), (6, 0, 6, True), (None, 0, None, False)]
    expected += [(i, 0, i, True) for i in (4, 5, 7, 8, 9, 10, 11, 14)]
    assert found == sorted(expected, key=str)


def test_no_rows(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_recall_on_the_stored_vectors(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "embeddings.parquet"))
    rows = table.toPandas()
    links, _ = _plain(np.stack(rows.embedding), rows.label.to_numpy())
    found = linked_vectors(table).toPandas().set_index("vec_id").n_links
    assert found.loc[rows.vec_id].tolist() == links.tolist()
