"""The subspace join against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from tablemend.llm import embedding_join


def brute_force(rows: list[tuple[int, list | None]], least: float) -> set[tuple]:
    size = max((len(v) for _, v in rows if v), default=0)
    usable = [(i, v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    matrix = np.array([[*v, *[0.0] * (size - len(v))] for _, v in usable]).reshape(-1, size)
    norms = np.linalg.norm(matrix, axis=1)
    linked = matrix @ matrix.T / np.outer(norms, norms) >= least
    np.fill_diagonal(linked, False)
    labels = np.array([i for i, _ in usable])
    while True:
        lower = np.array([min([own, *labels[near]]) for own, near in zip(labels, linked, strict=True)])
        if (lower == labels).all():
            break
        labels = lower
    found = {i: (int(n), int(root)) for (i, _), n, root in zip(usable, linked.sum(axis=1), labels, strict=True)}
    return {(i, *found.get(i, (0, i)), found.get(i, (0, i))[1] == i) for i, _ in rows}


def clustered(rng: np.random.Generator, size: int) -> list[tuple[int, list | None]]:
    """Lone vectors, chains of near ones, a large dense group and exact copies."""
    centers = rng.normal(size=(30, size))
    near = np.repeat(centers, 8, axis=0) + rng.normal(size=(240, size)) * 0.2
    dense = centers[0] + rng.normal(size=(150, size)) * 0.05
    vectors = np.concatenate((rng.normal(size=(200, size)), near, dense, near[:40], near[:40] * 3))
    return [(int(i), v.astype(np.float32).tolist()) for i, v in zip(rng.permutation(len(vectors)), vectors, strict=True)]


@pytest.mark.parametrize(("size", "region"), [(64, 4096), (64, 60), (20, 40), (3, 25), (1, 50)])
def test_links_equal_brute_force(spark, monkeypatch, size, region):
    monkeypatch.setattr(embedding_join, "REGION", region)
    rows = clustered(np.random.default_rng(size), size)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, class_id string, part int")
    got = embedding_join.link_vectors(frame).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == brute_force(rows, 0.95)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0], [1.0, 2.0], [1e200, 2e200], [3.0], [3.0, 0.0], [-1.0, -2.0]]
    rows = list(enumerate(odd))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r[0]: tuple(r[1:]) for r in embedding_join.link_vectors(frame).collect()}
    alone = {i: (0, i, True) for i in (0, 1, 2, 3, 4, 5, 11)}
    assert got == alone | {6: (2, 6, True), 7: (2, 6, False), 8: (2, 6, False), 9: (1, 9, True), 10: (1, 9, False)}
    assert embedding_join.link_vectors(frame.filter("vec_id < 6")).count() == 6
    assert embedding_join.link_vectors(frame.limit(0)).collect() == []
