"""Whitening against plain integer arithmetic, on made-up vectors."""

import math
import random

import numpy as np
import pytest

from kestrel.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, deviation string"


def _rows() -> list[tuple]:
    rng = random.Random(5)
    mixed = [[rng.gauss(0, 1), rng.gauss(3, 0.2), rng.gauss(0, 9)] for _ in range(300)]
    mixed = [[a, b + a, c - b, 0.5] for a, b, c in mixed]
    odd = [None, [None, 1.0, 2.0, 3.0], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0], [], [1.0, 2.0]]
    return [(i, v, "clash") for i, v in enumerate(mixed + odd + mixed[:40] + [mixed[0]] * 500)]


def _expected(rows: list[tuple]) -> tuple[dict, np.ndarray, int]:
    usable = {i: np.array(v + [0.0] * (4 - len(v)), np.float32).astype(float) for i, v, _ in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    x = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in usable.items()}
    different = np.array(sorted(set(map(tuple, x.values()))))
    n, sums = len(different), different.sum(axis=0)
    return {i: sum((n * a - int(s)) ** 2 for a, s in zip(v, sums, strict=True)) for i, v in x.items()}, different, n


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(4).cache()


def test_statistics_are_exact_and_components_white(vectors):
    deviations, different, n = _expected(_rows())
    model = whitening.fit(vectors)
    assert model.n == n and model.sums == different.sum(axis=0).tolist()
    found = whitening.with_whitened(vectors, model)
    assert sorted(found.columns) == ["deviation", "embedding", "vec_id", "whitened"]
    rows = {r.vec_id: r for r in found.collect()}
    assert {i: int(r.deviation) for i, r in rows.items()} == deviations
    once = {tuple(math.floor(64 * c) for c in [*r.embedding, 0.0, 0.0, 0.0, 0.0][:4]): r.whitened for r in rows.values()}
    white = np.array(list(once.values()))
    assert white.shape == (n, 4)
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-6 and model.identity_error < 1e-6


def test_large_numbers_stay_exact(spark):
    values = [[1e12, -3.0], [-1e12, 5.0], [2e11, 0.25], [7.0, 1e300]]
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    model = whitening.fit(vectors)
    integers = [[max(-2**62, min(2**62, math.floor(64 * c))) + 1_000_000 for c in v] for v in values]
    assert model.sums == [sum(column) for column in zip(*integers, strict=True)]
    exact = [sum((4 * c - s) ** 2 for c, s in zip(v, model.sums, strict=True)) for v in integers]
    found = {r.vec_id: r.deviation for r in whitening.with_whitened(vectors, model).collect()}
    assert found == {i: e if e < 10**38 else None for i, e in enumerate(exact)}


@pytest.mark.parametrize("values", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_tables_without_variance_have_no_component(spark, values):
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    model = whitening.fit(vectors)
    assert len(model.variances) == 0
    assert [r.whitened for r in whitening.with_whitened(vectors, model).collect()] == [[] for v in values if v is not None]
