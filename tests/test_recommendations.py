"""Recommendations and nearest neighbours: laws, and brute force on small made-up tables."""

import math
import random
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from kestrel.operators import nearest
from kestrel.plans import recommendations
from kestrel.plans.ratings import rating_records

RECORDS = "user_id long, movie_id long, rating double, rated_at long"


def _tastes() -> list[tuple]:
    """Made-up ratings with a pattern: two kinds of users like opposite halves of the movies.  Ids take 64 bits."""
    rng = random.Random(1)
    rows = [(2**40 + u, 2**50 + m, min(5.0, max(0.5, 3 + (1.5 if (u + m) % 2 else -1.5) + rng.choice((-0.5, 0, 0.5)))), 0) for u in range(80) for m in range(40) if rng.random() < 0.5]
    return rows + rows[:50] + [(1, 2**50 + m, 4.0, 0) for m in range(37)] + [(2, 2**50, 1.0, 0), (2, 2**50, 5.0, 1)]


def test_users_get_unseen_movies_to_their_taste(spark):
    rows = _tastes()
    fit = recommendations.recommend(spark.createDataFrame(rows, RECORDS))
    seen, movies = defaultdict(set), {m for _, m, *_ in rows}
    for u, m, *_ in rows:
        seen[u].add(m)
    found = defaultdict(dict)
    for r in fit.predictions.collect():
        found[r.user_id][r.rank] = (r.movie_id, r.predicted)
    assert set(found) == set(seen)
    for user, ranks in found.items():
        assert sorted(ranks) == list(range(1, min(10, len(movies - seen[user])) + 1))
        listed = [ranks[i] for i in sorted(ranks)]
        assert len({m for m, _ in listed}) == len(listed) and not seen[user] & {m for m, _ in listed}
        assert all(math.isfinite(p) for _, p in listed) and [p for _, p in listed] == sorted((p for _, p in listed), reverse=True)
    best = [(u + ranks[1][0]) % 2 for u, ranks in found.items() if u > 2]
    assert sum(best) > 0.95 * len(best)
    assert fit.metrics["rmse"] < 0.5 * fit.metrics["mean_rmse"] and fit.metrics["trust"] > 0.8


def test_held_out_error_on_landed_ratings(spark, sf001):
    ratings, _, _ = recommendations.numbered_ratings(rating_records(spark, sf001))
    tested = recommendations.trial(ratings)
    assert tested["rmse"] <= 1.05 * tested["mean_rmse"]


def test_without_ratings(spark):
    assert recommendations.recommend(spark.createDataFrame([], RECORDS)).predictions.collect() == []


@pytest.mark.parametrize("item_bytes", [64 << 20, 100])
def test_nearest_by_cosine(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(nearest, "ITEM_BYTES", item_bytes)
    rng = np.random.default_rng(4)
    vectors = [rng.integers(-3, 4, 3).astype(float).tolist() for _ in range(120)] + [[0.0] * 3] * 9 + [[1.0, 2.0, 2.0]] * 12 + [[1.0, 0.0], [0.5, 0.5]]
    ids = rng.permutation(len(vectors)).tolist()
    rows = spark.createDataFrame(list(zip(ids, vectors, strict=True)), "id long, vector array<double>").repartition(3)

    def cosine(a: list[float], b: list[float]) -> float:
        norms = math.hypot(*a) * math.hypot(*b)
        return round(sum(x * y for x, y in zip(a, b, strict=True)) / norms, 9) if norms else 0.0

    by_id = dict(zip(ids, vectors, strict=True))
    found = defaultdict(dict)
    for r in nearest.nearest_by_cosine(rows, 5).collect():
        found[r.id][r.rank] = (round(r.cosine, 9), r.other)
    for i, v in by_id.items():
        expected = sorted(((-cosine(v, w), j) for j, w in by_id.items() if j != i and len(w) == len(v)))[:5]
        assert sorted(found[i]) == list(range(1, len(expected) + 1))
        assert [found[i][k + 1][0] for k in range(len(expected))] == [-c for c, _ in expected]
        assert all(cosine(v, by_id[j]) == c and j != i for c, j in found[i].values())
        if not any(v):
            assert [found[i][k + 1][1] for k in range(5)] == [j for _, j in expected]


def test_best_matches_over_many_slices(monkeypatch):
    monkeypatch.setattr(nearest, "SLICE", 16)
    rng = np.random.default_rng(7)
    items, vectors = np.arange(300) * 3, rng.integers(-4, 5, (300, 3)).astype(float)
    queries = rng.integers(-2, 3, (40, 3)).astype(float)
    skip = [sorted({*rng.choice(items, 30, replace=False).tolist(), 10_000}) for _ in queries[:-1]] + [None]
    batch = pa.record_batch({"query": pa.array(range(40)), "vector": pa.array(queries.tolist()), "skip": pa.array(skip, pa.list_(pa.int64()))})
    found = defaultdict(list)
    for part in nearest._best(SimpleNamespace(value=(items, vectors)), 5)(iter([batch])):
        for row in part.to_pylist():
            found[row["query"]].append((-row["score"], row["item"]))
    for q, left in enumerate(skip):
        scores = zip((-(vectors @ queries[q])).tolist(), items.tolist(), strict=True)
        assert sorted(found[q]) == sorted((s, i) for s, i in scores if i not in (left or []))[:5]
