"""Products bought together: SQL on landed tables, and brute force with baskets of every size."""

import os
import random
from collections import Counter
from itertools import combinations

import pytest

from kestrel.plans import baskets
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_same_rows(baskets.products_bought_together(spark, root), root, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_large_baskets_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PART", 7)
    rng = random.Random(8)
    contents = [(f"i{i}", p) for i in range(40) for p in rng.sample([f"p{n:03}" for n in range(120)], rng.choice((1, 2, 6, 8, 60, 120)))]
    expected = Counter()
    for invoice in {i for i, _ in contents}:
        expected.update(combinations(sorted(p for i, p in contents if i == invoice), 2))
    found = baskets.lift_of_pairs(spark.createDataFrame(contents, "invoice string, product string")).collect()
    assert {(r.product_a, r.product_b): r.n_both for r in found} == expected and len(found) == len(expected)
    single = Counter(p for _, p in contents)
    assert all(r.n_a == single[r.product_a] and r.lift == pytest.approx(r.n_both * 40 / (single[r.product_a] * single[r.product_b])) for r in found)
