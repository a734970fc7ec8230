"""Customer segments, deep report pages, and SQL checks of the smaller jobs."""

import os

import numpy as np
import pytest

from kestrel.plans import prices, retail


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_segments_are_settled(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = retail.customer_segmentation(spark, root).collect()
    assert len(rows) == retail.customer_spend(spark, root).count()
    points, own = np.array([[r.pc1, r.pc2, r.pc3] for r in rows]), np.array([r.cluster for r in rows])
    assert set(own) == set(range(min(6, len(np.unique(points, axis=0)))))
    means = np.array([points[own == i].mean(axis=0) for i in sorted(set(own))])
    assert (np.diff(means[:, 0]) >= -1e-9).all()
    away = np.linalg.norm(points[:, None] - means, axis=2)
    assert (away.min(axis=1) < away[np.arange(len(own)), own] - 1e-9).sum() <= len(own) / 1000


def test_deep_pages(spark, sf0001, monkeypatch):
    shallow = [tuple(r) for r in retail.report_page(spark, sf0001, page=4).collect()]
    monkeypatch.setattr(retail, "TOP_ROWS", 5)
    assert sorted(tuple(r) for r in retail.report_page(spark, sf0001, page=4).collect()) == sorted(shallow) != []


def test_first_five_bars_have_no_average(spark, sf001):
    bars = prices.bars(spark, sf001).select("symbol", "bar_date").collect()
    dates = {}
    for r in sorted(bars):
        dates.setdefault(r.symbol, []).append(r.bar_date)
    assert all(r.bar_date >= dates[r.symbol][5] for r in prices.price_from_average(spark, sf001).collect())
