import math

import pytest

from kestrel.plans import prices as P
from tests.oracle import assert_same_rows

CASES = [
    (P.price_history, P.PRICE_HISTORY_SQL),
    (P.moving_average_close, P.MOVING_AVERAGE_CLOSE_SQL),
    (P.lag_close, P.LAG_CLOSE_SQL),
    (P.date_ordinal_table, P.DATE_ORDINAL_SQL),
    (P.next_day_price, P.NEXT_DAY_PRICE_SQL),
    (P.lag_regression_error, P.LAG_REGRESSION_ERROR_SQL),
    (P.trend_backtest, P.TREND_BACKTEST_SQL),
    (P.latest_bars, P.LATEST_BARS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    root = f"{data_root}/odd"
    assert_same_rows(job(spark, root), root, sql)


def test_date_ordinal_round_trip(spark, sf001):
    rows = P.date_ordinal_table(spark, sf001).collect()
    assert all(r.date_back == r.bar_date and r.ordinal == r.bar_date.toordinal() for r in rows)


def test_price_from_average_beats_mean(spark, sf001):
    fit = P.fit_price_from_average(spark, sf001)
    assert all(math.isfinite(r.prediction) for r in fit.predictions.collect())
    assert fit.metrics["rmse"] < fit.metrics["baseline_rmse"]


def test_close_from_lag_beats_mean(spark, sf001):
    fit = P.fit_close_from_lag(spark, sf001)
    assert all(math.isfinite(r.prediction) for r in fit.predictions.collect())
    assert fit.metrics["mse"] < fit.metrics["baseline_mse"]
