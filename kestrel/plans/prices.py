"""Daily price bars per symbol: history slices, moving averages, lags, trends and price models.

Input ``price_bars``: one bar per (symbol, bar_date); a symbol's bars are business
days, so a series is bounded by the calendar and each window partition stays small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.hashing import split_label
from kestrel.functions.time import date_from_ordinal, date_ordinal
from kestrel.operators.metrics import regression_error, scalar_metrics
from kestrel.operators.models import FitResult, assemble, fit_linear, linear_expression
from kestrel.operators.windows import chronological_split, moving_mean, top_k_per_group, with_previous
from kestrel.sources.tables import read_table

BAR_COLUMNS = ["symbol", "bar_date", "open", "high", "low", "close", "volume"]
SEED = 42


def bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars with exact repeats once (equal symbol and date means an exact copy)."""
    return read_table(spark, root, "price_bars").select(*BAR_COLUMNS).dropDuplicates()


def price_history(spark: SparkSession, root: str, symbol: str = "XAAAA", start: str = "2023-01-01", end: str = "2023-07-01") -> DataFrame:
    """One symbol's bars with ``start <= bar_date < end``; the filter reaches the Parquet scan."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    raw = read_table(spark, root, "price_bars").filter((F.col("symbol") == symbol) & (F.col("bar_date") >= F.lit(s)) & (F.col("bar_date") < F.lit(e)))
    return raw.select(*BAR_COLUMNS).dropDuplicates()


def moving_average_close(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Mean of the non-NULL closes among each bar and the ``n - 1`` bars before it."""
    df = moving_mean(bars(spark, root), ["symbol"], ["bar_date"], "close", n, out="ma5", count_out="n_in_frame")
    return df.select("symbol", "bar_date", "close", "ma5", "n_in_frame")


def lagged_bars(spark: SparkSession, root: str) -> DataFrame:
    df = with_previous(bars(spark, root), ["symbol"], ["bar_date"], "close", "prev_close")
    return df.filter(F.col("prev_close").isNotNull() & F.col("close").isNotNull())


def lag_close(spark: SparkSession, root: str) -> DataFrame:
    """Each bar with the previous bar's close; bars without one are dropped."""
    return lagged_bars(spark, root).select(*BAR_COLUMNS, "prev_close")


def date_ordinal_table(spark: SparkSession, root: str) -> DataFrame:
    """Bar dates as day numbers (0001-01-01 is 1) and back."""
    df = bars(spark, root).select("symbol", "bar_date", date_ordinal(F.col("bar_date")).alias("ordinal"))
    return df.withColumn("date_back", date_from_ordinal(F.col("ordinal")))


def next_day_price(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the least-squares line of close on date ordinal read one day after the last bar."""
    df = bars(spark, root).filter(F.col("close").isNotNull()).withColumn("x", date_ordinal(F.col("bar_date")))
    fit = df.groupBy("symbol").agg(
        F.max("bar_date").alias("last_date"),
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("close", "x").alias("slope"),
        F.regr_intercept("close", "x").alias("intercept"),
        F.regr_sxx("close", "x").alias("sxx"),
    )
    fit = fit.filter(F.col("sxx") > 0).withColumn("next_date", F.date_add("last_date", 1))
    return fit.select(
        "symbol", "last_date", "next_date", "n", "slope",
        (F.col("intercept") + F.col("slope") * date_ordinal(F.col("next_date"))).alias("predicted_close"),
    )


def fit_price_from_average(spark: SparkSession, root: str, seed: int = SEED) -> FitResult:
    """Close regressed on open, high, low, volume and the mean of the five previous closes.

    The first five bars of a symbol have no such mean and are left out.
    """
    df = moving_mean(bars(spark, root), ["symbol"], ["bar_date"], "close", 5, include_current=False, out="prev_ma5")
    fifth = F.lag(F.lit(True), 5).over(Window.partitionBy("symbol").orderBy("bar_date"))
    df = df.withColumn("prev_ma5", F.when(fifth, F.col("prev_ma5")))
    feats = ["open", "high", "low", "volume", "prev_ma5"]
    df = df.dropna(subset=["close", *feats]).withColumn("split", split_label(seed, 0.8, "symbol", "bar_date"))
    model = fit_linear(assemble(df.filter(F.col("split") == "train"), feats), "close")
    pred = linear_expression(model.coefficients.toArray(), model.intercept, [F.col(c).cast("double") for c in feats])
    test = df.filter(F.col("split") == "test").select("symbol", "bar_date", "close", pred.alias("prediction"))

    def evaluate() -> dict:
        m = scalar_metrics(regression_error(test, "close", "prediction"))
        mean = df.filter(F.col("split") == "train").agg(F.avg("close")).first()[0]
        m["baseline_rmse"] = scalar_metrics(regression_error(test.withColumn("b", F.lit(mean)), "close", "b"))["rmse"]
        return m

    return FitResult(test, model, evaluate)


def price_from_average(spark: SparkSession, root: str) -> DataFrame:
    """Held-out bars with the regression's predicted close."""
    return fit_price_from_average(spark, root).predictions


def fit_close_from_lag(spark: SparkSession, root: str) -> FitResult:
    """Close from min-max scaled open, high, low, volume and previous close.

    Each symbol's first 80% of bars (in date order) train; scaling ranges come from
    training rows only, and predictions are mapped back to price units.  A missing
    feature takes its training mean, so that every bar is predicted.
    """
    feats = ["open", "high", "low", "volume", "prev_close"]
    df = chronological_split(lagged_bars(spark, root), ["symbol"], [F.col("bar_date")], 0.8)
    train = df.filter(F.col("split") == "train")
    cols = feats + ["close"]
    r = train.agg(*[F.min(c).cast("double").alias(f"{c}_lo") for c in cols], *[F.max(c).cast("double").alias(f"{c}_hi") for c in cols],
                  *[F.coalesce(F.avg(c), F.lit(0.0)).alias(f"{c}_mean") for c in feats]).first()

    def scale(c: str):
        lo, hi = r[f"{c}_lo"], r[f"{c}_hi"]
        value = F.coalesce(F.col(c).cast("double"), F.lit(r[f"{c}_mean"])) if c in feats else F.col(c).cast("double")
        return F.lit(0.5) if hi == lo else (value - F.lit(lo)) / F.lit(hi - lo)

    scaled = df.select("symbol", "bar_date", "close", "split", *[scale(c).alias(f"s_{c}") for c in cols])
    model = fit_linear(assemble(scaled.filter((F.col("split") == "train") & F.col("s_close").isNotNull()), [f"s_{c}" for c in feats]), "s_close")
    yhat = linear_expression(model.coefficients.toArray(), model.intercept, [F.col(f"s_{c}") for c in feats])
    lo, hi = r["close_lo"], r["close_hi"]
    test = scaled.filter(F.col("split") == "test").select("symbol", "bar_date", "close", (yhat * F.lit(hi - lo) + F.lit(lo)).alias("prediction"))

    def evaluate() -> dict:
        m = scalar_metrics(regression_error(test, "close", "prediction"))
        mean = train.agg(F.avg("close")).first()[0]
        m["baseline_mse"] = scalar_metrics(regression_error(test.withColumn("b", F.lit(mean)), "close", "b"))["mse"]
        return m

    return FitResult(test, model, evaluate)


def close_from_lag(spark: SparkSession, root: str) -> DataFrame:
    """Held-out (latest 20%) bars of each symbol with the predicted close."""
    return fit_close_from_lag(spark, root).predictions


def lag_regression_error(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the error of forecasting each close by the previous close."""
    return regression_error(lagged_bars(spark, root), "close", "prev_close", ["symbol"]).select("symbol", "n", "mse", "rmse")


def latest_bars(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The newest ``k`` bars of every symbol, rank 1 the newest."""
    df = top_k_per_group(bars(spark, root), ["symbol"], [F.col("bar_date").desc()], k)
    return df.select("symbol", "rank", "bar_date", "close", "volume")


def trend_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Errors per symbol of two forecasts of every close: the trend of all earlier bars, and the close just before.

    The trend is a least-squares line against calendar days.  Its sums grow along the series, so a bar costs the
    same however many came before it.
    """
    earlier = Window.partitionBy("symbol").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, -1)
    closes = bars(spark, root).where("close IS NOT NULL").select("symbol", "bar_date", "close", date_ordinal(F.col("bar_date")).cast("double").alias("x"))
    forecasts = closes.select(
        "symbol", "close", F.count("*").over(earlier).alias("before"), F.last("close").over(earlier).alias("naive"),
        (F.regr_intercept("close", "x").over(earlier) + F.regr_slope("close", "x").over(earlier) * F.col("x")).alias("trend"),
    ).where("before >= 2")
    rmse = lambda forecast: F.sqrt(F.avg(F.pow(F.col(forecast) - F.col("close"), 2))).alias(f"{forecast}_rmse")
    return forecasts.groupBy("symbol").agg(F.count("*").alias("n"), rmse("trend"), rmse("naive"))


# ---------------------------------------------------------------------------
# DuckDB SQL for the fully determined jobs.

_BARS_SQL = "(SELECT DISTINCT symbol, bar_date, open, high, low, close, volume FROM price_bars)"

PRICE_HISTORY_SQL = f"""
SELECT * FROM {_BARS_SQL} WHERE symbol = 'XAAAA' AND bar_date >= DATE '2023-01-01' AND bar_date < DATE '2023-07-01'
"""

MOVING_AVERAGE_CLOSE_SQL = f"""
SELECT symbol, bar_date, close,
       avg(close) OVER w AS ma5, CAST(count(close) OVER w AS INTEGER) AS n_in_frame
FROM {_BARS_SQL}
WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

_LAG_SQL = f"""
(SELECT * FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM {_BARS_SQL})
 WHERE prev_close IS NOT NULL AND close IS NOT NULL)
"""

LAG_CLOSE_SQL = f"SELECT symbol, bar_date, open, high, low, close, volume, prev_close FROM {_LAG_SQL}"

DATE_ORDINAL_SQL = f"""
SELECT symbol, bar_date, CAST(bar_date - DATE '0001-01-01' + 1 AS INTEGER) AS ordinal, bar_date AS date_back FROM {_BARS_SQL}
"""

NEXT_DAY_PRICE_SQL = f"""
WITH b AS (SELECT symbol, bar_date, close, CAST(bar_date - DATE '0001-01-01' + 1 AS DOUBLE) AS x FROM {_BARS_SQL} WHERE close IS NOT NULL),
f AS (SELECT symbol, max(bar_date) AS last_date, count(*) AS n, regr_slope(close, x) AS slope,
             regr_intercept(close, x) AS a, regr_sxx(close, x) AS sxx FROM b GROUP BY symbol)
SELECT symbol, last_date, CAST(last_date + 1 AS DATE) AS next_date, n, slope,
       a + slope * CAST(CAST(last_date + 1 AS DATE) - DATE '0001-01-01' + 1 AS DOUBLE) AS predicted_close
FROM f WHERE sxx > 0
"""

LAG_REGRESSION_ERROR_SQL = f"""
SELECT symbol, count(*) AS n, avg(pow(close - prev_close, 2)) AS mse, sqrt(avg(pow(close - prev_close, 2))) AS rmse
FROM {_LAG_SQL} GROUP BY symbol
"""

LATEST_BARS_SQL = f"""
SELECT symbol, CAST(rank AS INTEGER) AS rank, bar_date, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) AS rank FROM {_BARS_SQL}) WHERE rank <= 5
"""

TREND_BACKTEST_SQL = f"""
WITH b AS (SELECT symbol, bar_date, close, CAST(bar_date - DATE '2000-01-01' AS DOUBLE) AS x FROM {_BARS_SQL} WHERE close IS NOT NULL),
f AS (SELECT b.symbol, b.close, regr_intercept(a.close, a.x) + regr_slope(a.close, a.x) * b.x AS trend, arg_max(a.close, a.x) AS naive
      FROM b JOIN b a ON a.symbol = b.symbol AND a.x < b.x GROUP BY b.symbol, b.x, b.close HAVING count(*) >= 2)
SELECT symbol, count(*) AS n, sqrt(avg((trend - close) ** 2)) AS trend_rmse, sqrt(avg((naive - close) ** 2)) AS naive_rmse FROM f GROUP BY symbol
"""
