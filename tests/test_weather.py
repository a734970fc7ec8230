import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.plans import weather as W
from tests.oracle import assert_same_rows

CASES = [
    (W.weather_sentinel_clean, W.WEATHER_SENTINEL_CLEAN_SQL),
    (W.gust_missing_rate, W.GUST_MISSING_RATE_SQL),
    (W.monthly_temperature_stats, W.MONTHLY_TEMPERATURE_STATS_SQL),
    (W.coldest_days, W.COLDEST_DAYS_SQL),
    (W.seasonal_max_trend, W.SEASONAL_MAX_TREND_SQL),
    (W.peak_snowfall_day, W.PEAK_SNOWFALL_DAY_SQL),
    (W.station_monthly_max_snowfall, W.STATION_MONTHLY_MAX_SNOWFALL_SQL),
    (W.monthly_temperature_pooled, W.MONTHLY_TEMPERATURE_POOLED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    root = f"{data_root}/odd"
    assert_same_rows(job(spark, root), root, sql)


def test_median_approx_rank_law(spark, sf001):
    approx = W.monthly_temperature_median_approx(spark, sf001)
    clean = W.weather_sentinel_clean(spark, sf001).filter(F.col("temp").isNotNull())
    vals = clean.groupBy("station", "year", F.month("obs_date").alias("month")).agg(F.sort_array(F.collect_list("temp")).alias("v"))
    rows = approx.join(vals, ["station", "year", "month"]).collect()
    assert rows
    for r in rows:
        v, n, m = r["v"], r["n"], r["approx_median"]
        assert n == len(v)
        target = -(-n // 2)
        tol = -(-n // 100)
        ranks = [i + 1 for i, x in enumerate(v) if x == m]
        assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_sentinels_are_null_safe(spark):
    # made-up readings for the test
    rows = [
        ("001", dt.date(2021, 1, 1), 20.0, 9999.9, 5.0, 10.0, 999.9, 0),
        ("001", dt.date(2021, 1, 2), 20.0, None, 5.0, None, 999.9, 0),
        ("001", dt.date(2021, 1, 2), 20.0, None, 5.0, None, 999.9, 0),
        ("002", dt.date(2021, 1, 3), 20.0, 40.0, 5.0, 999.9, 1.0, 3),
    ]
    raw = spark.createDataFrame(
        rows, "station string, obs_date date, temp double, max_temp double, wdsp double, mxspd double, gust double, snowfall int"
    ).withColumn("source_file", F.lit("2021/001.csv")).withColumn("loaded_at", F.lit(dt.datetime(2021, 2, 1)).cast("timestamp_ntz"))
    out = W.clean_readings(raw).collect()
    assert [(r.station, r.obs_date.day, r.year) for r in out] == [("001", 2, 2021)]


def test_coldest_days_global(spark, sf001, data_root):
    for root in (sf001, f"{data_root}/odd"):
        assert_same_rows(W.coldest_days_global(spark, root), root, W.COLDEST_DAYS_GLOBAL_SQL)
