"""Daily station weather: sentinel cleaning, monthly statistics, wind chill, snowfall, trends.

Input ``weather_daily``: one reading per (station, obs_date); 9999.9 in ``max_temp``
and 999.9 in ``mxspd``, ``wdsp`` and ``gust`` mean "missing".  Stations are text
and keep their leading zeros throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.numeric import wind_chill
from kestrel.operators.cleaning import drop_sentinels
from kestrel.operators.stats import group_moments, group_peak, line_fit
from kestrel.operators.windows import top_k_per_group
from kestrel.sources.tables import distinct_rows, read_table

# Missing-value sentinels that disqualify a reading.
ROW_SENTINELS = {"max_temp": 9999.9, "mxspd": 999.9}
# Sentinel of the wind speed and gust columns.
WIND_SENTINEL = 999.9

WEATHER_COLUMNS = ["station", "obs_date", "year", "temp", "max_temp", "wdsp", "mxspd", "gust", "snowfall", "source_file", "loaded_at"]


def clean_readings(raw: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop sentinel rows (NULLs stay), keep exact repeats once, add the calendar year.

    With ``cols`` only those columns (plus the (station, obs_date) key) are kept before
    removing repeats: equal keys are exact copies, so this is the same de-duplication
    on a narrower shuffle, and the scan reads only what the job needs.
    """
    kept = drop_sentinels(raw, ROW_SENTINELS)
    if cols is None:
        return distinct_rows(kept).withColumn("year", F.year("obs_date")).select(*WEATHER_COLUMNS)
    keep = ["station", "obs_date"] + [c for c in cols if c not in ("station", "obs_date", "year")]
    return distinct_rows(kept, *keep).withColumn("year", F.year("obs_date"))


def readings(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return clean_readings(read_table(spark, root, "weather_daily"), cols)


def weather_sentinel_clean(spark: SparkSession, root: str) -> DataFrame:
    """Readings without sentinel rows, ready to be written partitioned by year and station."""
    return clean_readings(read_table(spark, root, "weather_daily"))


def gust_missing_rate_of(clean: DataFrame) -> DataFrame:
    missing = F.count_if(F.col("gust") == F.lit(WIND_SENTINEL))
    return clean.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("readings"),
        missing.alias("missing_gust"),
        (F.lit(100.0) * missing / F.count(F.lit(1))).alias("pct_missing"),
    )


def gust_missing_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each station-year's cleaned readings whose gust is the 999.9 sentinel."""
    return gust_missing_rate_of(readings(spark, root, ["gust"]))


def monthly_temperature_stats_of(clean: DataFrame) -> DataFrame:
    keyed = clean.select("station", "year", F.month("obs_date").alias("month"), "temp")
    return group_moments(keyed, ["station", "year", "month"], "temp").select(
        "station",
        "year",
        "month",
        "n",
        F.col("mean").alias("mean_temp"),
        F.col("median").alias("median_temp"),
        F.col("stddev").alias("stddev_temp"),
        F.col("mode").alias("mode_temp"),
    )


def monthly_temperature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, lower median, sample deviation and mode of daily temperature per station-month."""
    return monthly_temperature_stats_of(readings(spark, root, ["temp"]))


def monthly_temperature_pooled(spark: SparkSession, root: str) -> DataFrame:
    """Mean, lower median, sample deviation and mode of daily temperature per month number,
    pooled over every station and year (the month number alone is the key).

    Twelve groups each hold many rows, but the exact median and mode aggregate a map of
    distinct values (bounded by the instrument's resolution), merged partially per
    task, so no task ever holds a group's rows.
    """
    keyed = readings(spark, root, ["temp"]).select(F.month("obs_date").alias("month"), "temp")
    return group_moments(keyed, ["month"], "temp").select(
        "month", "n", F.col("mean").alias("mean_temp"), F.col("median").alias("median_temp"),
        F.col("stddev").alias("stddev_temp"), F.col("mode").alias("mode_temp"),
    )


def monthly_temperature_median_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median per station-month: a bounded-memory quantile sketch per group.

    The rank error is at most ``n / accuracy``; the count is exact.
    """
    keyed = readings(spark, root, ["temp"]).select("station", "year", F.month("obs_date").alias("month"), "temp")
    return (
        keyed.filter(F.col("temp").isNotNull())
        .groupBy("station", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("temp", 0.5, accuracy).alias("approx_median"))
    )


def coldest_days_of(clean: DataFrame, k: int = 10) -> DataFrame:
    eligible = clean.filter(
        F.col("temp").isNotNull() & F.col("wdsp").isNotNull() & (F.col("temp") < 50) & (F.col("wdsp") > 3) & (F.col("wdsp") != F.lit(WIND_SENTINEL))
    ).select("station", "obs_date", wind_chill(F.col("temp"), F.col("wdsp")).alias("wind_chill"))
    ranked = top_k_per_group(eligible, ["station"], [F.col("wind_chill"), F.col("obs_date")], k)
    return ranked.select("station", "rank", "obs_date", F.date_format("obs_date", "yyyy-MM-dd").alias("day_text"), "wind_chill")


def coldest_days(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per station, the ``k`` days with the lowest wind chill among cold (< 50 F), windy (> 3) days."""
    return coldest_days_of(readings(spark, root, ["temp", "wdsp"]), k)


def coldest_days_global(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` lowest wind-chill station-days over all stations (ties by date, then station).

    A distributed top-k: each task keeps its own ``k`` best before the final merge.
    """
    clean = readings(spark, root, ["temp", "wdsp"])
    eligible = clean.filter(
        F.col("temp").isNotNull() & F.col("wdsp").isNotNull() & (F.col("temp") < 50) & (F.col("wdsp") > 3) & (F.col("wdsp") != F.lit(WIND_SENTINEL))
    ).select("station", "obs_date", wind_chill(F.col("temp"), F.col("wdsp")).alias("wind_chill"))
    top = eligible.orderBy("wind_chill", "obs_date", "station").limit(k)
    # At most k rows remain; numbering them needs no partitioning.
    w = Window.orderBy("wind_chill", "obs_date", "station")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "station", "obs_date", F.date_format("obs_date", "yyyy-MM-dd").alias("day_text"), "wind_chill")


def seasonal_max_trend_of(clean: DataFrame, months: tuple[int, ...] = (11, 12), first_day: int = 305, last_day: int = 365) -> DataFrame:
    train = clean.filter(F.month("obs_date").isin(*months) & F.col("max_temp").isNotNull()).select(
        "station", "max_temp", F.dayofyear("obs_date").alias("day_of_year")
    )
    fits = line_fit(train, ["station"], "max_temp", "day_of_year")
    days = fits.withColumn("day_of_year", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
    return days.select(
        "station",
        F.col("day_of_year").cast("int").alias("day_of_year"),
        (F.col("intercept") + F.col("slope") * F.col("day_of_year")).alias("predicted_max"),
        F.col("n").alias("n_train"),
    )


def seasonal_max_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per station, a straight line of daily maximum on day of year over Nov-Dec, read at days 305-365."""
    return seasonal_max_trend_of(readings(spark, root, ["max_temp"]))


def peak_snowfall_day(spark: SparkSession, root: str) -> DataFrame:
    """For each year the station-day with the most snow; ties to the earliest day, then smallest station.

    Repeats need no removal: the pick is the same however often a row occurs.
    """
    raw = read_table(spark, root, "weather_daily").filter(F.col("snowfall").isNotNull())
    keyed = raw.select(F.year("obs_date").alias("year"), "station", "obs_date", "snowfall")
    return group_peak(keyed, ["year"], ["station", "obs_date", "snowfall"], [-F.col("snowfall"), F.col("obs_date"), F.col("station")])


def station_monthly_max_snowfall(spark: SparkSession, root: str) -> DataFrame:
    """Largest daily snowfall and number of reporting days per station-month."""
    raw = read_table(spark, root, "weather_daily").filter(F.col("snowfall").isNotNull())
    return raw.groupBy("station", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        F.max("snowfall").alias("max_snowfall"), F.count_distinct("obs_date").alias("days_reported")
    )


# ---------------------------------------------------------------------------
# The same questions in DuckDB SQL over views named after the tables.

CLEAN_READINGS_SQL = """
SELECT DISTINCT station, obs_date, CAST(year(obs_date) AS INTEGER) AS year, temp, max_temp, wdsp, mxspd, gust,
       snowfall, source_file, loaded_at
FROM weather_daily
WHERE max_temp IS DISTINCT FROM 9999.9 AND mxspd IS DISTINCT FROM 999.9
"""

WEATHER_SENTINEL_CLEAN_SQL = CLEAN_READINGS_SQL

GUST_MISSING_RATE_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT station, year, count(*) AS readings,
       count(*) FILTER (WHERE gust = 999.9) AS missing_gust,
       100.0 * count(*) FILTER (WHERE gust = 999.9) / count(*) AS pct_missing
FROM clean GROUP BY station, year
"""

MONTHLY_TEMPERATURE_STATS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
t AS (SELECT station, year, CAST(month(obs_date) AS INTEGER) AS month, temp FROM clean WHERE temp IS NOT NULL),
freq AS (SELECT station, year, month, temp, count(*) AS c FROM t GROUP BY ALL),
modes AS (SELECT station, year, month, temp AS mode_temp FROM (
  SELECT *, row_number() OVER (PARTITION BY station, year, month ORDER BY c DESC, temp) AS rn FROM freq) WHERE rn = 1),
agg AS (SELECT station, year, month, count(*) AS n, avg(temp) AS mean_temp, quantile_disc(temp, 0.5) AS median_temp,
               stddev_samp(temp) AS stddev_temp FROM t GROUP BY ALL)
SELECT agg.*, modes.mode_temp FROM agg JOIN modes USING (station, year, month)
"""

COLDEST_DAYS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
chill AS (
  SELECT station, obs_date,
         round(35.74 + 0.6215 * temp - 35.75 * pow(wdsp, 0.16) + 0.4275 * temp * pow(wdsp, 0.16), 2) AS wind_chill
  FROM clean WHERE temp < 50 AND wdsp > 3 AND wdsp <> 999.9),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY wind_chill, obs_date) AS rank FROM chill)
SELECT station, CAST(rank AS INTEGER) AS rank, obs_date, strftime(obs_date, '%Y-%m-%d') AS day_text, wind_chill
FROM ranked WHERE rank <= 10
"""

SEASONAL_MAX_TREND_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
fit AS (
  SELECT station, regr_slope(max_temp, dayofyear(obs_date)) AS b, regr_intercept(max_temp, dayofyear(obs_date)) AS a,
         regr_sxx(max_temp, dayofyear(obs_date)) AS sxx, count(*) AS n
  FROM clean WHERE month(obs_date) IN (11, 12) AND max_temp IS NOT NULL GROUP BY station)
SELECT station, CAST(d AS INTEGER) AS day_of_year, a + b * d AS predicted_max, n AS n_train
FROM fit, range(305, 366) AS r(d) WHERE sxx > 0
"""

PEAK_SNOWFALL_DAY_SQL = """
WITH r AS (
  SELECT CAST(year(obs_date) AS INTEGER) AS year, station, obs_date, snowfall,
         row_number() OVER (PARTITION BY year(obs_date) ORDER BY snowfall DESC, obs_date, station) AS rn
  FROM weather_daily WHERE snowfall IS NOT NULL)
SELECT year, station, obs_date, snowfall FROM r WHERE rn = 1
"""

STATION_MONTHLY_MAX_SNOWFALL_SQL = """
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       max(snowfall) AS max_snowfall, count(DISTINCT obs_date) AS days_reported
FROM weather_daily WHERE snowfall IS NOT NULL GROUP BY ALL
"""


def write_clean_readings(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the cleaned readings partitioned by year and station, replacing earlier output.

    Reading back uses the written schema, so partition values are not re-inferred and
    station ids keep their leading zeros.
    """
    from kestrel.sources.files import write_partitioned

    clean = weather_sentinel_clean(spark, root)
    write_partitioned(clean, out, ["year", "station"], fmt="parquet")
    return spark.read.schema(clean.schema).parquet(out).select(*WEATHER_COLUMNS)

COLDEST_DAYS_GLOBAL_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
chill AS (
  SELECT station, obs_date,
         round(35.74 + 0.6215 * temp - 35.75 * pow(wdsp, 0.16) + 0.4275 * temp * pow(wdsp, 0.16), 2) AS wind_chill
  FROM clean WHERE temp < 50 AND wdsp > 3 AND wdsp <> 999.9),
ranked AS (SELECT *, row_number() OVER (ORDER BY wind_chill, obs_date, station) AS rank FROM chill)
SELECT CAST(rank AS INTEGER) AS rank, station, obs_date, strftime(obs_date, '%Y-%m-%d') AS day_text, wind_chill
FROM ranked WHERE rank <= 10
"""

MONTHLY_TEMPERATURE_POOLED_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
t AS (SELECT CAST(month(obs_date) AS INTEGER) AS month, temp FROM clean WHERE temp IS NOT NULL),
freq AS (SELECT month, temp, count(*) AS c FROM t GROUP BY ALL),
modes AS (SELECT month, temp AS mode_temp FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY c DESC, temp) AS rn FROM freq) WHERE rn = 1),
agg AS (SELECT month, count(*) AS n, avg(temp) AS mean_temp, quantile_disc(temp, 0.5) AS median_temp,
               stddev_samp(temp) AS stddev_temp FROM t GROUP BY month)
SELECT agg.*, modes.mode_temp FROM agg JOIN modes USING (month)
"""
