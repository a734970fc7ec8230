"""Grouped statistics: moments, medians, modes, peaks, straight-line fits, histograms."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_median(col: str) -> Column:
    """Exact lower median: the smallest value with at least half of the values at or below it."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")


def group_moments(df: DataFrame, keys: list[str], col: str, *, exact_median: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, median, sample standard deviation and mode of ``col`` per group.

    One hash aggregation: every statistic is computed in the same pass after the
    single shuffle on the group keys.  The mode breaks ties toward the smallest value.
    """
    median = lower_median(col) if exact_median else F.percentile_approx(col, 0.5, accuracy)
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(col).alias("mean"),
            median.alias("median"),
            F.stddev_samp(col).alias("stddev"),
            F.mode(col, deterministic=True).alias("mode"),
        )
    )


def group_peak(df: DataFrame, keys: list[str], value_cols: list[str], order: list[Column]) -> DataFrame:
    """The row that sorts first by ``order`` within each group, as one combinable aggregate.

    ``min_by`` on a struct merges partial results map-side, so a hot group costs one
    row per map task in the shuffle instead of all of its rows.
    """
    picked = F.min_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*order)).alias("_peak")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_peak.{c}").alias(c) for c in value_cols])


def line_fit(df: DataFrame, keys: list[str], y: str, x: str) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` per group.

    Only groups with at least two distinct ``x`` values (positive spread) get a row.
    """
    return (
        df.filter(F.col(y).isNotNull() & F.col(x).isNotNull())
        .groupBy(*keys)
        .agg(
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            F.regr_sxx(y, x).alias("_sxx"),
            F.count(F.lit(1)).alias("n"),
        )
        .filter(F.col("_sxx") > 0)
        .drop("_sxx")
    )


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max of each column, one row per column, typed."""
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def equal_width_histogram(values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the minimum and maximum.

    Bins are left-closed; the last also holds the maximum.  When every value is equal
    all fall in bin 1 and the width is 0.  Min, max and count come back as three
    scalars; the counting is one partial aggregation over the values.
    """
    stats = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    spark = values.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if stats["lo"] is None:
        return all_bins.select(
            "bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("count")
        )
    lo, hi = float(stats["lo"]), float(stats["hi"])
    width = (hi - lo) / bins
    x = F.col(col).cast("double")
    if width == 0:
        b = F.lit(1)
    else:
        b = F.least(F.floor((x - F.lit(lo)) * bins / F.lit(hi - lo)).cast("int") + 1, F.lit(bins))
    counts = values.filter(F.col(col).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def gaussian_kde(values: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min - 3h to max + 3h.

    Bandwidth ``h = stddev * n^(-1/5)``.  Values are first reduced to (value, count)
    pairs, then each pair adds its kernel to every grid point; the per-point sums are
    a partial aggregation, so no task ever holds the whole column.
    """
    x = F.col(col).cast("double")
    st = values.filter(F.col(col).isNotNull()).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(x).alias("sd"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    spark = values.sparkSession
    schema = "point int, value double, density double"
    n, sd = st["n"], st["sd"]
    if not n or sd is None or sd == 0 or math.isnan(sd):
        return spark.createDataFrame([], schema)
    h = sd * n ** (-0.2)
    start, stop = st["lo"] - 3 * h, st["hi"] + 3 * h
    step = (stop - start) / (points - 1)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    pairs = values.filter(F.col(col).isNotNull()).groupBy(x.alias("x")).agg(F.count(F.lit(1)).alias("c"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = pairs.select(
        F.posexplode(
            F.transform(
                grid,
                lambda g: F.col("c") * F.exp(-F.pow(((F.lit(start) + g * F.lit(step)) - F.col("x")) / F.lit(h), 2) / 2),
            )
        ).alias("point", "k")
    )
    return (
        contrib.groupBy("point")
        .agg(F.sum("k").alias("k"))
        .select(
            F.col("point").cast("int").alias("point"),
            (F.lit(start) + F.col("point") * F.lit(step)).alias("value"),
            (F.col("k") * F.lit(norm)).alias("density"),
        )
    )
