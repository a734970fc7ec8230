"""Evaluation of predictions: accuracy, confusion counts, per-class report, ROC AUC, regression error.

All are aggregations over the scored rows; only the final handful of numbers is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label: str, pred: str) -> DataFrame:
    """One row: n, correct and correct / n (NULL when there are no rows)."""
    correct = F.count_if(F.col(label) == F.col(pred))
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        correct.alias("correct"),
        F.try_divide(correct.cast("double"), F.count(F.lit(1)).cast("double")).alias("accuracy"),
    )


def confusion_counts(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Rows per observed (label, prediction) pair."""
    return df.groupBy(F.col(label).alias("label"), F.col(pred).alias("prediction")).agg(F.count(F.lit(1)).alias("count"))


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted averages.

    Built from the confusion counts, which hold at most classes^2 rows, so every step
    after the first aggregation is tiny.  A zero denominator gives 0.
    """
    cm = confusion_counts(df, label, pred)
    by_label = cm.groupBy(F.col("label").alias("c")).agg(F.sum("count").alias("support"))
    by_pred = cm.groupBy(F.col("prediction").alias("c")).agg(F.sum("count").alias("predicted"))
    tp = cm.filter(F.col("label") == F.col("prediction")).select(F.col("label").alias("c"), F.col("count").alias("tp"))
    per = (
        by_label.join(by_pred, "c", "full")
        .join(tp, "c", "left")
        .select(
            F.col("c").cast("string").alias("class"),
            F.coalesce("tp", F.lit(0)).cast("double").alias("tp"),
            F.coalesce("support", F.lit(0)).alias("support"),
            F.coalesce("predicted", F.lit(0)).alias("predicted"),
        )
    )
    per = per.select(
        "class",
        F.coalesce(F.try_divide(F.col("tp"), F.col("predicted").cast("double")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("support").cast("double")), F.lit(0.0)).alias("recall"),
        F.col("support").cast("long").alias("support"),
    )
    per = per.withColumn(
        "f1",
        F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)),
    ).select("class", "precision", "recall", "f1", "support")
    total = F.sum("support")

    def wavg(c: str):
        return F.coalesce(F.try_divide(F.sum(F.col(c) * F.col("support")), total.cast("double")), F.lit(0.0))

    macro = per.agg(
        F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.cast("long").alias("support")
    )
    weighted = per.agg(
        F.lit("weighted avg").alias("class"), wavg("precision").alias("precision"), wavg("recall").alias("recall"), wavg("f1").alias("f1"), total.cast("long").alias("support")
    )
    return per.unionByName(macro.filter(F.col("support") > 0)).unionByName(weighted.filter(F.col("support") > 0))


def roc_auc(df: DataFrame, label: str, score: str, buckets: int = 256) -> DataFrame:
    """Exact area under the ROC curve, tied scores counting one half.

    AUC = sum over distinct scores s of pos(s) * (negatives below s + neg(s) / 2) / (P N).
    Rows first collapse to one row per distinct score.  The running count of negatives
    below each score is computed in ``buckets`` score ranges (cut at approximate
    quantiles): a small table of per-range totals gives each range its offset, and a
    window inside each range adds the rest, so no single task sees every score.
    """
    hist = (
        df.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull())
        .groupBy(F.col(score).cast("double").alias("s"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    )
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(hist.approxQuantile("s", probs, 0.001))) if buckets > 1 else []
    bound_arr = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    hist = hist.withColumn("b", F.size(F.filter(bound_arr, lambda x: x < F.col("s"))))
    offsets = (
        hist.groupBy("b")
        .agg(F.sum("neg").alias("bneg"))
        .withColumn("off", F.coalesce(F.sum("bneg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select("b", "off")
    )
    within = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    scored = hist.withColumn("below", F.coalesce(F.sum("neg").over(within), F.lit(0))).join(F.broadcast(offsets), "b")
    agg = scored.agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("below") + F.col("off") + F.col("neg") / 2.0)).alias("num"),
    )
    return agg.select(
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("num") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"),
    )


def regression_error(df: DataFrame, label: str, pred: str, keys: list[str] | None = None) -> DataFrame:
    """n, mean squared error and its root, overall or per group."""
    err2 = F.pow(F.col(label) - F.col(pred), 2)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(err2).alias("mse")]
    out = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return out.withColumn("rmse", F.sqrt("mse"))


def scalar_metrics(df: DataFrame) -> dict:
    """The single row of a metrics DataFrame as a dict (a handful of numbers)."""
    row = df.first()
    return row.asDict() if row else {}
