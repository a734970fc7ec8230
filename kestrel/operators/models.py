"""Model fitting on MLlib: feature vectors, linear and logistic models, trees, k-means, PCA."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class FitResult:
    """Scored rows, the fitted model and its evaluation.

    ``evaluate`` runs only when ``metrics`` is first read, so a job that just needs
    the scored rows never pays for the report.
    """

    predictions: DataFrame
    model: object = None
    evaluate: Callable[[], dict] | None = None
    _metrics: dict | None = field(default=None, repr=False)

    @property
    def metrics(self) -> dict:
        if self._metrics is None:
            self._metrics = self.evaluate() if self.evaluate else {}
        return self._metrics


def fit_cached(estimator, train: DataFrame):
    """Fit on a training frame kept in memory (spilling to disk) only for the fit's passes."""
    train = train.persist()
    try:
        return estimator.fit(train)
    finally:
        train.unpersist()


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="error").transform(df)


def array_features(df: DataFrame, col: str, out: str = "features") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(col)))


def fit_linear(train: DataFrame, label: str, reg: float = 0.0, features: str = "features", **kw) -> object:
    lr = LinearRegression(featuresCol=features, labelCol=label, regParam=reg, elasticNetParam=0.0, fitIntercept=True, **kw)
    return fit_cached(lr, train)


def linear_expression(coefficients, intercept: float, cols: list[Column]) -> Column:
    """A fitted linear model as a plain column expression (stays in generated code)."""
    expr = F.lit(float(intercept))
    for c, w in zip(cols, coefficients):
        expr = expr + F.lit(float(w)) * c
    return expr


def principal_axes(cov: np.ndarray, k: int) -> np.ndarray:
    """Leading ``k`` unit eigenvectors of a covariance matrix (columns), largest loading positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    axes = vecs[:, order]
    for j in range(axes.shape[1]):
        if axes[np.argmax(np.abs(axes[:, j])), j] < 0:
            axes[:, j] = -axes[:, j]
    return axes


def covariance_matrix(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Sample covariance of the columns from one aggregation pass."""
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"{a}__{b}"))
    row = df.agg(*aggs).first()
    m = np.zeros((len(cols), len(cols)))
    for i, a in enumerate(cols):
        for j, b in enumerate(cols[i:], start=i):
            v = row[f"{a}__{b}"]
            m[i, j] = m[j, i] = 0.0 if v is None else float(v)
    return m
