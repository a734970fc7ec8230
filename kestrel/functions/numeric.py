"""Numeric expressions shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wind chill (degrees F, wind in knots as recorded): 35.74 + 0.6215 T - 35.75 V^0.16 + 0.4275 T V^0.16
WIND_CHILL_COEFFICIENTS = (35.74, 0.6215, 35.75, 0.4275, 0.16)


def wind_chill(temp: Column, wind: Column) -> Column:
    a, b, c, d, e = WIND_CHILL_COEFFICIENTS
    v = F.pow(wind, F.lit(e))
    return F.round(F.lit(a) + F.lit(b) * temp - F.lit(c) * v + F.lit(d) * temp * v, 2)


def band(value: Column, cuts: list[float], labels: list) -> Column:
    """Left-closed bands: ``labels[i]`` for ``cuts[i-1] <= value < cuts[i]``; NULL stays NULL."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one more label than cut")
    expr = F.when(value.isNull(), F.lit(None))
    for cut, label in zip(cuts, labels):
        expr = expr.when(value < F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two equal-length numeric arrays in double precision; 0 for a zero vector."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot / (na * nb))
