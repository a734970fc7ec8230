"""Row cleaning: sentinels, label normalisation, recoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.time import strip_ws


def drop_sentinels(df: DataFrame, sentinels: Mapping[str, float]) -> DataFrame:
    """Drop rows whose column equals its missing-value sentinel.

    The comparison is NULL-safe, so a NULL is never mistaken for a sentinel and the
    row stays.  Columns the frame does not have are ignored.
    """
    cond = F.lit(True)
    for col, value in sentinels.items():
        if col in df.columns:
            cond = cond & ~F.col(col).eqNullSafe(F.lit(value))
    return df.filter(cond)


def normalise_label(col: Column | str) -> Column:
    """Trim surrounding white space and lower-case a text label."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(strip_ws(c))


def encode_ordinal(label: Column, mapping: Mapping[str, int]) -> Column:
    """Map a normalised label to its code; unknown labels and NULL give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), normalise_label(label))


def recode(col: Column | str, mapping: Mapping, default: Column | None = None) -> Column:
    """Replace listed values; other values (or ``default``) pass through; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for k, v in mapping.items():
        expr = (F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v)))
    other = c if default is None else default
    return other if expr is None else expr.otherwise(other)
