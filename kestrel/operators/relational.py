"""Projection, renaming, casting, unions and lookups."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, mapping: Mapping[str, str] | None = None, drop: tuple[str, ...] = ()) -> DataFrame:
    """Select and rename (``{old: new}``), or keep everything but ``drop``."""
    if mapping:
        return df.select(*[F.col(f"`{old}`").alias(new) for old, new in mapping.items()])
    return df.drop(*drop)


def sanitize_names(df: DataFrame, label_last: bool = False) -> DataFrame:
    """Dots and white space in column names become ``_``; optionally the last column becomes ``label``."""
    names = [re.sub(r"[.\s]+", "_", c) for c in df.columns]
    if label_last and names:
        names[-1] = "label"
    if len(set(names)) != len(names):
        raise ValueError(f"renaming would make duplicate columns: {names}")
    return df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns; a floating-point id cast to string goes through long so ``10.0`` becomes ``10``."""
    out = df
    for col, typ in types.items():
        c = F.col(col)
        if typ == "string" and dict(df.dtypes).get(col) in ("double", "float"):
            c = c.cast("long")
        out = out.withColumn(col, c.cast(typ) if strict else c.try_cast(typ))
    return out


def tagged_union(frames: Mapping[str, DataFrame], tag: str = "origin") -> DataFrame:
    """UNION ALL of frames with the same columns, each row tagged with its frame's name."""
    tagged = [df.select(F.lit(name).alias(tag), *df.columns) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def vector_columns(df: DataFrame, col: str, names: list[str]) -> DataFrame:
    """Components of an MLlib vector column as ordinary double columns."""
    arr = vector_to_array(F.col(col))
    return df.select(*[c for c in df.columns if c != col], *[arr[i].alias(n) for i, n in enumerate(names)])


def attach(rows: DataFrame, metrics: DataFrame, key: str) -> DataFrame:
    """Left-join per-key measures onto every row (AQE picks broadcast when the measures are small)."""
    return rows.join(metrics, key, "left")
