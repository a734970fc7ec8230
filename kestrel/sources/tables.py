"""Reading the landed Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Exact repeats once.

    With ``cols`` the projection comes first, which keeps the de-duplicating shuffle
    narrow; callers pass a projection only when it contains a column set that the
    table promises to identify a row (equal key means exact copy).
    """
    if cols:
        df = df.select(*cols)
    return df.dropDuplicates()
