"""Similar entries of a whole table of vectors.

Input ``embeddings``: one row per ``vec_id`` with its vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.nearest import nearest_by_cosine
from kestrel.sources.tables import read_table


def nearest_vectors(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most similar other entries of every entry, over the whole table.

    Entries without a vector, or with a missing or non-finite number in it, take no part.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = read_table(spark, root, "embeddings").where(finite).select(F.col("vec_id").alias("id"), vector.alias("vector"))
    return nearest_by_cosine(rows, k).select(F.col("id").alias("vec_id"), "rank", F.col("other").alias("other_id"), "cosine")
