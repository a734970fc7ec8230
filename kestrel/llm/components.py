"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpoint_dir


# Links that one task contracts at a time.
TASK_LINKS = 1_000_000


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by links from each node to the smallest node it reaches there."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def stars() -> pa.RecordBatch:
        pairs = [(x, root(x)) for x in parent]
        pairs = [(x, r) for x, r in pairs if x != r]
        return pa.record_batch({"u": pa.array([x for x, _ in pairs], pa.int64()), "v": pa.array([r for _, r in pairs], pa.int64())})

    for batch in batches:
        for u, v in zip(batch["u"].to_pylist(), batch["v"].to_pylist(), strict=True):
            a, b = root(u), root(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if len(parent) > 2 * TASK_LINKS:  # a partition of any size fits; the stars so far are links like others
            yield stars()
            parent.clear()
    yield stars()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Return (id, root) for every node of the links (a, b), root being the smallest node of its component.

    Nodes without links are absent, as are links with a null end.  Every round is
    aggregated and joined by node, so no component is ever gathered in one place.
    The links should be stored, as they are read twice.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    tasks = edges.count() // TASK_LINKS + 1
    edges = edges.coalesce(tasks).mapInArrow(_forest, "u long, v long").checkpoint()
    while tasks > 1:
        # Done when every node has one link, and no node linked to has a link of its own.
        nodes = edges.select("u", F.lit(1).alias("out"), F.lit(0).alias("into")).union(edges.select("v", F.lit(0), F.lit(1)))
        open_ = nodes.groupBy("u").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out > 1 OR (out = 1 AND into = 1)")
        if open_.isEmpty():
            break
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
