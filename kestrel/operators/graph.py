"""Graph measures over an edge table ``(src, dst)``: vertices, degrees and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpoint_dir


def degrees(edges: DataFrame) -> DataFrame:
    """In- and out-degree of every vertex that ends or starts an edge (edges distinct)."""
    out_deg = edges.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edges.groupBy(F.col("dst").alias("vertex")).agg(F.count(F.lit(1)).alias("in_degree"))
    return out_deg.join(in_deg, "vertex", "full").select(
        "vertex", F.coalesce("in_degree", F.lit(0)).alias("in_degree"), F.coalesce("out_degree", F.lit(0)).alias("out_degree")
    )


def degree_centrality(edges: DataFrame) -> DataFrame:
    """(in-degree + out-degree) / (V - 1); NULL when the graph has a single vertex."""
    deg = degrees(edges)
    v = deg.count()
    denom = F.lit(float(v - 1)) if v > 1 else F.lit(None).cast("double")
    return deg.withColumn("degree_centrality", (F.col("in_degree") + F.col("out_degree")) / denom)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_iter: int = 100, weight: str | None = None) -> DataFrame:
    """PageRank summing to 1; the rank of dead ends is spread over all vertices.

    ``r(v) = (1 - d) / V + d * (sum over u->v of r(u) * w(u, v) / out(u) + D / V)`` with D the
    rank held by vertices without out-edges.  Edges weigh the same, or as much as the positive
    column ``weight`` says.

    All vertices get the same share of D, so it only scales the ranks: the rounds solve
    ``y(v) = 1 + d * inflow(v)`` and ``r = y / sum(y)``.  In a graph of two sides the first round
    is exact and the second confirms it.  Ranks are checkpointed every round, because a round
    reads the ones before it twice and the plan would double.  Stops when the summed absolute
    change of the ranks is below ``tol`` or after ``max_iter`` rounds.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    if weight:
        e = edges.groupBy("src", "dst").agg(F.sum(weight).cast("double").alias("w"))
    else:
        e = edges.select("src", "dst").distinct().withColumn("w", F.lit(1.0))
    e = e.persist()
    ends = F.array(F.struct(F.col("src").alias("vertex"), F.col("w").alias("out")), F.struct(F.col("dst").alias("vertex"), F.lit(0.0).alias("out")))
    ranks = e.select(F.inline(ends)).groupBy("vertex").agg(F.sum("out").alias("out")).withColumn("y", F.lit(1.0)).checkpoint()
    total = None
    for _ in range(max_iter):
        shares = ranks.filter(F.col("out") > 0).select(F.col("vertex").alias("src"), (F.col("y") / F.col("out")).alias("share"))
        inflow = e.join(shares, "src").groupBy(F.col("dst").alias("vertex")).agg(F.sum(F.col("share") * F.col("w")).alias("inflow"))
        new = ranks.join(inflow, "vertex", "left").select(
            "vertex", "out", F.col("y").alias("prev"), (F.lit(1.0) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("y")
        ).checkpoint()
        total, change = new.agg(F.sum("y"), F.sum(F.abs(F.col("y") - F.col("prev")))).first()
        ranks = new.drop("prev")
        # Scaling to a sum of 1 can at most double the change.
        if total is None or 2 * change < tol * total:
            break
    e.unpersist()
    return ranks.select("vertex", (F.col("y") / F.lit(total)).cast("double").alias("pagerank"))
