"""The best matches of every query vector among all items, in blocks, so that no table of all pairs exists."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_dir

# Items that executors hold at a time, and scores that a task works out at a time, in bytes.
ITEM_BYTES = 64 << 20
SCORE_BYTES = 64 << 20
# Items packed in one row on their way.
PACK_ROWS = 50_000
# Items whose scores are bounded together.
SLICE = 1024


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, PACK_ROWS):
            part = batch.slice(first, PACK_ROWS)
            yield pa.record_batch({"ids": [part["item"].to_numpy().tobytes()], "vectors": [_matrix(part["vector"]).tobytes()]})


def _slices(items: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Items by falling first entry, the place of each in order of ids, and the least and greatest entries of every SLICE of them."""
    order = np.argsort(-vectors[:, 0], kind="stable") if vectors.shape[1] else np.arange(len(items))
    starts = np.arange(0, len(items), SLICE)
    items, vectors = items[order], vectors[order]
    return items, vectors, np.argsort(items), np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts)


def _best(shared, k: int) -> Callable:
    """The k best items of one block for every query, ties by smaller item.

    The bounds of a slice's entries limit its scores, so a slice that can't reach a query's k best so far is passed over.
    """

    def best_of(queries: np.ndarray, skip: pa.Array, block: tuple) -> tuple[np.ndarray, np.ndarray]:
        items, vectors, by_id, low, high = block
        left = skip.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        owner = np.repeat(np.arange(len(queries)), pa.compute.fill_null(pa.compute.list_value_length(skip), 0).to_numpy(zero_copy_only=False))
        at = by_id[np.minimum(np.searchsorted(items, left, sorter=by_id), len(items) - 1)]
        at, owner = at[items[at] == left], owner[items[at] == left]
        order = np.argsort(at, kind="stable")
        at, owner = at[order], owner[order]
        most = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        most += 1e-9 * (1 + np.abs(queries) @ np.maximum(np.abs(low), np.abs(high)).T)  # sums are rounded
        found, scores = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
        for n, first in enumerate(range(0, len(items), SLICE)):
            open_ = np.flatnonzero(most[:, n] >= scores[:, -1])
            if not len(open_):
                continue
            new = queries[open_] @ vectors[first : first + SLICE].T
            here = slice(*np.searchsorted(at, (first, first + SLICE)))
            place = np.full(len(queries), -1)
            place[open_] = np.arange(len(open_))
            row, column = place[owner[here]], at[here] - first
            new[row[row >= 0], column[row >= 0]] = -np.inf
            for i, q in enumerate(open_):
                better = np.flatnonzero((new[i] >= scores[q, -1]) & (new[i] > -np.inf))
                if len(better) > k:
                    better = better[new[i, better] >= np.partition(new[i, better], -k)[-k]]
                if len(better):
                    both, names = np.append(scores[q], new[i, better]), np.append(found[q], items[first + better])
                    order = np.lexsort((names, -both))[:k]
                    scores[q], found[q] = both[order], names[order]
        return found, scores

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _slices(*shared.value)
        step = max(1, SCORE_BYTES // (8 * (SLICE + len(block[3]))))
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                found, scores = best_of(_matrix(part["vector"]), part["skip"], block)
                there = scores > -np.inf
                queries = np.repeat(part["query"].to_numpy(), there.sum(axis=1))
                yield pa.record_batch({"query": pa.array(queries), "item": pa.array(found[there]), "score": pa.array(scores[there])})

    return best


def best_matches(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The k items with the highest dot product for each query: (query, rank, item, score), ties by smaller item.

    ``queries`` has (query long, vector, skip: array of items that do not count), ``items`` (item long, vector); all vectors are of one
    length.  Items pass by in blocks of ITEM_BYTES; of each block only k items per query are kept.  Both tables are
    read once a block, so they should be stored.
    """
    spark = queries.sparkSession
    passes, waiting, size = [], [], 0

    def add_pass() -> None:
        ids = np.concatenate([np.frombuffer(r.ids, np.int64) for r in waiting])
        vectors = np.concatenate([np.frombuffer(r.vectors, np.float64) for r in waiting]).reshape(len(ids), -1)
        order = np.argsort(ids)
        shared = spark.sparkContext.broadcast((ids[order], vectors[order]))
        passes.append(queries.select("query", "vector", "skip").mapInArrow(_best(shared, k), "query long, item long, score double"))

    for row in items.select("item", "vector").mapInArrow(_packed, "ids binary, vectors binary").toLocalIterator():
        waiting.append(row)
        size += len(row.vectors)
        if size >= ITEM_BYTES:
            add_pass()
            waiting, size = [], 0
    if waiting:
        add_pass()
    if not passes:
        return spark.createDataFrame([], "query long, rank int, item long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "item")
    ranked = reduce(DataFrame.union, passes).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query", "rank", "item", "score")


def nearest_by_cosine(vectors: DataFrame, k: int) -> DataFrame:
    """The k most similar other rows of (id long, vector: array of double) by cosine: (id, rank, other, cosine).

    Ties go to the smaller id; a vector of zeros has cosine 0 with all.  Vectors are compared with those of their own length
    only.  Equal vectors are compared once: of their ids, only the k + 1 smallest can be among the best of any row.
    """
    checkpoint_dir(vectors.sparkSession)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    rows = vectors.select("id", "vector", norm.alias("norm"))
    rows = rows.select("id", F.when(F.col("norm") > 0, F.transform("vector", lambda x: x / F.col("norm"))).otherwise(F.col("vector")).alias("vector"))
    copies = rows.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("n") <= k + 1)
    different = copies.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("first", F.col("ids")[0]).checkpoint()

    lengths = [r.n for r in different.select(F.size("vector").alias("n")).distinct().collect()]
    found = []
    for n in lengths:
        same = different.where(F.size("vector") == n)
        queries = same.select(F.col("first").alias("query"), "vector", F.array().cast("array<bigint>").alias("skip"))
        found.append(best_matches(queries, same.select(F.col("first").alias("item"), "vector"), k + 1))
    if not found:
        return vectors.sparkSession.createDataFrame([], "id long, rank int, other long, cosine double")
    # Each vector found stands for its copies; of them all, the best k + 1 include the best k for any copy of the query.
    pairs = reduce(DataFrame.union, found).join(different.select(F.col("first").alias("item"), "ids"), "item").select("query", "score", F.explode("ids").alias("other"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "other")
    pairs = pairs.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    best = pairs.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "other", "score"))).alias("best"))
    listed = different.select("vector", F.col("first").alias("query")).join(best, "query").select("vector", "best")
    others = F.slice(F.filter("best", lambda b: b["other"] != F.col("id")), 1, k)
    return rows.join(listed, "vector").select("id", F.posexplode(others).alias("at", "b")).select(
        "id", (F.col("at") + 1).alias("rank"), F.col("b.other").alias("other"), F.col("b.score").alias("cosine"),
    )
