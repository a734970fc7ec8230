"""Whitening of embeddings on exact integer statistics.

Entries are rounded down to 64ths and become integers.  The scatter of the different vectors is counted on bit
planes: per dimension, each bit of the shifted integers is packed over many rows into machine words.  The number
of bits that two planes share, weighted by the values of both bits, adds up to the exact sum of products of two
dimensions.  Sums are centred as integers; only the eigenvalue problem is one of floating point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

SCALE = 64
SHIFT = 1_000_000
# Integers beyond this count as this, so that all fit 64 bits after the shift.
LARGEST = 2**62
# Rows whose bits are packed together; their planes stay in the processor's cache.
BLOCK = 8192
COMPONENTS = 16
# Sums are added up in Spark in two parts, the lower of this many bits, as they may have more than 38 digits.
LOW = 60


@dataclass(frozen=True)
class Whitening:
    """Statistics of n different integer vectors, and the axes on which they vary."""

    n: int
    sums: list[int]  # per dimension
    spread: int  # largest difference between two values of a dimension
    axes: np.ndarray  # one column of length 1 per component
    variances: np.ndarray  # per component, falling
    explained: np.ndarray  # share in the total variance
    identity_error: float  # largest entry of the whitened covariance less the identity


def usable(vector: str) -> Column:
    """True for a vector without null or non-finite entries."""
    return F.col(vector).isNotNull() & ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows.  Shorter vectors count as ending in zeros; longer ones end at the width."""
    starts = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
    place = np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts))
    entries = np.zeros((len(vectors), width))
    entries[np.arange(width) < np.diff(starts)[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)[place < width]
    return np.clip(np.floor(SCALE * entries), -LARGEST, LARGEST).astype(np.int64) + SHIFT


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Least and largest integer of each dimension in a batch, and the number of vectors there."""
    for batch in batches:
        if batch.num_rows:
            x = _integers(batch.column(0), max(1, int(np.diff(batch.column(0).offsets.to_numpy()).max())))
            found = {"dimension": np.arange(x.shape[1]), "least": x.min(axis=0), "most": x.max(axis=0), "vectors": np.full(x.shape[1], len(x))}
            yield pa.record_batch({k: pa.array(v, pa.int64()) for k, v in found.items()})


def _keys(least: np.ndarray, size: int) -> Callable:
    """Vectors as strings of unsigned integers above the least, in as few bytes as the range needs."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = (_integers(batch.column(0), len(least)) - least).astype(f"<u{size}")
            yield pa.record_batch({"key": pa.array([row.tobytes() for row in above], pa.binary())})

    return keys


def _scatter(bits: np.ndarray, size: int) -> Callable:
    """Sums of products (a, b, high, low) of every two dimensions over the rows of a task.

    One more dimension, the last, is 1 in every row; its products are the plain sums and the number of rows.
    """
    dimensions = [np.flatnonzero(bits > b) for b in range(bits.max(initial=0))]
    of = np.concatenate([*dimensions, [len(bits)]]).astype(int)
    value = np.array([1 << b for b, d in enumerate(dimensions) for _ in d] + [1], object)
    order = np.argsort(of, kind="stable")
    starts = np.flatnonzero(np.diff(of[order], prepend=-1))

    def planes(rows: np.ndarray) -> np.ndarray:
        packed = np.zeros((len(of), BLOCK // 8), np.uint8)
        at, columns = 0, np.ascontiguousarray(rows.T)
        for b, d in enumerate(dimensions):
            found = np.packbits((columns[d] >> np.array(b, columns.dtype)) & np.array(1, columns.dtype) != 0, axis=1)
            packed[at: at + len(d), : found.shape[1]] = found
            at += len(d)
        packed[at, : -(-len(rows) // 8)] = np.packbits(np.ones(len(rows), bool))
        return packed.view(np.uint64)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = np.zeros((len(of), len(of)), np.int64)
        waiting, count = [], 0

        def add() -> None:
            words = planes(np.frombuffer(b"".join(waiting), f"<u{size}").reshape(count, len(bits)))
            for i in range(len(of)):
                shared[i, i:] += np.bitwise_count(words[i:] & words[i]).sum(axis=1, dtype=np.int64)

        for batch in batches:
            for key in batch["key"].to_pylist():
                waiting.append(key)
                count += 1
                if count == BLOCK:
                    add()
                    waiting, count = [], 0
        if count:
            add()
        whole = (shared + np.triu(shared, 1).T).astype(object) * value[:, None] * value
        sums = np.add.reduceat(np.add.reduceat(whole[order][:, order], starts, axis=0), starts, axis=1)
        found = [(int(of[order][starts[i]]), int(of[order][starts[j]]), sums[i, j]) for i in range(len(starts)) for j in range(i, len(starts))]
        yield pa.record_batch({
            "a": pa.array([a for a, _, _ in found], pa.int32()), "b": pa.array([b for _, b, _ in found], pa.int32()),
            "high": pa.array([Decimal(s >> LOW) for *_, s in found], pa.decimal128(38, 0)),
            "low": pa.array([Decimal(s & (1 << LOW) - 1) for *_, s in found], pa.decimal128(38, 0)),
        })

    return scatter


def fit(vectors: DataFrame, vector: str = "embedding") -> Whitening:
    """Learn the whitening of a column of vectors, each different integer vector counting once.

    Only statistics per dimension, or per pair of dimensions, come to the driver.  Unusable vectors are left out.
    Axes without variance, beyond rounding, are no components; a table without two different vectors has none.
    """
    rows = vectors.where(usable(vector)).select(vector)
    ranges = rows.mapInArrow(_ranges, "dimension long, least long, most long, vectors long").groupBy("dimension")
    ranges = ranges.agg(F.min("least"), F.max("most"), F.sum("vectors")).orderBy("dimension").collect()
    if not ranges:
        return Whitening(0, [], 0, np.empty((0, 0)), np.empty(0), np.empty(0), 0.0)
    # A dimension that some batches lack is zero there.
    lacking = [r[3] < ranges[0][3] for r in ranges]
    least = np.array([min(r[1], SHIFT) if no else r[1] for r, no in zip(ranges, lacking, strict=True)], np.int64)
    most = [max(r[2], SHIFT) if no else r[2] for r, no in zip(ranges, lacking, strict=True)]
    bits = np.array([(m - int(a)).bit_length() for a, m in zip(least, most, strict=True)])
    size = next(s for s in (1, 2, 4, 8) if 8 * s >= bits.max())
    keys = rows.mapInArrow(_keys(least, size), "key binary").distinct()
    parts = keys.mapInArrow(_scatter(bits, size), "a int, b int, high decimal(38,0), low decimal(38,0)")
    width = len(bits)
    products = np.zeros((width + 1, width + 1), object)
    for a, b, high, low in parts.groupBy("a", "b").agg(F.sum("high"), F.sum("low")).collect():
        products[a, b] = products[b, a] = (int(high) << LOW) + int(low)
    n, above = products[width, width], products[width, :width]
    # n times the sum of products less the product of sums: the covariance times n squared, in integers.
    centred = n * products[:width, :width] - np.outer(above, above)
    covariance = (centred / (n * n)).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:COMPONENTS], axes[:, ::-1][:, :COMPONENTS]
    real = variances > width * np.finfo(float).eps * variances[0]
    variances, axes = variances[real], axes[:, real]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    scaled = axes / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(variances))).max(initial=0.0)
    sums = [int(s) + n * int(a) for s, a in zip(above, least, strict=True)]
    spread = max(m - int(a) for a, m in zip(least, most, strict=True))
    return Whitening(n, sums, spread, axes, variances, variances / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def with_whitened(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Add ``whitened`` (one number per component) and ``deviation`` to every row with a usable vector.

    The deviation is the squared distance from the mean, times n squared, in integers; null if that takes more
    than 38 digits.  Rows without a usable vector are left out.  Repeated rows stay, other columns too, but for
    two of these names.
    """
    width = len(model.sums)
    small = max(width * (model.n * model.spread) ** 2, max(map(abs, model.sums), default=0) + model.n * model.spread) < 2**63
    sums = np.array(model.sums, np.int64 if small else object)
    scaled = model.axes / np.sqrt(model.variances)

    def whiten(column: pa.Array) -> pa.Array:
        centred = _integers(column, width).astype(sums.dtype) * model.n - sums
        squares = [Decimal(int(s)) if s < 10**38 else None for s in (centred * centred).sum(axis=1)]
        values = (centred / model.n).astype(float) @ scaled
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), values.ravel())
        return pa.StructArray.from_arrays([pa.array(squares, pa.decimal128(38, 0)), lists], names=["deviation", "whitened"])

    whiten.__annotations__ = {"column": pa.Array, "return": pa.Array}
    added = F.arrow_udf(whiten, "deviation decimal(38,0), whitened array<double>")(vector)
    rows = vectors.where(usable(vector)).withColumn("whitened", added)
    return rows.withColumn("deviation", F.col("whitened.deviation")).withColumn("whitened", F.col("whitened.whitened"))


def whitened_components(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on up to 16 whitened components, one row each, with the statistics of the fit."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    model = fit(vectors)
    rows = with_whitened(vectors, model).select("vec_id", F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(x)) for x in model.explained]) if len(model.explained) else F.array(F.lit(0.0))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
