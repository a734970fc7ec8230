"""Word vectors from neighbouring words, by random projection.

Each word stands for 64 random signs, the bits of its hash.  The vector of a word is the sum of the signs of all words
near it, which keeps words with like neighbours close.  Sums need neither a vocabulary nor rounds of training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 64
# Words on each side that count as neighbours.
REACH = 5
# Words whose signs are spread out at a time.
RUN_WORDS = 100_000


def _signs(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, SIZE).astype(np.int64) * 2 - 1


def _near(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int, last: int) -> np.ndarray:
    """Sums of the neighbours' signs for words first to last; texts start and end where the arrays say."""
    low, high = max(0, first - REACH), min(len(hashes), last + REACH)
    signs = _signs(hashes[low:high])
    total = np.concatenate([np.zeros((1, SIZE), np.int64), np.cumsum(signs, axis=0)])
    at = np.arange(first, last)
    left, right = np.maximum(at - REACH, starts[first:last]) - low, np.minimum(at + REACH + 1, ends[first:last]) - low
    return total[right] - total[left] - signs[at - low]


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of a run of texts: occurrences, hash and the sum of its neighbours' signs."""
    for batch in batches:
        offsets = batch["words"].offsets.to_numpy()
        sizes = np.diff(offsets)
        starts = np.repeat(offsets[:-1] - offsets[0], sizes)
        ends = starts + np.repeat(sizes, sizes)
        words = batch["words"].flatten()
        hashes = np.ascontiguousarray(batch["hashes"].flatten().to_numpy(zero_copy_only=False).astype(np.int64))
        for first in range(0, len(words), RUN_WORDS):
            last = min(first + RUN_WORDS, len(words))
            run = words.slice(first, last - first).dictionary_encode()
            codes = run.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            heads = np.flatnonzero(np.diff(codes[order], prepend=-1))
            near = np.add.reduceat(_near(hashes, starts, ends, first, last)[order], heads, axis=0)
            yield pa.record_batch({
                "word": run.dictionary.take(pa.array(codes[order][heads])), "hash": pa.array(hashes[first:last][order][heads]),
                "count": pa.array(np.diff(heads, append=len(order)).astype(np.int64)),
                "near": pa.FixedSizeListArray.from_arrays(pa.array(near.ravel()), SIZE).cast(pa.list_(pa.int64())),
            })


def context_vectors(texts: DataFrame, words: Column) -> DataFrame:
    """(word, count, vector of length 1) of every different word in the word lists of the texts.

    Neighbours are up to REACH words on each side in the same text.  A word that never has any gets its own signs.
    """
    found = texts.select(words.alias("words")).select("words", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    parts = found.mapInArrow(_sums, "word string, hash long, count long, near array<long>")
    total = parts.groupBy("word", "hash").agg(F.sum("count").alias("count"), *[F.sum(F.col("near")[i]).alias(f"n{i}") for i in range(SIZE)])
    near = F.array(*[F.col(f"n{i}").cast("double") for i in range(SIZE)])
    own = F.transform(F.sequence(F.lit(0), F.lit(SIZE - 1)), lambda i: F.expr("1D") - 2 * F.getbit("hash", i))
    total = total.select("word", "count", near.alias("near"), own.alias("own"))
    vector = F.when(F.exists("near", lambda x: x != 0), F.col("near")).otherwise(F.col("own"))
    total = total.select("word", "count", vector.alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    return total.select("word", "count", "vector", norm.alias("norm")).select("word", "count", F.transform("vector", lambda x: (x / F.col("norm")).cast("float")).alias("vector"))
