"""Vectorised word and shingle hashes of Arrow text columns, shared by the duplicate and overlap searches.

A word is a longest run of bytes other than space and tab to carriage return (``[^\\x20\\x09-\\x0D]+``).
Hashes are 64 bits wide and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts handed to Python at a time.  Whole texts are wide rows, and workers keep the room that a batch once took.
BATCH_ROWS = "1000"
WORD = r"[^\x20\x09-\x0D]+"
# Texts are hashed in runs of about this many bytes, so that the work arrays stay small.
RUN_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
STEP = 0xD6E8FEB86659FD93

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MARK = _SPACE.copy()
_MARK[[i for i in range(128) if not chr(i).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64 - 1, 256, dtype=np.uint64)


def narrow_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of BATCH_ROWS, unless the session has a batch size of its own."""
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if size not in spark.conf.getAll:
        spark.conf.set(size, BATCH_ROWS)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(STEP)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(STEP)
    return x ^ (x >> np.uint64(32))


def bit_table(places: DataFrame, width: int) -> np.ndarray:
    """``width`` bits as bytes, with those set that the column ``at`` names, the lowest bit of a byte first.

    Executors put the table together in pieces, so that it reaches the driver once, however large the input is.
    """
    pieces = places.groupBy(F.expr("at div 32768").alias("piece")).agg(F.bitmap_construct_agg(F.expr("at % 32768")).alias("bits"))
    table = np.zeros((-(-width // 32768), 4096), np.uint8)
    for piece, bits in pieces.collect():
        table[piece] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def marked(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the bits at these places of a bit table are set."""
    return table[at >> 3] >> (at & 7).astype(np.uint8) & np.uint8(1) > 0


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row, bytes, row offsets) of consecutive rows holding about RUN_BYTES together."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        yield first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the rows, and the offsets of each row's words among them.

    ``lower`` folds A-Z; ``plain`` also ends words at ASCII punctuation.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    if lower:
        data = _LOWER[data]
    edge = np.empty(n + 1, bool)
    inside = ~(_MARK if plain else _SPACE)[data]
    edge[0], edge[n] = inside[0], inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:n])
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < n)]
    cut = np.unique(cut[inside[cut] & inside[cut - 1]])  # a row that ends in a word before one that starts with a word
    marks = np.sort(np.concatenate([np.flatnonzero(edge), cut, cut]), kind="stable")
    starts, ends = marks[::2], marks[1::2]
    power, inverse = _powers(1 << int(max(n, RUN_BYTES) - 1).bit_length())
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, whatever row they belong to."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power, inverse = _powers(1 << int(max(len(words), RUN_BYTES) - 1).bit_length())
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[: len(words)], out=total[1:])
    return mix((total[size:] - total[:n]) * inverse[:n] + np.uint64(size))


def shingle_sets(texts: pa.Array, size: int, lower: bool = True, plain: bool = False) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words has its whole sequence as one shingle; one without words has none.
    """
    for first, last, data, offsets in runs(texts):
        words, at = word_hashes(data, offsets, lower, plain)
        all_windows = window_hashes(words, size)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(all_windows[a: b - size + 1])
            else:
                yield window_hashes(words[a:b], b - a) if b > a else words[:0]
