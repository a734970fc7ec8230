"""Search for benchmark items inside documents.

Items are short and documents long, so likeness of whole texts says nothing; what counts is the share of an
item's word shingles that the document holds.  Items are partitioned by the size of their shingle sets.  The
sketch of an item is the k shingles with the least hashes, k being so large for its partition that a document
with the wanted share of the item holds at least one of them.  Documents that meet a sketch are verified on the
whole set.  Items are searched for in blocks of bounded size; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import narrow_batches, runs, shingle_sets, window_hashes, word_hashes
from kestrel.sources.tables import read_table

SIZE = 5
# Share of an item's shingles from which a document counts as holding it.
CONTAINED = 0.75
# Shingles of items in one block, 8 bytes each: what a worker holds at a time.
BLOCK = 4_000_000
_SLOTS = 20


class Items:
    """The shingle sets of a block of items, with the sketches that find them."""

    def __init__(self, ids: list, sets: list[np.ndarray], words: list[int]) -> None:
        self.ids, self.sets = ids, sets
        # An item of fewer words than a shingle is one window of its own length.
        self.lengths = sorted({SIZE, *(n for n in words if n < SIZE)})
        sizes = np.array([len(s) for s in sets])
        upper = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        # Of k shingles, more than n - share * n cannot all be missing from a document that holds the share.
        sketch = [s[: int(u - np.ceil(CONTAINED * u)) + 1] for s, u in zip(sets, upper, strict=True)]
        hashes = np.concatenate([np.empty(0, np.uint64), *sketch])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items = hashes[order], np.repeat(np.arange(len(sets)), [len(s) for s in sketch])[order]
        self.slots = np.zeros(1 << _SLOTS, bool)
        self.slots[self.hashes >> np.uint64(64 - _SLOTS)] = True

    def inside(self, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, shared shingles) for every item that the text with these shingles holds."""
        near = np.unique(shingles[self.slots[shingles >> np.uint64(64 - _SLOTS)]])
        low, high = np.searchsorted(self.hashes, near, "left"), np.searchsorted(self.hashes, near, "right")
        if not (found := high > low).any():
            return
        own = np.unique(shingles)
        for item in np.unique(np.concatenate([self.items[a:b] for a, b in zip(low[found], high[found], strict=True)])):
            shared = int(np.isin(self.sets[item], own, assume_unique=True).sum())
            if shared >= CONTAINED * len(self.sets[item]):
                yield int(item), shared


def _document_shingles(texts: pa.Array, lengths: list[int]) -> Iterator[np.ndarray]:
    """Per row the hashes of its windows of each of these numbers of words."""
    for _, _, data, offsets in runs(texts):
        words, at = word_hashes(data, offsets, lower=True, plain=True)
        windows = [(n, window_hashes(words, n)) for n in lengths]
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            yield np.concatenate([words[:0], *(hashes[a: b - n + 1] for n, hashes in windows if b - a >= n)])


def item_blocks(items: DataFrame) -> list[Broadcast]:
    """Shingle sets of (item_id, text) in as many broadcast blocks as their total size asks for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], SIZE, plain=True))
            words = [n for _, _, data, offsets in runs(batch["text"]) for n in np.diff(word_hashes(data, offsets, lower=True, plain=True)[1]).tolist()]
            yield pa.record_batch({"item_id": batch["item_id"], "n": pa.array([len(s) for s in sets], pa.int64()), "words": pa.array(words, pa.int64()), "hashes": pa.array([s.tobytes() for s in sets], pa.binary())})

    sets = items.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "item_id long, n long, words long, hashes binary").where("n > 0")
    blocks = int((sets.agg(F.sum("n")).first()[0] or 0) // BLOCK) + 1
    out = []
    for i in range(blocks):
        rows = sets.where(F.pmod(F.xxhash64("item_id", "hashes"), F.lit(blocks)) == i).collect()
        if rows:
            block = Items([r.item_id for r in rows], [np.frombuffer(r.hashes, np.uint64) for r in rows], [r.words for r in rows])
            out.append(items.sparkSession.sparkContext.broadcast(block))
    return out


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return (doc_id, item_id, shared, share) for every item that a document holds.

    Shingles are five words without case and ASCII punctuation.  An item of fewer words is found
    wherever all its words follow each other.  Null and empty texts hold nothing and are held by nothing.  Repeated rows give repeated
    pairs; null ids stay null.
    """
    schema = "doc_id long, item_id long, shared long, share double"

    def search(block: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = block.value
            for batch in batches:
                found = [(i, k, n) for i, s in enumerate(_document_shingles(batch["text"], known.lengths)) for k, n in known.inside(s)]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array([i for i, _, _ in found], pa.int64())),
                    "item_id": pa.array([known.ids[k] for _, k, _ in found], pa.int64()),
                    "shared": pa.array([n for _, _, n in found], pa.int64()),
                    "share": pa.array([n / len(known.sets[k]) for _, k, n in found], pa.float64()),
                })

        narrow_batches(docs.sparkSession)
        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)

    blocks = item_blocks(items)
    return reduce(DataFrame.union, map(search, blocks)) if blocks else docs.sparkSession.createDataFrame([], schema)


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the rows of docs whose text holds no item; all columns stay as they are."""

    def clean(docs: DataFrame, block: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([next(block.value.inside(s), None) is None for s in _document_shingles(batch["text"], block.value.lengths)], pa.bool_()))

        narrow_batches(docs.sparkSession)
        return docs.mapInArrow(run, docs.schema)

    return reduce(clean, item_blocks(items), docs)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it that they hold."""
    return contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
