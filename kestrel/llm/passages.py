"""Removal of passages that occur more than once in a corpus, by seed and extend.

Each window of 35 words has an anchor, the least hash among its 12-word runs.  Equal windows have equal anchors,
and neighbouring windows mostly share theirs, so there are far fewer anchors than windows.  Documents are first
joined on anchors.  Only around anchors found twice are matches extended, window by window, and joined windows
next to each other make up the longest repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import bit_table, marked, mix, narrow_batches, runs, window_hashes, word_hashes
from kestrel.session import checkpoint_dir
from kestrel.sources.tables import read_table

LENGTH = 35
SEED = 12
# Bits of the table that tells which anchors are repeated.  Its size is fixed: in a very large corpus it lets
# more windows through to the join, which decides alone what is a repeat.
MARKS = 1 << 26


def _anchors(seeds: np.ndarray) -> np.ndarray:
    """The least of each ``LENGTH - SEED + 1`` consecutive values."""
    width, reach = LENGTH - SEED + 1, 1
    while 2 * reach <= width:
        seeds = np.minimum(seeds[:-reach], seeds[reach:])
        reach *= 2
    return np.minimum(seeds[: len(seeds) - (width - reach)], seeds[width - reach:])


def _windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, start, window hash, anchor, all seeds) for runs of texts; only windows within one text."""
    for first, _, data, offsets in runs(texts):
        words, at = word_hashes(data, offsets, lower=False)
        if len(words) < LENGTH:
            continue
        counts = np.maximum(np.diff(at) - LENGTH + 1, 0)
        row = np.repeat(np.arange(len(counts)), counts)
        start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        place = at[row] + start
        seeds = window_hashes(words, SEED)
        yield first + row, start, window_hashes(words, LENGTH)[place], _anchors(seeds)[place], seeds


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for *_, anchors, seeds in _windows(batch["text"]):
            values, counts = np.unique(seeds, return_counts=True)
            found = np.unique(anchors)
            yield pa.record_batch({"anchor": pa.array(found.view(np.int64)), "n": pa.array(counts[np.searchsorted(values, found)])})


def repeated_anchors(docs: DataFrame) -> np.ndarray:
    """A bit table with a mark for every anchor that stands in more than one place of the corpus."""
    anchors = docs.select("text").mapInArrow(_anchor_rows, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return bit_table(anchors.where("n > 1").select(F.col("anchor").bitwiseAND(F.lit(MARKS - 1)).alias("at")), MARKS)


def _recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by window, keep those known to recur and those whose window stands in another row."""
    held: pa.RecordBatch | None = None
    before = None

    def keep(rows: pa.RecordBatch, following: int | None) -> pa.RecordBatch:
        window = rows["window"].to_numpy()
        same = window[1:] == window[:-1]
        stay = np.append(same, window[-1] == following) | np.insert(same, 0, window[0] == before)
        return rows.select(["text_id", "first", "last"]).filter(pa.array(stay | rows["known"].to_numpy(zero_copy_only=False)))

    for batch in batches:
        if not len(batch):
            continue
        if held is not None:
            yield keep(held, batch["window"][0].as_py())
            before = held["window"][-1].as_py()
        held = batch
    if held is not None:
        yield keep(held, None)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(text_id, first, last): ranges of starts of windows that also start elsewhere, for docs (text_id, text)."""
    marks = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, start, window, anchor, _ in _windows(batch["text"]):
                near = marked(marks.value, (anchor & np.uint64(MARKS - 1)).astype(np.int64))
                found.append((row[near], start[near], window[near]))
            if not found:
                continue
            row, start, window = map(np.concatenate, zip(*found, strict=True))
            if not len(row):
                continue
            _, one, group, counts = np.unique(window, return_index=True, return_inverse=True, return_counts=True)
            # Windows that recur in this batch are settled: one of each goes on to meet the other batches,
            # and the rest become ranges.  A very common passage so gives few rows.
            many = counts[group] > 1
            r, s = row[many], start[many]
            head = np.ones(len(r), bool)
            head[1:] = (r[1:] != r[:-1]) | (s[1:] != s[:-1] + 1)
            heads = np.flatnonzero(head)
            tails = np.append(heads[1:], len(r))[: len(heads)] - 1
            ids = batch["text_id"].to_numpy()
            yield pa.record_batch({
                "window": pa.array(np.concatenate([window[one].view(np.int64), mix((ids[r[heads]] + s[heads]).view(np.uint64)).view(np.int64)])),
                "text_id": pa.array(np.concatenate([ids[row[one]], ids[r[heads]]])),
                "first": pa.array(np.concatenate([start[one], s[heads]]).astype(np.int32)),
                "last": pa.array(np.concatenate([start[one], s[tails]]).astype(np.int32)),
                "known": pa.array(np.concatenate([counts > 1, np.ones(len(heads), bool)])),
            })

    rows = docs.select("text_id", "text").mapInArrow(run, "window long, text_id long, first int, last int, known boolean")
    return rows.repartition(parts, "window").sortWithinPartitions("window").mapInArrow(_recurring, "text_id long, first int, last int")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Return docs without the words that lie in a window of 35 words which also starts anywhere else.

    Words are runs without white space (space, tab to carriage return); those left are joined by one space.
    ``words_before`` and ``words_dropped`` (long) are added, in place of columns of these names; others stay.  A
    null text counts as empty.  Repeated rows are each other's elsewhere.
    """
    checkpoint_dir(docs.sparkSession)
    narrow_batches(docs.sparkSession)
    fields = [f for f in docs.schema if f.name not in ("words_before", "words_dropped")]
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(*[text.alias("text") if f.name == "text" else F.col(f"`{f.name}`") for f in fields], F.xxhash64("doc_id", text).alias("__text_id"))
    ranges = repeated_windows(docs.select(F.col("__text_id").alias("text_id"), "text"))
    ranges = ranges.groupBy("text_id").agg(F.collect_list("first").alias("__first"), F.collect_list("last").alias("__last"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, first, last in zip(batch["text"], batch["__first"], batch["__last"], strict=True):
                words = text.as_py().encode().split()
                lost = 0
                before.append(len(words))
                if first.is_valid:
                    cover = np.zeros(len(words) + 1, np.int64)
                    np.add.at(cover, first.values.to_numpy(), 1)
                    np.add.at(cover, last.values.to_numpy() + LENGTH, -1)
                    kept = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
                    lost = len(words) - len(kept)
                    words = [words[i] for i in kept.tolist()]
                dropped.append(lost)
                texts.append(b" ".join(words).decode())
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch["text"].type)).drop_columns(["__first", "__last"])
            yield batch.append_column("words_before", pa.array(before, pa.int64())).append_column("words_dropped", pa.array(dropped, pa.int64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    joined = docs.join(ranges, F.col("__text_id") == F.col("text_id"), "left").drop("__text_id", "text_id")
    return joined.mapInArrow(run, f"{schema}, words_before long, words_dropped long")


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Number of words, of words removed and SHA-256 of what is left, for every document."""
    docs = drop_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.col("words_before").alias("n_words"), F.col("words_dropped").alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
