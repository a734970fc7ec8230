"""Removal of lines that recur across documents.

Line hashes are range-partitioned and sorted by document, so one pass over each partition sees the documents
that hold a line one after another.  A very common line spans several partitions; a short table of what stands
at their edges tells each pass how many documents hold it and which comes first.  The result is one compressed
bitmap of kept lines for each document that loses any; texts are not moved to find it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import narrow_batches
from kestrel.session import checkpoint_dir
from kestrel.sources.tables import read_table

# Shorter keys are never removed, nor are lines of fewer documents.
MIN_LENGTH = 20
MIN_DOCUMENTS = 3


def line_key(line: bytes) -> bytes:
    """White space (space, tab to carriage return) cut at both ends, A-Z lower-cased."""
    return line.strip().lower()


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            for i, line in enumerate(text.encode().split(b"\n")):
                key = line_key(line)
                if len(key) >= 4 * MIN_LENGTH or len(key) >= MIN_LENGTH and len(key.decode()) >= MIN_LENGTH:
                    name = xxhash.xxh3_128_digest(key)
                    rows.append((int.from_bytes(name[:8], signed=True), int.from_bytes(name[8:], signed=True), doc_id, i))
        columns = zip(*rows, strict=True) if rows else ((),) * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int64(), pa.int32()], strict=True)], ["hi", "lo", "doc_id", "line"])


def _sorted_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].to_pylist() for c in ("hi", "lo", "doc_id", "line", "part")), strict=True)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the first and the last key of a partition, how many documents hold it there."""
    first = last = None
    for (hi, lo, part), rows in groupby(_sorted_rows(batches), lambda r: (r[0], r[1], r[4])):
        last = (part, hi, lo, sum(1 for _ in groupby(rows, lambda r: r[2])))
        first = first or last
    found = [first] if first == last else [first, last]
    yield pa.record_batch([pa.array([r[i] for r in found if r], t) for i, t in enumerate([pa.int32(), *[pa.int64()] * 3])], ["part", "hi", "lo", "docs"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line) for every line, numbered from 0, that a document with a larger id keeps instead."""
    checkpoint_dir(docs.sparkSession)
    narrow_batches(docs.sparkSession)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "text").dropna().mapInArrow(_line_rows, "hi long, lo long, doc_id long, line int")
    # All lines of one document with one key stay in one partition; documents with a key may take several.
    order = ["hi", "lo", F.desc("doc_id")]
    rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order, "line").withColumn("part", F.spark_partition_id()).checkpoint()
    edges: dict[tuple[int, int], list[int]] = {}
    for r in sorted(rows.mapInArrow(_edges, "part int, hi long, lo long, docs long").collect()):
        edges.setdefault((r.hi, r.lo), [r.part, 0])[1] += r.docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int]] = []
        batch = lambda: pa.record_batch([pa.array([r[i] for r in out], t) for i, t in enumerate([pa.int64(), pa.int32()])], ["doc_id", "line"])
        for (hi, lo, part), same in groupby(_sorted_rows(batches), lambda r: (r[0], r[1], r[4])):
            start, known = edges.get((hi, lo), (part, 0))
            held: list[tuple[int, int]] = []  # lines of the second document, until a third is seen
            for place, (doc_id, lines) in enumerate(groupby(same, lambda r: r[2]), 1 if start == part else 2):
                if place == 1:
                    continue
                if known >= MIN_DOCUMENTS or place >= MIN_DOCUMENTS:
                    out += held
                    held = []
                    out += [(doc_id, r[3]) for r in lines]
                elif not known:
                    held += [(doc_id, r[3]) for r in lines]
                if len(out) > 50_000:
                    yield batch()
                    out.clear()
        yield batch()

    return rows.mapInArrow(run, "doc_id long, line int")


def keep_bitmaps(docs: DataFrame) -> DataFrame:
    """(doc_id, keep): for documents that lose lines, a zlib-compressed bitmap with a 1 for each kept line.

    The bitmap ends with the last line lost; later lines are kept.  Lines count as equal when their keys do.
    Rows with a null text or doc_id neither lose lines nor count.  Rows with one doc_id are one document and
    must have one text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for lines in batch["lines"]:
                keep = np.ones(int(lines.values[-1].as_py()) + 1, np.uint8)
                keep[lines.values.to_numpy()] = 0
                maps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes() + len(keep).to_bytes(8, "little")))
            yield pa.record_batch({"doc_id": batch["doc_id"], "keep": pa.array(maps, pa.binary())})

    lines = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))
    return lines.mapInArrow(run, "doc_id long, keep binary")


def _kept(text: str, keep: bytes) -> tuple[str, int]:
    lines, bits = text.split("\n"), zlib.decompress(keep)
    n = int.from_bytes(bits[-8:], "little")
    stays = np.unpackbits(np.frombuffer(bits[:-8], np.uint8), count=n, bitorder="little")
    return "\n".join([*compress(lines, stays.tolist()), *lines[n:]]), n - int(stays.sum())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return docs with the text that is left, ``lines_before`` and ``lines_dropped`` (long).

    Other columns stay, but for any with those two names.  A null text stays null and counts as one line.
    """
    fields = [f for f in docs.schema if f.name not in ("lines_before", "lines_dropped")]
    lost = keep_bitmaps(docs).select(F.col("doc_id").alias("__lines_of"), F.col("keep").alias("__keep"))
    joined = docs.select(*[F.col(f"`{f.name}`") for f in fields], F.col("doc_id").cast("long").alias("__id")).join(lost, F.col("__id") == F.col("__lines_of"), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            before = [1 if t is None else t.count("\n") + 1 for t in texts]
            dropped = [0] * len(texts)
            for i, keep in enumerate(batch["__keep"].to_pylist()):
                if keep is not None and texts[i] is not None:
                    texts[i], dropped[i] = _kept(texts[i], keep)
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch["text"].type)).drop_columns(["__keep"])
            yield batch.append_column("lines_before", pa.array(before, pa.int64())).append_column("lines_dropped", pa.array(dropped, pa.int64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return joined.drop("__id", "__lines_of").mapInArrow(run, f"{schema}, lines_before long, lines_dropped long")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Number of lines, dropped lines and SHA-256 of what is left, for every document."""
    docs = drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.col("lines_before").alias("n_lines"), F.col("lines_dropped").alias("n_dropped"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
