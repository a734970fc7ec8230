"""Exact similarity join of documents on the Jaccard likeness of their word n-grams.

Two texts of likeness t share one of the first ``n - ceil(t n) + 1`` n-grams of their sets, in any order
common to all texts.  The order puts rare n-grams first, by counts over the whole corpus, so few texts meet
on a frequent one.  Only classes of texts meet, never rows: texts with equal sets are one class.

Groups of many similar texts have a quadratic number of links.  To find which texts hang together, a link
within an already connected group is not needed.  So the join first tries one neighbour for each n-gram and
class, connects what is linked, and then compares classes of different groups only, under a length, a
position and a suffix filter.  A pair that passes is verified once, on its whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.words import bit_table, marked, mix, narrow_batches, shingle_sets
from kestrel.session import broadcast_if_small, checkpoint_dir
from kestrel.sources.tables import read_table

# Width of the table of n-gram counts that orders n-grams; its size does not grow with the corpus.
COUNTERS = 1 << 19
# Pieces in which that table is added up.
PIECES = 64
# Longs in the short signature of a set.
SIGNATURE = 8
# Latest n-grams of a set by which a pair that has met before is known.
BEFORE = 8
# Width of the table that tells which texts a verification needs.
MARKS = 1 << 24
# Likeness from which two texts are linked, as a fraction in whole numbers: 100 * shared >= 75 * all.
SHARE, WHOLE = 75, 100


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    """A 63-bit name of a set; equal sets have equal names."""
    total = int(np.bitwise_xor.reduce(shingles * np.uint64(0xC2B2AE3D27D4EB4F))) ^ (int(shingles.sum()) * 31) ^ len(shingles)
    return (total * 0x9E3779B97F4A7C15 & (2**64 - 1)) >> 1


def _prefix(n: int) -> int:
    return n - -(-SHARE * n // WHOLE) + 1


def _parity(shingles: np.ndarray, parts: int) -> bytes:
    """Deal a set into parts by hash and tell for each, as one bit, whether its size is odd.

    Sets that differ in d n-grams differ in at most d bits.
    """
    sizes = np.bincount((shingles & np.uint64(parts - 1)).astype(np.int64), minlength=parts)
    return np.packbits((sizes & 1).astype(np.uint8)).tobytes()


def _rare_first(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places of the n-grams that start a set: the rarest ones, by counts and then by hash."""
    return np.lexsort((shingles, counts[_counter(shingles)]))[: _prefix(len(shingles))]


def shingle_classes(docs: DataFrame, size: int, counts: Broadcast) -> DataFrame:
    """(doc_id, n_shingles, set_id, signature, parity, last) of every row; the last four are null without words.

    The parity has two parts or more for each n-gram; the signature is short, for use in joins.  ``last`` tells
    where the set's rarest n-grams end in the common order of n-grams.
    """

    def last(shingles: np.ndarray) -> dict:
        token = shingles[_rare_first(shingles, counts.value)[-1]]
        return {"count": int(counts.value[_counter(token)]), "token": int(token) - 2**63}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], size))
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                "signature": pa.array([np.frombuffer(_parity(s, 64 * SIGNATURE), np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
                "parity": pa.array([_parity(s, max(512, 1 << (2 * len(s) - 1).bit_length())) if len(s) else None for s in sets], pa.binary()),
                "last": pa.array([last(s) if len(s) else None for s in sets], pa.struct([("count", pa.int64()), ("token", pa.int64())])),
            })

    schema = "doc_id long, n_shingles long, set_id long, signature array<long>, parity binary, last struct<count:long,token:long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many texts hold the n-grams of each of COUNTERS classes of hashes, over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch["text"], size):
                np.add.at(counts, _counter(shingles), 1)
        # Pieces of one place are added up by one task, so the driver gets the table once.
        yield pa.record_batch({"piece": pa.array(range(PIECES)), "counts": pa.array([c.tobytes() for c in np.split(counts, PIECES)], pa.binary())})

    def add(key: tuple, pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS // PIECES, np.int64)
        for batch in pieces:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_py(), np.int64)
        yield pa.record_batch({"piece": pa.array([key[0].as_py()]), "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "piece long, counts binary"
    table = np.zeros((PIECES, COUNTERS // PIECES), np.int64)
    for piece, counts in docs.select("text").mapInArrow(run, schema).groupBy("piece").applyInArrow(add, schema).collect():
        table[piece] = np.frombuffer(counts, np.int64)
    return table.reshape(-1)


def prefix_rows(docs: DataFrame, size: int, counts: Broadcast) -> DataFrame:
    """(token, set_id, n, pos): the rarest n-grams of each class, with the size of its set and their place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # of a class, the first text in a task is enough
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = []
                for shingles in shingle_sets(batch["text"].slice(first, 500), size):
                    if len(shingles) and (name := _set_id(shingles)) not in seen:
                        seen.add(name)
                        order = _rare_first(shingles, counts.value)
                        k, n = len(order), len(shingles)
                        rows.append((shingles[order].view(np.int64), np.full(k, name), np.full(k, n, np.int32), np.arange(k, dtype=np.int32)))
                if rows:
                    yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], ["token", "set_id", "n", "pos"])
            if len(seen) > 1_000_000:
                seen.clear()

    return docs.select("text").mapInArrow(run, "token long, set_id long, n int, pos int")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by token and size, keep those whose token another class has, each with the class before it."""
    names = ["token", "set_id", "n", "pos"]
    held: list[np.ndarray] | None = None
    before = (None, None)

    def keep(rows: list[np.ndarray], following: int | None) -> pa.RecordBatch:
        token, name, n, _ = rows
        after = np.append(token[1:] == token[:-1], token[-1] == following if following is not None else False)
        prior = np.insert(token[1:] == token[:-1], 0, token[0] == before[0] if before[0] is not None else False)
        prev = np.insert(name[:-1], 0, before[1] or 0)
        stay = after | prior
        out = {k: pa.array(c[stay]) for k, c in zip(names, rows, strict=True)}
        return pa.record_batch(out | {"prev": pa.array(prev[stay], mask=~prior[stay])})

    for batch in batches:
        rows = [batch[k].to_numpy(zero_copy_only=False) for k in names]
        last = (held[0][-1], held[1][-1]) if held else (None, None)
        fresh = np.ones(len(rows[0]), bool)
        fresh[1:] = (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])
        if len(fresh):
            fresh[0] = (rows[0][0], rows[1][0]) != last
        rows = [c[fresh] for c in rows]
        if not len(rows[0]):
            continue
        if held:
            yield keep(held, rows[0][0])
            before = (held[0][-1], held[1][-1])
        held = rows
    if held:
        yield keep(held, None)


def _marks(ids: DataFrame) -> np.ndarray:
    """A table of fixed size with a mark for each id; other ids have one only by chance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"at": pa.array(_mark(batch["id"]))})

    return bit_table(ids.mapInArrow(run, "at long"), MARKS)


def _mark(ids: pa.Array) -> np.ndarray:
    return (mix(ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) % np.uint64(MARKS)).astype(np.int64)


def verified(docs: DataFrame, classes: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Of the pairs (a, b) of classes, those whose whole sets are alike enough.

    Only texts of documents that stand for a class in some pair are moved.
    """
    pairs = pairs.checkpoint()
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    ids = classes.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("id"))
    marks = docs.sparkSession.sparkContext.broadcast(_marks(ids.where("id IS NOT NULL").select("id")))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _mark(batch["doc_id"].fill_null(0))
            batch = batch.filter(pa.array((marked(marks.value, at)) | batch["doc_id"].is_null().to_numpy(zero_copy_only=False)))
            names = [_set_id(s) if len(s) else None for s in shingle_sets(batch["text"], size)]
            packed = [zstandard.compress((t or "").encode(), 1) for t in batch["text"].to_pylist()]
            yield pa.record_batch({"set_id": pa.array(names, pa.int64()), "text": pa.array(packed, pa.binary())})

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for first in range(0, len(batch), 500):
                part, linked = batch.slice(first, 500), []
                texts = [pa.array([unpack(t.as_py()).decode() for t in part[k]], pa.large_string()) for k in ("text_a", "text_b")]
                for x, y in zip(*(shingle_sets(t, size) for t in texts), strict=True):
                    shared = len(x) + len(y) - len(np.union1d(x, y))
                    linked.append(WHOLE * shared >= SHARE * (len(x) + len(y) - shared))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(texts, "set_id long, text binary")
    found = found.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]).checkpoint()
    for side in "ab":
        pairs = pairs.join(found.select(F.col("set_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.mapInArrow(alike, "a long, b long").checkpoint()


def _few_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffix filter on the whole parities: drop pairs that differ in more n-grams than linked sets may."""
    for batch in batches:
        near = []
        for n, m, p, q in zip(*(batch[c].to_pylist() for c in ("n_a", "n_b", "parity_a", "parity_b")), strict=True):
            x, y = (np.frombuffer(v, np.uint8) for v in sorted((p, q), key=len))
            while len(y) > len(x):  # fewer parts: every part takes in another
                y = y[: len(y) // 2] ^ y[len(y) // 2:]
            needed = -(-SHARE * (n + m) // (SHARE + WHOLE))
            near.append(int(np.bitwise_count(x ^ y).sum()) <= n + m - 2 * needed)
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _differing() -> Column:
    """The least number of n-grams that are in one of the sets x and y only: parts with different parity."""
    return reduce(lambda s, i: s + F.bit_count(F.col("x.signature")[i].bitwiseXOR(F.col("y.signature")[i])), range(SIGNATURE), F.lit(0))


def _still_possible() -> Column:
    """Whether x and y can share enough n-grams for a link, if the token they meet on is the first that both have.

    Each row knows its rank among the n-grams of the set's start that another group has too.  Of those after the
    token, the set whose start ends first can share only such met ones, and the n-grams beyond its start.
    """
    starts = lambda s: F.expr(f"{s}.n - ({SHARE} * {s}.n + {WHOLE - 1}) DIV {WHOLE} + 1")
    after = lambda s, other: F.when(F.col(f"{s}.last") <= F.col(f"{other}.last"), F.expr(f"{s}.met - {s}.rank + {s}.n") - starts(s)).otherwise(F.expr(f"{s}.n - {s}.pos - 1"))
    return 1 + F.least(after("x", "y"), after("y", "x")) >= _needed()


def _needed() -> Column:
    """The n-grams that x and y must have in common for a link."""
    return F.expr(f"({SHARE} * (x.n + y.n) + {SHARE + WHOLE - 1}) DIV {SHARE + WHOLE}")


def _shared_tokens(met: DataFrame) -> DataFrame:
    """(token, main, one, holders, pos) of the n-grams that several groups have.

    ``main`` is the largest group on a token, ``one`` a class of it, ``holders`` names the classes that have the
    token, and ``pos`` puts tokens of the same holders in the common order.
    """
    sizes = met.groupBy("token", "root").agg(
        F.count("*").alias("k"), F.min_by("set_id", F.xxhash64("token", "set_id")).alias("one"), F.bit_xor(F.xxhash64("set_id")).alias("holders"),
        F.min("pos").alias("pos"),
    )
    return sizes.groupBy("token").agg(
        F.max_by(F.struct(F.col("root").alias("main"), "one"), F.struct("k", "root")).alias("largest"), F.count("*").alias("groups"),
        F.struct(F.sum("k"), F.bit_xor("holders")).alias("holders"), F.min("pos").alias("pos"),
    ).where("groups > 1").select("token", "largest.*", "holders", "pos")


def meetings(met: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes of different groups that may be linked, by the starts of their sets and their signatures.

    ``met`` has (token, set_id, n, pos, root), root being the group.  Similar texts share many n-grams.  A pair
    meets on the first of them, in the common order, and seldom on another.
    """
    # N-grams of one passage often stand in the same texts, which need to meet on the first only.
    first = F.row_number().over(Window.partitionBy("holders").orderBy("pos")) == 1
    met = met.join(_shared_tokens(met).select("token", "main", first.alias("first")), "token")
    met = met.join(sets.select("set_id", "last", "signature"), "set_id")
    own = Window.partitionBy("set_id")
    inner = own.orderBy("pos")
    met = met.withColumn("rank", F.row_number().over(inner)).withColumn("met", F.count("*").over(own))
    # Two sets with one of these in common have met before.
    met = met.withColumn("before", F.collect_list("token").over(inner.rowsBetween(-BEFORE, -1))).where("first")
    met = met.select("token", "main", F.struct("set_id", "n", "pos", "root", "signature", "last", "rank", "met", "before").alias("x"))
    # The largest group on a token stands apart: of any two groups, at least one is another.
    pairs = met.where("x.root != main").join(met.select("token", F.col("x").alias("y")), "token")
    pairs = pairs.where("x.root != y.root AND (y.root = main OR x.set_id < y.set_id)")
    length = F.expr(f"{WHOLE} * least(x.n, y.n) >= {SHARE} * greatest(x.n, y.n)")
    # Two sets with enough n-grams in common differ in at most so many.
    suffix = _differing() <= F.expr("x.n + y.n") - 2 * _needed()
    pairs = pairs.where(length).where(_still_possible()).where(suffix).where("NOT arrays_overlap(x.before, y.before)")
    return pairs.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))


def linked_classes(docs: DataFrame, classes: DataFrame, size: int, counts: Broadcast) -> DataFrame:
    """(id, root): the component of every class of texts that is linked with another class."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = prefix_rows(docs, size, counts).repartition(parts, "token").sortWithinPartitions("token", "n", "set_id")
    rows = rows.mapInArrow(_neighbours, "token long, set_id long, n int, pos int, prev long").checkpoint()
    sets = classes.where("set_id IS NOT NULL").groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("signature").alias("signature"), F.first("parity").alias("parity"), F.first("last").alias("last"))

    def near(pairs: DataFrame) -> DataFrame:
        """Distinct pairs of the ids a and b that pass the length and the suffix filter."""
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("parity").alias(f"parity_{side}")), side)
        pairs = pairs.where(f"{WHOLE} * least(n_a, n_b) >= {SHARE} * greatest(n_a, n_b)")
        return pairs.mapInArrow(_few_differences, "a long, b long")

    links = verified(docs, classes, near(rows.where("prev IS NOT NULL").select(F.col("set_id").alias("a"), F.col("prev").alias("b"))), size)
    for one_each in (True, False):
        groups = components(links)
        met = rows.drop("prev").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        if one_each:  # each class meets one of the largest group, another for each of its tokens
            met = met.join(_shared_tokens(met).select("token", "main", "one"), "token").checkpoint()
            rows = met.select("token", "set_id", "n", "pos")  # what one group alone has now, no two groups will have later
            pairs = near(met.where("root != main").select(F.col("set_id").alias("a"), F.col("one").alias("b")))
        else:
            pairs = near(meetings(met, sets))
        links = links.union(verified(docs, classes, pairs, size))
    return components(links)


def linked_documents(docs: DataFrame, size: int = 5) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of docs (doc_id, text).

    n_shingles is the number of distinct n-grams of ``size`` words, case folded for A-Z; a shorter text is one
    n-gram, one without words or text has none and is linked with nothing.  component_id is the smallest doc_id
    that links lead to, its own included.  Rows with a null doc_id keep a null component_id but connect others.
    Repeated rows are each returned.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    narrow_batches(docs.sparkSession)
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, size))
    classes = shingle_classes(docs, size, counts).checkpoint()
    groups = linked_classes(docs, classes, size, counts).withColumnRenamed("id", "set_id")
    placed = classes.join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    first = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("first"))
    return placed.join(first, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")).alias("component_id"),
    )


def one_of_each(docs: DataFrame, size: int = 5) -> DataFrame:
    """Keep one document, that of the smallest doc_id, of each group of linked documents, with all its columns.

    Documents without words are linked with nothing and stay, as do rows with a null doc_id.  Of repeated rows
    with one doc_id, one stays.
    """
    groups = linked_documents(docs, size).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.first("component_id").alias("first"), F.count("*").alias("n"))
    aside = groups.where("first != doc_id OR n > 1").select(F.col("doc_id").alias("__id"), (F.col("first") == F.col("doc_id")).alias("__stays")).checkpoint()
    same = F.col("doc_id") == F.col("__id")
    # Most texts stay where they are; only repeated rows have to meet.
    alone = docs.join(broadcast_if_small(aside), same, "left_anti")
    return alone.union(docs.join(broadcast_if_small(aside.where("__stays")), same, "left_semi").dropDuplicates(["doc_id"]))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: five-word n-grams, likeness of 0.75 or more."""
    return linked_documents(read_table(spark, root, "documents"))
