"""Language identification by a convolutional network over bytes.

Filters of two, three and four bytes slide over fixed-length windows of the text; the strongest response of
each filter in a window feeds a softmax over the languages.  The network is trained in numpy on a bounded
sample of labelled texts and applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import narrow_batches, runs
from kestrel.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
REACH = max(WIDTHS) - 1
UNKNOWN = "und"
# Labelled texts a language that the network learns from, at most about this many; each gives one window.
SAMPLE = 3000
# Texts of fewer characters are not judged by their score.
SHORT = 50
# Share of the score of ordinary texts that others must reach.
MARGIN = 0.8

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"): ord("Z") + 1] += 32


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut rows of bytes into windows: (bytes with the reach of a filter behind, bytes of text in each, row of each)."""
    sizes = np.diff(offsets)
    each = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), each)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    start = offsets[row] + turn * WINDOW
    at = start[:, None] + np.arange(WINDOW + REACH)
    inside = at < offsets[row + 1][:, None]
    out = np.where(inside, _FOLD[data[np.minimum(at, len(data) - 1)]], np.uint8(32)) if len(row) else np.empty((0, WINDOW + REACH), np.uint8)
    return out, np.minimum(WINDOW, offsets[row + 1] - start), row


class ByteNetwork:
    """Filter weights by place and byte, and the softmax layer on top."""

    def __init__(self, labels: list[str], seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.labels = labels
        n = FILTERS * len(WIDTHS)
        # A filter of width w has no weights beyond its w-th place.
        self.places = np.array([[k < w for w in WIDTHS for _ in range(FILTERS)] for k in range(max(WIDTHS))], np.float32)
        self.filters = rng.normal(0, 0.3, (max(WIDTHS), 256, n)).astype(np.float32) * self.places[:, None]
        self.top = rng.normal(0, 0.1, (n, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k != "pairs"}

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to two neighbouring bytes, for the first and the second half of a filter."""
        f = self.filters
        return tuple((f[k][:, None] + f[k + 1][None]).reshape(65536, -1) for k in (0, 2))

    def pooled(self, x: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        codes = x[:, :-1].astype(np.intp) << 8 | x[:, 1:]
        first, second = self.pairs
        out, at = np.empty((len(x), first.shape[1]), np.float32), np.empty((len(x), first.shape[1]), np.intp) if where else None
        for i in range(0, len(x), 16):
            part = first.take(codes[i: i + 16, :WINDOW], axis=0)
            part += second.take(codes[i: i + 16, 2: WINDOW + 2], axis=0)
            part.max(axis=1, out=out[i: i + 16])
            if where:
                at[i: i + 16] = part.argmax(axis=1)
        return out, at

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.top + self.bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, batch: int = 128, rate: float = 0.01) -> None:
        """Minimise the cross-entropy with Adam."""
        rng = np.random.default_rng(5)
        weights = [self.filters, self.top, self.bias]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for i in range(0, len(x), batch):
                rows = order[i: i + batch]
                vars(self).pop("pairs", None)
                pooled, at = self.pooled(x[rows], where=True)
                error = self.chances(pooled)
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = (error @ self.top.T) * (pooled > 0)
                slopes = [np.zeros_like(self.filters), np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
                columns = np.broadcast_to(np.arange(pooled.shape[1]), at.shape)
                for k in range(max(WIDTHS)):
                    np.add.at(slopes[0][k], (np.take_along_axis(x[rows], at + k, axis=1), columns), back * self.places[k])
                step += 1
                for w, g, (m, v) in zip(weights, slopes, moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
        vars(self).pop("pairs", None)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, which training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, sample: int = SAMPLE) -> ByteNetwork | None:
    """Fit a network on (doc_id, text, lang) without the held-out fifth; None without labelled texts.

    About ``sample`` texts of each language are drawn by a hash of their id; each gives one window, at a
    place that depends on the id.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1 << 30, (sample << 30) // n))])
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1).cast("int") + 1
    drawn = usable.where(draw < share[F.col("lang")]).where(F.col("text").rlike(r"\p{L}"))
    rows = drawn.select("doc_id", "lang", F.substring("text", place, F.lit(WINDOW)).alias("text")).limit(2 * sample * len(counts)).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.doc_id, r.text))
    labels = sorted({r.lang for r in rows})
    texts = [r.text.encode()[:WINDOW] for r in rows]
    offsets = np.cumsum([0, *map(len, texts)])
    x, _, row = windows(np.frombuffer(b"".join(texts), np.uint8), offsets)
    network = ByteNetwork(labels)
    network.fit(x, np.array([labels.index(r.lang) for r in rows])[row])
    return network


def predict(network: ByteNetwork | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of every text: the mean chance over all its windows, weighted by their bytes.

    A text that is null or has no letters gets ``und`` and 0, as does every text without a network.
    """
    names = np.array([*(network.labels if network else []), UNKNOWN], object)
    best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
    for first, _, data, offsets in runs(pc.if_else(lettered, texts, pa.scalar("", texts.type))) if network else ():
        x, size, row = windows(data, offsets)
        if len(x):
            chances = network.chances(network.pooled(x)[0]) * size[:, None]
            heads = np.flatnonzero(np.diff(row, prepend=-1))
            mean = np.add.reduceat(chances, heads) / np.add.reduceat(size, heads)[:, None]
            best[first + row[heads]], score[first + row[heads]] = mean.argmax(axis=1), np.minimum(mean.max(axis=1), 1)
    return names[best], score


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Return (doc_id, lang_pred, score) for every row of docs (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = predict(network, batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": pa.array(score)})

    narrow_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def least_score(docs: DataFrame, network: ByteNetwork | None) -> float:
    """The score under which a text counts as in no known language, set on the held-out documents with a language.

    All but one in a thousand of these score higher than the point MARGIN is taken of, so ordinary texts pass.
    """
    known = docs.where(F.col("lang").isNotNull() & held_out(F.col("doc_id")) & (F.length("text") >= SHORT))
    return MARGIN * (identify(known, network).agg(F.percentile_approx("score", 0.001, 10_000)).first()[0] or 0.0)


def with_language(docs: DataFrame, network: ByteNetwork | None, least: float = 0.0) -> DataFrame:
    """Keep the rows of docs whose text is in some language; all columns stay as they are.

    Texts without a letter go, and those with a score below ``least``, unless they are too short to tell.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = predict(network, batch["text"])
            short = pc.less(pc.fill_null(pc.utf8_length(batch["text"]), 0), SHORT).to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array((names != UNKNOWN) & (short | (score >= least)), pa.bool_()))

    narrow_batches(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from training."""
    docs = read_table(spark, root, "documents")
    return identify(docs, train(docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
