"""Packing of tokenised documents into training sequences of a fixed capacity.

Bins are filled by minimum slack: the longest piece left opens a bin, and a subset-sum search over the lengths
still available, held as the bits of one integer, finds the fullest combination beside it.  The search needs
only the number of pieces of each length, a table no longer than the capacity.  A combination is used as often
as its lengths last, so the work for the plan does not grow with the corpus.  Spark numbers the pieces of each
length and looks up their places.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from kestrel.llm.words import narrow_batches
from kestrel.session import checkpoint_dir
from kestrel.sources.tables import read_table

CAPACITY = 2048
END = (0).to_bytes(4, "little")
# Words after which a worker forgets those it has not met since it last did so.
KNOWN_WORDS = 100_000
# Words that normalising leaves as they are, and marks that are tokens apart from the letters before them.
LETTERS = re.compile("[a-zß-öø-ÿ]+")
MARKS = b"!#$%&*+,-./:;=?@^_~)]}\""
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict[bytes, bytes]):
    """Token ids of words under a tokenizer that never joins across white space, as little-endian 32-bit bytes.

    Such a tokenizer gives a text the ids of its white-space separated parts in turn, so each part is encoded
    when it is first met, and remembered.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.older: dict[bytes, bytes] = {}
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {i: spell(chr(i))[0][0] for i in range(0xDF, 0x100)}

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, part: bytes) -> bytes:
        if len(self) > KNOWN_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(part)
        if ids is None:
            head = part.rstrip(MARKS)
            if len(head) < len(part) and head[-1:].isalpha():  # "word.$" is "word" and ".$"
                ids = self[head] + self[part[len(head):]]
            elif LETTERS.fullmatch(word := part.decode()):
                tokens = self.model.tokenize(word.translate(self.spelling))
                ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
            else:
                ids = self.whole(word)
        self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        # Special tokens are spelt in lower case: a text that may hold one is encoded as it stands.
        return self.whole(text) if "<|" in text else b"".join(map(self.__getitem__, text.encode().lower().split()))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The encoder of a worker process, with what it remembers from earlier tasks."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with id 0 and cut those above the capacity.

    Returns (doc_id, piece, start, length, ids_crc32) and, if asked for, the ids.  A null text is empty and
    gives one piece of one id.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = word_ids(tokenizer)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    ids = encoder.encode(text or "") + END
                    for i, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[at: at + 4 * capacity]
                        row = (doc_id, i, at // 4, len(cut) // 4, zlib.crc32(cut))
                        rows.append((*row, np.frombuffer(cut, "<i4")) if with_ids else row)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)], names[: len(rows[0])])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE + ", ids array<int>" * with_ids)


def fullest(left: dict[int, int], room: int) -> Counter:
    """The combination of available lengths with the largest sum of at most ``room``."""
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x, n in left.items() if n and x <= room), reverse=True):
        copies, share = min(left[length], room // length), 1
        while copies and not reach >> room & 1:
            share = min(share, copies)
            steps.append((length, share, reach))
            reach |= reach << length * share & mask
            copies, share = copies - share, 2 * share
        if reach >> room & 1:
            break
    total, found = reach.bit_length() - 1, Counter()
    for length, share, before in reversed(steps):
        if not before >> total & 1:
            found[length] += share
            total -= length * share
    return found


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Fill bins and return runs (length, first rank, pieces a bin, offset in the bin, first bin).

    Ranks number the pieces of one length from 0.  A run gives its pieces, by rank, to consecutive bins.
    """
    left, ranks, runs, bins = dict(counts), Counter(), [], 0
    for longest in sorted(counts, reverse=True):
        while left[longest]:
            left[longest] -= 1
            combination = fullest(left, capacity - longest)
            left[longest] += 1
            combination[longest] += 1
            times = min(left[x] // n for x, n in combination.items())
            offset = 0
            for length, n in sorted(combination.items(), reverse=True):
                runs.append((length, ranks[length], n, offset, bins))
                ranks[length] += times * n
                left[length] -= times * n
                offset += length * n
            bins += times
    return sorted(runs)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces that have (doc_id, piece, length), lengths being 1 to the capacity."""
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Pieces of one length may be a large share of all, so they are numbered in slices of the corpus.
    pieces = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    slices = pieces.groupBy("length", "slice").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("slice")) - F.col("n")
    slices = slices.select("length", "slice", before.alias("before"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = np.array(plan_bins(counts, capacity) or [(0, 0, 1, 0, 0)], np.int64)
    length, rank, each, offset, first = runs.T
    base = max(counts.values(), default=0) + 1
    keys = length * base + rank
    number = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["length"].to_numpy() * base + batch["rank"].to_numpy()
            run = np.searchsorted(keys, at, "right") - 1
            turn, slot = np.divmod(at - keys[run], each[run])
            batch = batch.drop_columns(["rank"])
            batch = batch.append_column("sequence_id", pa.array(first[run] + turn))
            yield batch.append_column("offset", pa.array(offset[run] + slot * length[run]))

    ranked = pieces.withColumn("number", number).join(slices, ["length", "slice"])
    ranked = ranked.withColumn("rank", F.col("number") - 1 + F.col("before")).select(*[c for c in pieces.columns if c != "slice"], "rank")
    schema = ", ".join(f"`{n}` {t}" for n, t in ranked.drop("rank").dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack whole documents (doc_id, text) and return the place of every piece.

    Rows may repeat and doc_id may be null; each row is packed.  No rows give no pieces.
    """
    checkpoint_dir(docs.sparkSession)
    narrow_batches(docs.sparkSession)
    return pack_pieces(token_pieces(docs, tokenizer, capacity).checkpoint(), capacity)


def sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of packed pieces that carry theirs."""
    row = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(row, lambda x: x.ids)).alias("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
