"""Search for credentials in texts: known forms, and strings that a tokenizer finds hard to spell.

A vocabulary learned from ordinary text spells words, names and paths with few tokens.  Random strings need a
token for every two characters or so.  That ratio exposes keys of unknown form, once digests and UUIDs, which
look as random but are no secrets, are set aside.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Candidates for the token ratio: the longest runs of characters that keys are written in, whatever stands beside them.
STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Hexadecimal digests by length (MD5, SHA-1, SHA-2), UUIDs and dates, alone or as a part of a path.
KNOWN = re.compile(
    r"(?<![^/])(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|[12][0-9]{3}[-_/][01][0-9][-_/][0-3][0-9](?:[-_/][0-9]{2}){0,3})(?![^/])",
    re.IGNORECASE,
)
SEPARATORS = re.compile(r"[+/_=-]+")
# Characters a token below which a string counts as random.
RATIO = 2.2
KINDS = ("assign", "access", "hex", "random")
# How the vocabulary's texts were split before its tokens were learned.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _random_parts(string: str, tokens: tiktoken.Encoding) -> Iterator[tuple[int, int]]:
    """(start, end) of what is left of the string between known forms, where it is long and hard to spell."""
    known = [x for m in KNOWN.finditer(string) for x in m.span()]
    for start, end in zip([0, *known[1::2]], [*known[::2], len(string)], strict=True):
        if end - start >= 20:
            # Separators cost a token each and say nothing, so only the groups between them count.
            groups = SEPARATORS.sub(" ", string[start:end]).strip()
            if len(groups) - groups.count(" ") < RATIO * len(tokens.encode_ordinary(groups)):
                yield start, end


def secret_spans(text: str, tokens: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every span, in code points, sorted; kind indexes KINDS."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found.sort()
    starts, ends = [start for start, *_ in found], list(accumulate((end for *_, end in found), max))
    for m in STRING.finditer(text):
        for a, b in _random_parts(m[0], tokens):
            before = bisect_left(starts, m.start() + b)
            if not before or ends[before - 1] <= m.start() + a:  # no span of a known form reaches into it
                found.append((m.start() + a, 3, m.start() + b))
    return sorted(found)


def find_secrets(docs: DataFrame, tokens: str) -> DataFrame:
    """Return (doc_id, spans) for every row of docs; spans are structs of kind, start and end, by start.

    ``tokens`` is the path of a tiktoken rank file.  A null or empty text has no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(tokens)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t.as_py() or "", known)] for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(spans, pa.list_(kind))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts of credentials by form in every document, with a digest of the known forms and all spans as text."""
    found = find_secrets(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s.kind != "random")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
