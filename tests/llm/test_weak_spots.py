"""Texts in no language, and long texts that took quadratic time.  All texts are made up."""

import base64
import random
import string
import time
import zlib

import numpy as np

from kestrel.llm import language_id, line_dedup, secrets


def test_texts_in_no_language_go(spark):
    rng = random.Random(6)
    words = {"aa": ["lorem", "dolor", "amet", "magna", "tempor"], "bb": ["schnitt", "wurf", "strich", "zwerg", "pflicht"], "cc": ["qué", "niño", "llave", "año", "hoja"], "dd": ["ktorý", "žena", "život", "dážď", "šťava"]}
    clean = [(i, " ".join(rng.choices(words[lang], k=rng.randint(20, 90))), lang) for i, lang in enumerate(list(words) * 125)]
    noise = ["".join(rng.choices(string.printable, k=400)) for _ in range(40)]
    docs = spark.createDataFrame(clean + [(1000 + i, t, None) for i, t in enumerate([*noise, "12 34", "ok"])], "doc_id long, text string, lang string")
    network = language_id.train(docs)
    kept = {r.doc_id for r in language_id.with_language(docs, network, language_id.least_score(docs, network)).collect()}
    assert set(range(500)) <= kept and 1041 in kept and 1040 not in kept
    assert len([i for i in kept if 1000 <= i < 1040]) < 10


def _seconds(job, *args) -> float:
    started = time.perf_counter()
    job(*args)
    return time.perf_counter() - started


def test_long_texts_take_time_in_proportion():
    lines = "\n".join(map(str, range(400_000)))
    keep = np.packbits(np.arange(400_000) % 2 == 0, bitorder="little").tobytes() + (400_000).to_bytes(8, "little")
    assert line_dedup._kept(lines, zlib.compress(keep)) == ("\n".join(map(str, range(0, 400_000, 2))), 200_000)
    assert _seconds(line_dedup._kept, lines, zlib.compress(keep)) < 2


def test_spans_of_known_forms_win(tmp_path):
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"".join(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256)))
    tokens = secrets.vocabulary(str(ranks))
    rng = random.Random(9)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(20_000)]
    text = " ".join(f"token={k}" if i % 2 else k for i, k in enumerate(keys))
    started = time.perf_counter()
    spans = secrets.secret_spans(text, tokens)
    assert time.perf_counter() - started < 10
    assert [text[a:b] for a, _, b in spans] == text.split(" ") and {k for _, k, _ in spans} == {0, 3}
