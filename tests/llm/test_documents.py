"""Corpus operators on small made-up documents, against brute-force versions.  All texts are invented for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import decontamination, fingerprints, language_id, line_dedup, ngram_join, packing, passages, secrets
from kestrel.llm.components import components

SCHEMA = "doc_id long, text string, keep string, n int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 7))) for _ in range(400)]
    base = [rng.choices(words, k=rng.randint(1, 160)) for _ in range(60)]
    shared = rng.choices(words, k=50)
    near = []
    for i in range(25):  # copies with a word changed here and there
        copy = list(base[i % 5] + base[5])
        copy[rng.randrange(len(copy))] = "changed"
        near.append(copy)
    quoting = [rng.choices(words, k=20) + shared + rng.choices(words, k=i) for i in range(6)]
    lines = ["a line that many documents share\n" + " ".join(b) + "\n \tA LINE that many documents SHARE" for b in base[:7]]
    odd = [None, "", " \n\t", "one", "One", "x " * 300, "\n\n", "a line that many documents share"]
    return [" ".join(x) for x in base + near + quoting] + lines + odd + [" ".join(base[0])] * 4


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [(i * 3 % 1000, t, "clash", i) for i, t in enumerate(_texts())] + [(None, "no id, but some words here and there", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def _shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_ngram_join(docs, rows):
    sets = {i: _shingles(t) for i, t, *_ in rows if i is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.linked_documents(docs).collect() if r.doc_id is not None}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = ngram_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group.values()))


def test_similar_texts_meet_once(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(30):  # likenesses from about 0.65 to 0.8
        copy = list(base)
        for k in rng.sample(range(400), 6):
            copy[k] = f"changed{i}x{k}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = spark.sparkContext.broadcast(ngram_join.shingle_counts(docs, 5))
    classes = ngram_join.shingle_classes(docs, 5, counts).withColumnRenamed("n_shingles", "n").cache()
    met = ngram_join.prefix_rows(docs, 5, counts).withColumn("root", F.col("set_id"))
    names = {r.set_id: r.doc_id for r in classes.collect()}
    pairs = [tuple(sorted((names[r.a], names[r.b]))) for r in ngram_join.meetings(met, classes).collect()]
    sets = [_shingles(t) for t in texts]
    linked = {(a, b) for b in range(30) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert 20 < len(linked) < 415 and linked <= set(pairs)
    assert len(pairs) <= 1.1 * len(set(pairs))


def test_components_of_a_chain(spark, monkeypatch):
    monkeypatch.setattr("kestrel.llm.components.TASK_LINKS", 40)  # several tasks, so that stars are contracted in rounds
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 300), (5, 5)], "a long, b long").repartition(4)
    got = {r.id: r.root for r in components(links).collect()}
    assert got == {i: 0 for i in range(101)} | {200: 200, 300: 200}


def test_repeated_lines(docs, rows):
    key = lambda x: re.sub("[A-Z]+", lambda m: m[0].lower(), x.strip(" \t\n\v\f\r"))
    held = defaultdict(set)
    for i, t, *_ in rows:
        for line in (t or "").split("\n"):
            if i is not None:
                held[key(line)].add(i)
    for r in line_dedup.drop_repeated_lines(docs).collect():
        lines = (next(t for i, t, *_ in rows if i == r.doc_id) or "").split("\n")
        left = [x for x in lines if r.doc_id is None or len(key(x)) < 20 or len(held[key(x)]) < 3 or r.doc_id == max(held[key(x)])]
        assert (r.text or "", r.lines_before, r.lines_dropped) == ("\n".join(left), len(lines), len(lines) - len(left))


def test_repeated_passages(docs, rows):
    split = [(i, WORD.findall(t or "")) for i, t, *_ in rows]
    counts = Counter(tuple(w[k: k + 35]) for _, w in split for k in range(len(w) - 34))
    expected = {}
    for i, words in split:
        lost = {j for k in range(len(words) - 34) if counts[tuple(words[k: k + 35])] > 1 for j in range(k, k + 35)}
        expected[i] = (" ".join(w for j, w in enumerate(words) if j not in lost), len(words), len(lost))
    got = passages.drop_repeated_passages(docs).collect()
    assert {r.doc_id: (r.text, r.words_before, r.words_dropped) for r in got} == expected
    assert sum(r.words_dropped for r in got) > 500


def test_packing_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, capacity=64, with_ids=True).checkpoint()
    placed = packing.pack_pieces(pieces, 64).collect()
    tokenizer, whole = Tokenizer.from_file(path), defaultdict(list)
    for r in sorted(placed, key=lambda r: r.start):
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.start == len(whole[r.doc_id]) == 64 * r.piece
        whole[r.doc_id] += r.ids
    assert whole == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows}
    bins = defaultdict(list)
    for r in placed:
        bins[r.sequence_id].append((r.offset, r.length))
    assert all(sum(n for _, n in b) <= 64 and all(a == sum(n for o, n in b if o < a) for a, _ in b) for b in bins.values())
    assert len(bins) <= -(-sum(r.length for r in placed) // 64) + 1
    sequences = packing.sequences(packing.pack_pieces(pieces, 64)).collect()
    assert sum(len(r.ids) for r in sequences) == sum(map(len, whole.values()))


def test_benchmark_items(spark, docs, rows):
    long_text = next(t for _, t, *_ in rows if t and len(t.split()) > 100)
    items = [(1, " ".join(long_text.split()[10:40]).upper() + "!"), (2, "words that no document holds at all anywhere"), (3, None), (4, "one"), (5, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    plain = lambda t: _shingles(re.sub(r"[\x00-/:-@\[-`{-\x7f]", " ", t or ""))
    expected = {(i, k) for i, t, *_ in rows for k, x in items if plain(x) and len(plain(x) & plain(t)) >= 0.75 * len(plain(x))}
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, table).collect()} == expected
    held = {i for i, _ in expected}
    assert Counter(r.doc_id for r in decontamination.without_items(docs, table).collect()) == Counter(i for i, *_ in rows if i not in held)


def test_secrets(spark):
    # All credentials are made up.
    texts = [
        'password = "abc12" token: abcdef1 AKIA' + "A1" * 8 + " AKIA123",
        "deadbeef" * 3 + " ſecret=abcdef token=token:abcdefgh",
        "key é zQ7xK2vR9pLm4TnW8sYd3GhJ and an_ordinary_identifier_of_words and 123e4567-e89b-12d3-a456-426614174000", None, "",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(df, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start: s.end]) for s in r.spans] for r in found.collect()}
    assert got[0] == [("assign", "token: abcdef1"), ("access", "AKIA" + "A1" * 8)]
    assert got[1] == [("hex", "deadbeef" * 3)]
    assert got[2] == [("random", "zQ7xK2vR9pLm4TnW8sYd3GhJ")]
    assert got[3] == got[4] == []


def test_short_benchmark_items(spark):
    texts = ["we all know that the blue whale sings at night", "Blue whale!", "blue is the whale that sings at night", "whale", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Blue whale"), (2, "sings at night."), (3, "whale sings at dawn")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(df, items).collect()} == {(0, 1), (0, 2), (1, 1), (2, 2)}


def _random_strings(text: str) -> list[str]:
    known = secrets.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return [text[a:b] for a, kind, b in secrets.secret_spans(text, known) if secrets.KINDS[kind] == "random"]


def test_secrets_beside_punctuation():
    # All credentials are made up.
    key, other = "zQ7xK2vR9pLm4TnW8sYd3GhJ", "Xw93kfPqZ7vbN2mRt6LcYh5D"
    assert _random_strings(f"The key is {key}.") == [key]
    assert _random_strings(f"db://user:{key}@host.example.org") == [key]
    assert _random_strings(f"{key}.{other}") == [key, other]


def test_secrets_without_digits_or_in_groups():
    # All credentials are made up.
    for key in ("qzxkvjwpmrtbnhgfdlcs", "abkq-efzh-ijxl-mnwp-qrvt", "QZXK_7741_VJWP_0932_MRTB"):
        assert _random_strings(f"use {key} here") == [key]
    plain = "an_ordinary_identifier_of_words SPARK_LOCAL_DIRS_CONFIG_KEY 2024-01-02-12-30-45 --------------------- D41D8CD98F00B204E9800998ECF8427E"
    assert _random_strings(plain + " https://example.org/news/2024/01/02/some-news-story-here /items/123e4567-e89b-12d3-a456-426614174000") == []


def test_fingerprints_estimate_likeness(docs, rows):
    df = fingerprints.with_fingerprint(docs.where("text IS NOT NULL"), "text", "f").select("doc_id", "text", "f").orderBy("n").collect()
    by_text = defaultdict(set)
    for r in df:
        by_text[r.text].add(r.f)
        assert re.fullmatch("[0-9a-f]{128}", r.f)
    assert all(len(f) == 1 for f in by_text.values())
    pairs = docs.sparkSession.createDataFrame([(a.text, b.text, a.f, b.f) for a in df[60:85] for b in df[55:85]], "s string, t string, a string, b string")
    errors = [r.e - len(_shingles(r.s) & _shingles(r.t)) / len(_shingles(r.s) | _shingles(r.t)) for r in pairs.select("s", "t", fingerprints.likeness("a", "b").alias("e")).collect()]
    assert abs(np.mean(errors)) < 0.05 and np.std(errors) < 0.1


def test_next_document(spark):
    ids = [5, -3, 900, 17, 2, 40, 41]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    order = sorted(ids)
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(df, "doc_id", "text").collect()}
    assert got == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1], strict=True)}


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    syllables = {"aa": ["tion", "the", "ing"], "bb": ["ción", "os", "ñe"], "cc": ["ung", "sch", "ß"]}
    texts = [(i, " ".join("".join(rng.choices(syllables[k], k=2)) for _ in range(rng.randint(3, 90))), k) for i in range(300) for k in [rng.choice(list(syllables))]]
    df = spark.createDataFrame([*texts, (900, None, "aa"), (901, "12 !?", None), (None, "thetion ingthe", None)], "doc_id long, text string, lang string")
    network = language_id.train(df)
    got = {r.doc_id: r for r in language_id.identify(df, network).collect()}
    tested = {r.doc_id for r in df.where(language_id.held_out(df.doc_id)).collect()}
    right = [got[i].lang_pred == k for i, _, k in texts if i in tested]
    assert len(right) > 30 and np.mean(right) > 0.95
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901)] == [("und", 0.0)] * 2
    assert language_id.with_language(df, network).count() == 301


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        ngram_join.one_of_each(none), line_dedup.drop_repeated_lines(none), passages.drop_repeated_passages(none), packing.pack_documents(none, tokenizer),
        decontamination.without_items(none, items), decontamination.contained_items(none, items), fingerprints.with_next(none, "doc_id", "text"),
        language_id.identify(none, language_id.train(none.withColumn("lang", none.text))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
