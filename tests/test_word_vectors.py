"""Word vectors learned from neighbours, on landed news and on made-up word lists."""

import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import context_vectors as C
from kestrel.plans import news


def test_vectors_are_sums_over_neighbours(spark):
    lists = [["a", "b", "c", "a", "d", "e", "f", "g"], ["alone"], [], ["b", "a"]]
    rows = C.context_vectors(spark.createDataFrame([(w,) for w in lists], "w array<string>"), F.col("w")).collect()
    hashes = {r.w: r.h for r in spark.createDataFrame([(w,) for w in {x for l in lists for x in l}], "w string").select("w", F.xxhash64("w").alias("h")).collect()}
    signs = {w: C._signs(np.array([h], np.int64))[0] for w, h in hashes.items()}
    expected = defaultdict(lambda: np.zeros(C.SIZE))
    for words in lists:
        for i, w in enumerate(words):
            expected[w] += sum((signs[x] for k, x in enumerate(words) if k != i and abs(k - i) <= C.REACH), np.zeros(C.SIZE))
    assert {r.word: r["count"] for r in rows} == Counter(w for l in lists for w in l)
    for r in rows:
        if r.word != "alone":
            assert np.allclose(r.vector, expected[r.word] / np.linalg.norm(expected[r.word]), atol=1e-6)
        assert np.linalg.norm(r.vector) == pytest.approx(1, abs=1e-5)


def test_words_of_one_language_are_closer(spark, sf001, tmp_out):
    rows = news.corpus_word_vectors(spark, sf001, f"{tmp_out}/vectors").collect()
    tokens = news.token_table(spark, sf001).join(news.news_rows(spark, sf001).select("item_id", "lang"), "item_id")
    words = tokens.where(F.col("token").rlike(r"[\p{L}\p{N}]")).groupBy("token").agg(F.count("*").alias("n"), F.collect_set("lang").alias("langs")).collect()
    assert {r.word: r["count"] for r in rows} == {r.token: r.n for r in words}
    vectors = {r.word: np.array(r.vector) for r in rows}
    assert {len(v) for v in vectors.values()} == {C.SIZE} and all(np.isfinite(v).all() and v.any() for v in vectors.values())
    known = [(r.token, r.langs[0]) for r in words if r.n >= 50 and len(r.langs) == 1]
    cosines: dict[bool, list] = {True: [], False: []}
    for (a, la), (b, lb) in combinations(known, 2):
        cosines[la == lb].append(vectors[a] @ vectors[b])
    assert np.mean(cosines[True]) > np.mean(cosines[False]) + 0.05
    kept = spark.read.parquet(os.path.join(tmp_out, "vectors"))
    assert news.embed_tokens(spark, sf001, kept).select("token").distinct().count() == len(rows)
