"""The rule ledger against plain counting, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from kestrel.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéß中", k=rng.randint(1, 9))) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(30)]
    passage = " ".join(words[:9])
    odd = [None, "", " \n\t", "one", "one word only", "x " * 3000, f"{passage} {passage} end", "1\n1\n\n \n1\n2", "é# $* |", "A" * 5000]
    return prose + odd + [p + "\n" + p for p in prose[:5]] + ["LOUD " * 3 + prose[0].upper(), prose[0], prose[0]]


def _measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    seen = Counter(tuple(words[i: i + 8]) for i in range(len(words) - 7))
    repeated = {k for i in range(len(words) - 7) if seen[tuple(words[i: i + 8])] > 1 for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), len(set(words))


@pytest.fixture(scope="module")
def judged(spark):
    docs = spark.createDataFrame(list(enumerate(_texts())), "doc_id long, text string").selectExpr("*", "'clash' AS failed", "'kept' AS other")
    return quality_rules.ledger(docs.repartition(3)).cache()


def test_measurements(judged):
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_different_words) for r in judged.collect()}
    assert found == {i: _measured(t) for i, t in enumerate(_texts())}
    assert judged.columns[:3] == ["doc_id", "text", "other"]


def test_policies_and_what_their_rules_cost(judged):
    texts = _texts()
    base = {r.doc_id for r in judged.where(quality_rules.passes("base")).collect()}
    measured = [_measured(t) for t in texts]
    assert base == {i for i, m in enumerate(measured) if m[0] >= 20 and 100 * m[4] <= 30 * m[0]}
    failed = {r.doc_id: r.failed for r in judged.collect()}
    costs = quality_rules.ablations(judged, "prose-1").collect()
    assert [r.rule for r in costs] == list(quality_rules.RULES)
    for i, r in enumerate(costs):
        assert r.n_failed == sum(f >> i & 1 for f in failed.values())
        assert r.n_alone == sum(f == 1 << i for f in failed.values())
        assert r.n_kept == sum(f == 0 for f in failed.values())


def test_empty_table(spark):
    judged = quality_rules.ledger(spark.createDataFrame([], "doc_id long, text string"))
    assert judged.collect() == []
    assert {(r.n_failed, r.n_alone, r.n_kept) for r in quality_rules.ablations(judged, "base").collect()} == {(0, 0, 0)}
