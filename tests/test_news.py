import math

import pytest
from pyspark.sql import functions as F

from kestrel.plans import news as N
from tests.oracle import assert_same_rows

CASES = [
    (N.token_table, N.TOKEN_TABLE_SQL),
    (N.sentence_table, N.SENTENCE_TABLE_SQL),
    (N.category_counts, N.CATEGORY_COUNTS_SQL),
    (N.category_mean_words, N.CATEGORY_MEAN_WORDS_SQL),
    (N.token_count_histogram, N.TOKEN_COUNT_HISTOGRAM_SQL),
    (N.token_count_density, N.TOKEN_COUNT_DENSITY_SQL),
    (N.stem_corpus, N.STEM_CORPUS_SQL),
    (N.compare_stemmings, N.COMPARE_STEMMINGS_SQL),
    (N.tag_corpus, N.TAG_CORPUS_SQL),
    (N.lemmatize_corpus, N.LEMMATIZE_CORPUS_SQL),
    (N.polarity_sentiment, N.POLARITY_SENTIMENT_SQL),
    (N.emotions_present, N.EMOTIONS_PRESENT_SQL),
    (N.emotions_ranked, N.EMOTIONS_RANKED_SQL),
    (N.embed_tokens, N.EMBED_TOKENS_SQL),
    (N.pair_similarity, N.PAIR_SIMILARITY_SQL),
    (N.similar_words, N.SIMILAR_WORDS_SQL),
    (N.news_ngram_counts, N.NGRAM_COUNTS_SQL),
    (N.bigram_model, N.BIGRAM_MODEL_SQL),
    (N.sequence_probability, N.SEQUENCE_PROBABILITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    root = f"{data_root}/odd"
    assert_same_rows(job(spark, root), root, sql)


def test_token_law(spark, sf001):
    bodies = {r.item_id: r.body for r in N.news_rows(spark, sf001).collect()}
    toks = N.token_table(spark, sf001).groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("t")).collect()
    for r in toks:
        assert "".join(x.token for x in r.t) == "".join(bodies[r.item_id].split())


def test_language_identification_accuracy(spark, sf001):
    fit = N.fit_language_model(spark, sf001)
    assert fit.metrics["accuracy"] >= 0.95
    rows = fit.predictions.collect()
    assert len(rows) == len({r.item_id for r in rows})
    langs = {r.lang for r in rows if r.lang}
    assert {r.predicted_lang for r in rows} <= langs | {"unknown"}


def test_profile_is_consistent(spark, sf001):
    prof = {r.item_id: r for r in N.news_text_profile(spark, sf001).collect()}
    counts = {r.item_id: r["count"] for r in N.token_table(spark, sf001).groupBy("item_id").count().collect()}
    sents = {r.item_id: r["count"] for r in N.sentence_table(spark, sf001).groupBy("item_id").count().collect()}
    for k, r in prof.items():
        assert r.n_tokens == counts.get(k, 0) == len(r.tokens)
        assert r.n_sentences == sents.get(k, 0)


def test_histogram_and_density_laws(spark, sf001):
    hist = N.token_count_histogram(spark, sf001).collect()
    n = N.body_token_counts(spark, sf001).count()
    assert len(hist) == 30 and sum(r["count"] for r in hist) == n
    dens = sorted(N.token_count_density(spark, sf001).collect(), key=lambda r: r.point)
    step = dens[1].value - dens[0].value
    assert sum(r.density for r in dens) * step == pytest.approx(1.0, abs=0.02)


def test_bigram_probabilities_sum_to_at_most_one(spark, sf001):
    sums = N.bigram_model(spark, sf001).groupBy("w1").agg(F.sum("probability").alias("s")).collect()
    assert all(r.s <= 1.0 + 1e-9 for r in sums)


def test_stem_fixtures(spark):
    from kestrel.operators.text import apply_stemmer

    rules = [
        {"ruleset": "en_light", "step": 1, "suffix": "s", "replacement": "", "min_stem": 2},
        {"ruleset": "en_light", "step": 1, "suffix": "ies", "replacement": "y", "min_stem": 2},
        {"ruleset": "en_light", "step": 2, "suffix": "ing", "replacement": "", "min_stem": 2},
        {"ruleset": "en_light", "step": 2, "suffix": "ness", "replacement": "", "min_stem": 3},
    ]
    words = spark.createDataFrame([("ponies",), ("runnings",), ("is",), ("kindness",), ("ness",)], "word string").withColumn("rs", F.lit("en_light"))
    got = {r.word: r.stem for r in apply_stemmer(words, "word", "rs", rules, "stem").collect()}
    assert got == {"ponies": "pony", "runnings": "runn", "is": "is", "kindness": "kindnes", "ness": "nes"}


def test_valence_labels_follow_compound(spark, sf001):
    for r in N.valence_sentiment(spark, sf001).collect():
        want = "Positive" if r.compound >= 0.05 else "Negative" if r.compound <= -0.05 else "Neutral"
        assert r.label == want
        assert r.negative + r.neutral + r.positive == pytest.approx(1.0) or (r.negative, r.neutral, r.positive) == (0.0, 0.0, 0.0)
        assert -1.0 <= r.compound <= 1.0 and math.isfinite(r.compound)
