import pytest
from pyspark.sql import functions as F

from kestrel.operators.metrics import roc_auc
from kestrel.plans import posts as P
from tests.oracle import assert_same_rows

CASES = [
    (P.whitespace_tokens, P.WHITESPACE_TOKENS_SQL),
    (P.remove_stopwords, P.REMOVE_STOPWORDS_SQL),
    (P.expand_slang, P.EXPAND_SLANG_SQL),
    (P.clean_posts, P.CLEAN_POSTS_SQL),
    (P.term_counts, P.TERM_COUNTS_SQL),
    (P.tf_idf, P.TF_IDF_SQL),
    (P.batch_word_count, P.BATCH_WORD_COUNT_SQL),
    (P.post_label_recode, P.POST_LABEL_RECODE_SQL),
    (P.rule_predictions, P.RULE_PREDICTIONS_SQL),
    (P.classification_accuracy, P.CLASSIFICATION_ACCURACY_SQL),
    (P.confusion_matrix, P.CONFUSION_MATRIX_SQL),
    (P.classification_report_table, P.CLASSIFICATION_REPORT_SQL),
    (P.roc_auc_table, P.ROC_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    root = f"{data_root}/odd"
    assert_same_rows(job(spark, root), root, sql)


def test_whitespace_split_edges(spark):
    from kestrel.functions.text import whitespace_split

    # made-up bodies for the test
    rows = [("A  b",), ("",), ("  \t ",), (" x\ty\n",), (None,)]
    got = [r.t for r in spark.createDataFrame(rows, "s string").select(whitespace_split(F.col("s")).alias("t")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "x", "y"], None]


def test_hashed_buckets_match_exploded_counts(spark, sf001):
    ours = {r.post_id: dict(zip(r.indices, r["values"])) for r in P.hashed_term_frequencies(spark, sf001).collect()}
    kept = P.remove_stopwords(spark, sf001).filter("kept IS NOT NULL")
    pairs = kept.select("post_id", F.explode("kept").alias("t")).filter("t <> ''")
    counts = pairs.groupBy("post_id", F.pmod(F.hash("t"), F.lit(5000)).alias("b")).count().collect()
    want = {}
    for r in counts:
        want.setdefault(r.post_id, {})[r.b] = float(r["count"])
    assert {k: v for k, v in ours.items() if v} == want
    assert all(idx == sorted(idx) for idx in (list(v) for v in ours.values()))


def test_roc_auc_is_exact_with_ties(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 30))) for _ in range(3000)] + [(1, None), (None, 0.5)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = roc_auc(df, "label", "score", buckets=16).first()
    pos = [s for l, s in rows if l == 1 and s is not None]
    neg = [s for l, s in rows if l == 0 and s is not None]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert (got.positives, got.negatives) == (len(pos), len(neg))
    assert got.auc == pytest.approx(want, abs=1e-12)
    assert roc_auc(df.filter("label = 1"), "label", "score").first().auc is None


def test_post_sample_is_seeded_and_distinct(spark, sf001):
    a = P.post_sample(spark, sf001).collect()
    b = P.post_sample(spark, sf001).collect()
    assert len(a) == 10 and len({r.post_id for r in a}) == 10
    assert {r.post_id for r in a} == {r.post_id for r in b}
    assert {r.post_id for r in P.post_sample(spark, sf001, seed=7).collect()} != {r.post_id for r in a}


def test_tfidf_logistic_laws(spark, sf001):
    fit = P.fit_tfidf_logistic(spark, sf001)
    rows = fit.predictions.collect()
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == int(r.probability > 0.5) for r in rows)
    assert fit.metrics["auc"] >= 0.85


def test_counts_logistic_auc(spark, sf001):
    rows = P.hate_counts_logistic_auc(spark, sf001).collect()
    assert len({r.auc for r in rows}) == 1 and rows[0].auc >= 0.85


def test_svm_report_laws(spark, sf001):
    fit = P.fit_svm_report(spark, sf001)
    rows = fit.predictions.collect()
    assert all((r.sentiment == "Hate Tweet") == (r.prediction == 1) for r in rows)
    assert len(rows) == P.post_rows(spark, sf001).select("post_id").distinct().count()
    assert fit.metrics["f1_class1"] >= 0.7
