"""Social posts with hate labels: tokens, stop words, slang, cleaning, term features, metrics, models.

Input ``posts``: one row per ``post_id`` (equal ids are exact copies); label 1 hate,
0 not, -1 legacy unknown, or NULL.  English word lists come from ``lexicon`` and
plural noun lemmas from ``word_forms``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF, RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.hashing import seeded_uniform, split_label
from kestrel.functions.text import (
    LETTER_OR_DIGIT_RUN_SPLIT,
    NON_WORD_RUN,
    TERM_PATTERN,
    lookup_or_keep,
    split_nonempty,
    string_array,
    string_map,
    whitespace_split,
)
from kestrel.functions.time import strip_ws
from kestrel.operators.cleaning import recode
from kestrel.operators.lexicon import term_map, terms
from kestrel.operators.metrics import accuracy, classification_report, confusion_counts, roc_auc, scalar_metrics
from kestrel.operators.models import FitResult
from kestrel.session import collect_small
from kestrel.sources.tables import read_table

SEED = 42
HASH_BUCKETS = 5000
ANGER_EMOTIONS = ["angry", "disgusted"]


def post_rows(spark: SparkSession, root: str) -> DataFrame:
    """Posts with exact repeats once (equal post ids are copies, so the key columns suffice)."""
    return read_table(spark, root, "posts").select("post_id", "label", "body").dropDuplicates()


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lexicon")


def stopwords(spark: SparkSession, root: str, lang: str = "en") -> list[str]:
    return terms(lexicon(spark, root), "stopword", lang)


def whitespace_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased body split at every white-space character (empty pieces kept, trailing dropped)."""
    df = post_rows(spark, root).withColumn("tokens", whitespace_split(F.col("body")))
    return df.select("post_id", "tokens", F.size("tokens").cast("int").alias("n_tokens")).withColumn(
        "n_tokens", F.when(F.col("tokens").isNotNull(), F.col("n_tokens"))
    )


def kept_tokens(tokens: F.Column, stops: list[str]) -> F.Column:
    stop_arr = string_array([s.lower() for s in stops])
    return F.filter(tokens, lambda t: ~F.array_contains(stop_arr, F.lower(t)))


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace tokens without English stop words (case-insensitive), order kept."""
    stops = stopwords(spark, root)
    df = whitespace_tokens(spark, root).withColumn("kept", kept_tokens(F.col("tokens"), stops))
    return df.select("post_id", "kept", (F.size("tokens") - F.size("kept")).cast("int").alias("n_removed")).withColumn(
        "n_removed", F.when(F.col("kept").isNotNull(), F.col("n_removed"))
    )


def expand_slang(spark: SparkSession, root: str) -> DataFrame:
    """Shorthand tokens replaced by their expansions, each expansion staying one token."""
    slang = string_map(term_map(lexicon(spark, root), "slang", "label"))
    df = post_rows(spark, root).withColumn("raw", split_nonempty(F.lower(F.col("body")), r"\s+"))
    return df.select(
        "post_id",
        lookup_or_keep(F.col("raw"), slang).alias("tokens"),
        F.size(F.filter("raw", lambda t: F.map_contains_key(slang, t))).cast("int").alias("n_replaced"),
    ).withColumn("n_replaced", F.when(F.col("tokens").isNotNull(), F.col("n_replaced")))


def cleaner(spark: SparkSession, root: str):
    """The post cleaner as a function from a body column to cleaned text."""
    lex = lexicon(spark, root)
    slang = string_map(term_map(lex, "slang", "label"))
    stop_arr = string_array(terms(lex, "stopword"))
    forms = read_table(spark, root, "word_forms").filter((F.col("lang") == "en") & (F.col("pos") == "NNS")).select("word", "lemma")
    plural = string_map({r["word"]: r["lemma"] for r in collect_small(forms)})

    def clean(body: F.Column) -> F.Column:
        text = strip_ws(F.regexp_replace(F.lower(body), NON_WORD_RUN, " "))
        toks = lookup_or_keep(F.split(text, " ", -1), slang)
        toks = F.transform(toks, lambda t: F.regexp_replace(t, r"\p{Nd}", ""))
        toks = F.filter(toks, lambda t: (F.length(t) > 2) & ~F.array_contains(stop_arr, t))
        return F.when(body.isNotNull(), F.array_join(lookup_or_keep(toks, plural), " "))

    return clean


def clean_posts(spark: SparkSession, root: str) -> DataFrame:
    """Normalised text: lowercase, punctuation out, slang expanded, digits, short and stop words out, plural lemmas."""
    clean = cleaner(spark, root)
    return post_rows(spark, root).select("post_id", clean(F.col("body")).alias("cleaned"))


def term_counts(spark: SparkSession, root: str, max_df: float = 0.5) -> DataFrame:
    """Per-post counts of terms of the cleaned text, dropping terms found in over half of the posts."""
    docs = clean_posts(spark, root).filter(F.col("cleaned").isNotNull())
    n_docs = docs.count()
    pairs = docs.select("post_id", F.explode(F.regexp_extract_all("cleaned", F.lit(TERM_PATTERN), 0)).alias("term"))
    counts = pairs.groupBy("post_id", "term").agg(F.count(F.lit(1)).cast("int").alias("count"))
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")).filter(F.col("df") <= F.lit(max_df * n_docs))
    # A frequent term is a skewed join key; adaptive execution splits its partition.
    return counts.join(df, "term").select("post_id", "term", "count", "df")


def tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """Term frequency of kept tokens weighted by ln((N + 1) / (df + 1))."""
    kept = remove_stopwords(spark, root).filter(F.col("kept").isNotNull())
    n_docs = kept.count()
    pairs = kept.select("post_id", F.explode("kept").alias("term")).filter(F.col("term") != "")
    tf = pairs.groupBy("post_id", "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    out = tf.join(df, "term").withColumn("idf", F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)))
    return out.select("post_id", "term", "tf", "df", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def hashed_buckets(tokens: F.Column, buckets: int = HASH_BUCKETS) -> F.Column:
    """Bucket of each token: Spark SQL's Murmur3 hash (seed 42) modulo the bucket count.

    (MLlib's HashingTF uses a corrected Murmur3 variant, so its indices differ; this
    one stays a plain SQL expression.)
    """
    return F.transform(tokens, lambda t: F.pmod(F.hash(t), F.lit(buckets)))


def hashed_term_frequencies(spark: SparkSession, root: str, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Each post's kept tokens counted in hashed buckets, as a sparse vector (sorted indices, values).

    Computed per row with array functions: no explode, no shuffle.
    """
    kept = remove_stopwords(spark, root).filter(F.col("kept").isNotNull())
    b = hashed_buckets(F.filter("kept", lambda t: t != ""), buckets)
    n = F.size("b")
    # Equal buckets are neighbours once sorted; a count is the distance between two starts.
    places = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    starts = F.filter(places, lambda i: (i == 0) | (F.get("b", i) != F.get("b", i - 1)))
    kept = kept.withColumn("b", F.array_sort(b)).withColumn("starts", starts)
    ends = F.when(n > 0, F.concat(F.slice("starts", 2, F.size("starts")), F.array(n))).otherwise(F.col("starts"))
    return kept.select(
        "post_id",
        n.cast("int").alias("n_terms"),
        F.transform("starts", lambda i: F.get("b", i)).alias("indices"),
        F.zip_with("starts", ends, lambda a, z: (z - a).cast("double")).alias("values"),
    )


def batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Words split at single spaces, case and punctuation kept, counted over all bodies."""
    words = post_rows(spark, root).filter(F.col("body").isNotNull()).select(F.explode(F.split("body", " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def post_label_recode(spark: SparkSession, root: str) -> DataFrame:
    """The legacy unknown label -1 recoded to class 3."""
    df = post_rows(spark, root)
    return df.select("post_id", "label", recode("label", {-1: 3}).cast("int").alias("label_recoded"))


def post_sample(spark: SparkSession, root: str, n: int = 10, seed: int = SEED) -> DataFrame:
    """Exactly ``n`` distinct posts drawn uniformly, the same for a seed however the table is split.

    Each post id gets a seeded hash; the ``n`` smallest win.  Only ids take part in
    the distributed top-n; bodies are fetched for the winners alone.
    """
    raw = read_table(spark, root, "posts")
    ids = raw.select("post_id").distinct().withColumn("u", seeded_uniform(seed, "post_id"))
    chosen = ids.orderBy("u", "post_id").limit(n).select("post_id")
    return raw.join(F.broadcast(chosen), "post_id").select("post_id", "body").dropDuplicates(["post_id"])


def rule_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in classifier: hateful when a post holds an angry or disgusted emotion word."""
    angry = string_array(terms(lexicon(spark, root), "emotion", labels=ANGER_EMOTIONS))
    df = post_rows(spark, root).filter(F.col("label").isin(0, 1))
    toks = split_nonempty(F.lower(F.coalesce(F.col("body"), F.lit(""))), LETTER_OR_DIGIT_RUN_SPLIT)
    score = F.size(F.filter(toks, lambda t: F.array_contains(angry, t))).cast("int")
    return df.select("post_id", "label", score.alias("score")).withColumn("prediction", (F.col("score") >= 1).cast("int"))


def classification_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return accuracy(rule_predictions(spark, root), "label", "prediction")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return confusion_counts(rule_predictions(spark, root), "label", "prediction")


def classification_report_table(spark: SparkSession, root: str) -> DataFrame:
    return classification_report(rule_predictions(spark, root), "label", "prediction")


def roc_auc_table(spark: SparkSession, root: str) -> DataFrame:
    return roc_auc(rule_predictions(spark, root), "label", "score")


def labelled(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Labelled posts (0 or 1) with the body defaulted to empty text and a seeded split on post id."""
    df = post_rows(spark, root).filter(F.col("label").isin(0, 1))
    return df.select("post_id", F.col("label").cast("int").alias("label"), F.coalesce("body", F.lit("")).alias("text"), split_label(seed, 0.8, "post_id").alias("split"))


def fit_tfidf_logistic(spark: SparkSession, root: str) -> FitResult:
    """Whitespace tokens, stop words out, 5,000 hashed terms, IDF and logistic regression, fitted on train."""
    data = labelled(spark, root)
    stages = [
        Tokenizer(inputCol="text", outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="kept", stopWords=stopwords(spark, root), caseSensitive=False),
        HashingTF(inputCol="kept", outputCol="tf", numFeatures=HASH_BUCKETS),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label"),
    ]
    label = F.col("label").cast("double")
    model = Pipeline(stages=stages).fit(data.filter(F.col("split") == "train").withColumn("label", label))
    scored = model.transform(data.filter(F.col("split") == "test"))
    out = scored.select("post_id", "label", vector_to_array("probability")[1].alias("probability"), F.col("prediction").cast("int").alias("prediction"))

    def evaluate() -> dict:
        m = scalar_metrics(accuracy(out, "label", "prediction"))
        m["auc"] = scalar_metrics(roc_auc(out, "label", "probability"))["auc"]
        return m

    return FitResult(out, model, evaluate)


def hate_tfidf_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Held-out labelled posts with the probability of hate and the 0/1 prediction."""
    return fit_tfidf_logistic(spark, root).predictions


# No term of the training posts is left out of a vocabulary.
ALL_TERMS = 2**31 - 1


def fit_counts_logistic(spark: SparkSession, root: str) -> FitResult:
    """Raw counts over the training vocabulary (stop words out) and logistic regression."""
    data = labelled(spark, root)
    stages = [
        Tokenizer(inputCol="text", outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="kept", stopWords=stopwords(spark, root), caseSensitive=False),
        CountVectorizer(inputCol="kept", outputCol="features", vocabSize=ALL_TERMS),
        LogisticRegression(featuresCol="features", labelCol="label"),
    ]
    model = Pipeline(stages=stages).fit(data.filter(F.col("split") == "train").withColumn("label", F.col("label").cast("double")))
    scored = model.transform(data.filter(F.col("split") == "test")).select("post_id", "label", vector_to_array("probability")[1].alias("score"))
    return FitResult(scored, model, lambda: scalar_metrics(roc_auc(scored, "label", "score")))


def hate_counts_logistic_auc(spark: SparkSession, root: str) -> DataFrame:
    """Held-out posts with their hate score and the test AUC (the same on every row)."""
    fit = fit_counts_logistic(spark, root)
    return fit.predictions.withColumn("auc", F.lit(fit.metrics["auc"]).cast("double"))


def fit_svm_report(spark: SparkSession, root: str, c: float = 1.0, seed: int = SEED) -> FitResult:
    """Cleaned posts, term counts (terms in over half the training posts dropped), linear SVM.

    The cost ``c`` maps to MLlib's mean-loss objective as ``regParam = 1 / (c * n_train)``.
    Every distinct post is then labelled Hate Tweet or Not Hate.
    """
    clean = cleaner(spark, root)
    posts = post_rows(spark, root).select("post_id", "label", clean(F.col("body")).alias("cleaned"))
    posts = posts.withColumn("text", F.coalesce("cleaned", F.lit(""))).withColumn("split", split_label(seed, 0.8, "post_id"))
    lab = posts.filter(F.col("label").isin(0, 1)).withColumn("label", F.col("label").cast("double"))
    train = lab.filter(F.col("split") == "train")
    n_train = train.count()
    stages = [
        RegexTokenizer(inputCol="text", outputCol="terms", pattern=TERM_PATTERN, gaps=False, toLowercase=False, minTokenLength=2),
        CountVectorizer(inputCol="terms", outputCol="features", maxDF=0.5, vocabSize=ALL_TERMS),
        LinearSVC(featuresCol="features", labelCol="label", regParam=1.0 / (c * max(n_train, 1)), standardization=False),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(posts).select(
        "post_id", "cleaned", F.col("prediction").cast("int").alias("prediction"), "label", "split"
    )
    out = scored.select(
        "post_id", "cleaned", "prediction",
        F.when(F.col("prediction") == 1, F.lit("Hate Tweet")).otherwise(F.lit("Not Hate")).alias("sentiment"),
    )

    def evaluate() -> dict:
        test = scored.filter(F.col("label").isin(0, 1) & (F.col("split") == "test"))
        m = scalar_metrics(accuracy(test, "label", "prediction"))
        report = [r.asDict() for r in classification_report(test, "label", "prediction").collect()]
        m["report"] = report
        m["f1_class1"] = next((r["f1"] for r in report if r["class"] == "1"), 0.0)
        return m

    return FitResult(out, model, evaluate)


def hate_svm_report(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct post with its cleaned text, SVM prediction and Hate Tweet / Not Hate label."""
    return fit_svm_report(spark, root).predictions


# ---------------------------------------------------------------------------
# DuckDB SQL for the fully determined jobs.

_POSTS_SQL = "(SELECT DISTINCT post_id, label, body FROM posts)"
_WS = r"[ \t\n\r\f\v]"
_STOPS_SQL = "(SELECT list(lower(term)) AS stops FROM lexicon WHERE kind = 'stopword' AND lang = 'en')"

_WHITESPACE_SQL = rf"""
(SELECT post_id, CASE WHEN body IS NULL THEN NULL WHEN lower(body) = '' THEN ['']
                      WHEN regexp_replace(lower(body), '{_WS}+\z', '') = '' THEN []::VARCHAR[]
                      ELSE regexp_split_to_array(regexp_replace(lower(body), '{_WS}+\z', ''), '{_WS}') END AS tokens
 FROM {_POSTS_SQL})
"""

WHITESPACE_TOKENS_SQL = f"SELECT post_id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM {_WHITESPACE_SQL}"

_KEPT_SQL = f"""
(SELECT post_id, tokens, list_filter(tokens, lambda t: NOT list_contains(s.stops, lower(t))) AS kept
 FROM {_WHITESPACE_SQL}, {_STOPS_SQL} AS s)
"""

REMOVE_STOPWORDS_SQL = f"SELECT post_id, kept, CAST(len(tokens) - len(kept) AS INTEGER) AS n_removed FROM {_KEPT_SQL}"

EXPAND_SLANG_SQL = rf"""
WITH m AS (SELECT map(list(term), list(label)) AS m FROM lexicon WHERE kind = 'slang' AND lang = 'en'),
t AS (SELECT post_id, list_filter(regexp_split_to_array(lower(body), '{_WS}+'), lambda x: x <> '') AS raw FROM {_POSTS_SQL})
SELECT post_id, list_transform(raw, lambda x: coalesce(m.m[x], x)) AS tokens,
       CAST(len(list_filter(raw, lambda x: m.m[x] IS NOT NULL)) AS INTEGER) AS n_replaced
FROM t, m
"""

_CLEANED_SQL = rf"""
(WITH m AS (SELECT map(list(term), list(label)) AS slang FROM lexicon WHERE kind = 'slang' AND lang = 'en'),
 st AS (SELECT list(term) AS stops FROM lexicon WHERE kind = 'stopword' AND lang = 'en'),
 pl AS (SELECT map(list(word), list(lemma)) AS plural FROM word_forms WHERE lang = 'en' AND pos = 'NNS'),
 a AS (SELECT post_id, body, string_split(regexp_replace(regexp_replace(lower(body), '[^\p{{L}}\p{{N}}_]+', ' ', 'g'), '^\s+|\s+\z', '', 'g'), ' ') AS t0
       FROM {_POSTS_SQL}),
 b AS (SELECT post_id, body, list_transform(t0, lambda x: regexp_replace(coalesce(m.slang[x], x), '\p{{Nd}}', '', 'g')) AS t1 FROM a, m),
 c AS (SELECT post_id, body, list_filter(t1, lambda x: length(x) > 2 AND NOT list_contains(st.stops, x)) AS t2 FROM b, st)
 SELECT post_id, CASE WHEN body IS NULL THEN NULL ELSE array_to_string(list_transform(t2, lambda x: coalesce(pl.plural[x], x)), ' ') END AS cleaned
 FROM c, pl)
"""

CLEAN_POSTS_SQL = f"SELECT post_id, cleaned FROM {_CLEANED_SQL}"

TERM_COUNTS_SQL = rf"""
WITH d AS (SELECT post_id, cleaned FROM {_CLEANED_SQL} WHERE cleaned IS NOT NULL),
n AS (SELECT count(*) AS n FROM d),
p AS (SELECT post_id, unnest(regexp_extract_all(cleaned, '[\p{{L}}\p{{N}}_]{{2,}}')) AS term FROM d),
c AS (SELECT post_id, term, CAST(count(*) AS INTEGER) AS count FROM p GROUP BY ALL),
f AS (SELECT term, count(*) AS df FROM c GROUP BY term)
SELECT post_id, term, count, df FROM c JOIN f USING (term), n WHERE df <= 0.5 * n.n
"""

TF_IDF_SQL = f"""
WITH k AS (SELECT post_id, kept FROM {_KEPT_SQL} WHERE kept IS NOT NULL),
n AS (SELECT count(*) AS n FROM k),
p AS (SELECT post_id, unnest(kept) AS term FROM k),
t AS (SELECT post_id, term, CAST(count(*) AS INTEGER) AS tf FROM p WHERE term <> '' GROUP BY ALL),
f AS (SELECT term, count(*) AS df FROM t GROUP BY term)
SELECT post_id, term, tf, df, ln((n.n + 1.0) / (df + 1.0)) AS idf, tf * ln((n.n + 1.0) / (df + 1.0)) AS tfidf
FROM t JOIN f USING (term), n
"""

BATCH_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(body, ' ')) AS word FROM {_POSTS_SQL} WHERE body IS NOT NULL)
GROUP BY word
"""

POST_LABEL_RECODE_SQL = f"SELECT post_id, label, CAST(CASE WHEN label = -1 THEN 3 ELSE label END AS INTEGER) AS label_recoded FROM {_POSTS_SQL}"

_RULE_SQL = rf"""
(WITH a AS (SELECT list(term) AS angry FROM lexicon WHERE kind = 'emotion' AND lang = 'en' AND label IN ('angry', 'disgusted'))
 SELECT post_id, label, score, CAST(score >= 1 AS INTEGER) AS prediction FROM (
   SELECT post_id, label,
          CAST(len(list_filter(regexp_split_to_array(lower(coalesce(body, '')), '[^\p{{L}}\p{{N}}]+'),
                               lambda x: x <> '' AND list_contains(a.angry, x))) AS INTEGER) AS score
   FROM {_POSTS_SQL}, a WHERE label IN (0, 1)))
"""

RULE_PREDICTIONS_SQL = f"SELECT * FROM {_RULE_SQL}"

CLASSIFICATION_ACCURACY_SQL = f"""
SELECT count(*) AS n, count(*) FILTER (WHERE prediction = label) AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(*) END AS accuracy
FROM {_RULE_SQL}
"""

CONFUSION_MATRIX_SQL = f"SELECT label, prediction, count(*) AS count FROM {_RULE_SQL} GROUP BY ALL"

CLASSIFICATION_REPORT_SQL = f"""
WITH r AS {_RULE_SQL},
c AS (SELECT label AS c FROM r UNION SELECT prediction FROM r),
m AS (SELECT c, count(*) FILTER (WHERE r.label = c AND r.prediction = c) AS tp, count(*) FILTER (WHERE r.prediction = c) AS pred,
             count(*) FILTER (WHERE r.label = c) AS support FROM c, r GROUP BY c),
k AS (SELECT CAST(c AS VARCHAR) AS class, CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall, support FROM m),
f AS (SELECT class, precision, recall,
             CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1, support FROM k)
SELECT class, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
"""

ROC_AUC_SQL = f"""
WITH r AS {_RULE_SQL},
p AS (SELECT score FROM r WHERE label = 1), n AS (SELECT score FROM r WHERE label = 0)
SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives,
       (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) FROM p, n)
       / nullif((SELECT count(*) FROM p) * (SELECT count(*) FROM n), 0) AS auc
"""
