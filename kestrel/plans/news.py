"""Multilingual news corpus: tokens, sentences, language, stems, tags, lemmas, sentiment, vectors, n-grams.

Input ``news_items``: one row per ``item_id`` (equal ids are exact copies); ``lang``
is en, de, fr, es or NULL.  Word lists come from ``lexicon``, tagged and lemmatised
word forms with vectors from ``word_forms``, stemming rules from ``suffix_rules``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.hashing import split_label
from kestrel.functions.text import sentences, string_array, string_map, word_tokens
from kestrel.operators.context_vectors import context_vectors
from kestrel.operators.langid import predict_language, train_profiles
from kestrel.operators.lexicon import emotions, term_map, terms
from kestrel.operators.metrics import accuracy, scalar_metrics
from kestrel.operators.models import FitResult
from kestrel.operators.stats import equal_width_histogram, gaussian_kde
from kestrel.operators.text import (
    apply_stemmer,
    bigram_model_of,
    coarse_class,
    ngram_counts_of,
    pair_cosines,
    tag_tokens,
    token_rows,
    top_similar,
    word_vectors,
    load_rules,
)
from kestrel.session import broadcast_if_small, scratch_path
from kestrel.sources.tables import read_table

SEED = 42
NO_EMOTION = "No specific emotions detected"


def news_rows(spark: SparkSession, root: str) -> DataFrame:
    """News items with exact repeats once."""
    return read_table(spark, root, "news_items").dropDuplicates()


def token_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per body token: words, hyphenated words and single punctuation marks, case kept."""
    return token_rows(news_rows(spark, root), "item_id", word_tokens(F.col("body")))


def sentence_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per sentence of each body, cut after runs of . ! ?."""
    return token_rows(news_rows(spark, root), "item_id", sentences(F.col("body")), out="sentence")


def fit_language_model(spark: SparkSession, root: str, seed: int = SEED) -> FitResult:
    """Character n-gram profiles learned on a seeded 80% of the items whose language is known."""
    items = news_rows(spark, root).select("item_id", "lang", "body")
    known = items.filter(F.col("lang").isNotNull()).withColumn("split", split_label(seed, 0.8, "item_id"))
    model, langs, norm = train_profiles(known.filter(F.col("split") == "train"), "body", "lang")
    out = predict_language(items, ["item_id", "lang"], "body", model, langs, norm)

    def evaluate() -> dict:
        held = out.join(known.filter(F.col("split") == "test").select("item_id"), "item_id")
        return scalar_metrics(accuracy(held, "lang", "predicted_lang"))

    return FitResult(out, (model, langs, norm), evaluate)


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """Stored and predicted language of every item (``unknown`` without evidence)."""
    return fit_language_model(spark, root).predictions


def news_text_profile(spark: SparkSession, root: str) -> DataFrame:
    """Language (stored, else predicted), token and sentence counts and tokens per item."""
    items = news_rows(spark, root)
    pred = predict_language(items.filter(F.col("lang").isNull()), ["item_id"], "body", *fit_language_model(spark, root).model)
    toks = word_tokens(F.col("body"))
    prof = items.select(
        "item_id", "lang", toks.alias("tokens"), F.size(toks).cast("int").alias("n_tokens"), F.size(sentences(F.col("body"))).cast("int").alias("n_sentences")
    )
    return prof.join(pred, "item_id", "left").select(
        "item_id", F.coalesce("lang", "predicted_lang").alias("language"), "n_tokens", "n_sentences", "tokens"
    )


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct items per (non-NULL) category."""
    df = read_table(spark, root, "news_items").select("item_id", "category").filter(F.col("category").isNotNull()).distinct()
    return df.groupBy("category").agg(F.count(F.lit(1)).alias("n_items"))


def category_mean_words(spark: SparkSession, root: str) -> DataFrame:
    """Mean headline token count per category."""
    df = read_table(spark, root, "news_items").select("item_id", "category", "headline").filter(F.col("category").isNotNull()).distinct()
    return df.groupBy("category").agg(F.count(F.lit(1)).alias("n_items"), F.avg(F.size(word_tokens(F.col("headline")))).alias("mean_tokens"))


def body_token_counts(spark: SparkSession, root: str) -> DataFrame:
    df = news_rows(spark, root).filter(F.col("body").isNotNull())
    return df.select(F.size(word_tokens(F.col("body"))).alias("x"))


def token_count_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of body token counts."""
    return equal_width_histogram(body_token_counts(spark, root), "x", bins)


def token_count_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of body token counts on a 200-point grid."""
    return gaussian_kde(body_token_counts(spark, root), "x", points)


def lowered_tokens(spark: SparkSession, root: str, lang: str | None = None) -> DataFrame:
    df = news_rows(spark, root)
    df = df.filter(F.col("lang") == lang) if lang else df.filter(F.col("lang").isNotNull())
    return token_rows(df.select("item_id", "lang", "body"), "item_id", F.transform(word_tokens(F.col("body")), lambda t: F.lower(t)), out="word")


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """(lang, word, occurrences) of lower-cased tokens holding a letter, from items with a language."""
    df = news_rows(spark, root).filter(F.col("lang").isNotNull())
    words = df.select("lang", F.explode(F.transform(word_tokens(F.col("body")), lambda t: F.lower(t))).alias("word"))
    return words.filter(F.col("word").rlike(r"\p{L}")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("occurrences"))


def stem_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Stem of every vocabulary word under its language's light rule set, with occurrences."""
    rules = load_rules(read_table(spark, root, "suffix_rules"))
    vocab = vocabulary(spark, root).withColumn("ruleset", F.concat("lang", F.lit("_light")))
    return apply_stemmer(vocab, "word", "ruleset", rules, "stem").select("lang", "word", "stem", "occurrences")


def compare_stemmings(spark: SparkSession, root: str) -> DataFrame:
    """Each English word's stem under the light and the heavy rule sets."""
    rules = load_rules(read_table(spark, root, "suffix_rules"), ["en_light", "en_heavy"])
    words = vocabulary(spark, root).filter(F.col("lang") == "en").select("word")
    light = apply_stemmer(words.withColumn("rs", F.lit("en_light")), "word", "rs", rules, "stem_light").drop("rs")
    both = apply_stemmer(light.withColumn("rs", F.lit("en_heavy")), "word", "rs", rules, "stem_heavy").drop("rs")
    return both.select("word", "stem_light", "stem_heavy", (F.col("stem_light") == F.col("stem_heavy")).alias("same"))


def stemming_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct English words and distinct stems under each rule set."""
    c = compare_stemmings(spark, root)
    return c.agg(F.count_distinct("word").alias("n_words"), F.count_distinct("stem_light").alias("n_light_stems"), F.count_distinct("stem_heavy").alias("n_heavy_stems"))


def english_forms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "word_forms").filter(F.col("lang") == "en")


def tag_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Part-of-speech tag of every English token: the word's commonest tag, else its suffix's, else NN."""
    return tag_tokens(lowered_tokens(spark, root, "en"), english_forms(spark, root).select("word", "pos"))


def lemmatize_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary form of English words by coarse part of speech, stop words and symbols removed."""
    stops = string_array(terms(read_table(spark, root, "lexicon"), "stopword", "en"))
    tagged = tag_corpus(spark, root).filter(~F.array_contains(stops, F.col("word")) & ~F.col("word").rlike(r"[^\p{L}\p{N}]"))
    tagged = tagged.withColumn("coarse", coarse_class(F.col("tag")))
    lemmas = english_forms(spark, root).select("word", coarse_class(F.col("pos")).alias("coarse"), "lemma").groupBy("word", "coarse").agg(F.min("lemma").alias("lemma"))
    out = tagged.join(broadcast_if_small(lemmas), ["word", "coarse"], "left")
    return out.select("item_id", "pos", "word", "tag", "coarse", F.coalesce("lemma", "word").alias("lemma"))


def english_items(spark: SparkSession, root: str) -> DataFrame:
    """English items with their lower-cased tokens."""
    df = news_rows(spark, root).filter(F.col("lang") == "en")
    return df.select("item_id", F.transform(word_tokens(F.col("body")), lambda t: F.lower(t)).alias("tokens"))


def polarity_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean lexicon polarity of each English item's tokens, with its label."""
    scores = string_map({k: float(v) for k, v in term_map(read_table(spark, root, "lexicon"), "polarity", "score").items()})
    df = english_items(spark, root).withColumn("hits", F.filter(F.transform("tokens", lambda t: F.try_element_at(scores, t)), lambda v: v.isNotNull()))
    n = F.size("hits")
    pol = F.when(n > 0, F.aggregate("hits", F.lit(0.0), lambda a, v: a + v) / n).otherwise(F.lit(0.0))
    return df.select("item_id", pol.alias("polarity"), n.cast("int").alias("n_matched")).withColumn(
        "label", F.when(F.col("polarity") > 0, F.lit("Positive")).when(F.col("polarity") < 0, F.lit("Negative")).otherwise(F.lit("Neutral"))
    )


def valence_sentiment(spark: SparkSession, root: str, alpha: float = 15.0) -> DataFrame:
    """Negative, neutral and positive shares and a compound score per English item.

    Each polarity word's score is flipped and damped by a negator among the three
    tokens before it (times the negator weight) and pushed further from zero by a
    booster right before it.  compound = s / sqrt(s^2 + alpha) of the summed scores;
    shares divide positive mass, negative mass and the count of unscored word tokens
    by their total.  Labels: compound >= 0.05 Positive, <= -0.05 Negative.
    """
    lex = read_table(spark, root, "lexicon")
    pol = string_map({k: float(v) for k, v in term_map(lex, "polarity", "score").items()})
    neg = string_map({k: float(v) for k, v in term_map(lex, "negator", "score").items()})
    boost = string_map({k: float(v) for k, v in term_map(lex, "booster", "score").items()})
    df = english_items(spark, root).withColumn("words", F.filter("tokens", lambda t: t.rlike(r"[\p{L}\p{N}]")))
    idx = F.sequence(F.lit(0), F.size("words") - 1)

    def valence(i):
        w = F.col("words")
        base = F.try_element_at(pol, w[i])
        prev = [F.when(i - k >= 0, F.try_element_at(neg, w[i - k])) for k in (1, 2, 3)]
        negw = F.coalesce(*prev)
        b = F.when(i >= 1, F.try_element_at(boost, w[i - 1]))
        boosted = F.when(b.isNotNull(), base + F.signum(base) * F.abs(b)).otherwise(base)
        return F.when(negw.isNotNull(), boosted * negw).otherwise(boosted)

    vals = F.when(F.size("words") > 0, F.transform(idx, valence)).otherwise(F.array().cast("array<double>"))
    df = df.withColumn("v", vals)
    scored = F.filter("v", lambda x: x.isNotNull())
    pos = F.aggregate(scored, F.lit(0.0), lambda a, x: a + F.greatest(x, F.lit(0.0)))
    negm = F.aggregate(scored, F.lit(0.0), lambda a, x: a + F.greatest(-x, F.lit(0.0)))
    neu = (F.size("v") - F.size(scored)).cast("double")
    total = pos + negm + neu
    s = F.aggregate(scored, F.lit(0.0), lambda a, x: a + x)
    out = df.select(
        "item_id",
        F.when(total > 0, negm / total).otherwise(F.lit(0.0)).alias("negative"),
        F.when(total > 0, neu / total).otherwise(F.lit(0.0)).alias("neutral"),
        F.when(total > 0, pos / total).otherwise(F.lit(0.0)).alias("positive"),
        (s / F.sqrt(s * s + F.lit(alpha))).alias("compound"),
    )
    return out.withColumn(
        "label", F.when(F.col("compound") >= 0.05, F.lit("Positive")).when(F.col("compound") <= -0.05, F.lit("Negative")).otherwise(F.lit("Neutral"))
    )


def member_of(words: list[str]):
    """A one-argument predicate ``t -> t in words`` for higher-order array functions."""
    arr = string_array(words)
    return lambda t: F.array_contains(arr, t)


def emotions_present(spark: SparkSession, root: str) -> DataFrame:
    """Emotions with at least one keyword in each English item, in lexicon order, else Neutral."""
    emos = emotions(read_table(spark, root, "lexicon"))
    df = english_items(spark, root)
    present = [F.when(F.exists("tokens", member_of(ts)), F.lit(name)) for name, _, ts in emos]
    names = F.filter(F.array(*present), lambda x: x.isNotNull()) if present else F.array().cast("array<string>")
    return df.select("item_id", F.when(F.size(names) > 0, F.array_join(names, ", ")).otherwise(F.lit("Neutral")).alias("emotions"))


def emotions_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Keyword hits per emotion for each English item, most hits first (ties in lexicon order)."""
    emos = emotions(read_table(spark, root, "lexicon"))
    df = english_items(spark, root)
    cells = [
        F.struct(
            (-F.size(F.filter("tokens", member_of(ts)))).alias("k"),
            F.lit(rank).alias("rank"),
            F.lit(name).alias("emotion"),
        )
        for name, rank, ts in emos
    ]
    if cells:
        ordered = F.array_sort(F.filter(F.array(*cells), lambda c: c["k"] < 0))
        ranked = F.transform(ordered, lambda c: F.struct(c["emotion"].alias("emotion"), (-c["k"]).cast("int").alias("hits")))
    else:
        ranked = F.array().cast("array<struct<emotion:string,hits:int>>")
    df = df.select("item_id", ranked.alias("ranked"))
    return df.withColumn(
        "summary", F.when(F.size("ranked") > 0, F.array_join(F.transform("ranked", lambda c: c["emotion"]), ", ")).otherwise(F.lit(NO_EMOTION))
    )


def embed_tokens(spark: SparkSession, root: str, learned: DataFrame | None = None) -> DataFrame:
    """A vector for every distinct token (case kept) of each item that the word list has one for.

    ``learned`` (word, vector), such as kept by ``corpus_word_vectors``, takes the place of the word list; then
    items of unknown language count too.
    """
    if learned is not None:
        toks = news_rows(spark, root).select("item_id", F.explode(F.array_distinct(word_tokens(F.col("body")))).alias("token"))
        return toks.join(learned.select(F.col("word").alias("token"), "vector"), "token").select("item_id", "token", "vector")
    vectors = broadcast_if_small(word_vectors(read_table(spark, root, "word_forms")).withColumnRenamed("word", "token"))
    df = news_rows(spark, root).filter(F.col("lang").isNotNull())
    toks = df.select("item_id", "lang", F.explode(F.array_distinct(word_tokens(F.col("body")))).alias("token"))
    return toks.join(vectors, ["lang", "token"]).select("item_id", "token", "vector")


def corpus_word_vectors(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """A vector for every word of the bodies, learned from the words around it and kept as a table.

    Tokens without a letter or digit are no words.  ``path`` names a new folder for the table; the default is one in
    the checkpoint folder.
    """
    words = F.filter(word_tokens(F.col("body")), lambda t: t.rlike(r"[\p{L}\p{N}]"))
    path = path or scratch_path(spark, "word-vectors")
    context_vectors(news_rows(spark, root), words).write.parquet(path)
    return spark.read.parquet(path)


def pair_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity of every inflected form and its lemma, both with vectors."""
    forms = read_table(spark, root, "word_forms")
    pairs = forms.filter(F.col("word") != F.col("lemma")).select("lang", "word", "lemma").distinct()
    return pair_cosines(pairs, word_vectors(forms))


def similar_words(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five most similar other tokens of the same item for every embedded token."""
    return top_similar(embed_tokens(spark, root), k)


def news_ngram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased unigram and bigram counts over all bodies; pairs never cross items."""
    df = news_rows(spark, root)
    return ngram_counts_of(df, F.transform(word_tokens(F.col("body")), lambda t: F.lower(t)))


def bigram_model(spark: SparkSession, root: str) -> DataFrame:
    """Next-word probabilities: bigram count over the first word's unigram count."""
    return bigram_model_of(news_ngram_counts(spark, root))


def sequence_probability(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each headline under the body bigram model (product, and sum of logs)."""
    model = bigram_model(spark, root).select("w1", "w2", "probability")
    heads = news_rows(spark, root).select("item_id", F.transform(word_tokens(F.col("headline")), lambda t: F.lower(t)).alias("t"))
    n = F.size("t")
    pairs = F.when(n >= 2, F.arrays_zip(F.slice("t", 1, n - 1).alias("w1"), F.slice("t", 2, n - 1).alias("w2")))
    exploded = heads.select("item_id", F.explode_outer(pairs).alias("p")).select("item_id", F.col("p.w1").alias("w1"), F.col("p.w2").alias("w2"))
    scored = exploded.join(model, ["w1", "w2"], "left")
    agg = scored.groupBy("item_id").agg(
        F.count("w1").cast("int").alias("n_bigrams"),
        F.count_if(F.col("w1").isNotNull() & F.col("probability").isNull()).alias("unseen"),
        F.sum(F.log("probability")).alias("logp"),
    )
    return agg.select(
        "item_id",
        "n_bigrams",
        F.when(F.col("n_bigrams") == 0, F.lit(1.0)).when(F.col("unseen") > 0, F.lit(0.0)).otherwise(F.exp("logp")).alias("probability"),
        F.when(F.col("n_bigrams") == 0, F.lit(0.0)).when(F.col("unseen") > 0, F.lit(None)).otherwise(F.col("logp")).alias("log_probability"),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL for the fully determined jobs.

_P = r"[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*|[^\s\p{L}\p{N}]"
_ITEMS = "(SELECT DISTINCT * FROM news_items)"

TOKEN_TABLE_SQL = f"""
WITH t AS (SELECT item_id, regexp_extract_all(body, '{_P}') AS toks FROM {_ITEMS} WHERE body IS NOT NULL)
SELECT item_id, CAST(i AS INTEGER) AS pos, toks[i + 1] AS token FROM (SELECT item_id, toks, unnest(range(len(toks))) AS i FROM t)
"""

SENTENCE_TABLE_SQL = rf"""
WITH t AS (SELECT item_id, list_filter(list_transform(regexp_extract_all(body, '[^.!?]*[.!?]+|[^.!?]+'),
                                                       lambda s: regexp_replace(s, '^\s+|\s+\z', '', 'g')), lambda s: s <> '') AS s
           FROM {_ITEMS} WHERE body IS NOT NULL)
SELECT item_id, CAST(i AS INTEGER) AS pos, s[i + 1] AS sentence FROM (SELECT item_id, s, unnest(range(len(s))) AS i FROM t)
"""

CATEGORY_COUNTS_SQL = "SELECT category, count(DISTINCT item_id) AS n_items FROM news_items WHERE category IS NOT NULL GROUP BY category"

CATEGORY_MEAN_WORDS_SQL = f"""
SELECT category, count(*) AS n_items, avg(len(regexp_extract_all(headline, '{_P}'))) AS mean_tokens
FROM {_ITEMS} WHERE category IS NOT NULL GROUP BY category
"""

_X_SQL = f"(SELECT len(regexp_extract_all(body, '{_P}')) AS x FROM {_ITEMS} WHERE body IS NOT NULL)"

TOKEN_COUNT_HISTOGRAM_SQL = f"""
WITH x AS {_X_SQL}, s AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE least(floor((x - s.lo) * 30.0 / (s.hi - s.lo)) + 1, 30) END AS bin FROM x, s),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY bin)
SELECT CAST(r.bin AS INTEGER) AS bin, s.lo + (r.bin - 1) * ((s.hi - s.lo) / 30.0) AS lower, s.lo + r.bin * ((s.hi - s.lo) / 30.0) AS upper,
       coalesce(c.count, 0) AS count
FROM range(1, 31) AS r(bin) CROSS JOIN s LEFT JOIN c ON c.bin = r.bin
"""

TOKEN_COUNT_DENSITY_SQL = f"""
WITH x AS {_X_SQL},
st AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM x),
h AS (SELECT n, sd * pow(n, -0.2) AS h, lo, hi FROM st WHERE sd > 0),
g AS (SELECT p, (lo - 3 * h) + p * (((hi + 3 * h) - (lo - 3 * h)) / 199) AS value, h, n FROM h, range(0, 200) AS r(p))
SELECT CAST(p AS INTEGER) AS point, value, sum(exp(-pow((value - x) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, x GROUP BY p, value, h, n
"""

_VOCAB_SQL = rf"""
(SELECT lang, word, count(*) AS occurrences FROM (
   SELECT lang, lower(unnest(regexp_extract_all(body, '{_P}'))) AS word FROM {_ITEMS} WHERE lang IS NOT NULL)
 WHERE regexp_matches(word, '\p{{L}}') GROUP BY lang, word)
"""


def _stemmer_sql(words: str) -> str:
    """Recursive stemming over ``words(k, word, ruleset)``: one step of rules per recursion level."""
    return f"""
WITH RECURSIVE w AS ({words}),
st(k, ruleset, cur, step) AS (
  SELECT k, ruleset, word, 0 FROM w
  UNION ALL
  SELECT st.k, st.ruleset,
         coalesce((SELECT left(st.cur, length(st.cur) - length(r.suffix)) || r.replacement FROM suffix_rules r
                   WHERE r.ruleset = st.ruleset AND r.step = st.step + 1 AND ends_with(st.cur, r.suffix)
                     AND length(st.cur) - length(r.suffix) >= r.min_stem
                   ORDER BY length(r.suffix) DESC LIMIT 1), st.cur),
         st.step + 1
  FROM st WHERE st.step < (SELECT max(step) FROM suffix_rules)),
stems AS (SELECT k, ruleset, cur AS stem FROM st WHERE step = (SELECT max(step) FROM suffix_rules))
"""


STEM_CORPUS_SQL = _stemmer_sql(f"SELECT lang || '|' || word AS k, word, lang || '_light' AS ruleset FROM {_VOCAB_SQL}") + f"""
SELECT v.lang, v.word, s.stem, v.occurrences FROM {_VOCAB_SQL} v JOIN stems s ON s.k = v.lang || '|' || v.word
"""

COMPARE_STEMMINGS_SQL = _stemmer_sql(
    f"SELECT word AS k, word, rs AS ruleset FROM {_VOCAB_SQL}, (VALUES ('en_light'), ('en_heavy')) AS r(rs) WHERE lang = 'en'"
) + """
SELECT l.k AS word, l.stem AS stem_light, h.stem AS stem_heavy, l.stem = h.stem AS same
FROM stems l JOIN stems h ON l.k = h.k AND l.ruleset = 'en_light' AND h.ruleset = 'en_heavy'
"""

_EN_TOKENS_SQL = f"""
(SELECT item_id, CAST(i AS INTEGER) AS pos, lower(toks[i + 1]) AS word FROM (
   SELECT item_id, toks, unnest(range(len(toks))) AS i FROM (
     SELECT item_id, regexp_extract_all(body, '{_P}') AS toks FROM {_ITEMS} WHERE lang = 'en' AND body IS NOT NULL)))
"""

_TAGGED_SQL = rf"""
(WITH f AS (SELECT word, pos FROM word_forms WHERE lang = 'en'),
 wt AS (SELECT word, pos AS tag FROM (SELECT word, pos, row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, pos) AS rn
                                      FROM f GROUP BY word, pos) WHERE rn = 1),
 sf AS (SELECT right(word, 3) AS suffix, pos FROM f WHERE length(word) >= 3),
 stt AS (SELECT suffix, pos AS tag FROM (SELECT suffix, pos, row_number() OVER (PARTITION BY suffix ORDER BY count(*) DESC, pos) AS rn
                                         FROM sf GROUP BY suffix, pos) WHERE rn = 1)
 SELECT t.item_id, t.pos, t.word,
        CASE WHEN NOT regexp_matches(t.word, '[\p{{L}}\p{{N}}]') THEN 'PUNCT'
             ELSE coalesce(wt.tag, CASE WHEN length(t.word) >= 4 THEN stt.tag END, 'NN') END AS tag
 FROM {_EN_TOKENS_SQL} t LEFT JOIN wt ON wt.word = t.word
      LEFT JOIN stt ON stt.suffix = right(t.word, 3) AND length(t.word) >= 4)
"""

TAG_CORPUS_SQL = f"SELECT item_id, pos, word, tag FROM {_TAGGED_SQL}"

_COARSE = "CASE left({c}, 1) WHEN 'J' THEN 'adjective' WHEN 'V' THEN 'verb' WHEN 'R' THEN 'adverb' ELSE 'noun' END"

LEMMATIZE_CORPUS_SQL = rf"""
WITH t AS (SELECT *, {_COARSE.format(c='tag')} AS coarse FROM {_TAGGED_SQL}
           WHERE word NOT IN (SELECT term FROM lexicon WHERE kind = 'stopword' AND lang = 'en')
             AND NOT regexp_matches(word, '[^\p{{L}}\p{{N}}]')),
l AS (SELECT word, {_COARSE.format(c='pos')} AS coarse, min(lemma) AS lemma FROM word_forms WHERE lang = 'en' GROUP BY ALL)
SELECT t.item_id, t.pos, t.word, t.tag, t.coarse, coalesce(l.lemma, t.word) AS lemma
FROM t LEFT JOIN l ON l.word = t.word AND l.coarse = t.coarse
"""

_EN_ITEMS = f"(SELECT item_id FROM {_ITEMS} WHERE lang = 'en')"
_EN_WORDS = f"(SELECT item_id, word FROM {_EN_TOKENS_SQL})"

POLARITY_SENTIMENT_SQL = f"""
WITH m AS (SELECT t.item_id, avg(l.score) AS p, count(*) AS n FROM {_EN_WORDS} t
           JOIN lexicon l ON l.kind = 'polarity' AND l.lang = 'en' AND l.term = t.word GROUP BY t.item_id),
r AS (SELECT i.item_id, coalesce(m.p, 0.0) AS polarity, CAST(coalesce(m.n, 0) AS INTEGER) AS n_matched FROM {_EN_ITEMS} i LEFT JOIN m USING (item_id))
SELECT item_id, polarity, n_matched, CASE WHEN polarity > 0 THEN 'Positive' WHEN polarity < 0 THEN 'Negative' ELSE 'Neutral' END AS label FROM r
"""

_EMOTION_HITS = f"""
(SELECT t.item_id, l.label AS emotion, min(l.rank) AS rank, count(*) AS hits FROM {_EN_WORDS} t
 JOIN lexicon l ON l.kind = 'emotion' AND l.lang = 'en' AND l.term = t.word GROUP BY t.item_id, l.label)
"""

EMOTIONS_PRESENT_SQL = f"""
WITH s AS (SELECT item_id, string_agg(emotion, ', ' ORDER BY rank, emotion) AS e FROM {_EMOTION_HITS} GROUP BY item_id)
SELECT i.item_id, coalesce(s.e, 'Neutral') AS emotions FROM {_EN_ITEMS} i LEFT JOIN s USING (item_id)
"""

EMOTIONS_RANKED_SQL = f"""
WITH s AS (SELECT item_id, list({{'emotion': emotion, 'hits': CAST(hits AS INTEGER)}} ORDER BY hits DESC, rank, emotion) AS ranked,
                  string_agg(emotion, ', ' ORDER BY hits DESC, rank, emotion) AS summary
           FROM {_EMOTION_HITS} GROUP BY item_id)
SELECT i.item_id, coalesce(s.ranked, []::STRUCT(emotion VARCHAR, hits INTEGER)[]) AS ranked,
       coalesce(s.summary, 'No specific emotions detected') AS summary
FROM {_EN_ITEMS} i LEFT JOIN s USING (item_id)
"""

_VECTORS = "(SELECT lang, word, arg_min(vector, pos) AS vector FROM word_forms WHERE vector IS NOT NULL GROUP BY lang, word)"

EMBED_TOKENS_SQL = f"""
WITH t AS (SELECT DISTINCT item_id, lang, unnest(regexp_extract_all(body, '{_P}')) AS token FROM {_ITEMS} WHERE lang IS NOT NULL)
SELECT t.item_id, t.token, v.vector FROM t JOIN {_VECTORS} v ON v.lang = t.lang AND v.word = t.token
"""

_COS = """CASE WHEN list_dot_product(CAST({a} AS DOUBLE[]), CAST({a} AS DOUBLE[])) = 0
                 OR list_dot_product(CAST({b} AS DOUBLE[]), CAST({b} AS DOUBLE[])) = 0 THEN 0.0
            ELSE list_dot_product(CAST({a} AS DOUBLE[]), CAST({b} AS DOUBLE[]))
                 / (sqrt(list_dot_product(CAST({a} AS DOUBLE[]), CAST({a} AS DOUBLE[])))
                    * sqrt(list_dot_product(CAST({b} AS DOUBLE[]), CAST({b} AS DOUBLE[])))) END"""

PAIR_SIMILARITY_SQL = f"""
WITH p AS (SELECT DISTINCT lang, word, lemma FROM word_forms WHERE word <> lemma)
SELECT p.lang, p.word, p.lemma, {_COS.format(a='a.vector', b='b.vector')} AS cosine
FROM p JOIN {_VECTORS} a ON a.lang = p.lang AND a.word = p.word JOIN {_VECTORS} b ON b.lang = p.lang AND b.word = p.lemma
"""

SIMILAR_WORDS_SQL = f"""
WITH e AS ({EMBED_TOKENS_SQL}),
c AS (SELECT x.item_id, x.token, y.token AS other, {_COS.format(a='x.vector', b='y.vector')} AS cosine
      FROM e x JOIN e y ON x.item_id = y.item_id AND x.token <> y.token),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id, token ORDER BY cosine DESC, other) AS rank FROM c)
SELECT item_id, token, CAST(rank AS INTEGER) AS rank, other, cosine FROM r WHERE rank <= 5
"""

_LOWER_TOKS = f"(SELECT item_id, list_transform(regexp_extract_all(body, '{_P}'), lambda x: lower(x)) AS toks FROM {_ITEMS} WHERE body IS NOT NULL)"
_PAIRS = f"(SELECT toks[i] AS w1, toks[i + 1] AS w2 FROM (SELECT toks, unnest(range(1, len(toks))) AS i FROM {_LOWER_TOKS}))"

NGRAM_COUNTS_SQL = f"""
SELECT CAST(1 AS INTEGER) AS n, gram, count(*) AS count FROM (SELECT unnest(toks) AS gram FROM {_LOWER_TOKS}) GROUP BY gram
UNION ALL
SELECT CAST(2 AS INTEGER) AS n, w1 || ' ' || w2 AS gram, count(*) AS count FROM {_PAIRS} GROUP BY w1, w2
"""

_MODEL = f"""
(WITH b AS (SELECT w1, w2, count(*) AS bigram_count FROM {_PAIRS} GROUP BY w1, w2),
 u AS (SELECT gram AS w1, count(*) AS unigram_count FROM (SELECT unnest(toks) AS gram FROM {_LOWER_TOKS}) GROUP BY gram)
 SELECT b.w1, b.w2, b.bigram_count, u.unigram_count, b.bigram_count / u.unigram_count AS probability FROM b JOIN u USING (w1))
"""

BIGRAM_MODEL_SQL = f"SELECT * FROM {_MODEL}"

SEQUENCE_PROBABILITY_SQL = f"""
WITH h AS (SELECT item_id, list_transform(regexp_extract_all(headline, '{_P}'), lambda x: lower(x)) AS toks FROM {_ITEMS}),
p AS (SELECT item_id, toks[i] AS w1, toks[i + 1] AS w2 FROM (SELECT item_id, toks, unnest(range(1, len(toks))) AS i FROM h)),
s AS (SELECT p.item_id, count(*) AS n, count(*) FILTER (WHERE m.probability IS NULL) AS unseen, sum(ln(m.probability)) AS lp
      FROM p LEFT JOIN {_MODEL} m ON m.w1 = p.w1 AND m.w2 = p.w2 GROUP BY p.item_id)
SELECT h.item_id, CAST(coalesce(s.n, 0) AS INTEGER) AS n_bigrams,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 1.0 WHEN s.unseen > 0 THEN 0.0 ELSE exp(s.lp) END AS probability,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 0.0 WHEN s.unseen > 0 THEN NULL ELSE s.lp END AS log_probability
FROM h LEFT JOIN s USING (item_id)
"""
