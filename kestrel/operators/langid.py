"""Language identification from character n-gram profiles (multinomial naive Bayes as tables).

Training counts n-grams per language; scoring joins each text's n-grams to the model
and sums log-probabilities per language.  Add-one smoothing over the vocabulary V:

    score(text, L) = sum_g c(text, g) * ln(count(L, g) + 1) - n(text) * ln(total(L) + V)

where the sum and n run over the text's n-grams that the model knows.  The model has
one row per n-gram with a weight per language, so scoring is a broadcast join (after a
size check) followed by one partially aggregated sum per text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import broadcast_if_small, checkpoint_dir, collect_small

UNKNOWN = "unknown"


def char_ngrams(text: Column, sizes: tuple[int, ...] = (1, 2, 3)) -> Column:
    """Character n-grams of each lower-cased letter run, padded with a space on both sides."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    grams = []
    for n in sizes:
        grams.append(
            F.flatten(
                F.transform(
                    padded,
                    lambda w, n=n: F.transform(F.sequence(F.lit(1), F.greatest(F.length(w) - n + 1, F.lit(1))), lambda i: F.substring(w, i, n)),
                )
            )
        )
    return F.filter(F.concat(*grams), lambda g: F.trim(g) != "")


def train_profiles(labelled: DataFrame, text_col: str, lang_col: str) -> tuple[DataFrame, list[str], dict[str, float]]:
    """Per-n-gram weights ln(count + 1) per language, the language list and ln(total + V) per language."""
    grams = labelled.select(F.col(lang_col).alias("lang"), F.explode(char_ngrams(F.col(text_col))).alias("g"))
    counts = grams.groupBy("lang", "g").agg(F.count(F.lit(1)).alias("c")).persist()
    totals = {r["lang"]: r["t"] for r in collect_small(counts.groupBy("lang").agg(F.sum("c").alias("t")), 1000)}
    langs = sorted(totals)
    vocab = counts.select("g").distinct().count()
    norm = {lang: math.log(totals[lang] + vocab) for lang in langs}
    weights = counts.groupBy("g").agg(*[F.sum(F.when(F.col("lang") == lang, F.log1p(F.col("c"))).otherwise(F.lit(0.0))).alias(f"w{i}") for i, lang in enumerate(langs)])
    # The model (one row per n-gram) is written to the shared checkpoint folder, so
    # scoring never recomputes training and the cached counts can be released.
    checkpoint_dir(labelled.sparkSession)
    model = weights.select("g", F.array(*[F.col(f"w{i}") for i in range(len(langs))]).alias("w")).checkpoint(eager=True)
    counts.unpersist()
    return model, langs, norm


def predict_language(df: DataFrame, keys: list[str], text_col: str, model: DataFrame, langs: list[str], norm: dict[str, float]) -> DataFrame:
    """Most likely language per row (ties alphabetical), or ``unknown`` without any known n-gram.

    ``keys`` tell rows apart and are returned.
    """
    # explode_outer keeps rows without n-grams, so every row reaches the aggregation
    # and no second join is needed to give it ``unknown``.
    grams = df.select(*keys, F.explode_outer(char_ngrams(F.col(text_col))).alias("g"))
    hits = grams.join(broadcast_if_small(model), "g", "left")
    sums = hits.groupBy(*keys).agg(F.count("w").alias("n"), *[F.sum(F.col("w")[i]).alias(f"s{i}") for i in range(len(langs))])
    scores = F.array(*[F.struct((-(F.col(f"s{i}") - F.col("n") * F.lit(norm[lang]))).alias("k"), F.lit(lang).alias("lang")) for i, lang in enumerate(langs)])
    best = F.array_sort(scores)[0]["lang"]
    return sums.select(*keys, F.when(F.col("n") > 0, best).otherwise(F.lit(UNKNOWN)).alias("predicted_lang"))
