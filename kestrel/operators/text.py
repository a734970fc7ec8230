"""Corpus operators: positional tokens, n-grams, suffix stemming, tagging, lexicon scores, vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numeric import cosine
from kestrel.session import broadcast_if_small, collect_small


def token_rows(df: DataFrame, id_col: str, tokens: Column, out: str = "token") -> DataFrame:
    """One row per token occurrence with its 0-based position."""
    return df.select(id_col, F.posexplode(tokens).alias("pos", out)).withColumn("pos", F.col("pos").cast("int"))


def ngram_structs(tokens: Column) -> Column:
    """Unigrams and adjacent-pair bigrams of a token array as (n, gram) structs."""
    uni = F.transform(tokens, lambda t: F.struct(F.lit(1).alias("n"), t.alias("gram")))
    n = F.size(tokens)
    pairs = F.zip_with(F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))), F.slice(tokens, 2, F.greatest(n - 1, F.lit(0))), lambda a, b: F.struct(F.lit(2).alias("n"), F.concat_ws(" ", a, b).alias("gram")))
    return F.when(n >= 2, F.concat(uni, pairs)).otherwise(uni)


def ngram_counts_of(df: DataFrame, tokens: Column) -> DataFrame:
    """Counts of unigrams and bigrams (pairs never cross rows), partially aggregated map-side."""
    return df.select(F.explode(ngram_structs(tokens)).alias("g")).groupBy(F.col("g.n").cast("int").alias("n"), F.col("g.gram").alias("gram")).agg(
        F.count(F.lit(1)).alias("count")
    )


def bigram_model_of(counts: DataFrame) -> DataFrame:
    """Bigram count over the count of its first word as a unigram."""
    uni = counts.filter(F.col("n") == 1).select(F.col("gram").alias("w1"), F.col("count").alias("unigram_count"))
    bi = counts.filter(F.col("n") == 2).select(
        F.substring_index("gram", " ", 1).alias("w1"), F.substring_index("gram", " ", -1).alias("w2"), F.col("count").alias("bigram_count")
    )
    return bi.join(uni, "w1").select("w1", "w2", "bigram_count", "unigram_count", (F.col("bigram_count") / F.col("unigram_count")).alias("probability"))


# ---------------------------------------------------------------------------
# Suffix stemming


def rule_steps(rules: list) -> list[list]:
    """Rules grouped by step (ascending), longest suffix first within a step."""
    by_step: dict[int, list] = {}
    for r in rules:
        by_step.setdefault(int(r["step"]), []).append(r)
    steps = []
    for step in sorted(by_step):
        ordered = sorted(by_step[step], key=lambda r: (r["ruleset"], -len(r["suffix"]), r["suffix"]))
        steps.append(ordered)
    return steps


def apply_stemmer(df: DataFrame, word_col: str, ruleset_col: str, rules: list, out: str) -> DataFrame:
    """Add ``out`` = ``word_col`` stemmed by the rules of the row's ruleset.

    Within a step the longest matching suffix whose removal leaves at least
    ``min_stem`` characters is replaced; at most one rule fires per step, and the
    next step sees the result.  The rule table is small and becomes one CASE
    expression per step (no join, no shuffle).
    """
    df = df.withColumn(out, F.col(word_col))
    for ordered in rule_steps(rules):
        w = F.col(out)
        expr = None
        for r in ordered:
            suf, rep, min_stem = r["suffix"], r["replacement"], int(r["min_stem"])
            cond = (F.col(ruleset_col) == F.lit(r["ruleset"])) & w.endswith(F.lit(suf)) & (F.length(w) - F.lit(len(suf)) >= F.lit(min_stem))
            val = F.concat(F.left(w, F.length(w) - F.lit(len(suf))), F.lit(rep))
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
        if expr is not None:
            df = df.withColumn(out, expr.otherwise(w))
    return df


def load_rules(rules_df: DataFrame, rulesets: list[str] | None = None) -> list:
    df = rules_df if rulesets is None else rules_df.filter(F.col("ruleset").isin(rulesets))
    return [r.asDict() for r in collect_small(df.select("ruleset", "step", "suffix", "replacement", "min_stem").distinct())]


# ---------------------------------------------------------------------------
# Tagging and lemmas


def commonest_tag(df: DataFrame, key: str) -> DataFrame:
    """Most frequent ``pos`` per key, ties to the alphabetically smallest tag."""
    counts = df.groupBy(key, "pos").agg(F.count(F.lit(1)).alias("c"))
    return counts.groupBy(key).agg(F.min_by("pos", F.struct(-F.col("c"), F.col("pos"))).alias("tag"))


def coarse_class(tag: Column) -> Column:
    """Tag prefix J, V, N or R to adjective, verb, noun or adverb; anything else noun."""
    first = F.substring(tag, 1, 1)
    return (
        F.when(first == "J", F.lit("adjective"))
        .when(first == "V", F.lit("verb"))
        .when(first == "R", F.lit("adverb"))
        .otherwise(F.lit("noun"))
    )


def tag_tokens(tokens: DataFrame, forms: DataFrame, suffix_len: int = 3, default: str = "NN") -> DataFrame:
    """Tag per token: commonest tag of the word, else of its last letters, else ``default``.

    ``tokens`` has (item_id, pos, word); ``forms`` has (word, pos).  Both lookup tables
    come from the fixed word list and are broadcast after a size check.
    """
    word_tag = broadcast_if_small(commonest_tag(forms.select("word", "pos"), "word").withColumnRenamed("tag", "word_tag"))
    suffixed = forms.filter(F.length("word") >= suffix_len).select(F.right("word", F.lit(suffix_len)).alias("suffix"), "pos")
    suffix_tag = broadcast_if_small(commonest_tag(suffixed, "suffix").withColumnRenamed("tag", "suffix_tag"))
    t = tokens.withColumn("suffix", F.when(F.length("word") >= suffix_len + 1, F.right("word", F.lit(suffix_len))))
    t = t.join(word_tag, "word", "left").join(suffix_tag, "suffix", "left")
    tag = F.when(~F.col("word").rlike(r"[\p{L}\p{N}]"), F.lit("PUNCT")).otherwise(F.coalesce("word_tag", "suffix_tag", F.lit(default)))
    return t.select("item_id", "pos", "word", tag.alias("tag"))


# ---------------------------------------------------------------------------
# Word vectors


def word_vectors(forms: DataFrame) -> DataFrame:
    """(lang, word, vector) with the vector of the word's alphabetically smallest tag."""
    return forms.filter(F.col("vector").isNotNull()).groupBy("lang", "word").agg(F.min_by("vector", "pos").alias("vector"))


def top_similar(embedded: DataFrame, k: int = 5) -> DataFrame:
    """For each (item_id, token) the ``k`` most similar other tokens of the same item.

    Each item's distinct tokens (bounded by the word list) form one small matrix;
    numpy computes all cosines at once inside ``applyInPandas``, and only the top
    ``k`` per token leave the task, so no pair table is ever materialised.
    """

    def per_item(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("token").reset_index(drop=True)
        toks = pdf["token"].to_numpy()
        m = np.vstack([np.asarray(v, dtype=np.float64) for v in pdf["vector"]]) if len(pdf) else np.zeros((0, 1))
        norms = np.linalg.norm(m, axis=1)
        safe = np.where(norms == 0, 1.0, norms)
        sims = (m @ m.T) / np.outer(safe, safe)
        sims[norms == 0, :] = 0.0
        sims[:, norms == 0] = 0.0
        out_t, out_r, out_o, out_c = [], [], [], []
        idx = np.arange(len(toks))
        for i in range(len(toks)):
            others = idx[idx != i]
            if not len(others):
                continue
            # Highest cosine first; ties by the other token (already sorted ascending).
            order = others[np.lexsort((others, -sims[i, others]))][:k]
            for rank, j in enumerate(order, start=1):
                out_t.append(toks[i])
                out_r.append(rank)
                out_o.append(toks[j])
                out_c.append(float(sims[i, j]))
        item = int(pdf["item_id"].iloc[0]) if len(pdf) else 0
        return pd.DataFrame(
            {
                "item_id": pd.Series([item] * len(out_t), dtype="int64"),
                "token": pd.Series(out_t, dtype=object),
                "rank": pd.Series(out_r, dtype="int32"),
                "other": pd.Series(out_o, dtype=object),
                "cosine": pd.Series(out_c, dtype="float64"),
            }
        )

    schema = "item_id long, token string, rank int, other string, cosine double"
    return embedded.select("item_id", "token", "vector").groupBy("item_id").applyInPandas(per_item, schema)


def pair_cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Cosine of (lang, word, lemma) pairs where both have a vector."""
    wv = vectors.select("lang", "word", F.col("vector").alias("wv"))
    lv = vectors.select("lang", F.col("word").alias("lemma"), F.col("vector").alias("lv"))
    j = pairs.join(wv, ["lang", "word"]).join(lv, ["lang", "lemma"])
    return j.select("lang", "word", "lemma", cosine(F.col("wv"), F.col("lv")).alias("cosine"))
