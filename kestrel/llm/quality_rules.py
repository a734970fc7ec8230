"""Quality rules of documents as a ledger, in Spark SQL functions only.

Every rule is evaluated once per document.  The ledger keeps what was measured and one failure bit per rule.  A
policy is a named set of rules: applying one, or finding out what each of its rules costs, reads the bits alone
and never a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
# Words of a passage.
WINDOW = 8

# One bit of the ledger per rule, in this order; the condition tells which measurements fail.  Stored ledgers keep
# their meaning as long as new rules go last.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "n_lines >= 5 AND 100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "capitals": "100 * n_capitals > 50 * n_letters",
    "few_different_words": "n_words >= 50 AND n_different_words * n_different_words < 4 * n_words",
}
# What a version means never changes, so that a corpus filtered by it can be explained later.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "prose-1": tuple(RULES),
}


def _mask(rules: tuple[str, ...]) -> int:
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add measurements of a text column, and ``failed`` with a bit for each of RULES that the text fails.

    Words are runs of characters other than ASCII white space.  ``n_repeat_words`` counts the words in passages of
    eight words that the text holds twice or more, ``n_dup_lines`` the lines with a word that equal an earlier one.
    A null text is empty.  Every row is judged by itself, repeated rows too; other columns stay, but for those
    of an added name.
    """
    left = lambda pattern: F.length(F.regexp_replace("__text", pattern, ""))
    at = lambda column, i: F.get(column, i)
    docs = docs.withColumn("__text", F.coalesce(text, F.lit("")))
    docs = docs.withColumn("__words", F.transform(F.array_remove(F.split("__text", SPACE + "+"), ""), lambda w: F.xxhash64(w)))
    docs = docs.withColumn("__lines", F.transform(F.filter(F.split("__text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x)))
    passages = F.transform(F.sequence(F.lit(0), F.size("__words") - WINDOW), lambda i: F.xxhash64(*[at("__words", i + k) for k in range(WINDOW)]))
    docs = docs.withColumn("__passages", F.when(F.size("__words") >= WINDOW, passages))
    # Sorted, passages found again are neighbours.  Only texts that have one are sorted.
    found = F.sort_array(F.transform("__passages", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("__found", F.when(F.size(F.array_distinct("__passages")) < F.size("__passages"), found))
    same = lambda i, j: F.coalesce(at("__found", i)["h"] == at("__found", j)["h"], F.lit(False))
    again = F.filter("__found", lambda x, i: same(i, i + 1) | same(i, F.when(i > 0, i - 1)))
    docs = docs.withColumn("__starts", F.sort_array(F.transform(again, lambda x: x["i"])))
    # Each passage covers the words up to the next one, eight at most.
    covered = F.transform("__starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(at("__starts", i + 1) - s, F.lit(WINDOW))))
    measured = {
        "n_words": F.size("__words"),
        "word_chars": left(SPACE + "+"),
        "n_symbols": F.length("__text") - F.length(F.translate("__text", SYMBOLS, "")),
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)),
        "n_different_words": F.size(F.array_distinct("__words")),
        "n_letters": left(r"[^\p{L}\p{M}]+"),
        "n_capitals": left(r"\P{Lu}+"),
    }
    kept = [c for c in docs.columns if not c.startswith("__") and c not in (*measured, "failed")]
    # Made as a row of their own, the measurements cannot be worked out again for every filter on them.
    docs = docs.select(*kept, F.inline(F.array(F.struct(*[column.cast("long").alias(name) for name, column in measured.items()]))))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return docs.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str) -> Column:
    """True for rows of a ledger that fail no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(_mask(POLICIES[policy]))) == 0


def ablations(judged: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does to a ledger: (rule, n_failed, n_alone, n_kept).

    ``n_failed`` documents fail the rule, ``n_alone`` of them no other rule of the policy, so the policy would keep
    these too without the rule; with it, it keeps ``n_kept``.  Only the counts of different bit masks are shuffled.  An empty ledger gives zeros.
    """
    bits = judged.groupBy(F.col("failed").bitwiseAND(F.lit(_mask(POLICIES[policy]))).alias("bits")).agg(F.count("*").alias("n"))
    rules = {name: _mask((name,)) for name in POLICIES[policy]}
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    counts = [
        F.struct(F.lit(name).alias("rule"), total(F.col("bits").bitwiseAND(F.lit(bit)) != 0).alias("n_failed"), total(F.col("bits") == bit).alias("n_alone"), total(F.col("bits") == 0).alias("n_kept"))
        for name, bit in rules.items()
    ]
    return bits.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of every document, and whether the current policy for prose keeps it."""
    judged = ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("prose-1").alias("kept"), "failed",
    )
