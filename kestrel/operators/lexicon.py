"""Word lists from the lexicon table, size-checked and compiled into literal columns.

The lexicon is a dimension table of fixed size; turning it into a literal map or
array lets every token lookup run inside the scan's generated code with no join and
no shuffle.  ``collect_small`` refuses tables that are not small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import collect_small

MAX_TERMS = 50_000


def terms(lexicon: DataFrame, kind: str, lang: str = "en", labels: list[str] | None = None) -> list[str]:
    df = lexicon.filter((F.col("kind") == kind) & (F.col("lang") == lang))
    if labels is not None:
        df = df.filter(F.col("label").isin(labels))
    return sorted({r["term"] for r in collect_small(df.select("term").distinct(), MAX_TERMS)})


def term_map(lexicon: DataFrame, kind: str, value: str, lang: str = "en") -> dict:
    df = lexicon.filter((F.col("kind") == kind) & (F.col("lang") == lang)).select("term", value)
    return {r["term"]: r[value] for r in collect_small(df, MAX_TERMS)}


def emotions(lexicon: DataFrame, lang: str = "en") -> list[tuple[str, int, list[str]]]:
    """(emotion, rank, terms) in rank order."""
    df = lexicon.filter((F.col("kind") == "emotion") & (F.col("lang") == lang)).select("term", "label", "rank")
    groups: dict[tuple[str, int], list[str]] = {}
    for r in collect_small(df, MAX_TERMS):
        groups.setdefault((r["label"], r["rank"]), []).append(r["term"])
    return [(name, rank, sorted(ts)) for (name, rank), ts in sorted(groups.items(), key=lambda kv: (kv[0][1], kv[0][0]))]
