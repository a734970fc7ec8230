"""Text expressions: tokenisers, sentence splitting and lexicon lookups as built-in array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a run of Unicode letters/digits, possibly joined by single hyphens, or any
# single character that is neither white space nor a letter or digit.
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*|[^\s\p{L}\p{N}]"
# A sentence: text up to and including a run of closing punctuation, or the remainder.
SENTENCE_PATTERN = r"[^.!?]*[.!?]+|[^.!?]+"
# Word characters of the post cleaner: Unicode letters, digits and underscore.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
LETTER_OR_DIGIT_RUN_SPLIT = r"[^\p{L}\p{N}]+"


def word_tokens(text: Column) -> Column:
    """Tokens by ``TOKEN_PATTERN``, case kept; NULL text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def sentences(text: Column) -> Column:
    """Sentences cut after each run of . ! ?, trimmed, empty ones dropped."""
    parts = F.coalesce(F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0), F.array().cast("array<string>"))
    trimmed = F.transform(parts, lambda s: F.regexp_replace(s, r"^\s+|\s+\z", ""))
    return F.filter(trimmed, lambda s: s != "")


def whitespace_split(text: Column) -> Column:
    """Lower-cased text split at every single white-space character.

    Empty pieces from adjacent or leading white space are kept and trailing ones
    dropped, so only-white-space text gives [] and empty text gives [""].
    """
    low = F.lower(text)
    body = F.regexp_replace(low, r"\s+\z", "")
    return (
        F.when(low == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, r"\s", -1))
    )


def split_nonempty(text: Column, pattern: str) -> Column:
    """Pieces of ``text`` between matches of ``pattern``, empty pieces dropped."""
    return F.filter(F.split(text, pattern, -1), lambda t: t != "")


def string_map(pairs: dict[str, object]) -> Column:
    """A literal map column from a small Python dict (lexicon compiled into the plan)."""
    if not pairs:
        return F.create_map().cast("map<string,string>")
    items = []
    for k, v in pairs.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def string_array(values) -> Column:
    vals = sorted(set(values))
    return F.array(*[F.lit(v) for v in vals]) if vals else F.array().cast("array<string>")


def lookup_or_keep(tokens: Column, mapping: Column) -> Column:
    """Replace each token found in the map by its value; other tokens stay."""
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(mapping, t), t))
