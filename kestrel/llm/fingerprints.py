"""Fingerprints of documents by one-permutation MinHash, in Spark SQL functions only.

The 64-bit hash of each five-word shingle falls into one of 128 bins by its first bits; the least hash of each
bin is kept.  An empty bin borrows from a filled one, drawn at random by a rule common to all texts (optimal
densification), so that two texts agree in a bin as often as their shingle sets overlap.  Of each bin four bits
are stored, as one hexadecimal digit; the likeness is corrected for digits that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

SIZE = 5
BINS = 128
BIN_BITS = 7


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column.

    Words are split at white space and lower-cased.  Shorter texts are one shingle; a null or empty text is the
    shingle of no words, so such texts are like each other and nothing else.
    """
    words = F.transform(F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+", " ")), " "), lambda w: F.xxhash64(w))
    docs = docs.withColumn("__words", words)
    at = lambda i: F.get("__words", i)
    shingles = F.when(F.size("__words") < SIZE, F.array(F.xxhash64("__words"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.size("__words") - SIZE), lambda i: F.xxhash64(*[at(i + k) for k in range(SIZE)])),
    )
    docs = docs.withColumn("__sorted", F.sort_array(shingles))
    bin_of = lambda h: F.shiftrightunsigned(h, 64 - BIN_BITS).cast("int")
    # In sorted order, the first hash of a bin is its least.
    least = F.filter("__sorted", lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("__sorted", F.greatest(i - 1, F.lit(0))))))
    docs = docs.withColumn("__least", least)
    docs = docs.withColumn("__bins", F.transform("__least", bin_of))
    digit = lambda h: F.substring(F.hex(h.bitwiseAND(F.lit(15))), -1, 1)
    # An empty bin takes the filled bin that comes first in an order of its own.
    borrowed = lambda i: F.array_min(F.transform("__least", lambda h: F.struct(F.xxhash64(i, bin_of(h)).alias("order"), h.alias("h"))))["h"]
    own = lambda i: F.array_position("__bins", i).cast("int")
    digits = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: digit(F.when(own(i) > 0, F.get("__least", own(i) - 1)).otherwise(borrowed(i))))
    return docs.withColumn(name, F.lower(F.array_join(digits, ""))).drop("__words", "__sorted", "__least", "__bins")


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard likeness of two fingerprints, 0 to 1."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(F.col(a), i, F.lit(1)) == F.substring(F.col(b), i, F.lit(1)))) / BINS
    chance = 1 / 16
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))


def with_next(docs: DataFrame, key: str, *columns: str) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger key; the last row takes the first.

    Rows are dealt into ranges of the key.  The row that starts a range is copied to the range before it, so no
    range has to see another.  Null keys come first; rows with one key follow each other in order of their hash.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    bounds = docs.select(F.percentile_approx(place, [i / parts for i in range(parts)], 100 * parts)).first()[0] or [0]
    least = docs.select(F.min(place)).first()[0]
    starts = sorted({*bounds[1:], least if least is not None else 0})
    before = F.array(*[F.lit(x) for x in starts])
    docs = docs.withColumn("__range", F.size(F.filter(before, lambda x: x <= place)))
    first = F.array_contains(before, place)
    ahead = F.when(F.col("__range") == 1, F.lit(len(starts))).otherwise(F.col("__range") - 1)
    copies = F.when(first, F.array(F.struct(F.lit(0).alias("copy"), F.col("__range").alias("range")), F.struct(F.lit(1).alias("copy"), ahead.alias("range")))).otherwise(
        F.array(F.struct(F.lit(0).alias("copy"), F.col("__range").alias("range"))),
    )
    fields = [c for c in docs.columns if c != "__range"]
    docs = docs.select(*fields, place.alias("__place"), F.xxhash64(*columns).alias("__tie"), F.inline(copies).alias("__copy", "__to"))
    order = Window.partitionBy("__to").orderBy("__copy", "__place", "__tie")
    return docs.select(*fields, "__copy", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("__copy = 0").drop("__copy")


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, whose last quarter comes from the next document."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(with_fingerprint(docs, "text", "fingerprint"), "doc_id", "text", "fingerprint")
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    docs = with_fingerprint(docs, "edited", "edited_fingerprint")
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
