"""Cleaning of a text corpus, from raw documents to packed training sequences.

Each stage works on what the one before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import decontamination, language_id, line_dedup, ngram_join, packing
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in no language that the labelled ones have."""
    network = language_id.train(docs)
    return language_id.with_language(docs, network, language_id.least_score(docs, network))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one copy of each line that several documents share; every document stays."""
    left = line_dedup.drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_items(docs, read_table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the tokens of every document in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``.

    The result of each stage is a table in the shared checkpoint folder, so a lost executor repeats one stage
    at most, and what a stage kept can be looked at afterwards.
    """
    docs, base = read_table(spark, root, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
