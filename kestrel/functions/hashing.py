"""Seeded, partition-independent pseudo-random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """A number in [0, 1) that depends only on the seed and the key values.

    Built from the first 32 bits of an MD5 digest, so reruns, repartitioning and
    executor loss never move a row to the other side of a split.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit("")) for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_label(seed: int, fraction: float, *keys: Column | str) -> Column:
    """``train`` for about ``fraction`` of the keys, ``test`` for the rest."""
    return F.when(seeded_uniform(seed, *keys) < F.lit(fraction), F.lit("train")).otherwise(F.lit("test"))
