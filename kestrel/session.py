"""Session-level helpers: checkpoint folders and size-checked small tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a "small" dimension table is no longer treated as small.
SMALL_TABLE_ROWS = 200_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session without
    that setting (tests, a laptop) gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def collect_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> list:
    """Collect a dimension table whose size is bounded, failing loudly when it is not.

    Used for lexicons, rule tables and label lists that are compiled into column
    expressions so the fact table never shuffles to meet them.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"table has more than {max_rows} rows; it is not a small table")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows; otherwise leave the join to AQE."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
