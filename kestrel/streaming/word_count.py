"""Per-batch word counts over a stream of posts.

Posts arrive as Parquet files in a landing folder.  Each micro-batch (one-second
trigger) counts the words of its new posts only; nothing accumulates across batches.
A post id already seen earlier in the stream is skipped (streaming de-duplication
state, kept in the checkpoint).  Every batch writes to its own ``batch_id=<n>``
folder in overwrite mode, so a batch replayed after a failure replaces itself, and the
checkpoint makes a restart resume exactly after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.session import scratch_path
from kestrel.sources.tables import table_path

COUNT_SCHEMA = "batch_id bigint, word string, count bigint"
PREVIEW_SCHEMA = "batch_id bigint, rank int, word string, count bigint"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file glob.

    The file system of the path is asked through Spark, so the path may be in any store that Spark can read.
    """
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(stored).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def posts_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Posts files under ``path`` as an unbounded stream; a batch takes all new files, or at most ``files_per_batch``."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(spark, path))


def words_of(batch: DataFrame) -> DataFrame:
    """Words split at single spaces (case, punctuation and empty pieces kept), counted."""
    words = batch.filter(F.col("body").isNotNull()).select(F.explode(F.split("body", " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(batch: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words of a batch (ties by word), ranked from 1."""
    top = words_of(batch).orderBy(F.desc("count"), F.asc("word")).limit(n)
    # At most n rows remain, so numbering them in one partition is free.
    return top.select(F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))).cast("int").alias("rank"), "word", "count")


def start_batch_writer(
    stream: DataFrame, per_batch: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str, *, available_now: bool = False, every: str = "1 second"
) -> StreamingQuery:
    """Run ``per_batch`` on each micro-batch and write it under ``batch_id=<n>``.

    Posts count once for each post_id; a stream without that column has no repeats to skip.
    """
    first_seen = stream.select("post_id", "body").dropDuplicates(["post_id"]) if "post_id" in stream.columns else stream.select("body")

    def write(batch: DataFrame, batch_id: int) -> None:
        per_batch(batch).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = first_seen.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def start_word_count(stream: DataFrame, out_path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Start the per-batch word count; it runs until stopped (or, with ``available_now``, until caught up)."""
    return start_batch_writer(stream, words_of, out_path, checkpoint, **kw)


def start_preview(stream: DataFrame, out_path: str, checkpoint: str, n: int = 10, **kw) -> StreamingQuery:
    """Start a stream that keeps the first ``n`` word counts of every batch."""
    return start_batch_writer(stream, lambda b: top_words(b, n), out_path, checkpoint, **kw)


def read_batches(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """Everything the stream wrote so far, with the batch id from the folder name."""
    try:
        df = spark.read.parquet(out_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    cols = [c.split()[0] for c in schema.split(",")]
    return df.withColumn("batch_id", F.col("batch_id").cast("long")).select(*cols)


def _catch_up(spark: SparkSession, root: str, name: str, start) -> str:
    base = scratch_path(spark, name)
    query = start(posts_stream(spark, table_path(root, "posts")), f"{base}/out", f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return f"{base}/out"


def stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Replay the posts table through the streaming job until caught up; counts per (batch, word)."""
    out = _catch_up(spark, root, "stream-word-count", start_word_count)
    return read_batches(spark, out, COUNT_SCHEMA)


def stream_preview(spark: SparkSession, root: str) -> DataFrame:
    """Replay the posts table through the preview stream; the ten top words of every batch."""
    out = _catch_up(spark, root, "stream-preview", start_preview)
    return read_batches(spark, out, PREVIEW_SCHEMA)


def line_stream(spark: SparkSession, fmt: str = "text", **options) -> DataFrame:
    """Unbounded text lines (column ``value``) from a streaming source such as ``text`` files or ``socket``."""
    reader = spark.readStream.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def lines_as_posts(lines: DataFrame) -> DataFrame:
    """Treat each incoming line as the body of a post of its own; equal lines all count."""
    return lines.select(F.col("value").alias("body"))


def line_stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over all lines of a stream in which lines have no id, so that equal lines all count.

    The bodies of posts arrive as plain lines.  Every batch keeps its own counts, and these are added up.
    """

    def start(stream: DataFrame, *paths: str, **kw) -> StreamingQuery:
        return start_word_count(stream.where(F.col("body").isNotNull()).select("body"), *paths, **kw)

    out = _catch_up(spark, root, "line-word-count", start)
    return read_batches(spark, out, COUNT_SCHEMA).groupBy("word").agg(F.sum("count").alias("count"))
