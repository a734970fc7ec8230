"""The most used hashtags of every day, kept current while posts arrive.

Each batch adds a folder with its counts by day, and then ranks anew the days that it touched, over all batches.
So a late post corrects the day it belongs to, and days without news cost nothing.  A batch replayed after a
failure replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.windows import top_k_per_group
from kestrel.session import broadcast_if_small, scratch_path
from kestrel.sources.tables import table_path
from kestrel.streaming.word_count import posts_stream

HASHTAG = r"#([\p{L}\p{Nd}_]+)"
COUNTS = "hashtag string, n_posts bigint, batch_id bigint, day date"
RANKING = "day date, top array<struct<rank:int,hashtag:string,n_posts:bigint>>, batch_id bigint"


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """(day, hashtag, n_posts): posts of each day of writing that have the hashtag, in lower case."""
    found = F.array_distinct(F.transform(F.regexp_extract_all("body", F.lit(HASHTAG), F.lit(1)), F.lower))
    return posts.select(F.to_date("created_at").alias("day"), F.explode(found).alias("hashtag")).groupBy("day", "hashtag").agg(F.count("*").alias("n_posts"))


def start_ranking(stream: DataFrame, out: str, checkpoint: str, n: int = 10, *, available_now: bool = False) -> StreamingQuery:
    """Keep the ``n`` most used hashtags of every day under ``out``; a repeated post_id counts once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # One task writes all of a day, so a batch adds one file for each of its days, whatever its size.
        hashtag_counts(batch).repartition("day").write.partitionBy("day").mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id}")
        counts = batch.sparkSession.read.schema(COUNTS).parquet(f"{out}/counts")
        touched = counts.where(F.col("batch_id") == batch_id).select("day").distinct()
        totals = counts.join(broadcast_if_small(touched), "day", "left_semi").groupBy("day", "hashtag").agg(F.sum("n_posts").alias("n_posts"))
        top = top_k_per_group(totals, ["day"], [F.desc("n_posts"), F.asc("hashtag")], n)
        top = top.groupBy("day").agg(F.sort_array(F.collect_list(F.struct("rank", "hashtag", "n_posts"))).alias("top"))
        top.write.mode("overwrite").parquet(f"{out}/ranking/batch_id={batch_id}")

    writer = stream.select("post_id", "created_at", "body").dropDuplicates(["post_id"]).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


def current_ranking(spark: SparkSession, out: str) -> DataFrame:
    """(day, rank, hashtag, n_posts) as of the last batch that had posts of the day."""
    latest = spark.read.schema(RANKING).parquet(f"{out}/ranking").groupBy("day").agg(F.max_by("top", "batch_id").alias("top"))
    return latest.select("day", F.inline("top"))


def daily_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Replay the posts table through the stream until caught up; the ten top hashtags of every day."""
    base = scratch_path(spark, "hashtags")
    start_ranking(posts_stream(spark, table_path(root, "posts")), f"{base}/out", f"{base}/checkpoint", available_now=True).awaitTermination()
    return current_ranking(spark, f"{base}/out")


DAILY_TOP_HASHTAGS_SQL = r"""
WITH p AS (SELECT DISTINCT post_id, CAST(created_at AS DATE) AS day, body FROM posts),
h AS (SELECT DISTINCT post_id, day, lower(unnest(regexp_extract_all(body, '#([\p{L}\p{Nd}_]+)', 1))) AS hashtag FROM p),
c AS (SELECT day, hashtag, count(*) AS n_posts FROM h GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n_posts DESC, hashtag) AS INTEGER) AS rank, hashtag, n_posts
FROM c QUALIFY rank <= 10
"""
