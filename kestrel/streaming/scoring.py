"""A text classifier that is fitted once, kept, and applied to posts as they arrive."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.hashing import split_label
from kestrel.operators.metrics import roc_auc, scalar_metrics
from kestrel.session import checkpoint_dir, scratch_path
from kestrel.sources.tables import read_table, table_path
from kestrel.streaming.word_count import posts_stream

SEED = 42
TERMS = 1 << 16
RESULT = "post_id long, probability double, prediction int, held_out boolean"


def _held_out(seed: int) -> Column:
    return F.coalesce(F.col("label").isin(0, 1), F.lit(False)) & (split_label(seed, 0.8, "post_id") == "test")


def score(posts: DataFrame, model: PipelineModel, seed: int = SEED) -> DataFrame:
    """(post_id, probability, prediction, held_out) of a table or stream of posts; a null body is empty text."""
    scored = model.transform(posts.select("post_id", _held_out(seed).alias("held_out"), F.coalesce("body", F.lit("")).alias("text")))
    probability = vector_to_array("probability")[1]
    return scored.select("post_id", probability.alias("probability"), (probability > 0.5).cast("int").alias("prediction"), "held_out")


def fit_hate_model(posts: DataFrame, seed: int = SEED) -> tuple[PipelineModel, float | None]:
    """Fit on a seeded 80% of the posts labelled 0 or 1; return the model and its area under the ROC curve on the rest."""
    once = posts.select("post_id", "label", "body").dropDuplicates(["post_id"])
    labelled = once.where(F.col("label").isin(0, 1)).withColumn("text", F.coalesce("body", F.lit("")))
    stages = [
        Tokenizer(inputCol="text", outputCol="tokens"),
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=TERMS),
        IDF(inputCol="counts", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(labelled.where(~_held_out(seed)).withColumn("label", F.col("label").cast("double")))
    tested = score(labelled, model, seed).where("held_out").join(labelled.select("post_id", "label"), "post_id")
    return model, scalar_metrics(roc_auc(tested, "label", "probability"))["auc"]


def kept_report(spark: SparkSession, path: str) -> DataFrame | None:
    """(model, auc) of the models kept at a path, or None.  A model is listed once it is completely written."""
    try:
        return spark.read.schema("model string, auc double, fitted_at timestamp").parquet(f"{path}/report")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def kept_hate_model(posts: DataFrame, path: str, seed: int = SEED) -> PipelineModel:
    """The model kept at a path; fitted and kept there first if there is none."""
    spark = posts.sparkSession
    report = kept_report(spark, path)
    if report is None:
        model, auc = fit_hate_model(posts, seed)
        name = f"model-{uuid.uuid4().hex}"
        model.save(f"{path}/{name}")
        spark.createDataFrame([(name, auc)], "model string, auc double").withColumn("fitted_at", F.current_timestamp()).write.mode("append").parquet(f"{path}/report")
        report = kept_report(spark, path)
    # Where two runs kept a model at the same time, all later ones take the first.
    return PipelineModel.load(f"{path}/{report.orderBy('fitted_at', 'model').first().model}")


def start_scoring(stream: DataFrame, model: PipelineModel, out: str, checkpoint: str, *, available_now: bool = False, seed: int = SEED) -> StreamingQuery:
    """Score posts as they arrive, each in the batch that brings it.

    The file sink lists the files of finished batches only, and the checkpoint knows which posts these held, so a
    restart neither loses nor repeats any.
    """
    writer = score(stream, model, seed).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start(out)


def scored_posts(spark: SparkSession, out: str) -> DataFrame:
    """All posts scored so far; rows that the source repeats are equal and count once."""
    return spark.read.schema(RESULT).parquet(out).dropDuplicates(["post_id"])


def _version(posts: DataFrame) -> str:
    """A name for the present content of a stored table, from the names, sizes and times of its files."""
    files = posts.select(F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")).distinct()
    return f"{files.agg(F.expr('bit_xor(file)')).first()[0] or 0:x}".replace("-", "n")


def live_post_scoring(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Score all posts in a stream with the model kept at ``path``.

    By default the model is kept for the session, in its checkpoint folder, for as long as the table stays the same.
    """
    posts = read_table(spark, root, "posts")
    model = kept_hate_model(posts, path or f"{checkpoint_dir(spark)}/hate-model-{_version(posts)}")
    base = scratch_path(spark, "live-scoring")
    start_scoring(posts_stream(spark, table_path(root, "posts")), model, f"{base}/out", f"{base}/checkpoint", available_now=True).awaitTermination()
    return scored_posts(spark, f"{base}/out")
