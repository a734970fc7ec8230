"""A classifier kept between runs, applied to a stream of posts."""

import os

from pyspark.sql import functions as F

from kestrel.plans.posts import batch_word_count
from kestrel.streaming import scoring
from kestrel.streaming.word_count import line_stream_word_count


def test_kept_model_scores_every_post_once(spark, sf001, tmp_out, monkeypatch):
    first = {r.post_id: tuple(r) for r in scoring.live_post_scoring(spark, sf001, f"{tmp_out}/model").collect()}
    posts = spark.read.parquet(os.path.join(sf001, "posts.parquet"))
    assert set(first) == {r.post_id for r in posts.select("post_id").distinct().collect()}
    assert all(0 <= p <= 1 and hate == (p > 0.5) for _, p, hate, _ in first.values())
    bodies: dict = {}
    for r in posts.collect():
        assert bodies.setdefault(r.body or "", first[r.post_id][1]) == first[r.post_id][1]
        assert r.label in (0, 1) or not first[r.post_id][3]
    assert scoring.kept_report(spark, f"{tmp_out}/model").first().auc >= 0.85

    def refuse(*_):
        raise AssertionError("a kept model must not be fitted again")

    monkeypatch.setattr(scoring, "fit_hate_model", refuse)
    assert {r.post_id: tuple(r) for r in scoring.live_post_scoring(spark, sf001, f"{tmp_out}/model").collect()} == first


def test_restart_neither_loses_nor_repeats_posts(spark, sf0001, tmp_out):
    # Made-up posts; the second one comes again in a later file.
    schema = "post_id long, label int, body string"
    model = scoring.kept_hate_model(spark.read.parquet(os.path.join(sf0001, "posts.parquet")), f"{tmp_out}/model")
    for i, rows in enumerate([[(1, 1, "a b"), (2, 0, None)], [(2, 0, None), (3, None, "a b")], [(4, -1, "c")]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_out}/in/{i}")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_out}/in/*")
        scoring.start_scoring(stream, model, f"{tmp_out}/out", f"{tmp_out}/checkpoint", available_now=True).awaitTermination()
        assert spark.read.parquet(f"{tmp_out}/out").count() == (2, 4, 5)[i]
    found = {r.post_id: r for r in scoring.scored_posts(spark, f"{tmp_out}/out").collect()}
    assert sorted(found) == [1, 2, 3, 4] and found[1].probability == found[3].probability


def test_equal_lines_all_count(spark, sf001):
    posts = spark.read.parquet(os.path.join(sf001, "posts.parquet")).where("body IS NOT NULL")
    words = posts.select(F.explode(F.split("body", " ", -1)).alias("word")).groupBy("word").count()
    found = {r.word: r["count"] for r in line_stream_word_count(spark, sf001).collect()}
    assert found == {r.word: r["count"] for r in words.collect()}
    assert sum(found.values()) > sum(r["count"] for r in batch_word_count(spark, sf001).collect())  # repeated rows are lines of their own
