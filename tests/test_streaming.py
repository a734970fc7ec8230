import os

from pyspark.sql import functions as F

from kestrel.plans.posts import batch_word_count
from kestrel.streaming import word_count as W


def test_stream_totals_match_batch_count(spark, sf001):
    got = W.stream_word_count(spark, sf001)
    assert got.filter("count <= 0").count() == 0
    totals = {r.word: r.total for r in got.groupBy("word").agg(F.sum("count").alias("total")).collect()}
    want = {r.word: r["count"] for r in batch_word_count(spark, sf001).collect()}
    assert totals == want


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    # made-up posts for the test; post 2 arrives again in a later file
    landing, out, ckpt = (str(tmp_path / d) for d in ("landing", "out", "ckpt"))
    schema = "post_id long, body string"
    files = [[(1, "a b a"), (2, "b  c")], [(3, None), (4, "a")], [(2, "b  c"), (5, "c c")]]
    for i, rows in enumerate(files[:2]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))
    W.start_word_count(src, out, ckpt, available_now=True).awaitTermination()
    first = W.read_batches(spark, out, W.COUNT_SCHEMA).collect()
    assert len({r.batch_id for r in first}) == 2
    spark.createDataFrame(files[2], schema).coalesce(1).write.parquet(os.path.join(landing, "part2"))
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))
    W.start_word_count(src, out, ckpt, available_now=True).awaitTermination()
    rows = W.read_batches(spark, out, W.COUNT_SCHEMA).collect()
    per_batch = {}
    for r in rows:
        per_batch.setdefault(r.batch_id, {})[r.word] = r["count"]
    assert sorted(per_batch) == [0, 1, 2]
    assert per_batch[2] == {"c": 2}
    total = {}
    for counts in per_batch.values():
        for w, c in counts.items():
            total[w] = total.get(w, 0) + c
    assert total == {"a": 3, "b": 2, "": 1, "c": 3}


def test_preview_keeps_ten_per_batch(spark, sf001):
    rows = W.stream_preview(spark, sf001).collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_id, []).append(r)
    for batch in by_batch.values():
        assert len(batch) <= 10
        assert [r.rank for r in sorted(batch, key=lambda r: r.rank)] == list(range(1, len(batch) + 1))


def test_text_line_stream(spark, tmp_path):
    # made-up text lines for the test
    landing = tmp_path / "lines"
    landing.mkdir()
    (landing / "a.txt").write_text("to be or\nnot to be\nto be or\n")
    src = W.lines_as_posts(W.line_stream(spark, "text", path=str(landing), maxFilesPerTrigger=1))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    W.start_word_count(src, out, ckpt, available_now=True).awaitTermination()
    got = {r.word: r["count"] for r in W.read_batches(spark, out, W.COUNT_SCHEMA).collect()}
    assert got == {"to": 3, "be": 3, "or": 2, "not": 1}


def test_event_time_parsing(spark):
    from kestrel.functions.time import to_event_time

    df = spark.createDataFrame([("25-08-2012 14:30",), ("bad",), (None,)], "s string")
    got = [r.t for r in df.select(to_event_time(F.col("s")).cast("string").alias("t")).collect()]
    assert got == ["2012-08-25 14:30:00", None, None]
