"""Hashtag rankings of a stream, against SQL and over restarts with late posts."""

import datetime as dt
from pathlib import Path

import pytest

from kestrel.streaming import hashtags as H
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder):
    assert_same_rows(H.daily_top_hashtags(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", H.DAILY_TOP_HASHTAGS_SQL)


def test_late_posts_and_restarts(spark, tmp_path):
    # made-up posts for the test; post 1 arrives twice, and posts 4 and 5 a day late
    first, second = dt.datetime(2023, 1, 1, 12), dt.datetime(2023, 1, 2, 12)
    files = [[(1, first, "#Sun a#sun ##rain"), (2, first, None)], [(3, second, "#Été_1!"), (1, first, "#Sun a#sun ##rain")], [(4, first, "#rain"), (5, first, "#")]]
    schema = "post_id long, created_at timestamp_ntz, body string"
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    seen = []
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/part{i}")
        H.start_ranking(spark.readStream.schema(schema).parquet(f"{landing}/*"), out, checkpoint, available_now=True).awaitTermination()
        seen.append(sorted((r.day.day, r.rank, r.hashtag, r.n_posts) for r in H.current_ranking(spark, out).collect()))
    assert seen[0] == [(1, 1, "rain", 1), (1, 2, "sun", 1)]
    assert seen[1] == [*seen[0], (2, 1, "été_1", 1)]
    assert seen[2] == [(1, 1, "rain", 2), (1, 2, "sun", 1), (2, 1, "été_1", 1)]


def test_a_batch_adds_one_file_for_each_day(spark, tmp_path):
    # made-up posts for the test: 40 hashtags on each of three days
    posts = [(n, dt.datetime(2023, 1, 1 + n % 3), f"#tag{n}") for n in range(120)]
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    schema = "post_id long, created_at timestamp_ntz, body string"
    spark.createDataFrame(posts, schema).coalesce(1).write.parquet(landing)
    H.start_ranking(spark.readStream.schema(schema).parquet(landing), out, checkpoint, available_now=True).awaitTermination()
    folders = sorted(Path(out, "counts").glob("batch_id=*/day=*"))
    assert [len(list(f.glob("*.parquet"))) for f in folders] == [1, 1, 1]
