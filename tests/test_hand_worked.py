"""Small inputs with answers worked out by hand."""

import datetime as dt
from collections import Counter

import pytest
from kestrel.operators.stats import equal_width_histogram
from kestrel.plans import news, prices, ratings, retail, specimens
from kestrel.sources.files import read_csv, read_lines


def _save(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def test_rating_lines(spark, tmp_out):
    # made-up rating files: an id beyond 64 bits, a rating with a suffix, the other layout's header inside
    lines = ["userId,movieId,rating,timestamp", "1,7,3.75,100", "12345678901234567890,7,4.0,100", "2,7,4.0d,100", "movieId,userId,rating,timestamp", "3,7", ""]
    _save(spark, tmp_out, "rating_lines", [("a.csv", i + 1, x) for i, x in enumerate(lines)], "file string, line_no long, line string")
    status = [r.status for r in ratings.classified_lines(spark, tmp_out).orderBy("line_no").collect()]
    assert status == ["header", "record", "bad id", "bad rating", "header", "field count", "blank"]
    assert [tuple(r) for r in ratings.movie_average_rating(spark, tmp_out).collect()] == [(7, 1, 3.75, 3.75)]


def test_value_on_an_edge_is_in_the_upper_bin(spark):
    counts = {r.bin: r["count"] for r in equal_width_histogram(spark.createDataFrame([(0,), (23,), (46,)], "x int"), "x", 30).collect() if r["count"]}
    assert counts == {1: 1, 16: 1, 30: 1}


def test_totals_without_sales(spark, sf001):
    rows = {tuple(r) for r in retail.customer_product_crosstab(spark, sf001, "Nowhere", ("A", "B")).collect()}
    assert rows == {("All", "A", 0.0), ("All", "B", 0.0), ("All", "All", 0.0)}


def test_every_test_bar_is_predicted(spark, tmp_out):
    day = lambda i: dt.date(2020, 1, 1) + dt.timedelta(i)
    rows = [("S", day(i), 1.0 + i, 2.0 + i, float(i), 1.5 + i, None if i == 8 else 10 + i, dt.datetime(2020, 2, 1)) for i in range(11)]
    _save(spark, tmp_out, "price_bars", rows, "symbol string, bar_date date, open double, high double, low double, close double, volume long, loaded_at timestamp_ntz")
    got = prices.close_from_lag(spark, tmp_out).collect()
    expected = prices.lag_close(spark, tmp_out).count()
    assert len(got) == expected - int(0.8 * expected)
    assert all(r.prediction is not None for r in got)


def test_scalers(spark):
    row = lambda i, x: (i, x, x, x, 5.0)
    df = spark.createDataFrame([row(1, 1.0), row(2, 3.0)], "specimen_id long, sepal_length double, sepal_width double, petal_length double, petal_width double")
    first = lambda **how: [(r[1], r[4]) for r in specimens.standardized(df, **how).orderBy("specimen_id").collect()]
    assert first(population=True) == [(-1.0, 0.0), (1.0, 0.0)]
    assert first(centre=False) == [(pytest.approx(1 / 2**0.5), 0.0), (pytest.approx(3 / 2**0.5), 0.0)]


def test_segments_on_principal_axes(spark, sf001):
    rows = specimens.specimen_segmentation(spark, sf001, k=2, axes=3).collect()
    assert len(rows) == specimens.complete_rows(spark, sf001).count()
    assert {r.cluster for r in rows} == {0, 1}
    mean = lambda c: sum(r.x for r in rows if r.cluster == c) / sum(r.cluster == c for r in rows)
    assert mean(0) < mean(1)


def test_csv_and_line_readers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n2,\n")
    path = str(tmp_path / "a.csv")
    assert [tuple(r) for r in read_csv(spark, path, "id int, name string").collect()] == [(1, "x"), (2, None)]
    assert dict(read_csv(spark, path, infer=True).dtypes) == {"id": "int", "name": "string"}
    assert [r.value for r in read_lines(spark, path).collect()] == ["id,name", "1,x", "2,"]


def test_reported_errors_and_counts(spark, sf001):
    fit = retail.fit_monthly_volume_model(spark, sf001)
    errors = [(r.total_amount - r.prediction) ** 2 for r in fit.predictions.collect() if r.split == "test"]
    assert fit.metrics["rmse"] == pytest.approx((sum(errors) / len(errors)) ** 0.5)
    fit = specimens.fit_classification(spark, sf001)
    pairs = Counter((r.species, r.predicted_species) for r in fit.predictions.collect())
    assert {(r["label"], r["prediction"]): r["count"] for r in fit.metrics["confusion"]} == pairs


def test_stemming_summary(spark, tmp_out):
    items = [(1, "en", "walks walked Walking cat"), (2, "de", "walks")]
    _save(spark, tmp_out, "news_items", items, "item_id long, lang string, body string")
    stems = {"walks": ("walk", "walk"), "walked": ("walked", "walk"), "walking": ("walking", "walk"), "cat": ("cat", "cat")}
    rules = [("en_light", 1, "s", "", 2), ("en_heavy", 1, "s", "", 2), ("en_heavy", 2, "ing", "", 2), ("en_heavy", 2, "ed", "", 2)]
    _save(spark, tmp_out, "suffix_rules", rules, "ruleset string, step int, suffix string, replacement string, min_stem int")
    assert {r.word: (r.stem_light, r.stem_heavy) for r in news.compare_stemmings(spark, tmp_out).collect()} == stems
    assert tuple(news.stemming_summary(spark, tmp_out).first()) == (4, 4, 2)
