"""Matrices, rating files, specimens and table profiles."""

import math

import numpy as np
import pytest
from kestrel.plans import profiling as PR
from kestrel.plans import ratings as RA
from kestrel.plans import specimens as S


def _triples(spark, m):
    return spark.createDataFrame([(i, j, float(v)) for i, row in enumerate(m) for j, v in enumerate(row)], "i long, j long, v double")


def test_rating_layouts_and_quarantine(spark, tmp_path):
    # made-up rating lines, some deliberately broken, for the test
    rows = [
        ("a.csv", 1, "userId,movieId,rating,timestamp"),
        ("a.csv", 2, "1,10,4.0,100 \r"),
        ("a.csv", 3, ""),
        ("a.csv", 4, "userId,movieId,rating,timestamp"),
        ("a.csv", 5, "2,10,NaN,100"),
        ("a.csv", 6, "3,10,4.5"),
        ("b.csv", 1, "movieId,userId,rating,timestamp"),
        ("b.csv", 2, "10,7,3.0,0"),
    ]
    root = str(tmp_path)
    spark.createDataFrame(rows, "file string, line_no long, line string").write.parquet(f"{root}/rating_lines.parquet")
    rec = {(r.file, r.line_no): (r.user_id, r.movie_id, r.rating, str(r.rated_at)) for r in RA.rating_records(spark, root).collect()}
    assert rec == {("a.csv", 2): (1, 10, 4.0, "1970-01-01 00:01:40"), ("b.csv", 2): (7, 10, 3.0, "1970-01-01 00:00:00")}
    bad = {(r.line_no, r.reason) for r in RA.quarantined_lines(spark, root).collect()}
    assert bad == {(5, "bad rating"), (6, "field count")}
    report = {r.status: r.n_lines for r in RA.load_report(spark, root).collect()}
    assert report["blank"] == 1 and report["header"] == 3


def test_average_rounds_half_away_from_zero(spark, tmp_path):
    # 2.125 = (2.0 + 2.0 + 2.0 + 2.5) / 4 must round to 2.13
    lines = ["userId,movieId,rating,timestamp"] + [f"{u},1,{r},{u}" for u, r in enumerate([2.0, 2.0, 2.0, 2.5], start=1)]
    root = str(tmp_path)
    spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)], "file string, line_no long, line string").write.parquet(f"{root}/rating_lines.parquet")
    r = RA.movie_average_rating(spark, root).first()
    assert (r.n_ratings, r.mean_rating, r.mean_rating_2dp) == (4, 2.125, 2.13)


def test_pca_axes_match_numpy(spark, sf001):
    rows = S.complete_rows(spark, sf001).select("specimen_id", *S.MEASURES).collect()
    x = np.array([[r[c] for c in S.MEASURES] for r in rows])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    got = {r.specimen_id: (r.pc1, r.pc2) for r in S.specimen_pca(spark, sf001).collect()}
    for j in range(2):
        want = x @ top[:, j]
        mine = np.array([got[r.specimen_id][j] for r in rows])
        assert np.allclose(np.abs(mine), np.abs(want), atol=1e-8)
    pcs = np.array([got[r.specimen_id] for r in rows])
    assert pcs[:, 0].var() >= pcs[:, 1].var()


def test_split_is_seeded_and_stable(spark, sf001):
    a = {r.specimen_id: r.split for r in S.specimen_split(spark, sf001).collect()}
    b = {r.specimen_id: r.split for r in S.specimen_split(spark, sf001).repartition(7).collect()}
    assert a == b
    n = len(a)
    share = sum(1 for v in a.values() if v == "train") / n
    assert abs(share - 0.8) <= 3 * math.sqrt(0.16 / n)


def test_classifier_accuracy(spark, sf001):
    for use_pca in (False, True):
        fit = S.fit_classification(spark, sf001, use_pca=use_pca)
        assert fit.metrics["accuracy"] >= 0.85
        names = {r.species for r in S.species_index(spark, sf001).collect()}
        assert {r.predicted_species for r in fit.predictions.collect()} <= names


def test_segmentation_laws(spark, sf001):
    seg = S.specimen_segmentation(spark, sf001)
    z = S.standardize_features(spark, sf001)
    rows = seg.join(z, "specimen_id").collect()
    cols = [f"z_{c}" for c in S.MEASURES]
    pts = np.array([[r[c] for c in cols] for r in rows])
    lab = np.array([r.cluster for r in rows])
    assert set(lab) == {0, 1, 2}
    cent = np.array([pts[lab == k].mean(axis=0) for k in range(3)])
    assert list(cent[:, 0]) == sorted(cent[:, 0])
    d = ((pts[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(lab)), lab] <= d.min(axis=1) + 1e-9).all()


def test_elbow_laws(spark, sf001):
    rows = {r.k: r.wss for r in S.elbow_curve(spark, sf001).collect()}
    n = S.standardize_features(spark, sf001).count()
    assert rows[1] == pytest.approx((n - 1) * 4)
    assert all(0 <= v <= rows[1] + 1e-9 for v in rows.values())


def test_distinct_rows_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(PR, "KEYS_PER_TASK", 5)
    nan = float("nan")
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), (None, None, nan), (None, None, nan), (None, None, None)] + [(str(n), "x", 1.0) for n in range(20)]
    df = spark.createDataFrame(rows, "p string, q string, v double")
    repeated = PR.repeated_keys({"t": df})
    assert repeated.rdd.getNumPartitions() >= 6
    assert [tuple(r) for r in PR.shape_of("t", df, repeated).collect()] == [("t", 26, 24, 3)]
