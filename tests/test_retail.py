import math

import pytest
from pyspark.sql import functions as F

from kestrel.operators.graph import degree_centrality, pagerank
from kestrel.plans import retail as R
from tests.oracle import assert_same_rows

CASES = [
    (R.retail_directed_edges, R.RETAIL_DIRECTED_EDGES_SQL),
    (R.retail_graph_vertices, R.RETAIL_GRAPH_VERTICES_SQL),
    (R.customer_degree_centrality, R.CUSTOMER_DEGREE_CENTRALITY_SQL),
    (R.customer_spend, R.CUSTOMER_SPEND_SQL),
    (R.country_total, R.COUNTRY_TOTAL_SQL),
    (R.customer_product_crosstab, R.CUSTOMER_PRODUCT_CROSSTAB_SQL),
    (R.monthly_sales_total, R.MONTHLY_SALES_TOTAL_SQL),
    (R.customer_retention, R.CUSTOMER_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    root = f"{data_root}/odd"
    assert_same_rows(job(spark, root), root, sql)


def test_pagerank_reaches_fixed_point(spark, sf001):
    assert_same_rows(R.customer_product_pagerank(spark, sf001), sf001, R.CUSTOMER_PRODUCT_PAGERANK_FIXED_POINT_SQL, digits=12, rel_tol=1e-4)


def test_purchase_graph_is_ranked_after_one_round(spark, sf001):
    edges = R.retail_directed_edges(spark, sf001)
    one, all_rounds = ({r.vertex: r.pagerank for r in pagerank(edges, max_iter=n).collect()} for n in (1, 100))
    assert one == pytest.approx(all_rounds)


def _transactions(spark):
    # made-up transactions for the test
    rows = [(1, "C1", "P1", 100.0, "NY"), (2, "C2", "P2", 200.0, "CA"), (3, "C3", "P3", 150.0, "TX"), (4, "C1", "P2", 300.0, "NY"), (5, "C2", "P3", 120.0, "CA")]
    return spark.createDataFrame(rows, "id int, customer string, product string, amount double, location string")


def test_small_graph_measures(spark):
    edges = _transactions(spark).select(F.col("customer").alias("src"), F.col("product").alias("dst"))
    cent = {r.vertex: r.degree_centrality for r in degree_centrality(edges).collect()}
    assert cent == pytest.approx({"C1": 0.4, "C2": 0.4, "C3": 0.2, "P1": 0.2, "P2": 0.4, "P3": 0.4})
    ranks = {r.vertex: r.pagerank for r in pagerank(edges).collect()}
    assert sum(ranks.values()) == pytest.approx(1.0)
    want = {"C1": 0.116959, "C2": 0.116959, "C3": 0.116959, "P1": 0.166667, "P2": 0.216374, "P3": 0.266082}
    for k, v in want.items():
        assert ranks[k] == pytest.approx(v, abs=1e-6)


def test_report_page_and_export(spark, sf001, tmp_out):
    page = R.report_page(spark, sf001, page=2).collect()
    assert [r.position for r in page] == list(range(11, 21))
    amounts = [r.amount for r in page]
    assert amounts == sorted(amounts, reverse=True)
    assert R.report_page(spark, sf001, page=10**6).count() == 0
    paths = R.export_transaction_report(spark, sf001, tmp_out)
    paths = R.export_transaction_report(spark, sf001, tmp_out)
    n = R.retail_transaction_report(spark, sf001).count()
    back = spark.read.option("header", True).csv(paths["csv"])
    assert back.count() == n and "line_id" in back.columns and "_c0" not in back.columns
    xml = spark.read.format("xml").option("rowTag", "row").load(paths["xml"])
    assert xml.count() == n


def test_report_customers_share_rank(spark, sf001):
    rep = R.retail_transaction_report(spark, sf001)
    assert rep.filter(F.col("pagerank").isNull()).count() == 0
    assert rep.select(F.round("pagerank", 12)).distinct().count() == 1


def test_volume_model(spark, sf001):
    fit = R.fit_monthly_volume_model(spark, sf001)
    rows = fit.predictions.collect()
    assert all(math.isfinite(r.prediction) for r in rows)
    assert {r.split for r in rows} <= {"train", "test"}


def test_weighted_pagerank_small(spark):
    # made-up spend: C1 spends 3x more on P2 than on P1
    edges = spark.createDataFrame([("C1", "P1", 100.0), ("C1", "P2", 300.0), ("C2", "P2", 50.0)], "src string, dst string, spend double")
    ranks = {r.vertex: r.pagerank for r in pagerank(edges, weight="spend").collect()}
    plain = {r.vertex: r.pagerank for r in pagerank(edges.select("src", "dst")).collect()}
    assert sum(ranks.values()) == pytest.approx(1.0)
    assert ranks["P2"] > plain["P2"] and ranks["P1"] < plain["P1"]
    assert ranks["C1"] == pytest.approx(ranks["C2"])


def test_customer_product_spend(spark, sf001):
    assert_same_rows(R.customer_product_spend(spark, sf001), sf001, R.CUSTOMER_PRODUCT_SPEND_SQL)
    w = R.customer_product_pagerank_weighted(spark, sf001)
    assert sum(r.pagerank for r in w.collect()) == pytest.approx(1.0)
