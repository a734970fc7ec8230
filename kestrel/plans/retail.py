"""Online-shop invoice lines: amounts, spend, monthly totals, the customer-product graph and reports.

Input ``retail_lines``: one row per ``line_id`` (equal ids are exact copies).  Customer
ids are whole numbers stored as doubles and may be NULL; stock codes may carry stray
white space; cancellations have negative quantities and are kept as negative amounts.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.hashing import split_label
from kestrel.functions.time import strip_ws
from kestrel.operators.graph import degree_centrality, pagerank
from kestrel.operators.metrics import regression_error, scalar_metrics
from kestrel.operators.models import FitResult, assemble, covariance_matrix, principal_axes
from kestrel.operators.windows import ranked_positions
from kestrel.session import broadcast_if_small
from kestrel.sources.files import write_csv, write_xml
from kestrel.sources.tables import read_table

DEFAULT_COUNTRY = "United Kingdom"
DEFAULT_PRODUCTS = ("Z9001", "000000A", "000001", "000002", "000003")
SEED = 42
# Report rows that one task may gather and sort for a page.
TOP_ROWS = 10_000
LINE_COLUMNS = ["line_id", "invoice", "stock_code", "description", "quantity", "invoice_ts", "price", "customer", "country", "amount"]


def retail_rows(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """All invoice lines, exact repeats once, with ``amount = quantity * price``.

    With ``cols`` only those columns and ``line_id`` are kept before removing repeats
    (equal line ids are exact copies), so the scan and the shuffle stay narrow.
    """
    df = read_table(spark, root, "retail_lines")
    df = df.select(*dict.fromkeys(["line_id", *cols, "quantity", "price"])).dropDuplicates() if cols else df.dropDuplicates()
    return df.withColumn("amount", F.col("quantity") * F.col("price"))


def clean_lines(raw: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Lines with a customer: customer as whole-number text, stock code trimmed, amount added.

    ``cols`` narrows the output (and the de-duplication) to the columns a job uses.
    """
    wanted = cols or LINE_COLUMNS
    stored = [c for c in ["line_id", "invoice", "stock_code", "description", "quantity", "invoice_ts", "price", "country"] if c in wanted or c in ("line_id", "quantity", "price")]
    df = raw.filter(F.col("customer_id").isNotNull()).select(*stored, "customer_id").dropDuplicates()
    exprs = {
        "stock_code": strip_ws(F.col("stock_code")).alias("stock_code"),
        "customer": F.col("customer_id").cast("long").cast("string").alias("customer"),
        "amount": (F.col("quantity") * F.col("price")).alias("amount"),
    }
    return df.select(*[exprs.get(c, F.col(c)) for c in wanted])


def cleaned(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    return clean_lines(read_table(spark, root, "retail_lines"), cols)


def edges_of(lines: DataFrame) -> DataFrame:
    """One directed edge per (customer, product) with the amount of its last line.

    ``max_by`` combines map-side, so the hottest pair ships one partial row per task.
    """
    keyed = lines.select(
        F.concat(F.lit("C:"), "customer").alias("src"), F.concat(F.lit("P:"), "stock_code").alias("dst"), "line_id", "amount"
    )
    return keyed.groupBy("src", "dst").agg(F.max_by("amount", "line_id").alias("last_amount"), F.count(F.lit(1)).alias("n_lines"))


def retail_directed_edges(spark: SparkSession, root: str) -> DataFrame:
    """Customer -> product edges, ids prefixed by side so equal numbers never merge."""
    return edges_of(cleaned(spark, root, ["line_id", "customer", "stock_code", "amount"]))


def retail_graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex of the purchase graph with its side and number of distinct neighbours."""
    e = retail_directed_edges(spark, root)
    ends = e.select(F.explode(F.array(F.col("src"), F.col("dst"))).alias("vertex"))
    return ends.groupBy("vertex").agg(F.count(F.lit(1)).alias("neighbours")).select(
        "vertex", F.when(F.col("vertex").startswith("C:"), F.lit("customer")).otherwise(F.lit("product")).alias("kind"), "neighbours"
    )


def customer_degree_centrality(spark: SparkSession, root: str) -> DataFrame:
    """Degree centrality of every vertex of the directed customer-to-product graph."""
    return degree_centrality(retail_directed_edges(spark, root)).select("vertex", "in_degree", "out_degree", "degree_centrality")


def customer_product_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted PageRank (damping 0.85) of every vertex of the purchase graph."""
    return pagerank(retail_directed_edges(spark, root))


def customer_product_pagerank_weighted(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of the purchase graph where a customer's rank flows to products by spend.

    Edge weight = the pair's summed positive amount; pairs whose net spend is not
    positive (fully cancelled) carry no rank.
    """
    lines = cleaned(spark, root, ["line_id", "customer", "stock_code", "amount"])
    keyed = lines.select(F.concat(F.lit("C:"), "customer").alias("src"), F.concat(F.lit("P:"), "stock_code").alias("dst"), "amount")
    pairs = keyed.groupBy("src", "dst").agg(F.sum("amount").alias("spend")).filter(F.col("spend") > 0)
    return pagerank(pairs, weight="spend")


def customer_product_spend(spark: SparkSession, root: str) -> DataFrame:
    """Amount and lines per (customer, product): the data behind per-customer product bar charts."""
    lines = cleaned(spark, root, ["line_id", "customer", "stock_code", "amount"])
    return lines.groupBy("customer", F.col("stock_code").alias("product")).agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("n_lines"))


def customer_spend_of(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("n_lines"), F.count_distinct("invoice").alias("n_invoices")
    )


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Total amount, lines and distinct invoices per customer (cancellations count negative)."""
    return customer_spend_of(cleaned(spark, root, ["line_id", "customer", "invoice", "amount"]))


def country_total(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Total amount and lines of one country; a country without lines gives 0 and 0."""
    df = retail_rows(spark, root, ["country"]).filter(F.col("country") == country)
    return df.agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"), F.count(F.lit(1)).alias("n_lines")).select(
        F.lit(country).alias("country"), "total_amount", "n_lines"
    )


def customer_product_crosstab(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY, products: tuple[str, ...] = DEFAULT_PRODUCTS) -> DataFrame:
    """Customer x product amounts for one country over a product list, with All margins.

    The grid is every customer that bought a listed product times the list itself
    (a parameter of bounded length), filled with 0; ``cube`` adds the margins.
    """
    codes = [p.strip() for p in products]
    lines = cleaned(spark, root, ["line_id", "customer", "stock_code", "country", "amount"]).filter((F.col("country") == country) & F.col("stock_code").isin(codes))
    cells = lines.groupBy("customer", F.col("stock_code").alias("product")).agg(F.sum("amount").alias("amount"))
    customers = lines.select("customer").distinct()
    grid = customers.select("customer", F.explode(F.array(*[F.lit(c) for c in codes])).alias("product"))
    filled = grid.join(cells, ["customer", "product"], "left").select("customer", "product", F.coalesce("amount", F.lit(0.0)).alias("amount"))
    # Rows without a customer keep the totals of a country where no listed product was sold.
    none = spark.range(1).select(F.lit(None).cast("string").alias("customer"), F.explode(F.array(*[F.lit(c) for c in codes])).alias("product"), F.lit(0.0).alias("amount"))
    cube = filled.union(none).cube("customer", "product").agg(F.sum("amount").alias("amount"), F.grouping("customer").alias("gc"), F.grouping("product").alias("gp"))
    return cube.where("gc = 1 OR customer IS NOT NULL").select(
        F.when(F.col("gc") == 1, F.lit("All")).otherwise(F.col("customer")).alias("customer"),
        F.when(F.col("gp") == 1, F.lit("All")).otherwise(F.col("product")).alias("product"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
    )


def transaction_report_of(lines: DataFrame, edges: DataFrame) -> DataFrame:
    """Every cleaned line with its customer's degree centrality and PageRank in the graph attached."""
    cent = degree_centrality(edges).select("vertex", "degree_centrality")
    ranks = pagerank(edges)
    measures = cent.join(ranks, "vertex").filter(F.col("vertex").startswith("C:")).select(
        F.substring("vertex", 3, 1 << 20).alias("customer"), "degree_centrality", "pagerank"
    )
    return lines.join(broadcast_if_small(measures), "customer", "left").select(*[c for c in LINE_COLUMNS], "degree_centrality", "pagerank")


def retail_transaction_report(spark: SparkSession, root: str) -> DataFrame:
    """The transaction report rows: cleaned lines, amounts and the customer's graph measures."""
    return transaction_report_of(cleaned(spark, root), retail_directed_edges(spark, root))


def export_transaction_report(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the report as CSV and XML and the per-customer spend as CSV, replacing earlier exports."""
    report = retail_transaction_report(spark, root).persist()
    paths = {"csv": f"{out_dir}/report_csv", "xml": f"{out_dir}/report_xml", "spend": f"{out_dir}/customer_spend_csv"}
    write_csv(report, paths["csv"])
    write_xml(report, paths["xml"])
    write_csv(customer_spend(spark, root), paths["spend"])
    report.unpersist()
    return paths


def report_page(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY, page: int = 1, size: int = 10) -> DataFrame:
    """One page of a country's report rows by amount (largest first, ties by line id).

    Early pages are found as the top rows, which one task gathers; for later ones, rows are numbered range by range.
    """
    rows = cleaned(spark, root, ["line_id", "customer", "stock_code", "country", "amount"]).filter(F.col("country") == country)
    order = [F.desc("amount"), F.asc("line_id")]
    skipped = (page - 1) * size
    if skipped > TOP_ROWS:
        page_rows = F.col("position").between(skipped + 1, skipped + size)
        return ranked_positions(rows, [], order).where(page_rows).select("position", "line_id", "customer", "stock_code", "amount")
    return rows.orderBy(*order).offset(skipped).limit(size).select(
        (F.row_number().over(Window.orderBy(*order)) + F.lit(skipped)).cast("long").alias("position"),
        "line_id", "customer", "stock_code", "amount",
    )


BEHAVIOUR = ["n_invoices", "n_products", "total_amount", "recency_days"]


def buying_behaviour(lines: DataFrame) -> DataFrame:
    """Per customer: invoices, products, amount, and days from the last line to the latest day of all."""
    latest = lines.select(F.max(F.to_date("invoice_ts"))).first()[0]
    return lines.groupBy("customer").agg(
        F.count_distinct("invoice").alias("n_invoices"), F.count_distinct("stock_code").alias("n_products"), F.sum("amount").alias("total_amount"),
        F.date_diff(F.lit(latest), F.max(F.to_date("invoice_ts"))).alias("recency_days"),
    )


def _nearest(centres: np.ndarray, cols: list[str]) -> Column:
    """Number of the nearest centre, the first of equals."""
    away = F.array(*[sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(cols, centre, strict=True)), F.lit(0.0)) for centre in centres])
    return (F.array_position(away, F.array_min(away)) - 1).cast("int")


def settled_centres(points: DataFrame, cols: list[str], k: int, seed: int = SEED, rounds: int = 50) -> np.ndarray:
    """Centres of k-means on few columns, moved to the means of their points until at most one point in 2,000 changes.

    Only sums per cluster leave the executors.  With fewer than k different points there are fewer centres.
    """
    wanted = min(k, points.select(*cols).distinct().limit(k).count())
    fits = (KMeans(k=k, seed=seed + i, initSteps=5, maxIter=100, featuresCol="features").fit(assemble(points, cols)).clusterCenters() for i in range(5))
    centres = next((np.array(c) for c in fits if len({tuple(x) for x in c}) >= wanted), None)
    if centres is None:
        centres = np.array([[float(x) for x in r] for r in points.select(*cols).distinct().limit(k).collect()])
    for _ in range(rounds):
        own = points.select(*cols, _nearest(centres, cols).alias("own"))
        means = {r.own: list(r)[1:] for r in own.groupBy("own").agg(*[F.avg(c) for c in cols]).collect()}
        moved = np.array([means.get(i, centre) for i, centre in enumerate(centres.tolist())])
        total, changed = own.agg(F.count("*"), F.count_if(_nearest(moved, cols) != F.col("own"))).first()
        if changed * 2000 <= total:
            return centres
        centres = moved
    return centres


def customer_segmentation(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Customers in k groups of like buying behaviour, found on three principal axes and numbered along the first."""
    behaviour = buying_behaviour(cleaned(spark, root, ["line_id", "invoice", "stock_code", "invoice_ts", "customer", "amount"])).persist()
    deviations = behaviour.agg(*[F.stddev_samp(c) for c in BEHAVIOUR]).first()
    scaled = [f"scaled_{c}" for c in BEHAVIOUR]
    points = behaviour.select("*", *[(F.col(c) / F.lit(d) if d else F.lit(0.0)).alias(s) for c, d, s in zip(BEHAVIOUR, deviations, scaled, strict=True)])
    axes = principal_axes(covariance_matrix(points, scaled), 3)
    cols = ["pc1", "pc2", "pc3"]
    projected = [sum((F.lit(float(w)) * F.col(s) for w, s in zip(axis, scaled, strict=True)), F.lit(0.0)).alias(c) for axis, c in zip(axes.T, cols, strict=True)]
    points = points.select("customer", *BEHAVIOUR, *projected)
    if behaviour.isEmpty():
        return points.withColumn("cluster", F.lit(0))
    centres = settled_centres(points, cols, k)
    return points.withColumn("cluster", _nearest(centres[np.argsort(centres[:, 0], kind="stable")], cols))


def monthly_sales_total(spark: SparkSession, root: str) -> DataFrame:
    """Amount, lines and distinct invoices per calendar month (all lines, cancellations included)."""
    df = retail_rows(spark, root, ["invoice", "invoice_ts"])
    return df.groupBy(F.year("invoice_ts").alias("year"), F.month("invoice_ts").alias("month")).agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("n_lines"), F.count_distinct("invoice").alias("n_invoices")
    )


def fit_monthly_volume_model(spark: SparkSession, root: str, seed: int = SEED) -> FitResult:
    """Ridge regression (L2 0.1) of the monthly total on month and year; the total is never a feature."""
    df = monthly_sales_total(spark, root).withColumn("split", split_label(seed, 0.8, "year", "month"))
    feats = assemble(df.withColumn("m", F.col("month").cast("double")).withColumn("y", F.col("year").cast("double")), ["m", "y"])
    lr = LinearRegression(featuresCol="features", labelCol="total_amount", regParam=0.1, elasticNetParam=0.0)
    model = lr.fit(feats.filter(F.col("split") == "train"))
    out = model.transform(feats).select("year", "month", "total_amount", "prediction", "split")
    return FitResult(out, model, lambda: scalar_metrics(regression_error(out.filter(F.col("split") == "test"), "total_amount", "prediction")))


def monthly_volume_model(spark: SparkSession, root: str) -> DataFrame:
    """Every month with its total, the ridge prediction and whether it trained the model."""
    return fit_monthly_volume_model(spark, root).predictions


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of the customers of each first month who buy again in each later month, up to the latest one.

    Cancellations are no purchases.  A customer is reduced to the months of their purchases before the shuffle,
    and everything after that works on one row for each first month.
    """
    month = F.year("invoice_ts") * 12 + F.month("invoice_ts") - 1
    bought = read_table(spark, root, "retail_lines").where("customer_id IS NOT NULL AND NOT startswith(invoice, 'C')")
    customers = bought.groupBy(F.col("customer_id").cast("long")).agg(F.min(month).alias("first"), F.collect_set(month).alias("months"))
    active = customers.select("first", F.explode("months").alias("month")).groupBy("first", "month").agg(F.count("*").alias("n"))
    cohorts = active.groupBy("first").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("active"), F.max("month").alias("last"))
    # As many rows as the calendar has months, so one task may look through them all.
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
    rows = cohorts.select("first", "active", F.explode(F.sequence("first", "last")).alias("month"))
    n_active = F.coalesce(F.try_element_at("active", "month"), F.lit(0))
    return rows.select(
        F.make_date(F.expr("int(first div 12)"), F.col("first") % 12 + 1, F.lit(1)).alias("first_month"), (F.col("month") - F.col("first")).alias("months_after"),
        F.try_element_at("active", "first").alias("n_customers"), n_active.alias("n_active"),
    ).withColumn("retention", F.col("n_active") / F.col("n_customers"))



# ---------------------------------------------------------------------------
# DuckDB SQL for the fully determined jobs.

_CLEAN_SQL = """
(SELECT line_id, invoice, regexp_replace(stock_code, '^\\s+|\\s+$', '', 'g') AS stock_code, description, quantity,
        invoice_ts, price, CAST(CAST(customer_id AS BIGINT) AS VARCHAR) AS customer, country, quantity * price AS amount
 FROM (SELECT DISTINCT * FROM retail_lines) WHERE customer_id IS NOT NULL)
"""

_EDGES_SQL = f"""
(SELECT 'C:' || customer AS src, 'P:' || stock_code AS dst, arg_max(amount, line_id) AS last_amount, count(*) AS n_lines
 FROM {_CLEAN_SQL} GROUP BY 1, 2)
"""

RETAIL_DIRECTED_EDGES_SQL = f"SELECT * FROM {_EDGES_SQL}"

RETAIL_GRAPH_VERTICES_SQL = f"""
SELECT vertex, CASE WHEN vertex LIKE 'C:%' THEN 'customer' ELSE 'product' END AS kind, count(*) AS neighbours
FROM (SELECT src AS vertex FROM {_EDGES_SQL} UNION ALL SELECT dst FROM {_EDGES_SQL}) GROUP BY vertex
"""

CUSTOMER_DEGREE_CENTRALITY_SQL = f"""
WITH e AS {_EDGES_SQL},
d AS (SELECT vertex, sum(i) AS in_degree, sum(o) AS out_degree FROM (
        SELECT src AS vertex, 0 AS i, 1 AS o FROM e UNION ALL SELECT dst, 1, 0 FROM e) GROUP BY vertex)
SELECT vertex, CAST(in_degree AS BIGINT) AS in_degree, CAST(out_degree AS BIGINT) AS out_degree,
       (in_degree + out_degree) / CASE WHEN (SELECT count(*) FROM d) > 1 THEN (SELECT count(*) FROM d) - 1 END AS degree_centrality
FROM d
"""

# The fixed point in closed form: customers have no in-edges and products no out-edges, so
# every customer holds 1 / (V + 0.85 C) and products receive their customers' shares.
CUSTOMER_PRODUCT_PAGERANK_FIXED_POINT_SQL = f"""
WITH e AS {_EDGES_SQL},
c AS (SELECT src, count(*) AS outdeg FROM e GROUP BY src),
p AS (SELECT DISTINCT dst FROM e),
n AS (SELECT (SELECT count(*) FROM c) AS nc, (SELECT count(*) FROM p) AS np),
k AS (SELECT nc, np, nc + np AS v, 1.0 / (nc + np + 0.85 * nc) AS rc FROM n),
inflow AS (SELECT e.dst, sum(k.rc / c.outdeg) AS s FROM e JOIN c USING (src), k GROUP BY e.dst)
SELECT src AS vertex, k.rc AS pagerank FROM c, k
UNION ALL
SELECT dst AS vertex, 0.15 / k.v + 0.85 * (inflow.s + (1 - k.nc * k.rc) / k.v) AS pagerank FROM inflow, k
"""

CUSTOMER_SPEND_SQL = f"""
SELECT customer, sum(amount) AS total_amount, count(*) AS n_lines, count(DISTINCT invoice) AS n_invoices
FROM {_CLEAN_SQL} GROUP BY customer
"""

COUNTRY_TOTAL_SQL = """
SELECT 'United Kingdom' AS country, coalesce(sum(quantity * price), 0.0) AS total_amount, count(*) AS n_lines
FROM (SELECT DISTINCT * FROM retail_lines) WHERE country = 'United Kingdom'
"""

CUSTOMER_PRODUCT_CROSSTAB_SQL = f"""
WITH l AS (SELECT * FROM {_CLEAN_SQL} WHERE country = 'United Kingdom'
                 AND stock_code IN ('Z9001', '000000A', '000001', '000002', '000003')),
g AS (SELECT customer, product FROM (SELECT DISTINCT customer FROM l),
        (SELECT unnest(['Z9001', '000000A', '000001', '000002', '000003']) AS product)),
f AS (SELECT g.customer, g.product, coalesce(sum(l.amount), 0.0) AS amount
      FROM g LEFT JOIN l ON l.customer = g.customer AND l.stock_code = g.product GROUP BY ALL)
SELECT CASE WHEN grouping(customer) = 1 THEN 'All' ELSE customer END AS customer,
       CASE WHEN grouping(product) = 1 THEN 'All' ELSE product END AS product,
       coalesce(sum(amount), 0.0) AS amount
FROM (SELECT * FROM f UNION ALL SELECT NULL, unnest(['Z9001', '000000A', '000001', '000002', '000003']), 0.0)
GROUP BY CUBE (customer, product) HAVING grouping(customer) = 1 OR customer IS NOT NULL
"""

MONTHLY_SALES_TOTAL_SQL = """
SELECT CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
       sum(quantity * price) AS total_amount, count(*) AS n_lines, count(DISTINCT invoice) AS n_invoices
FROM (SELECT DISTINCT * FROM retail_lines) GROUP BY ALL
"""

CUSTOMER_PRODUCT_SPEND_SQL = f"""
SELECT customer, stock_code AS product, sum(amount) AS total_amount, count(*) AS n_lines FROM {_CLEAN_SQL} GROUP BY ALL
"""

CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT CAST(customer_id AS BIGINT) AS customer, CAST(date_trunc('month', invoice_ts) AS DATE) AS month
           FROM retail_lines WHERE customer_id IS NOT NULL AND invoice NOT LIKE 'C%'),
f AS (SELECT customer, min(month) AS first_month FROM m GROUP BY customer),
c AS (SELECT first_month, count(*) AS n_customers FROM f GROUP BY first_month),
g AS (SELECT *, CAST(unnest(range(date_diff('month', first_month, (SELECT max(month) FROM m)) + 1)) AS INTEGER) AS months_after FROM c),
a AS (SELECT first_month, date_diff('month', first_month, month) AS months_after, count(*) AS n FROM m JOIN f USING (customer) GROUP BY ALL)
SELECT first_month, g.months_after, n_customers, coalesce(n, 0) AS n_active, coalesce(n, 0) / n_customers AS retention
FROM g LEFT JOIN a USING (first_month, months_after)
"""
