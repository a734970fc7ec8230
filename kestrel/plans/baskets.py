"""Products bought together on one invoice, and how much more often than chance.

Input ``retail_lines``.  An invoice is a basket: the set of its different products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.time import strip_ws
from kestrel.session import broadcast_if_small
from kestrel.sources.tables import read_table

# A larger basket is cut in parts of about this size, whose pairs are found apart.
PART = 500


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (invoice, product), without cancellations.  Lines without a customer count."""
    sold = lines.where(~F.col("invoice").startswith("C"))
    return sold.select("invoice", strip_ws(F.col("stock_code")).alias("product")).distinct()


def pair_counts(contents: DataFrame) -> DataFrame:
    """(product_a, product_b, n_both): baskets that hold both products, a before b in code-point order.

    Products of a basket are dealt into parts by hash, and every two parts meet in a row of their own, so no row
    holds more than about two parts and no task a whole large basket.  Counts are combined before they are shuffled.
    """
    large = contents.groupBy("invoice").count().where(F.col("count") > PART).select("invoice", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    dealt = contents.join(broadcast_if_small(large), "invoice", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("product"), "parts").cast("int"))
    meets = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    cells = dealt.select("invoice", "product", "part", meets).groupBy("invoice", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    found = cells.agg(F.collect_list(F.struct("product", "part")).alias("items")).select((F.col("i") == F.col("j")).alias("same"), "items", F.explode("items").alias("a"))
    later = F.filter("items", lambda b: (b["product"] > F.col("a.product")) & (F.col("same") | (b["part"] != F.col("a.part"))))
    pairs = found.select(F.col("a.product").alias("product_a"), F.explode(later).alias("b")).select("product_a", F.col("b.product").alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_both"))


def lift_of_pairs(contents: DataFrame) -> DataFrame:
    """Pair counts with the baskets of each product alone, and the lift over independent buying."""
    total = contents.select(F.count_distinct("invoice")).first()[0]
    single = contents.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    count = lambda side: broadcast_if_small(single.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")))
    found = pair_counts(contents).join(count("a"), "product_a").join(count("b"), "product_b")
    lift = F.col("n_both") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return found.select("product_a", "product_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every two products that share a basket, with their counts and lift."""
    return lift_of_pairs(baskets(read_table(spark, root, "retail_lines")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT invoice, regexp_replace(stock_code, '^\\s+|\\s+$', '', 'g') AS p FROM retail_lines WHERE NOT starts_with(invoice, 'C')),
s AS (SELECT p, count(*) AS n FROM b GROUP BY p),
pairs AS (SELECT x.p AS a, y.p AS b, count(*) AS n FROM b x JOIN b y ON x.invoice = y.invoice AND x.p < y.p GROUP BY 1, 2)
SELECT a AS product_a, pairs.b AS product_b, pairs.n AS n_both, sa.n AS n_a, sb.n AS n_b,
       pairs.n * (SELECT count(DISTINCT invoice) FROM b)::DOUBLE / (sa.n::DOUBLE * sb.n) AS lift
FROM pairs JOIN s sa ON sa.p = a JOIN s sb ON sb.p = pairs.b
"""
