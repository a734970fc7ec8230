"""Flower specimens: label indexing, summaries, standardisation, correlation, PCA, splits, classifier, clusters.

Input ``specimens``: one row per ``specimen_id`` with four measurements (cm) and a
species label whose case and padding vary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.hashing import split_label
from kestrel.operators.cleaning import normalise_label
from kestrel.operators.metrics import accuracy, confusion_counts, scalar_metrics
from kestrel.operators.models import FitResult, assemble, covariance_matrix, principal_axes
from kestrel.operators.stats import describe_columns
from kestrel.session import collect_small
from kestrel.sources.tables import read_table

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
SEED = 42


def specimen_rows(spark: SparkSession, root: str) -> DataFrame:
    """Specimens, exact repeats once, species trimmed and lower-cased."""
    df = read_table(spark, root, "specimens").dropDuplicates()
    return df.withColumn("species", normalise_label(F.col("species")))


def complete_rows(spark: SparkSession, root: str) -> DataFrame:
    return specimen_rows(spark, root).dropna(subset=MEASURES)


def species_index_of(df: DataFrame) -> DataFrame:
    counts = df.filter(F.col("species").isNotNull()).groupBy("species").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct label: ordering them in one partition is cheap.
    w = Window.orderBy(F.desc("n"), F.asc("species"))
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("int"))


def species_index(spark: SparkSession, root: str) -> DataFrame:
    """Labels numbered by falling frequency, ties alphabetical, after normalising case and spaces."""
    return species_index_of(specimen_rows(spark, root)).select("species", "n", "label_index")


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each measurement, typed."""
    return describe_columns(specimen_rows(spark, root), MEASURES)


def standardized(df: DataFrame, centre: bool = True, population: bool = False) -> DataFrame:
    """z = (x - mean) / deviation per measurement (0 for a constant column).

    Without ``centre`` the mean is not taken off; ``population`` divides by the population deviation.
    """
    deviation = F.stddev_pop if population else F.stddev_samp
    mean = F.avg if centre else lambda c: F.lit(0.0)
    st = df.agg(*[mean(c).alias(f"m_{c}") for c in MEASURES], *[deviation(c).alias(f"s_{c}") for c in MEASURES]).first()
    cols = []
    for c in MEASURES:
        m, s = st[f"m_{c}"], st[f"s_{c}"]
        cols.append((F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)).alias(f"z_{c}"))
    return df.select("specimen_id", *cols)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Each measurement centred on its mean and divided by its sample deviation."""
    return standardized(complete_rows(spark, root))


def measurement_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measurements, one aggregation pass."""
    df = complete_rows(spark, root)
    aggs = [F.stddev_samp(c).alias(f"sd_{c}") for c in MEASURES]
    for i, a in enumerate(MEASURES):
        for b in MEASURES[i + 1:]:
            aggs.append(F.corr(a, b).alias(f"{a}__{b}"))
    wide = df.agg(*aggs)
    rows = []
    for a in MEASURES:
        for b in MEASURES:
            if a == b:
                val = F.when(F.col(f"sd_{a}") > 0, F.lit(1.0))
            else:
                x, y = (a, b) if MEASURES.index(a) < MEASURES.index(b) else (b, a)
                val = F.when((F.col(f"sd_{a}") > 0) & (F.col(f"sd_{b}") > 0), F.col(f"{x}__{y}"))
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), val.cast("double").alias("corr")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def pca_coordinates(df: DataFrame, cols: list[str], k: int = 2, names: tuple[str, ...] = ("pc1", "pc2"), keep: tuple[str, ...] = ("specimen_id",)) -> DataFrame:
    """The columns ``keep`` and uncentred values projected on the ``k`` leading axes of the sample covariance.

    The 4 x 4 covariance comes back as coefficients; the projection is a column expression.
    """
    axes = principal_axes(covariance_matrix(df, cols), k)
    proj = []
    for j in range(k):
        expr = F.lit(0.0)
        for i, c in enumerate(cols):
            expr = expr + F.lit(float(axes[i, j])) * F.col(c)
        proj.append(expr.alias(names[j]))
    return df.select(*keep, *proj)


def specimen_pca(spark: SparkSession, root: str) -> DataFrame:
    """Raw measurements projected on their two leading principal axes."""
    return pca_coordinates(complete_rows(spark, root), MEASURES)


def specimen_split(spark: SparkSession, root: str, fraction: float = 0.8, seed: int = SEED) -> DataFrame:
    """Seeded 80/20 split that depends only on specimen id and seed."""
    ids = read_table(spark, root, "specimens").select("specimen_id").distinct()
    return ids.select("specimen_id", split_label(seed, fraction, "specimen_id").alias("split"))


def fit_classification(spark: SparkSession, root: str, use_pca: bool = False, seed: int = SEED) -> FitResult:
    """Standardise (and optionally project on two axes), then multinomial logistic regression.

    Scaling, projection and model are fitted on training rows only.
    """
    df = complete_rows(spark, root).filter(F.col("species").isNotNull())
    index = species_index_of(df)
    labels = [r["species"] for r in collect_small(index.orderBy("label_index").select("species"))]
    df = df.join(F.broadcast(index.select("species", F.col("label_index").cast("double").alias("label"))), "species")
    df = df.withColumn("split", split_label(seed, 0.8, "specimen_id"))
    stages = [VectorAssembler(inputCols=MEASURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True)]
    feats = "scaled"
    if use_pca:
        stages.append(PCA(k=2, inputCol="scaled", outputCol="pcs"))
        feats = "pcs"
    stages.append(LogisticRegression(featuresCol=feats, labelCol="label", regParam=0.0, family="multinomial"))
    model = Pipeline(stages=stages).fit(df.filter(F.col("split") == "train"))
    scored = model.transform(df.filter(F.col("split") == "test"))
    names = F.array(*[F.lit(x) for x in labels])
    out = scored.select(
        "specimen_id",
        "species",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_species"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )

    def evaluate() -> dict:
        m = scalar_metrics(accuracy(out, "species", "predicted_species"))
        m["confusion"] = [r.asDict() for r in confusion_counts(out, "species", "predicted_species").collect()]
        return m

    return FitResult(out, model, evaluate)


def specimen_classification(spark: SparkSession, root: str) -> DataFrame:
    """Held-out specimens with the predicted species and its probability."""
    return fit_classification(spark, root).predictions


def specimen_segmentation(spark: SparkSession, root: str, k: int = 3, seed: int = 1, axes: int | None = None) -> DataFrame:
    """k-means clusters on standardised measurements, renumbered by centroid, with PCA coordinates.

    With ``axes`` the clusters are found on that many leading principal axes instead.
    """
    z = standardize_features(spark, root)
    measures = zc = [f"z_{c}" for c in MEASURES]
    if axes:
        zc = [f"axis_{i + 1}" for i in range(axes)]
        z = pca_coordinates(z, measures, axes, tuple(zc), ("specimen_id", *measures))
    model = KMeans(k=k, seed=seed, featuresCol="features").fit(assemble(z, zc))
    centers = sorted((list(map(float, c)) for c in model.clusterCenters()), key=lambda c: c[0])
    dists = [sum((F.col(c) - F.lit(ctr[i])) ** 2 for i, c in enumerate(zc)) for ctr in centers]
    best = F.lit(0)
    best_d = dists[0]
    for idx in range(1, len(dists)):
        best = F.when(dists[idx] < best_d, F.lit(idx)).otherwise(best)
        best_d = F.least(best_d, dists[idx])
    return pca_coordinates(z.withColumn("cluster", best.cast("int")), measures, 2, ("x", "y"), ("specimen_id", "cluster"))


def elbow_curve(spark: SparkSession, root: str, ks: range = range(1, 11), seed: int = 1) -> DataFrame:
    """Within-cluster sum of squares for each k; k = 1 is the exact total squared deviation."""
    z = standardize_features(spark, root)
    zc = [f"z_{c}" for c in MEASURES]
    feats = assemble(z, zc).select("features").persist()
    rows = []
    for k in ks:
        if k == 1:
            st = z.agg(F.count(F.lit(1)).alias("n"), *[F.var_samp(c).alias(c) for c in zc]).first()
            wss = float(sum((st[c] or 0.0) * (st["n"] - 1) for c in zc)) if st["n"] else 0.0
        else:
            wss = float(KMeans(k=k, seed=seed, featuresCol="features").fit(feats).summary.trainingCost)
        rows.append((int(k), wss))
    feats.unpersist()
    return spark.createDataFrame(rows, "k int, wss double")


_ROWS_SQL = """
(SELECT specimen_id, sepal_length, sepal_width, petal_length, petal_width, site,
        lower(regexp_replace(species, '^\\s+|\\s+$', '', 'g')) AS species FROM (SELECT DISTINCT * FROM specimens))
"""

SPECIES_INDEX_SQL = f"""
SELECT species, n, CAST(row_number() OVER (ORDER BY n DESC, species) - 1 AS INTEGER) AS label_index
FROM (SELECT species, count(*) AS n FROM {_ROWS_SQL} WHERE species IS NOT NULL GROUP BY species)
"""

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM {_ROWS_SQL}"
    for c in MEASURES
)

_COMPLETE_SQL = f"(SELECT * FROM {_ROWS_SQL} WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in MEASURES) + ")"

STANDARDIZE_FEATURES_SQL = (
    "SELECT specimen_id, "
    + ", ".join(
        f"CASE WHEN stddev_samp({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () ELSE 0.0 END AS z_{c}"
        for c in MEASURES
    )
    + f" FROM {_COMPLETE_SQL}"
)

MEASUREMENT_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + (f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END" if a == b else f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN corr({a}, {b}) END")
    + f" AS corr FROM {_COMPLETE_SQL}"
    for a in MEASURES
    for b in MEASURES
)
