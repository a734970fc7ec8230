"""Table profiles: shapes and missing values of the landed tables, raw label spellings, text union."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from kestrel.session import broadcast_if_small, checkpoint_dir
from kestrel.sources.tables import read_table

# Hashes of repeated rows that every executor may hold; each is one number.
REPEATED_KEYS = 3_000_000
# Row hashes that one task counts.
KEYS_PER_TASK = 1_000_000

# The analytics inputs and their columns, as landed.
LANDED_TABLES = {
    "weather_daily": ["station", "obs_date", "temp", "max_temp", "wdsp", "mxspd", "gust", "snowfall", "source_file", "loaded_at"],
    "traffic_counts": ["site", "day_text", "clock", "day_of_month", "car_count", "bike_count", "bus_count", "truck_count", "total", "situation"],
    "posts": ["post_id", "created_at", "ingested_at", "user_handle", "label", "body"],
    "price_bars": ["symbol", "bar_date", "open", "high", "low", "close", "volume", "loaded_at"],
    "retail_lines": ["line_id", "invoice", "stock_code", "description", "quantity", "invoice_ts", "price", "customer_id", "country"],
    "rating_lines": ["file", "line_no", "line"],
    "news_items": ["item_id", "published_at", "category", "lang", "headline", "body"],
    "matrix_entries": ["matrix", "i", "j", "v"],
    "specimens": ["specimen_id", "sepal_length", "sepal_width", "petal_length", "petal_width", "site", "species"],
    "lexicon": ["kind", "lang", "term", "label", "score", "rank"],
    "word_forms": ["word", "lang", "pos", "lemma", "vector"],
    "suffix_rules": ["ruleset", "step", "suffix", "replacement", "min_stem"],
}


def _whole_row(name: str, df: DataFrame) -> DataFrame:
    """Every row as one struct, with a hash that equal rows of a table share."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    return df.select(F.xxhash64(F.lit(name), *columns).alias("key"), F.struct(*columns).alias("row"))


def repeated_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(key): the row hashes that occur more than once.

    They are dealt out by number of rows before they are counted, so the memory of a task does not grow with the tables.
    """
    n_rows = reduce(DataFrame.union, [df.select(F.lit(1)) for df in tables.values()]).count()
    keys = reduce(DataFrame.union, [_whole_row(name, df).select("key") for name, df in tables.items()])
    return keys.repartition(n_rows // KEYS_PER_TASK + 1, "key").groupBy("key").count().where("count > 1").select("key")


def shape_of(name: str, df: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rows, distinct rows and columns of one table.

    A row whose hash no other row has is distinct.  Only the others, whose hashes are in ``repeated``, are compared as
    whole-row structs (a struct is never NULL, so all-NULL rows count too; arrays compare element by element).
    """
    alike = _whole_row(name, df).join(repeated, "key", "left_semi")
    every = df.agg(F.count("*").alias("n_rows"), F.count("*").alias("n_distinct_rows"))
    copies = alike.agg(F.lit(0).cast("long").alias("n_rows"), (F.count_distinct("row") - F.count("*")).alias("n_distinct_rows"))
    return every.union(copies).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_distinct_rows").alias("n_distinct_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", "n_distinct_rows", F.lit(len(df.columns)).alias("n_columns")
    )


def table_shape(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Row, distinct-row and column counts of each landed table."""
    checkpoint_dir(spark)
    found = {n: read_table(spark, root, n) for n in tables or LANDED_TABLES}
    repeated = broadcast_if_small(repeated_keys(found).checkpoint(), REPEATED_KEYS)
    return reduce(DataFrame.unionByName, [shape_of(n, df, repeated) for n, df in found.items()])


def missing_of(name: str, df: DataFrame) -> DataFrame:
    """Missing values per column of one table in one pass: NULL, or NaN in floating-point columns."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            miss = miss | F.isnan(F.col(f.name))
        aggs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*aggs)
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("n_missing")) for f in df.schema.fields]
    return wide.select(F.lit(name).alias("table_name"), F.explode(F.array(*cells)).alias("c"), F.col("__rows").alias("n_rows")).select(
        "table_name", "c.column_name", "c.n_missing", "n_rows"
    )


def null_profile(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Missing values in every column of every landed table, with the table's row count."""
    names = tables or list(LANDED_TABLES)
    return reduce(DataFrame.unionByName, [missing_of(n, read_table(spark, root, n)) for n in names])


def situation_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw traffic situation spellings as stored (NULL included) with their row counts."""
    return read_table(spark, root, "traffic_counts").groupBy("situation").agg(F.count(F.lit(1)).alias("n_rows"))


def tagged_text_union(spark: SparkSession, root: str) -> DataFrame:
    """Post bodies and news bodies as one text table, each row tagged with its origin."""
    posts = read_table(spark, root, "posts").select(F.lit("posts").alias("origin"), F.col("post_id").alias("id"), F.col("body").alias("text"))
    news = read_table(spark, root, "news_items").select(F.lit("news_items").alias("origin"), F.col("item_id").alias("id"), F.col("body").alias("text"))
    return posts.unionByName(news)


TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows, "
    f"{len(cols)} AS n_columns"
    for t, cols in LANDED_TABLES.items()
)

_FLOAT_COLUMNS = {("weather_daily", c) for c in ["temp", "max_temp", "wdsp", "mxspd", "gust"]} | {
    ("price_bars", c) for c in ["open", "high", "low", "close"]
} | {("retail_lines", "price"), ("retail_lines", "customer_id"), ("matrix_entries", "v"), ("lexicon", "score")} | {
    ("specimens", c) for c in ["sepal_length", "sepal_width", "petal_length", "petal_width"]
}

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if (t, c) in _FLOAT_COLUMNS else "")
    + f") AS n_missing, count(*) AS n_rows FROM {t}"
    for t, cols in LANDED_TABLES.items()
    for c in cols
)

SITUATION_VALUES_SQL = "SELECT situation, count(*) AS n_rows FROM traffic_counts GROUP BY situation"

TAGGED_TEXT_UNION_SQL = """
SELECT 'posts' AS origin, post_id AS id, body AS text FROM posts
UNION ALL
SELECT 'news_items' AS origin, item_id AS id, body AS text FROM news_items
"""
