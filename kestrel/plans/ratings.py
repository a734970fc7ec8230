"""Raw rating files: typed records by each file's own header, quarantined bad lines, movie averages.

Input ``rating_lines``: one row per (file, line_no).  Line 1 of every file is a header
naming the column order (``userId,movieId,...`` or ``movieId,userId,...``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.time import epoch_seconds_to_ntz, strip_ws
from kestrel.session import broadcast_if_small
from kestrel.sources.tables import read_table

FIELDS = ["userId", "movieId", "rating", "timestamp"]
# Lines that are a header wherever they stand.
HEADERS = ("userId,movieId,rating,timestamp", "movieId,userId,rating,timestamp")
WHOLE = r"^[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def classified_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its file's header layout and a status: record, blank, header or a failure reason."""
    lines = read_table(spark, root, "rating_lines").select("file", "line_no", "line", strip_ws(F.col("line")).alias("text"))
    layout = F.split(F.col("text"), ",", -1)
    places = [(F.array_position(layout, F.lit(name)).cast("int") - 1).alias(f"at_{name}") for name in FIELDS]
    headers = lines.filter(F.col("line_no") == 1).select("file", F.col("text").alias("header"), *places, F.size(layout).alias("n_names"))
    known = (F.col("n_names") == 4) & (F.least(*[F.col(f"at_{name}") for name in FIELDS]) >= 0)
    headers = headers.select("file", "header", *[f"at_{name}" for name in FIELDS], known.alias("known"))
    joined = lines.join(broadcast_if_small(headers), "file", "left").withColumn("fields", F.split(F.col("text"), ",", -1))
    fields = F.col("fields")
    user, movie, rating, stamp = (F.get(fields, F.col(f"at_{name}")) for name in FIELDS)
    rating_num = F.when(rating.rlike(NUMBER), rating.try_cast("double"))
    is_whole = lambda c: F.coalesce(c.rlike(WHOLE) & c.try_cast("long").isNotNull(), F.lit(False))
    status = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when((F.col("text") == F.col("header")) | F.col("text").isin(*HEADERS), F.lit("header"))
        .when(~F.coalesce("known", F.lit(False)), F.lit("unknown layout"))
        .when(F.size(fields) != 4, F.lit("field count"))
        .when(~is_whole(user) | ~is_whole(movie), F.lit("bad id"))
        .when(rating_num.isNull() | F.isnan(rating_num) | (rating_num < 0.5) | (rating_num > 5.0), F.lit("bad rating"))
        .when(~is_whole(stamp), F.lit("bad timestamp"))
        .otherwise(F.lit("record"))
    )
    return joined.select(
        "file", "line_no", "line", status.alias("status"),
        user.try_cast("long").alias("user_id"), movie.try_cast("long").alias("movie_id"),
        rating_num.alias("rating"), epoch_seconds_to_ntz(stamp.try_cast("long")).alias("rated_at"),
    )


def rating_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines as typed records, fields mapped by the file's header."""
    df = classified_lines(spark, root).filter(F.col("status") == "record")
    return df.select("file", "line_no", "user_id", "movie_id", "rating", "rated_at")


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invalid lines as stored, with file, line number and the reason they were set aside."""
    df = classified_lines(spark, root).filter(~F.col("status").isin("record", "blank", "header"))
    return df.select("file", "line_no", "line", F.col("status").alias("reason"))


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines per status (records, skipped blank and header lines, and each failure reason)."""
    return classified_lines(spark, root).groupBy("status").agg(F.count(F.lit(1)).alias("n_lines"))


def movie_average_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per movie; equal (user, movie, rating, time) records count once.

    The rounded mean is computed in decimal so halves round away from zero exactly.
    """
    rec = rating_records(spark, root).select("user_id", "movie_id", "rating", "rated_at").dropDuplicates()
    return rec.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.round(F.sum(F.col("rating").cast("decimal(20,10)")) / F.count(F.lit(1)).cast("decimal(20,0)"), 2).cast("double").alias("mean_rating_2dp"),
    )


_CLASSIFIED_SQL = """
WITH l AS (SELECT file, line_no, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS text FROM rating_lines),
h AS (SELECT file, text AS header FROM l WHERE line_no = 1),
j AS (SELECT l.*, h.header, string_split(l.text, ',') AS f, string_split(h.header, ',') AS lay FROM l LEFT JOIN h USING (file)),
p AS (SELECT *, f[list_position(lay, 'userId')] AS u, f[list_position(lay, 'movieId')] AS m,
             CASE WHEN regexp_full_match(f[list_position(lay, 'rating')], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(f[list_position(lay, 'rating')] AS DOUBLE) END AS r, f[list_position(lay, 'timestamp')] AS t FROM j),
c AS (SELECT *, CASE WHEN text = '' THEN 'blank' WHEN text = header OR text IN ('userId,movieId,rating,timestamp', 'movieId,userId,rating,timestamp') THEN 'header'
                  WHEN header IS NULL OR list_sort(lay) <> ['movieId', 'rating', 'timestamp', 'userId'] THEN 'unknown layout'
                  WHEN len(f) <> 4 THEN 'field count'
                  WHEN NOT regexp_full_match(u, '[0-9]+') OR NOT regexp_full_match(m, '[0-9]+') OR TRY_CAST(u AS BIGINT) IS NULL OR TRY_CAST(m AS BIGINT) IS NULL THEN 'bad id'
                  WHEN r IS NULL OR isnan(r) OR r < 0.5 OR r > 5.0 THEN 'bad rating'
                  WHEN NOT regexp_full_match(t, '[0-9]+') OR TRY_CAST(t AS BIGINT) IS NULL THEN 'bad timestamp' ELSE 'record' END AS status FROM p)
"""

RATING_RECORDS_SQL = _CLASSIFIED_SQL + """
SELECT file, line_no, CAST(u AS BIGINT) AS user_id, CAST(m AS BIGINT) AS movie_id, r AS rating,
       make_timestamp(CAST(t AS BIGINT) * 1000000) AS rated_at
FROM c WHERE status = 'record'
"""

MOVIE_AVERAGE_RATING_SQL = f"""
WITH rec AS ({RATING_RECORDS_SQL}), d AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM rec)
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       round(avg(rating), 2) AS mean_rating_2dp
FROM d GROUP BY movie_id
"""

QUARANTINED_LINES_SQL = _CLASSIFIED_SQL + """
SELECT file, line_no, line, status AS reason FROM c WHERE status NOT IN ('record', 'blank', 'header')
"""
