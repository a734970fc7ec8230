"""Movie recommendations from all users' ratings, by alternating least squares.

A predicted rating is the overall mean, plus how far the movie and the user lie from it, plus the product of a user's and a
movie's factors.  Factors are fitted on what the first three leave over.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.hashing import split_label
from kestrel.operators.models import FitResult
from kestrel.operators.nearest import best_matches
from kestrel.operators.windows import ranked_positions
from kestrel.plans.ratings import rating_records
from kestrel.session import broadcast_if_small, checkpoint_dir

SEED = 42
RANK = 8
# Ratings from nowhere that pull the offset of a movie or user to the mean, so that few ratings say little.
MOVIE_PRIOR, USER_PRIOR = 5, 10
LOWEST, HIGHEST = 0.5, 5.0
# Users whose best movies one task looks for.
USERS_PER_TASK = 2_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RatingModel:
    """Mean rating, and per user and movie (as numbered) an offset and factors."""

    mean: float
    users: DataFrame  # user int, user_offset double, user_factors array<double>
    movies: DataFrame  # movie int, movie_offset double, movie_factors array<double>

    def predict(self, pairs: DataFrame, trust: float) -> DataFrame:
        """Add ``base`` (mean and offsets), ``factor`` and ``predicted``; users and movies without ratings have no offset."""
        found = pairs.join(self.users, "user", "left").join(broadcast_if_small(self.movies), "movie", "left")
        factor = F.aggregate(F.zip_with("user_factors", "movie_factors", lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x)
        found = found.withColumn("base", F.lit(self.mean) + F.coalesce("user_offset", F.lit(0.0)) + F.coalesce("movie_offset", F.lit(0.0)))
        found = found.withColumn("factor", F.coalesce(factor, F.lit(0.0)))
        return found.withColumn("predicted", F.col("base") + trust * F.col("factor"))


def numbered_ratings(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mean rating of each (user, movie) with both numbered from 0, and the tables of numbers.

    The factor model takes 32-bit ids, while stored ids have 64 bits.
    """
    checkpoint_dir(records.sparkSession)
    rated = records.select("user_id", "movie_id", "rating", "rated_at").distinct().groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating")).checkpoint()
    number = lambda key, out: ranked_positions(rated.select(key).distinct(), [], [F.col(key)]).select(key, (F.col("position") - 1).cast("int").alias(out)).checkpoint()
    users, movies = number("user_id", "user"), number("movie_id", "movie")
    found = rated.join(broadcast_if_small(movies), "movie_id").join(broadcast_if_small(users), "user_id").select("user", "movie", "rating")
    return found.checkpoint(), users, movies


def fit_ratings(ratings: DataFrame, seed: int = SEED) -> RatingModel:
    """Offsets and factors of (user, movie, rating)."""
    mean = ratings.agg(F.avg("rating")).first()[0]
    offset = lambda value, prior: F.sum(value) / (F.count("*") + F.lit(prior))
    movies = ratings.groupBy("movie").agg(offset(F.col("rating") - mean, MOVIE_PRIOR).alias("movie_offset"))
    left = ratings.join(broadcast_if_small(movies), "movie").withColumn("left", F.col("rating") - mean - F.col("movie_offset"))
    users = left.groupBy("user").agg(offset("left", USER_PRIOR).alias("user_offset"))
    left = left.join(users, "user").select("user", "movie", (F.col("left") - F.col("user_offset")).cast("float").alias("left"))
    model = ALS(rank=RANK, regParam=0.2, seed=seed, userCol="user", itemCol="movie", ratingCol="left").fit(left)
    factors = lambda df, key: df.select(F.col("id").alias(key), F.col("features").cast("array<double>").alias(f"{key}_factors"))
    return RatingModel(mean, users.join(factors(model.userFactors, "user"), "user", "left"), movies.join(factors(model.itemFactors, "movie"), "movie", "left"))


def trial(ratings: DataFrame, seed: int = SEED) -> dict:
    """Fit on a seeded 80% of the ratings and test on the rest.

    Returns ``rmse``, ``mean_rmse`` (of always expecting the mean) and ``trust``: the share of the factor product, 0 to
    1, that predicts the held-out ratings best.  Where tastes have no pattern it is near 0.
    """
    parts = ratings.withColumn("split", split_label(seed, 0.8, "user", "movie"))
    model = fit_ratings(parts.where("split = 'train'").drop("split"), seed) if not parts.where("split = 'train'").isEmpty() else None
    if model is None:
        return {"rmse": None, "mean_rmse": None, "trust": 0.0}
    tested = model.predict(parts.where("split = 'test'"), 0.0).withColumn("left", F.col("rating") - F.col("base"))
    sums = tested.agg(
        F.count("*").alias("n"), F.sum(F.pow("left", F.lit(2))).alias("ll"), F.sum(F.col("left") * F.col("factor")).alias("lf"),
        F.sum(F.pow("factor", F.lit(2))).alias("ff"), F.sum(F.pow(F.col("rating") - model.mean, F.lit(2))).alias("mm"),
    ).first()
    if not sums.n:
        return {"rmse": None, "mean_rmse": None, "trust": 0.0}
    trust = min(1.0, max(0.0, sums.lf / sums.ff)) if sums.ff else 0.0
    error = max(0.0, sums.ll - 2 * trust * sums.lf + trust**2 * sums.ff)
    return {"rmse": (error / sums.n) ** 0.5, "mean_rmse": (sums.mm / sums.n) ** 0.5, "trust": trust}


def recommend(records: DataFrame, k: int = 10, seed: int = SEED) -> FitResult:
    """The k movies that each user has not rated and would rate highest; metrics are those of the trial fit.

    ``records`` has (user_id, movie_id, rating, rated_at); repeated records count once, several ratings of one movie by
    one user as their mean.  Users who have rated all but a few movies get these few.
    """
    ratings, user_ids, movie_ids = numbered_ratings(records)
    if ratings.isEmpty():
        return FitResult(records.sparkSession.createDataFrame([], "user_id long, rank int, movie_id long, predicted double"), None, dict)
    held_out = trial(ratings, seed)
    log.info("held-out error %(rmse)s, of the mean %(mean_rmse)s, factors count %(trust)s", held_out)
    model = fit_ratings(ratings, seed)
    # For one user, only the movie's offset and the factor product differ between movies.
    movies = model.movies.select(F.col("movie").cast("long").alias("item"), F.concat(F.array("movie_offset"), "movie_factors").alias("vector")).checkpoint()
    seen = ratings.groupBy("user").agg(F.collect_set(F.col("movie").cast("long")).alias("skip"))
    weighted = F.concat(F.array(F.lit(1.0)), F.transform("user_factors", lambda x: x * held_out["trust"]))
    users = model.users.join(seen, "user").select(F.col("user").cast("long").alias("query"), weighted.alias("vector"), "skip", "user_offset")
    # A user's search is long for so short a row, so tasks are dealt by users, not by bytes.
    users = users.repartition(user_ids.count() // USERS_PER_TASK + 1, "query").checkpoint()
    best = best_matches(users, movies, k).join(users.select("query", "user_offset"), "query")
    predicted = F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), F.lit(model.mean) + F.col("user_offset") + F.col("score")))
    best = best.select(F.col("query").cast("int").alias("user"), "rank", F.col("item").cast("int").alias("movie"), predicted.alias("predicted"))
    named = best.join(broadcast_if_small(movie_ids), "movie").join(user_ids, "user").select("user_id", "rank", "movie_id", "predicted")
    return FitResult(named, model, lambda: held_out)


def movie_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten movies for every user with a rating, best first."""
    return recommend(rating_records(spark, root)).predictions
