"""Explicit-feedback ALS: training, prediction, error and top-k recommendation.

Training uses ``pyspark.ml.recommendation.ALS``.  Scoring whole catalogs for
many users goes through the blocked scorer (vectorised dot products with a
local top-k per block), restricted to the movies that should be candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.operators.blocks import SHORT_VECTORS, DotScorer, blocked_top_k
from cinelens.session import materialize


# Ratings that one user block holds: few while there are few blocks, so that all cores
# have work, and more later, since a movie's factors go to every block with one of its users.
SMALL_BLOCK, LARGE_BLOCK = 250_000, 20_000_000
FEWEST_BLOCKS, SMALL_BLOCKS = 4, 16
# Ratings that one movie block holds.  In each iteration a user's factors go to every block with one
# of the user's movies, and users are many, so movie blocks are as few as memory allows.
MOVIE_BLOCK = 50_000_000


def block_count(rows: int) -> int:
    """User blocks of a model of so many ratings.  The number changes the fitted model
    slightly, so it depends on the data alone: the same ratings and seed give the same model
    on any cluster."""
    return max(FEWEST_BLOCKS, min(SMALL_BLOCKS, math.ceil(rows / SMALL_BLOCK)), math.ceil(rows / LARGE_BLOCK))


def movie_block_count(rows: int) -> int:
    """Movie blocks of a model of so many ratings."""
    return max(FEWEST_BLOCKS, math.ceil(rows / MOVIE_BLOCK))


@dataclass(frozen=True)
class AlsParams:
    """Model settings; the defaults are the recommender's."""

    rank: int = 12
    max_iter: int = 20
    reg_param: float = 0.01
    seed: int = 42
    num_blocks: int | None = None  # of users; by the number of ratings
    num_movie_blocks: int | None = None  # as many as of users, if these are given
    checkpoint_interval: int = 2


def _fit(ratings: DataFrame, params: AlsParams, implicit: bool) -> ALSModel:
    """Fit factors to (user_id, movie_id, rating).

    Ids must fit in 32 bits (ALS rejects wider ones).  The ratings are written once, to
    count them and because training passes over them more than once.  With a checkpoint
    folder set on the session, ALS cuts its lineage every ``checkpoint_interval`` iterations,
    and only then deletes what the iterations before it exchanged.
    """
    ratings = ratings.select("user_id", "movie_id", "rating")
    blocks, movie_blocks = params.num_blocks, params.num_movie_blocks or params.num_blocks
    if blocks is None:
        ratings = materialize(ratings, "training_ratings")
        rows = ratings.count()
        blocks, movie_blocks = block_count(rows), movie_blocks or movie_block_count(rows)
    als = ALS(
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        seed=params.seed,
        userCol="user_id",
        itemCol="movie_id",
        ratingCol="rating",
        nonnegative=False,
        implicitPrefs=implicit,
        alpha=1.0,
        coldStartStrategy="drop",
        checkpointInterval=params.checkpoint_interval,
    )
    return als.setNumUserBlocks(blocks).setNumItemBlocks(movie_blocks).fit(ratings)


def train(ratings: DataFrame, params: AlsParams = AlsParams()) -> ALSModel:
    """Fit signed explicit-feedback factors to (user_id, movie_id, rating)."""
    return _fit(ratings, params, implicit=False)


def train_implicit(counts: DataFrame, params: AlsParams = AlsParams()) -> ALSModel:
    """Fit factors to how often users rated movies (user_id, movie_id, n): every pair with
    ``n`` above 0 is preferred, with confidence ``1 + n``; all other pairs aren't, with
    confidence 1."""
    return _fit(counts.withColumnRenamed("n", "rating"), params, implicit=True)


def factor_table(model: ALSModel) -> DataFrame:
    """side ('user' or 'movie'), id, features array<float>."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("bigint"),
                                     "features")
    movies = model.itemFactors.select(F.lit("movie").alias("side"), F.col("id").cast("bigint"),
                                      "features")
    return users.unionByName(movies)


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """user_id, movie_id, prediction (double) for pairs whose user and movie
    both have factors; other pairs are dropped."""
    scored = model.transform(pairs.select("user_id", "movie_id"))
    return scored.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("movie_id").cast("bigint").alias("movie_id"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def prediction_errors(actual: DataFrame, predicted: DataFrame) -> DataFrame:
    """user_id, movie_id, actual, predicted, sq_err over pairs present in both."""
    joined = actual.select("user_id", "movie_id", F.col("rating").alias("actual")).join(
        predicted.select("user_id", "movie_id", F.col("prediction").alias("predicted")),
        ["user_id", "movie_id"],
    )
    diff = F.col("actual") - F.col("predicted")
    return joined.withColumn("sq_err", diff * diff)


def mse(errors: DataFrame) -> DataFrame:
    """One row: mse (NULL with no pairs) and n, the number of scored pairs."""
    return errors.agg(F.avg("sq_err").alias("mse"), F.count(F.lit(1)).alias("n"))


def candidate_pairs(catalog: DataFrame, user_id: int) -> DataFrame:
    """user_id, movie_id: the target user next to every catalog movie."""
    return catalog.select(F.lit(user_id).cast("bigint").alias("user_id"), "movie_id")


def recommend(model: ALSModel, users: DataFrame | None, candidates: DataFrame, k: int = 20, *,
              exclude: DataFrame | None = None, user_blocks: int | None = None,
              item_blocks: int | None = None) -> DataFrame:
    """user_id, rank, movie_id, prediction: each user's ``k`` candidate movies
    with the highest factor dot product, ties to the lower movie id.

    ``users`` and ``candidates`` are id tables (user_id / movie_id); only ids
    with factors can appear, and ``users=None`` means every user with factors.  ``exclude`` holds (user_id, movie_id) pairs to
    leave out.
    """
    user_factors = model.userFactors.select(F.col("id").cast("bigint").alias("qid"), "features")
    if users is not None:
        user_factors = user_factors.join(
            users.select(F.col("user_id").alias("qid")).distinct(), "qid", "left_semi"
        )
    if exclude is not None:
        exclude = exclude.select(F.col("user_id").alias("qid"), F.col("movie_id").alias("iid"))
    item_factors = model.itemFactors.select(F.col("id").cast("bigint").alias("iid"), "features")
    item_factors = item_factors.join(
        candidates.select(F.col("movie_id").alias("iid")).distinct(), "iid", "left_semi"
    )
    top = blocked_top_k(
        user_factors, item_factors, DotScorer(), k,
        query_blocks=user_blocks, item_blocks=item_blocks,
        exclude_pairs=exclude, **SHORT_VECTORS,
    )
    return top.select(
        F.col("qid").alias("user_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("iid").alias("movie_id"),
        F.col("score").alias("prediction"),
    )


def with_titles(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalog title: user_id, rank, movie_id, title, prediction."""
    return recs.join(catalog.select("movie_id", "title"), "movie_id").select(
        "user_id", "rank", "movie_id", "title", "prediction"
    )


def holdout_error(train_rows: DataFrame, test_rows: DataFrame, model: ALSModel) -> DataFrame:
    """One row: n_train, n_test, n_scored, mse of ``model`` on ``test_rows``."""
    predictions = predict(model, test_rows)
    scored = mse(prediction_errors(test_rows, predictions))
    n_train = train_rows.agg(F.count(F.lit(1))).scalar()
    n_test = test_rows.agg(F.count(F.lit(1))).scalar()
    return scored.select(
        n_train.alias("n_train"), n_test.alias("n_test"), F.col("n").alias("n_scored"), "mse"
    )
