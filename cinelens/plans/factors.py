"""Jobs of the ALS factor-model recommender and its evaluation."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelens.operators import als
from cinelens.operators import profiles as pf
from cinelens.operators import ratings as rt
from cinelens.plans.ingest import current, current_once
from cinelens.plans.ratings import profile_rows
from cinelens.session import materialize
from cinelens.sources.tables import TableSet

TOP_K = 20
GRID = {"rank": [8, 12], "reg_param": [0.01, 0.1], "max_iter": [10, 20]}
_GRID_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("n_scored", T.LongType()),
        T.StructField("mse", T.DoubleType()),
    ]
)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The centred, split ratings, written once: training, counting and
    scoring each read them, and none should repeat the log merge."""
    return materialize(rt.split_train_test(rt.center_ratings(current(spark, data_dir))),
                       "split_ratings")


def _sides(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    train = split.where(F.col("is_train")).drop("is_train")
    test = split.where(~F.col("is_train")).drop("is_train")
    return train, test


def als_train(spark: SparkSession, data_dir: str,
              params: als.AlsParams = als.AlsParams()) -> DataFrame:
    model = als.train(rt.center_ratings(current(spark, data_dir)), params)
    return als.factor_table(model)


def als_predict(spark: SparkSession, data_dir: str,
                params: als.AlsParams = als.AlsParams()) -> DataFrame:
    train, test = _sides(_split(spark, data_dir))
    return als.predict(als.train(train, params), test)


def als_evaluate(spark: SparkSession, data_dir: str,
                 params: als.AlsParams = als.AlsParams()) -> DataFrame:
    """Centre over all rows, split 90/10, train, score the held-out rows."""
    train, test = _sides(_split(spark, data_dir))
    return als.holdout_error(train, test, als.train(train, params))


def als_evaluate_train_means(spark: SparkSession, data_dir: str,
                             params: als.AlsParams = als.AlsParams()) -> DataFrame:
    """Split the raw ratings first and centre both sides by training means."""
    raw = materialize(rt.split_train_test(rt.as_ratings(current(spark, data_dir))),
                      "split_ratings")
    train_raw, test_raw = _sides(raw)
    means = rt.user_means(train_raw)
    train = rt.center_ratings(train_raw, means)
    test = rt.center_ratings(test_raw, means)
    model = als.train(train, params)
    scored = als.mse(als.prediction_errors(test, als.predict(model, test)))
    n_train = train_raw.agg(F.count(F.lit(1))).scalar()
    n_test = test_raw.agg(F.count(F.lit(1))).scalar()
    return scored.select(n_train.alias("n_train"), n_test.alias("n_test"),
                         F.col("n").alias("n_scored"), "mse")


def als_grid_search(spark: SparkSession, data_dir: str, grid: dict | None = None,
                    seed: int = 42) -> DataFrame:
    """Hold-out MSE for every (rank, reg_param, max_iter) on one shared split.

    The split is written once for all fits; each grid point's metrics are a
    single row, collected as the point finishes."""
    grid = grid or GRID
    train, test = _sides(_split(spark, data_dir))
    rows = []
    n_train = train.count()
    blocks = {"num_blocks": als.block_count(n_train), "num_movie_blocks": als.movie_block_count(n_train)}
    for rank, reg, iters in itertools.product(grid["rank"], grid["reg_param"], grid["max_iter"]):
        model = als.train(train, als.AlsParams(rank=rank, reg_param=reg, max_iter=iters, seed=seed, **blocks))
        metrics = als.mse(als.prediction_errors(test, als.predict(model, test))).first()
        rows.append((rank, float(reg), iters, int(metrics["n"]), metrics["mse"]))
    return spark.createDataFrame(rows, _GRID_SCHEMA)


def _recommend_for_profiles(spark: SparkSession, data_dir: str, profile: DataFrame, *,
                            unseen: bool = False, ratings: DataFrame | None = None,
                            params: als.AlsParams = als.AlsParams()) -> DataFrame:
    """Append the profiles to the current ratings, centre, train one model for
    all new users together, and rank every catalog movie for each of them;
    with ``unseen`` a user's own profile movies are left out.

    The profile rows are used up to three times (training, the user list, the
    exclusions), so they are written once rather than derived again."""
    catalog = TableSet(spark, data_dir).movie_catalog
    ratings = current(spark, data_dir) if ratings is None else ratings
    profile = materialize(profile, "profile_rows")
    exclude = profile if unseen else None
    combined = rt.center_ratings(rt.append_profile(ratings, profile))
    model = als.train(combined, params)
    users = profile.select("user_id").distinct()
    recs = als.recommend(model, users, catalog, TOP_K, exclude=exclude)
    return als.with_titles(recs, catalog)


def als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = current_once(spark, data_dir)
    return _recommend_for_profiles(spark, data_dir, profile_rows(spark, data_dir, ratings),
                                   ratings=ratings)


def als_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = current_once(spark, data_dir)
    return _recommend_for_profiles(spark, data_dir, profile_rows(spark, data_dir, ratings),
                                   unseen=True, ratings=ratings)


def als_recommend_imdb_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    profile = pf.mean_per_pair(pf.resolve_imdb_ratings(t.imdb_profiles, t.id_links))
    return _recommend_for_profiles(spark, data_dir, profile)


def als_recommend_title_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    keys = pf.catalog_title_keys(t.movie_catalog)
    profile = pf.mean_per_pair(pf.resolve_title_ratings(t.title_profiles, keys))
    return _recommend_for_profiles(spark, data_dir, profile)


def als_recommend_all_users(spark: SparkSession, data_dir: str,
                            params: als.AlsParams = als.AlsParams()) -> DataFrame:
    catalog = TableSet(spark, data_dir).movie_catalog
    centered = rt.center_ratings(current(spark, data_dir))
    model = als.train(centered, params)
    return als.with_titles(als.recommend(model, None, catalog, TOP_K), catalog)


def als_implicit_recommend(spark: SparkSession, data_dir: str,
                           params: als.AlsParams = als.AlsParams()) -> DataFrame:
    """Top 20 movies that a user hasn't rated yet, from a model of how often users rated
    movies; stars play no part."""
    t = TableSet(spark, data_dir)
    counts = materialize(rt.times_rated(t.rating_log), "times_rated")
    model = als.train_implicit(counts, params)
    return als.with_titles(als.recommend(model, None, t.movie_catalog, TOP_K, exclude=counts), t.movie_catalog)


def movie_mean_predictions(ratings: DataFrame) -> DataFrame:
    """A stand-in predictor: each movie's mean rating, as (movie_id, prediction)."""
    return ratings.groupBy("movie_id").agg(F.avg("rating").alias("prediction"))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows against the training mean of their movie."""
    train, test = _sides(_split(spark, data_dir))
    scored = test.join(movie_mean_predictions(train), "movie_id")
    return scored.select(
        "user_id", "movie_id", F.col("rating").alias("actual"), F.col("prediction").alias("predicted"),
        F.pow(F.col("rating") - F.col("prediction"), 2).alias("sq_err"),
    )


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    return als.mse(prediction_errors(spark, data_dir))


def candidate_pairs(spark: SparkSession, data_dir: str,
                    user_id: int = pf.DEFAULT_NEW_USER) -> DataFrame:
    return als.candidate_pairs(TableSet(spark, data_dir).movie_catalog, user_id)


def top_predictions(spark: SparkSession, data_dir: str, k: int = TOP_K,
                    digits: int = 6, user_id: int = pf.DEFAULT_NEW_USER) -> DataFrame:
    """Top-k of the target's candidate pairs under the stand-in predictor (mean
    centred rating of the movie over all users), ranked on the rounded value.

    All pairs share the one target, so the ranking is a global top-k: each
    partition keeps its best k before the merge, and only k rows are numbered.
    """
    pairs = candidate_pairs(spark, data_dir, user_id)
    means = movie_mean_predictions(rt.center_ratings(current(spark, data_dir)))
    scored = pairs.join(means, "movie_id").withColumn(
        "prediction", F.round("prediction", digits)
    )
    order = [F.col("prediction").desc(), F.col("movie_id").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "prediction"
    )
