"""Jobs over the current ratings and the new users' profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelens.operators import features as feat
from cinelens.operators import history
from cinelens.operators import profiles as pf
from cinelens.operators import ratings as rt
from cinelens.plans.ingest import current
from cinelens.sources.tables import TableSet

TOP_RATED = 200
OFFERED = 40


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.movie_rating_counts(current(spark, data_dir))


def most_rated(spark: SparkSession, data_dir: str, n: int = TOP_RATED,
               ratings: DataFrame | None = None) -> DataFrame:
    ratings = current(spark, data_dir) if ratings is None else ratings
    return rt.most_rated_movies(rt.movie_rating_counts(ratings), n)


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_rated(spark, data_dir)


def offered_movies(spark: SparkSession, data_dir: str, n: int = OFFERED,
                   seed: int = 42, ratings: DataFrame | None = None) -> DataFrame:
    """The movies offered to new users: a seeded draw from the most rated
    (counted over ``ratings`` when given, else over the log's current ratings)."""
    return rt.elicitation_sample(most_rated(spark, data_dir, ratings=ratings), n, seed)


def elicitation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return offered_movies(spark, data_dir)


def movies_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = TableSet(spark, data_dir).movie_catalog
    return feat.movies_by_ids(catalog, offered_movies(spark, data_dir))


def user_ratings(spark: SparkSession, data_dir: str, user_id: int = 7) -> DataFrame:
    return rt.as_ratings(rt.user_ratings(current(spark, data_dir), user_id))


def user_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.user_means(current(spark, data_dir))


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.center_ratings(current(spark, data_dir))


def liked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.liked_ratings(current(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return rt.split_train_test(rt.center_ratings(current(spark, data_dir)), seed)


def weekly_movie_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 movies that most users rated in each week, with their earlier places."""
    t = TableSet(spark, data_dir)
    return history.weekly_movie_charts(t.rating_log, t.movie_catalog)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training table for rating models: each rating with the facts known just before it."""
    return history.point_in_time_features(TableSet(spark, data_dir).rating_log)


def profile_rows(spark: SparkSession, data_dir: str,
                 ratings: DataFrame | None = None) -> DataFrame:
    """New users' answers to offered movies, as ratings."""
    answers = TableSet(spark, data_dir).profile_answers
    return pf.profile_ratings(answers, offered_movies(spark, data_dir, ratings=ratings))


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_rows(spark, data_dir)


def append_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.append_profile(current(spark, data_dir), profile_rows(spark, data_dir))


def resolve_imdb_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return pf.resolve_imdb_ratings(t.imdb_profiles, t.id_links)


def catalog_title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.catalog_title_keys(TableSet(spark, data_dir).movie_catalog)


def resolve_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return pf.resolve_title_ratings(t.title_profiles, pf.catalog_title_keys(t.movie_catalog))
