"""Jobs of the genre-taste neighbour recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.operators import features as feat
from cinelens.operators import profiles as pf
from cinelens.operators import ratings as rt
from cinelens.operators import taste as ts
from cinelens.operators import together as tg
from cinelens.plans.ingest import current, current_once
from cinelens.plans.ratings import profile_rows
from cinelens.session import materialize
from cinelens.sources.tables import TableSet

NEIGHBORS = 4


def _genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.movie_genres(TableSet(spark, data_dir).movie_catalog)


def liked_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    liked = rt.liked_ratings(current(spark, data_dir))
    return ts.liked_with_genres(liked, _genres(spark, data_dir))


def user_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.user_genre_pairs(liked_with_genres(spark, data_dir))


def user_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.user_genre_counts(user_genre_pairs(spark, data_dir), unique_pairs=True)


def user_taste_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.taste_vectors(user_genre_counts(spark, data_dir))


def profile_tastes(profile: DataFrame, genres: DataFrame) -> DataFrame:
    """Taste maps of new users from their profile rows: liked rows are those
    at or above the user's own profile mean; each distinct liked catalog
    movie counts once per genre."""
    return ts.tastes_from_ratings(profile, genres)


def profile_taste_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_tastes(profile_rows(spark, data_dir), _genres(spark, data_dir))


def user_similarity(spark: SparkSession, data_dir: str,
                    user_id: int = pf.DEFAULT_NEW_USER) -> DataFrame:
    targets = profile_taste_vectors(spark, data_dir).where(F.col("user_id") == F.lit(user_id))
    return ts.user_similarity(targets, user_taste_vectors(spark, data_dir))


def _liked_once(ratings: DataFrame) -> DataFrame:
    return materialize(rt.liked_ratings(ratings), "liked_ratings")


def nearest_users(spark: SparkSession, data_dir: str, k: int = NEIGHBORS) -> DataFrame:
    ratings = current_once(spark, data_dir)
    genres = _genres(spark, data_dir)
    targets = profile_tastes(profile_rows(spark, data_dir, ratings), genres)
    tastes = ts.tastes_from_liked(rt.liked_ratings(ratings), genres, unique_pairs=True)
    return ts.nearest_users(targets, tastes, k)


def neighbor_liked_movies(spark: SparkSession, data_dir: str, k: int = NEIGHBORS) -> DataFrame:
    ratings = current_once(spark, data_dir)
    genres = _genres(spark, data_dir)
    liked = _liked_once(ratings)
    targets = profile_tastes(profile_rows(spark, data_dir, ratings), genres)
    tastes = ts.tastes_from_liked(liked, genres, unique_pairs=True)
    return ts.neighbor_liked_movies(ts.nearest_users(targets, tastes, k), liked)


def knn_recommend_ranked(spark: SparkSession, data_dir: str, k: int = NEIGHBORS) -> DataFrame:
    """The movies liked by each new user's neighbours, best supported first."""
    ratings = current_once(spark, data_dir)
    genres = _genres(spark, data_dir)
    liked = _liked_once(ratings)
    targets = profile_tastes(profile_rows(spark, data_dir, ratings), genres)
    nearest = ts.nearest_users(targets, ts.tastes_from_liked(liked, genres, unique_pairs=True), k)
    return ts.ranked_neighbor_movies(nearest, liked, TableSet(spark, data_dir).movie_catalog)


def _recommend(spark: SparkSession, data_dir: str, ratings: DataFrame, profile: DataFrame,
               unseen: bool = False) -> DataFrame:
    """Neighbour recommendations for the users of ``profile``; with ``unseen``
    their own profile movies are left out (the profile is then written once,
    since it feeds both the tastes and the exclusions)."""
    t = TableSet(spark, data_dir)
    genres = feat.movie_genres(t.movie_catalog)
    if unseen:
        profile = materialize(profile, "profile_rows")
    targets = profile_tastes(profile, genres)
    return ts.knn_recommend(targets, ratings, genres, t.movie_catalog,
                            NEIGHBORS, exclude=profile if unseen else None)


def knn_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = current_once(spark, data_dir)
    return _recommend(spark, data_dir, ratings, profile_rows(spark, data_dir, ratings))


def knn_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = current_once(spark, data_dir)
    return _recommend(spark, data_dir, ratings, profile_rows(spark, data_dir, ratings),
                      unseen=True)


def knn_recommend_imdb_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return _recommend(spark, data_dir, current(spark, data_dir),
                      pf.resolve_imdb_ratings(t.imdb_profiles, t.id_links))


def knn_recommend_title_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    keys = pf.catalog_title_keys(t.movie_catalog)
    return _recommend(spark, data_dir, current(spark, data_dir),
                      pf.resolve_title_ratings(t.title_profiles, keys))


def movies_liked_together(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """For every movie, the ``k`` others that most share its fans."""
    return tg.movies_liked_together(rt.liked_ratings(current(spark, data_dir)), TableSet(spark, data_dir).movie_catalog, k)
