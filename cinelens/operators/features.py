"""Movie feature records: genres, crew lists re-keyed through links, and
tag-relevance vectors, joined into one row per movie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelens.functions.ids import imdb_number
from cinelens.functions.lists import genre_list, person_list
from cinelens.functions.text import clean_title, title_year

FEATURE_COLUMNS = ["movie_id", "genres", "directors", "writers", "tags"]


def catalog_titles(catalog: DataFrame) -> DataFrame:
    """movie_id, title (cleaned spacing), year (final ``(YYYY)`` or NULL)."""
    clean = clean_title(F.col("title"))
    return catalog.select("movie_id", clean.alias("title")).withColumn(
        "year", title_year(F.col("title"))
    )


def movie_genres(catalog: DataFrame) -> DataFrame:
    """movie_id, genres: the cleaned, sorted, de-duplicated genre list."""
    return catalog.select("movie_id", genre_list(F.col("genres")).alias("genres"))


def crew_imdb_ids(crew: DataFrame) -> DataFrame:
    """tconst, imdb_id (NULL when the id is malformed)."""
    return crew.select("tconst", imdb_number(F.col("tconst")).alias("imdb_id"))


def crew_lists(crew: DataFrame) -> DataFrame:
    """tconst, imdb_id, directors, writers as clean sorted arrays."""
    return crew.select(
        "tconst",
        imdb_number(F.col("tconst")).alias("imdb_id"),
        person_list(F.col("directors")).alias("directors"),
        person_list(F.col("writers")).alias("writers"),
    )


def valid_links(links: DataFrame) -> DataFrame:
    """imdb_id, movie_id for links that carry an external number."""
    return links.where(F.col("imdb_id").isNotNull()).select("imdb_id", "movie_id")


def movie_crew(crew: DataFrame, links: DataFrame) -> DataFrame:
    """movie_id, directors, writers: crew rows re-keyed to catalog ids."""
    parsed = crew_lists(crew).where(F.col("imdb_id").isNotNull())
    return valid_links(links).join(parsed, "imdb_id").select("movie_id", "directors", "writers")


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per (movie, tag): repeated score rows are exact copies."""
    return scores.select("movie_id", "tag_id", "relevance").dropDuplicates(["movie_id", "tag_id"])


def movie_tag_vectors(scores: DataFrame) -> DataFrame:
    """movie_id, tags: ``array<struct<tag_id, relevance>>`` sorted by tag.

    A vector's length is the tag vocabulary (fixed), so collecting it per
    movie is bounded however many ratings a movie has."""
    entries = distinct_scores(scores)
    return entries.groupBy("movie_id").agg(
        F.array_sort(F.collect_list(F.struct("tag_id", "relevance"))).alias("tags")
    )


def movie_features(catalog: DataFrame, crew: DataFrame, links: DataFrame,
                   scores: DataFrame) -> DataFrame:
    """movie_id, genres, directors, writers, tags; inner joins, so a movie
    missing any source is dropped and two crew rows give two records."""
    return (
        movie_genres(catalog)
        .join(movie_crew(crew, links), "movie_id")
        .join(movie_tag_vectors(scores), "movie_id")
        .select(*FEATURE_COLUMNS)
    )


def ratings_with_features(ratings: DataFrame, features: DataFrame) -> DataFrame:
    """Each rating with its movie's feature record(s)."""
    return ratings.select("user_id", "movie_id", "rating").join(features, "movie_id").select(
        "user_id", "movie_id", "rating", "genres", "directors", "writers", "tags"
    )


def first_movie(features: DataFrame) -> DataFrame:
    """The feature row(s) of the lowest movie id."""
    lowest = features.agg(F.min("movie_id").alias("movie_id"))
    return features.join(F.broadcast(lowest), "movie_id", "left_semi")


def movies_by_ids(catalog: DataFrame, ids: DataFrame) -> DataFrame:
    """Catalog rows whose id is in ``ids`` (semi-join: repeats add no rows)."""
    return catalog.select("movie_id", "title").join(
        ids.select("movie_id").distinct(), "movie_id", "left_semi"
    )


def _everyone(people: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(people)))).alias(people)


def describe_movies(catalog: DataFrame, crew: DataFrame, links: DataFrame, scores: DataFrame,
                    ratings: DataFrame) -> DataFrame:
    """movie_id, title, genres, directors, writers, n_tags, n_ratings, mean_rating: one row per
    catalog movie, whether or not the other tables know it.  ``ratings`` holds one row per
    user and movie."""
    people = movie_crew(crew, links).groupBy("movie_id").agg(_everyone("directors"), _everyone("writers"))
    tags = distinct_scores(scores).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_tags"))
    rated = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    described = catalog.select("movie_id", "title", genre_list(F.col("genres")).alias("genres"))
    for part in (people, tags, rated):
        described = described.join(part, "movie_id", "left")
    nobody = F.array().cast("array<string>")
    return described.select(
        "movie_id", "title", "genres", F.coalesce("directors", nobody).alias("directors"),
        F.coalesce("writers", nobody).alias("writers"), F.coalesce("n_tags", F.lit(0)).alias("n_tags"),
        F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_rating")
