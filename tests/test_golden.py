"""Hand-sized fixture with answers worked out by hand.

Nine ratings by four users, one new user's two answers, and six movies whose
genre, link, crew and tag rows each leave one movie out of the features.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelens.operators import als
from cinelens.operators import features as feat
from cinelens.operators import ratings as rt

NEW_USER = 2147483647
RATINGS = [(1, 1, 5.0), (1, 2, 3.0), (1, 3, 4.0), (2, 1, 4.0), (2, 2, 1.0), (2, 4, 4.0),
           (3, 2, 3.0), (3, 5, 3.0), (4, 3, 2.5)]
PROFILE = [(NEW_USER, 1, 5.0), (NEW_USER, 2, 2.0)]
CATALOG = [(1, "Alpha, The (1990)", "Action|Comedy"), (2, 'Say "Hi", Bob (1991)', "Drama"),
           (3, "Gamma (1992)", "Action"), (4, "Delta (1993)", "Comedy|Drama"),
           (5, "Epsilon (1994)", "Western"), (6, "Zeta (1995)", "Action|Drama")]
LINKS = [(1, 101, None), (2, 102, None), (3, 103, None), (4, 104, None), (6, 106, None)]
CREW = [("tt0000101", "nm1,nm2", "nm3"), ("tt0000102", "\\N", "\\N"),
        ("tt0000103", "nm1", "\\N"), ("tt0000104", "nm4", "nm3")]
TAGS = {1: (1.0, 0.0), 2: (0.0, 0.0), 3: (0.5, 0.5), 5: (0.25, 0.75), 6: (1.0, 1.0)}


@pytest.fixture(scope="module")
def tables(spark):
    scores = [(m, t + 1, v[t]) for m, v in TAGS.items() for t in range(2)]
    return {
        "ratings": spark.createDataFrame(RATINGS, "user_id bigint, movie_id bigint, rating double"),
        "profile": spark.createDataFrame(PROFILE, "user_id bigint, movie_id bigint, rating double"),
        "catalog": spark.createDataFrame(CATALOG, "movie_id bigint, title string, genres string"),
        "links": spark.createDataFrame(LINKS, "movie_id bigint, imdb_id bigint, tmdb_id bigint"),
        "crew": spark.createDataFrame(CREW, "tconst string, directors string, writers string"),
        "scores": spark.createDataFrame(scores, "movie_id bigint, tag_id bigint, relevance double"),
    }


def by_key(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_user_means(tables):
    means = by_key(rt.user_means(tables["ratings"]), "user_id", "mean")
    assert means == {1: 4.0, 2: 3.0, 3: 3.0, 4: 2.5}


def test_centered_ratings(tables):
    rows = {(r.user_id, r.movie_id): r.rating for r in rt.center_ratings(tables["ratings"]).collect()}
    assert rows == {(1, 1): 1.0, (1, 2): -1.0, (1, 3): 0.0, (2, 1): 1.0, (2, 2): -2.0,
                    (2, 4): 1.0, (3, 2): 0.0, (3, 5): 0.0, (4, 3): 0.0}


def test_liked_ratings(tables):
    both = tables["ratings"].unionByName(tables["profile"])
    liked = rt.liked_ratings(both).groupBy("user_id").agg(F.array_sort(F.collect_list("movie_id")))
    assert {r[0]: r[1] for r in liked.collect()} == {
        1: [1, 3], 2: [1, 4], 3: [2, 5], 4: [3], NEW_USER: [1]}


def test_most_rated_breaks_ties_by_id(tables):
    top = rt.most_rated_movies(rt.movie_rating_counts(tables["ratings"]), 2).collect()
    assert [(r["rank"], r.movie_id, r.n) for r in top] == [(1, 2, 3), (2, 1, 2)]


def _features(tables):
    return feat.movie_features(tables["catalog"], tables["crew"], tables["links"], tables["scores"])


def test_feature_inner_joins(tables):
    assert sorted(r.movie_id for r in _features(tables).collect()) == [1, 2, 3]


def test_mse_counts_matched_pairs_only(spark, tables):
    predictions = spark.createDataFrame([(1, 1, 4.0), (1, 2, 5.0), (9, 9, 1.0)],
                                        "user_id bigint, movie_id bigint, prediction double")
    row = als.mse(als.prediction_errors(tables["ratings"], predictions)).first()
    assert (row.mse, row.n) == (2.5, 2)


def test_mse_of_nothing_is_null(spark, tables):
    predictions = spark.createDataFrame([], "user_id bigint, movie_id bigint, prediction double")
    row = als.mse(als.prediction_errors(tables["ratings"], predictions)).first()
    assert (row.mse, row.n) == (None, 0)


def test_movie_titles_and_years(tables):
    rows = by_key(feat.catalog_titles(tables["catalog"]), "movie_id", "year")
    assert rows[1] == 1990 and rows[2] == 1991
