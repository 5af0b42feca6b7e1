"""Parsing and cleaning rules on small, deliberately messy rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinelens.functions.ids import imdb_number
from cinelens.functions.lists import genre_list, person_list
from cinelens.functions.text import clean_title, title_key
from cinelens.operators import profiles as pf
from cinelens.operators import ratings as rt


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_keys_ignore_case_spacing_year_and_article(spark):
    keys = one_col(spark, ["  Alpha,  The (1994)", "the alpha", "ALPHA, the", "Beta, A (2001)",
                           "Gamma (Delta) (1999)", "Épsilon, An"], title_key)
    assert keys == ["the alpha", "the alpha", "the alpha", "a beta", "gamma (delta)", "an épsilon"]


def test_clean_title_collapses_inner_space(spark):
    assert one_col(spark, ["  Two  \tWords  (2000) "], clean_title) == ["Two Words (2000)"]


def test_genre_lists(spark):
    lists = one_col(spark, ["Drama||Comedy", " drama|Drama|", "(no genres listed)", None],
                    genre_list)
    assert lists == [["comedy", "drama"], ["drama"], [], []]


def test_person_lists(spark):
    lists = one_col(spark, ["nm2, nm1,nm2", "\\N", None, " nm3 ,"], person_list)
    assert lists == [["nm1", "nm2"], [], [], ["nm3"]]


def test_tconst_numbers(spark):
    ids = one_col(spark, ["tt0000042", "TT123", "tt12a4", "tt0000007 ", "t1", "tt"], imdb_number)
    assert ids == [42, 123, None, 7, None, None]


def test_quarantine_reasons(spark):
    t = dt.datetime(2015, 1, 1)
    log = spark.createDataFrame(
        [(1, None, 3.0, t, t), (1, 2, None, t, t), (1, 2, 5.5, t, t), (1, 2, 4.0, t, t),
         (1, 2, 4.0, t, t)],
        "user_id bigint, movie_id bigint, rating double, rated_at timestamp, ingested_at timestamp")
    reasons = sorted(r.reason for r in rt.quarantine_rows(log).collect())
    assert reasons == ["bad_rating", "null_movie", "null_rating"]
    assert rt.valid_rows(log).count() == 2


def test_latest_rating_wins_and_late_rows_never_replace_newer(spark):
    t = dt.datetime
    log = spark.createDataFrame(
        [(1, 1, 2.0, t(2015, 1, 1), t(2015, 1, 1)),
         (1, 1, 4.0, t(2016, 1, 1), t(2016, 1, 1)),
         (1, 1, 1.0, t(2014, 6, 1), t(2017, 1, 1)),   # late delivery of an old rating
         (1, 2, 3.0, None, t(2018, 1, 1)),
         (1, 2, 5.0, t(2015, 1, 1), t(2015, 1, 2)),
         (1, 3, 3.0, t(2015, 1, 1), t(2015, 1, 1)),
         (1, 3, 3.5, t(2015, 1, 1), t(2015, 1, 1))],
        "user_id bigint, movie_id bigint, rating double, rated_at timestamp, ingested_at timestamp")
    rows = {r.movie_id: (r.rating, r.rated_at) for r in rt.current_ratings(log).collect()}
    assert rows == {1: (4.0, t(2016, 1, 1)), 2: (5.0, t(2015, 1, 1)), 3: (3.5, t(2015, 1, 1))}


def test_profile_keeps_latest_answer_and_drops_skips(spark):
    t = dt.datetime
    answers = spark.createDataFrame(
        [(9, 1, 4.0, t(2019, 1, 1)), (9, 1, None, t(2019, 1, 2)),
         (9, 2, 3.0, t(2019, 1, 1)), (9, 2, 4.3, t(2019, 1, 3)),
         (9, 3, 5.0, t(2019, 1, 1))],
        "user_id bigint, movie_id bigint, rating double, answered_at timestamp")
    offered = spark.createDataFrame([(1,), (2,)], "movie_id bigint")
    rows = {r.movie_id: r.rating for r in pf.profile_ratings(answers, offered).collect()}
    assert rows == {2: 4.3}


def test_typed_title_lines(spark):
    catalog = spark.createDataFrame(
        [(1, "Alpha, The (1990)"), (2, "Twin (1991)"), (3, "Twin (1992)"), (4, "Gamma (1993)")],
        "movie_id bigint, title string")
    # Made-up typed lines: tabs, missing ratings and unknown titles on purpose.
    lines = spark.createDataFrame(
        [(5, "the ALPHA\t4.5"), (5, "  gamma \t 3"), (5, "Twin\t2"), (5, "Nothing\t1"),
         (5, "Gamma"), (5, "Gamma\tn/a"), (5, "Gamma\t"), (5, "gamma\t3")],
        "user_id bigint, line string")
    rows = pf.resolve_title_ratings(lines, pf.catalog_title_keys(catalog)).collect()
    assert sorted((r.movie_id, r.rating) for r in rows) == [(1, 4.5), (4, 3.0), (4, 3.0)]
