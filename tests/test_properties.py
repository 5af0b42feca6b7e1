"""Laws that must hold for any input: centring, splitting, merging, similarity."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from cinelens.operators import ratings as rt

HALF_STEPS = [x / 2 for x in range(1, 11)]
SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

ratings_rows = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 8), st.sampled_from(HALF_STEPS)),
    min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))


@SLOW
@given(rows=ratings_rows)
def test_centred_ratings_sum_to_zero_per_user(spark, rows):
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    sums = rt.center_ratings(df).groupBy("user_id").agg(F.sum("rating").alias("s"),
                                                        F.count("*").alias("n"))
    assert all(abs(r.s) <= 1e-9 * r.n for r in sums.collect())


@SLOW
@given(rows=ratings_rows)
def test_every_user_keeps_a_liked_rating(spark, rows):
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    users = {r[0] for r in rows}
    assert {r.user_id for r in rt.liked_ratings(df).select("user_id").distinct().collect()} == users


@SLOW
@given(rows=ratings_rows)
def test_split_is_disjoint_complete_and_stable(spark, rows):
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    once = {(r.user_id, r.movie_id): r.is_train for r in rt.split_train_test(df).collect()}
    again = {(r.user_id, r.movie_id): r.is_train
             for r in rt.split_train_test(df.repartition(5)).collect()}
    assert once == again and len(once) == len(rows)


log_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(1, 3), st.sampled_from(HALF_STEPS),
              st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 5)),
    min_size=1, max_size=30)


@SLOW
@given(rows=log_rows, cut=st.integers(0, 30))
def test_merging_in_batches_equals_one_run(spark, rows, cut):
    base = dt.datetime(2015, 1, 1)
    data = [(u, m, r, None if a is None else base + dt.timedelta(days=a),
             base + dt.timedelta(days=i)) for u, m, r, a, i in rows]
    schema = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, ingested_at timestamp"
    whole = rt.latest_ratings(spark.createDataFrame(data, schema))
    first = rt.latest_ratings(spark.createDataFrame(data[:cut], schema))
    rest = spark.createDataFrame(data[cut:], schema)
    merged = rt.latest_ratings(first.unionByName(rest))
    replayed = rt.latest_ratings(merged.unionByName(rest))
    expect = sorted(map(tuple, whole.collect()))
    assert sorted(map(tuple, merged.collect())) == expect
    assert sorted(map(tuple, replayed.collect())) == expect


genre_maps = st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), st.integers(1, 5),
                             min_size=1, max_size=4)
