"""One user holding a third of all rows: per-user statistics still come out
exact when adaptive execution splits the hot partition."""

from __future__ import annotations

import pandas as pd
import pytest

from cinelens.operators import ratings as rt

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
}


@pytest.fixture
def skew_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _hot_ratings():
    hot = [(1, m, 0.5 + (m % 10) / 2) for m in range(1, 3001)]
    rest = [(u, m, 0.5 + ((u * 7 + m) % 10) / 2) for u in range(2, 3002) for m in (1, u % 50 + 2)]
    return hot + rest


def test_centring_with_a_hot_user(spark, skew_conf):
    rows = _hot_ratings()
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double").repartition(8)
    means = rt.user_means(df)
    centred = rt.with_user_means(df, means, rows_per_split=500).select(
        "user_id", "movie_id", (df["rating"] - rt.F.col("mean")).alias("rating"))
    got = {(r.user_id, r.movie_id): r.rating for r in centred.collect()}
    frame = pd.DataFrame(rows, columns=["user_id", "movie_id", "rating"])
    frame["c"] = frame["rating"] - frame.groupby("user_id")["rating"].transform("mean")
    expect = {(u, m): c for u, m, c in frame[["user_id", "movie_id", "c"]].itertuples(index=False)}
    assert got.keys() == expect.keys()
    assert all(abs(got[k] - expect[k]) < 1e-9 for k in expect)
    plan = centred._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    salts = rt.with_user_means(df, means, rows_per_split=500).groupBy("user_id").count()
    assert salts.where("user_id = 1").first()["count"] == 3000


def test_liked_rows_with_a_hot_user(spark, skew_conf):
    rows = _hot_ratings()
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double").repartition(8)
    got = {(r.user_id, r.movie_id) for r in rt.liked_ratings(df).collect()}
    frame = pd.DataFrame(rows, columns=["user_id", "movie_id", "rating"])
    mean = frame.groupby("user_id")["rating"].transform("mean")
    expect = set(map(tuple, frame[frame["rating"] >= mean - 1e-9][["user_id", "movie_id"]].values))
    assert got == expect
