"""Factor models on a planted low-rank matrix, and their scoring helpers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelens.operators import als
from cinelens.operators import ratings as rt

# Noise-free rank-3 ratings for 200 users x 100 movies, about half observed.
PLANTED = """
SELECT CAST(u.id AS BIGINT) AS user_id, CAST(m.id AS BIGINT) AS movie_id,
       CAST(3 + (u.id % 5 - 2) * (m.id % 7 - 3) / 6 + (u.id % 3 - 1) * (m.id % 4 - 1.5) / 3
            AS DOUBLE) AS rating
FROM range(200) u CROSS JOIN range(100) m
WHERE md5(concat(u.id, '-', m.id)) < '8'
"""
SMALL = als.AlsParams(rank=4, max_iter=15, reg_param=0.01, seed=42)


@pytest.fixture(scope="module")
def planted(spark):
    return spark.sql(PLANTED).cache()


@pytest.fixture(scope="module")
def split(planted):
    s = rt.split_train_test(rt.center_ratings(planted))
    return s.where("is_train").drop("is_train").cache(), s.where("NOT is_train").drop("is_train")


@pytest.fixture(scope="module")
def model(split):
    return als.train(split[0], SMALL)


def test_recovers_planted_matrix(split, model):
    row = als.holdout_error(split[0], split[1], model).first()
    assert row.n_scored > 0
    assert row.mse < 0.05


def test_predictions_are_factor_dot_products(split, model):
    preds = als.predict(model, split[1]).orderBy("user_id", "movie_id").limit(50).collect()
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    for p in preds:
        assert p.prediction == pytest.approx(float(users[p.user_id] @ items[p.movie_id]), abs=1e-5)


def test_cold_ids_are_dropped(spark, model):
    pairs = spark.createDataFrame([(0, 0), (10_000, 0), (0, 10_000)],
                                  "user_id bigint, movie_id bigint")
    assert [(r.user_id, r.movie_id) for r in als.predict(model, pairs).collect()] == [(0, 0)]


def test_factor_table_has_one_row_per_id(planted, split, model):
    table = als.factor_table(model)
    counts = {r.side: r["count"] for r in table.groupBy("side").count().collect()}
    train = split[0]
    assert counts["user"] == train.select("user_id").distinct().count()
    assert counts["movie"] == train.select("movie_id").distinct().count()


def _brute_force_top(model, users, k, exclude=None):
    uf = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    itf = sorted((r.id, np.array(r.features, dtype=np.float64))
                 for r in model.itemFactors.collect())
    out = {}
    for u in users:
        scored = [(-(uf[u] @ v), i) for i, v in itf if not exclude or i not in exclude.get(u, ())]
        out[u] = [i for _, i in sorted(scored)[:k]]
    return out


def test_recommend_matches_brute_force(spark, model):
    users = spark.createDataFrame([(u,) for u in range(0, 200, 7)], "user_id bigint")
    candidates = spark.range(100).select(F.col("id").alias("movie_id"))
    recs = als.recommend(model, users, candidates, 10, user_blocks=3).collect()
    got = {}
    for r in sorted(recs, key=lambda r: (r.user_id, r["rank"])):
        got.setdefault(r.user_id, []).append(r.movie_id)
    assert got == _brute_force_top(model, range(0, 200, 7), 10)


def test_recommend_leaves_out_excluded_pairs(spark, model):
    users = spark.createDataFrame([(3,), (4,)], "user_id bigint")
    candidates = spark.range(100).select(F.col("id").alias("movie_id"))
    first = {r.user_id: r.movie_id for r in
             als.recommend(model, users, candidates, 1).collect()}
    exclude = spark.createDataFrame(list(first.items()), "user_id bigint, movie_id bigint")
    recs = als.recommend(model, users, candidates, 10, exclude=exclude).collect()
    assert all(r.movie_id != first[r.user_id] for r in recs)
    assert len(recs) == 20
    ranks = {}
    for r in recs:
        ranks.setdefault(r.user_id, []).append((r["rank"], r.prediction))
    for values in ranks.values():
        preds = [p for _, p in sorted(values)]
        assert preds == sorted(preds, reverse=True)


def test_blocks_follow_the_number_of_ratings():
    assert [als.block_count(n) for n in (0, 1_000_000, 2_000_000, 10**8, 10**10)] == [4, 4, 8, 16, 500]
    assert [als.movie_block_count(n) for n in (0, 10**8, 10**9)] == [4, 4, 20]


def test_implicit_model_ignores_stars_and_finds_the_own_group(spark):
    """Two groups of 100 users each rate half of their group's 100 movies."""
    rows = spark.sql("""
        SELECT CAST(u.id AS BIGINT) AS user_id, CAST(m.id + 100 * (u.id DIV 100) AS BIGINT) AS movie_id,
               CAST(NULL AS DOUBLE) AS rating, CAST(NULL AS TIMESTAMP) AS rated_at, TIMESTAMP'2019-01-01' AS ingested_at
        FROM range(200) u CROSS JOIN range(100) m WHERE md5(concat(u.id, '-', m.id)) < '8'""")
    again = rows.limit(50).withColumn("rating", F.lit(5.0))  # delivered twice, with other stars
    counts = rt.times_rated(rows.union(again).union(rows.limit(5).withColumn("movie_id", F.lit(None)))).cache()
    assert counts.agg(F.max("n")).first()[0] == 1 and counts.count() == rows.count()
    top = als.recommend(als.train_implicit(counts), None, rows.select("movie_id"), 20, exclude=counts)
    own = F.col("user_id").cast("int") / 100
    share = top.agg(F.avg((F.floor(own) == F.floor(F.col("movie_id") / 100)).cast("int"))).first()[0]
    assert share > 0.95 and top.count() == 200 * 20
    assert top.join(counts, ["user_id", "movie_id"]).count() == 0
