"""The factor-model jobs, by value, on a made-up low-rank rating log."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelens.plans import factors
from cinelens.plans.ratings import profile_rows

USERS, MOVIES, NEW_USER = 200, 100, 1000
# Half-step ratings of rank 2, about half of them observed.
STARS = "3 + (u.id % 5 - 2) * (m.id % 3 - 1) / 2 + (u.id % 2 * 2 - 1) * (m.id % 4 % 2 * 2 - 1) / 2"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("planted"))
    tables = {
        "rating_log": f"""
            SELECT u.id AS user_id, m.id AS movie_id, CAST({STARS} AS DOUBLE) AS rating,
                   TIMESTAMP '2020-01-01' AS rated_at, TIMESTAMP '2020-01-02' AS ingested_at
            FROM range({USERS}) u CROSS JOIN range({MOVIES}) m WHERE md5(concat(u.id, '-', m.id)) < '8'""",
        "movie_catalog": f"SELECT id AS movie_id, concat('Movie ', id) AS title, 'Drama' AS genres FROM range({MOVIES})",
        "profile_answers": f"""
            SELECT CAST({NEW_USER} AS BIGINT) AS user_id, m.id AS movie_id, CAST({STARS} AS DOUBLE) AS rating,
                   TIMESTAMP '2020-02-01' AS answered_at
            FROM range(4, 5) u CROSS JOIN range({MOVIES}) m""",
    }
    for name, query in tables.items():
        spark.sql(query).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [factors.als_evaluate, factors.als_evaluate_train_means])
def test_held_out_ratings_are_recovered(spark, data_dir, job):
    row = job(spark, data_dir).first()
    assert row.n_train + row.n_test == spark.read.parquet(f"{data_dir}/rating_log.parquet").count()
    assert row.n_scored == row.n_test > 0 and row.mse < 0.05


def test_grid_search_scores_one_split(spark, data_dir):
    rows = factors.als_grid_search(spark, data_dir).collect()
    assert len({(r["rank"], r.reg_param, r.max_iter) for r in rows}) == len(rows) == 8
    assert len({r.n_scored for r in rows}) == 1 and min(r.mse for r in rows) < 0.05


def test_recommendations_are_the_largest_products(spark, data_dir):
    sides = {"user": {}, "movie": {}}
    for r in factors.als_train(spark, data_dir).collect():
        sides[r.side][r.id] = np.array(r.features)
    found = {}
    for r in factors.als_recommend_all_users(spark, data_dir).collect():
        found.setdefault(r.user_id, {})[r.movie_id] = r.prediction
    assert found.keys() == sides["user"].keys()
    for user, movies in found.items():
        products = {m: float(sides["user"][user] @ v) for m, v in sides["movie"].items()}
        assert len(movies) == factors.TOP_K
        assert all(abs(products[m] - p) < 1e-2 for m, p in movies.items())
        assert min(movies.values()) > max(p for m, p in products.items() if m not in movies) - 1e-2


def test_answered_movies_are_left_out(spark, data_dir):
    answered = {r.movie_id for r in profile_rows(spark, data_dir).where(F.col("user_id") == NEW_USER).collect()}
    found = factors.als_recommend_unseen(spark, data_dir).collect()
    assert answered and len(found) == factors.TOP_K
    assert not answered & {r.movie_id for r in found} and {r.user_id for r in found} == {NEW_USER}
