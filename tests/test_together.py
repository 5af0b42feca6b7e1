"""Movies that share their fans, against sets of fans in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cinelens.operators.together import _likes_of_tiles, movies_liked_together

LIKED = "user_id bigint, movie_id bigint"
CATALOG = "movie_id bigint, title string"


def plain_top(likes: list[tuple], k: int) -> set[tuple]:
    fans = defaultdict(set)
    for user, movie in likes:
        fans[movie].add(user)
    found = set()
    for movie, own in fans.items():
        shared = [(-round(len(own & theirs) / (len(own) * len(theirs)) ** 0.5, 10), other, len(own & theirs))
                  for other, theirs in fans.items() if other != movie and own & theirs]
        found |= {(movie, rank, other, f"m{other}", n, -score) for rank, (score, other, n) in enumerate(sorted(shared)[:k], 1)}
    return found


@pytest.mark.parametrize("settings", [{}, {"block_movies": 7}, {"block_movies": 7, "tile_likes": 300}],
                         ids=["one tile", "tiles", "tiles cut by users"])
def test_matches_sets_of_fans(spark, settings):
    """User 0 likes every movie, and movie 1 is liked by every user."""
    draw = random.Random(2)
    likes = {(0, m) for m in range(1, 41)} | {(u, 1) for u in range(120)}
    likes |= {(u, draw.randint(1, 40)) for u in range(120) for _ in range(draw.randint(0, 12))}
    catalog = spark.createDataFrame([(m, f"m{m}") for m in range(1, 45) if m != 13], CATALOG)
    found = movies_liked_together(spark.createDataFrame(sorted(likes), LIKED).repartition(3), catalog, 5, **settings)
    assert set(map(tuple, found.collect())) == plain_top([like for like in likes if like[1] != 13], 5)


def test_one_users_likes_are_spread_over_tiles(spark):
    """No task gets more rows of a user than two blocks of movies hold."""
    likes = spark.createDataFrame([(1, m) for m in range(400)] + [(2, 5)], LIKED)
    catalog = spark.createDataFrame([(m, "t") for m in range(400)], CATALOG)
    found = movies_liked_together(likes, catalog, 20, block_movies=50)
    assert found.count() == 400 * 20
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(low" in plan and "CartesianProduct" not in plan


def test_likes_go_only_to_tiles_that_need_them(spark):
    """However many blocks there are, two likes meet in one tile, and a single like in none."""
    likes = spark.createDataFrame([(1, 0, 3), (1, 90, 4), (2, 5, 0), (3, 7, 1), (3, 7, 2)], "user_id long, block int, number int")
    found = {(r.low, r.high, tuple(sorted(r.left)), tuple(sorted(r.right))) for r in _likes_of_tiles(likes, 1).collect()}
    assert found == {(0, 90, (3,), (4,)), (7, 7, (1, 2), (1, 2))}


def test_no_likes_give_no_rows(spark):
    assert movies_liked_together(spark.createDataFrame([], LIKED), spark.createDataFrame([(1, "a")], CATALOG)).count() == 0
