"""Movies that share their fans: the product of the like matrix with itself, by tiles.

Joining likes to likes on the user would give m * m rows for a user with m
likes.  Instead movies are dealt into blocks, and one task counts the common
fans of one pair of blocks: it takes the users who liked movies of both and adds
every pair of movies up in one table of bounded size, however many users there are.
Tiles with very many likes are cut by users too, and their counts are summed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelens.session import materialize

# The counting code travels with each task, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Movies of one block: a task's table has this number squared of 4-byte counts.
BLOCK_MOVIES = 2048
# Likes that one task takes; they pass through in small batches.
TILE_LIKES = 100_000_000
# Pairs of movies that one numpy call adds up.
PAIRS_AT_ONCE = 1 << 22
# A user with more pairs than this in a tile is counted by a matrix product, with so many others at once.
DENSE_PAIRS, DENSE_ROWS = 10_000, 1024
# Tasks that share the tiles.
MOST_TASKS = 1000
# Pruned scores this close to the last place are kept, as rounding may change their order.
MARGIN = 1e-9
SCORE_DIGITS = 10

# Rows that a task hands back at once.
ROWS_AT_ONCE = 100_000

COUNTS = "low int, high int, i int, j int, n_users long"
COUNT_NAMES = [field.split()[0] for field in COUNTS.split(", ")]


def _add_pairs(counts: np.ndarray, left: pa.ListArray, right: pa.ListArray) -> None:
    """Count every pair of a number in a row's left list and one in its right list."""
    left_sizes, right_sizes = (pc.list_value_length(side).to_numpy().astype(np.int64) for side in (left, right))
    many = left_sizes * right_sizes > DENSE_PAIRS
    for rows in np.array_split(np.flatnonzero(many), -(-int(many.sum()) // DENSE_ROWS)) if many.any() else ():
        marks = []
        for side, sizes in ((left, left_sizes), (right, right_sizes)):
            marks.append(np.zeros((len(rows), len(counts)), np.float32))
            np.add.at(marks[-1], (np.repeat(np.arange(len(rows)), sizes[rows]), side.take(pa.array(rows)).flatten().to_numpy()), 1)
        counts += (marks[0].T @ marks[1]).astype(np.int32)
    few = pa.array(~many)
    numbers, others = (side.filter(few).flatten().to_numpy().astype(np.int64) for side in (left, right))
    left_sizes, right_sizes = left_sizes[~many], right_sizes[~many]
    partners = np.repeat(right_sizes, left_sizes)
    first = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)
    done = np.concatenate(([0], np.cumsum(partners)))
    start = 0
    while start < len(numbers):
        stop = max(start + 1, int(np.searchsorted(done, done[start] + PAIRS_AT_ONCE, side="right")) - 1)
        part = partners[start:stop]
        pairs = np.repeat(numbers[start:stop] * counts.shape[1], part)
        pairs += others[np.arange(len(pairs)) - np.repeat(done[start:stop] - done[start] - first[start:stop], part)]
        np.add.at(counts.reshape(-1), pairs, 1)
        start = stop


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Which scores are among the ``k`` highest of their row."""
    if scores.shape[1] <= k:
        return scores > 0
    last = np.partition(scores, -k, axis=1)[:, -k]
    return (scores > 0) & (scores >= last[:, None] - MARGIN)


def _tile_counter(size: int, k: int | None) -> Callable:
    """Task body: the common fans of one tile's movies.  ``k`` keeps only pairs that may be among the
    best ``k`` of either movie; that takes a whole tile, which holds all fans of its movies."""

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = (part.as_py() for part in key[:2])
        counts, fans = np.zeros((size, size), np.int32), np.ones((2, size))
        for batch in batches:
            of_movies = batch["of_movies"]
            for row in np.flatnonzero(of_movies.to_numpy(zero_copy_only=False)).tolist():
                for side, lists in enumerate((batch["left"], batch["right"])):
                    if lists[row].is_valid:
                        fans[side, :len(lists[row])] = lists[row].values.to_numpy()
            likes = batch.filter(pc.invert(of_movies))
            _add_pairs(counts, likes["left"], likes["right"])
        if low == high:
            np.fill_diagonal(counts, 0)
        if k is None:
            wanted = counts > 0
        else:
            left, right = 1 / np.sqrt(fans)
            scores = counts * left[:, None] * right
            wanted = _best(scores, k) | _best(scores.T, k).T
        i, j = np.nonzero(np.triu(wanted) if low == high else wanted)
        for at in range(0, len(i), ROWS_AT_ONCE):
            a, b = i[at:at + ROWS_AT_ONCE], j[at:at + ROWS_AT_ONCE]
            columns = [np.full(len(a), low), np.full(len(a), high), a, b]
            yield pa.record_batch([*(pa.array(c, pa.int32()) for c in columns), pa.array(counts[a, b], pa.int64())], COUNT_NAMES)

    return count


def _likes_of_tiles(likes: DataFrame, slices: int) -> DataFrame:
    """What each user liked in the two blocks of a tile.  Users matter only to tiles of blocks that
    both hold a movie they liked, so their likes go to no others."""
    lists = likes.select("user_id", "block", "number").repartition("user_id").groupBy("user_id", "block").agg(F.collect_list("number").alias("numbers"))
    left = lists.select("user_id", F.col("block").alias("low"), F.col("numbers").alias("left"))
    right = lists.select("user_id", F.col("block").alias("high"), F.col("numbers").alias("right"))
    pairs = left.join(right, "user_id").where((F.col("low") < F.col("high")) | (F.col("low") == F.col("high")) & (F.size("left") > 1))
    return pairs.select("low", "high", F.pmod(F.xxhash64("user_id"), F.lit(slices)).cast("int").alias("slice"),
                        F.lit(False).alias("of_movies"), "left", "right")


def _fans_of_tiles(numbered: DataFrame, blocks: int) -> DataFrame:
    """For each tile the fans of its movies, in order of their numbers, as rows beside those of users."""
    fans = F.transform(F.array_sort(F.collect_list(F.struct("number", "fans"))), lambda movie: movie["fans"].cast("int"))
    sides = numbered.groupBy("block").agg(fans.alias("fans")).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return sides.select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), F.lit(0).alias("slice"),
                        F.lit(True).alias("of_movies"), F.when(F.col("block") <= F.col("other"), F.col("fans")).alias("left"),
                        F.when(F.col("block") >= F.col("other"), F.col("fans")).alias("right"))


def movies_liked_together(liked: DataFrame, catalog: DataFrame, k: int = 20, *, block_movies: int = BLOCK_MOVIES,
                          tile_likes: int = TILE_LIKES) -> DataFrame:
    """movie_id, rank, other_id, other_title, n_users, score: for each catalog movie the ``k`` others
    that most share its fans.

    ``liked`` holds one row per user and liked movie.  ``score`` is the number of
    common fans over the root of both movies' fans, to 10 decimals, ties to the
    lower other_id.  Movies without a common fan don't meet.
    """
    likes = materialize(liked.select("user_id", "movie_id").join(
        catalog.select("movie_id").distinct(), "movie_id", "left_semi"), "likes")
    fans = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans"))
    fans = materialize(fans, "movie_fans")
    blocks = max(1, math.ceil(fans.count() / block_movies))
    place = F.row_number().over(Window.partitionBy("block").orderBy("movie_id")) - 1
    numbered = materialize(fans.withColumn("block", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int"))
                           .withColumn("number", place), "numbered_movies")
    # Hashing deals blocks that differ in size a little.
    size = (numbered.agg(F.max("number")).first()[0] or 0) + 1
    # All likes could be of movies in one block, and one task would get them.
    in_block = numbered.groupBy("block").agg(F.sum("fans").alias("likes")).agg(F.max("likes")).first()[0] or 0
    slices = max(1, math.ceil(2 * in_block / tile_likes))
    tiles = _likes_of_tiles(likes.join(numbered.select("movie_id", "block", "number"), "movie_id"), slices)
    if slices == 1:
        tiles = tiles.unionByName(_fans_of_tiles(numbered, blocks))
    tile = ["low", "high", "slice"]
    counter = _tile_counter(size, k if slices == 1 else None)
    tasks = min(MOST_TASKS, blocks * (blocks + 1) // 2 * slices)
    counts = tiles.repartition(tasks, *tile).groupBy(*tile).applyInArrow(counter, COUNTS)
    if slices > 1:
        counts = counts.groupBy("low", "high", "i", "j").agg(F.sum("n_users").alias("n_users"))

    def side(block: str, number: str, name: str) -> DataFrame:
        return numbered.select(F.col("block").alias(block), F.col("number").alias(number),
                               F.col("movie_id").alias(name), F.col("fans").alias(f"{name}_fans"))

    pairs = counts.join(side("low", "i", "a"), ["low", "i"]).join(side("high", "j", "b"), ["high", "j"])
    score = F.round(F.col("n_users") / F.sqrt(F.col("a_fans").cast("double") * F.col("b_fans")), SCORE_DIGITS)
    both = pairs.withColumn("score", score).select("n_users", "score", F.explode(F.array(
        F.struct(F.col("a").alias("movie_id"), F.col("b").alias("other_id")),
        F.struct(F.col("b").alias("movie_id"), F.col("a").alias("other_id")))).alias("m")).select("m.*", "n_users", "score")
    order = Window.partitionBy("movie_id").orderBy(F.desc("score"), F.asc("other_id"))
    top = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    titles = catalog.select(F.col("movie_id").alias("other_id"), F.col("title").alias("other_title"))
    return top.join(titles, "other_id").select("movie_id", "rank", "other_id", "other_title", "n_users", "score")
