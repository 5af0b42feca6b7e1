"""Exact search for the vectors with the highest inner products, in metric trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelens.session import materialize

#: Vectors of one tree, and queries that search it in one task.
TREE_ROWS = 1 << 14
QUERY_ROWS = 1 << 14
#: Vectors of a leaf page and pages under an inner one, about.
PAGE_ROWS = 64
PAGE_NODES = 16
#: Queries that search a tree side by side.
BATCH_QUERIES = 1024
SEED = 5
QUERY_EVERY = 50
TOP = 5


class MetricTree:
    """An M-tree: leaf pages hold vectors, inner pages hold pages.  Every page has a centre and a
    radius that covers all vectors below it; every page and vector knows its distance from the
    centre of the page above.

    One more coordinate gives all vectors the same length, so that the nearest
    vectors (by Euclidean distance) are those with the highest inner products.
    Pages are numbered from the root down, those under one page next to each other.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.square = squares.max()
        lifted = np.column_stack((vectors, np.sqrt(self.square - squares)))
        draw = np.random.default_rng(SEED)
        levels, below = [], lifted  # from the leaves up: centres, and page and distance of each row below
        while not levels or len(below) > 1:
            size = PAGE_NODES if levels else PAGE_ROWS
            centres = below[np.sort(draw.choice(len(below), -(-len(below) // size), replace=False))]
            page, apart = self._nearest(below, centres)
            used, page = np.unique(page, return_inverse=True)
            levels.append((centres[used], page, apart))
            below = centres[used]
        place, first, pages = np.zeros(1, np.int64), 0, []  # place of each page in its level, from the root down
        above = np.zeros(1)
        for centres, page, apart in reversed(levels):
            order = np.lexsort((apart, place[page]))
            starts = np.searchsorted(place[page][order], np.arange(len(centres) + 1))
            pages.append((centres[np.argsort(place)], above, starts, first))
            first += len(centres)
            place = np.argsort(order)
            above = apart[order]
        self.ids, self.vectors, self.apart, lifted = ids[order], vectors[order], above, lifted[order]
        self.leaves = first - len(pages[-1][0])
        self.centres = np.concatenate([centres for centres, *_ in pages])
        self.from_above = np.concatenate([above for _, above, *_ in pages])
        # Rows of a leaf are vectors, those of an inner page are pages of the next level.
        shift = [at + len(centres) for centres, _, _, at in pages[:-1]] + [0]
        self.starts = np.concatenate([starts[:-1] + n for (_, _, starts, _), n in zip(pages, shift)])
        self.stops = np.concatenate([starts[1:] + n for (_, _, starts, _), n in zip(pages, shift)])
        self.radii = np.zeros(first)
        bounds = np.arange(len(ids) + 1)
        for centres, _, starts, at in reversed(pages):
            bounds = bounds[starts]  # first vector below each page
            apart = np.linalg.norm(lifted - np.repeat(centres, np.diff(bounds), axis=0), axis=1)
            self.radii[at:at + len(centres)] = np.maximum.reduceat(apart, bounds[:-1])
        self.measured = 0  # distances between queries and centres computed so far

    @staticmethod
    def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        squares = np.einsum("ij,ij->i", rows, rows)[:, None] + np.einsum("ij,ij->i", centres, centres) - 2 * rows @ centres.T
        return np.sqrt(np.maximum(squares, 0))

    def _nearest(self, rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        page, apart = np.zeros(len(rows), np.int64), np.zeros(len(rows))
        for at in range(0, len(rows), 4096):
            found = self._distances(rows[at:at + 4096], centres)
            page[at:at + 4096], apart[at:at + 4096] = found.argmin(axis=1), found.min(axis=1)
        return page, apart

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the best ``k`` vectors for each query (score ``-inf`` if
        there are fewer), without those that have the query's own id.

        Every query opens the page that can hold the nearest vector of all pages it has
        met, and ends when no page can beat its k-th best.  The distance to a page or vector
        is computed only if the stored distances leave it a chance.
        """
        best = np.full((len(queries), k), -np.inf)
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        for at in range(0, len(queries), BATCH_QUERIES):
            part = slice(at, at + BATCH_QUERIES)
            self._search(ids[part], queries[part], best[part], best_ids[part])
        return best_ids, best

    def _search(self, ids: np.ndarray, queries: np.ndarray, best: np.ndarray, best_ids: np.ndarray) -> None:
        squares = np.einsum("ij,ij->i", queries, queries)
        lifted = np.column_stack((queries, np.zeros(len(queries))))
        slack = 1e-6 * (1 + np.sqrt(self.square) + np.sqrt(squares))
        reach = np.full(len(queries), np.inf)  # distance of the k-th best so far, and slack
        away = np.full((len(queries), len(self.centres)), np.inf)
        least = away.copy()  # nearest that a vector in the page can be; infinite if not met, or done
        away[:, 0], least[:, 0] = self._distances(lifted, self.centres[:1])[:, 0], 0
        while True:
            page = least.argmin(axis=1)
            nearest = least.min(axis=1)
            wanted = page[(nearest <= reach) & (nearest < np.inf)]
            if not len(wanted):
                return
            for at in np.unique(wanted):
                # Queries that know k vectors join in if the page still has a chance: one call serves many.
                group = np.flatnonzero((least[:, at] < np.inf) & (least[:, at] <= reach) & ((page == at) | (reach < np.inf)))
                least[group, at] = np.inf
                if at < self.leaves:
                    self._open(at, group, lifted, reach, away, least)
                    continue
                changed = self._compare(at, group, ids, queries, reach, away, best, best_ids)
                reach[changed] = np.sqrt(np.maximum(squares[changed] + self.square - 2 * best[changed, -1], 0)) + slack[changed]

    def _open(self, at: int, group: np.ndarray, lifted: np.ndarray, reach: np.ndarray, away: np.ndarray, least: np.ndarray) -> None:
        """Meet the pages under an inner page."""
        pages = np.arange(self.starts[at], self.stops[at])
        # By the triangle inequality, before any new distance is known.
        chance = np.abs(away[group, at, None] - self.from_above[pages]) - self.radii[pages] <= reach[group, None]
        pages, chance = pages[chance.any(axis=0)], chance[:, chance.any(axis=0)]
        found = self._distances(lifted[group], self.centres[pages])
        self.measured += found.size
        away[group[:, None], pages] = found
        least[group[:, None], pages] = np.where(chance, np.maximum(found - self.radii[pages], 0), np.inf)

    def _compare(self, at: int, group: np.ndarray, ids: np.ndarray, queries: np.ndarray, reach: np.ndarray, away: np.ndarray,
                 best: np.ndarray, best_ids: np.ndarray) -> np.ndarray:
        """Score the vectors of a leaf; returns the queries whose best have changed."""
        apart = self.apart[self.starts[at]:self.stops[at]]
        if not len(group):
            return group
        low = self.starts[at] + np.searchsorted(apart, (away[group, at] - reach[group]).min())
        high = self.starts[at] + np.searchsorted(apart, (away[group, at] + reach[group]).max(), side="right")
        if high <= low:
            return group[:0]
        scores = queries[group] @ self.vectors[low:high].T
        scores[ids[group][:, None] == self.ids[low:high]] = -np.inf
        better = (scores >= best[group, -1:]).any(axis=1)
        rows = group[better]
        scores = np.column_stack((best[rows], scores[better]))
        names = np.column_stack((best_ids[rows], np.broadcast_to(self.ids[low:high], (len(rows), high - low))))
        names = np.where(np.isneginf(scores), np.iinfo(np.int64).max, names)
        top = np.lexsort((names, -scores), axis=1)[:, :best.shape[1]]
        best[rows], best_ids[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
        return rows


def whole_vector(vector: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` for every component; null unless all are finite numbers."""
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))) & ~F.isnan(x))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_inner_products(items: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """For each query the ``k`` items with the highest inner products: ``(query_id, rank,
    vec_id, score)``, ties to the smaller id.

    Both tables have ``vec_id`` and ``vector`` (doubles that hold whole numbers).  Rows
    with a null id or vector have no part; an item with the query's id is passed over;
    vectors of different lengths aren't compared.  Rows that repeat a query give one
    answer; repeated items each take a rank.  Scores are exact below 2**53.
    """
    items = materialize(items.where("vec_id is not null and vector is not null").select("vec_id", "vector"), "vectors")
    queries = materialize(queries.where("vec_id is not null and vector is not null").dropDuplicates(["vec_id"]).select("vec_id", "vector"), "queries")
    trees, blocks = (-(-max(side.count(), 1) // rows) for side, rows in ((items, TREE_ROWS), (queries, QUERY_ROWS)))
    size, own = F.size("vector").alias("size"), F.xxhash64("vec_id", F.lit(SEED))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    items = items.select(size, F.pmod(own, F.lit(trees)).cast("int").alias("tree"), every(blocks, "block"), "vec_id", "vector")
    queries = queries.select(size, F.pmod(own, F.lit(blocks)).cast("int").alias("block"), every(trees, "tree"), "vec_id", "vector")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        vectors = table["vector"].combine_chunks().flatten().to_numpy()
        return table["vec_id"].to_numpy().astype(np.int64), vectors.reshape(table.num_rows, -1)

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)}
        if held.num_rows and asked.num_rows:
            ids, vectors = matrix(asked)
            best_ids, best = MetricTree(*matrix(held)).search(ids, vectors, k)
            real = ~np.isneginf(best)
            found = {"query_id": np.repeat(ids, real.sum(axis=1)), "vec_id": best_ids[real], "score": best[real].astype(np.int64)}
        return pa.table(found)

    parts = items.groupBy("size", "tree", "block").cogroup(queries.groupBy("size", "tree", "block")) \
        .applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return parts.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def most_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every fiftieth vector, by inner product of whole numbers."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", whole_vector("embedding").alias("vector"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
