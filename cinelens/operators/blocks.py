"""Blocked top-k scoring of query rows against item rows.

Ranking every item for every query (nearest users, factor-model top-k,
movie-to-movie neighbours) is a product of two tables.  Instead of a cross
join, both sides are hashed into blocks: query rows are copied to every item
block and item rows to every query block, and one ``cogroup`` task scores a
(query block, item block) pair with vectorised numpy.  Each task emits only
its local top-k per query, so the pairs themselves never become Spark rows.
A final window keeps the global top-k from at most ``item_blocks * k``
candidates per query.

Unless the caller fixes them, block counts come from the row counts of the
two sides: each side is first written once to the shared folder (which also
cuts its lineage, so an expensive upstream plan runs once) and counted, and
gets one block per ``rows_per_block`` rows.  A group therefore holds a
bounded number of rows however large the inputs grow, and inside a task the
queries are scored in chunks sized to a fixed score-matrix budget.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The scoring kernels travel with each task by value, so executors need only
# numpy and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATE_SCHEMA = "qid bigint, iid bigint, score double"
# Rows per block of each side when block counts are derived from the data.
QUERY_ROWS_PER_BLOCK = 5_000
ITEM_ROWS_PER_BLOCK = 25_000
# Every item is copied to every query block, and every query to every item block.  Rows of short
# vectors take little memory, so once there are SPREAD query blocks, these grow instead.
SHORT_VECTORS = {"query_rows_per_block": 200_000, "item_rows_per_block": 400_000}
SPREAD = 48
# Largest score matrix (queries x items) one task holds at a time.
SCORE_BUDGET = 4_000_000
# Items scored together where longer vectors go first.
STRIP_ITEMS = 1024
# Items around one centre where cosines are bounded by angles, and centres visited before the
# best items so far are sorted out again.
CENTRE_ITEMS, CENTRES_AT_ONCE = 256, 32
# Queries and items whose cosines are computed at once.
CACHED_QUERIES, CACHED_ITEMS = 1024, 512


def round_half_up(values: np.ndarray, digits: int) -> np.ndarray:
    """Round to ``digits`` decimals, halves away from zero (as SQL ``round``)."""
    factor = 10.0**digits
    return np.sign(values) * np.floor(np.abs(values) * factor + 0.5) / factor


class DotScorer:
    """Dot product of two float-array columns (latent factors)."""

    def __init__(self, query_col: str = "features", item_col: str = "features"):
        self.query_col = query_col
        self.item_col = item_col

    def prepare(self, items: pd.DataFrame):
        return np.stack(items[self.item_col].to_numpy()).astype(np.float64)

    def score(self, queries: pd.DataFrame, prepared) -> np.ndarray:
        q = np.stack(queries[self.query_col].to_numpy()).astype(np.float64)
        return q @ prepared.T

    def lengths(self, queries: pd.DataFrame, items: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Lengths of both sides' vectors; no score exceeds the product of two of them."""
        sides = (queries[self.query_col], items[self.item_col])
        return tuple(np.linalg.norm(np.stack(side.to_numpy()).astype(np.float64), axis=1) for side in sides)


def _flatten(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Row positions and concatenated values of a column of arrays."""
    arrays = [np.asarray(v) for v in lists]
    lengths = np.fromiter((len(a) for a in arrays), dtype=np.int64, count=len(arrays))
    rows = np.repeat(np.arange(len(arrays)), lengths)
    values = np.concatenate(arrays) if len(arrays) and lengths.sum() else np.array([])
    return rows, values


class VectorCosineScorer:
    """Cosine of sparse vectors with signed values, given as parallel key and value
    arrays; a missing key counts 0, and a vector of zeros has no score."""

    def __init__(self, keys_col: str = "keys", values_col: str = "values"):
        self.keys_col = keys_col
        self.values_col = values_col

    def _unit_rows(self, frame: pd.DataFrame, vocab: pd.Index) -> np.ndarray:
        """Vectors over the known keys, divided by their length over all keys."""
        rows, keys = _flatten(frame[self.keys_col])
        values = _flatten(frame[self.values_col])[1].astype(np.float64)
        norms = np.sqrt(np.bincount(rows, values * values, minlength=len(frame)))
        codes = vocab.get_indexer(keys)
        known = codes >= 0
        matrix = np.zeros((len(frame), len(vocab)), dtype=np.float64)
        matrix[rows[known], codes[known]] = values[known]
        return matrix / np.where(norms > 0, norms, np.nan)[:, None]

    def prepare(self, items: pd.DataFrame):
        vocab = pd.Index(np.unique(_flatten(items[self.keys_col])[1]))
        return self._unit_rows(items, vocab).T, vocab

    def score(self, queries: pd.DataFrame, prepared) -> np.ndarray:
        items, vocab = prepared
        return self._unit_rows(queries, vocab) @ items


class CountCosineScorer:
    """Cosine of sparse count vectors given as parallel key and value arrays.

    The score is ``dot / (sqrt(sum a^2) * sqrt(sum b^2))``, the same floating
    point steps as the SQL form, so results agree bit for bit.  Keys are
    indexed per group (no global vocabulary is needed).
    """

    def __init__(self, keys_col: str = "keys", values_col: str = "counts"):
        self.keys_col = keys_col
        self.values_col = values_col

    def _dense(self, frame: pd.DataFrame, vocab: pd.Index | None):
        rows, keys = _flatten(frame[self.keys_col])
        _, counts = _flatten(frame[self.values_col])
        counts = counts.astype(np.float64)
        if vocab is None:
            codes, uniques = pd.factorize(keys)
            vocab = pd.Index(uniques)
        else:
            codes = vocab.get_indexer(keys)
        norm2 = np.zeros(len(frame), dtype=np.float64)
        np.add.at(norm2, rows, counts * counts)
        matrix = np.zeros((len(frame), max(1, len(vocab))), dtype=np.float64)
        known = codes >= 0
        np.add.at(matrix, (rows[known], codes[known]), counts[known])
        return matrix, np.sqrt(norm2), vocab

    def vectors(self, queries: pd.DataFrame, items: pd.DataFrame) -> list[np.ndarray]:
        """Counts and lengths of both sides, over the items' keys."""
        counts, lengths, vocab = self._dense(items, None)
        return [*self._dense(queries, vocab)[:2], counts, lengths]

    def prepare(self, items: pd.DataFrame):
        return self._dense(items, None)

    def score(self, queries: pd.DataFrame, prepared) -> np.ndarray:
        matrix, item_norms, vocab = prepared
        q, q_norms, _ = self._dense(queries, vocab)
        dot = q @ matrix.T
        denom = q_norms[:, None] * item_norms[None, :]
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(denom > 0, dot / denom, np.nan)


def _postings(lists, n_items: int):
    """Token -> sorted item positions, plus each item's list size."""
    index: dict[str, list[int]] = {}
    sizes = np.zeros(n_items, dtype=np.float64)
    for pos, tokens in enumerate(lists):
        tokens = list(tokens)
        sizes[pos] = len(tokens)
        for token in tokens:
            index.setdefault(token, []).append(pos)
    return {t: np.asarray(p, dtype=np.int64) for t, p in index.items()}, sizes


def _intersections(query_lists, postings, n_items: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared-token counts (queries x items) and the query list sizes."""
    n_q = len(query_lists)
    rows, cols = [], []
    sizes = np.zeros(n_q, dtype=np.float64)
    for qi, tokens in enumerate(query_lists):
        tokens = list(tokens)
        sizes[qi] = len(tokens)
        for token in tokens:
            hit = postings.get(token)
            if hit is not None:
                rows.append(np.full(len(hit), qi, dtype=np.int64))
                cols.append(hit)
    if not rows:
        return np.zeros((n_q, n_items)), sizes
    flat = np.concatenate(rows) * n_items + np.concatenate(cols)
    counts = np.bincount(flat, minlength=n_q * n_items).astype(np.float64)
    return counts.reshape(n_q, n_items), sizes


class ContentScorer:
    """Combined movie content score: Jaccard of genres, directors and writers
    plus the cosine of tag vectors; a component with no value adds 0."""

    list_cols = ("genres", "directors", "writers")

    def prepare(self, items: pd.DataFrame):
        n = len(items)
        lists = {c: _postings(items[c], n) for c in self.list_cols}
        tag_vocab: dict[int, int] = {}
        for ids in items["tag_ids"]:
            for t in ids:
                tag_vocab.setdefault(int(t), len(tag_vocab))
        tags = np.zeros((n, max(1, len(tag_vocab))), dtype=np.float64)
        for row, (ids, rel) in enumerate(zip(items["tag_ids"], items["relevances"])):
            for t, r in zip(ids, rel):
                tags[row, tag_vocab[int(t)]] = float(r)
        norms = items["tag_norm"].to_numpy(dtype=np.float64)
        return lists, tag_vocab, tags, norms

    def score(self, queries: pd.DataFrame, prepared) -> np.ndarray:
        lists, tag_vocab, tags, norms = prepared
        n_items = tags.shape[0]
        total = np.zeros((len(queries), n_items), dtype=np.float64)
        for col in self.list_cols:
            postings, item_sizes = lists[col]
            shared, q_sizes = _intersections(queries[col], postings, n_items)
            union = q_sizes[:, None] + item_sizes[None, :] - shared
            with np.errstate(divide="ignore", invalid="ignore"):
                total += np.where(union > 0, shared / union, 0.0)
        q = np.zeros((len(queries), tags.shape[1]), dtype=np.float64)
        for row, (ids, rel) in enumerate(zip(queries["tag_ids"], queries["relevances"])):
            for t, r in zip(ids, rel):
                col = tag_vocab.get(int(t))
                if col is not None:
                    q[row, col] = float(r)
        dot = q @ tags.T
        denom = queries["tag_norm"].to_numpy(dtype=np.float64)[:, None] * norms[None, :]
        with np.errstate(divide="ignore", invalid="ignore"):
            total += np.where(denom > 0, dot / denom, 0.0)
        return total


def best_columns(keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest keys, highest first, ties to the lower
    column; ``-inf`` never counts.  Only keys that reach the ``k``-th place are sorted."""
    reached = keys > -np.inf
    if k < keys.shape[1]:
        reached &= keys >= np.partition(keys, -k, axis=1)[:, -k][:, None]
    rows, cols = np.nonzero(reached)
    order = np.lexsort((cols, -keys[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[first], cols[first]


@dataclass
class _GroupScorer:
    scorer: object
    k: int
    digits: int | None
    exclude_self: bool
    chunk: int
    has_left_out: bool = False

    def __call__(self, queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"qid": pd.Series(dtype="int64"), "iid": pd.Series(dtype="int64"),
                              "score": pd.Series(dtype="float64")})
        left_out = None
        if self.has_left_out:
            is_pair = queries["left_out"].notna()
            left_out = queries.loc[is_pair, ["qid", "left_out"]].astype(np.int64)
            queries = queries[~is_pair]
        if queries.empty or items.empty:
            return empty
        items = items.sort_values("iid", kind="stable").reset_index(drop=True)
        iids = items["iid"].to_numpy(dtype=np.int64)
        # Items repeated under one id are scored separately, then reduced to
        # their best score so each id counts once in the local top-k.
        starts = np.flatnonzero(np.r_[True, iids[1:] != iids[:-1]])
        unique_iids = iids[starts]
        if self.digits is None and hasattr(self.scorer, "lengths") and len(starts) == len(iids):
            return self._by_length(queries, items, left_out)
        if self.digits is not None and left_out is None and hasattr(self.scorer, "vectors") and len(starts) == len(iids):
            return self._by_angle(queries, items)
        prepared = self.scorer.prepare(items)
        chunk = max(1, min(self.chunk, SCORE_BUDGET // max(1, len(iids))))
        out = []
        for begin in range(0, len(queries), chunk):
            part = queries.iloc[begin:begin + chunk]
            scores = self.scorer.score(part, prepared)
            if len(starts) != len(iids):
                filled = np.where(np.isnan(scores), -np.inf, scores)
                scores = np.maximum.reduceat(filled, starts, axis=1)
                scores[np.isneginf(scores)] = np.nan
            qids = part["qid"].to_numpy(dtype=np.int64)
            if self.exclude_self:
                scores[qids[:, None] == unique_iids[None, :]] = np.nan
            if left_out is not None:
                self._leave_out(scores, qids, unique_iids, left_out)
            keys = scores if self.digits is None else round_half_up(scores, self.digits)
            keys = np.where(np.isnan(keys), -np.inf, keys)
            rows, cols = best_columns(keys, self.k)
            chosen = scores[rows, cols]
            keep = ~np.isnan(chosen)
            out.append(pd.DataFrame({"qid": qids[rows][keep], "iid": unique_iids[cols][keep],
                                     "score": chosen[keep]}))
        return pd.concat(out, ignore_index=True) if out else empty

    def _by_length(self, queries: pd.DataFrame, items: pd.DataFrame, left_out: pd.DataFrame | None) -> pd.DataFrame:
        """The same rows, for scores that two vectors' lengths bound.  Items are scored in strips, the
        longest first; a query is done once no item left is long enough for its ``k`` best."""
        query_lengths, item_lengths = self.scorer.lengths(queries, items)
        order = np.argsort(-item_lengths, kind="stable")
        qids = queries["qid"].to_numpy(dtype=np.int64)
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]  # query row, item id, score
        last = np.full(len(queries), -np.inf)  # score of each query's k-th item so far
        for begin in range(0, len(order), STRIP_ITEMS):
            reach = query_lengths * item_lengths[order[begin]]
            open_ = np.flatnonzero(reach * (1 + 1e-9) + 1e-12 >= last)
            if not len(open_):
                break
            strip = items.iloc[np.sort(order[begin:begin + STRIP_ITEMS])]  # by id, for ties
            iids, prepared = strip["iid"].to_numpy(dtype=np.int64), self.scorer.prepare(strip)
            for part in np.array_split(open_, -(-len(open_) * len(strip) // SCORE_BUDGET)):
                scores = self.scorer.score(queries.iloc[part], prepared)
                if self.exclude_self:
                    scores[qids[part, None] == iids[None, :]] = np.nan
                if left_out is not None:
                    self._leave_out(scores, qids[part], iids, left_out)
                rows, cols = best_columns(np.where(np.isnan(scores), -np.inf, scores), self.k)
                found = [np.concatenate(pair) for pair in zip(found, (part[rows], iids[cols], scores[rows, cols]))]
            row, iid, score = found
            best = np.lexsort((iid, -score, row))
            place = np.arange(len(best)) - np.searchsorted(row[best], row[best])
            last[row[best][place == self.k - 1]] = score[best][place == self.k - 1]
            found = [column[best][place < self.k] for column in found]
        return pd.DataFrame({"qid": qids[found[0]], "iid": found[1], "score": found[2]})

    def _by_angle(self, queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        """The same rows, for cosines.  Each item belongs to the nearest of some centres; a query skips
        all items of a centre that is too far off for any of them to be among its ``k`` best."""
        asked, asked_lengths, known, lengths = self.scorer.vectors(queries, items)
        real, asks = np.flatnonzero(lengths > 0), np.flatnonzero(asked_lengths > 0)
        asked, asked_lengths, known, lengths = asked[asks], asked_lengths[asks], known[real], lengths[real]
        qids, iids = queries["qid"].to_numpy(dtype=np.int64)[asks], items["iid"].to_numpy(dtype=np.int64)[real]
        # Single precision finds the candidates, whose scores are then computed in full.
        asked_units, units = ((rows / size[:, None]).astype(np.float32) for rows, size in ((asked, asked_lengths), (known, lengths)))
        centres = units[::CENTRE_ITEMS]
        nearest, radius = np.zeros(len(units), np.int64), np.zeros(len(centres))
        step = max(1, SCORE_BUDGET // max(1, len(centres)))
        for at in range(0, len(units), step):
            cosines = units[at:at + step] @ centres.T
            nearest[at:at + step] = own = cosines.argmax(axis=1)
            np.maximum.at(radius, own, np.arccos(np.minimum(cosines[np.arange(len(own)), own], 1)))
        members = np.argsort(nearest, kind="stable")
        units, bounds = units[members], np.searchsorted(nearest[members], np.arange(len(centres) + 1))
        slack = np.float32(10.0**-self.digits + 1e-5)  # rounding of scores, and of single precision

        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        # Few queries at a time, so that their scores stay in the processor's cache.
        for at in range(0, len(asked) if len(units) else 0, CACHED_QUERIES):
            part = slice(at, at + CACHED_QUERIES)
            ours = asked_units[part]
            angles = np.arccos(np.clip(ours @ centres.T, -1, 1))
            reach = np.cos(np.maximum(angles - radius - 2e-3, 0)).T + slack
            last = self._least(ours, units, bounds, angles.argmin(axis=1))
            found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0)]  # query, item, rounded score, score
            for begin in range(0, len(centres), CENTRES_AT_ONCE):
                hits = []
                for centre in range(begin, min(begin + CENTRES_AT_ONCE, len(centres))):
                    rows = np.flatnonzero(reach[centre] >= last)
                    for first in range(bounds[centre], bounds[centre + 1] if len(rows) else 0, CACHED_ITEMS):
                        near = units[first:min(first + CACHED_ITEMS, bounds[centre + 1])]
                        scores = near @ ours[rows].T
                        some = np.flatnonzero(scores.max(axis=0) >= last[rows] - slack)
                        item, row = np.nonzero(scores[:, some] >= last[rows[some]] - slack)
                        hits.append((rows[some[row]], members[first + item]))
                if not sum(len(row) for row, _ in hits):
                    continue
                row, item = map(np.concatenate, zip(*hits))
                if self.exclude_self:
                    others = qids[part][row] != iids[item]
                    row, item = row[others], item[others]
                scores = np.einsum("ij,ij->i", asked[part][row], known[item]) / (asked_lengths[part][row] * lengths[item])
                found = [np.concatenate(pair) for pair in zip(found, (row, item, round_half_up(scores, self.digits), scores))]
                row, item, key, _ = found
                best = np.lexsort((item, -key, row))  # items are in order of their ids
                place = np.arange(len(best)) - np.searchsorted(row[best], row[best])
                full = best[place == self.k - 1]
                last[row[full]] = np.maximum(last[row[full]], key[full])
                found = [column[best][place < self.k] for column in found]
            out = [np.concatenate(pair) for pair in zip(out, (qids[part][found[0]], iids[found[1]], found[3]))]
        return pd.DataFrame(dict(zip(("qid", "iid", "score"), out)))

    def _least(self, asked: np.ndarray, units: np.ndarray, bounds: np.ndarray, first: np.ndarray) -> np.ndarray:
        """What each query's ``k``-th best cosine reaches at least, from the items of its ``first`` centre."""
        least = np.full(len(asked), -np.inf, np.float32)
        k = self.k + self.exclude_self  # the query itself may be one of the items
        for centre in np.unique(first):
            near = units[bounds[centre]:bounds[centre + 1]]
            if len(near) >= k:
                for rows in np.array_split(np.flatnonzero(first == centre), -(-len(near) * len(asked) // SCORE_BUDGET)):
                    least[rows] = np.partition(asked[rows] @ near.T, -k, axis=1)[:, -k]
        return least

    @staticmethod
    def _leave_out(scores: np.ndarray, qids: np.ndarray, iids: np.ndarray, pairs: pd.DataFrame) -> None:
        """Blank the scores of the given pairs in every row of their query."""
        own = pd.DataFrame({"qid": qids, "row": np.arange(len(qids))}).merge(pairs, on="qid")
        cols = np.minimum(np.searchsorted(iids, own["left_out"]), len(iids) - 1)
        here = iids[cols] == own["left_out"]
        scores[own["row"][here], cols[here]] = np.nan


def ranked_candidates(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best items of each query with their rank, ties to the lower item id; an item
    found several times for a query counts once, with its best score."""
    qid, iid, score = (found[name].to_numpy() for name in ("qid", "iid", "score"))
    order = np.lexsort((-score, iid, qid))
    again = (np.diff(qid[order]) == 0) & (np.diff(iid[order]) == 0)
    once = order[np.r_[True, ~again][:len(order)]]
    best = once[np.lexsort((iid[once], -score[once], qid[once]))]
    place = np.arange(len(best)) - np.searchsorted(qid[best], qid[best])
    return found.iloc[best[place < k]].assign(rank=(place[place < k] + 1).astype(np.int32))


def _sized(side: DataFrame, blocks: int | None, rows_per_block: int, spread: int = 1) -> tuple[DataFrame, int]:
    """The side (materialized when its size is needed) and its block count.  Up to ``spread`` blocks
    are smaller, so that there is work for all cores."""
    if blocks:
        return side, blocks
    from cinelens.session import materialize

    side = materialize(side, "scorer_side")
    rows = side.count()
    return side, max(1, min(spread, math.ceil(rows / QUERY_ROWS_PER_BLOCK)), math.ceil(rows / rows_per_block))


def _block_of(id_col: str, blocks: int):
    return F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")


def _every_block(blocks: int):
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<int>"))


def blocked_top_k(
    queries: DataFrame,
    items: DataFrame,
    scorer,
    k: int,
    *,
    query_blocks: int | None = None,
    item_blocks: int | None = None,
    digits: int | None = None,
    exclude_pairs: DataFrame | None = None,
    exclude_self: bool = False,
    chunk: int = 1024,
    query_rows_per_block: int = QUERY_ROWS_PER_BLOCK,
    item_rows_per_block: int = ITEM_ROWS_PER_BLOCK,
) -> DataFrame:
    """Top ``k`` items per query by descending score, ties to the lower item id.

    ``queries`` needs a ``qid`` column and ``items`` an ``iid`` column plus the
    columns the scorer reads.  ``query_blocks`` / ``item_blocks`` fix the
    block counts; left as None they follow the row counts of each side.  With ``digits``, ranks use the score rounded to
    that many decimals.  ``exclude_pairs`` holds items to leave out
    of a query's answer as rows ``(qid, iid)``, each of which goes only to the one task that
    scores it.  Returns ``qid, iid, score, rank``.
    """
    queries, qb = _sized(queries, query_blocks, query_rows_per_block, SPREAD)
    items, ib = _sized(items, item_blocks, item_rows_per_block)
    # Fresh column identities keep the two sides apart when both derive from
    # the same table (movie-to-movie scoring).
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])
    items = items.select(*[F.col(c).alias(c) for c in items.columns])
    # Both sides must carry block keys of one type, or the cogroup hashes
    # equal keys to different partitions.
    q = queries.withColumn("qb", _block_of("qid", qb)).withColumn("ib", _every_block(ib))
    i = items.withColumn("ib", _block_of("iid", ib)).withColumn("qb", _every_block(qb))
    if exclude_pairs is not None:
        pairs = exclude_pairs.select("qid", F.col("iid").alias("left_out")).where("left_out is not null")
        q = q.unionByName(pairs.withColumn("qb", _block_of("qid", qb)).withColumn("ib", _block_of("left_out", ib)),
                          allowMissingColumns=True)
    group = _GroupScorer(scorer, k, digits, exclude_self, chunk, exclude_pairs is not None)

    def score_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return group(left, right)

    def rank_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return ranked_candidates(group(left, right), k)

    pairs_of_blocks = q.groupBy("qb", "ib").cogroup(i.groupBy("qb", "ib"))
    if ib == 1 and digits is None:
        # One task sees all items of its queries, so its ranks are final and no candidate moves.
        return pairs_of_blocks.applyInPandas(rank_block, f"{CANDIDATE_SCHEMA}, rank int")
    candidates = pairs_of_blocks.applyInPandas(score_block, CANDIDATE_SCHEMA)
    # One shuffle on qid serves both the per-item reduction (a query id
    # repeated in several rows keeps its best score per item) and the window.
    best = candidates.repartition("qid").groupBy("qid", "iid").agg(F.max("score").alias("score"))
    key = F.col("score") if digits is None else F.round("score", digits)
    w = Window.partitionBy("qid").orderBy(key.desc(), F.col("iid").asc())
    return best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)

