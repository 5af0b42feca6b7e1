"""The scoring of one block, without Spark."""

from __future__ import annotations

import numpy as np
import pandas as pd

from cinelens.operators import blocks


class CountingScorer(blocks.DotScorer):
    scored = 0

    def score(self, queries, prepared):
        self.scored += len(queries) * len(prepared)
        return super().score(queries, prepared)


def test_short_vectors_are_skipped_and_the_best_stay(monkeypatch):
    """Few items have long vectors; many products tie, and some pairs are left out."""
    monkeypatch.setattr(blocks, "STRIP_ITEMS", 50)
    draw = np.random.default_rng(6)
    items = draw.integers(-3, 4, (1000, 3)) * np.where(np.arange(1000) % 20 == 0, 10.0, 1.0)[:, None]
    users = draw.integers(-3, 4, (60, 3)).astype(float)
    left_out = {(q, int(i)) for q in range(60) for i in draw.integers(0, 50, 30) * 20}
    scorer = CountingScorer()
    group = blocks._GroupScorer(scorer, 7, None, False, 1024, True)
    asked = pd.DataFrame({"qid": range(60), "features": list(users), "left_out": None})
    pairs = pd.DataFrame(sorted(left_out), columns=["qid", "left_out"])
    found = group(pd.concat([asked, pairs]), pd.DataFrame({"iid": range(1000), "features": list(items)}))
    products = users @ items.T
    expected = {(q, i, products[q, i]) for q in range(60)
                for i in sorted((i for i in range(1000) if (q, i) not in left_out), key=lambda i: (-products[q, i], i))[:7]}
    assert set(found.itertuples(index=False, name=None)) == expected
    assert scorer.scored < 60 * 1000 / 2


def test_far_tastes_are_skipped_and_the_nearest_stay(monkeypatch):
    """Many cosines tie after rounding; a target may be an item itself, and some targets share no key."""
    monkeypatch.setattr(blocks, "CENTRE_ITEMS", 20)
    monkeypatch.setattr(blocks, "CENTRES_AT_ONCE", 3)
    draw = np.random.default_rng(5)
    counts = draw.integers(0, 4, (900, 6)) * (draw.random((900, 6)) < 0.5)
    counts[counts.sum(axis=1) == 0, 0] = 1
    keys = np.array(list("abcdef"), dtype=object)
    frame = pd.DataFrame({"iid": range(900), "keys": [keys[row > 0] for row in counts], "counts": [row[row > 0] for row in counts]})
    asked = frame[::9].rename(columns={"iid": "qid"})
    asked = pd.concat([asked, pd.DataFrame({"qid": [2000], "keys": [np.array(["z"], dtype=object)], "counts": [np.array([2])]})])
    found = blocks._GroupScorer(blocks.CountCosineScorer(), 5, 6, True, 1024)(asked, frame)
    plain = np.vstack([counts[::9], np.zeros(6)]) @ counts.T / np.outer([*np.linalg.norm(counts[::9], axis=1), 2], np.linalg.norm(counts, axis=1))
    expected = [(q, i) for q, row in zip(asked["qid"], np.round(plain, 6)) for i in sorted(set(range(900)) - {q}, key=lambda i: (-row[i], i))[:5]]
    assert list(zip(found["qid"], found["iid"])) == expected


def test_few_tastes_are_compared_in_full(monkeypatch):
    """Of the many tastes near a target only those that may be among its best are scored exactly."""
    exact = []
    monkeypatch.setattr(blocks, "round_half_up", lambda values, digits: exact.append(len(values)) or np.round(values, digits))
    draw = np.random.default_rng(8)
    counts = list(draw.integers(1, 50, (4000, 8)))
    frame = pd.DataFrame({"iid": range(4000), "keys": [np.array(list("abcdefgh"), dtype=object)] * 4000, "counts": counts})
    found = blocks._GroupScorer(blocks.CountCosineScorer(), 5, 6, False, 1024)(frame[::40].rename(columns={"iid": "qid"}), frame)
    assert len(found) == 100 * 5
    assert sum(exact) < 100 * 50


def test_items_are_copied_to_few_blocks_of_short_vectors(spark):
    """However many queries there are, blocks grow rather than multiply once all cores have work."""
    _, many = blocks._sized(spark.range(400_000), None, blocks.SHORT_VECTORS["query_rows_per_block"], blocks.SPREAD)
    assert many == blocks.SPREAD


def test_ranks_of_a_single_item_block_are_final(spark):
    """Candidates aren't exchanged again, and the rows are those of several item blocks, with queries that repeat."""
    draw = np.random.default_rng(9)
    queries = spark.createDataFrame([(i % 40, draw.integers(-3, 4, 2).astype(float).tolist()) for i in range(60)], "qid long, features array<double>")
    items = spark.createDataFrame([(i % 90, draw.integers(-3, 4, 2).astype(float).tolist()) for i in range(100)], "iid long, features array<double>")
    one, many = (blocks.blocked_top_k(queries, items, blocks.DotScorer(), 7, query_blocks=3, item_blocks=n) for n in (1, 4))
    assert one.dtypes == many.dtypes
    assert sorted(one.collect()) == sorted(many.collect())
    assert "Window" not in one._jdf.queryExecution().optimizedPlan().toString()
