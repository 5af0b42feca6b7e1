"""The metric tree against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from cinelens.llm.vector_search import MetricTree


def plain_top(ids, vectors, row, k):
    scores = vectors @ vectors[row]
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[row]][:k]
    return ids[order].tolist(), scores[order].tolist()


@pytest.mark.parametrize("rows", [1, 4, 64, 65, 3000])
@pytest.mark.parametrize("spread", [0, 300], ids=["ties", "clusters"])
def test_finds_the_highest_products(rows, spread):
    draw = np.random.default_rng(rows)
    vectors = np.floor(draw.normal(size=(rows, 6)) * 3 + (draw.normal(size=(9, 6)) * spread)[draw.integers(0, 9, rows)])
    ids = draw.permutation(rows).astype(np.int64)
    asked = np.arange(0, rows, 1 + rows // 50)
    found, scores = MetricTree(ids, vectors).search(ids[asked], vectors[asked], 5)
    for row, own, best in zip(asked, found, scores):
        real = best > -np.inf
        assert (own[real].tolist(), best[real].tolist()) == plain_top(ids, vectors, row, 5)


def test_equal_and_empty_vectors():
    ids = np.arange(200, dtype=np.int64)
    for vectors in (np.ones((200, 3)), np.zeros((200, 0))):
        found, scores = MetricTree(ids, vectors).search(ids[:2], vectors[:2], 3)
        assert found.tolist() == [[1, 2, 3], [0, 2, 3]] and (scores == vectors.shape[1]).all()


def test_pages_are_skipped_without_computing_their_distance():
    angle = np.random.default_rng(1).uniform(0, 2 * np.pi, 16_000)
    vectors = np.column_stack((np.cos(angle), np.sin(angle)))
    tree = MetricTree(np.arange(16_000), vectors)
    assert tree.leaves > 1 and len(tree.centres) > 200
    for row in range(50):
        tree.search(np.array([row]), vectors[row:row + 1], 5)
    assert tree.measured < 0.3 * 50 * len(tree.centres)
