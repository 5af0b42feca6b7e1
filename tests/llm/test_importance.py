"""Importance resampling, against a plain version of the same rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from cinelens.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text: str | None, max_words: int) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 100 for run in runs]


@pytest.mark.parametrize("max_words", [1, 3])
def test_ranks_match_a_plain_draw(spark, max_words):
    draw = random.Random(5)
    words = ["Alpha", "beta", "ÉTÉ", "x2", "日本", "gamma", "delta"]
    rows = [(i, "".join(draw.choice(words) + draw.choice([" ", "-", "\0 ", "\n"]) for _ in range(draw.randint(0, 60)))) for i in range(400)]
    rows += [(400, None), (401, ""), (402, "--"), (403, "long" * 100_000 + " tail"), (404, "beta " * 50_000)]
    target = [("beta gamma beta",), ("delta, beta!",), (None,)]
    found = importance.importance_ranks(
        spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, weight string"),
        spark.createDataFrame(target, "text string"), max_words=max_words, buckets=100, percent=25)
    features = {doc: plain_features(text, max_words) for doc, text in rows}
    corpus = Counter(b for _, found_ in features.values() for b in found_)
    wanted = Counter(b for text, in target for b in plain_features(text, max_words)[1])
    sizes = sum(corpus.values()) + 100, sum(wanted.values()) + 100
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((corpus[b] + 1) * sizes[1]))) for b in range(100)]
    scored = []
    for doc, (n_words, buckets) in features.items():
        weight = sum(gains[b] for b in buckets) // len(buckets) if buckets else 0
        share = (int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append((doc, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(share)))))
    fit = sorted((row for row in scored if features[row[0]][0] >= 20), key=lambda row: (-row[3], row[0]))
    ranks = {row[0]: n for n, row in enumerate(fit[:len(fit) * 25 // 100], 1)}
    assert {tuple(row) for row in found.collect()} == {(*row, ranks.get(row[0])) for row in scored}


def test_odd_rows(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "b"), (None, text, "c"), (2, None, "d")], "doc_id long, text string, `a.b` string")
    target = spark.createDataFrame([("one",)], "text string")
    found = importance.importance_ranks(docs, target, percent=100).collect()
    assert sorted((row.rank for row in found if row.rank)) == [1, 2] and {row.doc_id for row in found if row.rank} == {1}
    drawn = importance.drawn_documents(docs, target, percent=100)
    assert drawn.columns == docs.columns and sorted(row["a.b"] for row in drawn.collect()) == ["a", "b"]
    nothing = importance.importance_ranks(docs.where("doc_id = 9"), target.where("text = ''"))
    assert nothing.count() == 0
