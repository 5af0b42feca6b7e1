"""Counts of the quality rules against a plain version, and rankings that must look at words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from cinelens.llm import quality_ranking, quality_rules
from cinelens.llm.labels import mean_weights, training_labels
from cinelens.llm.text import blocks, flat

SYLLABLES = ["ka", "lo", "mi", "nu", "ra", "ste", "vo", "zi"]
ODD = ["", " \n\t", "a", "a b c a b c", "one\none\n\n one\none", "x" * 300_000, "é日 #*$%&|<> é日 #*$%&|<> é日 #*$%&|<>", "a a a a a\r\na a",
       "last line\nlast line", "\nb\n\nb\n", "no break no break", "w " * 100_000]


def plain_counts(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def test_rule_counts_match_a_plain_version():
    draw = np.random.default_rng(3)
    texts = ODD + ["".join(draw.choice(["a", "b", "é", " ", " ", "\n", "#"], draw.integers(0, 60))) for _ in range(500)]
    found = [quality_rules.block_counts(*flat(block)) for block in blocks(pa.array(texts))]
    found = {name: np.concatenate([part[name] for part in found]) for name in quality_rules.COUNTS}
    for i, text in enumerate(texts):
        assert {name: found[name][i] for name in found} == plain_counts(text), text[:80]


def test_shares_match_a_plain_count():
    texts = ["ab cd ab", "", "abcd", "one two one two three"]
    for text in texts:
        keys, shares = quality_ranking.gram_shares(*flat(pa.array([text])))
        n = len(text.split())
        assert np.isclose(shares.sum(), (n > 0) + (n > 1) + (len(text) > 3)) and (np.diff(keys) > 0).all()
    keys, shares = quality_ranking.gram_shares(*flat(pa.array(texts)))
    alone = [quality_ranking.gram_shares(*flat(pa.array([text]))) for text in texts]
    assert (keys == np.concatenate([k + i * quality_ranking.BUCKETS for i, (k, _) in enumerate(alone)])).all()
    assert np.allclose(shares, np.concatenate([s for _, s in alone]))


def test_ranking_sees_words_where_the_surface_is_alike(spark):
    """Made-up prose and made-up advertising: words of the same lengths from two vocabularies."""
    words = ["".join(pair) for pair in np.random.default_rng(0).permutation([(a, b) for a in SYLLABLES for b in SYLLABLES if len(a + b) == 4])]
    sides = words[::2], words[1::2]
    draw = np.random.default_rng(1)
    rows = [(i, " ".join(draw.choice(sides[i % 2], 60))) for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows], "doc_id long, quality int")
    ranking = quality_ranking.fit_ranking(docs, labels)
    found = docs.select("doc_id", quality_ranking.quality_score(ranking).alias("score")).toPandas()
    known = found[found.doc_id < 900]
    assert ((known.score >= 0.5) == (known.doc_id % 2 == 0)).mean() > 0.97 and found.score.between(0, 1).all()


def test_ranking_without_anything_to_compare(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(9)], "doc_id long, text string")
    for label, expected in ((1, 1.0), (0, 0.0)):
        labels = spark.createDataFrame([(i, label) for i in range(9)], "doc_id long, quality int")
        score = quality_ranking.quality_score(quality_ranking.fit_ranking(docs, labels))
        assert {float(r[0]) for r in docs.select((score >= 0.5).cast("int")).collect()} == {expected}
    nothing = quality_ranking.fit_ranking(docs.limit(0), labels)
    assert docs.select(quality_ranking.quality_score(nothing)).distinct().collect()[0][0] == 0.5
    assert docs.limit(0).select(quality_ranking.quality_score(nothing)).count() == 0


def test_all_labelled_documents_are_learnt_from(spark):
    """However few documents one task takes, every labelled text leaves its words in the model."""
    rows = [(i, " ".join(f"{i * 31 + k:x}" for k in range(30))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i // 2 % 2) for i, _ in rows], "doc_id long, quality int")
    whole, parts = (quality_ranking.fit_ranking(docs, labels, size).word_weights for size in (10_000, 100))
    assert ((whole != 0) == (parts != 0)).all() and (whole != 0).sum() > 1000
    seen = mean_weights(docs, labels, "quality", 100, 2, lambda texts, marks: np.array([1.0, marks.mean()]))
    known = [r.label for r in training_labels(labels, "quality").collect()]
    assert np.allclose(seen, (1, np.mean(known)))


def test_learning_holds_eight_bytes_per_ngram():
    """Which text an n-gram belongs to follows from the order, so a task needn't store it."""
    parts = quality_rules._features(pa.array([f"made up text {i} about {i * 7} things" for i in range(500)]))
    arrays = [array for part in parts for array in part if isinstance(array, np.ndarray)]
    assert sum(array.nbytes for array in arrays) < 10 * sum(len(part[-1]) for part in parts)
