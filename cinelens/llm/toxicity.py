"""Toxic passages: segments of a text whose words weigh most towards toxicity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.llm.labels import is_held_out, labelled_sample
from cinelens.llm.quality_rules import calibrate
from cinelens.llm.tables import Lookup, distinct
from cinelens.llm.text import LOWER, SpanHashes, blocks, flat, mix, small_batches, word_spans

#: Labelled documents that the word weights are learnt from at most.
FIT_ROWS = 12_000
#: Leading bytes by which unseen words are judged; 0 stands for whole words.
PREFIXES = (3, 4, 5, 6, 0)
#: Strength of the prior that a word's shorter prefix gives, in texts.
PRIOR = 2.0
#: What a word must weigh to lengthen a passage.
DRIFT = 1.0
#: Passages as strong as this turn up by chance in one of so many clean texts.
SIGNIFICANT = 0.01
TOXIC_FROM = 0.7


def _keys(data: np.ndarray, bounds: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words for each entry of PREFIXES, and where the words lie."""
    starts, ends, first_word = word_spans(data, bounds)
    hashes = SpanHashes(LOWER[data])
    keys = [mix(hashes.of(starts, np.minimum(starts + size, ends) if size else ends) + np.uint64(size)) for size in PREFIXES]
    return keys, starts, ends, first_word


class WordWeights:
    """Log-odds that a word comes from a toxic text, by the labelled texts that have it and a
    Dirichlet prior: each prefix gives the prior of its longer ones, the longest that of the
    word, and even odds that of the shortest."""

    def __init__(self, texts: pa.Array, labels: np.ndarray) -> None:
        counts: list[list] = [[] for _ in PREFIXES]
        parents: list[list] = [[] for _ in PREFIXES]
        before = 0
        for block in blocks(texts):
            keys, _, _, first_word = _keys(*flat(block))
            text_of = np.repeat(np.arange(len(block)), np.diff(first_word))
            toxic = labels[before:before + len(block)].astype(np.int64)
            before += len(block)
            for level, own in enumerate(keys):
                order = np.lexsort((text_of, own))
                key, text, above = own[order], text_of[order], keys[max(level - 1, 0)][order]
                new = np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]))[:len(key)]
                # One number holds both counts: toxic texts in the upper half.
                merged = distinct(key[new], (toxic[text[new]] << 32) + 1)
                counts[level].append(merged)
                parents[level].append(above[np.searchsorted(key, merged[0])])
        self._tables = []
        chance = Lookup(np.zeros(0, np.uint64), np.zeros(0))
        for level, parts in enumerate(counts):
            if not parts:
                break
            keys, above = np.concatenate([k for k, _ in parts]), np.concatenate(parents[level])
            order = np.argsort(keys, kind="stable")
            key, count = distinct(keys, np.concatenate([c for _, c in parts]))
            above = above[order[np.searchsorted(keys, key, sorter=order)]]
            toxic, all_ = (count >> 32).astype(float), (count & 0xFFFFFFFF).astype(float)
            if not level:
                share = min(max(toxic.sum() / max(all_.sum(), 1), 1e-6), 1 - 1e-6)
            even = toxic / share / (toxic / share + (all_ - toxic) / (1 - share))
            prior = chance.find(above)[0] if level else np.full(len(key), 0.5)
            odds = (all_ * even + PRIOR * prior) / (all_ + PRIOR)
            chance = Lookup(key, odds)
            kept = (toxic > 0) | (all_ > 2)  # other words are judged by their prefixes
            self._tables.append(Lookup(key[kept], np.log(odds[kept] / (1 - odds[kept]))))

    def of(self, keys: list[np.ndarray]) -> np.ndarray:
        weights, left = np.zeros(len(keys[0])), np.arange(len(keys[0]))
        for table, own in zip(self._tables[::-1], keys[::-1]):
            found, there = table.find(own[left])
            weights[left] = found
            left = left[~there]
        return weights


def best_segments(sums: np.ndarray, gains: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, stop, score)`` of a row of numbers in linear time.

    ``sums`` are the running sums with a leading 0, ``gains`` the places of the
    positive numbers.  No segment can be made stronger by lengthening or cutting it.
    """
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, stop, last one that began lower
    for at in gains.tolist():
        low, high, start, stop = sums[at], sums[at + 1], at, at + 1
        last = len(found) - 1
        while True:
            while last >= 0 and found[last][0] >= low:
                last = found[last][4]
            if last < 0 or found[last][1] >= high:
                break
            low, _, start, _, before = found[last]
            del found[last:]
            last = before
        found.append((low, high, start, stop, last))
    return [(start, stop, float(high - low)) for low, high, start, stop, _ in found]


class ToxicityModel:
    """Word weights, and the extreme-value law of the best passage in clean texts.

    In a clean text of n words, ``rate * n * exp(-decay * s)`` passages of score s
    or more are expected by chance.  A quarter of the labelled texts sets the law and the
    curve from evidence to probability, with weights learnt from the others.
    """

    def __init__(self, texts: pa.Array, labels: np.ndarray) -> None:
        apart = np.arange(len(labels)) % 4 == 3
        self.rate, self.decay, self.slope = 1e-3, 1.0, 1.0
        self.offset = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        if len(set(labels[apart])) == 2 and len(set(labels[~apart])) == 2:
            self.weights = WordWeights(texts.filter(pa.array(~apart)), labels[~apart])
            found = [x for block in blocks(texts.filter(pa.array(apart))) for x in self.passages(*flat(block))[0]]
            best = np.array([max((s for _, _, s in segments), default=0.0) for _, segments in found])
            size = np.array([max(n, 1) for n, _ in found], float)
            clean = labels[apart] == 0
            self._fit_law(best[clean], size[clean])
            evidence = np.array([self.evidence(n, segments) for n, segments in found])
            self.slope, _ = calibrate(evidence, labels[apart])
            # TOXIC_FROM falls on the cut that parts these texts with the fewest errors.
            order = np.argsort(evidence)
            marks, steps = labels[apart][order], evidence[order]
            errors = np.cumsum(marks) + (marks == 0).sum() - np.cumsum(marks == 0)
            errors[:-1][steps[1:] == steps[:-1]] = len(marks)  # equal evidence stays together
            best = np.flatnonzero(errors == errors.min())
            best = best[len(best) // 2]
            cut = steps[best:best + 2].mean()
            self.offset = float(np.log(TOXIC_FROM / (1 - TOXIC_FROM)) - self.slope * cut)
        self.weights = WordWeights(texts, labels)

    def _fit_law(self, best: np.ndarray, size: np.ndarray) -> None:
        likeliest = -np.inf
        for decay in np.geomspace(0.1, 4, 60):
            rate = len(best) / (size * np.exp(-decay * best)).sum()
            likelihood = np.log(decay * rate) - decay * best.mean()
            if likelihood > likeliest:
                likeliest, self.rate, self.decay = likelihood, float(rate), float(decay)

    def surprise(self, n_words: int, score: float) -> float:
        """Negative logarithm of the number of passages this strong or stronger that a clean
        text of this length has by chance."""
        return float(self.decay * score - np.log(self.rate * max(n_words, 1)))

    def evidence(self, n_words: int, segments: list[tuple[int, int, float]]) -> float:
        found = [self.surprise(n_words, s) for _, _, s in segments]
        strong = [x for x in found if x > 0]
        return min(sum(strong) if strong else max(found, default=self.surprise(n_words, 0.0)), 50.0)

    def passages(self, data: np.ndarray, bounds: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
        """Word count and segments of every text, and where the words lie."""
        keys, starts, ends, first_word = _keys(data, bounds)
        weights = self.weights.of(keys) - DRIFT
        sums = np.append(0.0, np.cumsum(weights))
        gains = np.flatnonzero(weights > 0)
        cuts = np.searchsorted(gains, first_word)
        found = [(int(last - first), best_segments(sums, gains[low:high]) if high > low else [])
                 for first, last, low, high in zip(first_word[:-1], first_word[1:], cuts[:-1], cuts[1:])]
        return found, starts, ends

    def judge(self, texts: pa.Array) -> pa.Array:
        rows = []
        for block in blocks(texts):
            data, bounds = flat(block)
            found, starts, ends = self.passages(data, bounds)
            for n_words, segments in found:
                score = 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(n_words, segments) + self.offset, -30, 30)))
                strong = [(a, b, s, np.exp(-self.surprise(n_words, s))) for a, b, s in segments]
                rows.append({"score": float(score), "passages": [
                    {"text": data[starts[a]:ends[b - 1]].tobytes().decode(), "score": s, "by_chance": float(e)}
                    for a, b, s, e in strong if e <= SIGNIFICANT]})
        return pa.array(rows, JUDGED)


JUDGED = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct([
    ("text", pa.string()), ("score", pa.float64()), ("by_chance", pa.float64())])))])
JUDGED_DDL = "score double, passages array<struct<text: string, score: double, by_chance: double>>"


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` documents that ``labels.toxic`` marks."""
    return ToxicityModel(*labelled_sample(docs, labels, "toxic", rows))


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Struct column with ``score`` (probability that a text is toxic) and ``passages``, every
    toxic passage that is unlikely to stand there by chance.  Null texts count as empty and
    get the score of a text without toxic words."""
    return F.arrow_udf(model.judge, JUDGED_DDL)(F.col(text))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score, prediction and number of toxic passages for every document."""
    small_batches(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    found = docs.select("doc_id", is_held_out().alias("held_out"), toxicity(model).alias("t"))
    return found.select("doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"),
                        F.size("t.passages").alias("n_passages"))
