"""Quality scores learnt from pairs of documents of which one is better."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.llm.labels import is_held_out, mean_weights
from cinelens.llm.quality_rules import BUCKETS as FINE_BUCKETS
from cinelens.llm.quality_rules import block_counts, block_ngrams, block_scores
from cinelens.llm.text import IS_SPACE, blocks, flat, per_text, small_batches

#: Labelled documents that one task learns from; the ranking is the mean of what all tasks learn.
FIT_ROWS = 5_000
#: Preference pairs drawn from them.
PAIRS = 60_000
SEED = 7

#: Words, word pairs and runs of GRAM_BYTES bytes share this many weights.
BUCKETS = 1 << 13
SHARED = FINE_BUCKETS // BUCKETS
GRAM_BYTES = (4,)
#: Steps in which the weights of n-grams are learnt, and their length.
STEPS, RATE = 20, 0.02
LEAST_SPREAD = 0.03

_BYTE = np.arange(256)
KINDS = [
    np.isin(_BYTE, np.frombuffer(chars, np.uint8))
    for chars in (b"#*$%&|<>", b"!?", b".,;:", b"0123456789", b"\"'()[]{}", b"@/\\_=+~^-", b"\n", bytes(range(65, 91)))
] + [_BYTE >= 128, (_BYTE < 32) & ~IS_SPACE]


def features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of numbers per text: shares of byte kinds and of repeated words and lines,
    each also in a form that tells small shares apart, and the sizes of text and words."""
    found = block_counts(data, bounds)
    size, words = np.maximum(np.diff(bounds), 1), np.maximum(found["n_words"], 1)
    shares = [per_text(kind[data], bounds) / size for kind in KINDS]
    shares += [found["n_repeat_words"] / words, found["n_dup_lines"] / np.maximum(per_text(data == 10, bounds) + 1, 1)]
    shares = np.column_stack(shares)
    length = found["word_chars"] / words
    return np.column_stack((shares, np.log(shares + 0.002), np.log(words), length, np.abs(length - 5), found["n_words"] == 0))


N_FEATURES = 2 * (len(KINDS) + 2) + 4
N_WEIGHTS = 1 + N_FEATURES + BUCKETS


def gram_shares(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of each bucket among a text's words, word pairs and byte runs, as sorted numbers
    ``text * BUCKETS + bucket`` and their shares."""
    keys, shares = [np.zeros(0, np.int64)], [np.zeros(0)]
    for buckets, first, stop in block_ngrams(data, bounds, GRAM_BYTES):
        sizes = stop - first
        rows = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
        keys.append(rows * BUCKETS + buckets[at] // SHARED)
        shares.append(1 / sizes[rows])
    found, of = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(of, np.concatenate(shares), len(found))


EXAMPLE = pa.struct([("facts", pa.list_(pa.float64())), ("buckets", pa.list_(pa.int16())), ("shares", pa.list_(pa.float32()))])


def examples(texts: pa.Array) -> pa.Array:
    """What the ranking learns from each text.  However long a text is, it has at most BUCKETS shares."""
    parts = []
    for block in blocks(texts):
        data, bounds = flat(block)
        facts, (keys, shares) = features(data, bounds), gram_shares(data, bounds)
        ends = np.searchsorted(keys, np.arange(len(block) + 1) * BUCKETS).astype(np.int32)
        parts.append(pa.StructArray.from_arrays([
            pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * facts.shape[1]), pa.array(facts.ravel())),
            pa.ListArray.from_arrays(pa.array(ends), pa.array((keys % BUCKETS).astype(np.int16))),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(shares.astype(np.float32)))], fields=list(EXAMPLE)))
    return pa.concat_arrays(parts) if parts else pa.array([], EXAMPLE)


def listed_shares(learnt: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, bucket and share of all that ``examples`` lists."""
    lists = learnt.field("buckets")
    row = np.repeat(np.arange(len(learnt), dtype=np.int32), pc.list_value_length(lists).to_numpy())
    return row, lists.flatten().to_numpy(), learnt.field("shares").flatten().to_numpy()


def word_weights(learnt: pa.Array, better: np.ndarray, worse: np.ndarray) -> np.ndarray:
    """Weight of each bucket, learnt from pairs ``(better, worse)`` of the documents."""
    n, (row, bucket, share) = len(learnt), listed_shares(learnt)
    # Nearly equal spread for frequent n-grams, little say for rare ones.
    spread = np.sqrt(np.bincount(bucket, share * share, BUCKETS) / n) + LEAST_SPREAD
    share = share / spread.astype(np.float32)[bucket]
    weights, squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-12)
    for _ in range(STEPS):
        strength = np.bincount(row, weights[bucket] * share, n)
        wrong = 1 / (1 + np.exp(np.clip(strength[better] - strength[worse], -30, 30))) / len(better)
        pull = np.bincount(better, wrong, n) - np.bincount(worse, wrong, n)
        slope = np.bincount(bucket, pull[row] * share, BUCKETS)
        squares += slope * slope
        weights += RATE * slope / np.sqrt(squares)
    return weights / spread


def learn(texts: pa.Array, labels: np.ndarray, decay: float = 1e-3) -> np.ndarray:
    """Weights of a ``Ranking``.

    They maximise the Bradley-Terry likelihood that the better document of each pair is
    the stronger one.  Those of words are learnt on either half of the documents
    and judge the other half; what they say there is one more feature beside the surface.
    Strengths are above 0 but for the share of poor documents.  Without both
    good and poor documents there is nothing to compare, and all are alike.
    """
    n, found = len(texts), np.zeros(N_WEIGHTS)
    good, poor = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(poor):
        found[0] = 1.0 if len(good) else -1.0 if len(poor) else 0.0
        return found
    learnt, draw = examples(texts), np.random.default_rng(SEED)
    words, of_words = np.zeros(n), np.zeros(BUCKETS)
    for half in range(2):
        marks = labels[half::2]
        sides = np.flatnonzero(marks == 1), np.flatnonzero(marks == 0)
        if all(map(len, sides)):
            weights = word_weights(learnt[half::2], *(draw.choice(side, PAIRS) for side in sides))
            row, bucket, share = listed_shares(learnt[1 - half::2])
            words[1 - half::2] = np.bincount(row, weights[bucket] * share, n // 2 + half * (n % 2))
            of_words += weights / 2

    rows = np.column_stack((learnt.field("facts").flatten().to_numpy().reshape(n, N_FEATURES), words))
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
    rows, weights = (rows - mean) / scale, np.zeros(N_FEATURES + 1)
    gaps = rows[draw.choice(good, PAIRS)] - rows[draw.choice(poor, PAIRS)]
    for _ in range(25):
        wrong = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
        slope = gaps.T @ wrong / PAIRS - decay * weights
        bend = (gaps * (wrong * (1 - wrong))[:, None]).T @ gaps / PAIRS + decay * np.eye(len(slope))
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    cut = np.quantile(rows @ weights, len(poor) / n)
    weights /= scale
    return np.concatenate(([-cut - mean @ weights], weights[:-1], weights[-1] * of_words))


class Ranking:
    """Linear strength of a document, from its surface (``features``) and its words (``gram_shares``);
    the first of the weights is the strength of a document that has neither."""

    def __init__(self, weights: np.ndarray) -> None:
        self.base, self.weights, self.word_weights = weights[0], weights[1:N_FEATURES + 1], weights[N_FEATURES + 1:]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """0 to 1 for each text; 0.5 where the strength is 0."""
        table, parts = np.repeat(self.word_weights, SHARED).astype(np.float32), [np.zeros(0)]
        for block in blocks(texts):
            data, bounds = flat(block)
            parts.append(self.base + features(data, bounds) @ self.weights + block_scores(data, bounds, table, GRAM_BYTES))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(parts), -30, 30)))


def fit_ranking(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Ranking:
    """Learn from all documents that ``labels.quality`` marks as good or poor, ``rows`` in a task."""
    return Ranking(mean_weights(docs, labels, "quality", rows, N_WEIGHTS, learn))


def quality_score(ranking: Ranking, text: str = "text") -> Column:
    """Quality of a text column, from 0 to 1; null texts count as empty."""
    return F.arrow_udf(lambda texts: pa.array(ranking.scores(texts)), "double")(F.col(text))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and prediction for every document."""
    small_batches(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ranking = fit_ranking(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), quality_score(ranking).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
