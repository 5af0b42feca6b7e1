"""Quality rules: exact text counts and a hashed n-gram classifier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.llm.labels import is_held_out, mean_weights
from cinelens.llm.text import IS_LEAD, IS_SPACE, SpanHashes, blocks, flat, mix, per_text, small_batches, span_sums, word_spans

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
#: Largest share of words, in percent, that may stand in repeated three-word windows.
MAX_REPEATED_PERCENT = 50

#: Weights of the classifier: n-grams share this many buckets.
BUCKETS = 1 << 18
CHAR_SIZES = (2, 3, 4)
#: Labelled documents that one task learns from; the classifier is the mean of what all tasks learn.
FIT_ROWS = 4000
KEEP_FROM = 0.5

IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sorted_repeats(keys: np.ndarray) -> np.ndarray:
    """The values that occur twice or more, in order."""
    keys = np.sort(keys)
    return np.unique(keys[1:][keys[1:] == keys[:-1]])


def _is_in(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which keys occur in the sorted ``values``."""
    if not len(values):
        return np.zeros(len(keys), bool)
    return values[np.minimum(np.searchsorted(values, keys), len(values) - 1)] == keys


def block_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The counts that the rules test, for each text of a block."""
    starts, ends, first_word = word_spans(data, bounds)
    hashes = SpanHashes(data)
    words = hashes.of(starts, ends)
    n_texts = len(bounds) - 1
    text_of = np.repeat(np.arange(n_texts), np.diff(first_word))
    salt = mix(np.arange(n_texts, dtype=np.uint64) + np.uint64(1))

    repeated = np.zeros(len(words), bool)
    if len(words) > 2:
        windows = mix(mix(words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(5) + words[2:]) ^ salt[text_of[:-2]]
        within = text_of[:-2] == text_of[2:]
        twice = np.zeros(len(windows), bool)
        twice[within] = _is_in(windows[within], _sorted_repeats(windows[within]))
        for shift in range(3):
            repeated[shift:len(words) - 2 + shift] |= twice

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(bounds[:-1][np.diff(bounds) > 0], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_text = np.searchsorted(bounds, line_starts, side="right") - 1
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_text = line_starts[has_word], line_ends[has_word], line_text[has_word]
    line_ends = line_ends - (data[line_ends - 1] == 10)
    lines = np.unique(np.column_stack((line_text.astype(np.uint64), hashes.of(line_starts, line_ends))), axis=0)
    n_lines = np.bincount(line_text, minlength=n_texts)
    distinct_lines = np.bincount(lines[:, 0].astype(np.int64), minlength=n_texts)

    return {
        "n_words": np.diff(first_word),
        "word_chars": per_text((IS_LEAD & ~IS_SPACE)[data], bounds),
        "n_symbols": per_text(IS_SYMBOL[data], bounds),
        "n_dup_lines": n_lines - distinct_lines,
        "n_repeat_words": per_text(repeated, first_word),
    }


def block_ngrams(data: np.ndarray, bounds: np.ndarray,
                 char_sizes: tuple[int, ...] = CHAR_SIZES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of a block, one kind at a time: single words, word pairs, and
    runs of ``char_sizes`` bytes.  Each comes with the spans of the texts in it, which leave
    out n-grams that reach into the next text."""
    bits = BUCKETS.bit_length() - 1
    starts, ends, first_word = word_spans(data, bounds)
    words = SpanHashes(data).of(starts, ends)
    yield (words >> np.uint64(64 - bits)).astype(np.int32), first_word[:-1], first_word[1:]
    if len(words) > 1:
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])
        first = np.minimum(first_word[:-1], len(pairs))
        yield (pairs >> np.uint64(64 - bits)).astype(np.int32), first, np.maximum(first, first_word[1:] - 1)
    wide = data.astype(np.uint32)
    for size in char_sizes:
        if len(data) >= size:
            n = len(data) - size + 1
            grams = wide[:n].copy()
            for i in range(1, size):
                grams |= wide[i:n + i] << np.uint32(8 * i)
            grams ^= np.uint32(size * 0x01000193)
            grams *= np.uint32(0x9E3779B1)
            first = np.minimum(bounds[:-1], n)
            yield (grams >> np.uint32(32 - bits)).astype(np.int32), first, np.maximum(first, bounds[1:] - size + 1)


def block_scores(data: np.ndarray, bounds: np.ndarray, weights: np.ndarray, char_sizes: tuple[int, ...] = CHAR_SIZES) -> np.ndarray:
    """Mean weight of each text's n-grams, summed over their kinds."""
    total = np.zeros(len(bounds) - 1)
    for buckets, first, stop in block_ngrams(data, bounds, char_sizes):
        total += span_sums(weights[buckets], first, stop) / np.maximum(stop - first, 1)
    return total


def _features(texts: pa.Array) -> list[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket and share of each distinct n-gram of each text, in parts of bounded size: which texts
    a part covers, the number of n-grams of each, and the buckets and shares of all in turn."""
    parts, before = [], 0
    for block in blocks(texts):
        for buckets, first, stop in block_ngrams(*flat(block)):
            sizes = stop - first
            rows = np.repeat(np.arange(len(block)), sizes)
            at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first, sizes)
            keys, counts = np.unique(rows * BUCKETS + buckets[at], return_counts=True)
            row, bucket = np.divmod(keys, BUCKETS)
            parts.append((slice(before, before + len(block)), np.bincount(row, minlength=len(block)),
                          bucket.astype(np.int32), (counts / sizes[row]).astype(np.float32)))
        before += len(block)
    return parts


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 20, rate: float = 0.01, decay: float = 1e-6) -> np.ndarray:
    """Weights of the n-gram buckets by logistic regression, and last an offset: their sum is the
    log-odds of a good text.

    Every fourth text is kept from the fit and sets the scale of the weights and the offset.  With
    labels of one class only, every text gets the probability of that class's share.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    held = np.arange(len(labels)) % 4 == 3
    weights = np.zeros(BUCKETS)
    if len(set(labels[~held])) < 2 or len(set(labels[held])) < 2:
        return np.append(weights, np.log(share / (1 - share)))
    parts = _features(texts)
    scale = np.sqrt(sum(np.bincount(bucket, value * value, BUCKETS) for _, _, bucket, value in parts) / len(labels))
    scale += 0.03  # nearly equal spread for frequent n-grams, little say for rare ones

    def scores() -> np.ndarray:
        scaled, found = weights / scale, np.zeros(len(labels))
        for texts_of, sizes, bucket, value in parts:
            found[texts_of] += np.bincount(np.repeat(np.arange(len(sizes)), sizes), scaled[bucket] * value, len(sizes))
        return found

    balance = np.where(labels == 1, 0.5 / labels[~held].mean(), 0.5 / (1 - labels[~held].mean())) * ~held
    squares, offset = np.zeros(BUCKETS), 0.0
    for _ in range(steps):
        errors = balance * (1 / (1 + np.exp(-np.clip(scores() + offset, -30, 30))) - labels) / (~held).sum()
        slopes = sum(np.bincount(bucket, np.repeat(errors[texts_of], sizes) * value, BUCKETS) for texts_of, sizes, bucket, value in parts) / scale + decay * weights
        squares += slopes * slopes
        weights -= rate * slopes / (np.sqrt(squares) + 1e-12)
        offset -= errors.sum()
    slope, offset = calibrate(scores()[held], labels[held])
    return np.append(slope * weights / scale, offset)


def calibrate(scores: np.ndarray, labels: np.ndarray, decay: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of the logistic curve from scores to labels, by Newton steps."""
    spread = scores.std() or 1.0
    points = np.column_stack((scores / spread, np.ones(len(scores))))
    found = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(points @ found, -30, 30)))
        slope = points.T @ (chance - labels) / len(labels) + decay * found
        bend = (points * (chance * (1 - chance))[:, None]).T @ points / len(labels) + decay * np.eye(2)
        found = found - np.linalg.solve(bend, slope)
    return found[0] / spread, found[1]


RULED = pa.struct([(name, pa.int64()) for name in COUNTS] + [("base_failed", pa.bool_()), ("score", pa.float64()), ("kept", pa.bool_())])
RULED_DDL = ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, score double, kept boolean"


def rules(weights: np.ndarray, text: str = "text") -> Column:
    """Struct column with the counts of a text, ``base_failed`` (too few words or too many of
    them repeated), ``score`` (probability of good quality) and ``kept``, the verdict of both.
    A null text counts as empty: it has no words and fails."""
    table, offset = weights[:BUCKETS].astype(np.float32), weights[BUCKETS]

    def of(texts: pa.Array) -> pa.Array:
        parts = []
        for block in blocks(texts):
            data, bounds = flat(block)
            found = block_counts(data, bounds)
            words = found["n_words"]
            failed = (words < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * words)
            score = 1 / (1 + np.exp(-np.clip(block_scores(data, bounds, table) + offset, -30, 30)))
            columns = [found[name].astype(np.int64) for name in COUNTS] + [failed, score, ~failed & (score >= KEEP_FROM)]
            parts.append(pa.StructArray.from_arrays(list(map(pa.array, columns)), fields=list(RULED)))
        return pa.concat_arrays(parts) if parts else pa.array([], RULED)

    return F.arrow_udf(of, RULED_DDL)(F.col(text))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> np.ndarray:
    """Weights for ``rules`` from all documents that ``labels.quality`` marks, ``rows`` in a task."""
    return mean_weights(docs, labels, "quality", rows, BUCKETS + 1, fit)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    small_batches(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return docs.select("doc_id", rules(fit_quality(docs, labels)).alias("r"), is_held_out().alias("held_out")) \
        .select("doc_id", "r.*", "held_out")


def drop_poor_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Only the documents that the quality rules keep, with all their columns."""
    return docs.where(rules(fit_quality(docs, labels))["kept"])
