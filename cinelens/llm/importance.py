"""Documents drawn so that their n-grams resemble those of a target text collection."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.llm.labels import quoted
from cinelens.llm.ordering import with_places
from cinelens.llm.text import small_batches
from cinelens.session import materialize

#: Features are runs of 1 to so many words.
MAX_WORDS = 1
#: Features are counted by the CRC-32 of their bytes modulo this number.
BUCKETS = 10_000
#: Documents of fewer words are scored but never drawn.
MIN_WORDS = 20
#: Per cent of the documents that are long enough.
DRAWN_PERCENT = 10
SEED = 2024

#: Anything but digits, lower-case letters and non-ASCII characters parts words.
SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCAN = "struct<n_words: long, buckets: array<int>>"


def run_pattern(words: int) -> regex.Pattern:
    """Matches every run of so many words in a text whose words are parted by single spaces.
    The lookarounds let a match begin and end at a word's edge only, so overlapping matches
    start one word apart."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (words - 1))


def feature_buckets(text: bytes, patterns: list[regex.Pattern], buckets: int = BUCKETS) -> tuple[int, list[int]]:
    """Number of words, and the bucket of every feature, repeats included: first all single
    words, then all pairs, and so on."""
    spaced = SEPARATORS.sub(b" ", text.lower()).strip()
    found: list[int] = []
    n_words = 0
    for pattern in patterns:
        found += [crc32(run) % buckets for run in map(itemgetter(0), pattern.finditer(spaced, overlapped=True))]
        n_words = n_words or len(found)
    return n_words, found


def _scan(text: str, max_words: int, buckets: int) -> Column:
    def of(texts: pa.Array) -> pa.Array:
        patterns = [run_pattern(n) for n in range(1, max_words + 1)]
        counts, sizes, parts = [], [0], []
        for value in texts.cast(pa.binary()):
            n_words, found = feature_buckets(value.as_py() or b"", patterns, buckets)
            counts.append(n_words)
            sizes.append(sizes[-1] + len(found))
            parts.append(np.array(found, np.int32))
        flat = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(flat))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), lists], ["n_words", "buckets"])

    return F.arrow_udf(of, SCAN)(F.col(text))


def _bucket_counts(scanned: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket; ``buckets`` numbers, whatever the size of the table."""
    counts = np.zeros(buckets, np.int64)
    for bucket, n in scanned.select(F.explode("scan.buckets").alias("b")).groupBy("b").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the target to that in the
    corpus, rounded down."""
    corpus_size, target_size = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * corpus_size / ((s + 1.0) * target_size)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _mean_gain(gains: np.ndarray) -> Callable[[Column], Column]:
    def of(lists: pa.Array) -> pa.Array:
        sizes = np.diff(lists.offsets.to_numpy())
        sums = np.zeros(len(lists.flatten()) + 1, np.int64)
        np.cumsum(gains[lists.flatten().to_numpy()], out=sums[1:])
        ends = np.cumsum(sizes)
        return pa.array((sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1))

    return F.arrow_udf(of, "long")


def _noise(seed: int) -> Column:
    """A Gumbel-distributed number times 1000, fixed by seed and id: keeping the highest sums
    of weight and noise draws without replacement in proportion to exp(weight / 1000)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def importance_ranks(
    docs: DataFrame, target: DataFrame, text: str = "text", max_words: int = MAX_WORDS, buckets: int = BUCKETS,
    min_words: int = MIN_WORDS, percent: int = DRAWN_PERCENT, seed: int = SEED,
) -> DataFrame:
    """Weigh documents by how much likelier their words are in ``target``, and draw a share.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of ``docs``;
    ``rank`` is null for rows that aren't drawn.  Of the rows with an id and at least
    ``min_words`` words, ``percent`` per cent are drawn, those with the highest scores,
    ties to the smaller id.  Null and empty texts have no features and weight 0; rows
    without an id get no score and aren't drawn.  Rows that repeat an id compete one by
    one.  Both tables may be empty, and other columns are not read.
    """
    scanned = materialize(docs.select("doc_id", _scan(text, max_words, buckets).alias("scan")), "feature_buckets")
    wanted = materialize(target.select(_scan(text, max_words, buckets).alias("scan")), "target_buckets")
    gains = bucket_gains(_bucket_counts(scanned, buckets), _bucket_counts(wanted, buckets))
    scored = scanned.select(
        "doc_id", F.size("scan.buckets").cast("long").alias("n_features"), _mean_gain(gains)("scan.buckets").alias("weight"),
        (F.col("doc_id").isNotNull() & (F.col("scan.n_words") >= min_words)).alias("fit"))
    scored = scored.withColumn("score", F.col("weight") + _noise(seed)).withColumn("row", F.monotonically_increasing_id())
    n_drawn = scanned.where((F.col("scan.n_words") >= min_words) & F.col("doc_id").isNotNull()).count() * percent // 100
    placed = with_places(scored, "place", F.desc("fit"), F.desc("score"), F.asc("doc_id"), F.asc("row"))
    rank = F.when(F.col("place") <= n_drawn, F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def drawn_documents(docs: DataFrame, target: DataFrame, **settings: object) -> DataFrame:
    """The drawn documents with all their columns."""
    drawn = importance_ranks(docs, target, **settings).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(*map(quoted, docs.columns))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance for the benchmark texts, and its rank if it is drawn."""
    small_batches(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return importance_ranks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
