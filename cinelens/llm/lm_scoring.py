"""Language-model scores of documents: prediction by partial matching over bytes.

The model is a trie of byte contexts.  A byte that followed the longest context
in training gets its share there; any other byte costs an escape to the next
shorter context, where the bytes that the longer one knew are excluded.  Texts
are lower-cased (A-Z) and read as words, each closed by one space, with an end
mark after the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.llm.labels import id_fold
from cinelens.llm.tables import Lookup, Tally, distinct
from cinelens.llm.text import IS_SPACE, LOWER, SpanHashes, blocks, flat, per_text, small_batches, word_spans
from cinelens.session import materialize

#: Bytes of context.
ORDER = 6
#: Bytes with their whole context that make up this share of the training bytes are sent to every
#: task, with their scores; all others are joined.
NODE_SHARE = 1 / (1 << 23)
#: Context bytes by which the trie is dealt out; the nodes of shorter contexts are sent to every part.
SHARED_ORDER = 3
#: Bytes with contexts of which a task builds a part of the trie at once, unless one short context has more.
PART_GRAMS = 1 << 19
#: So many of the most frequent words are sent to every task; the others are joined.
HEAD_WORDS = 1 << 17
COUNT_BLOCK = 1 << 20

FOLDS = 7
HELD_OUT_FOLD = 2

END = 0xFF  # never part of UTF-8
SYMBOLS = 256
NORMAL = np.where(IS_SPACE, 32, LOWER).astype(np.uint8)
TAG = np.uint64(56)


def _masks() -> list[np.uint64]:
    return [np.uint64((1 << (8 * (k + 1))) - 1) for k in range(ORDER + 1)]


def byte_contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the normalised texts with the ORDER bytes before it, packed into one
    number, and where each text begins.  Contexts don't reach into other texts."""
    closed = pc.binary_join_element_wise(texts.cast(pa.binary()), b" " + bytes([END]) * ORDER, b"")
    data = NORMAL[flat(closed)[0]]
    blank = data == 32
    after = np.append(True, blank[:-1] | (data[:-1] == END))
    data = np.append(np.full(ORDER, END, np.uint8), data[~(blank & after)])
    n = len(data) - ORDER
    grams = data[:n].astype(np.uint64)
    for i in range(1, ORDER + 1):
        grams <<= np.uint64(8)
        grams |= data[i:n + i]
    marks = np.flatnonzero(data[ORDER:] == END)
    real = np.ones(n, bool)
    real[marks] = False
    real[marks[::ORDER]] = True
    ends = np.searchsorted(np.flatnonzero(real), marks[::ORDER]) + 1
    return grams[real], np.append(0, ends)


def corpus_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts ``(is_word, key, n)`` over all texts: words by their 64-bit hash, and bytes with
    their contexts, packed into one number.  Null texts count as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(is_word: bool, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch({"is_word": pa.array(np.full(len(keys), is_word)),
                                    "key": keys.view(np.int64), "n": counts.astype(np.int64)})

        words, grams = Tally(), Tally()
        for batch in batches:
            for block in blocks(batch.column(0), COUNT_BLOCK):
                data, bounds = flat(block)
                starts, ends, _ = word_spans(data, bounds)
                for full in words.add(SpanHashes(LOWER[data]).of(starts, ends)):
                    yield rows(True, *full)
                for full in grams.add(byte_contexts(block)[0]):
                    yield rows(False, *full)
        yield rows(True, *words.rest())
        yield rows(False, *grams.rest())

    parts = docs.select(text).mapInArrow(count, "is_word boolean, key long, n long")
    return parts.groupBy("is_word", "key").agg(F.sum("n").alias("n"))


class ByteModel:
    """The trie as two tables: log10 probability of a byte in a context that knows it, and
    log10 weight of the escape from a context, exclusion included."""

    def __init__(self, order: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> None:
        total = counts[order == 0].sum()
        self.unseen = float(-np.log10(total + SYMBOLS))
        keys, logs, contexts, escapes = [], [], [], []
        known = chance_below = np.zeros(0)
        for k, mask in enumerate(_masks()):
            at = np.flatnonzero(order == k)
            at = at[np.argsort(grams[at])]
            gram, n = grams[at], counts[at].astype(float)
            if not len(gram):
                break
            if k == 0:
                chance = (n + 1) / (total + SYMBOLS)
            else:
                context, of = np.unique(gram >> np.uint64(8), return_inverse=True)
                seen = np.bincount(of, n)
                chance = (n - 0.5) / seen[of]  # half a count of every follower is left for the escape
                shorter = chance_below[np.searchsorted(known, gram & (mask >> np.uint64(8)))]
                left = 1 - np.bincount(of, shorter)
                escape = (1 - np.bincount(of, chance)) / np.maximum(left, 1e-9)
                contexts.append(context | (np.uint64(k) << TAG))
                escapes.append(np.log10(escape).astype(np.float32))
            keys.append(gram | (np.uint64(k) << TAG))
            logs.append(np.log10(chance).astype(np.float32))
            known, chance_below = gram, chance
        none = [np.zeros(0, np.uint64)]
        self.chances = Lookup(np.concatenate(keys or none), np.concatenate(logs or [np.zeros(0)]))
        self.escapes = Lookup(np.concatenate(contexts or none), np.concatenate(escapes or [np.zeros(0)]))

    def byte_scores(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each byte after its context."""
        scores, left = np.zeros(len(grams)), np.arange(len(grams))
        for k in range(ORDER, -1, -1):
            gram = grams & _masks()[k]
            values, found = self.chances.find(gram | (np.uint64(k) << TAG))
            scores[left] += values
            missed = np.flatnonzero(~found)
            left, grams = left[missed], grams[missed]
            if not len(left):
                break
            if k:
                scores[left] += self.escapes.find((gram[missed] >> np.uint64(8)) | (np.uint64(k) << TAG))[0]
        scores[left] += self.unseen
        return scores


def frequent_grams(counts: DataFrame) -> Lookup:
    """Scores of the most frequent bytes with their whole contexts."""
    grams = counts.where("not is_word").select("key", "n", F.shiftrightunsigned("key", 8).alias("context"))
    total = grams.agg(F.sum("n")).first()[0] or 0
    seen = grams.groupBy("context").agg(F.sum("n").alias("seen"))
    table = grams.where(F.col("n") >= total * NODE_SHARE).join(seen, "context").select(
        "key", F.log10((F.col("n") - 0.5) / F.col("seen")).cast("float").alias("score")).toArrow()
    return Lookup(table["key"].to_numpy().view(np.uint64), table["score"].to_numpy())


def gram_scores(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Scores ``(key, score)`` of the distinct ``wanted(key)`` by the whole trie.

    All that the score of a byte depends on ends in the same context bytes, so each
    part of the trie is built where the bytes that need it are.
    """
    grams = counts.where("not is_word").select("key", "n")
    masks = _masks()
    short = grams.groupBy(F.col("key").bitwiseAND(F.lit(int(masks[SHARED_ORDER - 1]))).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    short = short["key"].to_numpy().view(np.uint64), short["n"].to_numpy()
    shared = [distinct(short[0] & mask, short[1]) for mask in masks[:SHARED_ORDER]]

    def score(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        known = n > 0
        nodes = shared + [distinct(keys[known] & mask, n[known]) for mask in masks[SHARED_ORDER:]]
        model = ByteModel(np.repeat(np.arange(len(nodes)), [len(k) for k, _ in nodes]), *map(np.concatenate, zip(*nodes)))
        return pa.record_batch({"key": keys[~known].view(np.int64), "score": model.byte_scores(keys[~known])})

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            size += batch.num_rows
            if size >= PART_GRAMS:
                context, keys, n = map(np.concatenate, zip(*held))
                whole = np.searchsorted(context, context[-1])  # the last one may go on
                if whole:
                    yield score(keys[:whole].view(np.uint64), n[:whole])
                held, size = [[context[whole:], keys[whole:], n[whole:]]], 0
        if held:
            _, keys, n = map(np.concatenate, zip(*held))
            yield score(keys.view(np.uint64), n)

    context = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit((1 << 8 * SHARED_ORDER) - 1))
    both = grams.union(wanted.select("key", F.lit(0).cast("long"))).select(context.alias("context"), "key", "n")
    return both.repartition("context").sortWithinPartitions("context").mapInArrow(parts, "key long, score double")


def _listed(keys: np.ndarray, text_of: np.ndarray, n_texts: int) -> pa.Array:
    """For each text its distinct keys, and how often it has them."""
    order = np.lexsort((keys, text_of))
    keys, text_of = keys[order], text_of[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (text_of[1:] != text_of[:-1]))[:len(keys)])
    links = pa.StructArray.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(np.diff(first, append=len(keys)))], ["key", "times"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of[first], np.arange(n_texts + 1)).astype(np.int32)), links)


def score_documents(docs: DataFrame, counts: DataFrame, n_texts: int, keep: list[str], text: str = "text") -> DataFrame:
    """Score whole texts by a model learnt from ``counts`` over ``n_texts`` training texts.

    Returns the columns ``keep`` of every row and ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability of the tokens by their counts plus one) and ``score`` (log10
    probability of the text by the byte model).  Null texts count as empty; equal
    rows stay apart; without training texts every byte has the same probability.
    """
    frequent = frequent_grams(counts)
    words = counts.where("is_word").select(F.col("key").alias("word"), F.col("n").alias("c"))
    n_words, n_distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    tokens = n_words + n_texts
    unit = float(np.log10(tokens + n_distinct + (n_texts > 0) + 1))
    head = words.orderBy(F.desc("c"), "word").limit(HEAD_WORDS).toArrow()
    gains = Lookup(head["word"].to_numpy().view(np.uint64), np.log10(head["c"].to_numpy() + 1.0))
    end_gain = float(np.log10(n_texts + 1))

    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for block in blocks(texts):
            grams, first = byte_contexts(block)
            data, bounds = flat(block)
            starts, ends, first_word = word_spans(data, bounds)
            hashes = SpanHashes(LOWER[data]).of(starts, ends)
            gain, found = gains.find(hashes)
            rare = np.flatnonzero(~found)
            chance, known = frequent.find(grams)
            other = np.flatnonzero(~known)
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.diff(first_word) + 1), pa.array(per_text(found, first_word) + (n_texts > 0)),
                pa.array(per_text(gain, first_word) + end_gain), pa.array(per_text(chance.astype(float), first)),
                _listed(hashes[rare], np.searchsorted(first_word, rare, side="right") - 1, len(block)),
                _listed(grams[other], np.searchsorted(first, other, side="right") - 1, len(block))],
                ["n_tokens", "n_known", "gain", "score", "rare", "other"]))
        return pa.concat_arrays(parts) if parts else pa.array([], SCORED)

    scored = docs.select(F.struct(*keep).alias("row"), F.monotonically_increasing_id().alias("at"),
                         F.arrow_udf(score, SCORED_DDL)(F.col(text)).alias("s"))
    scored = materialize(scored, "scored_texts")
    rare = scored.select("at", F.explode("s.rare").alias("rare")).select("at", F.col("rare.key").alias("word"), "rare.times")
    rare = rare.join(words, "word").groupBy("at").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("c") + 1)).alias("more"))
    other = scored.select("at", F.explode("s.other").alias("other")).select("at", "other.key", "other.times")
    others = materialize(gram_scores(counts, other.select("key").distinct()), "gram_scores")
    other = other.join(others, "key").groupBy("at").agg(F.sum(F.col("times") * F.col("score")).alias("lost"))
    return scored.join(rare, "at", "left").join(other, "at", "left").select(
        "row.*", "s.n_tokens", (F.col("s.n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("s.gain") + F.coalesce("more", F.lit(0.0)) - F.col("s.n_tokens") * unit).alias("base_score"),
        (F.col("s.score") + F.coalesce("lost", F.lit(0.0))).alias("score"))


SCORED_DDL = "n_tokens long, n_known long, gain double, score double, rare array<struct<key: long, times: long>>, " \
    "other array<struct<key: long, times: long>>"
LISTED = pa.list_(pa.struct([("key", pa.int64()), ("times", pa.int64())]))
SCORED = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("gain", pa.float64()), ("score", pa.float64()),
                    ("rare", LISTED), ("other", LISTED)])


def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, by a model that never saw the held-out fold."""
    small_batches(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text") \
        .withColumn("held_out", id_fold("doc_id", FOLDS) == HELD_OUT_FOLD)
    training = docs.where("not held_out")
    counts = materialize(corpus_counts(training), "corpus_counts")
    return score_documents(docs, counts, training.count(), ["doc_id", "held_out"])
