"""How far the vocabulary of each source lies from that of the other sources of its language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelens.llm.text import blocks, small_batches
from cinelens.session import materialize

#: A language keeps the terms that so many of its documents hold.
MIN_DOCUMENTS = 30
#: Terms listed for each source.
TOP_TERMS = 50
#: Added to every count, so that a share is never 0.
SMOOTHING = 5
#: Shares are whole numbers of this fraction.
SHARE_STEPS = 3  # of 1000 each: 1,000,000,000

#: Everything but ASCII letters and non-ASCII characters parts terms.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Text that one round of Arrow calls covers.
ROUND_BYTES = 8 << 20
#: Distinct terms that a task holds before it hands its counts on.
HELD_TERMS = 500_000
#: Numbers in one shard's table of terms by sources.
SHARD_CELLS = 2_000_000

KEYS = ["lang", "source", "term"]
COUNTS = "lang string, source string, term string, n long, docs long"
FOUND = "lang string, source string, part string, item string, value long"


def term_counts(lang: pa.Array, source: pa.Array, text: pa.Array) -> pa.Table:
    """Occurrences (``n``) and documents (``docs``) of every term in every group of texts.
    The empty term stands for the group itself, with its number of documents."""
    groups = pa.table({"lang": lang, "source": source, "doc": np.arange(len(text))})
    lists = pc.split_pattern_regex(pc.ascii_lower(text), pattern=SEPARATORS)
    words = pc.list_flatten(lists).dictionary_encode()
    found = pa.table({"doc": pc.list_parent_indices(lists), "code": words.indices})
    found = found.filter(pc.not_equal(words.dictionary.take(found["code"]), "")) if len(words) else found
    found = found.group_by(["doc", "code"]).aggregate([([], "count_all")])
    of_doc = groups.take(found["doc"])
    found = pa.table({"lang": of_doc["lang"], "source": of_doc["source"], "code": found["code"], "n": found["count_all"]})
    found = found.group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ("n", "count")])
    terms = words.dictionary.take(found["code"].combine_chunks())
    found = pa.table([found["lang"], found["source"], terms, found["n_sum"], found["n_count"]], [*KEYS, "n", "docs"])
    own = groups.group_by(["lang", "source"]).aggregate([([], "count_all")])
    own = pa.table([own["lang"], own["source"], pa.array([""] * len(own)), pa.array(np.zeros(len(own), np.int64)), own["count_all"]], [*KEYS, "n", "docs"])
    return pa.concat_tables([found, own])


def _merged(parts: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(parts).group_by(KEYS).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.select([*KEYS, "n_sum", "docs_sum"]).rename_columns([*KEYS, "n", "docs"])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's texts, merged as they come and handed on when they fill up."""
    held: list[pa.Table] = []
    for batch in batches:
        at = 0
        for text in blocks(batch["text"], ROUND_BYTES):
            rows = batch.slice(at, len(text))
            at += len(text)
            held.append(term_counts(rows["lang"], rows["source"], text))
        if sum(map(len, held)) > HELD_TERMS:
            held = [_merged(held)]
            if len(held[0]) > HELD_TERMS // 2:
                yield from held.pop().to_batches()
    if held:
        yield from _merged(held).to_batches()


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * counts / totals)``, exact for totals below 2**53: long division in
    steps of three digits, so that no product outgrows 64 bits."""
    value, rest = np.divmod(counts, totals)
    for _ in range(SHARE_STEPS):
        step, rest = np.divmod(rest * 1000, totals)
        value = value * 1000 + step
    return value + 1


def shard_divergences(counts: pa.Table, groups: pa.Table, top: int = TOP_TERMS) -> pa.Table:
    """Compare the sources of one language on one shard of its terms.

    ``counts`` holds ``source, term, n``; ``groups`` holds every source of the language ``of``
    with its number of occurrences (``total``) and the language's number of terms.
    Returns the shard's part of each pair's divergence, and the terms that each source
    uses more than its language does, the first ``top`` of them.
    """
    groups = groups.sort_by("source")
    lang, sources = groups["of"][0].as_py(), groups["source"].combine_chunks()
    terms = counts["term"].combine_chunks().dictionary_encode()
    table = np.zeros((len(sources), len(terms.dictionary)), np.int64)
    table[pc.index_in(counts["source"].combine_chunks(), sources).to_numpy(), terms.indices.to_numpy()] = counts["n"].to_numpy()
    totals, added = groups["total"].to_numpy(), SMOOTHING * groups["n_terms"][0].as_py()
    parts = []

    def add(part: str, source: np.ndarray, item: pa.Array, value: np.ndarray) -> None:
        parts.append(pa.table([pa.array([lang] * len(value), pa.string()), sources.take(pa.array(source)),
                               pa.array([part] * len(value), pa.string()), item, pa.array(value)], FOUND_NAMES))

    own = shares(table + SMOOTHING, (totals + added)[:, None]) if table.size else table
    for i in range(len(sources)):
        others = np.delete(np.arange(len(sources)), i)
        add("pair", np.full(len(others), i), sources.take(pa.array(others)), np.abs(own[others] - own[i]).sum(axis=1))
    if table.size:
        excess = own - shares(table.sum(axis=0) + SMOOTHING, totals.sum() + added)
        source, term = np.nonzero((table > 0) & (excess > 0))
        value = excess[source, term]
        name_rank = pc.rank(terms.dictionary).to_numpy()
        order = np.lexsort((name_rank[term], -value, source))
        source, term, value = source[order], term[order], value[order]
        listed = np.arange(len(source)) - np.searchsorted(source, source) < top
        add("term", source[listed], terms.dictionary.take(pa.array(term[listed])), value[listed])
    return pa.concat_tables(parts)


FOUND_NAMES = [field.split()[0] for field in FOUND.split(", ")]


def source_divergences(docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the term shares of all sources within each language.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair``, ``item`` is
    another source of the language and ``value`` the sum of differences between both
    sources' shares of each term, in billionths.  In part ``term``, ``item`` is one of
    the ``top`` terms that the source uses most beyond its language's share.

    Null languages, sources and texts count as empty ones; a source without terms, or
    in a language that keeps none, still gets its pairs.  Repeated rows count each time,
    ties go to the item that sorts first, an empty table gives no rows, and other
    columns are not read.  A task holds one shard of terms for all sources of a
    language, and as many pairs as the result has.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for name, c in (("lang", "lang"), ("source", "source"), ("text", text))))
    partial = texts.mapInArrow(_partial_counts, COUNTS)
    merged = partial.repartition("lang", "term").groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = materialize(merged.withColumn("everywhere", everywhere)
                       .where((F.col("term") == "") | (F.col("everywhere") >= min_documents)).select(*KEYS, "n"), "kept_terms")
    terms = kept.where("term <> ''")
    n_terms = terms.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = groups.groupBy("lang").agg(F.count("*").alias("n_sources")).join(n_terms, "lang", "left").na.fill(0, ["n_terms"])
    sizes = materialize(sizes.withColumn("shards", F.ceil(F.col("n_sources") * F.col("n_terms") / SHARD_CELLS) + 1), "languages")
    shard = F.pmod(F.xxhash64("term"), F.col("shards")).alias("shard")
    dealt = terms.join(sizes, "lang").select(*KEYS, "n", shard)
    present = groups.join(sizes, "lang").select(  # renamed, so that the two sides have columns of their own
        F.col("lang").alias("of"), F.col("source").alias("source"), F.col("total").alias("total"), F.col("n_terms").alias("n_terms"),
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("part"))

    def compare(counts: pa.Table, sources: pa.Table) -> pa.Table:
        return shard_divergences(counts, sources, top)

    found = materialize(dealt.groupBy("lang", "shard").cogroup(present.groupBy("of", "part")).applyInArrow(compare, FOUND), "divergences")
    summed = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item")))
    listed = found.where("part = 'term'").withColumn("rank", place).where(F.col("rank") <= top)
    return summed.withColumn("rank", place).union(listed)


def source_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences between the sources of every language, and the terms that mark each source."""
    small_batches(spark)
    return source_divergences(spark.read.parquet(f"{data_dir}/documents.parquet"))
