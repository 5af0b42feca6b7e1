"""Removal of lines that repeat across documents, small changes included."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.llm.components import connected_components
from cinelens.llm.labels import quoted
from cinelens.llm.text import BASE, LOWER, SpanHashes, blocks, flat, mix, small_batches, word_spans
from cinelens.session import materialize

#: Blocks of a line's fingerprint, and bits of each.  A word votes on the bits of one block only, so a
#: changed word touches two blocks at most and the others stay as they are.
BLOCKS, BLOCK_BITS = 8, 33
#: Long lines are compared if they agree in one block, short ones if they agree in two of four pairs of
#: blocks.  Lines of a length between count as both.
LONG_LINE = 12
#: Short lines deal their words to blocks in several ways: each way with the most words it is for.
SHORT_LINES = (26, 26, 14, 14)
#: Longer words (in bytes), such as lines in scripts without spaces, vote in pieces.
LONG_WORD = 24
#: Bytes that a block of a long line stands for at least: articles alone meet in too many lines.
BLOCK_BYTES_LEAST = 12
#: Bits that hold the bytes of a word (longer ones count as the most they can say), and those that vote.
SIZE_BITS, VOTES = 9, np.uint64((1 << BLOCK_BITS) - 1)
#: Lines whose words fit one sort: what is left of 64 bits names line and block.
LINES_AT_ONCE = (1 << 64 - BLOCK_BITS - SIZE_BITS) // BLOCKS
MIN_SIMILARITY = 0.8
#: Lines of one block value that are compared in one piece.
TILE_ROWS = 4096

LINE = "line int, key long, blocks array<long>"
#: Three counters side by side in one number, for each value of three bits.
LANE_BITS = 21
LANES = np.array([sum((bits >> n & 1) << LANE_BITS * n for n in range(3)) for bits in range(8)], np.int64)


def _times(values: np.ndarray, factor: int) -> np.ndarray:
    return values * np.uint64((factor * BASE | 1) % (1 << 64))


def _pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every word, long ones cut where their own bytes say so: a change
    moves only the cuts beside it."""
    long_ = ends - starts > LONG_WORD
    if not long_.any():
        return starts, ends
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts[long_] + 3] = 1
    inside[ends[long_]] = -1
    at = np.flatnonzero(np.cumsum(inside, dtype=np.int8))
    before = data[at - 3].astype(np.uint64) << np.uint64(16) | data[at - 2].astype(np.uint64) << np.uint64(8) | data[at - 1]
    cuts = at[mix(_times(before + np.uint64(1), 1)) >> np.uint64(61) == 0]
    return np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))


def _fingerprints(words: np.ndarray, sizes: np.ndarray, line: np.ndarray, n_lines: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """SimHash of every line, block by block, with the number and bytes of the words that voted.
    Repeats vote once, and of two words both must agree on a bit, so no single word decides a block."""
    # Line, block, votes and size of a word in one number, which sorts faster than four.
    most = (1 << SIZE_BITS) - 1
    packed = (line * BLOCKS + (words >> np.uint64(61)).astype(np.int64)) << BLOCK_BITS | (words & VOTES).astype(np.int64)
    packed = np.sort(packed.view(np.uint64) << np.uint64(SIZE_BITS) | np.minimum(sizes, most).astype(np.uint64))
    votes = packed >> np.uint64(SIZE_BITS)
    kept = np.append(True, votes[1:] != votes[:-1])
    sizes, words = (packed[kept] & np.uint64(most)).astype(np.int64), votes[kept].view(np.int64)
    slot = words >> BLOCK_BITS
    first = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
    total = np.diff(first, append=len(slot))
    bits = np.zeros(len(first), np.int64)
    for at in range(0, BLOCK_BITS, 3):
        votes = np.add.reduceat(LANES[words >> at & 7], first)
        for n in range(3):
            bits |= ((votes >> LANE_BITS * n & (1 << LANE_BITS) - 1) * 2 > total).astype(np.int64) << at + n
    prints, heavy = np.zeros((2, n_lines * BLOCKS), np.int64)
    prints[slot[first]], heavy[slot[first]] = bits + 1, np.add.reduceat(sizes, first)
    count = np.bincount(slot, minlength=n_lines * BLOCKS)
    return prints.view(np.uint64).reshape(-1, BLOCKS), count.reshape(-1, BLOCKS), heavy.reshape(-1, BLOCKS)


def _block_values(words: np.ndarray, sizes: np.ndarray, line: np.ndarray, n_lines: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines and the values under which they meet others: blocks of their fingerprints that
    stand for enough of the line.  Words come in order of their lines."""
    if n_lines > LINES_AT_ONCE:
        parts = []
        for low in range(0, n_lines, LINES_AT_ONCE):
            a, b = np.searchsorted(line, (low, low + LINES_AT_ONCE))
            rows, values = _block_values(words[a:b], sizes[a:b], line[a:b] - low, min(LINES_AT_ONCE, n_lines - low))
            parts.append((rows + low, values))
        return tuple(map(np.concatenate, zip(*parts)))
    n_words = np.bincount(line, minlength=n_lines)
    found = []
    for deal, most in enumerate(SHORT_LINES):
        if deal:
            kept = (n_words <= most)[line]
            words, sizes, line = words[kept], sizes[kept], line[kept]
        if not len(words):
            break
        prints, count, heavy = _fingerprints(mix(_times(words, 2 * deal + 3)), sizes, line, n_lines)
        if not deal:
            for n in range(BLOCKS):
                rows = np.flatnonzero((n_words >= LONG_LINE) & (count[:, n] > 1) & (heavy[:, n] >= BLOCK_BYTES_LEAST))
                found.append((rows, mix(_times(prints[rows, n], n + 1))))
            whole = heavy.sum(axis=1)
        pairs = mix(_times(prints[:, ::2], 21)) + prints[:, 1::2]
        count, heavy = count[:, ::2] + count[:, 1::2], heavy[:, ::2] + heavy[:, 1::2]
        for a in range(BLOCKS // 2):
            for b in range(a):
                held, words_held = heavy[:, a] + heavy[:, b], count[:, a] + count[:, b]
                rows = np.flatnonzero((n_words <= most) & np.where(words_held > 1, held * 3 >= whole, held * 2 >= whole))
                value = _times(mix(_times(pairs[rows, a], 31)) + pairs[rows, b], 100 * deal + 10 * a + b + 41)
                found.append((rows, mix(value)))
    rows, values = map(np.concatenate, zip(*found))
    order = np.argsort(rows, kind="stable")
    return rows[order], values[order]


def line_prints(texts: pa.Array) -> pa.Array:
    """For each text its lines that hold a word: number, hash of the normalised line (A-Z
    lower-cased, words joined by one space), and block values of its fingerprint."""
    parts = []
    for block in blocks(texts):
        data, bounds = flat(block)
        data = LOWER[data]
        starts, ends, _ = word_spans(data, bounds)
        breaks = np.flatnonzero(data == 10)
        text_of = np.searchsorted(bounds, starts, side="right") - 1
        line_of = np.searchsorted(breaks, starts)
        line_of = line_of - np.searchsorted(breaks, bounds[:-1])[text_of]  # counted from 0 in each text
        first = np.flatnonzero(np.append(True, (text_of[1:] != text_of[:-1]) | (line_of[1:] != line_of[:-1]))[:len(starts)])
        keys, values, cuts = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(1, np.int32)
        if len(first):
            hashes = SpanHashes(data)
            words = hashes.of(starts, ends)
            place = np.arange(len(words)) - np.repeat(first, np.diff(first, append=len(starts)))
            keys = np.add.reduceat(mix(words + place.astype(np.uint64) * np.uint64(BASE)), first)
            begin, end = _pieces(data, starts, ends)
            if len(begin) > len(starts):
                words = hashes.of(begin, end)
            rows, values = _block_values(words, end - begin, np.searchsorted(starts[first], begin, side="right") - 1, len(first))
            cuts = np.searchsorted(rows, np.arange(len(first) + 1)).astype(np.int32)
        lines = pa.StructArray.from_arrays([
            pa.array(line_of[first].astype(np.int32)), pa.array(keys.view(np.int64)),
            pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.view(np.int64)))], ["line", "key", "blocks"])
        ends_ = np.searchsorted(text_of[first], np.arange(len(block) + 1)).astype(np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(ends_), lines))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct(
        [("line", pa.int32()), ("key", pa.int64()), ("blocks", pa.list_(pa.int64()))])))


def distance(a: bytes, b: bytes, most: int | None = None) -> int:
    """Edit distance in bytes, one column of the table at a time as bits of one number.  Once it
    must come out above ``most``, any such number is returned."""
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    stop = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[:len(a) - stop], b[:len(b) - stop]
    if not a or not b:
        return len(a) + len(b)
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    up, down, found = full, 0, len(a)
    end = len(b) + (len(a) + len(b) if most is None else most)
    for n, y in enumerate(b):
        if found + n > end:  # each byte left lowers it by one at most
            return found + n - len(b)
        equal = where.get(y, 0)
        flat_ = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (full & ~(flat_ | up)), up & flat_
        found += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = fall | (full & ~((equal | down) | rise)), rise & (equal | down)
    return found


def similar(a: bytes, b: bytes, at_least: float = MIN_SIMILARITY) -> bool:
    """Whether the edit distance is at most ``1 - at_least`` of the longer line."""
    most = int((1 - at_least) * max(len(a), len(b)) + 1e-9)
    return abs(len(a) - len(b)) <= most and distance(a, b, most) <= most


def shared_buckets(lines: DataFrame) -> DataFrame:
    """For each of the distinct lines ``(key, blocks)`` that has company the buckets to
    compare it in, with their sizes.  Of buckets that hold the same lines one is enough."""
    dealt = lines.select(F.explode("blocks").alias("bucket"), "key")
    sizes = dealt.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("key")).alias("held")).where("size > 1")
    sizes = materialize(sizes.groupBy("held", "size").agg(F.min("bucket").alias("bucket")).select("bucket", "size"), "line_buckets")
    return dealt.join(sizes, "bucket").groupBy("key").agg(F.collect_list(F.struct("bucket", "size")).alias("buckets"))


def _links(rows: list[tuple]) -> Iterator[tuple[int, int]]:
    """Links between lines ``(key, ..., text)`` that connect all similar ones; lines that are
    connected already aren't compared."""
    group = np.arange(len(rows))
    bytes_ = np.stack([np.bincount(np.frombuffer(text, np.uint8), minlength=256) for *_, text in rows])
    sizes = bytes_.sum(axis=1)
    for i in range(len(rows) - 1):
        near = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        near = near[np.abs(sizes[near] - sizes[i]) <= (1 - MIN_SIMILARITY) * np.maximum(sizes[near], sizes[i]) + 1e-9]
        # Every edit removes one surplus byte at most.
        surplus = np.maximum(bytes_[near] - bytes_[i], 0).sum(axis=1)
        surplus = np.maximum(surplus, surplus + sizes[i] - sizes[near])
        near = near[surplus <= (1 - MIN_SIMILARITY) * np.maximum(sizes[near], sizes[i]) + 1e-9]
        while len(near := near[group[near] != group[i]]):
            j, near = near[0], near[1:]
            if similar(rows[i][-1], rows[j][-1]):
                group[group == group[j]] = group[i]
                yield rows[i][0], rows[j][0]


def similar_lines(lines: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct lines ``(key, text, buckets)`` that share a
    bucket and are similar."""
    tiles = F.ceil(F.col("b.size") / TILE_ROWS).cast("int")
    tiled = lines.select("key", F.col("text").cast("binary").alias("text"), F.explode("buckets").alias("b")) \
        .withColumn("tile", F.pmod(F.xxhash64("key"), tiles).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    tiled = tiled.select("key", "b.bucket", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "text")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple[int, int]] = []
        for _, group in groupby(rows, key=lambda row: row[1:4]):
            found += _links(list(group))
            if len(found) > 10_000:
                yield pa.record_batch(list(map(pa.array, zip(*found))), ["a", "b"])
                found = []
        if found:
            yield pa.record_batch(list(map(pa.array, zip(*found))), ["a", "b"])

    return tiled.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "key").mapInArrow(link, "a long, b long")


def _pick_lines(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The normalised lines with the wanted numbers."""
    found = []
    for text, numbers in zip(texts.to_pylist(), wanted.to_pylist()):
        lines = text.split("\n")
        found.append([b" ".join(lines[n].encode().lower().split()).decode() for n in numbers])
    return pa.array(found, pa.list_(pa.string()))


def _cut_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines of the given numbers; null if no line with a word is left."""
    found = []
    for text, numbers in zip(texts.to_pylist(), dropped.to_pylist()):
        if numbers:
            gone = set(numbers)
            text = "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone)
            text = text if text.encode().split() else None
        found.append(text)
    return pa.array(found, pa.string())


def repeated_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """The lines to remove: ``(doc_id, text_hash, lines)`` with line numbers from 0.

    Lines form a group if they are equal but for case and spacing, or if chains of
    similar ones connect them.  The first line of each
    group stays: that of the smallest doc_id (null first), then text hash, then
    number.  Rows that repeat id and text count as one document.  Lines without a
    word, and null texts, have no part in this.
    """
    hashed = docs.select("doc_id", F.col(text).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    lines = hashed.select("doc_id", "text_hash", F.explode(F.arrow_udf(line_prints, f"array<struct<{LINE}>>")("text")).alias("l"))
    lines = materialize(lines.select(F.struct("doc_id", "text_hash", "l.line").alias("at"), "l.key", "l.blocks"), "lines")
    distinct = materialize(lines.groupBy("key").agg(F.first("blocks").alias("blocks"), F.min("at").alias("at")), "distinct_lines")
    close = materialize(shared_buckets(distinct), "close_lines")
    picked = distinct.join(close, "key").groupBy("at.doc_id", "at.text_hash").agg(
        F.sort_array(F.collect_list(F.struct("at.line", "key", "buckets"))).alias("picked"))
    picked = _same_text(hashed, picked, "inner")
    texts = F.arrow_udf(_pick_lines, "array<string>")("text", F.col("picked.line"))
    picked = picked.select(F.explode(F.arrays_zip("picked", texts.alias("text"))).alias("p")).select("p.picked.key", "p.text", "p.picked.buckets")
    groups = materialize(connected_components(similar_lines(picked)), "line_groups")
    grouped = lines.join(groups, lines["key"] == groups["node"], "left").select("at", F.coalesce("root", "key").alias("group"))
    grouped = materialize(grouped, "grouped_lines")
    firsts = materialize(grouped.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1"), "first_lines")
    return grouped.join(firsts, "group").where("not (at <=> first)").groupBy("at.doc_id", "at.text_hash").agg(
        F.collect_set("at.line").alias("lines"))


def _same_text(hashed: DataFrame, other: DataFrame, how: str) -> DataFrame:
    other = other.withColumnsRenamed({"doc_id": "other id", "text_hash": "other hash"})
    same = (F.col("text_hash") == F.col("other hash")) & F.col("doc_id").eqNullSafe(F.col("other id"))
    return hashed.join(other, same, how).drop("other id", "other hash")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without their repeated lines, ``n_chars`` brought up to date if there is one.

    Documents of which no line with a word is left go; those that had none from the
    start stay as they are.  All columns are kept.
    """
    rows = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    rows = _same_text(rows, repeated_lines(docs), "left")
    text, changed = F.col("row.text"), F.col("lines").isNotNull()
    rows = rows.withColumn("cut", F.when(changed, F.arrow_udf(_cut_lines, "string")(text, "lines")).otherwise(text))
    rows = rows.where("cut is not null or lines is null")
    columns = {name: F.col(f"row.{quoted(name)}") for name in docs.columns} | {"text": F.col("cut")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length("cut")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that has a line left once repeated lines are removed from all."""
    small_batches(spark)
    return without_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
