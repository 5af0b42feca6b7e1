"""Removal of passages that occur earlier in the corpus, found with suffix arrays.

Texts are cut into overlapping pieces so that equal passages give equal pieces: every
string of PASSAGE_BYTES bytes belongs to the piece around the smallest hash of a short
sample inside it.  Two equal strings therefore have equal samples, and only pieces that
share their sample are compared.  Equal pieces are settled by their hashes.  Different
pieces with one sample (where copies part, or a shared passage begins and ends) meet in
a suffix array, whose repeat groups give all other repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelens.llm.labels import quoted
from cinelens.llm.suffix_arrays import repeat_groups
from cinelens.llm.text import SpanHashes, blocks, flat, small_batches
from cinelens.session import materialize

PASSAGE_BYTES = 100
#: Bytes of the sample that decides which pieces meet.
SAMPLE_BYTES = 32
#: Pieces whose repeats a task settles before it sends the rest on.
HELD_PIECES = 1 << 19
#: Different pieces of one sample that one suffix array takes; more of them are compared by single strings.
GROUP_PIECES = 2000
#: Bytes of pieces that one suffix array covers.
ARRAY_BYTES = 1 << 18

#: Texts looked at to find samples that very many texts hold, and how many of those make one frequent.
PROBED_TEXTS = 10_000
FREQUENT_TEXTS = 10
FREQUENT_SAMPLES = 1 << 16

#: A place is a tag of the text (32 bits) and a byte position (31 bits).
POSITION_BITS = 31
#: Stands for a null id.
NO_ID = -(1 << 63)
PIECE = "sample long, content long, doc long, place long, size int, repeated boolean"
PIECE_NAMES = [field.split()[0] for field in PIECE.split(", ")]


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def cut_pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[SpanHashes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces: ``(hashes, text, first, end, sample)``, where piece i holds the strings
    of PASSAGE_BYTES bytes that start from ``first[i]`` on and before ``end[i]``."""
    hashes = SpanHashes(data)
    none = np.zeros(0, np.int64)
    if len(data) < PASSAGE_BYTES:
        return hashes, none, none, none, none
    at = np.arange(len(data) - SAMPLE_BYTES + 1)
    samples = hashes.of(at, at + SAMPLE_BYTES)
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    # The position in the low bits makes the first of equal samples the smallest.
    chosen = (_window_minima(samples & ~low | at.astype(np.uint64), PASSAGE_BYTES - SAMPLE_BYTES + 1) & low).astype(np.int64)
    sizes = np.diff(bounds)
    inside = np.repeat(bounds[1:] - PASSAGE_BYTES, sizes)[:len(chosen)] >= np.arange(len(chosen))
    text = np.repeat(np.arange(len(sizes)), sizes)[:len(chosen)]
    new = np.append(True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]) & inside
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(chosen)) - 1
    # A text's last strings reach into the next text and aren't strings of either.
    last = np.minimum(last, bounds[text[first] + 1] - PASSAGE_BYTES)
    return hashes, text[first], first, last + 1, samples[chosen[first]]



def _repeats(pieces: tuple[np.ndarray, ...]) -> np.ndarray:
    """Which pieces equal one at an earlier place."""
    sample, content, doc, place, _ = pieces
    order = np.lexsort((place, doc, content, sample))
    sample, content, doc, place = (column[order] for column in (sample, content, doc, place))
    new = np.append(True, (sample[1:] != sample[:-1]) | (content[1:] != content[:-1]))[:len(order)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    repeated = np.zeros(len(order), bool)
    repeated[order] = (doc != doc[first]) | (place != place[first])
    return repeated


def _marked(pieces: tuple[np.ndarray, ...], repeated: np.ndarray) -> pa.RecordBatch:
    """Repeats need no partner any more: each gets a sample of its own, so that they don't gather
    in one task."""
    sample, content, doc, place, size = pieces
    sample = np.where(repeated, (place * 31 + doc) * 0x5851F42D4C957F2D, sample)
    return pa.record_batch([*map(pa.array, (sample, content, doc, place, size, repeated))], PIECE_NAMES)


def _settled(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    pieces = tuple(map(np.concatenate, zip(*held)))
    return _marked(pieces, _repeats(pieces))


def _single_strings(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of every string of the given pieces, and which piece it is from."""
    counts = end - first
    piece = np.repeat(np.arange(len(first)), counts)
    return np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts - first, counts), piece


def _text_pieces(frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pieces of a task's texts, repeats among them marked.

    Pieces with a frequent sample go on as single strings that meet by a hash of their
    own, so that no task gets a piece of every text that holds a common passage."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in batches:
            docs, tags = batch["doc"].to_numpy(), batch["tag"].to_numpy()
            row = 0
            for texts in blocks(batch["text"]):
                data, bounds = flat(texts)
                hashes, text, first, end, sample = cut_pieces(data, bounds)
                row, text = row + len(texts), text + row
                doc, place = docs[text], tags[text] + first - bounds[text - row + len(texts)]
                stop = end - 1 + PASSAGE_BYTES
                pieces = (sample.view(np.int64), hashes.of(first, stop).view(np.int64), doc, place, (stop - first).astype(np.int32))
                common = np.isin(pieces[0], frequent)
                if common.any():
                    part = tuple(column[common] for column in pieces)
                    again = _repeats(part)  # of equal pieces, only the first has to be taken apart
                    yield _marked(tuple(column[again] for column in part), again[again])
                    at, piece = _single_strings(first[common][~again], end[common][~again])
                    held.append((hashes.of(at, at + PASSAGE_BYTES).view(np.int64), hashes.of(at, at + SAMPLE_BYTES).view(np.int64),
                                 part[2][~again][piece], (part[3] - first[common])[~again][piece] + at, np.full(len(at), PASSAGE_BYTES, np.int32)))
                    pieces = tuple(column[~common] for column in pieces)
                held.append(pieces)
                n_held += sum(len(p[0]) for p in held[-2:])
                if n_held > HELD_PIECES:
                    yield _settled(held)
                    held, n_held = [], 0
        if held:
            yield _settled(held)

    return of


def _frequent_samples(texts: DataFrame) -> np.ndarray:
    """Samples that many of the probed texts hold.  They only decide how pieces are dealt to
    tasks, not which repeats are found."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch["text"]):
                yield pa.record_batch([pa.array(cut_pieces(*flat(part))[4].view(np.int64))], ["sample"])

    share = min(1.0, PROBED_TEXTS / max(1, texts.count()))
    counts = texts.sample(share, seed=1).mapInArrow(of, "sample long").groupBy("sample").count()
    found = counts.where(F.col("count") >= FREQUENT_TEXTS).orderBy(F.desc("count")).limit(FREQUENT_SAMPLES)
    return np.sort(np.array([row.sample for row in found.collect()], np.int64))


def _met(pieces: DataFrame) -> DataFrame:
    """Pieces that equal an earlier one (``repeated``), and the first of each kind where different
    pieces share a sample, with the number of pieces of that sample (``rivals``)."""
    equal = Window.partitionBy("sample", "content").orderBy("doc", "place")
    sharing = Window.partitionBy("sample")
    earliest = (F.first("doc").over(equal) == F.col("doc")) & (F.first("place").over(equal) == F.col("place"))
    met = pieces.repartition("sample").withColumn("repeated", F.col("repeated") | ~earliest)
    met = met.withColumn("rivals", F.when(F.min("content").over(sharing) != F.max("content").over(sharing), F.count("*").over(sharing)))
    return met.where("repeated or rivals is not null")


def _array_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among pieces that come sorted by sample, as places and lengths: all occurrences of
    each repeat group but the first.  Pieces of one sample stay in one suffix array."""

    def repeats(pieces: pa.Table) -> pa.RecordBatch:
        data, bounds = flat(pieces["piece"].combine_chunks())
        doc, place = pieces["doc"].to_numpy(), pieces["place"].to_numpy()
        length, at, groups = repeat_groups(data, bounds, PASSAGE_BYTES)
        piece = np.searchsorted(bounds, at, side="right") - 1
        doc, place = doc[piece], place[piece] + at - bounds[piece]
        order = np.lexsort((place, doc))
        turn = np.empty(len(at), np.int64)
        turn[order] = np.arange(len(at))
        # Occurrences of one place in several groups have different turns, but keep their order.
        first = np.repeat(np.minimum.reduceat(turn, groups[:-1]) if len(length) else turn, np.diff(groups))
        longest = np.zeros(len(data) + 1, np.int32)
        np.maximum.at(longest, at, np.where(turn == first, 0, np.repeat(length, np.diff(groups))).astype(np.int32))
        at, once = np.unique(at, return_index=True)
        found = longest[at] > 0
        return pa.record_batch([pa.array(doc[once][found]), pa.array(place[once][found]), pa.array(longest[at][found])], ["doc", "place", "size"])

    rest: pa.Table | None = None
    for batch in batches:
        rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        sample = rest["sample"].to_numpy()
        begins = np.flatnonzero(np.append(True, sample[1:] != sample[:-1]))
        start = 0
        for cut in begins[1:].tolist():
            if (cut - start) * 2 * PASSAGE_BYTES >= ARRAY_BYTES or cut == begins[-1]:
                yield repeats(rest.slice(start, cut - start))
                start = cut
        rest = rest.slice(start)
    if rest is not None and len(rest):
        yield repeats(rest)


def _identified(docs: DataFrame, text: str) -> DataFrame:
    """``row`` (all columns), and ``doc, tag, text``, by which spans find their document again."""
    words = F.coalesce(F.col(quoted(text)), F.lit(""))
    return docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                       F.shiftleft(F.xxhash64(words).bitwiseAND((1 << 32) - 1), POSITION_BITS).alias("tag"), words.alias("text"))


def earlier_passages(texts: DataFrame) -> DataFrame:
    """Spans ``(doc, tag, start, size)`` of ``texts(doc, tag, text)`` that together cover every
    string of PASSAGE_BYTES bytes that also starts earlier; they may overlap."""
    pieces = texts.select("doc", "tag", "text").mapInArrow(_text_pieces(_frequent_samples(texts)), PIECE)
    met = materialize(_met(pieces), "met_pieces")
    tag = F.shiftleft(F.shiftright("place", POSITION_BITS), POSITION_BITS)
    start = F.col("place").bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
    open_ = met.where("not repeated").groupBy("doc", tag.alias("tag")).agg(
        F.collect_set(F.struct("sample", "place", start.alias("start"), "size", "rivals")).alias("open"))
    data = F.col("text").cast("binary")
    open_ = texts.select("doc", "tag", "text").join(open_, ["doc", "tag"]).select("doc", F.explode(F.transform("open", lambda p: F.struct(
        p["sample"].alias("sample"), p["place"].alias("place"), p["rivals"].alias("rivals"),
        F.substring(data, p["start"] + 1, p["size"]).alias("piece")))).alias("p")).select("doc", "p.*")
    open_ = materialize(open_.distinct(), "open_pieces")
    few, many = open_.where(F.col("rivals") <= GROUP_PIECES), open_.where(F.col("rivals") > GROUP_PIECES)
    found = few.repartition("sample").sortWithinPartitions("sample").mapInArrow(_array_repeats, "doc long, place long, size int")
    strings = many.select("doc", "place", "piece", F.explode(F.sequence(F.lit(0), F.length("piece") - PASSAGE_BYTES)).alias("n"))
    string = F.substring("piece", F.col("n") + 1, F.lit(PASSAGE_BYTES))
    strings = strings.select(F.xxhash64(string).alias("sample"), F.xxhash64(F.lit(1), string).alias("content"), "doc",
                             (F.col("place") + F.col("n")).alias("place"), F.lit(PASSAGE_BYTES).alias("size"), F.lit(False).alias("repeated"))
    spans = [met.where("repeated"), found, _met(strings).where("repeated")]
    spans = spans[0].select("doc", "place", "size").union(spans[1]).union(spans[2].select("doc", "place", "size"))
    return spans.select("doc", tag.alias("tag"), start.alias("start"), "size")


CUT = "struct<n_removed: long, n_spans: long, kept: binary>"


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Bytes and runs removed, and the bytes that are left."""
    removed, runs, kept = [], [], []
    for text, found in zip(texts.cast(pa.binary()), spans):
        data = text.as_py()
        if not found.is_valid:
            removed.append(0), runs.append(0), kept.append(data)
            continue
        start, size = (found.values.field(n).to_numpy().astype(np.int64) for n in range(2))
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate((start + size)[order])
        new = np.append(True, start[1:] > end[:-1])
        start, end = start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]
        removed.append(int((end - start).sum()))
        runs.append(len(start))
        kept.append(b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(data)])))
    return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                      ["n_removed", "n_spans", "kept"])


def _with_cuts(docs: DataFrame, text: str) -> DataFrame:
    texts = _identified(docs, text)
    spans = materialize(earlier_passages(texts), "earlier_passages")
    spans = spans.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    return texts.join(spans, ["doc", "tag"], "left").select("row", "text", F.arrow_udf(_cut, CUT)("text", "spans").alias("cut"))


def without_earlier_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents without the passages that other places hold earlier, all columns kept.

    Removed is every byte covered by a string of PASSAGE_BYTES bytes that also starts
    earlier: in a document with a smaller doc_id, or further ahead in the same one.
    Strings are judged on the texts as given, so a removed passage still counts as
    earlier.  A character of which only some bytes go is dropped.

    A null doc_id is smaller than any other.  Texts that share an id are ordered by a
    hash, and rows that repeat both are one document: each keeps the same text.  Null
    texts stay null, texts shorter than a passage stay as they are, and an empty table
    stays empty.
    """
    cut = _with_cuts(docs, text)
    clean = F.arrow_udf(_decoded, "string")("cut.kept")
    columns = [F.when(F.col("cut.n_removed") > 0, clean).otherwise(F.col(f"row.{quoted(c)}")).alias(c) if c == text
               else F.col(f"row.{quoted(c)}").alias(c) for c in docs.columns]
    return cut.select(*columns)


def _decoded(kept: pa.Array) -> pa.Array:
    return pa.array([data.as_py().decode("utf-8", "ignore") for data in kept], pa.string())


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its bytes occur earlier, and a digest of those left."""
    small_batches(spark)
    cut = _with_cuts(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), "text")
    return cut.select("row.doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans",
                      F.sha2("cut.kept", 256).alias("kept_sha256"))
