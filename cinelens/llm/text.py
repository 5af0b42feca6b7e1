"""Many texts as one flat byte array, with word spans and span hashes.

Arrow hands a task its texts as one buffer.  The operators work on that buffer
with numpy in blocks of bounded size, so no Python code runs per word.  A word
is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Rows that Spark hands to Python at once.  Texts are long, and a task holds a few batches.
BATCH_TEXTS = 1000
#: Bytes of text that one round of numpy calls covers; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), np.frombuffer(WHITE_SPACE, np.uint8))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Bytes that begin a code point in UTF-8.
IS_LEAD = (np.arange(256) & 0xC0) != 0x80

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def small_batches(spark: SparkSession) -> None:
    """Let this session hand texts to Python in small batches, which bounds a task's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_TEXTS))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts into slices of at most ``size`` bytes (one text at least);
    null texts count as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins (one more entry
    than texts).  Takes string or binary arrays without nulls."""
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(bounds), np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and the index of the first word of each text
    (one more entry than texts)."""
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    # A text may end in a word and the next begin with one.
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    first[cuts] = True
    last[cuts - 1] = True
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tuple(tables)


_block_powers = lru_cache(maxsize=1)(_powers)  # longer texts are rare: their powers aren't kept


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SpanHashes:
    """64-bit hashes of any spans of one byte array, each in constant time: spans with
    equal bytes have equal hashes, wherever they lie."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self._inverse = _block_powers(BLOCK_BYTES + 1) if len(data) <= BLOCK_BYTES else _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def span_sums(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:stop]`` for every span; empty spans give 0."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(values) + 1, kind)
    np.cumsum(values, dtype=kind, out=sums[1:])
    return sums[stops] - sums[starts]


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds."""
    return span_sums(values, bounds[:-1], bounds[1:])
