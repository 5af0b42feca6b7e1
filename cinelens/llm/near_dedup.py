"""Near-duplicate documents by SimHash fingerprints compared tile by tile."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cinelens.llm.components import connected_components, merge
from cinelens.llm.labels import quoted
from cinelens.llm.text import small_batches
from cinelens.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: Fingerprints of one side of a comparison task (half a megabyte).
TILE_ROWS = 1 << 16
#: Fingerprints that share one bounding box of bit counts inside a tile.
BOX_ROWS = 16
#: Fingerprints of the other side that one numpy call covers.
STRIP_ROWS = 4096
#: Shingles whose hash bits are added up at once.
BATCH_SHINGLES = 1 << 15


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text: bit i is 1 if it is set in over half of the
    shingles' XXH64 values.  A-Z count as lower case and repeats count each time.  A text
    of fewer words is one shingle; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    starts = np.concatenate(([0], ends[:n - 1] + 1)).tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends[width - 1:].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BATCH_SHINGLES):
        part = hashes[at:at + BATCH_SHINGLES]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column with the fingerprint of a text column, as a signed 64-bit number; a null text
    counts as empty."""

    def of(texts: pa.Array) -> pa.Array:
        prints = [text_fingerprint(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return F.arrow_udf(of, "long")(F.col(text))


def _boxes(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that puts similar bit counts of the four 16-bit quarters together, and the least
    and greatest counts of every run of BOX_ROWS fingerprints."""
    quarters = np.bitwise_count(prints.view(np.uint16).reshape(-1, 4))
    order = np.lexsort(quarters.T)
    quarters = quarters[order].astype(np.int16)
    cuts = np.arange(0, len(prints), BOX_ROWS)
    return order, np.minimum.reduceat(quarters, cuts), np.maximum.reduceat(quarters, cuts)


def near_links(left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Compare two tiles of distinct fingerprints exactly.

    Returns the group of each fingerprint (left ones first), as the smallest index
    in its group.  Runs of fingerprints whose bit counts alone differ by more than
    ``max_bits`` are skipped.
    """
    parent = np.arange(len(left) + len(right))
    if not len(left) or not len(right):
        return parent
    left_order, left_low, left_high = _boxes(left)
    right_order, right_low, right_high = _boxes(right)
    left_rows, right_rows = left[left_order], right[right_order]
    for box, at in enumerate(range(0, len(left), BOX_ROWS)):
        gap = np.maximum(right_low - left_high[box], left_low[box] - right_high)
        close = np.flatnonzero(np.maximum(gap, 0).sum(axis=1) <= max_bits)
        picked = (close[:, None] * BOX_ROWS + np.arange(BOX_ROWS)).ravel()
        picked = picked[picked < len(right)]
        rows = left_rows[at:at + BOX_ROWS, None]
        for strip in range(0, len(picked), STRIP_ROWS):
            part = picked[strip:strip + STRIP_ROWS]
            near = np.flatnonzero(np.bitwise_count(rows ^ right_rows[part]).ravel() <= max_bits)
            if len(near):
                i, j = np.divmod(near, len(part))
                merge(parent, left_order[at + i], len(left) + right_order[part[j]])
    return parent


def _tile_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Copy each fingerprint to every pair of tiles that must compare it.

    A tile holds fingerprints with one number of set bits, at most about TILE_ROWS
    of them.  Two tiles meet once, unless their bit counts differ by more than
    ``max_bits``."""
    counted = prints.withColumn("ones", F.bit_count("print"))
    sizes = dict(counted.groupBy("ones").count().collect())  # 65 rows at most
    tiles = [-(-sizes.get(ones, 0) // TILE_ROWS) for ones in range(65)]
    tiles_of = F.array(*map(F.lit, tiles))
    own = F.get(tiles_of, F.col("ones"))
    counted = counted.withColumn("tile", F.pmod(F.xxhash64("print"), own).cast("int"))
    columns = ["print", "low", "low_tile", "high", "high_tile", "is_low"]
    sides = []
    for is_low in (True, False):
        step = 1 if is_low else -1
        met = counted.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(max_bits)))) \
            .withColumn("other", F.col("ones") + F.lit(step) * F.col("other")).where("other between 0 and 64") \
            .withColumn("n", F.get(tiles_of, F.col("other"))).where("n > 0") \
            .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        if is_low:
            met = met.where("other <> ones or other_tile >= tile")
            met = met.select("print", F.col("ones").alias("low"), F.col("tile").alias("low_tile"),
                             F.col("other").alias("high"), F.col("other_tile").alias("high_tile"), F.lit(True).alias("is_low"))
        else:
            met = met.where("other <> ones or other_tile < tile")
            met = met.select("print", F.col("other").alias("low"), F.col("other_tile").alias("low_tile"),
                             F.col("ones").alias("high"), F.col("tile").alias("high_tile"), F.lit(False).alias("is_low"))
        sides.append(met.select(columns))
    return sides[0].union(sides[1])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (``print``) that connect all of those
    with at most ``max_bits`` differing bits; a group of n in one comparison gives n - 1."""

    def compare(pair: pa.Table) -> pa.Table:
        values = pair["print"].to_numpy().view(np.uint64)
        is_low = pair["is_low"].to_numpy()
        left, right = values[is_low], values[~is_low]
        if not len(right):  # a tile against itself
            right = left
        nodes = np.concatenate((left, right)).view(np.int64)
        parent = near_links(left, right, max_bits)
        linked = np.flatnonzero((parent != np.arange(len(parent))) & (nodes[parent] != nodes))
        return pa.table({"a": nodes[linked], "b": nodes[parent[linked]]})

    pairs = _tile_pairs(prints, max_bits)
    return pairs.groupBy("low", "low_tile", "high", "high_tile").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_bits`` bits.

    Returns one row per document: its id, ``print`` (fingerprint as a signed number)
    and ``component_id``, the smallest id in its group.  Texts that are null, empty or
    without words share fingerprint 0 and are grouped like any other.  Rows with a null
    id get their group's smallest id, or null if the group has none; repeated ids stay
    repeated.  An empty table gives an empty result; other columns are not read.
    """
    prints = materialize(docs.select(F.col(id_column), fingerprint(text, shingle_words).alias("print")), "prints")
    distinct = materialize(prints.groupBy("print").agg(F.min(id_column).alias("first_id")), "distinct_prints")
    groups = materialize(connected_components(fingerprint_links(distinct.select("print"), max_bits)), "print_groups")
    named = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    firsts = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = materialize(named.join(firsts, "root").select("print", "component_id"), "print_components")
    return prints.join(components, "print").select(id_column, "print", "component_id")


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    small_batches(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = near_duplicate_groups(docs)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, with all its
    columns.  Rows with a null id stay; rows that share an id are one document and stay
    or go together."""
    groups = near_duplicate_groups(docs)
    dropped = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*map(quoted, docs.columns))
