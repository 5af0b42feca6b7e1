"""Byte-pair encoding of texts with a public vocabulary, and decoding.

Reads the JSON files of the ``tokenizers`` library whose BPE marks word ends and
whose texts are composed (NFC) and lower-cased.  A task encodes each distinct word
once: the symbols of all new words lie in one array, and every round merges the
lowest-ranked pair of each word.
"""

from __future__ import annotations

import json
import os
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelens.llm.labels import quoted
from cinelens.llm.text import blocks, small_batches

VOCABULARY = "word_bpe_49k.json"
#: Distinct words that a task remembers; it then starts afresh.
KNOWN_WORDS = 1 << 17
NO_RANK = np.int64(1 << 40)


def _byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it can be printed, otherwise the
    next one from U+0100 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printed else chr(next(others)) for b in range(256)]


def take_spans(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of all spans, one after the other."""
    shift = starts - np.append(0, np.cumsum(sizes)[:-1]) if len(sizes) else starts
    return values[np.repeat(shift, sizes) + np.arange(sizes.sum())]


class Bpe:
    """Vocabulary and merges of one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            layout = json.load(file)
        model = layout["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in layout["added_tokens"]}
        self._special = special
        self._tokens = [None] * (max([*ids.values(), *special.values()]) + 1)
        for token, at in chain(ids.items(), special.items()):
            self._tokens[at] = token
        self._pattern = layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace("\\s", "\\p{White_Space}")
        characters = _byte_characters()
        self._inner = np.array([ids[c] for c in characters], np.int64)
        self._final = np.array([ids[c + suffix] for c in characters], np.int64)
        pairs = np.array([(ids[a] << 32) + ids[b] for a, b in model["merges"]], np.int64)
        merged = np.array([ids[a + b] for a, b in model["merges"]], np.int64)
        ranks = np.arange(len(pairs))
        first_use = np.full(len(self._tokens), len(pairs))
        np.minimum.at(first_use, pairs >> 32, ranks)
        np.minimum.at(first_use, pairs & 0xFFFFFFFF, ranks)
        order = np.argsort(pairs)
        self._pairs, self._ranks, self._merged = pairs[order], ranks[order], merged
        # Equal pairs of a word merge together unless their result could merge before them.
        self._together = first_use[merged] > ranks
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._starts, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_known", "_ids", "_starts", "_sizes", "_find", "_split")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self._forget()

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words, one after the other, and how many each word has."""
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self._inner[data]
        symbols[ends - 1] = self._final[data[ends - 1]]
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        done = []
        while len(symbols):
            pairs = (symbols[:-1] << 32) + symbols[1:]
            at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
            ranks = np.append(np.where((self._pairs[at] == pairs) & (word[:-1] == word[1:]), self._ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(first, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            ready = lowest == NO_RANK
            if ready.any():
                done.append((word[ready], symbols[ready]))
                word, symbols, ranks, lowest = word[~ready], symbols[~ready], ranks[~ready], lowest[~ready]
            hits = np.flatnonzero(ranks == lowest)
            if not len(hits):
                break
            # Of pairs that overlap, every other one merges, from the left.
            new_run = np.append(True, (hits[1:] != hits[:-1] + 1) | (word[hits[1:]] != word[hits[:-1]]))
            run_start = hits[np.flatnonzero(new_run)][np.cumsum(new_run) - 1]
            new_word = np.append(True, word[hits[1:]] != word[hits[:-1]])
            hits = hits[((hits - run_start) % 2 == 0) & (self._together[ranks[hits]] | new_word)]
            symbols[hits] = self._merged[ranks[hits]]
            left = np.ones(len(symbols), bool)
            left[hits + 1] = False
            word, symbols = word[left], symbols[left]
        if not done:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        word, symbols = map(np.concatenate, zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(words))

    def _words(self, text: str) -> list[str]:
        if "<" in text and any(s in text for s in self._special):
            parts = self._split.split(text)
            return [w for part in parts for w in ([part] if part in self._special else self._words(part))]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self._find(text.lower())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of every text."""
        self._find = regex.compile(self._pattern).findall
        self._split = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        parts = [self._encode_block(block) for block in blocks(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def _encode_block(self, texts: pa.Array) -> pa.Array:
        words = [self._words(text) for text in texts.to_pylist()]
        if len(self._known) > KNOWN_WORDS:
            self._forget()
        new = list(set(chain.from_iterable(words)).difference(self._known))
        if new:
            plain = [w for w in new if w not in self._special]
            marks = [w for w in new if w in self._special]
            ids, sizes = self.encode_words([w.encode() for w in plain])
            sizes = np.append(sizes, np.ones(len(marks), np.int64))
            self._known.update(zip(plain + marks, range(len(self._known), len(self._known) + len(new))))
            self._starts = np.append(self._starts, len(self._ids) + np.cumsum(sizes) - sizes)
            self._sizes = np.append(self._sizes, sizes)
            self._ids = np.concatenate((self._ids, ids, [self._special[m] for m in marks])).astype(np.int64)
        places = np.fromiter(map(self._known.__getitem__, chain.from_iterable(words)), np.int64)
        sizes = self._sizes[places]
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(list(map(len, words))))]
        ids = take_spans(self._ids, self._starts[places], sizes)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))

    def decode(self, lists: pa.Array) -> pa.Array:
        """Tokens of every list of ids, joined by single spaces, word-end marks included; ids
        that the vocabulary lacks, and nulls, are left out."""
        tokens = pa.array(self._tokens, pa.string())
        texts = []
        for at in range(0, len(lists), 256):
            part = lists.slice(at, 256)
            ids, sizes = part.flatten(), part.value_lengths().fill_null(0).to_numpy()
            known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))).fill_null(False)
            if not pc.all(known).as_py():
                text_of = np.repeat(np.arange(len(part)), sizes)[known.to_numpy(zero_copy_only=False)]
                ids, sizes = ids.filter(known), np.bincount(text_of, minlength=len(part))
            ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
            texts.append(pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(ids)), " "))
        return pa.concat_arrays(texts) if texts else pa.array([], pa.string())


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(bpe: Bpe, text: str = "text") -> Column:
    """Token ids of a text column; null texts count as empty and have none."""
    return F.arrow_udf(bpe.encode, "array<int>")(F.col(text))


def decode(bpe: Bpe, ids: str) -> Column:
    """Text of a column of token ids; null lists give an empty text."""
    return F.arrow_udf(bpe.decode, "string")(F.col(ids))


def encode_and_decode(bpe: Bpe, text: str = "text") -> Column:
    """Struct column with the token ``ids`` of a text column and the ``decoded`` text.

    Both come from one call: a second one would need a second Python worker for
    each task, and send the ids there and back."""

    def of(texts: pa.Array) -> pa.Array:
        ids = bpe.encode(texts)
        return pa.StructArray.from_arrays([ids, bpe.decode(ids)], ["ids", "decoded"])

    return F.arrow_udf(of, "ids array<int>, decoded string")(F.col(text))


def encoded_document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the decoded text."""
    small_batches(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", encode_and_decode(Bpe(vocabulary_path())).alias("t")).select(
        "doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("t.ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"))


def encode_documents(docs: DataFrame, bpe: Bpe) -> DataFrame:
    """Documents with their token ids, their number, and the text that these decode to.
    Columns that already have these names are replaced."""
    found = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), encode_and_decode(bpe).alias("t"))
    columns = {name: F.col(f"row.{quoted(name)}") for name in docs.columns}
    columns |= {"token_ids": F.col("t.ids"), "n_tokens": F.size("t.ids"), "decoded": F.col("t.decoded")}
    return found.select(*(column.alias(name) for name, column in columns.items()))
