"""Repeated passages, against plain searches of the same texts (all made up for the tests)."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelens.llm import passages
from cinelens.llm.suffix_arrays import repeat_groups


def plain_groups(texts: list[bytes], at_least: int) -> set:
    """Maximal repeats from every substring of every text."""
    places: dict[bytes, list] = {}
    for n, text in enumerate(texts):
        for i in range(len(text)):
            for j in range(i + at_least, len(text) + 1):
                places.setdefault(text[i:j], []).append((n, i))
    groups = set()
    for part, found in places.items():
        before = {texts[n][i - 1] if i else (n, "begin") for n, i in found}
        after = {texts[n][i + len(part)] if i + len(part) < len(texts[n]) else (n, "end") for n, i in found}
        if len(before) > 1 and len(after) > 1:
            groups.add((len(part), tuple(sorted(found))))
    return groups


def test_repeat_groups_match_all_substrings():
    draw = random.Random(1)
    for trial in range(300):
        texts = [bytes(draw.choices(b"ab\0" if trial % 2 else b"abc", k=draw.randint(0, 14))) for _ in range(draw.randint(0, 5))]
        at_least = draw.randint(1, 4)
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
        length, at, groups = repeat_groups(np.frombuffer(b"".join(texts), np.uint8), bounds, at_least)
        text = np.searchsorted(bounds, at, side="right") - 1
        found = {(int(n), tuple(sorted(zip(text[a:b].tolist(), (at - bounds[text])[a:b].tolist()))))
                 for n, a, b in zip(length, groups, groups[1:])}
        assert found == plain_groups(texts, at_least)


def plain_cuts(rows: list[tuple]) -> dict:
    """Remaining bytes and number of removed runs by id, from a list of all earlier strings."""
    seen, left = set(), {}
    for doc, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = [False] * len(data) + [False]
        for i in range(len(data) - passages.PASSAGE_BYTES + 1):
            string = data[i:i + passages.PASSAGE_BYTES]
            if string in seen:
                gone[i:i + len(string)] = [True] * len(string)
            seen.add(string)
        runs = sum(gone[i] and not gone[i - 1] for i in range(len(data)))
        left[doc] = bytes(x for x, out in zip(data, gone) if not out), runs
    return left


def made_up_texts() -> list[tuple]:
    """Copies, near copies, a passage in every second text, periodic and very long texts."""
    draw = random.Random(7)

    def prose(n: int) -> str:
        return " ".join("".join(draw.choices("abcdefghijklmnoé", k=draw.randint(2, 9))) for _ in range(n))

    common, texts = prose(40), []
    for n in range(60):
        text = prose(60)
        texts += [text, text.replace(" ", "  ", 1)] if n % 7 else [text, text]
        texts.append(prose(draw.randint(0, 30)) + common + prose(20))
    return list(enumerate([*texts, None, "", "x" * 99, "x" * 100, "ab" * 300, "ab" * 60, prose(60_000) + common]))


@pytest.mark.parametrize("group,frequent", [(2000, 10), (2, 10), (2, 10**9), (2000, 10**9)])
def test_removed_bytes_match_a_plain_search(spark, monkeypatch, group, frequent):
    """However pieces are dealt to tasks, the same bytes go."""
    monkeypatch.setattr(passages, "GROUP_PIECES", group)
    monkeypatch.setattr(passages, "FREQUENT_TEXTS", frequent)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    cut = passages._with_cuts(docs, "text").select("row.doc_id", "cut.n_spans", F.sha2("cut.kept", 256)).collect()
    expected = {(doc, runs, hashlib.sha256(data).hexdigest()) for doc, (data, runs) in plain_cuts(rows).items()}
    assert set(map(tuple, cut)) == expected


def test_odd_rows_keep_their_columns(spark):
    passage = "a passage of text that this test repeats in several rows, long enough to count as one of them: 0123456789"
    rows = [(2, passage + " two", "x"), (2, passage + " two", "x"), (None, passage, "y"), (3, None, None), (4, "é" * 60, "z"), (5, "q" + "é" * 60, "z"),
            (6, "é" + passage[::-1], "z"), (7, "ĩ" + passage[::-1], "z")]  # the last byte of é and ĩ is the same
    docs = spark.createDataFrame(rows, "doc_id long, text string, `row.tag` string")
    left = passages.without_earlier_passages(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted(
        [(2, " two", "x"), (2, " two", "x"), (None, passage, "y"), (3, None, None), (4, "é", "z"), (5, "q", "z"),
         (6, "é" + passage[::-1], "z"), (7, "", "z")], key=str)
    assert passages.without_earlier_passages(docs.where("doc_id = 99")).count() == 0
