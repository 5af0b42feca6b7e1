"""Divergences between sources, against exact whole-number arithmetic in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from cinelens.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows: list[tuple], min_documents: int, top: int) -> list[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = []
    for lang in documents:
        kept = [term for term, n in documents[lang].items() if n >= min_documents]
        sources = {source: counts[name, source] for name, source in counts if name == lang}

        def shares(counter: Counter) -> dict:
            total = sum(counter[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counter[t] + 5) // total for t in kept}

        of_lang = shares(sum(sources.values(), Counter()))
        own = {source: shares(counter) for source, counter in sources.items()}
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode(), other) for other, q in own.items() if other != source]
            terms = [(of_lang[t] - p[t], t.encode(), t) for t in kept if sources[source][t] and p[t] > of_lang[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(found)


def test_divergences_match_plain_arithmetic(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "SHARD_CELLS", 50)
    draw = random.Random(3)
    words = ["the", "The", "of", "café", "CAFÉ", "naïve", "日本語", "ß", "I", "zebra", "x"] + [f"w{c}" for c in "abcdefghij"]
    rows = [(draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", "", None]),
             "".join(draw.choice(words) + draw.choice([" ", "3", "\0", "\n--"]) for _ in range(draw.randint(0, 40)))) for _ in range(300)]
    rows += [("fr", "a", None), ("fr", "b", ""), ("fr", "c", "one"), ("en", "only digits", "12 34"), ("it", "alone", "uno due"), *rows[:20]]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, term int")
    found = source_audit.source_divergences(docs, min_documents=30, top=4)
    assert sorted(map(tuple, found.collect())) == plain_audit(rows, 30, 4)
    assert source_audit.source_divergences(docs.where("lang = 'xx'")).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, totals = np.array([5, 10**14 + 7, 2**52]), np.array([2**53 - 1, 2**53 - 5, 2**52 + 1])
    assert source_audit.shares(counts, totals).tolist() == [1 + 10**9 * c // t for c, t in zip(counts.tolist(), totals.tolist())]
