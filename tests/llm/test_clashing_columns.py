"""Columns of the documents whose names the operators might use themselves come back unchanged."""

from __future__ import annotations

import pytest

from cinelens.llm import line_dedup, mixing, near_dedup, passages

NAMES = ["text_hash", "dropped lines", "lines", "row", "cut", "leaf", "place", "mix leaf", "spans", "doc", "tag", "a.b"]
LINE = "a line of made-up text that several documents hold word for word"


@pytest.mark.parametrize("keep", [
    line_dedup.without_repeated_lines, near_dedup.drop_near_duplicates, passages.without_earlier_passages,
    lambda docs: mixing.mix(docs, mixing.document_levels(), budget=1.0),
], ids=["lines", "near duplicates", "passages", "mixing"])
def test_columns_come_back(spark, keep):
    texts = [f"{LINE}\nbut {word} comes next" for word in ("one thing", "another story altogether", "something else that is new")]
    rows = [(n, text, "en", f"s{n}", len(text), *(f"{name} {n}" for name in NAMES)) for n, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{name}` string" for name in NAMES)
    docs = spark.createDataFrame(rows, schema)
    kept = keep(docs)
    assert kept.dtypes == docs.dtypes
    found = [row.asDict() for row in kept.collect()]
    assert found and all(row[name] == f"{name} {row['doc_id']}" for row in found for name in NAMES)
