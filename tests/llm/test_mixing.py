"""Selection of documents by source, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinelens.llm import mixing

ROWS = "doc_id long, text string, source string, leaf string, place int"


def select(docs, budget, **settings):
    return mixing.mix(docs, {"source": F.col("source")}, budget, **settings)


def test_repeated_rows_reach_the_budget(spark):
    rows = [(1, "five words in this text", "a", "x", n % 2) for n in range(10)]
    docs = spark.createDataFrame(rows, ROWS).repartition(3)
    for budget in (0.1, 0.5, 0.7, 1.0):
        assert select(docs, budget).count() == round(10 * budget)
    mixed = spark.createDataFrame([*rows, *((n, "five other words right here", "a", "y", 0) for n in range(2, 32))], ROWS)
    for budget in (0.1, 0.5, 0.9):
        assert abs(select(mixed, budget).count() - 40 * budget) <= 1


def test_sources_reach_their_targets(spark):
    """Source b weighs four times its size, so it comes twice at most and a gives the rest."""
    rows = [(n, "one two three four", "b" if n % 10 == 0 else "a", None, 1) for n in range(200)]
    weights = spark.createDataFrame([("source", "a", 0.5), ("source", "b", 0.5)], "level string, name string, weight double")
    docs = spark.createDataFrame([*rows, (900, None, None, "z", 2), (901, " ", "a", "z", 2)], ROWS)
    chosen = select(docs, 0.5, weights=weights)
    assert chosen.columns == docs.columns
    counts = Counter(row.source for row in chosen.collect())
    assert counts == {"b": 40, "a": 60 + 1, None: 1}
    times = Counter(row.doc_id for row in chosen.where("source = 'b'").collect())
    assert set(times.values()) == {2}
    again = select(docs.repartition(5), 0.5, weights=weights)
    assert sorted(r.doc_id for r in again.collect()) == sorted(r.doc_id for r in chosen.collect())


def test_no_documents(spark):
    assert select(spark.createDataFrame([], ROWS), 0.5).count() == 0


@pytest.mark.parametrize("epochs", [1, 3])
def test_budget_of_unequal_documents(spark, epochs):
    docs = spark.createDataFrame([(n, "w " * (n % 17 + 1), "a", None, 0) for n in range(300)], ROWS)
    total = sum(n % 17 + 1 for n in range(300))
    words = sum(len(r.text.split()) for r in select(docs, 0.6 * epochs, max_epochs=epochs).collect())
    assert 0 <= words - 0.6 * epochs * total < 17
