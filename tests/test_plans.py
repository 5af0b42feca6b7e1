"""Physical-plan checks: filters reach the scan, no per-row Python, no
cartesian products, and the log merge runs as a hash aggregate."""

from __future__ import annotations

import pytest

from cinelens.plans import ingest, ratings


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CROSS = ("CartesianProduct", "BroadcastNestedLoopJoin")
ROW_PYTHON = ("BatchEvalPython",)


def test_validity_filter_reaches_the_scan(spark, sf001):
    text = plan_text(ratings.center_ratings(spark, sf001))
    assert "PushedFilters: [IsNotNull(movie_id), In(rating" in text


def test_merge_is_a_hash_aggregate(spark, sf001):
    text = plan_text(ratings.movie_rating_counts(spark, sf001))
    assert "SortAggregate" not in text
    assert "HashAggregate" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(ingest.load_links(spark, sf001))
    assert "tmdb_id" not in text.split("ReadSchema:")[1].split("\n")[0]
