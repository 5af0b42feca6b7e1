"""Delimited-file loaders and table writers on small files the tests write."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from cinelens.sources.sinks import (SnapshotTable, read_quarantine, read_valid_log,
                                    write_checked_log)
from cinelens.sources.tables import SCHEMAS


def write(tmp_path: Path, name: str, text: str) -> str:
    path = tmp_path / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_checked_log_splits_valid_and_quarantine(spark, tmp_path):
    t = dt.datetime(2015, 1, 1)
    log = spark.createDataFrame(
        [(1, 2, 4.0, t, t), (1, None, 4.0, t, t), (1, 2, 6.0, t, t), (1, 2, 4.0, t, t)],
        "user_id bigint, movie_id bigint, rating double, rated_at timestamp, ingested_at timestamp")
    root = str(tmp_path / "checked")
    write_checked_log(log, root)
    assert read_valid_log(spark, root).count() == 2
    assert sorted(r.reason for r in read_quarantine(spark, root).collect()) == [
        "bad_rating", "null_movie"]


def test_snapshot_ignores_uncommitted_versions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"), SCHEMAS["rating_log"])
    assert table.latest() is None and table.read().count() == 0
    t = dt.datetime(2015, 1, 1)
    rows = spark.createDataFrame([(1, 2, 4.0, t, t)], SCHEMAS["rating_log"])
    table.write(rows, 0)
    (tmp_path / "table" / "version=000000000001").mkdir()
    assert table.versions() == [0]
    assert table.read().count() == 1
