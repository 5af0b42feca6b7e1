"""The lasting ratings table, and the release of intermediate copies."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cinelens import session
from cinelens.plans import ingest
from cinelens.sources.ratings_table import RatingsTable
from cinelens.sources.tables import SCHEMAS


def _log(spark, folder, rows):
    rows = [(*row, dt.datetime(2020, 1, day), dt.datetime(2020, 1, day)) for *row, day in rows]
    spark.createDataFrame(rows, SCHEMAS["rating_log"]).write.parquet(f"{folder}/rating_log.parquet")
    return str(folder)


def test_later_runs_merge_into_the_same_table(spark, tmp_path):
    first = _log(spark, tmp_path / "first", [(1, 1, 3.0, 5), (1, 2, 4.0, 5)])
    second = _log(spark, tmp_path / "second", [(1, 1, 5.0, 9), (1, 2, 1.0, 2), (2, 1, 2.5, 9)])
    root = str(tmp_path / "table")
    ingest.current_ratings(spark, first, root)
    for _ in range(2):  # merging a log again changes nothing
        merged = ingest.current_ratings(spark.newSession(), second, root).collect()
        assert {(r.user_id, r.movie_id, r.rating) for r in merged} == {(1, 1, 5.0), (1, 2, 4.0), (2, 1, 2.5)}
    assert ingest.current_ratings(spark, first).count() == 2


def _files(root) -> dict[str, set[str]]:
    return {part.name: {f.name for f in part.glob("*.parquet")} for part in root.glob("user_group=*")}


def test_a_small_batch_leaves_other_users_files_alone(spark, tmp_path):
    table = RatingsTable(spark, str(tmp_path / "table"))
    day = dt.datetime(2020, 1, 1)
    rows = [(user, 1, 3.0, day, day) for user in range(200)]
    table.merge(spark.createDataFrame(rows, SCHEMAS["rating_log"]))
    before = _files(tmp_path / "table")
    table.merge(spark.createDataFrame([(7, 1, 5.0, dt.datetime(2020, 2, 1), day), (7, 2, 1.0, None, day)], SCHEMAS["rating_log"]))
    after = _files(tmp_path / "table")
    assert len(before) == 8 and sum(before[part] != after[part] for part in before) == 1
    found = {(r.user_id, r.movie_id): r.rating for r in table.read().collect()}
    assert found == {(user, 1): 3.0 for user in range(200)} | {(7, 1): 5.0, (7, 2): 1.0}


def test_a_merge_that_stopped_while_replacing_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    """The stop comes when the old partition is gone and the new one isn't there yet."""
    root, day = tmp_path / "table", dt.datetime(2020, 1, 1)
    RatingsTable(spark, str(root)).merge(spark.createDataFrame([(1, 1, 3.0, day, day), (2, 1, 3.0, day, day)], SCHEMAS["rating_log"]))
    late = spark.createDataFrame([(1, 2, 4.0, day, day)], SCHEMAS["rating_log"])

    def stop(self, staged):
        part = next(place for place in root.glob("user_group=*") if self.spark.read.parquet(str(place)).where("user_id = 1").count())
        part.rename(tmp_path / "gone")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(RatingsTable, "_replace", stop)
        with pytest.raises(RuntimeError):
            RatingsTable(spark, str(root)).merge(late)
    table = RatingsTable(spark, str(root))
    for _ in range(2):
        table.merge(late)
        assert {tuple(r)[:3] for r in table.read().collect()} == {(1, 1, 3.0), (2, 1, 3.0), (1, 2, 4.0)}


def test_copies_are_released(spark, monkeypatch):
    monkeypatch.setattr(session, "_copies", [])
    copy = session.materialize(spark.range(5), "numbers")
    folder = os.path.dirname(copy.inputFiles()[0].removeprefix("file://"))
    assert copy.count() == 5 and os.path.isdir(folder)
    assert session.release_copies(spark) == 1 and not os.path.exists(folder)
    assert session.release_copies(spark) == 0
