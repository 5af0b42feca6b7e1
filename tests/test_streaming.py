"""The streaming merges, stopped and restarted, equal the batch results."""

from __future__ import annotations

import datetime as dt

from cinelens.operators import ratings as rt
from cinelens.streaming import ratings_stream as rs

SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, ingested_at timestamp"


def _log(spark):
    t = dt.datetime
    rows = [
        (1, 1, 3.0, t(2015, 1, 1), t(2015, 1, 1)), (1, 1, 4.0, t(2015, 2, 1), t(2015, 2, 1)),
        (2, 1, 5.0, t(2015, 1, 5), t(2015, 1, 5)), (2, 1, 5.0, t(2015, 1, 5), t(2015, 1, 5)),
        (2, 2, None, t(2015, 1, 6), t(2015, 1, 6)), (3, None, 2.0, t(2015, 1, 7), t(2015, 1, 7)),
        (1, 1, 1.0, t(2014, 12, 1), t(2015, 6, 1)),  # an old rating delivered late
        (3, 2, 2.5, None, t(2015, 7, 1)), (3, 2, 4.5, t(2015, 3, 1), t(2015, 8, 1)),
    ]
    return rows, spark.createDataFrame(rows, SCHEMA)


def _land(spark, rows, landing, parts):
    for part in parts:
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_ratings_stream_survives_a_restart(spark, tmp_path):
    rows, log = _log(spark)
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")
    _land(spark, rows, landing, [rows[:3], rows[3:6]])

    def start():
        return rs.start_current_ratings_stream(spark, landing, f"{run}/table",
                                               f"{run}/quarantine", f"{run}/checkpoint")

    start().awaitTermination()
    _land(spark, rows, landing, [rows[6:]])
    start().awaitTermination()
    start().awaitTermination()  # nothing new: the table must not change
    got = sorted(map(tuple, rs.current_ratings_table(spark, f"{run}/table").collect()))
    expect = sorted(map(tuple, rt.current_ratings(log).collect()))
    assert got == expect
    assert rs.read_stream_quarantine(spark, f"{run}/quarantine").count() == 2


def test_counts_stream_counts_distinct_raters(spark, tmp_path):
    rows, log = _log(spark)
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")
    _land(spark, rows, landing, [rows[:4]])
    start = lambda: rs.start_rating_counts_stream(spark, landing, f"{run}/counts",
                                                  f"{run}/checkpoint")
    start().awaitTermination()
    _land(spark, rows, landing, [rows[4:]])
    start().awaitTermination()
    got = {r.movie_id: r.n for r in rs.rating_counts_table(spark, f"{run}/counts").collect()}
    expect = {r.movie_id: r.n for r in rt.movie_rating_counts(rt.current_ratings(log)).collect()}
    assert got == expect == {1: 2, 2: 1}
