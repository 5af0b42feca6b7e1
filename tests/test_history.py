"""Weekly charts and point-in-time facts on small hand-made logs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from cinelens.operators.history import point_in_time_features, weekly_movie_charts

LOG = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, ingested_at timestamp"
START = datetime(2019, 3, 4)  # a Monday


def log(spark, rows):
    """Rows (user, movie, rating, hour rated, hour delivered)."""
    at = lambda hour: None if hour is None else START + timedelta(hours=hour)
    return spark.createDataFrame([(u, m, r, at(a), at(b)) for u, m, r, a, b in rows], LOG).repartition(3)


def facts(frame):
    return {(r.user_id, r.movie_id, int((r.rated_at - START).total_seconds() // 3600)): tuple(r)[3:]
            for r in point_in_time_features(frame).collect()}


def test_a_late_row_counts_once_it_is_delivered(spark):
    rows = [(1, 1, 4.0, 0, 0), (2, 1, 2.0, 1, 50), (3, 1, 5.0, 10, 10), (3, 1, 1.0, 60, 60), (3, 2, 3.0, 61, 61), (4, 1, 3.0, 60, 60)]
    found = facts(log(spark, rows + rows[:2]))  # two rows are delivered twice
    assert found == {
        (1, 1, 0): (4.0, 0, None, 0, None, None),
        (2, 1, 1): (2.0, 0, None, 1, 4.0, None),
        (3, 1, 10): (5.0, 0, None, 1, 4.0, None),  # the row of user 2 isn't there yet
        (3, 1, 60): (1.0, 1, 5.0, 3, 11 / 3, 5.0),
        (4, 1, 60): (3.0, 0, None, 3, 11 / 3, None),  # rated at the same time: not known
        (3, 2, 61): (3.0, 1, 1.0, 0, None, None),
    }


def test_rows_without_a_time_of_rating_are_known_but_older_than_all_others(spark):
    found = facts(log(spark, [(1, 1, 4.0, None, 5), (1, 1, 2.0, 3, 3), (1, 2, 3.0, 4, 4), (1, 3, 3.0, 9, 9), (2, 2, 1.0, None, 1)]))
    assert found[1, 2, 4] == (3.0, 1, 2.0, 1, 1.0, None)
    assert found[1, 3, 9] == (3.0, 2, 2.5, 0, None, None)


def test_later_rows_change_no_earlier_facts(spark):
    rows = [(u, u * h % 5, (u + h) % 10 / 2 + 0.5, 7 * h + u, 7 * h + u + (h % 3) * 20) for u in range(8) for h in range(12)]
    early = [row for row in rows if row[4] < 60]
    whole, part = facts(log(spark, rows)), facts(log(spark, early))
    assert all(whole[event][1:] == part[event][1:] for event in part if event[2] < 60)


def test_charts_know_the_weeks_before(spark):
    week = 7 * 24
    rows = [(u, 1, 3.0, 0, 0) for u in range(3)] + [(0, 1, 5.0, 9, 9), (1, 2, 3.0, week - 1, 900), (2, 2, 3.0, 1, 1), (2, 3, 3.0, 1, 1)]
    rows += [(u, 2, 4.0, week, week) for u in range(3)] + [(1, 1, 4.0, week, week), (1, 9, 4.0, week, week)]
    rows += [(1, 1, 4.0, 3 * week, 3 * week)]
    catalog = spark.createDataFrame([(m, f"m{m}") for m in (1, 2, 3)], "movie_id bigint, title string")
    found = {tuple(r) for r in weekly_movie_charts(log(spark, rows), catalog, places=2).collect()}
    first, second, last = date(2019, 3, 4), date(2019, 3, 11), date(2019, 3, 25)
    assert found == {
        (first, 1, 1, "m1", 3, None, 1, 1), (first, 2, 2, "m2", 2, None, 1, 2),
        (second, 1, 2, "m2", 3, 2, 2, 1), (second, 2, 1, "m1", 1, 1, 2, 1),
        (last, 1, 1, "m1", 1, None, 3, 1),
    }


def test_an_empty_log(spark):
    assert not facts(log(spark, []))
    assert weekly_movie_charts(log(spark, []), spark.createDataFrame([], "movie_id bigint, title string")).count() == 0
