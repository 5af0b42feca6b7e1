"""What was known when: weekly charts of the most rated movies, and the facts known before each rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelens.operators.ratings import valid_rows
from cinelens.session import materialize

CHART_PLACES = 20
# A movie's or user's history is added up by spans of this length, each in a task of its own.
SPAN_MICROS = 3_600_000_000

BEFORE = (Window.unboundedPreceding, -1)


def monday(time: str) -> Column:
    """The Monday (UTC) of the week that holds a timestamp, whatever the session's time zone."""
    day = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday


def weekly_movie_charts(log: DataFrame, catalog: DataFrame, places: int = CHART_PLACES) -> DataFrame:
    """week, rank, movie_id, title, n_users, last_rank, n_weeks, best_rank: for each week the catalog
    movies that most users rated, ties to the lower id.

    ``last_rank`` is the place in the calendar week before, NULL if the movie wasn't listed;
    ``n_weeks`` and ``best_rank`` cover all weeks up to this one.
    """
    rated = valid_rows(log).where("rated_at is not null").select(monday("rated_at").alias("week"), "movie_id", "user_id")
    # Repeats go by user first, so that no task gets all users of a popular movie.
    counts = rated.distinct().groupBy("week", "movie_id").agg(F.count(F.lit(1)).alias("n_users"))
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("n_users"), "movie_id"))
    charts = counts.join(catalog.select("movie_id", "title"), "movie_id").withColumn("rank", place).where(F.col("rank") <= places)
    weeks = Window.partitionBy("movie_id").orderBy("week")
    so_far = weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_week_before = F.lag("week").over(weeks) == F.date_sub("week", 7)
    return charts.select(
        "week", "rank", "movie_id", "title", "n_users", F.when(in_week_before, F.lag("rank").over(weeks)).alias("last_rank"),
        F.count(F.lit(1)).over(so_far).alias("n_weeks"), F.min("rank").over(so_far).alias("best_rank"))


def _steps(log: DataFrame) -> DataFrame:
    """Every rating event as a question at the time of rating, and every log row as a step at the
    time from which it is known: by how much it changes the number and the sum of current ratings."""
    pair = ["user_id", "movie_id"]
    # Dealt by pair once; removing repeats and both windows need no further shuffle.
    rows = valid_rows(log).where("ingested_at is not null").repartition(*pair).distinct()
    newest = F.row_number().over(Window.partitionBy(*pair, "rated_at").orderBy(F.desc("ingested_at"), F.desc("rating"))) == 1
    rows = rows.withColumn("asks", newest & F.col("rated_at").isNotNull())
    kinds = F.when(F.col("asks"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))
    rows = rows.withColumn("is_step", F.explode(kinds))
    rows = rows.withColumn("at", F.when(F.col("is_step"), F.greatest("rated_at", "ingested_at")).otherwise(F.col("rated_at")))
    rows = rows.withColumn("version", F.when(F.col("is_step"), F.struct("rated_at", "ingested_at", "rating")))
    # At equal times questions come first: they see only what was known earlier.
    earlier = Window.partitionBy(*pair).orderBy("at", "is_step").rowsBetween(*BEFORE)
    rows = rows.withColumn("held", F.max("version").over(earlier))
    change = F.greatest("held", "version")["rating"] - F.coalesce(F.col("held.rating"), F.lit(0.0))
    return rows.select(
        *pair, "rated_at", "rating", "is_step", "at", F.col("held.rating").alias("previous_rating"),
        (F.col("is_step") & F.col("held").isNull()).cast("long").alias("n"),
        F.when(F.col("is_step"), change).otherwise(0.0).alias("total"))


def _with_totals_before(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``<name>_n`` and ``<name>_mean``: the steps of the row's ``key`` before it, added up.

    Totals of whole spans are carried forward first, as one row at the head of each
    span, so a key's history is spread over as many tasks as it has spans.
    """
    rows = materialize(rows.withColumn("span", F.floor(F.unix_micros("at") / F.lit(SPAN_MICROS))), f"{name}_steps")
    spans = rows.groupBy(key, "span").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    earlier_spans = Window.partitionBy(key).orderBy("span").rowsBetween(*BEFORE)
    carried = spans.select(key, "span", *(F.sum(c).over(earlier_spans).alias(c) for c in ("n", "total")))
    earlier = Window.partitionBy(key, "span").orderBy(F.col("at").asc_nulls_first(), "is_step").rowsBetween(*BEFORE)
    n, total = (F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("n", "total"))
    counted = rows.unionByName(carried, allowMissingColumns=True).withColumns({f"{name}_n": n, f"{name}_mean": total})
    counted = counted.where("at is not null").drop("span")
    return counted.withColumn(f"{name}_mean", F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_mean") / F.col(f"{name}_n")))


def point_in_time_features(log: DataFrame) -> DataFrame:
    """One row per rating event (user_id, movie_id, rated_at) with its ``rating`` and what the
    current ratings were just before it: number and mean of the user's and of the movie's
    ratings, and the user's previous rating of the movie.

    A log row is known once it was both rated and delivered, so rows that arrive late
    never change the facts of earlier ratings.  Sums of half steps are exact, so the
    means don't depend on the order of the rows.
    """
    rows = _with_totals_before(_steps(log), "user_id", "user")
    rows = _with_totals_before(rows, "movie_id", "movie").where("not is_step")
    return rows.select("user_id", "movie_id", "rated_at", "rating", "user_n", "user_mean", "movie_n", "movie_mean", "previous_rating")
