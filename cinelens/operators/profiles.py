"""New users' rating profiles: offered-movie answers, external-id lists and
typed title lines, each resolved to catalog movie ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.functions.text import strip_ws, title_key

# The id the single default new user gets.
DEFAULT_NEW_USER = 2147483647
# A typed rating must be a plain decimal number.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def profile_ratings(answers: DataFrame, offered: DataFrame) -> DataFrame:
    """Latest answer per (user, movie) among offered movies; a skipped (NULL)
    latest answer gives no row.  Values are kept as typed.

    ``offered`` is a bounded sample (the elicitation draw), so it is broadcast
    into a semi-join.  Answers without a user column get the default user."""
    if "user_id" not in answers.columns:
        answers = answers.withColumn("user_id", F.lit(DEFAULT_NEW_USER).cast("bigint"))
    if "answered_at" not in answers.columns:
        answers = answers.withColumn("answered_at", F.lit(None).cast("timestamp"))
    kept = answers.join(F.broadcast(offered.select("movie_id")), "movie_id", "left_semi")
    order = F.struct(
        F.col("answered_at").isNotNull().alias("a0"),
        F.col("answered_at").alias("a1"),
        F.col("rating").isNotNull().alias("a2"),
        F.col("rating").alias("rating"),
    )
    latest = kept.groupBy("user_id", "movie_id").agg(F.max(order).alias("w"))
    return latest.select("user_id", "movie_id", F.col("w.rating").alias("rating")).where(
        F.col("rating").isNotNull()
    )


def resolve_imdb_ratings(profiles: DataFrame, links: DataFrame) -> DataFrame:
    """Ratings keyed by external title number, re-keyed to catalog ids; a
    number linked to two movies gives both, repeats are kept."""
    rated = profiles.where(F.col("rating").isNotNull())
    linked = links.where(F.col("imdb_id").isNotNull()).select("imdb_id", "movie_id")
    return rated.join(linked, "imdb_id").select("user_id", "movie_id", "rating")


def catalog_title_keys(catalog: DataFrame) -> DataFrame:
    """movie_id, title_key, n_movies (catalog movies sharing the key)."""
    keyed = catalog.select("movie_id", title_key(F.col("title")).alias("title_key"))
    shared = keyed.groupBy("title_key").agg(F.count(F.lit(1)).alias("n_movies"))
    return keyed.join(shared, "title_key").select("movie_id", "title_key", "n_movies")


def parse_title_lines(lines: DataFrame) -> DataFrame:
    """user_id, title, rating from ``title<TAB>rating`` lines; lines with no
    tab or a rating that is not a decimal number are dropped."""
    tab = F.instr(F.col("line"), "\t")
    title = F.expr("substring(line, 1, instr(line, '\t') - 1)")
    text = strip_ws(F.expr("substring(line, instr(line, '\t') + 1)"))
    return (
        lines.where(tab > 0)
        .select("user_id", title.alias("title"), text.alias("rating_text"))
        .where(F.col("rating_text").rlike(_DECIMAL))
        .select("user_id", "title", F.col("rating_text").cast("double").alias("rating"))
    )


def resolve_title_ratings(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Typed title lines matched to the single catalog movie with their key;
    ambiguous and unknown titles are dropped, repeated lines kept."""
    parsed = parse_title_lines(lines).withColumn("title_key", title_key(F.col("title")))
    unique = keys.where(F.col("n_movies") == 1).select("title_key", "movie_id")
    return parsed.join(unique, "title_key").select("user_id", "movie_id", "rating")


def mean_per_pair(ratings: DataFrame) -> DataFrame:
    """Replace repeated (user, movie) rows by their mean rating."""
    return ratings.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating"))

