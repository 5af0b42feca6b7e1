"""Jobs that load, validate and merge the raw tables of a data folder.

Each job takes a session and the folder holding the ``<table>.parquet``
files, and returns a DataFrame.  Jobs that must leave a table behind write it
under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cinelens.operators import features as feat
from cinelens.operators import ratings as rt
from cinelens.operators import tag_profiles as tp
from cinelens.session import materialize, work_path
from cinelens.sources.csv_files import import_files, read_crew_tsv
from cinelens.sources.ratings_table import RatingsTable
from cinelens.sources.sinks import read_valid_log, write_checked_log
from cinelens.sources.tables import TableSet


def folder_tag(data_dir: str) -> str:
    """A short stable name for a data folder, used to place derived tables."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def checked_log_path(spark: SparkSession, data_dir: str) -> str:
    """A fresh folder per run, so a result read earlier never loses its files."""
    return work_path(spark, "checked_log", folder_tag(data_dir), unique=True)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ratings as a plan over the raw log (no table written)."""
    return rt.current_ratings(TableSet(spark, data_dir).rating_log)


def current_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ratings written once, for jobs that use them several times
    (each use would otherwise repeat the de-duplication of the whole log)."""
    return materialize(current(spark, data_dir), "current_ratings")


def load_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rating log in one scan, writing the valid rows and the
    quarantine as partitions of one checked table, and return the valid rows."""
    root = checked_log_path(spark, data_dir)
    write_checked_log(TableSet(spark, data_dir).rating_log, root)
    return read_valid_log(spark, root)


def rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected log rows with their reason."""
    return rt.quarantine_rows(TableSet(spark, data_dir).rating_log)


def current_ratings(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the validated log into the ratings table and return the table:
    user_id, movie_id, rating, rated_at.

    ``table_root`` is the table's lasting folder: each run, in any session, merges
    its log into what earlier runs left there.  Without it the table starts empty
    in a new work folder."""
    root = table_root or work_path(spark, "current_ratings", unique=True)
    table = RatingsTable(spark, root)
    table.merge(rt.valid_rows(TableSet(spark, data_dir).rating_log))
    return table.read().drop("ingested_at")


def sql_over_views(spark: SparkSession, data_dir: str, view: str = "rating_log") -> DataFrame:
    """Register the rating log as a temporary view and select from it in SQL."""
    TableSet(spark, data_dir).rating_log.createOrReplaceTempView(view)
    return spark.sql(f"SELECT user_id, movie_id, rating FROM {view}")


def load_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.catalog_titles(TableSet(spark, data_dir).movie_catalog)


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.valid_links(TableSet(spark, data_dir).id_links)


def load_genome_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.distinct_scores(TableSet(spark, data_dir).genome_scores)


def crew_lists(spark: SparkSession, path: str) -> DataFrame:
    """The lists of a headed, tab-separated crew file."""
    return feat.crew_lists(read_crew_tsv(spark, path))


def import_dataset_files(spark: SparkSession, files_dir: str, data_dir: str | None = None) -> DataFrame:
    """Load the data set's five text files into typed tables, and describe every movie from them.

    The tables go to the new folder ``data_dir``, from which other jobs can read them; without
    it they go to the shared work folder."""
    data_dir = data_dir or work_path(spark, "imported", unique=True)
    import_files(spark, files_dir, data_dir)
    return movie_descriptions(spark, data_dir)


def movie_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return feat.describe_movies(t.movie_catalog, t.crew_credits, t.id_links, t.genome_scores, current(spark, data_dir))


def crew_imdb_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.crew_imdb_ids(TableSet(spark, data_dir).crew_credits)


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.movie_genres(TableSet(spark, data_dir).movie_catalog)


def movie_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return feat.movie_crew(t.crew_credits, t.id_links)


def movie_tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.movie_tag_vectors(TableSet(spark, data_dir).genome_scores)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TableSet(spark, data_dir)
    return feat.movie_features(t.movie_catalog, t.crew_credits, t.id_links, t.genome_scores)


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir)


def first_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.first_movie(features(spark, data_dir))


def ratings_with_features(spark: SparkSession, data_dir: str,
                          user_id: int | None = None) -> DataFrame:
    """Every current rating (or one user's, with ``user_id``) with its features."""
    ratings = rt.user_ratings(current(spark, data_dir), user_id)
    # A written side lets adaptive execution split the join at a movie with very many ratings.
    return feat.ratings_with_features(ratings, materialize(features(spark, data_dir), "movie_features"))


def user_content_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    centered = rt.center_ratings(current(spark, data_dir))
    return tp.user_content_profiles(centered, features(spark, data_dir))
