"""Fixed schemas and readers for the movie-rating tables.

Every table is read with an explicit schema (no inference pass), so Parquet
scans prune columns and push filters straight from the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "rating_log": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("movie_id", T.LongType()),
            T.StructField("rating", T.DoubleType()),
            T.StructField("rated_at", T.TimestampType()),
            T.StructField("ingested_at", T.TimestampType()),
        ]
    ),
    "movie_catalog": T.StructType(
        [
            T.StructField("movie_id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("genres", T.StringType()),
        ]
    ),
    "id_links": T.StructType(
        [
            T.StructField("movie_id", T.LongType()),
            T.StructField("imdb_id", T.LongType()),
            T.StructField("tmdb_id", T.LongType()),
        ]
    ),
    "crew_credits": T.StructType(
        [
            T.StructField("tconst", T.StringType()),
            T.StructField("directors", T.StringType()),
            T.StructField("writers", T.StringType()),
        ]
    ),
    "genome_tags": T.StructType(
        [T.StructField("tag_id", T.LongType()), T.StructField("tag", T.StringType())]
    ),
    "genome_scores": T.StructType(
        [
            T.StructField("movie_id", T.LongType()),
            T.StructField("tag_id", T.LongType()),
            T.StructField("relevance", T.DoubleType()),
        ]
    ),
    "profile_answers": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("movie_id", T.LongType()),
            T.StructField("rating", T.DoubleType()),
            T.StructField("answered_at", T.TimestampType()),
        ]
    ),
    "imdb_profiles": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("imdb_id", T.LongType()),
            T.StructField("rating", T.DoubleType()),
        ]
    ),
    "title_profiles": T.StructType(
        [T.StructField("user_id", T.LongType()), T.StructField("line", T.StringType())]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` under its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class TableSet:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
