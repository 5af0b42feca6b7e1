"""Structured Streaming versions of the rating-log merge.

The rating log arrives as Parquet files in a landing folder.  Two streams
keep derived tables up to date:

- ``start_current_ratings_stream``: each micro-batch quarantines its invalid
  rows and upserts its valid rows into the ratings table, of which only the
  groups of its users are written anew.  The merge is idempotent, so replaying
  a batch after a restart changes nothing: no row is lost or applied twice.
- ``start_rating_counts_stream``: de-duplicates (user, movie) keys in the
  stream's state store and counts distinct raters per movie; progress and
  state live in the checkpoint, so a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinelens.operators import ratings as rt
from cinelens.sources.ratings_table import RatingsTable
from cinelens.sources.sinks import SnapshotTable
from cinelens.sources.tables import SCHEMAS

COUNTS_SCHEMA = T.StructType(
    [T.StructField("movie_id", T.LongType()), T.StructField("n", T.LongType())]
)


# New files that one batch takes at most.  Few large batches rewrite less than many small ones.
FILES_PER_BATCH = 1000


def read_log_stream(spark: SparkSession, landing_dir: str,
                    files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The landing folder as a stream of log rows, oldest files first."""
    return (
        spark.readStream.schema(SCHEMAS["rating_log"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


class _UpsertBatch:
    """foreachBatch body: quarantine invalid rows, upsert valid ones."""

    def __init__(self, table: RatingsTable, quarantine_root: str):
        self.table = table
        self.quarantine_root = quarantine_root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checked = rt.with_reason(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = checked.where(F.col("reason").isNotNull())
            rejected.write.mode("overwrite").parquet(
                f"{self.quarantine_root}/batch={batch_id:012d}"
            )
            self.table.merge(checked.where(F.col("reason").isNull()).drop("reason"))
        finally:
            checked.unpersist()


def start_current_ratings_stream(spark: SparkSession, landing_dir: str, table_root: str,
                                 quarantine_root: str, checkpoint_dir: str, *,
                                 files_per_batch: int = FILES_PER_BATCH,
                                 available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream; with ``available_now`` it stops once the
    files present at start are consumed."""
    table = RatingsTable(spark, table_root)
    writer = (
        read_log_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(_UpsertBatch(table, quarantine_root))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_ratings_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The ratings table: user_id, movie_id, rating, rated_at."""
    return RatingsTable(spark, table_root).read().drop("ingested_at")


def read_stream_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    schema = T.StructType(list(SCHEMAS["rating_log"].fields) + [T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(quarantine_root)


class _WriteCounts:
    """foreachBatch body: the complete counts table as version ``b + 1``."""

    def __init__(self, table: SnapshotTable):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch, batch_id + 1)


def start_rating_counts_stream(spark: SparkSession, landing_dir: str, table_root: str,
                               checkpoint_dir: str, *, files_per_batch: int = FILES_PER_BATCH,
                               available_now: bool = True) -> StreamingQuery:
    """Distinct raters per movie over the valid log rows of the stream.

    The counts table has one row per movie, so each trigger rewrites it whole
    (complete mode); the (user, movie) keys seen so far live in the state
    store, which a large deployment should back with RocksDB."""
    rows = rt.valid_rows(read_log_stream(spark, landing_dir, files_per_batch))
    counts = (
        rows.select("user_id", "movie_id")
        .dropDuplicates(["user_id", "movie_id"])
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    table = SnapshotTable(spark, table_root, COUNTS_SCHEMA)
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_WriteCounts(table))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def rating_counts_table(spark: SparkSession, table_root: str) -> DataFrame:
    return SnapshotTable(spark, table_root, COUNTS_SCHEMA).read()
