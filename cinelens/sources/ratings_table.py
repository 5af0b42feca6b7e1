"""The current-ratings table, of which a merge rewrites only the users it touches.

Users are dealt into groups, and each group is a partition folder.  A merge
reads the groups of its users, writes their new content to a folder of its own,
and then lets Spark replace just these partitions.  If it stops halfway through
that last step, the content is still there, and the next merge puts it in place
first: no rating is lost, and merging the same rows again changes nothing.

One writer at a time may merge; reading while a merge replaces partitions may
fail and has to be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelens.operators.ratings import LOG_COLUMNS, latest_ratings
from cinelens.sources.tables import SCHEMAS

GROUP = "user_group"
# Groups of a new table follow the rows of its first merge, within these bounds.
ROWS_PER_GROUP = 1_000_000
FEWEST_GROUPS, MOST_GROUPS = 8, 4096
_SCHEMA = T.StructType([*SCHEMAS["rating_log"].fields, T.StructField(GROUP, T.IntegerType())])


class RatingsTable:
    """One row per user and movie, the latest one, under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._store = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        place = self._path(folder)
        return [f.getPath().getName() for f in self._store.listStatus(place)] if self._store.exists(place) else []

    def _mark(self, path: str) -> None:
        self._store.create(self._path(path), True).close()

    def _rows(self) -> DataFrame:
        if not any(name.startswith(f"{GROUP}=") for name in self._names(self.root)):
            return self.spark.createDataFrame([], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(self.root)

    def read(self) -> DataFrame:
        """user_id, movie_id, rating, rated_at, ingested_at."""
        return self._rows().select(*LOG_COLUMNS)

    def _group(self, rows: DataFrame) -> Column:
        """A user's group; their number never changes, so it is kept with the table."""
        known = [int(name.removeprefix("_groups-")) for name in self._names(self.root) if name.startswith("_groups-")]
        if not known:
            known = [max(FEWEST_GROUPS, min(MOST_GROUPS, rows.count() // ROWS_PER_GROUP))]
            self._mark(f"{self.root}/_groups-{known[0]}")
        return F.pmod(F.xxhash64("user_id"), F.lit(known[0])).cast("int")

    def merge(self, rows: DataFrame) -> None:
        """Upsert valid log rows."""
        for name in self._names(f"{self.root}/_merges"):
            self._replace(f"{self.root}/_merges/{name}")
        group = self._group(rows)
        rows = rows.select(*LOG_COLUMNS, group.alias(GROUP))
        touched = [row[0] for row in rows.select(GROUP).distinct().collect()]  # MOST_GROUPS numbers at most
        if not touched:
            return
        known = self._rows().where(F.col(GROUP).isin(touched))
        staged = f"{self.root}/_merges/{uuid.uuid4().hex}"
        merged = latest_ratings(known.unionByName(rows)).withColumn(GROUP, group)
        # Files follow the groups; adaptive execution splits large groups and joins small ones.
        merged.hint("rebalance", F.col(GROUP)).write.partitionBy(GROUP).parquet(staged)
        self._replace(staged)
        self._store.delete(self._path(staged), True)

    def _replace(self, staged: str) -> None:
        """Put the partitions of a finished merge in place, unless that has been done."""
        names = self._names(staged)
        if "_SUCCESS" in names and "_replaced" not in names:
            rows = self.spark.read.schema(_SCHEMA).parquet(staged)
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(GROUP).parquet(self.root)
            self._mark(f"{staged}/_replaced")
