"""Writers for the validated rating log and for snapshot tables.

The validated log is written once, partitioned by ``status`` ('valid' or the
rejection reason), so a single scan of the raw log produces both the valid
table and the quarantine; each is read back with partition pruning.

A snapshot table keeps numbered, immutable versions under one root.  A
version counts once Spark's job commit has written its ``_SUCCESS`` marker,
so a stop mid-write leaves the previous version current and a rerun simply
writes the same version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelens.operators.ratings import LOG_COLUMNS, with_reason
from cinelens.sources.tables import SCHEMAS

VALID = "valid"
_CHECKED_SCHEMA = T.StructType(
    list(SCHEMAS["rating_log"].fields) + [T.StructField("status", T.StringType())]
)


def write_checked_log(log: DataFrame, root: str) -> None:
    """Write every log row under ``root/status=<valid|reason>``."""
    checked = with_reason(log).select(
        *LOG_COLUMNS, F.coalesce(F.col("reason"), F.lit(VALID)).alias("status")
    )
    checked.write.mode("overwrite").partitionBy("status").parquet(root)


def _read_checked(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_CHECKED_SCHEMA).parquet(root)


def read_valid_log(spark: SparkSession, root: str) -> DataFrame:
    """The valid rows of a checked log (five log columns)."""
    return _read_checked(spark, root).where(F.col("status") == VALID).select(*LOG_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rejected rows of a checked log, with ``reason``."""
    return (
        _read_checked(spark, root)
        .where(F.col("status") != VALID)
        .select(*LOG_COLUMNS, F.col("status").alias("reason"))
    )


class SnapshotTable:
    """Numbered immutable versions of one table under ``root``."""

    _PREFIX = "version="

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written: list[int] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def path(self, version: int) -> str:
        return f"{self.root}/{self._PREFIX}{version:012d}"

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(self._PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[len(self._PREFIX):]))
        return sorted(found)

    def latest(self, at_most: int | None = None) -> int | None:
        versions = [v for v in self.versions() if at_most is None or v <= at_most]
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame:
        """A version (default: the latest); an empty frame if there is none."""
        version = self.latest() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(version))

    def write(self, df: DataFrame, version: int, keep: int = 2) -> None:
        """Write ``df`` as ``version`` (replacing a partial earlier attempt).

        Versions this object wrote earlier in the same run are removed once
        ``keep`` newer ones exist; nothing else under the root is touched."""
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            self.path(version)
        )
        self._written.append(version)
        if len(self._written) > keep:
            fs, jvm = self._fs()
            for old in self._written[:-keep]:
                fs.delete(jvm.org.apache.hadoop.fs.Path(self.path(old)), True)
            self._written = self._written[-keep:]
