"""Ranks over a whole table that no single task has to sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelens.llm.labels import quoted
from cinelens.session import materialize

#: Spark numbers the rows of each partition from this multiple of the partition's number on.
PARTITION_STEP = 1 << 33


def with_places(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """``rows`` with column ``name``: each row's place, from 1, in the given order.

    The rows are dealt to tasks by ranges of that order and written once; a row's
    place is the size of the ranges before its own plus its place in there.  Only
    one count per partition is brought together.
    """
    columns = rows.columns
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = materialize(ordered.select(
        F.struct(*map(quoted, columns)).alias("row"), F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("at")), "ordered_rows")
    sizes = ordered.groupBy("part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    starts = sizes.select("part", before.alias("before"))
    place = F.col("before") + F.col("at") - F.col("part").cast("long") * PARTITION_STEP + 1
    return ordered.join(F.broadcast(starts), "part").select("row.*", place.alias(name))
