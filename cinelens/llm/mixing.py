"""Mixing of sources to target weights under a token budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelens.llm.labels import quoted
from cinelens.session import materialize

#: Levels of the tree, from the root down; the last one holds the sources.
LEVELS = ("domain", "lang", "source")
#: Without given weights a node weighs its tokens to this power, which lifts small ones.
EVENNESS = 0.7
#: Tokens to select, as a share of those that there are.
BUDGET = 0.9
#: How often a document may be selected.
MAX_EPOCHS = 2
SEED = 11
#: Steps in which the selection of a source finds its end, so that no task sorts a whole source.
SLICES = 4096


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: float, max_epochs: int,
                 weights: DataFrame | None = None, evenness: float = EVENNESS) -> DataFrame:
    """Tokens to select from each leaf of a tree of sources.

    ``leaves`` has the columns ``levels`` and ``tokens``.  Each node hands its budget
    to its children by weight.  No child gets more than ``max_epochs`` times the
    tokens below it; what it can't take goes to its siblings, and to other branches
    only when all siblings are full.  ``weights`` has a row ``(level, name, weight)``
    for nodes whose weight is given; others weigh their tokens to the power
    ``evenness``.  Returns ``leaves`` with ``target``.
    """
    nodes = leaves.withColumn("target", F.lit(float(budget)))
    path: list[str] = []
    for level in levels:
        path.append(level)
        children = nodes.groupBy(*path).agg(F.sum("tokens").alias("below"), F.min("target").alias("budget"))
        if weights is None:
            children = children.withColumn("weight", F.lit(None).cast("double"))
        else:
            given = weights.where(F.col("level") == level).select(F.col("name").alias("given name"), F.col("weight").cast("double"))
            children = children.join(given, F.col(level).eqNullSafe(F.col("given name")), "left").drop("given name")
        children = children.withColumn("weight", F.coalesce("weight", F.pow("below", F.lit(evenness)))) \
            .withColumn("room", F.when(F.col("weight") > 0, F.col("below") * F.lit(float(max_epochs))).otherwise(0.0))
        # Children fill up in order of room by weight; the first that doesn't fill sets the level.
        siblings = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
        ranked = siblings.orderBy(F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(0.0), level)
        before = F.coalesce(F.sum("room").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(ranked.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("share", F.when(rest > 0, F.greatest(F.lit(0.0), F.col("budget") - before) / rest).otherwise(0.0))
        children = children.withColumn("open", F.col("share") * F.col("weight") < F.col("room")) \
            .withColumn("share", F.min(F.when(F.col("open"), F.struct((F.col("room") / F.col("weight")).alias("at"), F.col(level).alias("name"), "share"))).over(siblings)["share"])
        children = children.withColumn("given", F.when(F.col("share").isNull(), F.col("room"))
                                       .otherwise(F.least("room", F.col("share") * F.col("weight"))))
        renamed = children.select(*(F.col(c).alias(f"node {c}") for c in path), "given")
        same = F.lit(True)
        for column in path:
            same = same & F.col(column).eqNullSafe(F.col(f"node {column}"))
        nodes = nodes.join(renamed, same).withColumn("target", F.col("given")).select(*levels, "tokens", "target")
    return nodes


def word_count(text: str) -> Column:
    """Number of words of a text column; null counts as none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(docs: DataFrame, levels: dict[str, Column], budget: float = BUDGET, max_epochs: int = MAX_EPOCHS,
        weights: DataFrame | None = None, seed: int = SEED, text: str = "text") -> DataFrame:
    """Select documents so that the sources reach their target weights, up to one document each.

    ``levels`` names the levels of the tree, from the root down, and tells each
    document's node there (null is a node like any other).  ``budget`` is a share of
    all tokens (words).  Each source is read in a random order that differs by epoch,
    from its start until its target is reached: whole epochs first, then part of one,
    up to and including the document that reaches the target.  Returns the columns of
    ``docs``; a document comes once for each epoch that selects it.  Documents without
    words cost nothing and stay once.  Rows that repeat id and text are documents of their
    own, next to each other in that order.  An empty table gives an empty one.
    """
    names = list(levels)
    draw = F.xxhash64(F.lit(seed), F.xxhash64("doc_id"), F.xxhash64(text))
    keyed = docs.select(*(node.alias(name) for name, node in levels.items()), word_count(text).alias("tokens"), draw.alias("draw"))
    keyed = materialize(keyed.where("tokens > 0"), "mixing_keys")
    leaves = materialize(keyed.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    targets = leaf_budgets(leaves, names, budget * total, max_epochs, weights).withColumn("epochs", F.floor(F.col("target") / F.col("tokens"))) \
        .withColumn("part", F.col("target") - F.col("epochs") * F.col("tokens"))
    targets = materialize(targets.select(F.xxhash64(*names).alias("leaf"), "epochs", "part"), "targets")

    # The last, partial epoch of each source: find the slice of the order where it ends, then the document.
    place = F.shiftrightunsigned(F.xxhash64("draw", "epochs"), 1)
    ordered = keyed.select(F.xxhash64(*names).alias("leaf"), "tokens", "draw").join(targets, "leaf") \
        .select("leaf", "tokens", "part", place.alias("place")).withColumn("slice", F.floor(F.col("place") / F.lit((1 << 63) // SLICES)))
    slices = ordered.groupBy("leaf", "slice").agg(F.sum("tokens").alias("tokens"), F.min("part").alias("part"))
    upto = Window.partitionBy("leaf").orderBy("slice")
    slices = slices.withColumn("before", F.sum("tokens").over(upto) - F.col("tokens"))
    ends = materialize(slices.where("before < part and before + tokens >= part").select("leaf", "slice", "before"), "last_slices")
    # Rows that repeat id and text share a place: as many of them are taken as the target needs.
    places = ordered.join(ends, ["leaf", "slice"]).groupBy("leaf", "place", "part", "before").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
    within = Window.partitionBy("leaf").orderBy("place")
    places = places.withColumn("before", F.col("before") + F.sum("tokens").over(within) - F.col("tokens")).where("before < part")
    needed = F.least("n", F.ceil((F.col("part") - F.col("before")) * F.col("n") / F.col("tokens")))
    last = places.groupBy("leaf").agg(F.max(F.struct("place", needed.alias("copies"))).alias("last"))
    plan = targets.join(last, "leaf", "left").select("leaf", "epochs", F.col("last.place").alias("last"), F.col("last.copies").alias("copies"))
    plan = materialize(plan, "selection")

    rows = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), F.xxhash64(*levels.values()).alias("leaf"),
                       draw.alias("draw"), (word_count(text) == 0).alias("free")).join(plan, "leaf", "left")
    rows = rows.withColumn("place", F.shiftrightunsigned(F.xxhash64("draw", "epochs"), 1))
    partly = F.coalesce((F.col("place") < F.col("last")).cast("int"), F.lit(0))
    times = F.when(F.col("free"), 1).otherwise((F.coalesce("epochs", F.lit(0)) + partly).cast("int"))
    chosen = rows.select("row", F.explode(F.array_repeat(F.lit(1), times))).select("row")
    return chosen.union(_first_copies(rows.where("place = last and not free"))).select("row.*")


def _first_copies(rows: DataFrame) -> DataFrame:
    """``row`` of the first ``copies`` rows of each ``leaf``.  The rows stay where they are, as one
    document may be repeated very often; only their number in each partition is compared."""
    rows = rows.select("leaf", "copies", "row").sortWithinPartitions("leaf")
    rows = materialize(rows.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at")), "last_documents")
    runs = rows.groupBy("leaf", "task").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("leaf").orderBy("task")) - F.col("n")
    runs = materialize(runs.select("leaf", "task", "start", before.alias("before")), "last_document_runs")
    return rows.join(runs, ["leaf", "task"]).where("before + at - start < copies").select("row")


def document_levels() -> dict[str, Column]:
    """Domain, language and source of ``documents``; a source's domain is its name without
    the number at the end."""
    return {"domain": F.regexp_replace("source", r"\d+$", ""), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents mixed so that small languages and sources weigh more than their size."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"), document_levels())
