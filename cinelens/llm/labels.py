"""Which documents a model may learn from, and their labels."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents fall into this many folds by the CRC-32 of their id; one is held out.
LABEL_FOLDS = 3
HELD_OUT_FOLD = 1


def quoted(name: str) -> str:
    """A column name as Spark takes it literally, dots included."""
    return "`" + name.replace("`", "``") + "`"


def id_fold(column: str, folds: int) -> Column:
    """CRC-32 of an id written as text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def is_held_out(column: str = "doc_id") -> Column:
    return id_fold(column, LABEL_FOLDS) == HELD_OUT_FOLD


def training_labels(labels: DataFrame, target: str) -> DataFrame:
    """``(doc_id, label, fold)`` of the rows that models may learn from.  Labels other than 0
    and 1 are ignored; of repeated rows of one document the largest label counts."""
    known = labels.where(F.col(target).isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
    return known.groupBy("doc_id").agg(F.max(target).cast("int").alias("label")) \
        .withColumn("fold", id_fold("doc_id", LABEL_FOLDS))


def dealt_documents(docs: DataFrame, labels: DataFrame, target: str, rows: int) -> DataFrame:
    """``(part, doc_id, text, label)`` of every labelled document, in parts of about ``rows`` documents."""
    known = training_labels(labels, target)
    parts = max(1, round(known.count() / rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Labels may be as many as documents, so they aren't broadcast.
    return texts.where(~is_held_out()).join(known.hint("merge"), "doc_id").select(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"), "doc_id", "text", "label")


def mean_weights(docs: DataFrame, labels: DataFrame, target: str, rows: int, size: int,
                 learn: Callable[[pa.Array, np.ndarray], np.ndarray]) -> np.ndarray:
    """The ``size`` weights of a linear model that learns from every labelled document.

    ``learn(texts, labels)`` fits one part of about ``rows`` documents, and each part is fitted in
    one task.  The model is the mean of all fits, in which every document counts the same.
    """
    def fit(part: pa.Table) -> pa.Table:
        part = part.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        found = learn(part["text"].combine_chunks(), part["label"].to_numpy().astype(np.int64))
        found = np.append(found, 1.0) * part.num_rows  # the last entry adds up the documents
        at = np.flatnonzero(found)
        return pa.table({"position": at, "weight": found[at]})

    fits = dealt_documents(docs, labels, target, rows).groupBy("part").applyInArrow(fit, "position long, weight double")
    total = fits.groupBy("position").agg(F.sum("weight").alias("weight")).toArrow()
    weights = np.zeros(size + 1)
    weights[total["position"].to_numpy()] = total["weight"].to_numpy()
    return weights[:-1] / max(weights[-1], 1.0)


def labelled_documents(docs: DataFrame, labels: DataFrame, target: str, rows: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``rows`` labelled documents, the first in order of an id hash."""
    picked = training_labels(labels, target).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label")


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, rows: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of ``labelled_documents``, in order of id and text."""
    table = labelled_documents(docs, labels, target, rows).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    text = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    return text, table["label"].to_numpy().astype(np.int64)
