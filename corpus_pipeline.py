"""From raw documents to training tokens: quality rules, line and near-duplicate removal,
mixing of sources, and encoding.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written
to the shared work folder and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelens.llm import bpe, line_dedup, mixing, near_dedup, quality_rules
from cinelens.llm.text import small_batches
from cinelens.session import materialize


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    small_batches(spark)
    return quality_rules.drop_poor_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one occurrence of each line that repeats."""
    small_batches(spark)
    return line_dedup.without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Select documents so that small languages and sources weigh more than their size."""
    return mixing.mix(docs, mixing.document_levels())


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts, and decode the tokens for comparison."""
    small_batches(spark)
    return bpe.encode_documents(docs, bpe.Bpe(bpe.vocabulary_path()))


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("near dedup", near_duplicates),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table in ``data_dir`` on."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
