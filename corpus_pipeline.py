"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage takes what the one before it kept. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm import classifier, jobs, packing, pii, quality, simhash
from marketlane.llm.tables import free_name, stored


def follow_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or stand out in their language and source."""
    verdict = free_name(docs, "quality")
    return quality.with_quality(docs, result=verdict).where(f"{verdict}.kept").select(docs.columns)


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled raw documents."""
    model = jobs.quality_model(spark, sf_dir)
    return docs.where(jobs.accepted(classifier.score(F.col("text"), model)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the first of those with the smallest id.

    Rows are told apart by a key of their own, so ids may repeat or be null.
    """
    # Written once, because the keys must be the same each time they are read.
    row = free_name(docs, "_row")
    keyed = stored(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    groups = simhash.near_duplicates(keyed.select(key.alias("_key"), "text"), "_key", shingle_words=3, max_distance=2)
    return keyed.join(groups.where("_key != component_id").select(f"_key.{row}"), row, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.masked(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all document pieces in sequences of 2048 tokens."""
    with open(jobs.default_tokenizer(), encoding="utf-8") as file:
        return packing.pack_documents(docs, file.read(), capacity=2048)


STAGES = [
    ("quality rules", follow_quality_rules),
    ("quality classifier", accept_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
