"""Prepares a text corpus for training: quality, near copies, benchmark passages, personal data, packing.

Each stage takes what the one before it kept and returns documents in the same
columns; the last returns the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm import decontaminate, jaccard_join, packing, personal_data, quality, queries
from sparkrec.llm.staging import delete_folder, new_folder, temporary_steps


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of low quality."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality(F.col("text"), model) >= queries.GOOD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id."""
    return jaccard_join.without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return docs.where(F.size(decontaminate.passages_in(F.col("text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the kind of each piece of personal data in its place."""
    clean = personal_data.masked(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in sequences of 1024 tokens."""
    return packing.pack(docs, queries.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``.

    Each one's result is written and read again.  Once it is written, the
    result before it and the steps between are deleted; only the last stays.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        folder = new_folder(spark, f"corpus-{name.replace(' ', '-')}")
        with temporary_steps(spark):
            stage(spark, docs, sf_dir).write.parquet(folder)
        if before:
            delete_folder(spark, before)
        docs, before = spark.read.parquet(folder), folder
    return docs
