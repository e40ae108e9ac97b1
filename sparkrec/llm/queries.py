"""Corpus jobs over the tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm import (chat, decontaminate, hard_negatives, jaccard_join, language, licenses, manifest, neighbours, packing, personal_data, pieces,
                          quality, tokens)

#: Score from which a document counts as good.
GOOD = 0.7


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fixed quarter of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every vector whose id is divisible by 50."""
    return neighbours.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of documents that aren't held out."""
    docs = _read(spark, data_dir, "documents")
    model = quality.train(docs.where(~held_out()), _read(spark, data_dir, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = personal_data.personal_data(_read(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.KINDS),
                        F.sha2(listed(personal_data.known_spans()), 256).alias("base_sha256"), listed(personal_data.all_spans()).alias("spans"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    docs = _read(spark, data_dir, "documents")
    prototypes = language.train(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), language.language(F.col("text"), prototypes).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 512."""
    return tokens.token_counts(_read(spark, data_dir, "documents"), tokenizer_path())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack(_read(spark, data_dir, "documents"), tokenizer_path())


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold passages of the benchmark, exactly or with small edits."""
    return decontaminate.contaminated(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = licenses.license_scan(_read(spark, data_dir, "documents"))
    base = F.filter("places", lambda p: p["label"].isin(*licenses.PHRASES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(F.col("base.start")).cast("long").alias("first_word"),
        F.array_max(F.col("base.start")).cast("long").alias("last_word"), labels("base").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max(F.col("places.share")), F.lit(0.0)).alias("score"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and tells, from the windows alone, what each one holds and what of it is a target."""
    told = chat.read_back(chat.windows(conversations))
    return told.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("targets").cast("long").alias("loss_chars"),
                       F.sha2("targets", 256).alias("loss_sha256"), "formatted_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.near_duplicates(_read(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def manifest_digests(docs: DataFrame, received: dict[str, str]) -> DataFrame:
    """Every document's place in a Merkle manifest, and whether what was received of it still leads to the root.

    ``received`` names, for columns that may have changed on the way, the column that holds the received value.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    found = manifest.manifest(docs, manifest.leaf_digest([F.col(c) for c in fields]), received=manifest.leaf_digest([F.col(received.get(c, c)) for c in fields]))
    return (found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(F.array_join("path.digest", ""), 256).alias("proof_sha256"),
                         manifest.folded(F.col("received"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def hard_negatives_of(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every vector whose id is divisible by 50."""
    return hard_negatives.mine(vectors, F.col("vec_id") % 50 == 0)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document, as digests of their ids and of the text that they decode to."""
    found = pieces.round_trip(_read(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
