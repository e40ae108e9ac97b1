"""Profiling jobs over the raw tables and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.operators import profile as pf
from sparkrec.plans.catalog_jobs import catalog_plan
from sparkrec.sources.tables import read_ratings, read_table

RAW_TABLES = ("anime", "anime_meta", "anime_ratings", "user_meta")

# Categorical columns whose stored spellings are worth listing.
CATEGORICAL_COLUMNS = (("anime", "type"), ("anime_meta", "type"), ("anime_meta", "source"),
                       ("anime_meta", "rating"), ("anime_meta", "status"), ("user_meta", "gender"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every column of the four raw tables."""
    return pf.null_profile(pf.tables_of(spark, data_dir, RAW_TABLES))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of every column of the four raw tables."""
    return pf.distinct_counts(pf.tables_of(spark, data_dir, RAW_TABLES))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values and row counts of the categorical columns."""
    return pf.distinct_values([(t, read_table(spark, data_dir, t), c) for t, c in CATEGORICAL_COLUMNS])


def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten-bin histogram of individual user ratings."""
    from sparkrec.sources.tables import rated
    return pf.histogram(rated(read_ratings(spark, data_dir)), "rating", bins)


def weighted_rating_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Hundred-bin histogram of catalog weighted ratings."""
    return pf.histogram(catalog_plan(spark, data_dir), "weighted_rating", bins)


def global_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall means of average, weighted and user ratings."""
    return pf.global_rating_means(catalog_plan(spark, data_dir), read_ratings(spark, data_dir))


def ratings_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ratings per media type, source and audience rating."""
    return pf.ratings_by_category(catalog_plan(spark, data_dir))


def ratings_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ratings per genre, studio and producer label."""
    return pf.ratings_by_label(catalog_plan(spark, data_dir))


def top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty studios and producers by mean weighted rating."""
    return pf.top_labels(catalog_plan(spark, data_dir), n=20)


def label_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every genre x studio x producer label triple of each title."""
    return pf.label_combinations(catalog_plan(spark, data_dir))


def label_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-by-label membership for studios and producers."""
    return pf.label_membership(catalog_plan(spark, data_dir))


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows with and without a user profile, and titles they cover."""
    return pf.profile_coverage(read_ratings(spark, data_dir), read_table(spark, data_dir, "user_meta"))
