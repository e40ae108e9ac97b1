"""Approximate dashboard aggregates over the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.operators import approx as ap
from sparkrec.sources.tables import read_ratings


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters per title, estimated within about 1%."""
    return ap.approx_distinct_raters(read_ratings(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of each title's ratings."""
    return ap.approx_rating_quantiles(read_ratings(spark, data_dir))


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles taking more than one percent of all rated rows."""
    return ap.frequent_titles(read_ratings(spark, data_dir), 0.01)
