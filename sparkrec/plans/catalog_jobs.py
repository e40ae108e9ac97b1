"""Jobs over the cleaned catalog.  Each takes the session and the folder that
holds the raw tables and returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec import storage
from sparkrec.operators import catalog as cat
from sparkrec.operators import title_sources as ts
from sparkrec.sources.tables import read_table


def catalog_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog as a lazy plan over the raw tables."""
    return cat.build_catalog(read_table(spark, data_dir, "anime"),
                             read_table(spark, data_dir, "anime_meta"),
                             read_table(spark, data_dir, "anime_ratings"))


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog and publish it as table ``catalog`` for serving and model jobs."""
    return storage.publish(catalog_plan(spark, data_dir), "catalog")


def most_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten catalog titles by weighted rating."""
    return cat.most_popular(catalog_plan(spark, data_dir), n=10)


def title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display lookup of every catalog title."""
    return cat.title_lookup(catalog_plan(spark, data_dir))


def search_titles(spark: SparkSession, data_dir: str, keyword: str = "season",
                  media_type: str = "tv") -> DataFrame:
    """Title search: keyword in either title, within a media-type family."""
    return cat.search_titles(catalog_plan(spark, data_dir), keyword, media_type)


def titles_without_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles that no rated row names."""
    return cat.titles_without_ratings(catalog_plan(spark, data_dir))


def most_popular_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best titles by weighted rating within every genre."""
    return cat.most_popular_by_genre(catalog_plan(spark, data_dir), n=10)


def merge_title_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of both sources in one list, newer ones included; publishes the list and every disagreement with both values."""
    merged = storage.checkpoint(ts.merge_titles(read_table(spark, data_dir, "anime"), read_table(spark, data_dir, "anime_meta")))
    run = storage.new_run_id()
    storage.publish(ts.disagreements(merged), "title_disagreements", run_id=run)
    return storage.publish(merged.drop("anime", "anime_meta").withColumnRenamed("episodes_differs", "episodes_differ"), "merged_titles", run_id=run)
