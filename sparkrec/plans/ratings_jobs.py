"""Jobs over the ratings table: activity counts, cells, cores and the filled
core matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.operators import ratings as rt
from sparkrec.sources.tables import rated, read_ratings


def ratings_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: rated rows, unrated rows and distinct raters."""
    return rt.ratings_per_item(read_ratings(spark, data_dir))


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rated rows, unrated rows, titles rated and mean rating."""
    return rt.ratings_per_user(read_ratings(spark, data_dir))


def activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median rated rows per user and per title."""
    return rt.activity_stats(read_ratings(spark, data_dir))


def rare_items(spark: SparkSession, data_dir: str, below: int = 5) -> DataFrame:
    """Titles with fewer than five rated rows."""
    return rt.keys_by_activity(read_ratings(spark, data_dir), "anime_id", below=below)


def heavy_users(spark: SparkSession, data_dir: str, above: int = 50) -> DataFrame:
    """Users with more than fifty rated rows: the users who give test rows."""
    return rt.keys_by_activity(read_ratings(spark, data_dir), "user_id", above=above)


def light_user_ratings(spark: SparkSession, data_dir: str, above: int = 50) -> DataFrame:
    """Rated rows of users with at most fifty of them, which always stay in the training part of a holdout."""
    rows = rated(read_ratings(spark, data_dir)).select("user_id", "anime_id", "rating")
    return rt.without_keys(rows, heavy_users(spark, data_dir, above), "user_id")


def duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, title) pairs rated more than once."""
    return rt.duplicate_ratings(read_ratings(spark, data_dir))


def rater_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each account moves the mean ratings of its titles, and how often it repeats ratings."""
    return rt.rater_influence(read_ratings(spark, data_dir))


def mean_rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean rating per rated (title, user) pair."""
    return rt.mean_rating_cells(read_ratings(spark, data_dir))


def active_core(spark: SparkSession, data_dir: str, min_user: int = 300, min_item: int = 2500) -> DataFrame:
    """Rated rows of users above 300 and titles above 2,500 rated rows (one pass)."""
    return rt.active_core(read_ratings(spark, data_dir), min_user, min_item) \
        .select("user_id", "anime_id", "rating")


def iterative_core(spark: SparkSession, data_dir: str, min_user: int = 300, min_item: int = 2500) -> DataFrame:
    """The stable core where every user and title clears its bound."""
    return rt.iterative_core(read_ratings(spark, data_dir), min_user, min_item)


def core_cells(spark: SparkSession, data_dir: str, min_user: int = 300, min_item: int = 2500) -> DataFrame:
    """Mean rating per (title, user) pair inside the one-pass active core."""
    return rt.mean_rating_cells(rt.active_core(read_ratings(spark, data_dir), min_user, min_item))


def impute_ratings(spark: SparkSession, data_dir: str, method: str = "item_avg") -> DataFrame:
    """The filled active-core matrix: every core title by every core user."""
    return rt.impute_ratings(core_cells(spark, data_dir), method)


def top_predictions_per_user(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n best-scored titles per user, scored here by the user's mean cell rating."""
    cells = rt.mean_rating_cells(read_ratings(spark, data_dir))
    return rt.top_predictions_per_user(cells.withColumnRenamed("rating", "score"), n)
