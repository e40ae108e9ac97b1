"""Content features and similar-title jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec import storage
from sparkrec.operators import features as fe
from sparkrec.operators import franchises as fr
from sparkrec.operators import profile as pf
from sparkrec.operators import similarity as si
from sparkrec.operators.catalog import most_popular
from sparkrec.operators.ratings import mean_rating_cells
from sparkrec.operators.unseen import unseen_by_content
from sparkrec.plans.catalog_jobs import catalog_plan
from sparkrec.sources.tables import read_ratings, read_table


def category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot type, source and audience-rating indicators per catalog title."""
    return fe.category_indicators(catalog_plan(spark, data_dir))


def genre_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag-of-words counts of each title's genre text."""
    return fe.genre_token_counts(catalog_plan(spark, data_dir))


def top_label_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for the top twenty studios and producers mentioned by each title."""
    catalog = catalog_plan(spark, data_dir)
    return fe.label_flags(catalog, pf.top_labels(catalog, n=20))


def content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features behind genre similarity, for titles with a weighted rating."""
    return fe.content_features(catalog_plan(spark, data_dir))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    # The catalog is read by several steps of a similarity job; materialise it
    # once (it is bounded by the number of titles).  Without the rating counts,
    # the ratings need not be read.
    return storage.checkpoint(catalog_plan(spark, data_dir).drop("num_ratings"))


def similar_titles_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar titles by cosine over category indicators."""
    catalog = _catalog(spark, data_dir)
    return si.similar_titles(catalog, fe.category_indicators(catalog), k=10)


def similar_titles_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar titles by cosine over the genre features, with names."""
    catalog = _catalog(spark, data_dir)
    sims = si.similar_titles(catalog, fe.content_features(catalog), k=10)
    return (sims.join(catalog.select("anime_id", "name", "type"), "anime_id", "left")
            .select("seed_id", "rank", "anime_id", "name", "type", "similarity"))


def similar_titles_for_seeds(spark: SparkSession, data_dir: str, seeds: list[int] | None = None) -> DataFrame:
    """The ten similar titles of the given seeds only, by default of the most popular titles."""
    catalog = _catalog(spark, data_dir)
    wanted = most_popular(catalog) if seeds is None else spark.createDataFrame([(s,) for s in seeds], "anime_id bigint")
    sims = si.similar_titles(catalog, fe.content_features(catalog), k=10, seeds=wanted)
    return (sims.join(catalog.select("anime_id", "name", "title_english", "type"), "anime_id")
            .select("seed_id", "rank", "anime_id", "name", "title_english", "type", "similarity"))


def similar_outside_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar titles from other franchises; publishes the franchise of every title."""
    catalog = _catalog(spark, data_dir)
    known = fr.franchises(fr.related_titles(read_table(spark, data_dir, "anime_meta")))
    named = storage.publish(catalog.select("anime_id").join(known, "anime_id", "left")
                            .select("anime_id", F.coalesce("franchise", "anime_id").alias("franchise")), "franchises")
    sims = si.similar_titles(catalog, fe.content_features(catalog), k=10, groups=named.withColumnRenamed("franchise", "grp"))
    return (sims.join(named, "anime_id").join(named.toDF("seed_id", "seed_franchise"), "seed_id")
            .select("seed_id", "seed_franchise", "rank", "anime_id", "franchise", "similarity"))


def content_recommend_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The unrated titles whose rating, predicted from the titles a user rated, is highest."""
    catalog = _catalog(spark, data_dir)
    cells = mean_rating_cells(read_ratings(spark, data_dir))
    return (unseen_by_content(cells, fe.content_features(catalog), n).join(catalog.select("anime_id", "name"), "anime_id")
            .select("user_id", "rank", "anime_id", "name", F.col("score").alias("prediction")))


def similar_titles_advanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar titles by cosine over genre features plus top-label flags."""
    catalog = _catalog(spark, data_dir)
    labels = pf.top_labels(catalog, n=20)
    return si.similar_titles(catalog, fe.advanced_features(catalog, labels), k=10)


def similar_titles_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar titles by Pearson correlation of indicator vectors."""
    catalog = _catalog(spark, data_dir)
    return si.similar_titles(catalog, fe.category_indicators(catalog), k=10, metric="pearson")


def approx_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten similar titles by genre-feature cosine, screened in single precision.

    Candidates are screened with a float32 matrix product (half the memory
    traffic of the exact pass) and only the survivors are rescored exactly.
    """
    catalog = _catalog(spark, data_dir)
    return si.similar_titles(catalog, fe.content_features(catalog), k=10, approximate=True)
