"""Content features of catalog titles, in long form ``(anime_id, feature, value)``.

Long form keeps the feature space sparse and data-dependent (new labels just
add rows); the similarity operators pack it into vectors only when scoring.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.text import tokenize

CATEGORY_COLUMNS = ("type", "source", "rating_type")


def category_indicators(catalog: DataFrame, columns: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """One 1.0 indicator per non-null category value, named ``column=value``."""
    entries = F.array(*[F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}="), F.col(c)))
                        for c in columns])
    return (catalog.select("anime_id", F.explode(entries).alias("feature"))
            .where(F.col("feature").isNotNull())
            .select("anime_id", "feature", F.lit(1.0).alias("value")))


def genre_token_counts(catalog: DataFrame, column: str = "genre") -> DataFrame:
    """Bag-of-words counts of the genre text per title."""
    return (catalog.select("anime_id", F.explode(tokenize(F.col(column))).alias("token"))
            .groupBy("anime_id", "token").agg(F.count(F.lit(1)).alias("count")))


def label_flags(catalog: DataFrame, labels: DataFrame) -> DataFrame:
    """Flag titles whose ``dimension`` text contains a listed label.

    ``labels`` holds ``(dimension, label)`` rows, a short list (a top-n per
    dimension), so it is broadcast and matched by case-sensitive substring.
    """
    lab = F.broadcast(labels.select("dimension", "label"))
    dims = [r for r in ("studio", "producer") if r in catalog.columns]
    text = F.coalesce(*[F.when(F.col("dimension") == d, F.col(d)) for d in dims])
    return (catalog.select("anime_id", *dims)
            .join(lab, F.coalesce(text.contains(F.col("label")), F.lit(False)))
            .select("anime_id", F.concat("dimension", F.lit("="), "label").alias("feature"),
                    F.lit(1.0).alias("value"))
            .dropDuplicates(["anime_id", "feature"]))


def content_features(catalog: DataFrame, rating_weight: float = 1.0) -> DataFrame:
    """Indicators, ``genre:`` token counts and the raw weighted rating, for
    titles that have a weighted rating.

    The unscaled weighted rating (around 6 to 9) outweighs the 0/1 features
    in a cosine; ``rating_weight`` scales that one feature (1.0 keeps it raw).
    """
    rated_titles = catalog.where(F.col("weighted_rating").isNotNull())
    tokens = genre_token_counts(rated_titles).select(
        "anime_id", F.concat(F.lit("genre:"), "token").alias("feature"),
        F.col("count").cast("double").alias("value"))
    score = rated_titles.select("anime_id", F.lit("weighted_rating").alias("feature"),
                                (F.col("weighted_rating") * F.lit(float(rating_weight))).alias("value"))
    return reduce(DataFrame.unionByName, [category_indicators(rated_titles), tokens, score])


def advanced_features(catalog: DataFrame, labels: DataFrame, rating_weight: float = 1.0) -> DataFrame:
    """Content features plus flags for the listed studios and producers."""
    rated_titles = catalog.where(F.col("weighted_rating").isNotNull())
    return content_features(catalog, rating_weight).unionByName(label_flags(rated_titles, labels))
