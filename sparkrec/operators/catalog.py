"""The cleaned title catalog and the lookups and rankings built on it.

The catalog is one row per title: the title table left-joined to its metadata
row and to its count of rated rows, with a weighted rating that shrinks each
title's mean score toward the overall mean in proportion to how thinly it is
supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.functions.text import rebase_url, recode_categories, split_labels, title_case
from sparkrec.sources.tables import rated

CATALOG_COLUMNS = [
    "anime_id", "name", "episodes", "avg_rating", "members", "title_english", "image_url",
    "type", "source", "rating_type", "genre", "studio", "producer", "status", "aired",
    "duration", "opening_theme", "ending_theme", "rank", "popularity", "favorites",
    "num_ratings", "weighted_rating",
]

# Media-type families used by search and by the similarity candidate rule.
MEDIA_FAMILIES = {"Movie": ("Movie",), "Tv": ("TV", "OVA", "ONA")}
SERIES_TYPES = ("TV", "OVA", "ONA")


def shrinkage_constants(df: DataFrame, count_col: str, mean_col: str,
                        quantile: float = 0.8) -> tuple[float | None, float | None]:
    """``m`` = exact interpolated quantile of the counts, ``C`` = mean of the
    non-null means.  One small aggregate; the two numbers become literals."""
    row = df.agg(F.percentile(F.col(count_col), quantile).alias("m"),
                 F.avg(F.col(mean_col)).alias("c")).first()
    return row["m"], row["c"]


def weighted_score(v, r, m, c):
    """``(v*R + m*C) / (v + m)`` as a column; null when R is null or v + m = 0."""
    return F.try_divide(v * r + m * c, v + m)


def weighted_rating(df: DataFrame, count_col: str, mean_col: str, out: str = "weighted_rating",
                    quantile: float = 0.8) -> DataFrame:
    """Add a weighted rating column over the whole table (``m`` and ``C`` are global)."""
    m, c = shrinkage_constants(df, count_col, mean_col, quantile)
    if m is None or c is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    return df.withColumn(out, weighted_score(F.col(count_col).cast("double"), F.col(mean_col),
                                             F.lit(float(m)), F.lit(float(c))))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Rated rows per title (repeats counted)."""
    return rated(ratings).groupBy("anime_id").agg(F.count(F.lit(1)).alias("num_ratings"))


def build_catalog(anime: DataFrame, anime_meta: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles left-joined to metadata (exact copies collapsed) and rating counts.

    ``avg_rating``, ``members``, ``episodes`` come from the title table; type,
    source, labels and the rest from the metadata.  Unlisted audience ratings
    become ``Unknown``; missing genre, studio and producer become ``Unknown``;
    both titles are title-cased; image links are rebased.
    """
    titles = anime.select("anime_id", "name", "episodes", F.col("rating").alias("avg_rating"), "members")
    meta = (anime_meta
            .select("anime_id", "title_english", "image_url", "type", "source",
                    F.col("rating").alias("meta_rating"), "genre", "studio", "producer", "status",
                    "aired", "duration", "opening_theme", "ending_theme", "rank", "popularity",
                    "favorites")
            # Rows sharing an id are exact copies, so one per id is enough.
            .dropDuplicates(["anime_id"]))
    joined = (titles.join(meta, "anime_id", "left")
              .join(rating_counts(ratings), "anime_id", "left"))
    cleaned = joined.select(
        "anime_id",
        title_case("name").alias("name"),
        "episodes", "avg_rating", "members",
        title_case("title_english").alias("title_english"),
        rebase_url("image_url").alias("image_url"),
        "type", "source",
        recode_categories("meta_rating").alias("rating_type"),
        F.coalesce("genre", F.lit("Unknown")).alias("genre"),
        F.coalesce("studio", F.lit("Unknown")).alias("studio"),
        F.coalesce("producer", F.lit("Unknown")).alias("producer"),
        "status", "aired", "duration", "opening_theme", "ending_theme", "rank", "popularity",
        "favorites", "num_ratings",
    )
    # The catalog has exactly one row per title, so the shrinkage constants
    # come from the title table alone, without touching the ratings.
    m, c = shrinkage_constants(titles, "members", "avg_rating")
    if m is None or c is None:
        score = F.lit(None).cast("double")
    else:
        score = weighted_score(F.col("members").cast("double"), F.col("avg_rating"),
                               F.lit(float(m)), F.lit(float(c)))
    return cleaned.withColumn("weighted_rating", score).select(*CATALOG_COLUMNS)


def title_lookup(catalog: DataFrame) -> DataFrame:
    """Display columns of every catalog title."""
    return catalog.select("anime_id", "name", "title_english", "type", "image_url")


def top_n(df: DataFrame, n: int, order: list, rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` rows in ``order``, numbered 1..n.

    The limit keeps the sort a bounded top-k; numbering the at most ``n``
    survivors happens on one small partition.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def most_popular(catalog: DataFrame, n: int = 10, exclude: tuple = ()) -> DataFrame:
    """The ``n`` titles with the highest weighted rating, ties by smaller id."""
    eligible = catalog.where(F.col("weighted_rating").isNotNull())
    if exclude:
        eligible = eligible.where(~F.col("anime_id").isin(list(exclude)))
    ranked = top_n(eligible, n, [F.col("weighted_rating").desc(), F.col("anime_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "anime_id", "name", "title_english",
                         "image_url", "weighted_rating")


def media_type_filter(media_type: str):
    """Predicate for a media-type family: ``Movie``, ``Tv`` (TV, OVA, ONA) or
    ``Both`` (every type, null included).  Other values raise ``ValueError``."""
    if media_type == "Both":
        return F.lit(True)
    if media_type in MEDIA_FAMILIES:
        return F.col("type").isin(list(MEDIA_FAMILIES[media_type]))
    raise ValueError(f"media type must be Movie, Tv or Both, not {media_type!r}")


def _title_case_text(text: str) -> str:
    out, prev_letter = [], False
    for ch in text:
        out.append((ch.lower() if prev_letter else ch.upper()) if ch.isalpha() else ch)
        prev_letter = ch.isalpha()
    return "".join(out)


def search_titles(catalog: DataFrame, keyword: str, media_type: str = "Both",
                  literal: bool = False) -> DataFrame:
    """Titles whose name or English title contains ``keyword``.

    Keyword and media type are title-cased first.  The keyword is a
    case-sensitive regular expression unless ``literal``; a null title never
    matches.
    """
    family = media_type_filter(_title_case_text(media_type))
    key = _title_case_text(keyword)
    if literal:
        hit = lambda c: F.coalesce(F.col(c).contains(key), F.lit(False))
    else:
        hit = lambda c: F.coalesce(F.col(c).rlike(key), F.lit(False))
    return (catalog.where((hit("name") | hit("title_english")) & family)
            .select("anime_id", "name", "title_english", "type", "image_url"))


def titles_without_ratings(catalog: DataFrame) -> DataFrame:
    """Catalog titles with no rated row (titles rated only -1 included)."""
    return (catalog.where(F.col("num_ratings").isNull())
            .select("anime_id", "name", "type", "members", "avg_rating"))


def explode_labels(df: DataFrame, column: str, out: str | None = None, trim: str = "leading",
                   distinct: bool = False) -> DataFrame:
    """One row per label of a comma-joined list column."""
    out = out or column
    labels = split_labels(F.col(column), trim=trim)
    if distinct:
        labels = F.array_distinct(labels)
    return df.withColumn(out, F.explode(labels))


def most_popular_by_genre(catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best titles by weighted rating within every genre label.

    The ranking window is partitioned by genre; ``row_number() <= n`` lets
    Spark keep only ``n`` rows per genre on each map task before the shuffle,
    so a genre shared by a third of all titles stays cheap.
    """
    exploded = explode_labels(
        catalog.where(F.col("weighted_rating").isNotNull())
        .select("anime_id", "name", "weighted_rating", "genre"),
        "genre", distinct=True)
    w = Window.partitionBy("genre").orderBy(F.round("weighted_rating", 9).desc(), F.col("anime_id"))
    return (exploded.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("genre", F.col("rank").cast("int"), "anime_id", "name", "weighted_rating"))
