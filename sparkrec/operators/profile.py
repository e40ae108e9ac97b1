"""Data profiling: nulls, distinct values, histograms, means by category and
by label, and how much of the ratings the user profiles cover."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.functions.text import split_labels
from sparkrec.operators.ratings import top_n_per_group
from sparkrec.sources.tables import rated


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and share of every column of every table.

    One aggregate per table counts the rows and the nulls of all its columns
    in a single scan; ``stack`` turns that one wide row into one row per
    column.  Only null is null: empty strings and placeholder words are
    values.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                      *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
        long = wide.selectExpr("__rows", f"stack({len(cols)}, {pairs}) AS (column_name, nulls)")
        frames.append(long.select(
            F.lit(name).alias("table_name"), "column_name", F.col("nulls").cast("bigint"),
            F.try_divide(F.col("nulls").cast("double"), F.col("__rows")).alias("share")))
    return _union_all(frames)


def distinct_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact number of distinct non-null values of every column.

    One aggregate per table: Spark expands each row once per column and
    combines the (column, value) pairs on the map side, so the table is
    scanned once and the shuffle carries distinct values only; ``stack``
    then turns the wide result into one row per column.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                      *[F.count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(cols)])
        pairs = ", ".join(f"'{c}', d{i}" for i, c in enumerate(cols))
        long = wide.selectExpr("__rows", f"stack({len(cols)}, {pairs}) AS (column_name, distinct_values)")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                  F.col("distinct_values").cast("bigint"), F.col("__rows").alias("rows")))
    return _union_all(frames)


def distinct_values(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Row count of every stored value (null included) of the given
    ``(table_name, table, column)`` triples."""
    frames = [
        df.groupBy(F.col(c).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "rows")
        for t, df, c in columns
    ]
    return _union_all(frames)


def histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram of a numeric column from its minimum to maximum.

    A value on an inner edge goes to the upper bin and the maximum to the last
    bin; when minimum equals maximum every value lands in bin 1.  All bins are
    returned, empty ones with 0 rows.  Nulls are left out.
    """
    spark = values.sparkSession
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"),
                               F.lit(0).cast("bigint").alias("rows"))
    span = hi - lo
    if span == 0:
        bin_of = F.lit(1)
    else:
        bin_of = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(span) * F.lit(bins)) + 1,
                         F.lit(bins)).cast("int")
    counts = v.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    width = F.lit(span) / F.lit(bins)
    return (all_bins.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - 1) * width).alias("lower"),
                    (F.lit(lo) + F.col("bin") * width).alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def global_rating_means(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Means of the catalog's average and weighted ratings and of user ratings."""
    user_mean = rated(ratings).agg(F.avg("rating")).first()[0]
    return catalog.agg(F.avg("avg_rating").alias("avg_rating_mean"),
                       F.avg("weighted_rating").alias("weighted_rating_mean"),
                       F.lit(user_mean).cast("double").alias("user_rating_mean"))


def ratings_by_category(catalog: DataFrame, dimensions: tuple[str, ...] = ("type", "source", "rating_type")) -> DataFrame:
    """Mean average and weighted rating per value of each category column;
    titles with a null value are left out of that dimension."""
    frames = [
        catalog.where(F.col(d).isNotNull()).groupBy(F.col(d).alias("value"))
        .agg(F.count(F.lit(1)).alias("titles"),
             F.avg("avg_rating").alias("mean_avg_rating"),
             F.avg("weighted_rating").alias("mean_weighted_rating"))
        .select(F.lit(d).alias("dimension"), "value", "titles", "mean_avg_rating", "mean_weighted_rating")
        for d in dimensions
    ]
    return _union_all(frames)


def labels_long(catalog: DataFrame, dimensions: tuple[str, ...], trim: str = "leading") -> DataFrame:
    """(anime_id, dimension, label) for every distinct label of each list column."""
    frames = [
        catalog.select("anime_id", "avg_rating", "weighted_rating",
                       F.lit(d).alias("dimension"),
                       F.explode(F.array_distinct(split_labels(F.col(d), trim=trim))).alias("label"))
        for d in dimensions
    ]
    return _union_all(frames)


def ratings_by_label(catalog: DataFrame, dimensions: tuple[str, ...] = ("genre", "studio", "producer")) -> DataFrame:
    """Mean average and weighted rating per label of each list column.

    A title counts once per distinct label of that column; the columns are not
    crossed with each other.
    """
    return (labels_long(catalog, dimensions).groupBy("dimension", "label")
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.avg("avg_rating").alias("mean_avg_rating"),
                 F.avg("weighted_rating").alias("mean_weighted_rating")))


def top_labels(catalog: DataFrame, n: int = 20, dimensions: tuple[str, ...] = ("studio", "producer")) -> DataFrame:
    """The ``n`` labels per dimension with the highest mean weighted rating."""
    by_label = ratings_by_label(catalog, dimensions).where(F.col("mean_weighted_rating").isNotNull())
    ranked = top_n_per_group(by_label, "dimension",
                             [F.round("mean_weighted_rating", 9).desc(), F.col("label").asc()], n)
    return ranked.select("dimension", "rank", "label", "titles", "mean_weighted_rating")


def label_combinations(catalog: DataFrame) -> DataFrame:
    """One row per title and each (genre, studio, producer) label triple."""
    return (catalog
            .select("anime_id",
                    F.explode(split_labels("genre")).alias("genre"), "studio", "producer")
            .select("anime_id", "genre", F.explode(split_labels("studio")).alias("studio"), "producer")
            .select("anime_id", "genre", "studio", F.explode(split_labels("producer")).alias("producer")))


def label_membership(catalog: DataFrame, dimensions: tuple[str, ...] = ("studio", "producer")) -> DataFrame:
    """Title-by-label membership: labels trimmed on both ends, empty pieces
    dropped, each distinct label of a title once."""
    return labels_long(catalog, dimensions, trim="both").select("anime_id", "dimension", "label")


def profile_coverage(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """How many rated rows come from users with a profile, and how many titles
    those rows cover.  Profiles are reduced to distinct ids first so a
    repeated profile never multiplies a rating."""
    profiled = users.select("user_id").distinct().withColumn("has_profile", F.lit(True))
    # Pre-aggregate to one row per (user, title) before the join: a user then
    # brings at most one row per title, however many ratings it holds.
    pairs = rated(ratings).groupBy("user_id", "anime_id").agg(F.count(F.lit(1)).alias("n"))
    joined = pairs.join(profiled, "user_id", "left")
    return joined.agg(
        F.sum("n").alias("rated_rows"),
        F.sum(F.when(F.col("has_profile").isNull(), F.col("n")).otherwise(0)).alias("rows_without_profile"),
        F.sum(F.when(F.col("has_profile"), F.col("n")).otherwise(0)).alias("rows_with_profile"),
        F.count_distinct(F.when(F.col("has_profile"), F.col("anime_id"))).alias("titles_with_profile"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ("rated_rows", "rows_without_profile", "rows_with_profile", "titles_with_profile")])


def tables_of(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    from sparkrec.sources.tables import read_table
    return {n: read_table(spark, data_dir, n) for n in names}
