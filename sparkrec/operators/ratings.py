"""Operators over the ratings fact table: counts, cells, activity filters and
cores, and skew-safe per-group selection.

The ratings table is the one that grows with the data, and one account may
hold a large share of it.  Everything here is a grouped aggregate (with
map-side partial aggregation), a semi join against an aggregate, or a ranking
window whose size per group is bounded, so no single user or title funnels an
unbounded number of rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec import storage
from sparkrec.sources.tables import rated

def is_rated() -> Column:
    return F.col("rating").between(1, 10)


def is_unrated() -> Column:
    return F.col("rating") == -1


def ratings_per_item(ratings: DataFrame) -> DataFrame:
    """Per title: rated rows, unrated (-1) rows and distinct raters."""
    return ratings.groupBy("anime_id").agg(
        F.count_if(is_rated()).alias("rated_rows"),
        F.count_if(is_unrated()).alias("unrated_rows"),
        F.count_distinct(F.when(is_rated(), F.col("user_id"))).alias("raters"),
    )


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Per user: rated rows, unrated rows, distinct titles rated and mean rating."""
    return ratings.groupBy("user_id").agg(
        F.count_if(is_rated()).alias("rated_rows"),
        F.count_if(is_unrated()).alias("unrated_rows"),
        F.count_distinct(F.when(is_rated(), F.col("anime_id"))).alias("titles"),
        F.avg(F.when(is_rated(), F.col("rating"))).alias("mean_rating"),
    )


def restrict_to_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``keys`` (a semi join)."""
    return df.join(keys.select(key).distinct(), key, "left_semi")


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` does not occur in ``keys`` (an anti join); rows with a null key stay."""
    return join_in_pieces(df, keys.select(key).distinct(), key, "left_anti")


#: Tasks that share the rows of one key in a join.
PIECES = 16


def join_in_pieces(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """A ``left_semi`` or ``left_anti`` join of ``rows`` with the distinct ``keys``, for keys that hold a large share of all rows.

    The rows of a key are dealt into ``PIECES`` by their values, and each piece
    is joined with a copy of the key, so no task has to sort them all.
    """
    pieces = F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1)).cast("array<bigint>"))
    return (rows.withColumn("__piece", F.pmod(F.xxhash64(*rows.columns), F.lit(PIECES)))
            .join(keys.select(key, pieces.alias("__piece")), [key, "__piece"], how).select(*rows.columns))


def count_by_key(ratings: DataFrame, key: str, out: str = "rated_rows") -> DataFrame:
    """Rated rows per key (repeats counted), keys with at least one rated row."""
    return rated(ratings).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def keys_by_activity(ratings: DataFrame, key: str, *, above: int | None = None,
                     below: int | None = None, out: str = "rated_rows") -> DataFrame:
    """Keys whose rated-row count is strictly above ``above`` / below ``below``."""
    counts = count_by_key(ratings, key, out)
    if above is not None:
        counts = counts.where(F.col(out) > above)
    if below is not None:
        counts = counts.where(F.col(out) < below)
    return counts


def activity_stats(ratings: DataFrame) -> DataFrame:
    """Number of active keys and the mean and median of their rated-row counts,
    for users and for titles.  The median is exact: Spark's ``median`` keeps
    one counter per distinct count, and counts have few distinct values."""
    def stats(key: str, entity: str) -> DataFrame:
        return count_by_key(ratings, key, "n").agg(
            F.lit(entity).alias("entity"),
            F.count(F.lit(1)).alias("keys"),
            F.avg("n").alias("mean"),
            F.median("n").cast("double").alias("median"),
        )
    return stats("user_id", "user").unionByName(stats("anime_id", "item"))


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """(user, title) pairs with more than one rated row."""
    return (rated(ratings).groupBy("user_id", "anime_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("rating").alias("distinct_ratings"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"))
            .where(F.col("rows") > 1))


def rater_influence(ratings: DataFrame) -> DataFrame:
    """Per user with rated rows: how many repeat a title, and how far the means of their titles would move without them.

    Only titles that others rated too can move.  Ratings are dealt by user
    once; the titles' sums, bounded by the catalog, are sent to them.
    """
    dealt = rated(ratings).select("user_id", "anime_id", "rating").repartition("user_id")
    pairs = dealt.groupBy("user_id", "anime_id").agg(F.count(F.lit(1)).alias("own_rows"), F.sum("rating").alias("own_sum"))
    titles = rated(ratings).groupBy("anime_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("rating").alias("sum"))
    without = F.try_divide(F.col("sum") - F.col("own_sum"), F.col("rows") - F.col("own_rows"))  # null for a title that nobody else rated
    shift = F.round(F.abs(F.col("sum") / F.col("rows") - without), 9)
    return (pairs.join(F.broadcast(titles), "anime_id").withColumn("shift", shift).groupBy("user_id")
            .agg(F.sum("own_rows").alias("rated_rows"), (F.sum("own_rows") - F.count(F.lit(1))).alias("repeated_rows"),
                 F.count("shift").alias("shared_titles"), F.coalesce(F.sum("shift"), F.lit(0.0)).alias("total_shift")))


def mean_rating_cells(ratings: DataFrame) -> DataFrame:
    """The sparse title-by-user matrix: one mean rating per rated pair."""
    return (rated(ratings).groupBy("anime_id", "user_id")
            .agg(F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("rows")))


def cells_by_user(ratings: DataFrame) -> DataFrame:
    """The cells of :func:`mean_rating_cells` as ``(user_id, anime_id, rating)``, with all cells of a user in one partition.

    Ratings are dealt by user before they are averaged, so steps that follow
    per user need no second shuffle.  A task holds one sum per cell, however
    often a user repeats a rating.
    """
    return (rated(ratings).select("user_id", "anime_id", "rating").repartition("user_id")
            .groupBy("user_id", "anime_id").agg(F.avg("rating").alias("rating")))


def active_core(ratings: DataFrame, min_user: int = 300, min_item: int = 2500) -> DataFrame:
    """Rated rows of users with more than ``min_user`` and titles with more
    than ``min_item`` rated rows, both counted before filtering, in one pass.

    Two aggregates and two semi joins, in which the rows of a very active user
    or a very popular title are shared by several tasks.
    """
    r = rated(ratings)
    users = keys_by_activity(r, "user_id", above=min_user)
    items = keys_by_activity(r, "anime_id", above=min_item)
    return join_in_pieces(join_in_pieces(r, users, "user_id", "left_semi"), items, "anime_id", "left_semi")


def iterative_core(ratings: DataFrame, min_user: int = 300, min_item: int = 2500) -> DataFrame:
    """Shrink rated rows to the largest subset in which every user has more
    than ``min_user`` and every title more than ``min_item`` rows.

    Each pass recounts both sides on the current set and drops rows of keys at
    or under a bound, until nothing changes.  Only counts are shuffled, and
    only the rows that a pass leaves are written for the next one.  ``passes``
    counts the passes that removed rows.
    """
    live = rated(ratings).select("user_id", "anime_id", "rating")
    size, passes = live.count(), 0
    while size > 0:
        users, items = (storage.checkpoint(keys_by_activity(live, key, above=bound).select(key))
                        for key, bound in (("user_id", min_user), ("anime_id", min_item)))
        left = storage.checkpoint(join_in_pieces(join_in_pieces(live, users, "user_id", "left_semi"), items, "anime_id", "left_semi"))
        before, size = size, left.count()
        if size == before:
            break
        live, passes = left, passes + 1
    return live.withColumn("passes", F.lit(passes).cast("int"))


def impute_ratings(cells: DataFrame, method: str = "item_avg") -> DataFrame:
    """Fill the full title-by-user product of ``cells`` (anime_id, user_id, rating).

    Missing cells get the title mean (``item_avg``), the user mean
    (``user_avg``) or ``zero``.  Means are over cells.  The output is the full
    product by definition: one row per title and user of the cells.
    """
    fill = {"item_avg": F.col("item_mean"), "user_avg": F.col("user_mean"), "zero": F.lit(0.0)}
    if method not in fill:
        raise ValueError("method must be item_avg, user_avg or zero")
    cells = storage.checkpoint(cells.select("anime_id", "user_id", F.col("rating").cast("double").alias("value")))
    items = cells.groupBy("anime_id").agg(F.avg("value").alias("item_mean"))
    users = cells.groupBy("user_id").agg(F.avg("value").alias("user_mean"), F.collect_set("anime_id").alias("own"))
    # Every user's missing titles are listed in place; only the titles' means are joined to them, so the product isn't shuffled.
    titles = items.agg(F.collect_list("anime_id").alias("titles"))
    missing = (users.crossJoin(F.broadcast(titles))
               .select("user_id", "user_mean", F.explode(F.array_except("titles", "own")).alias("anime_id"))
               .join(F.broadcast(items), "anime_id"))
    return (cells.select("anime_id", "user_id", "value", F.lit(False).alias("filled"))
            .unionByName(missing.select("anime_id", "user_id", fill[method].alias("value"), F.lit(True).alias("filled"))))


def top_n_per_group(df: DataFrame, group: str | list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group in ``order``, numbered from 1.

    With ``n`` up to Spark's window group limit (1,000 by default) the planner
    inserts a partial per-group limit before the shuffle, so a hot group sends
    at most ``n`` rows per map task.
    """
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n) \
        .withColumn(rank_col, F.col(rank_col).cast("int"))


def top_predictions_per_user(scores: DataFrame, n: int = 10, score_col: str = "score") -> DataFrame:
    """The ``n`` highest scores per user (ties by smaller title id)."""
    ranked = top_n_per_group(scores, "user_id",
                             [F.col(score_col).desc(), F.col("anime_id").asc()], n)
    return ranked.select("user_id", "rank", "anime_id", F.col(score_col).alias("score"))
