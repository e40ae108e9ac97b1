"""Cheap aggregates for dashboards: sketches instead of exact distinct
counts and sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.sources.tables import rated


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct raters per title from a HyperLogLog++ sketch (relative
    standard deviation ``rsd``); no (title, user) shuffle is needed."""
    return (rated(ratings).groupBy("anime_id")
            .agg(F.approx_count_distinct("user_id", rsd).alias("raters_estimate")))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of each title's ratings from a quantile
    sketch; the rank error is at most ``1 / accuracy`` of the title's rows."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (rated(ratings).groupBy("anime_id").agg(q.alias("q"))
            .select("anime_id", F.col("q")[0].cast("int").alias("median"),
                    F.col("q")[1].cast("int").alias("p90")))


def frequent_titles(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding more than ``share`` of all rated rows.

    Titles are bounded by the catalog, so one scan with map-side combined
    counts yields every title's count, and the total is the sum of those few
    counts (a window over the small aggregated table).  The counts are exact,
    well inside any sketch's error bound.
    """
    counts = rated(ratings).groupBy("anime_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = F.sum("rows_estimate").over(Window.partitionBy())
    return (counts.withColumn("__total", total)
            .where(F.col("rows_estimate") > F.col("__total") * share)
            .select("anime_id", "rows_estimate"))
