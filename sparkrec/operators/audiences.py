"""The most popular titles of each group of users, for newcomers with a profile but no ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.operators.catalog import weighted_score
from sparkrec.operators.ratings import top_n_per_group

#: The birth date of profiles that don't tell it.
NO_BIRTH_DATE = "1900-01-01"


def audiences(profiles: DataFrame) -> DataFrame:
    """``(user_id, dimension, value)``: the gender and the decade of birth of every user who tells them."""
    born = F.when(F.col("birth_date") != F.lit(NO_BIRTH_DATE).cast("date"), (F.floor(F.year("birth_date") / 10) * 10).cast("string"))
    groups = F.array(F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("value")),
                     F.struct(F.lit("birth_decade").alias("dimension"), born.alias("value")))
    return profiles.select("user_id", F.explode(groups).alias("g")).where("g.value is not null").select("user_id", "g.*").distinct()


def popular_by_audience(cells: DataFrame, members: DataFrame, titles: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` titles of ``titles (anime_id, name)`` with the highest weighted rating among the members of each group.

    ``cells`` holds one ``(user_id, anime_id, rating)`` per rated pair.  The
    number of votes from which a mean counts more than the group's overall mean
    is the 0.8 quantile of the group's votes.
    """
    group = ["dimension", "value"]
    votes = (cells.join(titles.select("anime_id"), "anime_id", "left_semi").join(members, "user_id")
             .groupBy(*group, "anime_id").agg(F.count("*").alias("votes"), F.avg("rating").alias("avg_rating")))
    overall = votes.groupBy(*group).agg(F.percentile("votes", 0.8).alias("m"), F.avg("avg_rating").alias("c"))
    scored = votes.join(overall, group).withColumn(
        "weighted_rating", weighted_score(F.col("votes"), F.col("avg_rating"), F.col("m"), F.col("c")))
    return (top_n_per_group(scored, group, [F.round("weighted_rating", 9).desc(), F.col("anime_id")], n)
            .join(titles, "anime_id").select(*group, "rank", "anime_id", "name", "votes", "avg_rating", "weighted_rating"))
