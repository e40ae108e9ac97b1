"""One list of titles from the title table and the metadata, and where the two disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.text import split_labels

#: Merged columns, each with the source whose value goes first.
PREFERRED = {"name": "anime", "type": "anime_meta", "episodes": "anime", "genre": "anime_meta"}


def _episodes(column: str) -> Column:
    """A number above 0 in plain digits; anything else is unknown."""
    text = F.col(column).cast("string")
    count = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    return F.when(count > 0, count)


def _comparable(field: str, value: Column) -> Column:
    """Labels are compared as sets."""
    return F.array_sort(F.array_distinct(split_labels(value, trim="both"))) if field == "genre" else value


def merge_titles(anime: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per title of either table, with the values of both in the structs ``anime`` and ``anime_meta``.

    ``found_in`` says which tables hold the title, and each of name, type,
    episodes and genre comes from the table that is more reliable for it, or
    from the other one where that doesn't know.  ``<field>_differs`` is true if
    both know and disagree.  Rows with equal ids are copies.
    """
    def source(table: DataFrame, name: str, title: str) -> DataFrame:
        return table.dropDuplicates(["anime_id"]).select(
            "anime_id", F.struct(F.col(title).alias("name"), "type", _episodes("episodes").alias("episodes"), "genre").alias(name))

    both = source(anime, "anime", "name").join(source(meta, "anime_meta", "title"), "anime_id", "full")
    found_in = F.when(F.col("anime").isNull(), "anime_meta").when(F.col("anime_meta").isNull(), "anime").otherwise("both")
    other = {"anime": "anime_meta", "anime_meta": "anime"}
    values = [F.coalesce(F.col(f"{first}.{field}"), F.col(f"{other[first]}.{field}")).alias(field) for field, first in PREFERRED.items()]
    differs = [F.coalesce(_comparable(f, F.col(f"anime.{f}")) != _comparable(f, F.col(f"anime_meta.{f}")), F.lit(False)).alias(f"{f}_differs")
               for f in PREFERRED]
    return both.select("anime_id", found_in.alias("found_in"), *values, *differs, "anime", "anime_meta")


def disagreements(merged: DataFrame) -> DataFrame:
    """``(anime_id, field, anime_value, anime_meta_value)`` for every value on which the two tables disagree."""
    return reduce(DataFrame.unionByName, (
        merged.where(f"{f}_differs").select("anime_id", F.lit(f).alias("field"), F.col(f"anime.{f}").cast("string").alias("anime_value"),
                                            F.col(f"anime_meta.{f}").cast("string").alias("anime_meta_value")) for f in PREFERRED))
