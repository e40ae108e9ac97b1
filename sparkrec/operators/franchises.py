"""Franchises: titles joined by chains of relations such as sequels and spin-offs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec import storage

#: An entry of the related-titles text that names another title; other entries are, for example, books.
_ENTRY = r"""\{'id': (\d+), 'type': 'anime'"""


def related_titles(meta: DataFrame) -> DataFrame:
    """``(a, b)`` for every title ``b`` that the text ``related`` of title ``a`` names."""
    found = F.regexp_extract_all("related", F.lit(_ENTRY), F.lit(1))
    return meta.select(F.col("anime_id").alias("a"), F.explode(found.cast("array<bigint>")).alias("b")).where("a <> b").distinct()


def franchises(links: DataFrame) -> DataFrame:
    """``(anime_id, franchise)`` for every id in ``links (a, b)``; a franchise is named by the smallest id that a chain of links reaches.

    Each pass gives every id the smallest name among its neighbours and then
    the name of that name, so long chains shorten by more than one link.  Links are
    bounded by the catalog.
    """
    both = storage.checkpoint(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    named = storage.checkpoint(both.groupBy("a").agg(F.least("a", F.min("b")).alias("name")))
    while True:
        near = (both.join(named.select(F.col("a").alias("b"), F.col("name").alias("other")), "b").groupBy("a").agg(F.min("other").alias("other"))
                .join(named, "a").select("a", F.col("name").alias("before"), F.least("name", "other").alias("name")))
        of_name = named.select(F.col("a").alias("name"), F.col("name").alias("further"))
        step = storage.checkpoint(near.join(of_name, "name", "left").select("a", "before", F.least("name", F.coalesce("further", "name")).alias("name")))
        named = step.select("a", "name")
        if step.where("before <> name").isEmpty():
            return named.toDF("anime_id", "franchise")
