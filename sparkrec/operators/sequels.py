"""Direct sequels of the titles that users rated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A quoted text of the related-titles column, in single or double quotes.
_TEXT = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
_LIST = rf"""\[(?:[^\]'"]|{_TEXT})*+\]"""
#: The list under "Sequel", after any lists of other relations; quoted texts are passed as wholes, whatever they hold.
_SEQUELS = rf"""^\{{(?:{_TEXT}: {_LIST}, )*?'Sequel': ({_LIST})"""
_ENTRY = rf"""(\{{(?:[^}}'"]|{_TEXT})*+\}})"""


def sequels(meta: DataFrame) -> DataFrame:
    """``(after_id, anime_id)``: each title and its direct sequels, as the text ``related`` names them.

    Entries under other relations and entries that aren't titles, such as
    books, don't count; neither do repeated rows.
    """
    entries = F.regexp_extract_all(F.regexp_extract("related", _SEQUELS, 1), F.lit(_ENTRY), F.lit(1))
    ids = F.transform(F.filter(entries, lambda e: e.rlike(r"^\{'id': \d+, 'type': 'anime'")),
                      lambda e: F.regexp_extract(e, r"^\{'id': (\d+)", 1).cast("bigint"))
    return meta.select(F.col("anime_id").alias("after_id"), F.explode(ids).alias("anime_id")).distinct()


def next_in_series(cells: DataFrame, links: DataFrame, titles: DataFrame) -> DataFrame:
    """The sequels in ``titles (anime_id, name)`` that each user hasn't rated, of titles that they did.

    ``cells`` holds one ``(user_id, anime_id, rating)`` per rated pair.  Where
    a sequel follows several rated titles, the one that the user rated highest
    is named (ratings are compared to 9 places; ties go to the smaller id).
    """
    rated = cells.select("user_id", F.col("anime_id").alias("after_id"), "rating")
    best = F.min(F.struct((-F.round("rating", 9)).alias("order"), "after_id", "rating"))
    # One row per user and sequel is left before what the user has rated is taken away.
    return (rated.join(links.join(titles.select("anime_id"), "anime_id", "left_semi"), "after_id")
            .groupBy("user_id", "anime_id").agg(best.alias("best"))
            .join(cells.select("user_id", "anime_id"), ["user_id", "anime_id"], "left_anti").join(titles, "anime_id")
            .select("user_id", "anime_id", "name", "best.after_id", F.col("best.rating").alias("after_rating")))
