"""Declared schemas of the four raw tables and readers for them.

Types are declared, never inferred: a cluster job should not scan data to
guess types, and a changed upstream type should fail loudly at the scan.
Tables are Parquet by default; CSV exports (with a header row and quoted
fields) are read with the same schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ANIME = T.StructType([
    T.StructField("anime_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("episodes", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("members", T.LongType()),
])

ANIME_META = T.StructType([
    T.StructField("anime_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("title_english", T.StringType()),
    T.StructField("title_japanese", T.StringType()),
    T.StructField("title_synonyms", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("episodes", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("airing", T.BooleanType()),
    T.StructField("aired_string", T.StringType()),
    T.StructField("aired", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_by", T.LongType()),
    T.StructField("rank", T.DoubleType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("members", T.LongType()),
    T.StructField("favorites", T.LongType()),
    T.StructField("background", T.StringType()),
    T.StructField("premiered", T.StringType()),
    T.StructField("broadcast", T.StringType()),
    T.StructField("related", T.StringType()),
    T.StructField("producer", T.StringType()),
    T.StructField("licensor", T.StringType()),
    T.StructField("studio", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("opening_theme", T.StringType()),
    T.StructField("ending_theme", T.StringType()),
])

ANIME_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("anime_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
])

USER_META = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_watching", T.IntegerType()),
    T.StructField("user_completed", T.IntegerType()),
    T.StructField("user_onhold", T.IntegerType()),
    T.StructField("user_dropped", T.IntegerType()),
    T.StructField("user_plantowatch", T.IntegerType()),
    T.StructField("user_days_spent_watching", T.DoubleType()),
    T.StructField("gender", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("access_rank", T.StringType()),
    T.StructField("join_date", T.DateType()),
    T.StructField("last_online", T.TimestampNTZType()),
    T.StructField("stats_mean_score", T.DoubleType()),
    T.StructField("stats_rewatched", T.DoubleType()),
    T.StructField("stats_episodes", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "anime": ANIME,
    "anime_meta": ANIME_META,
    "anime_ratings": ANIME_RATINGS,
    "user_meta": USER_META,
}

# Key column of each raw table.
KEYS = {"anime": "anime_id", "anime_meta": "anime_id",
        "anime_ratings": None, "user_meta": "user_id"}


def table_location(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema.

    ``fmt`` is ``parquet`` or ``csv``; any Hadoop URI works as ``data_dir``.
    """
    schema = SCHEMAS[name]
    path = table_location(data_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (spark.read.schema(schema)
                .option("header", True).option("quote", '"').option("escape", '"')
                .option("multiLine", True).option("mode", "PERMISSIVE")
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .csv(path))
    raise ValueError(f"unsupported format {fmt!r}")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV that :func:`read_table` reads back unchanged:
    header, doubled quotes, and text kept exactly (no trimmed spaces)."""
    (df.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "anime_ratings")


def rated(ratings: DataFrame, column: str = "rating") -> DataFrame:
    """Rows that carry a score: rating 1 to 10.  ``-1`` (listed, not rated)
    and null ratings are left out."""
    return ratings.where(F.col(column).between(1, 10))


def read_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows of the ratings table (repeats kept)."""
    return rated(read_ratings(spark, data_dir))
