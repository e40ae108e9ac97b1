"""Recommendation lists as files for a serving app.

Lists are flat, one row per (owner, rank): items per user or users per title.
They are written as CSV with a header (what a small web app reads) or as
Parquet, and read back with a declared schema.  CSV written by other tools
often starts with an unnamed row-index column; the reader drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkrec.sources.tables import write_csv

ITEMS_PER_USER = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("anime_id", T.LongType()), T.StructField("score", T.DoubleType())])

USERS_PER_ITEM = T.StructType([
    T.StructField("anime_id", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("user_id", T.LongType()), T.StructField("score", T.DoubleType())])


def write_lists(lists: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a flat list table; the write is distributed, nothing is collected."""
    if fmt == "csv":
        write_csv(lists, path)
    elif fmt == "parquet":
        lists.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError("fmt must be csv or parquet")


def read_lists(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read a flat list table written by :func:`write_lists` or by a tool that
    adds a leading unnamed index column."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    header = spark.read.option("header", True).csv(path).columns
    if header and header[0] in ("_c0", "", "Unnamed: 0"):
        raw = spark.read.option("header", True).csv(path)
        return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).option("header", True).csv(path)
