"""Validate the raw tables, quarantine bad rows and publish clean tables.

Rules:

* ratings: ``-1`` (listed, not rated) is valid but dropped; a null user,
  title or rating, or a rating outside ``-1`` and ``1..10``, is quarantined;
  everything else is written, exact repeats included.
* titles: a null id, or an id that occurs more than once (every copy), is
  quarantined.
* metadata and user profiles: exact repeats of an earlier row are dropped,
  keeping one; a null key is quarantined.

Text is never changed.  Quarantined rows keep their content as JSON with the
table name and a reason.  Each run publishes new table versions, so a rerun
replaces the earlier output for readers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec import storage
from sparkrec.sources.tables import KEYS, read_table

WRITTEN, DROPPED, QUARANTINED = "written", "dropped", "quarantined"


def rating_reason() -> Column:
    r = F.col("rating")
    return (F.when(F.col("user_id").isNull(), "null user_id")
            .when(F.col("anime_id").isNull(), "null anime_id")
            .when(r.isNull(), "null rating")
            .when(~((r == -1) | r.between(1, 10)), "rating out of range"))


def classify_ratings(df: DataFrame) -> DataFrame:
    """Add ``reason`` (null for valid rows) and ``outcome`` to rating rows."""
    reason = rating_reason()
    return (df.withColumn("reason", reason)
            .withColumn("outcome", F.when(F.col("reason").isNotNull(), QUARANTINED)
                        .when(F.col("rating") == -1, DROPPED).otherwise(WRITTEN)))


def classify_titles(df: DataFrame) -> DataFrame:
    """Quarantine null ids and every copy of a repeated id.  The title table
    is bounded by the catalog, so a count per id over a window is cheap."""
    copies = F.count(F.lit(1)).over(Window.partitionBy("anime_id"))
    reason = (F.when(F.col("anime_id").isNull(), "null anime_id")
              .when(copies > 1, "repeated anime_id"))
    return (df.withColumn("reason", reason)
            .withColumn("outcome", F.when(F.col("reason").isNotNull(), QUARANTINED).otherwise(WRITTEN)))


def classify(name: str, df: DataFrame) -> DataFrame:
    """Row-by-row classification of the ratings or the title table."""
    if name == "anime_ratings":
        return classify_ratings(df)
    if name == "anime":
        return classify_titles(df)
    raise ValueError(f"{name} is validated by deduplication, not row by row")


def _quarantine_rows(rows: DataFrame, name: str, columns: list[str]) -> DataFrame:
    return rows.select(F.lit(name).alias("table_name"), "reason",
                       F.to_json(F.struct(*[F.col(c) for c in columns])).alias("row"))


def ingest_table(spark: SparkSession, data_dir: str, name: str, run_id: str) -> DataFrame:
    """Validate one raw table; publish its clean rows and quarantined rows.

    Returns one row of counts.  Ratings and titles are classified row by row
    (written once, so both outputs come from one scan).  Metadata and profiles
    are deduplicated with ``dropDuplicates``, an aggregate that collapses
    copies on the map side, and null keys are filtered out without a shuffle.
    """
    raw = read_table(spark, data_dir, name)
    columns = raw.columns
    if name in ("anime_ratings", "anime"):
        classified = storage.checkpoint(classify(name, raw))
        clean = storage.publish(classified.where(F.col("outcome") == WRITTEN).select(*columns),
                                f"clean/{name}", run_id=run_id)
        quarantine = storage.publish(
            _quarantine_rows(classified.where(F.col("outcome") == QUARANTINED), name, columns),
            f"quarantine/{name}", run_id=run_id)
        read = classified.count()
    else:
        key = KEYS[name]
        clean = storage.publish(raw.where(F.col(key).isNotNull()).dropDuplicates(),
                                f"clean/{name}", run_id=run_id)
        quarantine = storage.publish(
            _quarantine_rows(raw.where(F.col(key).isNull()).withColumn("reason", F.lit("null " + key)),
                             name, columns),
            f"quarantine/{name}", run_id=run_id)
        read = raw.count()
    written, quarantined = clean.count(), quarantine.count()
    return spark.createDataFrame(
        [(name, read, written, read - written - quarantined, quarantined)],
        "table_name string, rows_read bigint, rows_written bigint, rows_dropped bigint, rows_quarantined bigint")


def ingest_raw_tables(spark: SparkSession, data_dir: str,
                      names: tuple[str, ...] = ("anime", "anime_meta", "anime_ratings", "user_meta")) -> DataFrame:
    """Validate and publish every raw table; one row of counts per table."""
    run_id = storage.new_run_id()
    return reduce(DataFrame.unionByName, [ingest_table(spark, data_dir, n, run_id) for n in names])
