"""Topic and cluster jobs over the studio and producer labels of the catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec import storage
from sparkrec.operators import label_models as lm
from sparkrec.operators import profile as pf
from sparkrec.plans.catalog_jobs import catalog_plan

DIMENSIONS = ("studio", "producer")


def label_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five non-negative topics per dimension, each by its ten heaviest labels."""
    catalog = storage.checkpoint(catalog_plan(spark, data_dir).drop("num_ratings"))
    membership = pf.label_membership(catalog, DIMENSIONS)
    frames = [lm.label_topics(membership.where(F.col("dimension") == d).select("anime_id", "label"))
              .select(F.lit(d).alias("dimension"), "component", "rank", "label", "weight")
              for d in DIMENSIONS]
    return reduce(DataFrame.unionByName, frames)


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means clusters of titles per dimension, each by its five heaviest labels."""
    catalog = storage.checkpoint(catalog_plan(spark, data_dir).drop("num_ratings"))
    membership = pf.label_membership(catalog, DIMENSIONS)
    frames = [lm.label_clusters(membership.where(F.col("dimension") == d).select("anime_id", "label"),
                                catalog)
              .select(F.lit(d).alias("dimension"), "cluster", "titles", "rank", "label", "weight")
              for d in DIMENSIONS]
    return reduce(DataFrame.unionByName, frames)
