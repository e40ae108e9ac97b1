"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is named by one of its nodes.

    In each pass every node joins the neighbour (or itself) that comes first in
    a hashed order, and links between joined nodes go.  The order changes with
    each pass, so the links left shrink by a constant share, also on chains.
    """
    links = links.where("a is not null and b is not null and a <> b").select("a", "b")
    joined = []
    while not links.isEmpty():
        order = F.xxhash64(F.lit(len(joined)), "b")
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = staged(both.groupBy("a").agg(F.min(F.struct(order.alias("o"), "b")).alias("first"))
                      .select(F.col("a").alias("node"), F.when(
                          F.xxhash64(F.lit(len(joined)), "a") < F.col("first.o"), F.col("a")).otherwise(F.col("first.b")).alias("component")),
                      "components-step")
        joined.append(step)
        left, right = (step.toDF(c, f"{c}_into") for c in ("a", "b"))
        links = staged(links.join(left, "a").join(right, "b").where("a_into <> b_into")
                       .select(F.col("a_into").alias("a"), F.col("b_into").alias("b")).distinct(), "components-links")
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return reduce(
        lambda done, step: done.join(step.toDF("component", "into"), "component", "left")
        .select("node", F.coalesce("into", "component").alias("component")), joined)
