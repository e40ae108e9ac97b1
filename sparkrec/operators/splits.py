"""Reproducible train/test splits and cross-validation folds.

Every split is a pure function of the row's key and a seed (a 64-bit hash),
so it does not depend on partitioning, file order or reruns, and all rows of
one (user, title) pair land on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec import storage

HASH_RANGE = 1_000_000


def pair_hash(seed: int, *cols: str) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def random_split(rows: DataFrame, test_fraction: float = 0.2, seed: int = 0,
                 keys: tuple[str, ...] = ("user_id", "anime_id")) -> DataFrame:
    """Label each row ``train`` or ``test``; about ``test_fraction`` of pairs test."""
    bucket = F.pmod(pair_hash(seed, *keys), F.lit(HASH_RANGE))
    return rows.withColumn("split", F.when(bucket < int(test_fraction * HASH_RANGE), "test")
                           .otherwise("train"))


def assign_folds(rows: DataFrame, k: int = 3, seed: int = 0,
                 keys: tuple[str, ...] = ("user_id", "anime_id")) -> DataFrame:
    """Give each row a fold in ``0..k-1`` from the hash of its pair."""
    return rows.withColumn("fold", F.pmod(pair_hash(seed + 7919, *keys), F.lit(k)).cast("int"))


# Bits of the 64-bit order hash kept as a bucket when counting a group's rows
# in hash order; a group is cut into at most 2**BUCKET_BITS pieces.
BUCKET_BITS = 20


def first_k_per_group(df: DataFrame, group: str, order_hash: str, tie: str | list[str], take) -> DataFrame:
    """Flag the first rows of each group in ``(order_hash, tie)`` order.

    ``take`` maps a group's row count (a column named ``__n``) to how many of
    its rows to choose, and may choose up to the whole group.  Instead of
    sorting a whole group in one task, rows are counted per (group, hash
    bucket); running and total sums over those counts (at most
    ``2**BUCKET_BITS`` rows per group) give the group size and the rows before
    each bucket, and a row is chosen when its rank inside its bucket is within
    what the group still needs.  The ranking window is partitioned by
    (group, bucket), the keys of the join before it, so it adds a sort but no
    shuffle.  Adds boolean column ``chosen``.
    """
    bucket = F.shiftright(F.col(order_hash), 64 - BUCKET_BITS)
    with_bucket = df.withColumn("__bucket", bucket)
    counts = with_bucket.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__cnt"))
    per_group = Window.partitionBy(group)
    running = per_group.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)
    before = (counts.withColumn("__n", F.sum("__cnt").over(per_group))
              .select(group, "__bucket",
                      (F.sum("__cnt").over(running) - F.col("__cnt")).alias("__before"),
                      take.cast("long").alias("__k")))
    joined = with_bucket.join(before, [group, "__bucket"])
    ties = [tie] if isinstance(tie, str) else list(tie)
    w = Window.partitionBy(group, "__bucket").orderBy(F.col(order_hash), *[F.col(t) for t in ties])
    chosen = F.row_number().over(w) <= F.col("__k") - F.col("__before")
    return joined.withColumn("chosen", chosen).drop("__bucket", "__before", "__k")


def stratified_holdout(cells: DataFrame, min_cells: int = 50, test_fraction: float = 0.2,
                       seed: int = 0) -> DataFrame:
    """Users with more than ``min_cells`` cells give exactly
    ``round(test_fraction * n)`` of their ``n`` cells to ``test``; everything
    else is ``train``.  Which cells is decided by a seeded hash order.

    ``cells`` holds one row per (user, title), so a user has at most as many
    rows as the catalog has titles, however many raw ratings it holds; a
    per-user window over cells is therefore bounded and needs one shuffle.
    """
    per_user = Window.partitionBy("user_id")
    ordered = per_user.orderBy(pair_hash(seed, "user_id", "anime_id"), F.col("anime_id"))
    n = F.count(F.lit(1)).over(per_user)
    take = F.when(n > min_cells, F.round(n * test_fraction)).otherwise(0)
    chosen = F.row_number().over(ordered) <= take
    return cells.select("user_id", "anime_id", "rating",
                        F.when(chosen, "test").otherwise("train").alias("split"))


def sample_rows(df: DataFrame, n: int, seed: int = 0,
                keys: tuple[str, ...] = ("user_id", "anime_id")) -> DataFrame:
    """A seeded sample of exactly ``min(n, rows)`` rows: the ``n`` smallest by
    key hash (ties by key).  The whole table is one group of the bucketed
    selection, so no task ever holds more than one hash bucket of rows.  The
    selection reads the rows twice, so they are stored first."""
    hashed = storage.checkpoint(df).withColumn("__h", pair_hash(seed + 104729, *keys)).withColumn("__g", F.lit(0))
    chosen = first_k_per_group(hashed, "__g", "__h", list(keys), F.least(F.col("__n"), F.lit(n)))
    return chosen.where("chosen").drop("chosen", "__h", "__g")
