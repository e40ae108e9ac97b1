"""Approximate nearest neighbours by a forest of random-projection trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.llm.staging import staged

#: Vectors that the trees are fitted on, at most (about); all vectors are indexed.
SAMPLE = 50_000
#: Sampled vectors that a leaf needs to be placed well. Tables with fewer are one leaf.
LEAF_SAMPLE = 16
#: Vectors that one task compares at a time, of either side; fuller leaves are split.
TASK_ROWS = 8192


class Forest:
    """Complete binary trees; node ``i`` has the children ``2i + 1`` and ``2i + 2``, and each level halves the sample."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.depth, nodes = depth, (1 << depth) - 1
        self.normals = random.standard_normal((trees, nodes, sample.shape[1]))
        self.normals /= np.linalg.norm(self.normals, axis=2, keepdims=True)
        self.splits = np.zeros((trees, nodes))
        self.shares = np.empty((trees, 1 << depth))
        for tree, (normals, splits) in enumerate(zip(self.normals, self.splits, strict=True)):
            at = np.zeros(len(sample), int)
            for node in range(nodes):
                if (own := at == node).any():
                    side = sample[own] @ normals[node]
                    splits[node] = np.median(side)
                    at[own] = 2 * node + 1 + (side > splits[node])
            self.shares[tree] = np.bincount(at - nodes, minlength=1 << depth) / max(len(sample), 1)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector its leaf in every tree."""
        at = np.zeros((len(vectors), len(self.normals)), int)
        for _ in range(self.depth):
            for tree in range(at.shape[1]):
                side = np.einsum("ij,ij->i", vectors, self.normals[tree, at[:, tree]]) > self.splits[tree, at[:, tree]]
                at[:, tree] = 2 * at[:, tree] + 1 + side
        return at - ((1 << self.depth) - 1)

    def opened(self, query: np.ndarray, share: float) -> list[tuple[int, int]]:
        """(tree, leaf) in the order in which one priority queue over all trees gives them, until they hold ``share`` of all vectors.

        The priority of a node is the squared distance by which the query
        misses the half-spaces above it.  It never falls on the way down, so
        the queue's order of leaves is their order by that distance.
        """
        missed = np.zeros((len(self.normals), 1))
        for level in range(self.depth):
            level = slice((1 << level) - 1, (2 << level) - 1)
            side = self.normals[:, level] @ query - self.splits[:, level]
            missed = np.stack([missed + np.maximum(side, 0) ** 2, missed + np.minimum(side, 0) ** 2], 2).reshape(len(missed), -1)
        order = np.argsort(missed, axis=None, kind="stable")
        held = np.cumsum(self.shares.ravel()[order])
        trees, leaves = np.unravel_index(order[:int(np.searchsorted(held, share * (1 - 1e-9))) + 1], missed.shape)
        return list(zip(trees.tolist(), leaves.tolist(), strict=True))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)``: finite vectors other than zero, of the most common length; of a repeated id, the smallest."""
    finite = ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists(vector_col, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite & some)
    common = rows.groupBy(F.size(vector_col).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (rows.where(F.size(vector_col) == (common["n"] if common else 0)).groupBy(F.col(id_col).cast("long").alias("vec_id"))
            .agg(F.min(F.col(vector_col).cast("array<double>")).alias("vector")))


def nearest(vectors: DataFrame, is_query: Column, *, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
            trees: int = 4, share: float = 0.9, levels: int = 6) -> DataFrame:
    """The ``k`` nearest vectors found for each vector that ``is_query`` (a condition on ``vec_id``) picks.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    of the original vectors in double precision; ties go to the smaller id.
    Vectors that are null or zero or hold null or non-finite components, or
    whose length is unusual, take no part.

    A query is compared exactly with all vectors of the leaves that it opens.
    ``share`` says how many that are, as a share of all vectors, counted once
    per tree, so below 1 it takes fewer comparisons than brute force.  It
    trades time for recall.  Vectors without any clusters, as in random data,
    need a large one; for clustered vectors a few hundredths do, with more
    ``levels``.  Each level doubles the leaves of a tree.  Their number doesn't
    grow with the table, so neither do the leaves that a query is sent to.
    """
    indexed = staged(usable(vectors, id_col, vector_col), "neighbours-vectors")
    n = indexed.count()
    sampled = indexed.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1, SAMPLE / max(n, 1)) * (1 << 30))).orderBy("vec_id").toArrow()
    depth = levels if len(sampled) >= LEAF_SAMPLE << levels else 0
    forest = Forest(_unit(_matrix(sampled["vector"])), trees if depth else 1, depth)
    shipped = vectors.sparkSession.sparkContext.broadcast(cloudpickle.dumps(forest))  # by value, since executors need no copy of this package

    def place(search: bool):
        def run(batches):
            trees = cloudpickle.loads(shipped.value)
            for batch in batches:
                if not len(batch):
                    continue
                units = _unit(_matrix(batch.column(1)))
                if search:
                    cells = [trees.opened(u, share) for u in units]
                else:
                    cells = [list(enumerate(row)) for row in trees.leaves(units).tolist()]
                row = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
                tree, leaf = np.array([c for own in cells for c in own]).T
                for part in range(0, len(row), 50_000):
                    part = slice(part, part + 50_000)
                    at = pa.array(row[part])
                    yield pa.RecordBatch.from_arrays([pa.array(tree[part] << 32 | leaf[part], pa.int64()), batch.column(0).take(at), batch.column(1).take(at)],
                                                     ["cell", "vec_id", "vector"])
        return run

    schema = "cell long, vec_id long, vector array<double>"
    # Beyond k + 1 copies of a vector, the ones with larger ids can't be among the nearest.
    copies = indexed.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("copy") <= k + 1)
    members = staged(copies.select("vec_id", "vector").mapInArrow(place(False), schema), "neighbours-members")
    queries = staged(indexed.where(is_query).mapInArrow(place(True), schema), "neighbours-queries")
    # A full leaf is split on both sides, so that each task gets a bounded piece of either.
    splits = (members.groupBy("cell").agg(F.ceil(F.count("*") / TASK_ROWS).alias("m"))
              .join(queries.groupBy("cell").agg(F.ceil(F.count("*") / TASK_ROWS).alias("q")), "cell"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(splits, "cell").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).select("cell", "m", "q", "vec_id", "vector"))

    found = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return found.empty_table()
        ids, of = held["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        a, b = _unit(_matrix(asked["vector"])), _unit(_matrix(held["vector"]))
        rows, cols = [], []
        for start in range(0, len(a), 256):
            near = a[start:start + 256] @ b.T
            near[of[start:start + 256, None] == ids] = -np.inf
            least = np.partition(near, -k, axis=1)[:, -k, None] if near.shape[1] > k else -2.0
            row, col = np.nonzero(near >= least - 1e-12) if near.shape[1] > k else np.nonzero(near > -np.inf)
            rows.append(row + start)
            cols.append(col)
        row, col = np.concatenate(rows), np.concatenate(cols)
        score = np.einsum("ij,ij->i", a[row], b[col])
        keep = of[row] != ids[col]
        return pa.table([of[row][keep], ids[col][keep], np.clip(score, -1, 1)[keep]], schema=found)

    keys = ["cell", "m", "q"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (dealt(queries, "q", "m").groupBy(*keys).cogroup(dealt(members, "m", "q").groupBy(*keys))
            .applyInArrow(compare, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
