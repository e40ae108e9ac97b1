"""Hard negatives for training embeddings: vectors of another label that are nearly as close to an anchor as its positives.

Vectors and anchors are dealt to tasks in blocks.  A task searches its block by
thresholds on the inner product: an inverted index lists, dimension by
dimension, the vectors that have an entry there, without the last dimensions of
a vector if their norm alone can't reach the threshold.  Scores add up along
the lists, a vector is dropped once the norms of what is left can't lift it to
the threshold for any anchor, and the threshold falls until every window that is
to be filled has enough vectors.  Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.llm.staging import staged

#: Components of the vectors, and of the anchors, that one task holds at a time.
BLOCK_VALUES = 1 << 19
#: Dimensions of a list of the index, anchors that are searched together, and the first threshold, as a share of the largest possible score.
WIDTH, TOGETHER, FIRST = 16, 256, 0.5


class Index:
    """An inverted index of one block of whole-numbered vectors, in blocks of dimensions; those with the most weight come first."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-np.square(vectors).sum(0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.parts = [slice(a, a + WIDTH) for a in range(0, vectors.shape[1], WIDTH)]
        self.rest = self._rest(self.vectors)
        self.longest = float(self.rest[:, 0].max(initial=0))

    def _rest(self, vectors: np.ndarray) -> np.ndarray:
        """Norm of what is left of each vector from each part on."""
        squares = np.stack([np.square(vectors[:, p]).sum(1) for p in self.parts] + [np.zeros(len(vectors))], 1)
        return np.sqrt(squares[:, ::-1].cumsum(1)[:, ::-1])

    def reaching(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors that reach ``least`` for any of the queries, and the scores of all queries with them."""
        queries = queries[:, self.order]
        left, slack = self._rest(queries), 1e-9 * (1 + self.longest * np.abs(queries).sum(1))
        # Parts from ``listed`` on have no entry of a vector: all of them together stay below every threshold.
        listed = (self.rest[:, :-1] * left[:, 0].max() >= least.min()).sum(1)
        found, scores = np.arange(len(self.vectors)), np.zeros((len(queries), len(self.vectors)))
        for k, part in enumerate([*self.parts, None]):
            at = np.minimum(listed[found], k)
            open_ = (scores + left[:, at] * self.rest[found, at] >= (least - slack)[:, None]).any(0)
            found, scores = found[open_], scores[:, open_]
            if part is not None:
                entry = np.flatnonzero(listed[found] > k)
                scores[:, entry] += queries[:, part] @ self.vectors[found[entry], part].T
        for k, part in enumerate(self.parts):  # what the lists left out
            rest = np.flatnonzero(listed[found] <= k)
            scores[:, rest] += queries[:, part] @ self.vectors[found[rest], part].T
        return found, scores


def fill(index: Index, ids: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, allowed) -> Iterator[tuple]:
    """The first ``k`` vectors of each window, as (query, window, vectors, scores), by falling score, then by id.

    Row ``i`` of ``low`` and ``high`` holds the bounds of the windows of query
    ``i``; ``allowed(query, vectors)`` tells which vectors may be taken.
    """
    most = np.sqrt(np.square(queries).sum(1)) * index.longest
    left, share = np.arange(len(queries)), FIRST
    while len(left):
        floor = low[left].min(1)
        least = np.maximum(share * most[left], floor) if share > FIRST / 32 else floor
        found, scores = index.reaching(queries[left], least)
        again = []
        for row, query in enumerate(left.tolist()):
            hits = np.flatnonzero(scores[row] >= least[row])
            hits = hits[allowed(query, found[hits])]
            hits = hits[np.lexsort((ids[found[hits]], -scores[row, hits]))]
            own = scores[row, hits]
            first = np.searchsorted(-own, -high[query], "left")
            if least[row] > floor[row] and (first + k > len(hits)).any():
                again.append(query)
                continue
            for window, a in enumerate(first.tolist()):
                taken = slice(a, a + int((own[a:a + k] >= low[query, window]).sum()))
                yield query, window, found[hits[taken]], own[taken]
        left, share = np.array(again, int), share / 2


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _search(anchors: DataFrame, rows: DataFrame, function, schema: str) -> DataFrame:
    """``function(anchors, rows)`` over every pair of a block of anchors and a block of rows."""
    size = max(1, BLOCK_VALUES // max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 1))
    blocks = {"asked": -(-anchors.count() // size) or 1, "held": -(-rows.count() // size) or 1}

    def dealt(table: DataFrame, own: str, other: str):
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long")))).groupBy("asked", "held"))

    return dealt(anchors, "asked", "held").cogroup(dealt(rows, "held", "asked")).applyInArrow(function, schema)


def usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``(vec_id, label, vector)``: rows with an id, a label and a finite vector of the most common length; of a repeated id, the smallest."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).dropna()
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0)).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def _first(rows: DataFrame, keys: list[str], other: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``score`` for each key, with their ``rank``; ties by ``other``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), other))).where(F.col("rank") <= k)


def _nearest_alike(k: int):
    """For each anchor, the ``k`` first vectors of its label in a block."""
    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            (ids, labels), (own_ids, own_labels) = (([t[c].to_numpy() for c in ("vec_id", "label")]) for t in (held, asked))
            index, queries = Index(_matrix(held["vector"])), _matrix(asked["vector"])
            for start in range(0, len(queries), TOGETHER):
                some = queries[start:start + TOGETHER]
                alike = lambda q, v, start=start: (labels[v] == own_labels[start + q]) & (ids[v] != own_ids[start + q])
                bounds = np.full((len(some), 1), np.inf)
                found += [(own_ids[start + q], i, s) for q, _, vectors, scores in fill(index, ids, some, -bounds, bounds, k, alike) for i, s in zip(ids[vectors], scores)]
        anchors, others, scores = zip(*found) if found else ((),) * 3
        return pa.table({"anchor_id": pa.array(anchors, pa.int64()), "positive_id": pa.array(others, pa.int64()), "score": pa.array(np.array(scores, np.int64))})
    return run


def _in_windows(k: int, low: int, high: int):
    """For each anchor and positive, the ``k`` first vectors of other labels in a block whose score is ``low`` to ``high`` percent of the positive's."""
    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            (ids, labels), (own_ids, own_labels) = (([t[c].to_numpy() for c in ("vec_id", "label")]) for t in (held, asked))
            index, queries, positives = Index(_matrix(held["vector"])), _matrix(asked["vector"]), asked["positives"].to_pylist()
            most = max(map(len, positives))
            scores = np.array([[p["score"] for p in own + own[-1:] * (most - len(own))] for own in positives], np.int64)
            for start in range(0, len(queries), TOGETHER):
                part = slice(start, start + TOGETHER)
                other = lambda q, v, start=start: labels[v] != own_labels[start + q]
                for q, window, vectors, reached in fill(index, ids, queries[part], -(-low * scores[part] // 100).astype(float), (high * scores[part] // 100).astype(float), k, other):
                    if window < len(own := positives[start + q]):
                        found += [(own_ids[start + q], own[window]["positive_id"], own[window]["score"], i, s) for i, s in zip(ids[vectors], reached)]
        anchors, positive_ids, positive_scores, others, reached = zip(*found) if found else ((),) * 5
        return pa.table({"anchor_id": pa.array(anchors, pa.int64()), "positive_id": pa.array(positive_ids, pa.int64()), "positive_score": pa.array(positive_scores, pa.int64()),
                         "negative_id": pa.array(others, pa.int64()), "score": pa.array(np.array(reached, np.int64))})
    return run


def mine(vectors: DataFrame, is_anchor: Column, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives of the anchors that ``is_anchor`` (a condition on ``vec_id``) picks.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  A score is the inner product
    with the anchor, of components rounded down to whole multiples of ``1 /
    scale``, and counted in these; it is exact up to 2 to the power of 53.  The
    ``positives`` are the highest-scoring other vectors of the anchor's label;
    for each, the ``negatives`` are the highest-scoring vectors of other labels
    whose score is ``low`` to ``high`` percent of the positive's.  Ties go to
    the smaller id.

    Rows with a null id, label or vector, or with null or non-finite components,
    or of an unusual length, take no part; a repeated id counts once.  Where
    there are fewer vectors than asked for, all are returned, and an anchor
    alone with its label has none.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    rows = staged(usable(vectors, id_col, vector_col, label_col).withColumn("vector", whole), "negatives-vectors")
    anchors = rows.where(is_anchor)
    alike = _first(_search(anchors, rows, _nearest_alike(positives), "anchor_id long, positive_id long, score long"), ["anchor_id"], "positive_id", positives)
    asked = staged(alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("positives")).join(anchors, "vec_id"), "negatives-positives")
    found = _search(asked, rows, _in_windows(negatives, low, high), "anchor_id long, positive_id long, positive_score long, negative_id long, score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
