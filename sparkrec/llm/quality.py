"""Document quality by histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.shingles import values

#: Labelled documents that the trees are fitted on, at most (about).
SAMPLE = 20_000
#: Rounds of boosting, levels of each tree, histogram bins of a statistic, step size, and smallest weight of a leaf.
TREES, DEPTH, BINS, STEP, LEAST = 60, 4, 32, 0.15, 5.0

_LETTERS = bytes(b for b in range(256) if chr(b).isalpha() and b < 128 or b > 127)
_DIGITS, _SPACE, _STOPS = b"0123456789", b" \t\n\r\x0b\x0c", b".,;:!?'\"()-"

STATISTICS = ["words", "characters a word", "distinct words", "words equal to the one before", "characters", "digits", "white space",
              "punctuation", "other signs", "capitals", "lines", "words a line", "distinct lines", "longest word", "lines ending in a stop"]


def statistics(text: str) -> list[float]:
    """The statistics of one whole text, in the order of ``STATISTICS``; an empty text has all at zero."""
    words, lines, data = text.split(), text.splitlines(), text.encode()
    n, w, m = max(len(data), 1), max(len(words), 1), max(len(lines), 1)
    spared = [len(data) - len(data.translate(None, group)) for group in (_DIGITS, _SPACE, _STOPS, _LETTERS)]
    return [len(words), len(text) / w, len(set(words)) / w, sum(map(eq, words, words[1:])) / w, len(text), spared[0] / n, spared[1] / n,
            spared[2] / n, (len(data) - sum(spared)) / n, (len(data) - len(data.translate(None, bytes(range(65, 91))))) / n,
            len(lines), len(words) / m, len(set(lines)) / m, max(map(len, words), default=0), sum(x.endswith((".", "!", "?")) for x in lines) / m]


class Trees:
    """Complete binary trees in flat arrays: node ``i`` sends a row to ``2i + 1`` or, above its split, ``2i + 2``."""

    def __init__(self, prior: float):
        self.prior = prior
        self.columns: list[np.ndarray] = []
        self.splits: list[np.ndarray] = []
        self.values: list[np.ndarray] = []

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of statistics; all trees take a step at a time."""
        total = np.full(len(x), self.prior)
        if self.columns:
            columns, splits, values = map(np.stack, (self.columns, self.splits, self.values))
            tree, row, at = np.arange(len(columns)), np.arange(len(x))[:, None], np.zeros((len(x), len(columns)), int)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (x[row, columns[tree, at]] > splits[tree, at])
            total = total + values[tree, at - columns.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosts trees on the logistic loss; without rows, or with one label only, the score is constant."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = Trees(float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)], 1)
    margin, nodes = np.full(len(y), model.prior), (1 << DEPTH) - 1
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        columns, splits, at = np.zeros(nodes, int), np.full(nodes, np.inf), np.zeros(len(y), int)
        for level in range(DEPTH):
            first, n = (1 << level) - 1, 1 << level
            gains = []
            for column in range(x.shape[1]):
                cell = (at - first) * BINS + binned[:, column]
                g, h = (np.bincount(cell, weight, n * BINS).reshape(n, BINS).cumsum(1) for weight in (slope, bend))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g ** 2 / (h + 1) + rest_g ** 2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gains.append(np.where((h >= LEAST) & (rest_h >= LEAST), gain, 0))
            gains = np.stack(gains, 1).reshape(n, -1)
            for node, best in enumerate(gains.argmax(1)):
                if gains[node, best] > 1e-9:
                    column, cut = divmod(int(best), BINS)
                    columns[first + node], splits[first + node] = column, edges[column][cut]
            at = 2 * at + 1 + (x[np.arange(len(x)), columns[at]] > splits[at])
        leaf = at - nodes
        values = STEP * np.bincount(leaf, slope, nodes + 1) / (np.bincount(leaf, bend, nodes + 1) + 1)
        margin = margin + values[leaf]
        for kept, new in ((model.columns, columns), (model.splits, splits), (model.values, values)):
            kept.append(new)
    return model


def _arrow_function(run, returns: str):
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returns)


def _statistics_of(text: Column) -> Column:
    def run(batches):
        for batch in batches:
            yield pa.array([statistics(t or "") for t in values(batch)], pa.list_(pa.float64()))
    return _arrow_function(run, "array<double>")(text)


def train(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          sample: int = SAMPLE) -> Trees:
    """Fits the trees on the documents that have a 0 or 1 in ``labels``, or on about ``sample`` of them, chosen by a hash of the id.

    An id labelled more than once counts as its lowest label.  Without any
    usable label, the model scores every document 0.5.  Repeated rows count each
    time; columns other than id, text and label are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("labelled")).agg(F.min(label_col).cast("double").alias("label"))
             .join(docs.select(F.col("id").alias("labelled")).distinct(), "labelled", "left_semi"))
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # ``sample`` bounds the broadcast side.
    rows = (docs.join(F.broadcast(chosen), F.col("id") == F.col("labelled")).select("labelled", "label", _statistics_of(F.col("text")).alias("x"))
            .orderBy("labelled", "x").toArrow())
    x = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
    return fit(x, rows["label"].to_numpy())


def quality(text: Column, model: Trees) -> Column:
    """Score from 0 to 1 of each whole text; null counts as empty."""
    def run(batches):
        for batch in batches:
            yield pa.array(model.score(np.array([statistics(t or "") for t in values(batch)]).reshape(-1, len(STATISTICS))), pa.float64())
    return _arrow_function(run, "double")(text)
