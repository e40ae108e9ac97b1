"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row that it is part of them.

Rows are leaves.  Each group of rows has a binary tree over its leaves in
order, and the groups' roots have one more tree above them.  Digests are
lower-case hex SHA-256 of the texts or digests below, one after the other.

Proofs are made in bulk.  The leaves that are asked for are handled in parts of
neighbours.  Each part tells which nodes its proofs need that can't be derived
from its own leaves, fetches all of these at once, derives the others, and only
then writes out the proof of each leaf.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.llm.staging import staged

#: Levels of a tree that one task builds or proves at a time; a part has two to this power leaves at most.
LEVELS = 12

_STEP = pa.struct([("left", pa.bool_()), ("digest", pa.string())])


class Tree(NamedTuple):
    """``leaves`` (tree, place, size, and the columns given) and ``nodes`` (tree, level, place, width, digest), leaves included; ``width`` is the level's nodes."""

    leaves: DataFrame
    nodes: DataFrame


def leaf_digest(columns: list[Column]) -> Column:
    """Digest of a row's values: "-" for null, else the length in UTF-8 bytes, ":", and the value."""
    def part(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def _joined(first: str, second: str = "") -> str:
    return sha256((first + second).encode()).hexdigest()


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 0, within each ``tree`` and the tree's ``size``, by one sort over all rows."""
    at = F.monotonically_increasing_id()  # counts up within a partition, and partitions are in order
    rows = staged(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", at), "manifest-sorted")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return rows.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _levels_above(nodes: pa.Table) -> pa.Table:
    """Up to ``LEVELS`` levels over neighbouring nodes of one level and tree."""
    nodes = nodes.sort_by("place")
    level, place, width = (nodes[c][0].as_py() for c in ("level", "place", "width"))
    digests, found = nodes["digest"].to_pylist(), []
    for _ in range(LEVELS):
        if width == 1:
            break
        digests = [_joined(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
        level, place, width = level + 1, place >> 1, (width + 1) >> 1
        found += [(level, place + i, width, d) for i, d in enumerate(digests)]
    levels, places, widths, digests = zip(*found) if found else ((),) * 4
    return pa.table({"tree": pa.array([nodes["tree"][0].as_py()] * len(found), pa.string()), "level": pa.array(levels, pa.int32()), "place": pa.array(places, pa.int64()),
                     "width": pa.array(widths, pa.int64()), "digest": pa.array(digests, pa.string())})


def tree(rows: DataFrame, order: list[str]) -> Tree:
    """A tree for each value of ``tree`` (not null) over the rows' ``digest``, in the order of the columns ``order``."""
    leaves = staged(_placed(rows, order), "manifest-leaves")
    schema = "tree string, level int, place long, width long, digest string"
    top = leaves.select("tree", F.lit(0).alias("level"), "place", F.col("size").alias("width"), "digest")
    nodes = top
    while not top.where("width > 1").isEmpty():
        part = F.shiftright("place", LEVELS).alias("part")
        above = staged(top.where("width > 1").groupBy("tree", part).applyInArrow(_levels_above, schema), "manifest-nodes")
        nodes = nodes.unionByName(above)
        top = above.where(F.col("level") == int(above.agg(F.max("level")).first()[0]))
    return Tree(leaves, nodes)


def missing(places: np.ndarray, width: int) -> list[tuple[int, int]]:
    """(level, place) of the nodes that proofs of the leaves at ``places`` need, without those that follow from these leaves."""
    needed, level = [], 0
    while width > 1:
        others = np.setdiff1d(places ^ 1, places)
        needed += [(level, p) for p in others[others < width].tolist()]
        places, width, level = np.unique(places >> 1), (width + 1) >> 1, level + 1
    return needed


def _missing_of(leaves: pa.Table) -> pa.Table:
    needed = missing(np.unique(leaves["place"].to_numpy()), leaves["size"][0].as_py())
    levels, places = zip(*needed) if needed else ((), ())
    return pa.table({"tree": pa.array([leaves["tree"][0].as_py()] * len(needed), pa.string()), "part": pa.array([leaves["part"][0].as_py()] * len(needed), pa.int64()),
                     "level": pa.array(levels, pa.int32()), "place": pa.array(places, pa.int64())})


def _proofs_of(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """``leaves`` with the path of each one to the root."""
    digests, known = [], {}  # all nodes that any path here names, and where each one is among them
    for level, place, digest in zip(*(fetched[c].to_pylist() for c in ("level", "place", "digest")), strict=True):
        known[level, place] = len(digests)
        digests.append(digest)
    at, width, level = leaves["place"].to_numpy(), leaves["size"][0].as_py(), 0
    for place, digest in zip(at.tolist(), leaves["digest"].to_pylist(), strict=True):
        known[0, place] = len(digests)
        digests.append(digest)
    steps = []
    while width > 1:
        places, which = np.unique(at, return_inverse=True)
        beside = np.array([known.get((level, p ^ 1), -1) for p in places.tolist()])
        steps.append((beside[which], at & 1 == 1))
        for p in np.unique(places >> 1).tolist():
            pair = [digests[known[level, q]] for q in (2 * p, 2 * p + 1) if (level, q) in known]
            known[level + 1, p] = len(digests)
            digests.append(_joined(*pair))
        at, width, level = at >> 1, (width + 1) >> 1, level + 1
    beside = np.stack([s[0] for s in steps], 1).ravel() if steps else np.empty(0, int)
    left = np.stack([s[1] for s in steps], 1).ravel() if steps else np.empty(0, bool)
    named = pa.array(digests, pa.string()).take(pa.array(np.where(beside < 0, 0, beside), mask=beside < 0))
    path = pa.ListArray.from_arrays(pa.array(np.arange(len(leaves) + 1) * len(steps), pa.int32()), pa.StructArray.from_arrays([pa.array(left), named], fields=list(_STEP)))
    return leaves.drop_columns(["part"]).append_column("path", path)


def proofs(of: Tree, wanted: DataFrame | None = None) -> DataFrame:
    """The leaves (or those of ``wanted``, rows of ``of.leaves``) with ``path``: for each level up to the root, the node beside and whether it is on the left.

    A node without another beside it has a step with a null digest.
    """
    leaves = (of.leaves if wanted is None else wanted).withColumn("part", F.shiftright("place", LEVELS))
    whole = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema if f.name != "part")
    needed = leaves.select("tree", "part", "place", "size").groupBy("tree", "part").applyInArrow(_missing_of, "tree string, part long, level int, place long")
    fetched = needed.join(of.nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"])
    return leaves.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInArrow(
        _proofs_of, f"{whole}, path array<struct<left:boolean,digest:string>>")


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    def step(own: Column, beside: Column) -> Column:
        other = F.coalesce(beside["digest"], F.lit(""))
        return F.sha2(F.when(beside["left"], F.concat(other, own)).otherwise(F.concat(own, other)), 256)
    return F.aggregate(path, digest, step)


def manifest(rows: DataFrame, digest: Column, *, id_col: str = "doc_id", group_col: str = "lang", **kept: Column) -> DataFrame:
    """Every row's ``doc_id``, ``digest``, ``subroot`` (of its group), ``root`` (of all) and ``path``, and the columns ``kept``.

    Within a group, rows are ordered by id, null first, then by digest, so
    repeated rows and ids are leaves of their own.  Groups are ordered by name,
    byte for byte, null first.  No row gives no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(named.alias("tree"), F.col(id_col).alias("doc_id"), digest.alias("digest"), *(c.alias(k) for k, c in kept.items()))
    groups = tree(staged(leaves, "manifest-digests"), ["doc_id", "digest"])
    roots = groups.nodes.where("width = 1").select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    whole = tree(roots, ["group"])
    root = whole.nodes.where("width = 1").select("tree", F.col("digest").alias("root"))
    above = staged(proofs(whole).join(root, "tree").select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("above")), "manifest-groups")
    return proofs(groups).join(above, "tree").select("doc_id", "digest", "subroot", "root", F.concat("path", "above").alias("path"), *kept)
