"""Near-duplicate documents by an exact Jaccard join over word shingles, searched by groups.

Similar documents are put into groups and each group stores the union of its
members' shingles.  A document is compared with a group only if it shares a
shingle of its prefix with it and if its overlap with the union allows the
threshold; members are then compared exactly.

Copies (equal shingle sets) count as one class throughout, and classes that
are already known to be connected are never compared again, so neither copies
nor large families of near copies multiply the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.components import components
from sparkrec.llm.shingles import blocks, shingle_sets, values
from sparkrec.llm.staging import staged

#: Counters of the table that tells frequent shingles from rare ones. It only orders shingles, so its size never changes a result.
COUNTERS = 1 << 22
_PART = 1 << 14
#: Members of a group, on average.
GROUP_SIZE = 32


#: Keys that may be sent to all tasks; at 8 to 16 bytes each, these are a few megabytes. More of them are joined by a shuffle.
SENT_KEYS = 500_000


def _sent(keys: DataFrame) -> DataFrame:
    """A written table of numeric keys, marked for broadcast if it is small enough."""
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys


def _class_of(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1


def _sets(batches, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Id and shingle set of every document of Arrow batches of (id, text)."""
    for batch in batches:
        ids = values(batch.column(0))
        for block in blocks(x or b"" for x in values(batch.column(1).cast(pa.binary()))):
            for shingles in shingle_sets(block, width):
                yield next(ids), shingles


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``size`` values; each row is a tuple of equally long arrays."""
    held, n = [], 0
    for row in rows:
        held.append(row)
        n += len(row[0])
        if n >= size:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, n = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _slices(batches, rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _signatures(width: int) -> Callable:
    def run(batches):
        for batch in _slices(batches):
            found = [(_class_of(s) if len(s) else None, len(s)) for _, s in _sets([batch], width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([c for c, _ in found], pa.int64()),
                                              pa.array([n for _, n in found], pa.int64())], ["doc_id", "text_hash", "class", "n_shingles"])
    return run


def _ranks(docs: DataFrame, width: int) -> np.ndarray:
    """How frequent shingles are over all documents, on a logarithmic scale, in a table of fixed size indexed by their low bits.

    Each task counts into a table of its own.  Spark adds these up part by
    part, first within some hundred tasks, so the driver gets one table only.
    """
    def count(batches):
        table = np.zeros(COUNTERS, np.uint32)
        for _, shingles in _sets(batches, width):
            np.add.at(table, (shingles & np.uint64(COUNTERS - 1)).astype(np.int64), np.uint32(1))
        tables = np.minimum(table, 255).astype(np.uint8).reshape(-1, _PART)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(tables)), pa.int64()), pa.array([TaskContext.get().partitionId() >> 8] * len(tables), pa.int64()),
                                          pa.array([t.tobytes() for t in tables], pa.binary())], ["part", "tasks", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(_PART, np.uint64)
        for counts in rows["counts"]:
            counts = counts.as_py()
            total += np.frombuffer(counts, np.uint8 if len(counts) == _PART else np.uint64)
        return pa.table({"part": rows["part"][:1], "tasks": rows["tasks"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part long, tasks long, counts binary"
    parts = (docs.mapInArrow(count, schema).groupBy("part", "tasks").applyInArrow(add, schema)
             .groupBy("part").applyInArrow(add, schema).orderBy("part").select("counts").collect())
    counts = np.concatenate([np.frombuffer(row[0], np.uint64) for row in parts] or [np.zeros(COUNTERS, np.uint64)])
    return np.round(2 * np.log2(1 + counts / (4 + 2 * counts.mean()))).astype(np.uint8)


def _prefixes(width: int, percent: int, ranks) -> Callable:
    """Each set's rarest shingles, of which two sets that reach the threshold share one: shingle, class, size of the set, and the shingle's place in it.

    ``common`` tells how frequent the whole set's shingles are.  Of near copies,
    it is highest for the one that has the fewest edits of its own.
    """
    schema = pa.schema([("shingle", pa.int64()), ("class", pa.int64()), ("n", pa.int32()), ("place", pa.int32()), ("common", pa.int32())])

    def run(batches):
        rank, seen = ranks.value, set()

        def rows():
            for _, shingles in _sets(batches, width):
                n = len(shingles)
                if not n or (own := _class_of(shingles)) in seen:
                    continue
                seen.add(own)
                often = rank[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)]
                common = int(100 * often.mean())
                if often.any():
                    shingles = shingles[np.argsort(often, kind="stable")]
                rare = shingles[:n - -(-percent * n // 100) + 1]
                yield rare.view(np.int64), np.full(len(rare), own, np.int64), np.full(len(rare), n, np.int32), np.arange(len(rare), dtype=np.int32), np.full(len(rare), common, np.int32)

        yield from _batches(rows(), schema, 200_000)
    return run


def _parities(shingles: np.ndarray) -> np.ndarray:
    """A bit for each value of the low bits, set if an odd number of shingles has it; as many bits as shingles, up to the next power of two."""
    bits = np.zeros(max(64, 1 << (len(shingles) - 1).bit_length()), np.uint8)
    np.bitwise_xor.at(bits, (shingles & np.uint64(len(bits) - 1)).astype(np.int64), np.uint8(1))
    return np.packbits(bits, bitorder="little").view(np.int64)


def _class_sets(width: int) -> Callable:
    schema = pa.schema([("class", pa.int64()), ("n", pa.int32()), ("shingles", pa.list_(pa.int64())), ("parities", pa.list_(pa.int64()))])

    def lists(arrays: list[np.ndarray]) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(np.concatenate(arrays).view(np.int64)))

    def run(batches):
        for batch in _slices(batches):
            found = [s for _, s in _sets([batch], width) if len(s)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([_class_of(s) for s in found], pa.int64()), pa.array(list(map(len, found)), pa.int32()),
                                                  lists(found), lists([_parities(s) for s in found])], schema=schema)
    return run


def _similar(a: Column, b: Column, percent: int) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def _needed(n: Column, m: Column, percent: int) -> Column:
    """Shared shingles that sets of ``n`` and ``m`` need."""
    return F.ceil(percent * (n + m) / (100 + percent))


def _may_match(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets, given as ``n`` and ``parities``, can reach the threshold.

    Each bit in which the parities differ is a shingle that only one set has.
    Sets that can match differ in size by less than half, so at most one of the
    two is twice as long; its halves are then laid over each other.
    """
    def folded(own: Column, other: Column) -> Column:
        half = F.floor(F.size(own) / 2).cast("int")
        halves = F.zip_with(F.slice(own, F.lit(1), half), F.slice(own, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(own) > F.size(other), halves).otherwise(own)

    pa_, pb = a["parities"], b["parities"]
    apart = F.aggregate(F.zip_with(folded(pa_, pb), folded(pb, pa_), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, bits: n + bits)
    sizes = F.least(a["n"], b["n"]) * 100 >= F.greatest(a["n"], b["n"]) * percent
    return sizes & ((a["n"] + b["n"] - apart) / 2 >= _needed(a["n"], b["n"], percent))


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 75) -> DataFrame:
    """Links documents whose shingle sets have a Jaccard similarity of ``percent`` or more, and names their components.

    Returns one row per input row: ``doc_id``, ``text_hash`` (xxhash64 of the
    text), ``n_shingles`` (distinct shingles of ``width`` words; a shorter text
    is one shingle) and ``component_id``, the smallest id reachable by links.  Texts that are null
    or have no words have no shingles and are linked with nothing.  Rows with a
    null id belong to the copies of their text but never name a component; a
    text that has no other rows is linked with nothing else and has a null
    name.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signatures = staged(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _signatures(width), "doc_id long, text_hash long, class long, n_shingles long"), "near-signatures")
    classes = signatures.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"))

    ranks = docs.sparkSession.sparkContext.broadcast(_ranks(docs, width))
    of_shingle = docs.mapInArrow(_prefixes(width, percent, ranks), "shingle long, class long, n int, place int, common int")
    # A shingle matters where two classes of like size have it; of those, the next in size is the first to look at.
    in_order, everywhere = "partition by shingle order by n, class", "partition by shingle"
    like = f"{percent} * n <= 100 * lag(n) over ({in_order}) or {percent} * lead(n) over ({in_order}) <= 100 * n"
    shared = staged(of_shingle.withColumn("like", F.expr(like)).where("like")
                    .withColumn("first", F.expr(f"max(struct(common, class)) over ({everywhere}).class"))
                    .withColumn("least", F.expr(f"min(class) over ({everywhere})"))
                    .withColumn("most", F.expr(f"max(class) over ({everywhere})"))
                    .where("least < most").drop("like", "least", "most", "common").distinct(), "near-shared")

    # Families: each class is compared with the class that it most often meets as the first of a shingle.
    # The first is the most common one, since near copies are closer to their origin than to each other.
    leaders = staged(shared.groupBy("class", "first").count().groupBy("class")
                     .agg(F.max_by("first", F.struct("count", "first")).alias("leader")), "near-candidates")
    wanted = staged(leaders.join(classes, "class").select(F.col("first_id").alias("doc_id")), "near-wanted")
    # A repeated id can bring a set twice or one that isn't wanted; neither changes what follows.
    # Sets are large: below, only those that are still needed are ever shuffled.
    sets = staged(docs.join(_sent(wanted), "doc_id", "left_semi").select("doc_id", "text")
                  .mapInArrow(_class_sets(width), "class long, n int, shingles array<long>, parities array<long>"), "near-sets")
    outlines = sets.select("class", F.struct("n", "parities").alias("outline"))

    def sets_of(table: DataFrame, key: str, name: str) -> DataFrame:
        """The sets of the classes in column ``key``."""
        return sets.join(_sent(table.select(F.col(key).alias("class"))), "class", "left_semi").select(F.col("class").alias(key), F.col("shingles").alias(name))

    promising = staged(leaders.where("leader <> class").join(outlines, "class")
                       .join(outlines.select(F.col("class").alias("leader"), F.col("outline").alias("other")), "leader")
                       .where(_may_match(F.col("outline"), F.col("other"), percent)).select("class", "leader").distinct(), "near-promising")
    to_leader = staged(promising.join(sets_of(promising, "class", "shingles"), "class").join(sets_of(promising, "leader", "leader_shingles"), "leader")
                       .where(_similar(F.col("shingles"), F.col("leader_shingles"), percent))
                       .select(F.col("class").alias("a"), F.col("leader").alias("b")), "near-leaders")
    families = components(to_leader).toDF("class", "family")
    member = staged(leaders.select("class").join(families, "class", "left")
                    .select("class", F.coalesce("family", "class").alias("family")), "near-members")
    size = member.groupBy("family").agg(F.count("*").alias("members"))
    member = staged(member.join(size, "family").withColumn(
        "part", F.pmod(F.xxhash64("class"), F.ceil(F.col("members") / GROUP_SIZE))), "near-groups")

    # The matrix of shingles and groups, with the sizes and first places of the members that have the shingle.
    # Of two families, the smaller one's members are the queries.
    rows = shared.select("shingle", "class", "n", "place").join(member, "class")
    matrix = (rows.groupBy("shingle", *(F.col(c).alias(f"g_{c}") for c in ("family", "part", "members")))
              .agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max(F.col("n") - F.col("place")).alias("left")))
    smaller = F.struct("members", "family") < F.struct(F.col("g_members").alias("members"), F.col("g_family").alias("family"))
    sizes = (100 * F.col("most") >= percent * F.col("n")) & (percent * F.col("least") <= 100 * F.col("n"))
    # The first shingle that two sets share leaves only what follows it in either.
    follows = F.least(F.col("n") - F.col("place"), F.col("left")) >= _needed(F.col("n"), F.greatest(F.col("least"), percent * F.col("n") / 100), percent)
    queries = rows.join(matrix, "shingle").where(smaller & sizes & follows).select("class", "family", "g_family", "g_part").distinct()
    group = [F.col("family").alias("g_family"), F.col("part").alias("g_part")]
    grouped = outlines.join(member, "class").groupBy(*group).agg(F.collect_list("outline").alias("g_outlines"))
    queries = staged(queries.join(outlines.select("class", "outline"), "class").join(grouped, ["g_family", "g_part"])
                     .where(F.exists("g_outlines", lambda own: _may_match(F.col("outline"), own, percent)))
                     .select("class", "family", "g_family", "g_part"), "near-queries")

    asked = staged(member.join(queries.select("g_family", "g_part").distinct(), [F.col("family") == F.col("g_family"), F.col("part") == F.col("g_part")], "left_semi"), "near-asked")
    groups = (sets_of(asked, "class", "shingles").join(asked, "class").groupBy(*group).agg(F.collect_list("shingles").alias("g_sets"))
              .withColumn("g_union", F.array_distinct(F.flatten("g_sets"))))
    pairs = queries.join(sets_of(queries, "class", "shingles"), "class")
    opened = 100 * F.size(F.array_intersect("shingles", "g_union")) >= percent * F.size("shingles")
    found = F.exists("g_sets", lambda own: _similar(F.col("shingles"), own, percent))
    crossing = pairs.join(groups, ["g_family", "g_part"]).where(opened & found).select(
        F.col("family").alias("a"), F.col("g_family").alias("b")).distinct()
    merged = components(staged(crossing, "near-crossing")).toDF("family", "merged")

    of_class = (classes.join(member.select("class", "family").join(merged, "family", "left"), "class", "left")
                .select("class", "first_id", F.coalesce("merged", "family", "class").alias("component")))
    names = of_class.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = of_class.join(names, "component").select("class", "component_id")
    return signatures.join(named, "class", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Texts without words are never copies of each other.  Of repeated rows (same
    id and text) one stays.  Rows with a null id stay unless a document with an
    id is their near copy.
    """
    keys = ["doc_id", "text_hash"]
    named = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    rows = staged(named.where("component_id is not null").groupBy(*keys, "component_id", (F.col("n_shingles") > 0).alias("linked")).agg(F.count("*").alias("times")), "near-named")
    kept = rows.where("linked").groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), *keys)).alias("kept"))
    copies = rows.where("linked").join(kept, "component_id").where(~F.struct(*keys).eqNullSafe(F.struct("kept.doc_id", "kept.text_hash"))).select(*keys)

    # A row stays in one column until the end, so that its names can't clash with those above.
    own = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("hash"))

    def of(table: DataFrame, kind: str) -> DataFrame:
        return left.join(table, F.col("id").eqNullSafe(F.col("doc_id")) & F.col("hash").eqNullSafe(F.col("text_hash")), kind)

    left = own
    left = of(copies, "left_anti")
    repeated = rows.where("times > 1").select(*keys)
    if not repeated.isEmpty():
        left = of(repeated, "left_anti").unionByName(of(repeated, "left_semi").dropDuplicates(["id", "hash"]))
    return left.select("row.*")
