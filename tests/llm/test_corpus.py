"""Operators on whole corpora against brute force, and models on held-out rows. All texts are made up for the tests."""

import random

import numpy as np

from conftest import data_root
from pyspark.sql import functions as F
from sparkrec.llm import components, jaccard_join, language, neighbours, quality


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def brute_components(texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    name = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and name[i] != name[j]:
                low, high = sorted((name[i], name[j]))
                name = [low if x == high else x for x in name]
    return [(i, len(s), name[i]) for i, s in enumerate(sets)]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    passage, texts = words(rng, 60), ["", None, "  ", "a b", "A  B", "a b c d e"]
    for _ in range(25):
        base = words(rng, rng.randrange(5, 150)) + (passage if rng.random() < 0.5 else [])
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("class", F.lit("clash"))
    found = jaccard_join.near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == brute_components(texts)
    kept = jaccard_join.without_near_duplicates(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for *_, c in brute_components(texts)})
    assert kept.columns == docs.columns
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(900, 901), (7, 7)], "a long, b long"))
    rows = components.components(links).collect()
    assert len(rows) == 203 and len({r.component for r in rows if r.node <= 200}) == 1 and len({r.component for r in rows}) == 2


def test_nearest_vectors_have_high_recall(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((3000, 16)).astype("f4")
    x[1::10] = x[0]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0, None] * 8), (9004, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    rows = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    near = unit[::50] @ unit.T
    near[np.arange(60), np.arange(0, 3000, 50)] = -2
    best = np.lexsort((np.broadcast_to(np.arange(3000), near.shape), -near.round(12)))[:, :5]
    hits = sum(r.vec_id in best[r.query_id // 50] for r in rows)
    assert len(rows) == 300 and hits >= 270
    assert [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == 0] == [1, 11, 21, 31, 41]
    assert all(abs(r.score - near[r.query_id // 50, r.vec_id]) < 1e-12 for r in rows)
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_neighbour_search_costs_less_than_brute_force():
    """Random vectors have no clusters, so they are the hardest case."""
    x = np.random.default_rng(6).standard_normal((4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    share = neighbours.nearest.__kwdefaults__["share"]
    forest = neighbours.Forest(x, 4, 6)
    assert all(sum(forest.shares[cell] for cell in forest.opened(q, share)) < 0.95 for q in x[::50])


def test_neighbours_of_a_whole_table(spark):
    table = spark.read.parquet(f"{data_root()}/sf0.1/embeddings.parquet")
    rows = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    held = neighbours.usable(table, "vec_id", "embedding").orderBy("vec_id").toArrow()
    ids, x = held["vec_id"].to_numpy(), neighbours._unit(neighbours._matrix(held["vector"]))
    hits = 0
    for q in np.flatnonzero(ids % 50 == 0):
        near = x @ x[q]
        near[q] = -2
        hits += len(set(ids[np.lexsort((ids, -near))[:5]]) & {r.vec_id for r in rows if r.query_id == ids[q]})
    assert hits >= 0.9 * len(rows)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    good = [" ".join(words(rng, 40)).capitalize() + "." for _ in range(200)]
    bad = [" ".join([rng.choice("abc") * 3] * 40) for _ in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)] + [(998, None), (999, "")], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"))
    model = quality.train(docs.where("doc_id % 4 > 0"), labels)
    rows = docs.where("doc_id % 4 = 0 and doc_id < 400").select("doc_id", quality.quality(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r.score > 0.5) == (r.doc_id < 200) for r in rows]) > 0.97
    constant = quality.train(docs, labels.limit(0))
    assert {r[0] for r in docs.select(quality.quality(F.col("text"), constant)).collect()} == {0.5}


def test_language_on_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["ba", "no", "ti", "le"], "bb": ["sch", "ung", "er", "ö"]}
    rows = [(i, lang, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    prototypes = language.train(docs.where("doc_id < 100"))
    found = docs.where("doc_id >= 100").select("lang", language.language(F.col("text"), prototypes).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in found]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string").select(language.language(F.col("text"), prototypes).alias("p")).collect()
    assert [tuple(r.p) for r in odd] == [("und", 0.0)] * 3


def test_profiles_of_many_letters_need_little_memory():
    """Short texts and a long one of random letters, which have nearly as many n-grams as characters."""
    import tracemalloc
    rng = np.random.default_rng(1)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9000, 25))) for _ in range(3_000)] + ["".join(map(chr, rng.integers(0x4E00, 0x9000, 300_000)))]
    tracemalloc.start()
    found = language.Profiler().profiles(texts)
    assert tracemalloc.get_traced_memory()[1] < 1 << 30
    tracemalloc.stop()
    assert np.allclose(np.linalg.norm(found, axis=1), 1, atol=1e-4)
    assert np.allclose(found[7], language.Profiler().profiles(texts[7:8])[0], atol=1e-5)


def test_clashing_names(spark):
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, "one two three four five six"), (2, "one two three four five six"), (3, "else")], "doc_id long, text string")
    docs = docs.withColumns({n: F.lit(7) for n in ("label", "labelled", "id", "row", "hash", "text_hash", "other_id", "other_hash", "x")})
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]
    quality.train(docs, spark.createDataFrame([(1, 1, 3), (3, 0, 3)], "doc_id long, quality int, label int"))


def test_indexes_travel_without_the_package():
    """What is sent to tasks can be read where this package isn't installed."""
    import subprocess
    import sys

    from pyspark import cloudpickle
    from sparkrec.llm import decontaminate
    for index in (neighbours.Forest(np.eye(4), 2, 1), decontaminate.Passages([(1, "a passage of some words")])):
        code = "import sys; from pyspark import cloudpickle; cloudpickle.loads(sys.stdin.buffer.read()); assert 'sparkrec' not in sys.modules"
        assert subprocess.run([sys.executable, "-c", code], input=cloudpickle.dumps(index), cwd="/", env={}).returncode == 0
