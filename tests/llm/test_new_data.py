"""Manifest, hard negatives and SentencePiece encoding against plain Python versions. All texts and vectors are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from pyspark.sql import functions as F
from sparkrec.llm import hard_negatives, manifest, pieces, queries

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and for each leaf the nodes beside its path."""
    beside, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for own, i in zip(beside, at, strict=True):
            own += leaves[i ^ 1:(i ^ 1) + 1]
        leaves, at = [joined(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)], [i // 2 for i in at]
    return leaves[0], beside


def plain_manifest(rows):
    told = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in rows:
        groups.setdefault((row[2] is not None, (row[2] or "").encode()), []).append(((row[0] is not None, row[0] or 0), joined(*map(told, row)), row))
    names = sorted(groups)
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: r[:2])
        trees[name] = plain_tree([r[1] for r in groups[name]])
    root, above = plain_tree([trees[n][0] for n in names])
    return root, [(row[0], leaf, trees[n][0], joined(*own, *top)) for n, top in zip(names, above, strict=True)
                  for (_, leaf, row), own in zip(groups[n], trees[n][1], strict=True)]


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rng = random.Random(4)
    rows = [(i, "s", rng.choice(["en", "en", "en", "é", None, "zz"]), i * 3, f"text é {i}") for i in range(150)]
    rows += [(7, "s", "en", 21, "again"), (8, None, "en", None, None), (8, None, "en", None, None), (None, "", "", 0, ""), (900, "s", "one", 1, "x" * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumn("received", F.col("n_chars") + F.coalesce((F.col("doc_id") % 5 == 0).cast("int"), F.lit(0))).withColumns({"tree": F.lit("clash"), "place": F.lit(0)})
    found = queries.manifest_digests(docs, {"n_chars": "received"}).collect()
    root, expected = plain_manifest(rows)
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.proof_sha256) for r in found), key=key) == sorted(expected, key=key)
    assert {r.root for r in found} == {root}
    assert all(r.verified == (r.folded_root == root) == (r.doc_id is None or r.doc_id % 5 > 0) for r in found)
    assert queries.manifest_digests(docs.limit(0), {}).count() == 0


def test_parts_of_a_tree_fetch_only_what_they_lack(spark):
    assert manifest.missing(np.array([0, 1, 2, 3]), 8) == [(2, 1)]
    assert manifest.missing(np.array([0, 3]), 5) == [(0, 1), (0, 2), (2, 1)]
    assert manifest.missing(np.array([4]), 5) == [(2, 0)] and manifest.missing(np.array([0]), 1) == []
    rows = spark.range(37).select(F.lit("t").alias("tree"), "id", F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    tree = manifest.tree(rows, ["id"])
    root = tree.nodes.where("width = 1").first()["digest"]
    some = manifest.proofs(tree, tree.leaves.where("id % 5 = 0")).select("id", manifest.folded(F.col("digest"), F.col("path")).alias("to")).collect()
    assert len(some) == 8 and {r.to for r in some} == {root}


def plain_negatives(rows, anchors):
    """All scores, sorted, without any threshold."""
    whole = {i: (label, np.floor(256 * np.array(v, "f8")).astype(int)) for i, label, v in rows}
    found = []
    for a in anchors:
        label, vector = whole[a]
        order = sorted(((-int(v @ vector), i) for i, (_, v) in whole.items() if i != a))
        for score, positive in [(-s, i) for s, i in order if whole[i][0] == label][:5]:
            window = [(i, -s) for s, i in order if whole[i][0] != label and 50 * score <= -100 * s <= 95 * score][:3]
            found += [(a, positive, rank, i, score, s) for rank, (i, s) in enumerate(window, 1)]
    return sorted(found)


@pytest.mark.parametrize("values", [700, 1 << 19])
def test_hard_negatives_equal_all_scores(spark, monkeypatch, values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", values)
    rng = np.random.default_rng(6)
    x = rng.standard_normal((400, 20)).astype("f4")
    x[::9], x[5] = x[9], 0
    labels = rng.integers(0, 4, 400)
    labels[50] = 77  # alone with its label
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, x))]
    odd = [(1000, 1, None), (1050, None, [0.0] * 20), (1100, 1, [float("nan")] * 20), (1150, 1, [None] * 20), (1200, 1, [1.0]), (None, 1, [1.0] * 20), rows[100]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>").withColumns({"score": F.lit(1), "vector": F.lit("clash"), "held": F.lit(0)})
    found = hard_negatives.mine(table, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, range(0, 400, 50))
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with piece_bpe_32k.model")
def test_pieces_equal_the_library(spark):
    rng = random.Random(1)
    texts = ["", None, " ", "  two  spaces \n\n here ", "</s> <0x0A> <unk> ▁", "a\x00b\r\n\tc", "日本語 テスト １２ 😀", "long" * 5_000, "=" * 3_000, "word " * 30_000, "same", "same"]
    texts += ["".join(rng.choices("abcdefgh ▁.,\n=-é日本ing", k=200)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = SentencePieceProcessor(model_file=MODEL)
    rows = {r.doc_id: r for r in pieces.round_trip(docs, MODEL).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert rows[i].ids == ids and rows[i].decoded == library.decode(ids)
    assert pieces.round_trip(docs.limit(0), MODEL).count() == 0


def test_small_memories_change_nothing(monkeypatch):
    if not os.path.exists(MODEL):
        pytest.skip("TOKENIZER_DIR names no folder with piece_bpe_32k.model")
    monkeypatch.setattr(pieces, "WORDS", 3)
    monkeypatch.setattr(pieces, "PAIRS", 3)
    own, text = pieces.Pieces(pieces.read_model(MODEL)), "a few words that come again, a few words that come again"
    assert np.frombuffer(own.encode(text), "<i4").tolist() == own.library.encode(text)
