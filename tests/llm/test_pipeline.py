"""The corpus pipeline and the corpus jobs over a data folder. All planted texts and addresses are made up for the tests."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pyspark.sql import functions as F
from sparkrec.llm import queries
from sparkrec.storage import checkpoint_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no folder with byte_bpe_50k.json")
FIRST = 10_000_000  # id of the first planted document


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    """The test tables with a copy of a good document, one that quotes a benchmark item, and one with an address."""
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    docs, labels, benchmark = read("documents"), read("labels"), read("benchmark")
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").where("length(text) between 800 and 3000").orderBy("doc_id").limit(3).collect()
    item = benchmark.orderBy(F.length("text").desc()).first()["text"]
    texts = [good[0]["text"] + " end", good[1]["text"] + " " + item, good[2]["text"][::-1].title() + " someone@example.com " + good[2]["text"]]
    planted = spark.createDataFrame([(FIRST + i, t, "en", "planted", len(t)) for i, t in enumerate(texts)], docs.schema)
    path = str(tmp_path_factory.mktemp("corpus"))
    for name, table in (("documents", docs.unionByName(planted)), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    stage = dict(corpus_pipeline.STAGES)
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = [quality[r["doc_id"]] for r in stage["quality classifier"](spark, docs, folder).where(F.col("doc_id") < FIRST).collect() if quality.get(r["doc_id"]) is not None]
    assert np.mean(kept) > 0.95 and sum(kept) > 0.95 * sum(q == 1 for q in quality.values())

    ids = lambda table: {r["doc_id"] for r in table.select("doc_id").collect()}
    assert FIRST not in ids(stage["near duplicates"](spark, docs, folder)) and FIRST + 2 in ids(stage["near duplicates"](spark, docs, folder))
    assert ids(docs) & {FIRST, FIRST + 1, FIRST + 2} - ids(stage["benchmark decontamination"](spark, docs, folder)) == {FIRST + 1}
    masked = stage["personal data"](spark, docs, folder)
    text = masked.where(F.col("doc_id") == FIRST + 2).first()
    assert "someone@example.com" not in text["text"] and "<email>" in text["text"] and text["n_chars"] == len(text["text"])
    assert masked.columns == docs.columns and masked.count() == docs.count()


def test_only_the_sequences_stay_behind(spark, folder):
    place = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir(spark))
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = lambda: {f.getPath().getName() for f in files.listStatus(place) if not f.getPath().getName().startswith("rdd-")}
    before = folders()
    packed = corpus_pipeline.run(spark, folder)
    assert [name.rsplit("-", 1)[0] for name in folders() - before] == ["corpus-packing"]
    assert packed.count() > 0


def test_jobs_carry_the_digests_of_plain_python(spark, folder):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    spans = {r["doc_id"]: r for r in queries.personal_spans(spark, folder).collect()}
    assert spans.keys() == texts.keys()
    for doc, row in spans.items():
        found = [f"email:{m.start()}:{m.end()}" for m in email.finditer(texts[doc])]
        assert row["n_email"] == len(found)
        if not row["n_ip"] + row["n_card"] + row["n_phone"]:
            assert row["base_sha256"] == hashlib.sha256(",".join(found).encode()).hexdigest()

    library, pieces = Tokenizer.from_file(TOKENIZER), {}
    for row in queries.packed_sequences(spark, folder).collect():
        pieces.setdefault(row["doc_id"], []).append(row)
    assert pieces.keys() == texts.keys()
    for doc, own in pieces.items():
        ids = np.array([*library.encode(texts[doc], add_special_tokens=False).ids, 0], "<u4")
        own.sort(key=lambda r: r["start"])
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist() and sum(r["length"] for r in own) == len(ids)
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) and r["doc_tokens"] == len(ids) for r in own)
