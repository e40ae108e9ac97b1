"""Operators on single texts against plain Python versions. All texts are made up for the tests."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F
from sparkrec.llm import chat, decontaminate, licenses, packing, personal_data, tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no folder with byte_bpe_50k.json")

TEXTS = ["", None, " ", "  two  spaces \n\n here ", "a <|endoftext|> b", "don't 's", "日本語 テスト １２", "word " * 30_000, "long" * 5_000,
         "Ünï cödé 12 34", "a\u0085b   x", "same", "same", "“word” 日本 — " * 12_000]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, start string")


@needs_tokenizer
def test_token_counts_equal_the_library(spark):
    library = Tokenizer.from_file(TOKENIZER)
    rows = {r.doc_id: r for r in tokens.token_counts(table(spark, TEXTS), TOKENIZER).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_tokens, rows[i].n_bytes, rows[i].over_limit) == (n, len((text or "").encode()), n > 512)


@needs_tokenizer
def test_packing_places_every_id_once(spark):
    library = Tokenizer.from_file(TOKENIZER)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack(table(spark, TEXTS), TOKENIZER).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in enumerate(TEXTS):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 0], 0
        for piece in sorted(pieces[i], key=lambda p: p.start):
            part = np.array(ids[at:at + piece.length], "<u4").tobytes()
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (at, zlib.crc32(part), len(ids))
            at += piece.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at == 1024 or at < 1024 and at & (at - 1) == 0
    assert packing.pack(table(spark, TEXTS).limit(0), TOKENIZER).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(kind, text):
    for m in re.finditer(PATTERNS[kind], text):
        digits = re.sub("[^0-9]", "", m.group())
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
        if {"email": True, "ip": all(int(p) < 256 for p in m.group().split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]:
            yield m.start(), m.end()


def test_known_personal_data_equals_plain_search(spark):
    texts = ["a@b.c@d.e x_@y.zz", "a@b.com_x@y.z", "1.2.3.4.5 999.1.1.1", "x4111 1111 1111 1111", "4111  1111 1111 1111 1111", "+1 (555) 123-4567",
             "\U0001F600 a@b.c +49 30 1234567", "a" * 50_000 + "@x.y", "1 2 3 " * 20_000, None, "", "a@b..c @a.b"]
    rows = {r.doc_id: r for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        for kind in PATTERNS:
            assert [(s.start, s.end) for s in rows[i][kind]] == list(plain_spans(kind, text or "")), (kind, i)


def test_leads_of_known_secrets_find_others(spark):
    """Values made up: a lead that keys share gives away one of another shape; the same shape after common words stays."""
    texts = [f"login password={i:04d}abcdefgh" for i in range(20)] + ["see part 12345678ab of it", "mail a@b.cd"]
    rows = {r.doc_id: r for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert all([s.kind for s in rows[i].added] == ["secret"] for i in range(20)) and not rows[20].added
    masked = personal_data.masked(table(spark, texts))
    assert masked.columns == ["doc_id", "text", "start"]
    clean = {r.doc_id: r.text for r in masked.collect()}
    assert clean[0] == "login password=<secret>" and clean[20] == texts[20] and clean[21] == "mail <email>"


def test_secrets_need_no_support(spark):
    """Values made up: one secret in many copies, and a lead that only other known secrets give away."""
    texts = ["password=abcdefgh1"] * 20 + [f"token = {i}abcdefgh" for i in range(6)] + [f"login {i}abcdefgh" for i in range(6)] + ["login 9zyxwvuts", "part 9zyxwvuts"]
    clean = {r.doc_id: r.text for r in personal_data.masked(table(spark, texts)).collect()}
    assert [clean[i] for i in range(len(texts))] == ["password=<secret>"] * 20 + ["token = <secret>"] * 6 + ["login <secret>"] * 7 + ["part 9zyxwvuts"]


def test_secrets_are_masked_whole(spark):
    """Keys and passwords made up."""
    texts = {'token = "ghp_16C7e42F292c69"!': 'token = "<secret>"!', "secret: sk_live_4eC39HqLy next": "secret: <secret> next", 'password = "Tr0ub4dor&3"': 'password = "<secret>"',
             '{"password": "four plain \\" words", "a": 1}': '{"password": "<secret>", "a": 1}', "PASSWD='x' or": "PASSWD='<secret>' or", 'token="open1 end': 'token="<secret> end',
             "password=a@b.cd&7 \U0001F600 token: é1": "password=<email> \U0001F600 token: <secret>", "the secret: be kind in 1984": "the secret: be kind in 1984", 'token = ""': 'token = ""',
             "token=" + "a1" * 50_000: "token=<secret>", 'token="' + "a1" * 50_000 + '"': 'token="<secret>"', "mytoken=abc12345": "mytoken=abc12345"}
    keys = [f"password=ab_{i}-cdefgh" for i in range(6)] + [f"login ab_{i}-cdefgh" for i in range(6)] + ["login xy-9_zwvuts"]
    clean = {r.doc_id: r.text for r in personal_data.masked(table(spark, [*texts, *keys])).collect()}
    assert [clean[i] for i in range(len(clean))] == [*texts.values(), *["password=<secret>"] * 6, *["login <secret>"] * 7]


def test_license_phrases_equal_plain_search(spark):
    texts = ["CC-BY cc by cc; BY", None, "", "by cc", "Öall rights reserved all RIGHTS reserved", "the GNU General Public License, version 3", "cc " * 20_000 + "by"]
    rows = {r.doc_id: r for r in licenses.license_scan(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        plain = sorted((k, s) for k, p in licenses.PHRASES.items() for s in range(len(words)) if words[s:s + len(p.split())] == p.split())
        assert rows[i].n_words == len(words)
        assert sorted((p.label, p.start) for p in rows[i].places if p.label in licenses.PHRASES) == plain
    assert "gpl-3.0" in {p.label for p in rows[5].places}


def test_short_and_full_notices_share_a_label(spark):
    texts = ["Some text. Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
             "Licensed under the BSD license", "gehen mit einer license"]
    rows = {r.doc_id: {(p.label, p.start, p.share) for p in r.places} for r in licenses.license_scan(table(spark, texts)).collect()}
    assert {i: {p[:2] for p in found} for i, found in rows.items()} == {0: {("mit", 5)}, 1: {("mit", 0)}, 2: {("bsd", 3)}, 3: set()}
    assert rows[0] == {("mit", 5, 1.0)} and rows[2] == {("bsd", 3, 0.8)} and 0.7 < max(rows[1])[2] < 1


def test_more_templates_are_more_rows(spark):
    """Licenses made up for the test."""
    own = spark.createDataFrame([(f"own-{i}", f"You may use this under the terms of license number{i} of the house", f"license number{i}") for i in range(300)], "label string, text string, key string")
    texts = ["Use this under the terms of License Number7 of the house, or license number299.", "license number", None]
    rows = {r.doc_id: {(p.label, p.start) for p in r.places} for r in licenses.license_scan(table(spark, texts), own).collect()}
    assert rows == {0: {("own-7", 6), ("own-299", 12)}, 1: set(), 2: set()}
    assert licenses.license_scan(table(spark, texts).limit(0)).count() == 0


def test_passages_with_edits(spark):
    passage = "The quick brown fox jumps over the lazy dog while seven wizards watch the moon rise."
    edited = passage.replace("quick", "quack").replace("lazy ", "lazy  ")
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, ""), (4, "short")], "item_id long, text string")
    texts = [f"Before. {passage} After.", edited.upper(), passage[:40], None, "", "nothing of it " * 5_000]
    rows = decontaminate.contaminated(table(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in rows] == [(0, 1, 0), (1, 1, 2)]
    assert texts[0][rows[0].start:rows[0].end] == passage
    assert decontaminate.contaminated(table(spark, texts), benchmark.limit(0)).count() == 0


def test_passages_without_an_id(spark):
    passages = ["Seven wizards watch the moon rise over a quiet harbour town.", "Seven wizards watch the moon rise over a quiet harbour towns"]
    benchmark = spark.createDataFrame([(None, passages[0]), (None, passages[1]), (3, passages[0])], "item_id long, text string")
    rows = decontaminate.contaminated(table(spark, [passages[0], "nothing of it"]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id or 0, r.edits) for r in rows) == [(0, 0, 0), (0, 0, 1), (0, 3, 0)]


def test_chat_round_trip(spark):
    """Turns made up, with control strings, empty and null texts, ties and repeated rows."""
    rows = [(1, 0, "system", "be &lt; brief <|end|>\n"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<|turn|>user\nno"), (1, 2, "assistant", None),
            (2, 0, None, "x" * 9_000), (2, 1, "assi\nstant", ""), (2, 1, "assi\nstant", "")] + [(3, i, ("user", "assistant")[i % 2], f"turn {i} é " * 40) for i in range(40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.windows(turns)
    told = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for conversation in (1, 2, 3):
        own = sorted((t, r or "", x or "") for c, t, r, x in rows if c == conversation)
        assert told[conversation].n_turns == len(own)
        assert told[conversation].turns == "".join(f"{r}\n{x}\n" for _, r, x in own)
        assert told[conversation].targets == "".join(x for _, r, x in own if r == "assistant")
    assert windows.where("conv_id = 3").count() > 3
    assert windows.where("conv_id = 3").agg(F.max(F.octet_length("text"))).first()[0] < 4 * 1024
    assert chat.read_back(chat.windows(turns.limit(0))).count() == 0


def test_codes_after_ordinary_words_stay(spark):
    """Addresses, numbers and product codes made up: a word that stands before many addresses says nothing about codes after it."""
    texts = [f"error u{i}@mail.com" for i in range(60)] + [f"error ab{i}-4711x9" for i in range(10)] + [f"eror 10.0.0.{i}" for i in range(20)] + ["eror 1234567812345678"]
    texts += [f"call +49 30 12345{i:02d}" for i in range(30)] + [f"call {w} at noon" for w in "anna bert carl dora emil fritz gerd hans ida".split()] + ["call 20240115"]
    clean = {r.doc_id: r.text for r in personal_data.masked(table(spark, texts)).collect()}
    assert [clean[i] for i in range(60)] == ["error <email>"] * 60 and [clean[i] for i in range(60, 70)] == texts[60:70]
    assert clean[90] == texts[90] and clean[len(texts) - 1] == "call 20240115"


def test_numbers_after_a_telling_word_are_found(spark):
    """Numbers made up: nearly all that follows "phone:" is a phone number, so one without "+" is taken for one too."""
    texts = [f"phone: +49 30 12345{i:02d}" for i in range(20)] + ["phone: 030-1234599", "part 030-1234599x"]
    clean = {r.doc_id: r.text for r in personal_data.masked(table(spark, texts)).collect()}
    assert [clean[i] for i in range(len(texts))] == ["phone: <phone>"] * 21 + [texts[-1]]


def test_masking_with_clashing_names(spark):
    names = ["masked_id", "doc_id_", "spans", "row", "id", "text_hash", "kinds", "pattern"]
    docs = table(spark, ["mail a@b.cd", None, "plain"]).withColumns({n: F.lit(n) for n in names})
    rows = sorted(personal_data.masked(docs).collect(), key=lambda r: r.doc_id)
    assert rows[0].asDict() == {"doc_id": 0, "text": "mail <email>", "start": "clash", **{n: n for n in names}}
    assert [r.text for r in rows] == ["mail <email>", None, "plain"]


def test_repeated_signs_need_little_memory():
    """A passage and a text of dashes share almost every q-gram with each other, and so do their copies."""
    import tracemalloc
    index = decontaminate.Passages([(1, "-" * 200), (2, "Seven wizards watch the moon rise over a quiet harbour town.")])
    tracemalloc.start()
    found = index.search(["-" * 100_000, "seven wizards watch the moon rise over a quiet harbor town"])
    assert tracemalloc.get_traced_memory()[1] < 1 << 30
    tracemalloc.stop()
    assert len(found[0]) > 400 and {f[0] for f in found[0]} == {1} and [f[0] for f in found[1]] == [2]


def test_chat_windows_keep_their_budget(spark):
    """Turns made up: a system turn that leaves no room, one that fits, very many of them, and a turn over the budget."""
    words = lambda n: "abc " * (n - 4)  # n tokens by the estimate
    rows = [(1, 0, "system", words(1000))] + [(1, i, ("assistant", "user")[i % 2], words(500)) for i in range(1, 9)]
    rows += [(2, 0, "system", words(200))] + [(2, i, ("assistant", "user")[i % 2], words(30 + 37 * i % 400)) for i in range(1, 60)]
    rows += [(3, i, ("system", "user", "assistant")[i % 3], words(50)) for i in range(900)]
    rows += [(4, 0, "system", "be brief"), (4, 1, "user", words(3000)), (4, 2, "assistant", "yes")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chat.windows(turns).collect()
    assert all(w.tokens <= 1024 for w in found if w.conv_id != 4)
    assert sorted((w.window, w.new_turns, w.tokens > 1024) for w in found if w.conv_id == 4) == [(1, 1, False), (2, 1, True), (3, 1, False)]
    second = [w for w in found if w.conv_id == 2]
    assert len(second) > 10 and all(w.text.startswith("<|turn|>system\n") for w in second)
    assert sum(len(w.text) for w in found if w.conv_id == 3) < 2 * 900 * 220
    told = {r.conv_id: r for r in chat.read_back(chat.windows(turns)).collect()}
    for conversation in (1, 2, 3, 4):
        own = [r for r in rows if r[0] == conversation]
        assert told[conversation].turns == "".join(f"{r}\n{x}\n" for _, _, r, x in own)
        assert told[conversation].targets == "".join(x for _, _, r, x in own if r == "assistant")
