"""License notices in whole texts, found through a positional index of their rarest words.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases whose every place is counted, by label.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Common notices as label, text and the phrase in it that must be there word for word.
#: A label has several if its license is named in short as well as given in full.
NOTICES = [
    ("agpl-3.0", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation", "gnu affero general public license"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.", "apache license version 2 0"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
     "redistribution and use in source and binary forms"),
    ("bsd", "Released under the BSD License", "bsd license"),
    ("cc-by-nc-4.0", "This work is licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "This work is licensed under CC BY-SA 4.0", "cc by sa 4 0"),
    ("cc0-1.0", "To the extent possible under law, the author has dedicated all copyright and related rights to the public domain under CC0 1.0", "cc0 1 0"),
    ("epl-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "eclipse public license 2 0"),
    ("gpl-2.0", "This work is licensed under the GNU General Public License version 2", "gnu general public license version 2"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License version 3", "gnu general public license version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
     "permission to use copy modify and or distribute this software"),
    ("lgpl", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "gnu lesser general public license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
     "permission is hereby granted free of charge"),
    ("mit", "Released under the MIT License", "mit license"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license v 2 0"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
]

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters (in lower case), digits and other characters beyond ASCII."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _SEPARATORS), "")


def templates(spark: SparkSession) -> DataFrame:
    """The phrases and notices above as rows ``(label, text, key)``."""
    rows = [(label, phrase, phrase) for label, phrase in PHRASES.items()] + NOTICES
    return spark.range(1).select(F.inline(F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(("label", "text", "key"), row, strict=True))) for row in rows))))


def index_of(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The positional index of templates in one row, as large as the templates are.

    ``postings`` holds, for every template, its ``label``, its ``whole`` text and
    ``key`` phrase as words, the place of the key in the whole (``shift``), and
    the key's two words that fewest of ``texts`` contain, with their places in
    the key: ``rare`` is looked up in texts, ``next`` must stand at its distance.
    ``anchors`` holds all the words to look up.
    """
    parts = (known.select("label", words(F.col("text")).alias("whole"), words(F.col("key")).alias("key")).distinct()
             .withColumn("shift", F.array_position(F.transform(F.sequence(F.lit(1), F.size("whole")), lambda i: F.slice("whole", i, F.size("key")) == F.col("key")), True) - 1)
             .where((F.size("key") > 0) & (F.col("shift") >= 0)))
    terms = parts.select("label", "whole", "key", "shift", F.posexplode("key").alias("place", "word"))
    vocabulary = F.broadcast(terms.agg(F.collect_set("word").alias("vocabulary")))  # one row
    counts = texts.join(vocabulary).select(F.explode(F.array_intersect("vocabulary", "words")).alias("word")).groupBy("word").count()
    ranked = terms.join(counts, "word", "left").groupBy("label", "whole", "key", "shift", "word").agg(F.min("place").alias("place"), F.first(F.coalesce("count", F.lit(0))).alias("count"))
    rarest = F.array_sort(F.collect_list(F.struct("count", "word", "place")))
    postings = (ranked.groupBy("label", "whole", "key", "shift").agg(rarest.alias("by_count"))
                .select("label", "whole", "key", "shift", F.col("by_count")[0].alias("rare"), F.coalesce(F.get("by_count", F.lit(1)), F.col("by_count")[0]).alias("next")))
    return postings.agg(F.collect_list(F.struct("*")).alias("postings")).withColumn("anchors", F.array_distinct("postings.rare.word"))


def license_scan(docs: DataFrame, known: DataFrame | None = None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``places``, the notices in each text as ``label``, ``start`` (word, from 0) and ``share``.

    ``known`` holds the templates to look for as ``(label, text, key)``, by
    default :func:`templates`; whole license texts will do.  ``key`` is a phrase
    of the text.  Of every template, the index holds the words of its key that
    fewest texts contain, with their places.  Where a text has them at the same
    distance, the key is compared word for word; ``share`` tells how much of the
    whole template stands around it.  Null and empty texts have no words; rows
    with repeated ids are texts of their own, and an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), words(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("words"))
    found = texts.join(F.broadcast(index_of(texts, known if known is not None else templates(docs.sparkSession))))  # with one row
    none = F.array().cast("array<struct<label:string,start:int,share:double>>")

    def places(hit: Column) -> Column:
        """The templates that have their key around one hit."""
        start = lambda t: hit["at"] - t["rare"]["place"]
        here = F.filter("postings", lambda t: (t["rare"]["word"] == hit["word"]) & (start(t) >= 0) & F.get("words", start(t) + t["next"]["place"]).eqNullSafe(t["next"]["word"])
                        & (F.slice("words", F.greatest(start(t), F.lit(0)) + 1, F.size(t["key"])) == t["key"]))
        around = lambda t: F.filter(t["whole"], lambda w, i: F.get("words", (start(t) + i - t["shift"]).cast("int")).eqNullSafe(w))
        return F.transform(here, lambda t: F.struct(t["label"].alias("label"), start(t).alias("start"), (F.size(around(t)) / F.size(t["whole"])).alias("share")))

    # Most texts have no such word; only for the others are places looked up.
    own = F.array_intersect("anchors", "words")
    hits = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda h: F.array_contains("own", h["word"]))
    best = F.flatten(F.transform(hits, places))
    return (found.withColumn("own", own).select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.size("own") > 0, best).otherwise(none).alias("places")))
