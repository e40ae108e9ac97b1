"""Personal data in whole texts: known forms, and further identifiers found by the words that lead up to them.

Everything here is DataFrame functions.  Known entities are the seeds of a
bootstrap: the word before a seed is a pattern, every identifier that follows
a pattern is an instance, and the two are scored in turns.  Whatever else
follows a pattern's word, anywhere in the corpus, counts against it, so words
that only happen to stand before some entities stay out.  Identifiers that
no known form covers are added if they follow a pattern of high confidence and
can be of its kind.
What follows a key such as ``password=`` is a secret by itself, however rare:
it is always added, and is a seed wherever else it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.staging import staged

KINDS = ["email", "ip", "card", "phone"]
#: Identifiers that only their lead gives away carry this kind; a key named so is a seed as well.
SECRET = "secret"

#: Patterns of the known forms. Possessive quantifiers keep long runs of signs linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9][0-9\x20-]*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A string of 8 or more letters and digits, with single "_" and "-" between them.
IDENTIFIER = r"(?<![\p{L}0-9_])(?<![A-Za-z0-9_]-)(?=[A-Za-z_-]{0,64}[0-9])[A-Za-z0-9](?:[_-]?+[A-Za-z0-9]){7,}+(?![\p{L}_])"
#: The last word before an identifier (its last 32 letters), with up to 6 signs after it.
LEAD = r"(\p{L}{1,32}[^\p{L}\p{N}\n+]{1,6})$"
#: Every word that something follows, with the signs between them, and the first 64 characters of what follows.
FOLLOWED = r"(\p{L}{1,32}[^\p{L}\p{N}\n+]{1,6})(?=(\S{1,64}))"
#: The beginnings of entities and identifiers, which count as instances; all else that follows a word is ordinary.
INSTANCE = r"^[+0-9]|@|^(?=.{8})[\w-]*[0-9]"
#: Words for keys whose values are secrets, with the sign after them.
SECRET_KEY = r"(?<!\p{L})(?i:password|passwd|secret|token)[\"']?[^\S\n]*+[=:][^\S\n]*+"
#: A key with its value: all up to the closing quote, or else up to white space or a quote. Without quotes a value has a digit, since prose has "secret:" too.
SECRET_VALUE = SECRET_KEY + r"""(?:"(?:[^"\\\n]|\\.)++(?=")|'(?:[^'\\\n]|\\.)++(?=')|["']?+(?=[^\s"'0-9]*+[0-9])[^\s"']++)"""

#: Instances that a pattern needs, confidence that it needs, and rounds of scoring.
SUPPORT, CONFIDENCE, ROUNDS = 5, 0.8, 3

_SPAN = "array<struct<start:int,end:int,value:string>>"


def located(text: Column, pattern: str) -> Column:
    """Matches of a pattern that is never empty, with their places in code points (end exclusive)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda value, gap: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.length(part["value"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value")))).alias("spans"))

    return F.aggregate(parts, start, step, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def known_forms(text: Column) -> dict[str, Column]:
    """Spans of each known form. A cheap test spares most texts the search."""
    none = F.array().cast(_SPAN)
    # With all separators gone that don't stand between two digits, a card number is a plain run of characters.
    joined = F.regexp_replace(text, r"(?<![0-9])[\x20-]|[\x20-](?![0-9])", "_")
    small = F.filter(located(text, IP), lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.cast("double") <= 255))
    cards = F.filter(located(joined, CARD), lambda s: F.length(_digits(s["value"])).between(16, 19) & F.call_function("luhn_check", _digits(s["value"])))
    phones = F.filter(located(text, PHONE), lambda s: F.length(_digits(s["value"])).between(8, 15))
    return {"email": F.when(F.contains(text, F.lit("@")), located(text, EMAIL)).otherwise(none),
            "ip": F.when(text.rlike(r"[0-9]\.[0-9]++\.[0-9]"), small).otherwise(none),
            "card": F.when(text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"), cards).otherwise(none),
            "phone": F.when(F.contains(text, F.lit("+")), phones).otherwise(none)}


def secrets(text: Column) -> Column:
    """Spans of the values after keys for secrets, without key and quotes."""
    def value(s: Column) -> Column:
        own = F.regexp_replace(s["value"], f"^{SECRET_KEY}[\"']?", "")
        return F.struct((s["end"] - F.length(own)).alias("start"), s["end"].alias("end"), own.alias("value"))

    return F.when(text.rlike(SECRET_KEY), F.transform(located(text, SECRET_VALUE), value)).otherwise(F.array().cast(_SPAN))


def possible_kinds(value: Column) -> Column:
    """Kinds that an identifier of no known form can still be of: numbers can be phones or cards, mixed ones secrets.

    Addresses always have their known form, so nothing else is one.
    """
    digits = F.length(_digits(value))
    plain = ~value.rlike("[A-Za-z]")
    return F.array_compact(F.array(F.when(plain & digits.between(8, 15), F.lit("phone")), F.when(plain & digits.between(12, 19), F.lit("card")), F.when(~plain, F.lit(SECRET))))


def _leads(spans: Column) -> Column:
    before = lambda s: F.substring(F.col("text"), F.greatest(s["start"] - 39, F.lit(1)), F.least(s["start"], F.lit(40)))
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(s["value"]).alias("instance"),
                                                 F.lower(F.regexp_extract(before(s), LEAD, 1)).alias("pattern"), possible_kinds(s["value"]).alias("kinds")))


def ordinary_followers(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(pattern, ordinary)``: how many different ordinary words follow each of ``patterns`` in all texts (column ``text``)."""
    # Half a hash each, so that a text's repeats go before anything is joined.
    leads, after = (F.regexp_extract_all("text", F.lit(FOLLOWED), F.lit(group)) for group in (1, 2))
    half = lambda text: F.xxhash64(text).bitwiseAND(0x7FFFFFFF)
    pairs = F.zip_with(leads, after, lambda lead, own: F.when(~own.rlike(INSTANCE), F.shiftleft(half(F.lower(lead)), 32) + half(own)))
    found = texts.select(F.explode(F.array_distinct(F.array_compact(pairs))).alias("pair")).withColumn("lead", F.shiftright("pair", 32))
    wanted = patterns.select("pattern", half(F.col("pattern")).alias("lead")).distinct()
    return found.join(wanted, "lead").groupBy("pattern").agg(F.count_distinct("pair").alias("ordinary"))


def confident_patterns(links: DataFrame, texts: DataFrame) -> DataFrame:
    """``(pattern, kind)`` from links ``(pattern, instance, seed, kinds)``, where ``seed`` is the kind of a known entity or null.

    A pattern's confidence in a kind is the total score of its distinct
    instances, as a share of all that follows it.  An instance scores 1 for its
    own kind if it is a seed; else, if it can be of the kind, the mean
    confidence of the other patterns that it follows, so that no pattern vouches
    for itself.  A secret is a seed after every pattern.
    """
    secrets = links.where(F.col("seed") == SECRET).select("instance", F.col("seed").alias("secret")).distinct()
    links = links.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"), F.max("kinds").alias("kinds")).join(secrets, "instance", "left")
    links = staged(links.select("pattern", "instance", F.coalesce("seed", "secret").alias("seed"), "kinds"), "personal-links")
    kinds = links.where("seed is not null").select("pattern", F.col("seed").alias("kind")).distinct()
    scored = (links.join(kinds, "pattern").withColumn("open", F.col("seed").isNull() & F.array_contains("kinds", F.col("kind")))
              .select("pattern", "instance", "kind", "open", F.when(F.col("seed") == F.col("kind"), 1.0).otherwise(0.0).alias("score")))
    # Only patterns that could add something are looked up in the texts.
    useful = staged(scored.groupBy("pattern", "kind").agg(F.count("*").alias("support"), F.count_if("open").alias("more")).where((F.col("support") >= SUPPORT) & (F.col("more") > 0)), "personal-patterns")
    useful = staged(useful.join(ordinary_followers(texts, useful), "pattern", "left").select(
        "pattern", "kind", (F.col("support") + F.coalesce("ordinary", F.lit(0))).alias("followers")), "personal-followers")
    scored = scored.join(useful, ["pattern", "kind"])
    for turn in range(ROUNDS):
        scored = staged(scored.select("pattern", "instance", "kind", "open", "followers", "score"), "personal-scores")
        patterns = scored.groupBy("pattern", "kind").agg((F.sum("score") / F.max("followers")).alias("confidence"))
        if turn == ROUNDS - 1:
            return patterns.where(F.col("confidence") >= CONFIDENCE)
        judged = scored.join(patterns, ["pattern", "kind"])
        instances = judged.where("open").groupBy("instance", "kind").agg(F.sum("confidence").alias("total"), F.count("*").alias("n"))
        others = F.coalesce((F.col("total") - F.col("confidence")) / F.nullif(F.col("n") - 1, F.lit(0)), F.lit(0.0))
        scored = judged.join(instances, ["instance", "kind"], "left").withColumn("score", F.when(F.col("open"), others).otherwise(F.col("score")))


def personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: ``doc_id``, ``text_hash``, an array of spans for each of ``KINDS``, and ``added``.

    A span has ``start`` and ``end`` (code points, end exclusive) and
    ``value``; the spans of ``added``, secrets and what patterns lead up to,
    have ``kind`` in place of the value.  Null and empty texts have none.  Texts are read once for
    the spans, and once more to count what else follows the patterns.

    Identifiers count as further ones from 8 characters on, if their first
    digit stands within the first 65 characters.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    spans = texts.select("*", F.xxhash64("text").alias("text_hash"), *(c.alias(k) for k, c in known_forms(F.col("text")).items()),
                         F.when(F.col("text").rlike("[0-9]"), located(F.col("text"), IDENTIFIER)).otherwise(F.array().cast(_SPAN)).alias("others"), secrets(F.col("text")).alias(SECRET))
    # A secret that is wholly of a known form counts as that; one that only holds some is masked as a whole.
    own = F.filter(SECRET, lambda o: ~F.exists(F.concat(*KINDS), lambda k: (k["start"] <= o["start"]) & (o["end"] <= k["end"])))
    free = F.filter("others", lambda o: ~F.exists(F.concat(*KINDS, SECRET), lambda k: (k["start"] < o["end"]) & (o["start"] < k["end"])))
    seeds = [*KINDS, SECRET]
    found = staged(spans.withColumns({"others": free, SECRET: own}).select("doc_id", "text_hash", *KINDS, *(_leads(F.col(k)).alias(f"{k}_leads") for k in seeds), _leads(F.col("others")).alias("leads")),
                   "personal-spans")
    some = found.where(F.size("leads") + sum(F.size(f"{k}_leads") for k in seeds) > 0)
    others = some.select("doc_id", "text_hash", F.inline("leads")).where("pattern <> ''").distinct()
    links = others.select("pattern", "instance", F.lit(None).cast("string").alias("seed"), "kinds")
    for kind in seeds:
        links = links.unionByName(some.select(F.inline(f"{kind}_leads")).where("pattern <> ''").select("pattern", "instance", F.lit(kind).alias("seed"), "kinds"))
    added = (others.join(confident_patterns(links, texts), "pattern").where(F.array_contains("kinds", F.col("kind")))
             .groupBy("doc_id", "text_hash", "start", "end").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
             .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("added")))
    keyed = F.transform(f"{SECRET}_leads", lambda s: F.struct(s["start"], s["end"], F.lit(SECRET).alias("kind")))
    rows, extra = found.select("doc_id", "text_hash", *KINDS, keyed.alias("keyed")), added.toDF("id", "hash", "added")
    return (rows.join(extra, rows["doc_id"].eqNullSafe(extra["id"]) & (rows["text_hash"] == extra["hash"]), "left")
            .withColumn("added", F.array_sort(F.concat("keyed", F.coalesce("added", F.array().cast("array<struct<start:int,end:int,kind:string>>"))))).drop("id", "hash", "keyed"))


def _tagged(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def known_spans() -> Column:
    """Spans of the known forms in a row of :func:`personal_data` as ``start``, ``end``, ``kind``, by kind as listed, then by start."""
    return F.concat(*map(_tagged, KINDS))


def all_spans() -> Column:
    """The same, followed by the added spans."""
    return F.concat(known_spans(), F.col("added"))


def masked(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets; overlapping spans become one.

    Other columns, row count and texts without personal data stay as they are.
    """
    spans = (personal_data(docs, id_col=id_col, text_col=text_col).withColumn("spans", F.array_sort(all_spans())).where(F.size("spans") > 0)
             .select("doc_id", "text_hash", "spans").dropDuplicates(["doc_id", "text_hash"]))
    # A row stays in one column until the end, so that its names can't clash with those above.
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.col(id_col).alias("id"))
    text, done = F.col("text"), F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"], span["start"] + 1 - done["at"])
        new = F.concat(done["parts"], F.array(gap, F.concat(F.lit("<"), span["kind"], F.lit(">"))))
        return F.struct(F.greatest(done["at"], span["end"] + 1).alias("at"), F.when(span["start"] + 1 >= done["at"], new).otherwise(done["parts"]).alias("parts"))

    clean = F.aggregate("spans", done, step, lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(text, d["at"], F.length(text))))
    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("text") == F.col("text_hash")), "left")
    own = F.col("row")
    return joined.select(*(F.when(F.col("spans").isNull(), own[c]).otherwise(clean).alias(c) if c == text_col else own[c].alias(c) for c in docs.columns))
