"""Chat transcripts as training windows of a token budget, with the assistant's words marked as targets.

Everything here is DataFrame functions.  A turn is written as::

    <|turn|>role
    text<|end|>

Control strings inside roles and texts are escaped, so that no text can end
its turn or pose as another, and :func:`unescaped` gives them back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
#: Signs that are escaped where they begin a control string of this or another common template: <|...|>, <s>, </s>, [INST], [/INST].
_ESCAPES = {r"<(?=\||/?s>)": "&lt;", r"\[(?=/?INST\])": "&#91;"}


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for sign, code in _ESCAPES.items():
        text = F.regexp_replace(text, sign, code)
    return text


def unescaped(text: Column) -> Column:
    for code, sign in (("&lt;", "<"), ("&#91;", "["), ("&#10;", "\n"), ("&amp;", "&")):
        text = F.replace(text, F.lit(code), F.lit(sign))
    return text


def estimated_tokens(text: Column) -> Column:
    """About what byte-level tokenizers need: a quarter for each character, more for those of several bytes, and a few for the turn's marks."""
    return F.ceil((F.length(text) + 3 * (F.octet_length(text) - F.length(text))) / 4) + 4


def windows(turns: DataFrame, *, budget: int = 1024, history: int = 2, history_tokens: int = 256, tokens=estimated_tokens) -> DataFrame:
    """Cuts conversations, rows of ``(conv_id, turn, role, text)``, into windows of whole turns.

    Returns ``conv_id``, ``window`` (in order, from 1), ``text``, ``new_turns`` (how
    many turns at its end are new), ``tokens`` (by ``tokens``, an estimate) and
    ``targets``, the ``start`` and ``end`` (code points) of the assistant's texts
    among the new turns.  Every turn is new in exactly one window.  Before its new
    turns a window repeats the last system turn and up to ``history`` turns of at
    most ``history_tokens``; repeated turns are never targets.

    No window exceeds the budget, unless a single turn does.  Prefix sums of the
    turns' tokens choose the spans: room for the system turn is taken off the
    budget first, turns fill half of what is left, and the turn that crosses the
    end still belongs to the span, or stands alone if it is longer than that
    half.  What then doesn't fit isn't repeated, the history first; a system turn
    of more than half the budget never is.

    Turns with equal numbers are ordered by role and text and repeated rows are
    turns of their own; null roles and texts count as empty.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("tokens", tokens(F.col("text")))
    kept = (F.col("role") == "system") & (F.col("tokens") <= budget // 2)
    half = F.greatest(F.floor((budget - F.coalesce(F.max(F.when(kept, F.col("tokens"))).over(whole), F.lit(0))) / 2), F.lit(1))
    rows = (rows.withColumn("place", F.row_number().over(order)).withColumn("half", half)
            .withColumn("after", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("before", F.col("after") - F.col("tokens")).withColumn("span", F.floor(F.col("before") / F.col("half"))))
    alone = (F.col("tokens") > F.col("half")) & (F.col("after") > (F.col("span") + 1) * F.col("half"))
    rows = rows.withColumn("span", 2 * F.col("span") + alone.cast("int")).withColumn("window", F.dense_rank().over(whole.orderBy("span")))
    later, shown = F.col("window"), [F.col("window")]
    for k in range(1, history + 1):
        own = F.lead("window", k).over(order)
        begins = (own > later) & (F.lead("before", k).over(order) - F.col("before") <= history_tokens)
        shown.append(F.when(begins, own))
        later = F.coalesce(own, later)
    # A system turn is repeated up to the window of the next one.
    following = F.min(F.when(kept, F.col("window"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    last = F.coalesce(following, F.max("window").over(whole))
    rows = rows.withColumns({f"shown{k}": column for k, column in enumerate(shown)} | {"last": last})
    in_windows = (rows.withColumn("shown", F.when(kept, F.sequence("window", "last")).when(F.col("role") == "system", F.array("window"))
                                  .otherwise(F.array_compact(F.array(*(f"shown{k}" for k in range(len(shown)))))))
                  .withColumn("at", F.explode("shown")).withColumn("new", F.col("at") == F.col("window")))
    # New turns are charged first, then the system turn, then the history from its end.
    charged = Window.partitionBy("conv_id", "at").orderBy(F.desc("new"), (F.col("role") != "system"), F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
    in_windows = in_windows.withColumn("charged", F.sum("tokens").over(charged)).where(F.col("new") | (F.col("charged") <= budget))
    head = F.concat(F.lit(TURN), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("&#10;")), F.lit("\n"))
    sized = in_windows.select("conv_id", F.col("at").alias("window"), "place", "tokens", "new", (F.col("new") & (F.col("role") == "assistant")).alias("target"),
                              head.alias("head"), escaped(F.col("text")).alias("body"))
    own = Window.partitionBy("conv_id", "window").orderBy("place")
    length = F.length("head") + F.length("body") + len(END)
    placed = (sized.withColumn("end", F.sum(length).over(own.rowsBetween(Window.unboundedPreceding, 0)) - len(END))
              .withColumn("start", F.col("end") - F.length("body")))
    parts = F.array_sort(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(END)).alias("text"))))
    spans = F.array_sort(F.collect_list(F.when(F.col("target"), F.struct("start", "end"))))
    return (placed.groupBy("conv_id", "window").agg(F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"),
                                                    F.count_if("new").alias("new_turns"), F.sum("tokens").alias("tokens"), spans.alias("targets")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Each conversation as its windows tell it: ``n_turns``, ``turns`` (role, line feed, text, line feed of every turn), ``targets`` (all target text) and ``formatted_chars``."""
    turns = F.slice(F.split("text", r"<\|turn\|>"), -F.col("new_turns").cast("int"), F.col("new_turns").cast("int"))
    told = F.transform(turns, lambda t: F.concat(unescaped(F.substring(t, F.lit(1), F.length(t) - len(END))), F.lit("\n")))
    aim = F.transform("targets", lambda s: unescaped(F.substring(F.col("text"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    parts = formatted.select("conv_id", "window", "new_turns", F.length("text").alias("chars"), F.array_join(told, "").alias("told"), F.array_join(aim, "").alias("aim"))
    whole = F.array_sort(F.collect_list(F.struct("window", "told", "aim")))
    return (parts.groupBy("conv_id").agg(F.sum("new_turns").alias("n_turns"), whole.alias("parts"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", F.array_join(F.col("parts.told"), "").alias("turns"), F.array_join(F.col("parts.aim"), "").alias("targets"), "formatted_chars"))
