"""Column functions for cleaning catalog text.  All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Audience-rating labels of the metadata and their short codes.
RATING_TYPE_CODES = {
    "G - All Ages": "G",
    "PG - Children": "PG",
    "PG-13 - Teens 13 or older": "PG-13",
    "R - 17+ (violence & profanity)": "R",
    "R+ - Mild Nudity": "R+",
    "Rx - Hentai": "RX",
}

# Image links are rebased onto this prefix.
IMAGE_BASE = "https://cdn.example.net/images"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_categories(c, mapping: dict[str, str] | None = None, default: str = "Unknown") -> Column:
    """Map each value through ``mapping``; unlisted values and null give ``default``."""
    mapping = RATING_TYPE_CODES if mapping is None else mapping
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(c)), F.lit(default))


def title_case(c) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the
    rest: ``steins;gate`` gives ``Steins;Gate`` and ``2nd`` gives ``2Nd``.

    The text is cut into alternating letter and non-letter runs, letter runs
    are capitalised, and the runs are joined again.  Null stays null.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r),
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


def rebase_url(c, base: str = IMAGE_BASE, marker: str = "/images", missing: str = "NA") -> Column:
    """``base`` plus the text between the first and second ``marker``.

    A null link, or one without the marker, gives ``missing``.
    """
    piece = F.get(F.split(_col(c), marker, -1), 1)
    return F.coalesce(F.concat(F.lit(base), piece), F.lit(missing))


def split_labels(c, *, trim: str = "leading") -> Column:
    """Split a comma-joined label list into an array of labels.

    ``trim='leading'`` removes one leading space from each piece (the catalog's
    ``", "`` separator); ``trim='both'`` strips spaces on both ends and drops
    empty pieces.
    """
    pieces = F.split(_col(c), ",", -1)
    if trim == "leading":
        return F.transform(pieces, lambda p: F.regexp_replace(p, "^ ", ""))
    if trim == "both":
        stripped = F.transform(pieces, lambda p: F.btrim(p, F.lit(" ")))
        return F.filter(stripped, lambda p: p != F.lit(""))
    raise ValueError("trim must be 'leading' or 'both'")


# Maximal runs of two or more word characters (Unicode letters, decimal
# digits, underscore): the default token rule of common bag-of-words
# vectorisers.  Written as an explicit class so every regex engine agrees.
TOKEN_PATTERN = r"[\p{L}\p{Nd}_]{2,}"


def tokenize(c) -> Column:
    """Lower-case the text and return its words of two or more characters."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(f"({TOKEN_PATTERN})"), 1)
