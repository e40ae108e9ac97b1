"""Passages of a benchmark inside documents, also with small edits, by q-gram filtering.

If a passage of ``m`` characters occurs in a text with at most ``k`` edits, the
two share at least ``m + 1 - q (k + 1)`` of their q-grams, and these lie in a
band of ``k + 1`` diagonals (place in the text minus place in the passage).
Shared q-grams are therefore counted in overlapping bands; only regions that
reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.shingles import blocks, values

Q = 8
#: Edits allowed for each character of a passage.
EDITS = 0.1
#: Characters of passages that are searched for at a time; this bounds what is sent to each task.
BLOCK_CHARS = 4 << 20
_TEXT_CHARS = 1 << 18
#: Pairs of equal q-grams that are looked at together; repeated signs have very many.
_PAIRS = 1 << 21
_SLOTS = 1 << 22


def _folded(code: int) -> int:
    lower = chr(code).lower()
    return 32 if 9 <= code <= 13 else ord(lower) if len(lower) == 1 else code


#: Lower case of the alphabets that have one, up to Cyrillic, one code point for one; ASCII white space as a space.
_FOLDED = np.array([_folded(c) for c in range(0x530)], np.uint32)


def _codes(text: str) -> np.ndarray:
    """Code points in lower case, with any ASCII white space as a space."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    known = codes < len(_FOLDED)
    return np.where(known, _FOLDED[np.where(known, codes, 0)], codes)


def _grams(codes: np.ndarray) -> np.ndarray:
    """Hash of the ``Q`` characters from each place on, by doubling."""
    hashes, width = codes * np.uint32(0x9E3779B1), 1
    while width < Q:
        hashes = (hashes[:len(hashes) - width] ^ (hashes[:len(hashes) - width] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + hashes[width:]
        width *= 2
    return hashes


def aligned(passage: np.ndarray, region: np.ndarray, low: int, high: int, most: int) -> tuple[int, int, int] | None:
    """Edits, start and end of the best place of the whole passage in the region, over diagonals ``low`` to ``high``; None if above ``most``."""
    whole, at = region.tobytes(), -1
    while (at := whole.find(passage.tobytes(), at + 1)) >= 0:
        if at % 4 == 0:
            return 0, at // 4, at // 4 + len(passage)
    width, far = high - low + 1, len(passage) + len(region) + 1
    diagonals = np.arange(width)
    edits = np.where((diagonals + low >= 0) & (diagonals + low <= len(region)), 0, far)
    starts = diagonals + low
    padded = np.concatenate((np.full(max(0, -low), 0xFFFFFFFF, np.uint32), region, np.full(len(passage) + width + max(0, high), 0xFFFFFFFF, np.uint32)))
    for i, code in enumerate(passage):
        place = i + low + max(0, -low)
        change = edits + (padded[place:place + width] != code)
        skip = np.append(edits[1:], far) + 1  # a character of the passage that the region lacks
        came = np.append(starts[1:], 0)
        edits, starts = np.where(skip < change, skip, change), np.where(skip < change, came, starts)
        # Characters of the region that the passage lacks: the least of all diagonals before, one edit for each step.
        level = edits - diagonals
        best = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == best, diagonals, 0))
        edits, starts = best + diagonals, starts[source]
        outside = diagonals + low + i + 1
        edits = np.where((outside < 0) | (outside > len(region)), far, edits)
    at = int(edits.argmin())
    return (int(edits[at]), int(starts[at]), at + low + len(passage)) if edits[at] <= most else None


class Passages:
    """Index of the q-grams of a block of passages."""

    def __init__(self, items: list[tuple[int | None, str]]):
        # Items without an id are told apart by their place in the block.
        self.ids = [(i is None, at if i is None else i) for at, (i, _) in enumerate(items)]
        self.codes = [_codes(t) for _, t in items]
        sizes = np.array([len(c) for c in self.codes])
        # The bound must leave at least one shared q-gram, so very short passages allow fewer edits.
        self.most = np.maximum(0, np.minimum((EDITS * sizes).astype(int), sizes // Q - 1))
        self.least = sizes + 1 - Q * (self.most + 1)
        grams = [_grams(c) for c in self.codes]
        hashes = np.concatenate(grams) if grams else np.empty(0, np.uint32)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else np.empty(0, int)
        self.flags = np.zeros(_SLOTS, bool)
        self.flags[self.hashes % _SLOTS] = True

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """For each text its passages as (item, start, end, edits)."""
        found: list[list[tuple]] = [[] for _ in texts]
        codes = _codes("".join(texts))
        hashes = _grams(codes)
        at = np.flatnonzero(self.flags[hashes % _SLOTS])
        first, last = np.searchsorted(self.hashes, hashes[at], "left"), np.searchsorted(self.hashes, hashes[at], "right")
        counts = last - first
        if not counts.sum():
            return found
        portions = np.searchsorted(counts.cumsum(), np.arange(_PAIRS, counts.sum() + _PAIRS, _PAIRS))

        def pairs():
            """Keys of item and band, and places in the item, of all equal q-grams, some at a time."""
            for a, b in zip([0, *(portions[:-1] + 1)], [*(portions[:-1] + 1), len(at)], strict=True):
                n = counts[a:b]
                posting = np.repeat(first[a:b] - np.concatenate(([0], n.cumsum()[:-1])), n) + np.arange(n.sum())
                item, place = self.item[posting], self.place[posting]
                yield item * (1 << 40) + (np.repeat(at[a:b], n) - place) // (self.most[item] + 1) + (1 << 39), place  # band b covers steps b and b + 1

        # Only bands with enough hits need the exact count, in which a place of the passage counts once.
        some, hits = np.empty(0, int), np.empty(0, int)
        for keys, _ in pairs():
            new, n = np.unique(keys, return_counts=True)
            some, which = np.unique(np.concatenate((some, new)), return_inverse=True)
            hits = np.bincount(which, np.concatenate((hits, n))).astype(int)
        after, before = np.minimum(np.searchsorted(some, some + 1), len(some) - 1), np.searchsorted(some, some - 1)
        both = np.maximum(hits + np.where(some[after] == some + 1, hits[after], 0), hits + np.where(some[before] == some - 1, hits[before], 0))
        full = some[both >= self.least[some >> 40]]
        keys, width = np.unique(np.concatenate((full, full - 1))), int(self.place.max(initial=0)) + 1
        exact = np.empty(0, int)  # bands, by their order, with the places hit in them
        for own, place in pairs() if len(full) else ():
            kept = full[np.minimum(np.searchsorted(full, own), len(full) - 1)] == own
            own, place = own[kept], place[kept]
            hit = np.unique(np.concatenate([np.searchsorted(keys, k) * width + place for k in (own, own - 1)]))
            exact = np.union1d(exact, hit)
        shared = np.bincount(exact // width, minlength=len(keys))
        items, bands = keys >> 40, (keys & ((1 << 40) - 1)) - (1 << 39)
        enough = shared >= self.least[items]
        ends = np.cumsum([len(t) for t in texts])
        for i, b in zip(items[enough].tolist(), bands[enough].tolist(), strict=True):
            most, size = int(self.most[i]), len(self.codes[i])
            low, high = b * (most + 1) - most, (b + 2) * (most + 1) + most
            middle = min(max((low + high + size) // 2, 0), len(codes) - 1)
            text = int(np.searchsorted(ends, middle, "right"))
            begin = max(int(ends[text]) - len(texts[text]), low)
            region = codes[begin:min(int(ends[text]), high + size + most)]
            if place := aligned(self.codes[i], region, low - begin, high - begin, most):
                offset = begin - int(ends[text]) + len(texts[text])
                found[text].append((self.ids[i], place[1] + offset, place[2] + offset, place[0]))
        return [[(None if no_id else item, *place) for (no_id, item), *place in self._separate(f)] for f in found]

    @staticmethod
    def _separate(found: list[tuple]) -> list[tuple]:
        """Of overlapping places of one item, the one with the fewest edits."""
        kept: list[tuple] = []
        for place in sorted(set(found), key=lambda p: (p[0], p[3], p[1])):
            if all(place[0] != k[0] or place[2] <= k[1] or place[1] >= k[2] for k in kept):
                kept.append(place)
        return sorted(kept, key=lambda p: (p[1], p[0]))


def passage_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size; items without text, or shorter than a q-gram, are left out."""
    rows = benchmark.where(F.length(F.trim(text_col)) >= Q).select(F.col(id_col).cast("long"), text_col).distinct().orderBy(id_col, text_col)
    block, held = [], 0
    for item, text in rows.toLocalIterator():
        if block and held + len(text) > BLOCK_CHARS:
            yield Passages(block)
            block, held = [], 0
        block.append((item, text))
        held += len(text)
    if block:
        yield Passages(block)


def passages_in(text: Column, benchmark: DataFrame, *, id_col: str = "item_id", text_col: str = "text") -> Column:
    """The benchmark passages in each whole text: ``item_id``, ``start``, ``end`` (code points) and ``edits``.

    A passage counts if all of it is there with at most a tenth of its
    characters edited, whatever the case of A-Z and the kind of white space.
    Null and empty texts have none.  A passage without an id is found too, with
    a null ``item_id``.  A benchmark larger than one block is
    searched block by block.
    """
    context, place = benchmark.sparkSession.sparkContext, "item_id long, start long, end long, edits long"
    kind = pa.list_(pa.struct([(c.split()[0], pa.int64()) for c in place.split(", ")]))

    def function(block: Passages):
        shipped = context.broadcast(cloudpickle.dumps(block))  # by value, since executors need no copy of this package

        def run(batches):
            passages = cloudpickle.loads(shipped.value)
            for batch in batches:
                found = [f for texts in blocks((t or "" for t in values(batch)), _TEXT_CHARS) for f in passages.search(texts)]
                yield pa.array([[dict(zip(("item_id", "start", "end", "edits"), p, strict=True)) for p in f] for f in found], kind)

        run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(run, f"array<struct<{place.replace(' ', ':')}>>".replace(",:", ","))

    found = [function(block)(text) for block in passage_blocks(benchmark, id_col, text_col)]
    return F.concat(*found) if found else F.array().cast(f"array<struct<{place.replace(' ', ':').replace(',:', ',')}>>")


def contaminated(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each benchmark passage in a document: ``doc_id``, ``item_id``, ``start``, ``end``, ``edits``."""
    return docs.select(F.col(id_col).alias("doc_id"), F.inline(passages_in(F.col(text_col), benchmark)))
