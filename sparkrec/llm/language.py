"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  The vector of an n-gram binds
(multiplies) those of its letters, each permuted by its place, and a text's
profile bundles (adds) the vectors of all its n-grams.  A language's prototype
bundles the profiles of texts in that language; a text is given the language
whose prototype is nearest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.shingles import blocks, values

DIMENSIONS = 1024
#: Texts of each language that its prototype is made of, at most (about).
SAMPLE = 2_000
UNKNOWN = "und"
_BLOCK_CHARS = 1 << 18
#: Texts, and distinct n-grams, whose counts are held as a table at a time.
_ROWS, _GRAMS = 512, 4096


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A fixed random vector of +1 and -1 for each code point, the same in every process."""
    return np.stack([np.random.default_rng(int(c)).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1 for c in letters]).astype(np.int8)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and the place of each value among them; without a sort where a table of all values is small."""
    if not len(values) or values.max() >= 1 << 24:
        return np.unique(values, return_inverse=True)
    distinct = np.flatnonzero(np.bincount(values))
    place = np.zeros(distinct[-1] + 1, np.int64)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[values]


class Profiler:
    """Profiles of texts; a space stands for every run of characters other than letters."""

    def __init__(self):
        self.letters = np.array([32], np.int64)
        self.vectors = letter_vectors(self.letters)

    def _vectors(self, codes: np.ndarray) -> np.ndarray:
        if len(new := np.setdiff1d(codes, self.letters)):
            letters, vectors = np.concatenate((self.letters, new)), np.concatenate((self.vectors, letter_vectors(new)))
            order = np.argsort(letters)
            self.letters, self.vectors = letters[order], vectors[order]
        return self.vectors[np.searchsorted(self.letters, codes)]

    def profiles(self, texts: list[str]) -> np.ndarray:
        """Unit profile of each text; zero where a text has no letter."""
        if len(texts) > _ROWS:
            return np.concatenate([self.profiles(texts[a:a + _ROWS]) for a in range(0, len(texts), _ROWS)])
        found = np.zeros((len(texts), DIMENSIONS), np.float32)
        texts = [t.lower() for t in texts]
        codes = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        seen, at = _distinct(codes)
        letter = np.array([chr(c).isalpha() for c in seen])
        is_letter = letter[at]
        owner = np.append(np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts]), len(texts))
        kept = is_letter | np.concatenate(([True], is_letter[:-1]))  # of a run of other characters, the first
        symbols, at = _distinct(np.where(is_letter, codes, 32)[kept])
        owner, size = owner[kept], len(symbols)
        if len(at) < 3 or not letter.any():
            return found
        grams, which = _distinct((at[:-2] * size + at[1:-1]) * size + at[2:])
        inside = owner[1:-1]  # a gram belongs to the text of its middle character
        # One around white space has letters on both sides, and these are of the same text.
        inside = np.where((symbols[at[1:-1]] == 32) & ((symbols[at[:-2]] == 32) | (owner[2:] != owner[:-2])), len(texts), inside)
        order = np.argsort(which, kind="stable") if len(grams) > _GRAMS else slice(None)
        which, inside = which[order], inside[order]
        for start in range(0, len(grams), _GRAMS):
            some = grams[start:start + _GRAMS]
            own = slice(*np.searchsorted(which, (start, start + len(some)))) if len(grams) > _GRAMS else slice(None)
            counts = np.bincount(inside[own] * len(some) + which[own] - start, minlength=(len(texts) + 1) * len(some))
            counts = counts.reshape(-1, len(some))[:len(texts)].astype(np.float32)
            first, second, third = (self._vectors(symbols[x]) for x in (some // size // size, some // size % size, some % size))
            found += counts @ (np.roll(first, 2, 1) * np.roll(second, 1, 1) * third).astype(np.float32)
        found[~np.array([any(map(str.isalpha, set(t))) for t in texts], bool)] = 0
        norms = np.linalg.norm(found, axis=1, keepdims=True)
        return found / np.where(norms > 0, norms, 1)


def train(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Prototype of every language in ``docs``, from about ``sample`` texts of each, chosen by a hash of the id.

    Rows without text or language are left out; repeated rows count each time.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {row[0]: row[1] for row in known.groupBy(lang_col).count().collect()}
    if not sizes:
        return {}
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1, sample / n) * (1 << 30)))))
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < shares[F.col(lang_col)]).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def bundle(batches):
        profiler, sums = Profiler(), {}
        for batch in batches:
            langs = values(batch.column(0))
            for block in blocks(values(batch.column(1)), _BLOCK_CHARS):
                for profile in profiler.profiles(block):
                    lang = next(langs)
                    sums[lang] = sums.get(lang, 0) + profile.astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))], ["lang", "profile"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": rows["lang"][:1], "profile": [np.sum(np.stack(rows["profile"]), axis=0)]})

    # A group holds one row of each task, and no more rows than the sample.
    bundled = chosen.mapInArrow(bundle, "lang string, profile array<double>").groupBy("lang").applyInPandas(add, "lang string, profile array<double>")
    return {row["lang"]: np.array(row["profile"]) for row in bundled.collect() if np.any(row["profile"])}


def language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """``lang`` and ``score`` (cosine, 0 to 1) of each whole text; ``und`` and 0 for null, for a text without letters, and without prototypes."""
    names = sorted(prototypes)
    table = np.stack([prototypes[n] / np.linalg.norm(prototypes[n]) for n in names], 1).astype(np.float32) if names else np.zeros((DIMENSIONS, 1), np.float32)

    def run(batches):
        profiler = Profiler()
        for batch in batches:
            langs, scores = [], []
            for block in blocks((t or "" for t in values(batch)), _BLOCK_CHARS):
                profiles = profiler.profiles(block)
                near = profiles @ table
                best, known = near.argmax(1), profiles.any(1) & bool(names)
                langs += [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                scores.append(np.where(known, np.clip(near.max(1), 0, 1), 0).astype(np.float64))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang", "score"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "lang string, score double")(text)
