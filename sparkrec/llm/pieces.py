"""Encoding and decoding of whole texts with a SentencePiece model of the merge (BPE) type, exactly as its library does.

The library merges neighbours step by step over a whole text.  Here a text is
encoded from left to right instead: an Aho-Corasick automaton gives the longest
token at each place, and a token may follow another if merging the characters
of both anew gives these two again.  Where no token fits, the last one is taken
back and shortened, and a bitfield keeps the places from which nothing led on.
Since merges only ever join neighbours, a row of tokens whose neighbours all fit
is the one that the step-by-step merge ends with.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sparkrec.llm.shingles import values

SPACE = "▁"  # stands for a space inside pieces
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_NEVER = 1 << 40
#: Words and pairs of tokens that a task remembers, at most, and the longest word among them.
WORDS, PAIRS, WORD_CHARS = 1 << 18, 1 << 19, 64


class _Pairs(dict):
    """Whether a token may follow another, by both numbers as one."""

    def __init__(self, texts: list[str], rank: dict[str, int]):
        super().__init__()
        self.texts, self.rank = texts, rank

    def merged(self, text: str) -> list[str]:
        """What merging the characters of ``text`` ends with; the best neighbours go first, the leftmost of equals."""
        parts, rank = list(text), self.rank.get
        while len(parts) > 1:
            ranks = [rank(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            if (best := min(ranks)) == _NEVER:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def __missing__(self, pair: int) -> bool:
        if len(self) >= PAIRS:
            self.clear()
        first, second = self.texts[pair >> 32], self.texts[pair & 0xFFFFFFFF]
        # A character that no piece holds has no text here and is never merged.
        self[pair] = fits = not first or not second or self.merged(first + second) == [first, second]
        return fits


class _Words(dict):
    """The ids of words, as bytes of 32-bit numbers."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.encode(word)).tobytes()
        if len(word) <= WORD_CHARS:
            if len(self) >= WORDS:
                self.clear()
            self[word] = ids
        return ids


def _parts(pieces: list[str]) -> re.Pattern:
    """Cuts a text into parts that can be encoded by themselves, since no piece reaches from one into the next.

    That is so before a space, around line ends, and between a letter and a sign that never follows a letter within a piece.
    """
    pairs, held = {pair for t in pieces for pair in zip(t, t[1:])}, {c for t in pieces for c in t}
    if any(b == SPACE != a for a, b in pairs):
        return re.compile(".+", re.DOTALL)
    joined = {b for a, b in pairs if re.match(f"[{LETTERS}]", a)}
    signs = "".join(re.escape(c) for c in map(chr, range(33, 127)) if not c.isalnum() and c not in joined) or SPACE
    apart = "".join(c for c in "\n\t" if c not in held) or SPACE
    return re.compile(f"[{apart}]|(?!\\Z){SPACE}*+(?:[^{SPACE}{apart}{LETTERS}]++|[{LETTERS}]++(?![{signs}]))*+[{LETTERS}]*+")


class Pieces:
    """A model with byte fallback, and without unused or user-defined pieces."""

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(library.is_byte, self.bytes)) or any(map(library.is_unused, range(size))):
            raise ValueError("the model must have a piece for every byte, and no unused pieces")
        self.size, self.unknown = size, library.unk_id()
        special = lambda i: library.is_control(i) or library.is_unknown(i) or library.is_byte(i)
        texts = ["" if special(i) else library.id_to_piece(i) for i in range(size)]
        scores = {t: library.get_score(i) for i, t in enumerate(texts) if t}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        # Characters that only longer pieces hold can be merged too, but have no id of their own.
        self.texts = texts + sorted({c for t in texts for c in t} - scores.keys())
        self.lengths = [len(t) or 1 for t in self.texts]
        number = {t: i for i, t in enumerate(self.texts) if t}
        prefixes = lambda t: (number[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in number)
        self.shorter = [next(prefixes(t), -1) for t in self.texts]
        self.automaton = ahocorasick.Automaton()
        for text, token in number.items():
            self.automaton.add_word(text, token)
        self.automaton.make_automaton()
        self.fits = _Pairs(self.texts, {t: order[s] for t, s in scores.items()})
        self.split = _parts(texts)
        self.words = _Words(self.encode_word)

    def encode_word(self, word: str) -> list[int]:
        size, lengths, shorter, fits = len(word), self.lengths, self.shorter, self.fits
        longest = [self.unknown] * (size + 1)
        for end, token in self.automaton.iter(word):  # ends never fall, so the longest comes last
            longest[end + 1 - lengths[token]] = token
        failed, tokens, at, last = bytearray(size // 8 + 1), [], 0, self.unknown
        token = longest[0]
        while at < size:
            end = at + lengths[token]
            if fits[last << 32 | token] and not failed[end >> 3] >> (end & 7) & 1:
                tokens.append(token)
                at, last, token = end, token, longest[end]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                token = tokens.pop()
                at, last = at - lengths[token], tokens[-1] if tokens else self.unknown
        if self.unknown not in tokens and max(tokens) < self.size:
            return tokens
        ids, at = [], 0
        for token in tokens:
            known = token < self.size and token != self.unknown
            ids += [token] if known else [self.bytes[b] for b in word[at].encode()]
            at += lengths[token]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as bytes of 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, self.split.findall(self.library.normalize(text))))


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _arrow_function(run, returns: str):
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returns)


def encoded(text: Column, model: bytes, *, end: bool = True) -> Column:
    """Ids of each whole text, with an end id if asked for; a null text counts as empty."""
    def run(batches):
        pieces = Pieces(model)
        last = np.array([pieces.library.eos_id()] if end else [], "<i4").tobytes()
        for batch in batches:
            ids = [pieces.encode(t or "") + last for t in values(batch)]
            offsets = np.cumsum([0, *(len(i) // 4 for i in ids)])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
    return _arrow_function(run, "array<int>")(text)


def decoded(ids: Column, model: bytes) -> Column:
    """The text that each list of ids stands for; null counts as empty."""
    def run(batches):
        library = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            ids, ends = batch.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(batch), 0)).tolist()
            yield pa.array([library.decode(ids[a:b].tolist()) for a, b in zip([0, *ends], ends)], pa.string())
    return _arrow_function(run, "string")(ids)


def round_trip(docs: DataFrame, model_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (with an end id) and ``decoded`` for every row, repeated ones too; a null text counts as empty.

    The model file is read here and sent along, so executors need no copy.
    Other columns are ignored.
    """
    model = read_model(model_path)
    ids = encoded(F.col(text_col).cast("string"), model)
    return docs.select(F.col(id_col).alias("doc_id"), ids.alias("ids")).select("doc_id", "ids", decoded(F.col("ids"), model).alias("decoded"))
