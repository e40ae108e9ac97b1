"""Token counts and ids of whole texts, as the ``tokenizers`` library gives them for a tokenizer file.

For byte-level vocabularies whose merges are in the order of their ids,
``tiktoken`` gives the same ids several times faster.  It encodes the texts in
alphabets whose character classes both libraries have always agreed on; the
tokenizer itself encodes all others.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: UTF-8 bytes of the texts that are encoded together (a longer text stands alone), and characters of the parts that long texts are cut into.
BATCH_BYTES, PART_CHARS = 1 << 18, 1 << 16

#: The split of byte-level tokenizers into words, numbers, signs and white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Anything but Latin letters, common signs and ASCII white space.
_OTHER_ALPHABETS = re.compile("[^\t\n\r -~\u00a1-\u024f]")
#: No token reaches across a space between a letter or digit and another sign that isn't white space.
_BETWEEN_WORDS = re.compile(r"(?<=[^\W_])(?= \S)")


def _byte_of() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary: printable ones for themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _fast(spec: dict) -> tiktoken.Encoding | None:
    """The same tokenizer in ``tiktoken``, if it is of the kind that has one."""
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if any(spec.get(k) for k in ("normalizer", "post_processor")) or split.get("type") != "ByteLevel":
        return None
    if split.get("add_prefix_space") or not split.get("use_regex", True) or model.get("type", "BPE") != "BPE":
        return None
    added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
    if any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens") or []):
        return None
    ids = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if any(a >= b for a, b in zip(ids, ids[1:])) or ids and ids[0] < 256:
        return None
    byte = _byte_of()
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
    return tiktoken.Encoding("own", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)


class Encoder:
    """Encodes batches of texts; ids come as arrays of unsigned 32-bit numbers."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.fast = _fast(json.loads(tokenizer))

    def _parts(self, text: str) -> Iterator[str]:
        """The text in parts of about ``PART_CHARS``, cut only where no token can reach across."""
        start = 0
        while len(text) - start > PART_CHARS and (cut := _BETWEEN_WORDS.search(text, start + PART_CHARS)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def batch(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text; parts in other alphabets go to the tokenizer all at once."""
        parts = [(at, part) for at, text in enumerate(texts) for part in (self._parts(text) if self.fast else (text,))]
        others = [k for k, (_, part) in enumerate(parts) if self.fast is None or _OTHER_ALPHABETS.search(part)]
        encoded = self.tokenizer.encode_batch([parts[k][1] for k in others], add_special_tokens=False)
        slow = dict(zip(others, encoded, strict=True))
        ids: list[list[np.ndarray]] = [[] for _ in texts]
        for k, (at, part) in enumerate(parts):
            ids[at].append(np.array(slow[k].ids, np.uint32) if k in slow else self.fast.encode_to_numpy(part, allowed_special="all"))
        return [own[0] if len(own) == 1 else np.concatenate(own) for own in ids]

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of every text of an Arrow column, in batches balanced by bytes; null counts as empty."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(ends // BATCH_BYTES)) + 1).tolist(), len(column)]
        for a, b in zip(cuts, cuts[1:]):
            yield from self.batch([t or "" for t in column.slice(a, b - a).to_pylist()])


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens of each text without begin, end or other added tokens; a null text has none.

    The tokenizer file is read here and sent along, so executors need no copy.
    Only the lengths leave the Python workers.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder: Callable = Encoder(tokenizer).encode
        for batch in batches:
            yield pa.array([len(ids) for ids in encoder(batch)], pa.int64())

    lengths.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(lengths, "long")(text)


def token_counts(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row; a null text counts as empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return (docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(text, tokenizer_path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
