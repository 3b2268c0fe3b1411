"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

A huge text is never encoded in one piece. Its chunks overlap, and each is
encoded with character offsets. Two neighbours are spliced where both begin a
pre-token at the same character, away from the cut edges: pre-tokens are found
from left to right, so from a shared beginning on both encodings are those of
the whole text. Where the overlap holds no such place, it is widened.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm.tables import whole_row, with_fields

#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts in which no white space follows another; without look-ahead it runs faster.
SPLIT_SINGLE = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
#: White space other than single blanks and line ends, and pairs of those.
SPACED = ("  ", "\n\n", " \n", "\n ", *map(chr, (*range(9, 10), *range(11, 14), *range(28, 32), 0x85, 0xA0, 0x1680,
                                                 *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
CHUNK = 65_536
#: A blank between two words, where a pre-token always begins whatever stands before it.
BETWEEN = re.compile(r"(?<=[A-Za-z0-9.,]) (?=[A-Za-z])")
#: More white space in a row than this is too much for the fast encoder's patterns.
DEEP = 100_000
OVERLAP = 512
#: Pre-tokens and characters next to a cut that the missing text could still change.
EDGE_TOKENS, EDGE_CHARS = 3, 32


@lru_cache(maxsize=4)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a ``.json`` file; special strings inside texts are handled as its default."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def _bytes_of_characters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=4)
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """A fast encoder of whole texts with the vocabulary of a byte-level ``.json`` tokenizer, ids as uint32.

    Long texts are encoded in parts that begin between two words, where both ways to cut give the same ids.
    """
    with open(path, encoding="utf-8") as file:
        parsed = json.load(file)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    byte = _bytes_of_characters()
    ranks = {bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    full, single = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
                    for name, pattern in (("full", SPLIT), ("single", SPLIT_SINGLE)))

    def encode(text: str) -> np.ndarray:
        own = full if any(s in text for s in SPACED) else single
        if own is full and len(text) > DEEP and any(len(m[0]) > DEEP for m in re.finditer(r"\s{2,}", text)):
            return np.array(tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)
        return own.encode_to_numpy(text, allowed_special="all")

    def encode_parts(text: str) -> np.ndarray:
        if len(text) <= CHUNK:
            return encode(text)
        found, start = [], 0
        while start < len(text):
            cut = BETWEEN.search(text, start + CHUNK)
            end = cut.start() if cut else len(text)
            found.append(encode(text[start:end]))
            start = end
        return np.concatenate(found)

    return encode_parts


def _chunk(encode: Tokenizer, text: str, start: int, end: int) -> dict[int, int]:
    """Tokens before each trusted pre-token beginning of text[start:end], by character place in the text."""
    found = encode.encode(text[start:end], add_special_tokens=False)
    places: dict[int, int] = {}
    last = None
    for k, (word, (at, _)) in enumerate(zip(found.word_ids, found.offsets, strict=True)):
        if word != last or word is None:
            places[start + at] = k
            last = word
    if end < len(text):
        cut = max(start, end - EDGE_CHARS)
        places = {p: k for p, k in list(places.items())[:-EDGE_TOKENS] if p < cut}
    else:
        places[end] = len(found.ids)
    return places


def count_spliced(encode: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text, encoded about ``chunk`` characters at a time."""
    total = 0  # tokens before the last splice
    inside = 0  # of those, tokens in the newest chunk
    known: dict[int, int] = {}  # the newest chunk's places from its splice on
    cut, reach = 0, 0  # where the newest chunk ended, and how far back the next one starts
    while True:
        if known:  # inside a very long word the last place to splice at is far back
            reach = max(reach, cut - next(reversed(known)))
        start, end = max(0, cut - reach), min(len(text), cut + max(chunk, reach))
        places = _chunk(encode, text, start, end)
        splice = next((p for p in places if p in known), None)
        if start == 0:
            total, inside, splice = 0, 0, 0
        elif splice is None:
            reach *= 2
            continue
        else:
            total, inside = total + known[splice] - inside, places[splice]
        if end == len(text):
            return total + places[end] - inside
        known, cut, reach = {p: k for p, k in places.items() if p >= splice}, end, overlap


def count_tokens(docs: DataFrame, path: str, text: str = "text", carry: list[str] | None = None,
                 chunk: int = CHUNK) -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, one row for each input row.

    ``path`` is a byte-level ``.json`` tokenizer that every machine can read.
    No begin, end or other special token is added, nothing is cut or padded. A
    null or empty text has no tokens. ``row`` holds the carried columns (all
    by default). Texts over ``chunk`` characters are encoded in chunks.
    """
    body = docs.select(whole_row(docs, carry).alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, huge = encoder(path), tokenizer(path)
        for batch in batches:
            texts = (t.as_py() for t in batch.column("text"))
            n = [len(encode(t)) if len(t) <= chunk else count_spliced(huge, t, chunk) for t in texts]
            yield pa.record_batch([batch.column("row"), batch.column("n_bytes"), pa.array(n, pa.int64())],
                                  ["row", "n_bytes", "n_tokens"])

    sized = body.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    return sized.mapInArrow(count, with_fields(sized, ["row", "n_bytes"], "n_tokens bigint"))
