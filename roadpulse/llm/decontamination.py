"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item when it holds most of the item's words in
long common stretches, in whatever order. Runs of words shared with an item
point to candidates. Of each candidate the longest common stretches are marked
first, and none overlaps another, by running Karp-Rabin matching: window
hashes find stretches of a given length, which then shrinks. The marked share
of the item decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.shingles import mixed, powers_of
from roadpulse.llm.tables import whole_row, with_fields

#: Shortest run of words that counts as common.
RUN = 5
#: ASCII characters other than letters and digits separate words.
SEPARATE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
BLOCK_BYTES = 32 << 20


def words(text: str) -> list[bytes]:
    """Lower-case words of a text, without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(SEPARATE).split()


@dataclass
class Items:
    """A block of benchmark items, with all places of their runs of words.

    A place counts words through all items, with room between two of them.
    """

    ids: list
    codes: dict[bytes, int]
    texts: list[np.ndarray]
    sizes: np.ndarray  # words of each item
    hashed: list[np.ndarray]
    runs: np.ndarray  # distinct runs, sorted
    first: np.ndarray  # where each run's places begin in the next array, and where the last one's end
    places: np.ndarray
    item_at: np.ndarray  # the item at each place

    def covered(self, hits: np.ndarray) -> np.ndarray:
        """How many words of each item lie in the runs of these numbers."""
        if not len(hits):
            return np.zeros(len(self.ids), np.int64)
        places = np.sort(np.concatenate([self.places[self.first[h]:self.first[h + 1]] for h in hits.tolist()]), kind="stable")
        own = np.minimum(np.diff(places, append=places[-1] + RUN), RUN)
        return np.bincount(self.item_at[places], own, len(self.ids)).astype(np.int64)


def _runs(codes: np.ndarray, size: int = RUN) -> np.ndarray:
    """Hashes of all windows of ``size`` words."""
    if len(codes) < size:
        return np.empty(0, np.uint64)
    n = len(codes) - size + 1
    hashed = np.zeros(n, np.uint64)
    for k in range(size):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n].astype(np.uint64)
        hashed ^= hashed >> np.uint64(29)
    return hashed


def index(rows: list[tuple]) -> Items:
    """The index of (id, text) rows. Items of fewer words than a common run hold none, so they are never found."""
    codes: dict[bytes, int] = {}
    texts = [np.array([codes.setdefault(w, len(codes) + 1) for w in words(text or "")], np.int64) for _, text in rows]
    hashed = [_runs(text) for text in texts]
    starts = np.cumsum([0, *[len(text) + RUN for text in texts]])
    every = np.concatenate([*hashed, np.empty(0, np.uint64)])
    places = np.concatenate([*[start + np.arange(len(own)) for start, own in zip(starts, hashed, strict=False)], np.empty(0, np.int64)])
    order = np.lexsort((places, every))
    runs, first = np.unique(every[order], return_index=True)
    return Items([i for i, _ in rows], codes, texts, np.array([len(t) for t in texts]), hashed, runs, np.append(first, len(every)), places[order].astype(np.int64),
                 np.repeat(np.arange(len(texts)), np.diff(starts)))


def _windows(codes: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and running hashes of all windows of ``size`` words that hold no marked word."""
    powers, inverse = powers_of(1 << int(len(codes)).bit_length())
    sums = np.r_[np.uint64(0), np.cumsum(mixed(codes.astype(np.uint64)) * powers[:len(codes)], dtype=np.uint64)]
    marked = np.r_[0, np.cumsum(~free)]
    at = np.flatnonzero(marked[size:] == marked[:len(marked) - size])
    return at, (sums[at + size] - sums[at]) * inverse[at]


def tile(item: np.ndarray, text: np.ndarray, least: int = RUN) -> int:
    """Words of ``item`` covered by greedy tiles of at least ``least`` words common with ``text``.

    Whoever shares a stretch of some length shares all shorter ones, so the
    longest length still to mark is found by halving. Each length is hashed in
    one pass over the words.
    """
    free, open_ = np.ones(len(item), bool), np.ones(len(text), bool)
    most = min(len(item), len(text))
    while most >= least:
        low, high = least - 1, most
        while low < high:
            size = (low + high + 1) // 2
            if np.isin(_windows(item, free, size)[1], _windows(text, open_, size)[1]).any():
                low = size
            else:
                high = size - 1
        if low < least:
            break
        places = defaultdict(list)
        for k, h in zip(*(x.tolist() for x in _windows(item, free, low)), strict=True):
            places[h].append(k)
        at, hashes = _windows(text, open_, low)
        shared = np.isin(hashes, np.fromiter(places, np.uint64, len(places)))
        for t, h in zip(at[shared].tolist(), hashes[shared].tolist(), strict=True):
            if open_[t:t + low].all():
                for k in places[h]:
                    if free[k:k + low].all() and (item[k:k + low] == text[t:t + low]).all():
                        free[k:k + low] = open_[t:t + low] = False
                        break
        most = low - 1
    return int((~free).sum())


def _within(starts: np.ndarray | list[int], size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run that begins at one of the places."""
    inside = np.zeros(size, bool)
    for k in range(RUN):
        inside[np.asarray(starts, np.int64) + k] = True
    return inside


def leaks(text: str, items: Items, cover: float) -> list[tuple]:
    """(id, common words, words) of the items that a text covers to at least ``cover``."""
    own = words(text)
    codes = np.fromiter((items.codes.get(w, 0) for w in own), np.int64, len(own))
    known = np.flatnonzero(codes)
    if len(known) < RUN:
        return []
    runs = _runs(codes)
    at = np.searchsorted(items.runs, runs)
    at[at == len(items.runs)] = 0
    hits = np.flatnonzero(items.runs[at] == runs) if len(items.runs) else np.empty(0, np.int64)
    # Tiles lie in shared runs, so they never cover more of an item than those do.
    most = items.covered(np.unique(at[hits]))
    found = []
    for k in np.flatnonzero((most > 0) & (most >= cover * items.sizes)).tolist():
        item = items.texts[k]
        places = hits[np.isin(runs[hits], items.hashed[k])]
        inside = _within(places, len(codes))
        near = np.where(inside, codes, 0)
        cut = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8)))
        stretches = [np.r_[near[a:b], 0] for a, b in zip(cut[::2], cut[1::2], strict=True)]
        covered = tile(item, np.concatenate(stretches))
        if covered >= cover * len(item):
            found.append((items.ids[k], covered, len(item)))
    return found


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[Items]:
    """The items in blocks of a bounded size, each small enough to send to every task."""
    own = items.select(F.col(f"`{item_id}`").alias("id"), F.col(f"`{text}`").alias("text")).where("text is not null").distinct()
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // BLOCK_BYTES
    for k in range(n):
        yield index([tuple(r) for r in own.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k).collect()])


def matches(docs: DataFrame, items: DataFrame, text: str = "text", carry: list[str] | None = None,
            item_id: str = "item_id", item_text: str = "text", cover: float = 0.8) -> DataFrame:
    """Every document and benchmark item of which it holds at least ``cover`` of the words.

    Columns are ``row`` (the carried columns, all by default), ``item_id``,
    ``n_common`` and ``n_words`` (of the item). Documents go by every block of
    items in turn, without a shuffle. Null texts match nothing, nor do items of
    fewer than five words. Repeated items count once, repeated documents again.
    """
    body = docs.select(whole_row(docs, carry).alias("row"), F.col(f"`{text}`").alias("text")).where("text is not null")
    kind = items.schema[item_id].dataType.simpleString()
    schema = with_fields(body, ["row"], f"item_id {kind}, n_common bigint, n_words bigint")
    found = None
    for block in _blocks(items, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(k, *hit) for k, t in enumerate(batch.column("text")) for hit in leaks(t.as_py(), shared.value, cover)]
                if hits:
                    at, ids, common, size = zip(*hits, strict=True)
                    rows = batch.column("row").take(pa.array(at))
                    yield pa.record_batch([rows, pa.array(ids), pa.array(common, pa.int64()), pa.array(size, pa.int64())],
                                          ["row", "item_id", "n_common", "n_words"])

        own = body.mapInArrow(scan, schema)
        found = own if found is None else found.unionByName(own)
    return found


def clean(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
          cover: float = 0.8) -> DataFrame:
    """The documents that leak no benchmark item, as they were."""
    for block in _blocks(items, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep_clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([t.as_py() is None or not leaks(t.as_py(), shared.value, cover)
                                             for t in batch.column(text)], pa.bool_()))

        docs = docs.mapInArrow(keep_clean, docs.schema)
    return docs
