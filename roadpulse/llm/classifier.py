"""A quality classifier that can be read: an additive model with pairwise interactions.

Every measure of a text has a lookup table from its bin to a number, and so
have a few pairs of measures. A document's score is the sum of the numbers in
its bins. The tables are learned by boosting: in each cycle every measure in
turn gets a shallow tree, fitted to what all tables together still miss, and the tree's
leaves are added to its table. Then the pairs that explain most of what is
left get tables in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.shingles import BLANK, runs, word_hashes
from roadpulse.llm.tables import keep, whole_row, with_fields

MEASURES = ("words", "word_length", "distinct_words", "top_word", "stutter", "repeated_phrases", "line_words", "distinct_lines",
            "capitals", "digits", "symbols", "brackets", "stops", "exclamations", "blanks", "beyond_ascii")
LINE_END = np.arange(256) == 10
KINDS = [np.array([chr(b) in chars for b in range(256)]) for chars in (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#$%&*|^~=+@\\_", "<>[]{}()/", ".,;:", "!?")]


def measure(text: str) -> list[float]:
    """The ``MEASURES`` of a whole text: its size, and shares of its words, lines or bytes."""
    raw = text.encode("utf-8", "surrogatepass")
    words, lines = word_hashes(raw), word_hashes(raw, LINE_END)
    n, bytes_ = max(1, len(words)), np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, blank = max(1, len(raw)), int(bytes_[BLANK].sum())
    _, often = np.unique(words, return_counts=True)
    phrases = runs(words, 3)
    capitals, digits, symbols, brackets, stops, exclamations = (int(bytes_[kind].sum()) / size for kind in KINDS)
    return [len(words), (len(raw) - blank) / n, len(often) / n, int(often.max(initial=0)) / n, int((words[1:] == words[:-1]).sum()) / n,
            1 - len(np.unique(phrases)) / max(1, len(phrases)), n / max(1, len(lines)), len(np.unique(lines)) / max(1, len(lines)),
            capitals, digits, symbols, brackets, stops, exclamations, blank / size, int(bytes_[192:].sum()) / size]


@dataclass
class Model:
    """Bin edges of every measure, and the lookup tables of measures and of pairs."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, measured: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x, "right") for e, x in zip(self.edges, measured.T, strict=True)]

    def score(self, measured: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of measures."""
        bins = self.bins(measured)
        total = np.full(len(measured), self.base)
        for table, own in zip(self.tables, bins, strict=True):
            total += table[own]
        for i, j, table in self.pairs:
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _gain(miss: np.ndarray, weight: np.ndarray, calm: float) -> np.ndarray:
    return miss * miss / (weight + calm)


def _tree(miss: np.ndarray, weight: np.ndarray, depth: int, calm: float) -> np.ndarray:
    """The leaf value of each bin, by cutting the bins where the two sides gain most."""
    if depth and len(miss) > 1:
        left, heavy = np.cumsum(miss)[:-1], np.cumsum(weight)[:-1]
        gains = _gain(left, heavy, calm) + _gain(miss.sum() - left, weight.sum() - heavy, calm)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(miss.sum(), weight.sum(), calm) + 1e-9:
            return np.concatenate([_tree(miss[s], weight[s], depth - 1, calm) for s in (slice(cut), slice(cut, None))])
    return np.full(len(miss), miss.sum() / (weight.sum() + calm))


def _cross(miss: np.ndarray, weight: np.ndarray, calm: float) -> tuple[float, np.ndarray]:
    """The gain and the leaf values of the best tree that cuts both measures of a pair once."""
    parts = []
    for table in (miss, weight):
        low = table.cumsum(axis=0).cumsum(axis=1)
        top, side, every = low[:-1, -1:], low[-1:, :-1], low[-1, -1]
        low = low[:-1, :-1]
        parts.append((low, top - low, side - low, every - top - side + low))
    if not parts[0][0].size:
        return 0.0, np.zeros_like(miss)
    gains = sum(_gain(m, w, calm) for m, w in zip(*parts, strict=True))
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    leaves = [m[i, j] / (w[i, j] + calm) for m, w in zip(*parts, strict=True)]
    table = np.empty_like(miss)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = leaves
    return float(gains[i, j] - _gain(miss.sum(), weight.sum(), calm)), table


def fit(measured: np.ndarray, label: np.ndarray, cycles: int = 150, rate: float = 0.1, depth: int = 2, pairs: int = 6,
        bins: int = 32, calm: float = 5.0) -> Model:
    """An additive model of 0/1 labels. Without both labels it gives their share for every text, or one half without any."""
    model = Model([np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.empty(0) for x in measured.T])
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    share = (label.sum() + 0.5) / (len(label) + 1)
    model.base = float(np.log(share / (1 - share)))
    if len(np.unique(label)) < 2:
        return model
    own = model.bins(measured)
    total = np.full(len(label), model.base)

    def left(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """What the scores miss of the labels in each bin, and how far they can still move."""
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(at, label - chance, size), np.bincount(at, chance * (1 - chance), size)

    for _ in range(cycles):
        for at, table in zip(own, model.tables, strict=True):
            step = rate * _tree(*left(at, len(table)), depth, calm)
            table += step
            total += step[at]
    crossed = []
    for i, j in combinations(range(len(own)), 2):
        shape = len(model.tables[i]), len(model.tables[j])
        at = own[i] * shape[1] + own[j]
        gain, _ = _cross(*(x.reshape(shape) for x in left(at, shape[0] * shape[1])), calm)
        crossed.append((gain, i, j, at, shape))
    crossed = sorted(crossed, key=lambda c: (-c[0], c[1:3]))[:pairs]
    model.pairs = [(i, j, np.zeros(shape)) for _, i, j, _, shape in crossed]
    for _ in range(cycles):
        for (_, _, table), (*_, at, shape) in zip(model.pairs, crossed, strict=True):
            _, leaves = _cross(*(x.reshape(shape) for x in left(at, table.size)), calm)
            table += rate * leaves
            total += rate * leaves.ravel()[at]
    return model


def classify(docs: DataFrame, labels: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id",
             carry: list[str] | None = None, most: int = 200_000) -> DataFrame:
    """The chance that each document is of good quality, one row for each input row.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1, others are no labels). Only documents outside
    ``held_out`` (a condition on ``docs``) are learned from, and of those at
    most ``most``, picked by a hash of the id. A score depends on the text alone. Columns: ``row`` (the carried
    columns, all by default), ``held_out`` and ``score``.

    Null and empty texts count as texts without words and get a score too.
    Repeated rows get equal scores; texts of any length are measured whole.
    """
    body = docs.select(whole_row(docs, carry).alias("row"), F.col(f"`{doc_id}`").alias("id"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(t.as_py()) for t in batch.column("text")]
            yield pa.record_batch([*[batch.column(c) for c in ("row", "id", "held_out")], pa.array(found, pa.list_(pa.float64()))],
                                  ["row", "id", "held_out", "measures"])

    rows = keep(body.mapInArrow(measured, with_fields(body, ["row", "id", "held_out"], "measures array<double>")), "text-measures")
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("id")).agg(F.min("quality").alias("label"))
    sample = (rows.where("not held_out").select("id", "measures").join(known, "id")
              .orderBy(F.xxhash64("id"), "id", "measures").limit(most).toPandas())
    model = fit(np.array(sample["measures"].tolist()).reshape(-1, len(MEASURES)), sample["label"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("measures").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))
            yield pa.record_batch([batch.column("row"), batch.column("held_out"), pa.array(model.score(own))], ["row", "held_out", "score"])

    return rows.mapInArrow(score, with_fields(rows, ["row", "held_out"], "score double"))
