"""How the filters of a corpus interact: what each removes in every order of applying them.

Spark counts, for each part of the corpus, the documents of every combination
of passed and failed filters. These counts are a tensor with one axis of two
places for each filter. What a filter removes after others is a contraction of
that tensor: an earlier filter's axis selects those that pass, the filter's own
those that fail, and a later one's all. So all orders are compared from one
pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import keep

BLANK = r"[ \x09-\x0D]+"
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
#: Parts of the corpus contracted at once.
PARTS = 64
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> dict[str, Column]:
    """Which filters on its own text a document fails: short, repetitive, shouting or full of symbols."""
    words = F.array_remove(F.split(text, BLANK), "")
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals.cast("bigint") > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}


def contract(counts: np.ndarray, names: str) -> tuple[list[str], list[int], np.ndarray]:
    """Orders, steps and results of all orders of the filters, for each part.

    ``counts`` has axes for the part, for what is counted (all, good, toxic)
    and for each filter (passed, failed). The result has axes for the part, the order
    and step, and ``COUNTS``.
    """
    n = len(names)
    orders = list(permutations(range(n)))
    steps = [(order, k) for order in orders for k in range(n)]

    def select(before: tuple, own: tuple, after: tuple) -> np.ndarray:
        """Of all documents, those that each step's selections leave."""
        chosen = np.empty((n, len(steps), 2), np.int64)
        for s, (order, k) in enumerate(steps):
            for at, axis in enumerate(order):
                chosen[axis, s] = before if at < k else own if at == k else after
        axes = [x for f in range(n) for x in (chosen[f], [2 + n, 2 + f])]
        return np.einsum(counts, [0, 1, *range(2, 2 + n)], *axes, [0, 2 + n, 1], optimize="greedy")

    removed, failing = select(PASS, FAIL, ALL), select(ALL, FAIL, ALL)
    own = np.array([order[k] for order, k in steps])
    of_filter = np.stack([removed[:, own == f, 0].sum(axis=1) for f in range(n)], axis=1)
    found = np.stack([select(PASS, PASS, ALL)[:, :, 0], removed[:, :, 0], failing[:, :, 0] - removed[:, :, 0],
                      select(PASS, FAIL, PASS)[:, :, 0], removed[:, :, 1], removed[:, :, 2], of_filter[:, own]], axis=2)
    return ["".join(names[f] for f in order) for order, _ in steps], [k + 1 for _, k in steps], found


def audit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", part: str = "source") -> DataFrame:
    """What every filter removes at every step of every order, for each part of the corpus.

    The filters are A (under 200 words), B (under half of the words distinct),
    C (over two percent capitals), D (symbols) and E (a copy of a document with
    a smaller id, wherever that is). Columns: ``part``, ``filter_order``,
    ``step`` and as numbers of documents ``kept`` after the step, ``removed``
    by its filter, ``redundant`` (failing it, but removed earlier),
    ``unique_fails`` (failing no other), ``good_lost`` and ``toxic_lost`` (of
    those removed, by label) and ``shapley`` (what the filter removes, summed over all orders).

    A null text counts as empty and a null part as the empty string. A row
    without an id is no copy and has no labels. Rows that repeat an id each count, and
    of repeated labels one that says good or toxic is enough. A text of any
    length is judged whole. An empty table gives no rows.
    """
    body = docs.select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    failed = text_failures(F.col("text"))
    facts = keep(body.select("id", "part", F.sha2("text", 256).alias("digest"), sum(
        F.when(x, 1 << k).otherwise(0) for k, x in enumerate(failed.values())).alias("failed")), "filter-facts")
    # One row for each text, by id: so many copies of one text are never dealt to one task.
    first = facts.where("id is not null").groupBy("digest").agg(F.min("id").alias("id")).withColumn("copy", F.lit(0))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                                            F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copy = F.coalesce("copy", F.col("id").isNotNull().cast("int"))
    names, size = "".join(failed) + "E", 1 << len(failed) + 1
    counted = (facts.join(first, ["id", "digest"], "left").join(known, "id", "left")
               .groupBy("part", (F.col("failed") + copy * (1 << len(failed))).alias("failed"))
               .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                    F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, PARTS) for b in batches for k in range(0, b.num_rows, PARTS)):
            counts = np.zeros((batch.num_rows, 3, size), np.int64)
            for k, cells in enumerate(batch.column("cells").to_pylist()):
                for cell in cells:
                    counts[k, :, cell["failed"]] = cell["n"], cell["good"], cell["toxic"]
            # The first filter has the lowest bit, which is the last axis.
            tensor = counts.reshape(-1, 3, *[2] * len(names)).transpose(0, 1, *range(len(names) + 1, 1, -1))
            orders, steps, found = contract(tensor, names)
            at = np.repeat(np.arange(batch.num_rows), len(steps))
            yield pa.record_batch(
                [batch.column("part").take(pa.array(at)), pa.array(orders * batch.num_rows),
                 pa.array(steps * batch.num_rows, pa.int32()), *[pa.array(found[:, :, c].ravel()) for c in range(len(COUNTS))]],
                ["part", "filter_order", "step", *COUNTS])

    return parts.mapInArrow(compare, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COUNTS))
