"""The quality classifier, the filter audit and whitening, against plain Python or held-out accuracy."""

from __future__ import annotations

import os
import random
import re
from itertools import permutations

import numpy as np
import pytest

from roadpulse.llm import classifier, queries, whitening


def folder(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


# Whitening ---------------------------------------------------------------------------

def whitened(spark, rows, **settings):
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, n string, component string")
    return table, whitening.whiten(table, **settings)


def test_components_equal_those_of_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    own = (rng.normal(size=(300, 7)) * [9, 5, 3, 1, 1, 0.5, 0.1]) @ rng.normal(size=(7, 7)) + 3
    rows = [(k, v.tolist(), "theirs", "theirs") for k, v in enumerate([*own, *own[:40], *[own[0]] * 100])]
    table, result = whitened(spark, rows)
    found = {(r["row"]["vec_id"], r["component"]): r for r in result.collect()}
    assert len(found) == 4 * len(rows)
    grid = np.floor(256 * np.array([r["embedding"] for r in table.orderBy("vec_id").collect()])).astype(np.int64)
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    for c in range(1, 5):
        value, axis = values[-c], axes[:, -c]
        got = np.array([found[k, c]["whitened"] for k in range(len(rows))])
        expected = (grid - sums / n) @ axis / np.sqrt(value)
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-9
        assert abs(found[0, c]["explained"] - value / values.sum()) < 1e-9 and found[0, c]["identity_error"] < 1e-9
    assert all(found[k, 1]["deviation"] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(grid[k], sums, strict=True))
               for k in range(len(rows)))


def test_odd_vectors(spark):
    good = [(k, [float(k), float(k * k % 7)], None, None) for k in range(9)]
    odd = [(20, None, None, None), (21, [], None, None), (22, [1.0, None], None, None), (23, [1.0, float("nan")], None, None),
           (24, [float("-inf"), 1.0], None, None), (25, [1.0, 2.0, 3.0], None, None), (None, [1.0, 1.0], None, None)]
    _, result = whitened(spark, good + odd)
    rows = result.collect()
    assert {r["row"]["vec_id"] for r in rows} == {*range(9), None} and {r["component"] for r in rows} == {1, 2}
    assert all(whitened(spark, own)[1].count() == 0 for own in (good[:1] * 5, odd[:4], []))
    far = whitened(spark, [*good, (30, [3e38, -3e38], None, None)])[1].collect()
    assert max(r["deviation"] for r in far) > 2 ** 63 and all(np.isfinite(r["whitened"]) for r in far)


def test_factor_and_rotations_give_small_eigenvalues_too():
    rng = np.random.default_rng(4)
    axes, _ = np.linalg.qr(rng.normal(size=(9, 9)))
    spread = 10.0 ** -np.arange(9)
    values, found = whitening.components((axes * spread) @ axes.T)
    assert np.abs(values / spread - 1).max() < 1e-6 and np.abs(np.abs((found * axes).sum(axis=0)) - 1).max() < 1e-9
    values, found = whitening.components(np.ones((3, 3)))  # of rank one
    assert values.tolist() == pytest.approx([3]) and found.shape == (3, 1)


# Filter audit ------------------------------------------------------------------------

def audited(rows, labels):
    """The audit one document and one order at a time."""
    def fails(k):
        text = rows[k][1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any((t or "") == text and i is not None and rows[k][0] is not None and i < rows[k][0] for i, t, _ in rows)}

    failed = [fails(k) for k in range(len(rows))]
    found, removed_by = {}, {}
    for part in {p or "" for *_, p in rows}:
        for order in permutations("ABCDE"):
            left = [k for k in range(len(rows)) if (rows[k][2] or "") == part]
            every = left
            for step, f in enumerate(order, 1):
                gone = [k for k in left if failed[k][f]]
                left = [k for k in left if not failed[k][f]]
                label = [labels.get(rows[k][0], (0, 0)) for k in gone]
                found[part, "".join(order), step] = (
                    len(left), len(gone), sum(failed[k][f] for k in every) - len(gone),
                    sum(failed[k][f] and sum(failed[k].values()) == 1 for k in every),
                    sum(q == 1 for q, _ in label), sum(t == 1 for _, t in label))
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
    return {key: (*row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def test_audit_of_the_sample_documents_adds_up(spark):
    docs = spark.read.parquet(f"{folder()}/documents.parquet")
    rows = queries.filter_interactions(spark, folder())
    sizes = {r["source"] or "": r["count"] for r in docs.groupBy("source").count().collect()}
    first = rows.where("step = 1").selectExpr("part", "kept + removed + redundant AS n").distinct().collect()
    assert {r["part"]: r["n"] for r in first} == sizes and rows.count() == 600 * len(sizes)


# Quality classifier ------------------------------------------------------------------

def test_held_out_documents_are_told_apart(spark):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder('sf0.1')}/labels.parquet").collect()}
    held = [(r["predicted"], labels[r["doc_id"]]) for r in queries.quality_scores(spark, folder("sf0.1")).collect()
            if r["held_out"] and r["doc_id"] in labels]
    assert len(held) > 500
    for label, least in ((0, 0.9), (1, 0.98)):
        assert sum(p == label for p, q in held if q == label) >= least * sum(q == label for _, q in held)


def test_pairs_learn_what_single_measures_cannot():
    rng = np.random.default_rng(1)
    own = rng.uniform(size=(4000, 3))
    label = ((own[:, 0] > 0.5) ^ (own[:, 1] > 0.5)).astype(float)
    train, rest = slice(3000), slice(3000, None)
    model = classifier.fit(own[train], label[train])
    assert ((model.score(own[rest]) > 0.5) == label[rest]).mean() > 0.95
    alone = classifier.fit(own[train], label[train], pairs=0)
    assert ((alone.score(own[rest]) > 0.5) == label[rest]).mean() < 0.7
