"""Tokens, packing, near duplicates, personal data and benchmark leaks against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import time
import zlib

import numpy as np
import pytest

import corpus_pipeline
from roadpulse.llm import decontamination, packing, pii, queries, tokens
from tests.llm import plain


@pytest.fixture(scope="module")
def ids():
    encode = tokens.tokenizer(queries.tokenizer_file())
    return lambda text: encode.encode(text or "", add_special_tokens=False).ids


def test_huge_texts_are_spliced_exactly(ids):
    encode = tokens.tokenizer(queries.tokenizer_file())
    rng = random.Random(3)
    parts = ["word", " the", "  ", "\n", "\n\n", "'ll", " 12", "é", "!?", "<|endoftext|>", "\t", "\U0001F600", "aaaa" * 20]
    for size in (40, 200, 1000, 3000):
        text = "".join(rng.choice(parts) for _ in range(size))
        for chunk, overlap in ((100, 40), (257, 64), (1000, 50)):
            assert tokens.count_spliced(encode, text, chunk, overlap) == len(ids(text))
    assert tokens.count_spliced(encode, "x" * 5000, 300, 50) == len(ids("x" * 5000))


def exact_chances(labels, votes, keys):
    """Label probabilities of each node, summed over every labelling of all nodes."""
    size, last, ties = votes.shape[1], {}, [(k, k + 1, pii.CHAIN) for k in range(len(labels) - 1)]
    for k, key in enumerate(keys):
        if key in last:
            ties.append((last[key], k, pii.SKIP))
        last[key] = k
    total = np.zeros(votes.shape)
    for own in itertools.product(range(size), repeat=len(labels)):
        if all(known < 0 or known + 1 == label for known, label in zip(labels, own, strict=True)):
            free = [k for k, known in enumerate(labels) if known < 0]
            weight = np.exp(sum(votes[k, own[k]] for k in free) + sum(w for a, b, w in ties if own[a] == own[b]))
            total[range(len(own)), own] += weight
    return total / total.sum(axis=1, keepdims=True)


def test_message_passing_equals_summing_over_all_labellings():
    pick = np.random.default_rng(3)
    same = sure = 0
    for _ in range(60):
        labels = [int(k) if pick.random() < 0.4 else -1 for k in pick.integers(0, 4, 5)]
        votes = np.log(pick.dirichlet(np.ones(5), 5))
        assert np.allclose(pii.infer(labels, votes, list("abcde")), exact_chances(labels, votes, "abcde"), atol=1e-3)
        keys = list(pick.choice(list("abc"), 5))
        exact, found = exact_chances(labels, votes, keys), pii.infer(labels, votes, keys)
        clear = exact.max(axis=1) > 0.8
        sure += clear.sum()
        same += (exact.argmax(axis=1) == found.argmax(axis=1))[clear].sum()
    assert sure > 100 and same / sure > 0.97


def test_greedy_tiles():
    pick = random.Random(7)
    for _ in range(300):
        item, text = ([pick.randint(1, pick.randint(1, 6)) for _ in range(pick.randint(0, n))] for n in (30, 40))
        assert decontamination.tile(np.array(item, np.int64), np.array(text, np.int64)) == plain.tiled(item, text)
