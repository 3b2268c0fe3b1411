"""Personal data: exact patterns, and a skip-chain conditional random field for the mentions they miss.

A number written once as ``+49 30 1234567`` often returns without its prefix,
or with a typing error. The field's nodes are a document's patterned spans and
its other long numbers and broken addresses. Their form votes for a label;
distant mentions that end in the same digits, or share an address's first
part, have a common potential that favours equal labels, and so have direct
neighbours. Loopy message passing settles the labels of each document.
Patterned spans keep theirs. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import keep, whole_row, with_fields

#: Label 0 is none; the others in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
ADDRESS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Other mentions worth a node: long numbers with loose separators, and addresses without a full domain.
LOOSE = re.compile(r"[0-9](?:[ ()./-]{0,2}[0-9]){6,}|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+")
SPANS = "array<struct<kind:int,start:int,stop:int>>"
#: Log potentials of equal labels: distant mentions of the same thing, and direct neighbours.
SKIP, CHAIN = 5.0, 0.1
ROUNDS = 12


def _luhn(digits: str) -> bool:
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def patterned(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the leftmost non-overlapping matches of each kind, in order.

    An address is read from its ``@``: what precedes it holds no other ``@``,
    so each stretch of text is looked at once however long it is.
    """
    found = []
    done = 0
    for m in DOMAIN.finditer(text):
        first = max(done, text.rfind("@", done, m.start()) + 1)
        start = first + len(text[first:m.start()].rstrip(ADDRESS))
        if start < m.start():
            found.append((0, start, m.end()))
            done = m.end()
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append((2, m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((3, m.start(), m.end()))
    return found


def _form(mention: str) -> str:
    """The form of a mention, one of a few dozen: digits in all and in its first group, or an address."""
    if "@" in mention:
        return "address"
    return f"{min(len(_digits(mention)), 20)}:{'.' in mention:d}"


def _nodes(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]], list[str], list[str]]:
    """Patterned spans, then all nodes in text order with their form and the key of the thing they mention.

    A text without other mentions has nothing to settle, so it has no nodes, and the forms are those of its patterned spans.
    """
    base = patterned(text)
    taken = sorted((a, b) for _, a, b in base)
    loose, k = [], 0
    for m in LOOSE.finditer(text):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if k == len(taken) or taken[k][0] >= m.end():
            loose.append((-1, m.start(), m.end()))
    nodes = sorted([*base, *loose], key=lambda s: (s[1], s[2], s[0])) if loose else []
    mentions = [text[a:b] for _, a, b in nodes or base]
    keys = [x.partition("@")[0].lower() if "@" in x else _digits(x)[-7:] for x in mentions] if nodes else []
    return base, nodes, [_form(x) for x in mentions], keys


def infer(labels: list[int], votes: np.ndarray, keys: list[str]) -> np.ndarray:
    """Label probabilities of each node by loopy message passing.

    ``labels`` are known kinds or -1, ``votes`` the log potentials of each
    node's form (none, then the kinds). Each mention is tied to the previous
    one of the same key, so a thing mentioned n times adds n - 1 edges.
    """
    own = votes.copy()
    for k, label in enumerate(labels):
        if label >= 0:
            own[k] = -50.0
            own[k, label + 1] = 0.0
    last: dict[str, int] = {}
    edges = [(k, k + 1, CHAIN) for k in range(len(labels) - 1)]
    for k, key in enumerate(keys):
        if key in last:
            edges.append((last[key], k, SKIP))
        last[key] = k
    if edges:
        a, b, weight = (np.array(x) for x in zip(*edges, strict=True))
        source, target, tie = np.r_[a, b], np.r_[b, a], np.exp(np.r_[weight, weight])[:, None]
        back = np.r_[len(a):2 * len(a), 0:len(a)]
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = belief[source] - messages[back]
            sent = np.exp(sent - sent.max(axis=1, keepdims=True))
            passed = np.log(sent.sum(axis=1, keepdims=True) + (tie - 1) * sent)
            messages = 0.5 * messages + 0.5 * (passed - passed.max(axis=1, keepdims=True))
        np.add.at(own, target, messages)
    own = np.exp(own - own.max(axis=1, keepdims=True))
    return own / own.sum(axis=1, keepdims=True)


def _votes(scanned: DataFrame, unsure: float = 0.7, prior: float = 1.0) -> dict[str, list[float]]:
    """Log chance of no label and of each kind by form.

    The kinds share what ``unsure`` leaves, as they share the patterned spans
    of the form, so a form alone never makes a mention personal. There are a
    few dozen forms, whatever the input.
    """
    kinds = F.when(F.size("nodes") > 0, F.col("nodes.kind")).otherwise(F.col("found.kind"))
    counts = scanned.select(F.explode(F.arrays_zip(kinds.alias("kind"), "forms")).alias("n")).groupBy("n.forms", "n.kind").count()
    table: dict[str, list[float]] = {}
    for form, kind, n in counts.collect():
        own = table.setdefault(form, [prior] * len(KINDS))
        if kind >= 0:
            own[kind] += n
    return {form: np.log([unsure, *((1 - unsure) * np.array(own) / sum(own))]).tolist() for form, own in table.items()}


def find(docs: DataFrame, text: str = "text", carry: list[str] | None = None, sure: float = 0.9) -> DataFrame:
    """Personal data in every whole text, one row for each input row.

    ``found`` are the patterned spans, ``spans`` those and what the field adds
    with a probability of ``sure``, both as (kind, start, stop) by kind and
    start. The forms' votes are counted over all documents. ``row`` holds the
    carried columns (all by default). A null or empty text has no spans.
    """
    body = docs.select(whole_row(docs, carry).alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))
    as_spans = lambda lists: pa.array([[dict(zip(("kind", "start", "stop"), s, strict=True)) for s in x] for x in lists], span)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hint = re.compile("[0-9@]")
        for batch in batches:
            texts = (t.as_py() for t in batch.column("text"))
            found = [_nodes(t) if hint.search(t) else ([], [], [], []) for t in texts]
            base, nodes, forms, keys = zip(*found, strict=True) if found else ((), (), (), ())
            yield pa.record_batch(
                [batch.column("row"), as_spans(base), as_spans(nodes), pa.array(forms, pa.list_(pa.string())),
                 pa.array(keys, pa.list_(pa.string()))], ["row", "found", "nodes", "forms", "keys"])

    scanned = keep(body.mapInArrow(scan, with_fields(
        body, ["row"], f"found {SPANS}, nodes {SPANS}, forms array<string>, keys array<string>")), "mentions")
    votes = _votes(scanned)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for base, nodes, forms, keys in zip(*[batch.column(c).to_pylist() for c in ("found", "nodes", "forms", "keys")],
                                                strict=True):
                own = [(s["kind"], s["start"], s["stop"]) for s in base]
                if nodes:
                    chance = infer([s["kind"] for s in nodes], np.array([votes[f] for f in forms]), keys)
                    own += [(int(p[1:].argmax()), s["start"], s["stop"]) for s, p in zip(nodes, chance, strict=True)
                            if s["kind"] < 0 and p[1:].max() >= sure]
                spans.append(sorted(own))
            yield pa.record_batch([batch.column("row"), batch.column("found"), as_spans(spans)], ["row", "found", "spans"])

    return scanned.mapInArrow(settle, with_fields(scanned, ["row", "found"], f"spans {SPANS}"))
