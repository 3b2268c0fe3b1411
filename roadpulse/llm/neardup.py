"""Near duplicates by a multi-index Hamming join of MinHash signatures.

A signature has 16 bits for each of its hash functions and is cut into chunks.
If two signatures differ in fewer than twice as many places as there are
chunks, some chunk has at most one difference (pigeonhole), so both texts
share one of the keys that leave out one place of a chunk. Every pair within
that distance therefore meets under a key, and at the similarities that count
nearly no pair lies beyond it: 25 of 65 places, where 0.85 expects ten and 0.8
expects thirteen.

Texts that meet under a key can still be unrelated, so their signatures are
compared next. Under each key all are compared with the first one, and only
those that this leaves apart with all others. Texts linked in this way, directly
or through others, are a family, in which every link is confirmed on the full
shingle sets. There, too, a large family is compared in blocks with one text
of its own, and only texts that this leaves apart are compared with all. So the
work grows with a group's size, not with its square, and yet no link between
two groups is missed. Texts with equal sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.graph import components
from roadpulse.llm.shingles import mixed, shingle_set, signature
from roadpulse.llm.tables import keep, whole_row, with_fields

CHUNKS, PLACES = 13, 5
MULTIPLIERS = np.random.default_rng(20).integers(0, 1 << 32, CHUNKS * PLACES, dtype=np.uint32) | np.uint32(1)
#: Places in which the signatures of two texts may differ for their sets to be compared.
#: Pairs beyond the guaranteed distance that meet under a key count too.
NEAR = 30
#: Texts signed before they are handed on, so that few are held at once.
SIGNED = 512
#: Texts, and signatures, compared at once.
BLOCK, SIGNED_BLOCK = 512, 4096


def keys(signed: np.ndarray) -> np.ndarray:
    """All keys of a signature: for each chunk, each way to leave one place out."""
    parts = signed.reshape(CHUNKS, PLACES).astype(np.uint64)
    found = np.empty((CHUNKS, PLACES), np.uint64)
    for out in range(PLACES):
        key = np.zeros(CHUNKS, np.uint64)
        for k in range(PLACES):
            if k != out:
                key = (key << np.uint64(16)) | parts[:, k]
        found[:, out] = mixed(key) + np.arange(CHUNKS, dtype=np.uint64) * np.uint64(PLACES) + np.uint64(out)
    return mixed(found.ravel())


def _sign(docs: DataFrame, text: str, carry: list[str] | None) -> DataFrame:
    """Set size, digest of the set, signature and its keys of every document, with its text."""
    body = docs.select(whole_row(docs, carry).alias("row"), F.col(f"`{text}`").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, SIGNED) for b in batches for k in range(0, b.num_rows, SIGNED)):
            sizes, digests, found, signed = [], [], [], []
            for text in batch.column("text"):
                own = shingle_set(text.as_py() or "")
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                signed.append(signature(own, MULTIPLIERS) if len(own) else None)
                found.append(keys(signed[-1]).view(np.int64) if len(own) else None)
            yield pa.record_batch(
                [batch.column("row"), batch.column("text"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(found, pa.list_(pa.int64())), pa.array([s if s is None else s.tobytes() for s in signed], pa.binary())],
                ["row", "text", "n_shingles", "digest", "keys", "signature"])

    return body.mapInArrow(sign, with_fields(body, ["row", "text"], "n_shingles bigint, digest binary, keys array<bigint>, "
                                                "signature binary"))


def _forest(linked: np.ndarray, ids: np.ndarray) -> pa.Table:
    """A spanning forest of the links in a square table of them."""
    a, b, left = [], [], np.ones(len(ids), bool)
    for first in range(len(ids)):
        if left[first]:
            left[first] = False
            edge = np.array([first])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & left)
                left[edge] = False
                a += [int(ids[first])] * len(edge)
                b += ids[edge].tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _similar(texts: pa.ChunkedArray, percent: int) -> np.ndarray:
    """Which of the texts are similar to which, by their full shingle sets."""
    sets = [shingle_set(t.as_py()) for t in texts]
    sizes = np.array([len(s) for s in sets])
    codes, counts = np.unique(np.concatenate(sets), return_counts=True)
    codes = codes[counts > 1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for k in range(0, len(codes), 4096):
        part = codes[k:k + 4096]
        holds = np.zeros((len(sets), len(part)), np.float32)
        for row, own in zip(holds, sets, strict=True):
            own = own[np.searchsorted(own, part[0]):np.searchsorted(own, part[-1], "right")]
            at = np.searchsorted(part, own)
            row[at[part[at] == own]] = 1
        common += holds @ holds.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _places(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, CHUNKS * PLACES)


def _distance(a: pa.Array, b: pa.Array) -> pa.Array:
    """In how many places the signatures of each pair differ."""
    return pa.array((_places(a) != _places(b)).sum(axis=1), pa.int32())


def _near_all(table: pa.Table) -> pa.Table:
    """A spanning forest of the links between the open signatures and all others near them."""
    signed, linked = _places(table.column("signature")), np.zeros((len(table), len(table)), bool)
    for k in np.flatnonzero(table.column("open").to_numpy()):
        linked[k] = linked[:, k] = (signed != signed[k]).sum(axis=1) <= NEAR
    return _forest(linked, table.column("id").to_numpy())


def _with_all(rows: DataFrame, group: str, block: int) -> DataFrame:
    """Deals the ``open`` rows of each group to blocks ``i``, and all of its rows to blocks ``j``, so that each pair of blocks meets.

    Rows that are not open come once for each ``i``. Groups without open rows, or of one row, are left out.
    """
    sizes = rows.groupBy(group).agg(F.count_if("open").alias("opens"), F.count("*").alias("every")).where(
        "opens > 0 AND every > 1")
    blocks = lambda n: F.ceil(F.col(n) / block)
    dealt = lambda n: F.pmod(F.xxhash64("id"), blocks(n))
    each = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    every = rows.join(sizes, group)
    opened = every.where("open").withColumn("i", dealt("opens")).withColumn("j", each("every"))
    others = every.withColumn("j", dealt("every")).withColumn("i", each("opens")).withColumn(
        "open", F.col("open") & (F.col("i") == dealt("opens")))
    # An open row that is also among its block's others comes once.
    return opened.where(F.col("j") != dealt("every")).unionByName(others).drop("opens", "every")


def _families(signed: DataFrame, firsts: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all texts that are linked by near signatures."""
    # The joins below have a large side at any size, so they always sort and merge instead of changing with the input.
    ids = firsts.select(F.col("first").alias("id")).hint("merge")
    own = signed.select("id", "signature", "keys").join(ids, "id", "left_semi")
    keyed = own.select("id", F.explode("keys").alias("key"))
    met = keep(keyed.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").select("key", "b"),
               "shared-keys")
    pairs = keep(keyed.join(met.hint("merge"), "key"), "met")
    signatures = own.select("id", "signature").hint("merge")
    checked = keep(pairs.where("id <> b").select("id", "b").distinct().join(signatures, "id").join(
        signatures.select(F.col("id").alias("b"), F.col("signature").alias("other")), "b").select(
        "id", "b", F.arrow_udf(_distance, "int")("signature", "other").alias("far")), "compared-with-first")
    near = checked.where(F.col("far") <= NEAR).select(F.col("id").alias("a"), "b")
    linked = keep(components(near), "linked-with-first")
    ends = [linked.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}")) for c in ("id", "b")]
    tied = checked.join(ends[0], "id", "left").join(ends[1], "b", "left").select(
        "id", "b", "far", (F.coalesce("of_id", "id") != F.coalesce("of_b", "b")).alias("open"))
    # What is far from the first signature is also far from all that are very near it: their distances to it differ by too much.
    placed = keep(pairs.where("id <> b").join(tied.hint("merge"), ["id", "b"]).select("id", "key", "far", "open"), "distances")
    apart = placed.where("open").groupBy(F.col("key").alias("shared")).agg(F.min("far").alias("least"))
    rows = keep(placed.join(apart.hint("merge"), (F.col("key") == F.col("shared")) & (F.col("far") >= F.col("least") - NEAR)).select(
        "id", "key", "open"), "apart")
    dealt = _with_all(rows, "key", SIGNED_BLOCK).join(signatures, "id")
    others = dealt.groupBy("key", "i", "j").applyInArrow(_near_all, "a bigint, b bigint")
    return keep(components(keep(near.unionByName(others), "near")), "families")


def _groups(signed: DataFrame, percent: int) -> DataFrame:
    """``digest`` and ``first`` (smallest row id) of each distinct set, and the ``group`` it belongs to."""
    firsts = keep(signed.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first")), "distinct-sets")
    family = _families(signed, firsts)
    blocks = F.ceil(F.col("size") / BLOCK)
    sized = family.join(family.groupBy("component").agg(F.count("*").alias("size")), "component").select(
        F.col("node").alias("id"), "component", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("block"))
    # Each block is compared in itself and with its family's first text.
    places = F.when(F.col("id") == F.col("component"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    dealt = keep(signed.select("id", "text").join(sized.select("id", "component", F.explode(places).alias("block")).hint("merge"), "id"),
                 "family-texts")
    links = keep(dealt.groupBy("component", "block").applyInArrow(
        lambda t: _forest(_similar(t.column("text"), percent), t.column("id").to_numpy()), "a bigint, b bigint"), "links")
    similar = components(links)
    large = sized.where("blocks > 1").select("id", F.col("component").alias("family"))
    if not large.isEmpty():
        # A family is named by its first text, and so is what is linked with that.
        rows = large.join(similar.withColumnRenamed("node", "id"), "id", "left").select(
            "id", "family", (F.coalesce("component", "id") != F.col("family")).alias("open"))
        texts = dealt.where(F.col("id") != F.col("component")).unionByName(dealt.where("id = component AND block = 0"))
        left = _with_all(rows, "family", BLOCK // 2).join(texts.select("id", "text").hint("merge"), "id")
        more = left.groupBy("family", "i", "j").applyInArrow(
            lambda t: _forest(_similar(t.column("text"), percent), t.column("id").to_numpy()), "a bigint, b bigint")
        similar = components(keep(links.unionByName(more), "all-links"))
    return keep(firsts.join(similar.select(F.col("node").alias("first"), "component"), "first", "left").select(
        "digest", "first", F.coalesce("component", "first").alias("group")), "groups")


def group(docs: DataFrame, text: str = "text", carry: list[str] | None = None, percent: int = 85) -> DataFrame:
    """The near-duplicate group of every document, one row for each input row.

    Two texts are linked when their sets of five-word shingles overlap by
    ``percent`` of the union or more. ``group`` numbers the documents reachable
    over links, ``id`` the rows, and ``n_shingles`` is the set's size. ``row``
    holds the carried columns (all by default). Null and empty texts are
    linked with nothing; repeated rows are links of each other.
    """
    signed = keep(_sign(docs, text, carry).withColumn("id", F.monotonically_increasing_id()), "signatures")
    return signed.select("row", "id", "n_shingles", "digest").join(_groups(signed, percent).drop("first"), "digest", "left").select(
        "row", "id", "n_shingles", F.coalesce("group", "id").alias("group"))


def distinct(docs: DataFrame, text: str = "text", percent: int = 85) -> DataFrame:
    """One document of each near-duplicate group, as it was; null and empty texts all stay."""
    others = [c for c in docs.columns if c != text]
    signed = keep(_sign(docs, text, others).withColumn("id", F.monotonically_increasing_id()), "signatures")
    own = signed.select("id", "digest").join(_groups(signed, percent), "digest")
    copies = keep(own.where(F.col("id") != F.col("group")).select("id"), "copies")
    rows = signed.join(copies, "id", "left_anti")
    return rows.select(*[F.col("text" if f.name == text else f"row.`{f.name}`").alias(f.name) for f in docs.schema])
