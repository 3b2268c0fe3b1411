"""Packing documents into training sequences with a controlled mixture of sources.

Each source is a queue of token segments. Every window gives each source a
quantum of tokens, its target share of the window. A segment is served in the
first window by which its source's quanta cover it, and what a source could
not spend is carried on to the next window: deficit round-robin. Because the
window of a segment follows from its place in the queue alone, no window waits
for another one: tasks count tokens per source as they encode, and running
totals over the tasks carry the queues, and with them the deficits, from one
partition to the next. When a source runs dry, those left share its quantum.

Inside a window the sources alternate, and the stream is cut into sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadpulse.llm.tables import keep, whole_row, with_fields
from roadpulse.llm.tokens import encoder

#: Ids of 16 bits hold every vocabulary of up to 65,536 tokens; larger ones take 32.
NARROW, WIDE = np.dtype("<u2"), np.dtype("<u4")


def _encode(docs: DataFrame, path: str, text: str, source: str, carry: list[str] | None, end: int) -> DataFrame:
    """Every document's ids, the task that encoded it, and the tokens its source had there before it."""
    body = docs.select(whole_row(docs, carry).alias("row"), F.coalesce(F.col(f"`{source}`").cast("string"), F.lit(""))
                       .alias("source"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, seen = encoder(path), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            before, counts, ids, wide = [], [], [], []
            for source, text in zip(batch.column("source").to_pylist(), batch.column("text"), strict=True):
                found = np.append(ids_of(text.as_py()), np.uint32(end))
                wide.append(bool(found.max() > 0xFFFF))
                ids.append(found.astype(WIDE if wide[-1] else NARROW).tobytes())
                before.append(seen[source])
                counts.append(len(found))
                seen[source] += len(found)
            yield pa.record_batch(
                [batch.column("row"), batch.column("source"), pa.array([part] * len(ids), pa.int32()),
                 pa.array(before, pa.int64()), pa.array(counts, pa.int64()), pa.array(wide), pa.array(ids, pa.binary())],
                ["row", "source", "part", "before", "doc_tokens", "wide", "ids"])

    return body.mapInArrow(encode, with_fields(body, ["row", "source"], "part int, before bigint, doc_tokens bigint, "
                                               "wide boolean, ids binary"))


def _queues(encoded: DataFrame, window: int, mixture: dict[str, float] | None) -> DataFrame:
    """For each source and task: tokens of the source in earlier tasks, and the source's quantum."""
    parts = encoded.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sources = parts.groupBy("source").agg(F.sum("tokens").alias("total"))
    weight = F.col("total").cast("double")
    if mixture is not None:
        table = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair])
        weight = F.coalesce(F.get(F.map_values(F.map_filter(table, lambda k, _: k == F.col("source"))), F.lit(0)), F.lit(0.0))
    weights = sources.select("source", weight.alias("weight"))
    every = weights.agg(F.sum("weight").alias("all"))
    quanta = weights.join(F.broadcast(every)).select(
        "source", F.greatest(F.col("weight") / F.greatest("all", F.lit(1e-9)) * window, F.lit(1.0)).alias("quantum"))
    before = F.coalesce(F.sum("tokens").over(earlier), F.lit(0))
    return parts.select("source", "part", before.alias("earlier"), (before + F.col("tokens")).alias("until")).join(quanta, "source")


def _shared_turns(queues: DataFrame) -> Callable[[Column], Column]:
    """From turns by fixed quanta to turns in which the sources left share the quanta of dry ones.

    After so many fixed quanta each source has served its tokens or run dry,
    and what all have served together fills the windows. Between two sources'
    ends that grows in a straight line.
    """
    ends = queues.groupBy("source", "quantum").agg(F.max("until").alias("total")).groupBy(
        (F.col("total") / F.col("quantum")).alias("end")).agg(F.sum("quantum").alias("quantum")).orderBy("end").collect()
    at = np.array([0.0, *[r["end"] for r in ends]])
    dry = np.cumsum([0.0, *[r["quantum"] for r in ends]])
    every = dry[-1]
    filled = np.r_[0.0, np.cumsum(np.diff(at) * (every - dry[:-1]) / every)] if len(ends) else at

    @F.arrow_udf("double")
    def share(turn: pa.Array) -> pa.Array:
        return pa.array(np.interp(turn.to_numpy(zero_copy_only=False), at, filled))

    return share


def _fill(table: pa.Table, sequence: int) -> pa.Table:
    """The sequences of one window: its segments in turn, cut where a sequence is full."""
    table = table.sort_by([("turn", "ascending"), ("source", "ascending"), ("part", "ascending"), ("before", "ascending"),
                           ("start", "ascending")])
    window = table.column("window")[0].as_py()
    rows, starts, lengths, ids, sequences, offsets = [], [], [], [], [], []
    at = 0
    for k, (start, wide, raw) in enumerate(zip(*[table.column(c).to_pylist() for c in ("start", "wide", "ids")], strict=True)):
        segment = np.frombuffer(raw, WIDE if wide else NARROW).astype(WIDE)
        done = 0
        while done < len(segment):
            take = min(len(segment) - done, sequence - at % sequence)
            rows.append(k)
            starts.append(start + done)
            lengths.append(take)
            ids.append(segment[done:done + take].tobytes())
            sequences.append((window << 32) + at // sequence)
            offsets.append(at % sequence)
            done, at = done + take, at + take
    own = table.select(["row", "source", "doc_tokens"]).take(pa.array(rows, pa.int64()))
    for name, values, kind in (("start", starts, pa.int64()), ("length", lengths, pa.int64()), ("ids", ids, pa.binary()),
                               ("sequence_id", sequences, pa.int64()), ("offset", offsets, pa.int64())):
        own = own.append_column(name, pa.array(values, kind))
    return own


def pack(docs: DataFrame, path: str, text: str = "text", source: str = "source", carry: list[str] | None = None,
         sequence: int = 1024, window: int = 131_072, mixture: dict[str, float] | None = None, end: int = 0) -> DataFrame:
    """All documents as pieces of sequences of at most ``sequence`` tokens.

    A document is its ids by the ``.json`` tokenizer at ``path`` and then the
    id ``end``; each id lies in exactly one piece, and a null or empty text is
    the end id alone. A piece has ``row`` (the carried columns, all by
    default), ``source``, ``doc_tokens``, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (little-endian 32-bit), ``sequence_id`` and
    ``offset``. ``mixture`` gives the sources' target shares, by default their
    shares of all tokens; a source without one comes a token a window at a
    time as long as others last. Only a window's last sequence can be short. A null source is a queue
    of its own, and a repeated row is packed again.
    """
    encoded = keep(_encode(docs, path, text, source, carry, end), "token-ids")
    queues = keep(_queues(encoded.select("source", "part", "doc_tokens"), window, mixture), "queues")
    width = F.when(F.col("wide"), F.lit(WIDE.itemsize)).otherwise(F.lit(NARROW.itemsize))
    segments = (encoded.join(queues, ["source", "part"])
                .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(sequence))))
                .withColumn("ids", F.substring("ids", (F.col("start") * width + 1).cast("int"), (width * sequence).cast("int"))))
    last = F.col("earlier") + F.col("before") + F.least(F.col("start") + sequence, "doc_tokens")
    turn = last / F.col("quantum")
    if mixture is not None:  # by their own shares, all sources end together
        turn = _shared_turns(queues)(turn)
    turns = segments.withColumn("turn", turn).withColumn("window", F.ceil("turn")).select(
        "window", "turn", "row", "source", "part", "before", "doc_tokens", "start", "wide", "ids")
    schema = with_fields(turns, ["row", "source", "doc_tokens"],
                         "start bigint, length bigint, ids binary, sequence_id bigint, offset bigint")
    return turns.groupBy("window").applyInArrow(lambda table: _fill(table, sequence), schema)
