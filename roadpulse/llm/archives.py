"""Web archives: a writer that stores equal payloads once, and a reader that salvages damaged files.

Each record is a gzip member of its own. When a record fails its checks, the
reader searches for the next member or version line that begins a good one,
goes on from there, and reports the bytes between as quarantined.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import keep

VERSION = b"WARC/1.1\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Smaller payloads are stored again rather than referred to.
LEAST_SHARED = 100
RECORDS = ("file string, start bigint, stop bigint, record_type string, page_id bigint, url string, payload binary, "
           "payload_bytes bigint, payload_digest string, refers_to bigint")


def record(page_id: int | None, url: str | None, digest: str, payload: bytes, first: int | None) -> bytes:
    """One record as a gzip member; a revisit, without payload, where ``first`` names the page that has it."""
    block = HTTP + payload if first is None else HTTP
    fields = {
        "WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url and re.sub(r"\s", "%20", url),
        "WARC-Refers-To": None if first is None else f"<urn:page:{first}>", "WARC-Profile": None if first is None else SAME_PAYLOAD,
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Payload-Length": len(payload),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(VERSION + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
          per_file: int = 4096) -> None:
    """Writes a record for every page to gzipped archives in the folder ``path``.

    The payload is the page in UTF-8; a null page is empty. Of equal payloads
    of at least 100 bytes, the page with the smallest id has the payload and
    the others refer to it.
    """
    payload = F.coalesce(F.col(f"`{html}`"), F.lit(""))
    own = pages.select(F.col(f"`{page_id}`").cast("bigint").alias("page_id"), F.col(f"`{url}`").alias("url"),
                       payload.cast("binary").alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    shared = keep(own.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "shared-payloads")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for n, url, payload, digest, first in zip(*[
                    batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "first")], strict=True):
                members.append(record(n, url, digest, payload, None if first == n else first))
            # Spark ends each line with the zero byte that also ends a gzip member of under 16 MB; after a larger one it is padding.
            yield pa.record_batch([pa.array([m.removesuffix(b"\0") for m in members], pa.binary())], ["value"])

    members = own.join(shared, "digest", "left").mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", per_file).text(path)


def _parse(data: bytes, at: int = 0) -> tuple[int, dict[str, str], bytes] | None:
    """End, header and block of the record at a place of ``data``; None unless its length and digest hold."""
    body = data.find(b"\r\n\r\n", at) + 4
    if body < 4 or not data.startswith(b"WARC/1.", at):
        return None
    lines = data[at:body].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not re.fullmatch("[0-9]{1,18}", head.get("content-length", "")):
        return None
    end = body + int(head["content-length"])
    block = data[body:end]
    digest = head.get("warc-block-digest", "").partition("sha256:")[2]
    if data[end:end + 4] != b"\r\n\r\n" or digest and hashlib.sha256(block).hexdigest() != digest:
        return None
    return end + 4, head, block


def _unpack(data: memoryview, at: int) -> tuple[int, bytes]:
    """End and content of the gzip member at a place of ``data``; raises zlib.error if it is damaged or cut."""
    unpacker, plain, end = zlib.decompressobj(31), [], at
    while not unpacker.eof:
        if end >= len(data):
            raise zlib.error("cut")
        plain.append(unpacker.decompress(data[end:end + 65_536]))
        end = min(len(data), end + 65_536)
    return end - len(unpacker.unused_data), b"".join(plain)


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """(start, end, header, block) of a file's good records, and of each gap between them with a header of None."""
    at = good = 0
    while start := START.search(data, at):
        at, found = start.start(), None
        if start[0].startswith(b"WARC"):
            found = _parse(data, at)
            end = found[0] if found else at
        else:
            try:
                end, plain = _unpack(memoryview(data), at)
                found = _parse(plain)
            except zlib.error:
                pass
        if found is None:
            at += 1
            continue
        if data[good:at].strip(b"\0"):
            yield good, at, None, b""
        yield at, end, found[1], found[2]
        at = good = end
    if data[good:].strip(b"\0"):
        yield good, len(data), None, b""


def read(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in the folder ``path``, and the gaps between them.

    A good record has its type, page, address, payload (null for a revisit),
    size and digest of the full payload, and the page that a revisit refers
    to. A row of type ``quarantined`` stands for bytes in which no good record
    was found. ``start`` and ``stop`` are places in ``file``. Files may be
    gzipped by record or plain; an empty one has no rows.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    number = re.compile("<urn:page:(-?[0-9]+)>")
    page = lambda x: int(m[1]) if (m := number.fullmatch(x or "")) else None

    def rows(name: str, data: bytes) -> Iterator[tuple]:
        for start, stop, head, block in salvage(data):
            if head is None:
                yield name, start, stop, "quarantined", None, None, None, None, None, None
                continue
            payload = block.partition(b"\r\n\r\n")[2] if head.get("content-type", "").startswith("application/http") else block
            if head.get("warc-type") == "revisit":
                size, digest = head.get("warc-payload-length"), head.get("warc-payload-digest", "").removeprefix("sha256:")
                yield (name, start, stop, "revisit", page(head.get("warc-record-id")), head.get("warc-target-uri"), None,
                       size and int(size), digest, page(head.get("warc-refers-to")))
            else:
                yield (name, start, stop, head.get("warc-type"), page(head.get("warc-record-id")), head.get("warc-target-uri"),
                       payload, len(payload), hashlib.sha256(payload).hexdigest(), None)

    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
    names = [x.split()[0] for x in RECORDS.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                found = rows(name.as_py(), content.as_py())
                while part := list(islice(found, 256)):
                    yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*part, strict=True), kinds, strict=True)], names)

    return files.mapInArrow(parse, RECORDS)
