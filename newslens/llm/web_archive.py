"""Writes pages to WARC archives and reads them back, segments reassembled.

A page is a ``response`` record: an HTTP response in chunked transfer framing.  Blocks above
a segment size are cut: the first segment keeps the record's headers, ``continuation``
records carry the rest with their origin's identifier, their number and, in the last one, the
total length.  A page whose payload equals that of an earlier page (a smaller page id) is a
``revisit`` record without payload that refers to the earlier one.

Reading groups segments by their origin wherever they lie, orders them by number, verifies
the total length, decodes the chunks and verifies the payload's digest.

Defined results: a null page is an empty payload; rows with equal page ids are records of
their own; a null page id is read back as null; an empty table gives an archive without
records; incomplete or damaged records raise an error.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.shared_files import located, task_file, writing
from newslens.operators.joins import bounded_broadcast
from newslens.storage import materialize

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
#: Most repeated payloads whose first pages are shipped to all executors.
MAX_REPEATED = 500_000
END = b"\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    cuts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in [*cuts, b""])


def unchunked(body: bytes) -> bytes:
    """The payload in chunked transfer framing; extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(END, at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        if len(parts[-1]) != size:
            raise ValueError("a chunk is cut off")
        at = line + 2 + size + 2


def record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in {**headers, "Content-Length": len(block)}.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + END + block + END + END, 3, mtime=0)


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, segment: int) -> Iterator[bytes]:
    """The archive records of one page."""
    identifier = f"<urn:uuid:{uuid.uuid4()}>"
    common = {"WARC-Type": "response", "WARC-Record-ID": identifier, "WARC-Target-URI": url and " ".join(url.split()), "X-Page-ID": page_id,
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        yield record(common | {"WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                               "X-Refers-To-Page-ID": refers_to}, head + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    cuts = [block[i : i + segment] for i in range(0, len(block), segment)]
    yield record(common | {"WARC-Segment-Number": 1 if len(cuts) > 1 else None}, cuts[0])
    for number, cut in enumerate(cuts[1:], 2):
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": common["WARC-Date"],
                      "WARC-Segment-Origin-ID": identifier, "WARC-Segment-Number": number,
                      "WARC-Segment-Total-Length": len(block) if number == len(cuts) else None}, cut)


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0, segment: int = SEGMENT_BYTES) -> DataFrame:
    """Writes ``pages`` (page_id, url, html), one archive per partition; returns their paths.

    Payloads below ``revisit_bytes`` are stored each time.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha1(payload).alias("same"), F.octet_length(payload).alias("bytes"))
    repeated = (keyed.where(F.col("bytes") >= revisit_bytes).groupBy("same")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    linked = (keyed.join(bounded_broadcast(repeated, MAX_REPEATED), "same", "left")
              .select("page_id", "url", "html", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = task_file(folder, "pages") + ".warc.gz"
        with writing(path) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    for part in page_records(page_id, url, (html or "").encode(), refers_to, segment):
                        out.write(part)
        yield pa.RecordBatch.from_pydict({"path": [path]})

    return materialize(linked.mapInArrow(write, "path string"), "archives")


def records(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a record: {version[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(END)):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        stream.read(4)
        yield headers, block


def stored_segments(archives: DataFrame, cut: bool) -> DataFrame:
    """The blocks of records that are cut into segments, or of all others."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            store, inner = located(path)
            rows, size = [], 0
            with store.open_input_stream(inner, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for headers, block in records(stream):
                    number = headers.get("warc-segment-number")
                    if (number is not None) == cut:
                        rows.append({"origin": headers.get("warc-segment-origin-id", headers["warc-record-id"]), "number": int(number or 1),
                                     "total": int(headers.get("warc-segment-total-length", 0 if cut else len(block))),
                                     "headers": list(headers.items()), "block": block})
                        size += len(block)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, SEGMENT)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, SEGMENT)

    return archives.mapInArrow(read, "origin string, number int, total long, headers map<string,string>, block binary")


SEGMENT = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()),
                     ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])
PAGE = pa.schema([("page_id", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                  ("record_type", pa.string()), ("refers_to", pa.int64())])


def page_of(headers: dict[str, str], blocks: list[bytes], total: int) -> dict[str, object]:
    """One page from its record's headers and its segments in order."""
    block = b"".join(blocks)
    if len(block) != total:
        raise ValueError(f"{headers['warc-record-id']}: {len(block)} of {total} bytes")
    head, _, body = block.partition(END + END)
    http = dict(line.lower().split(b": ", 1) for line in head.split(END)[1:])
    number = lambda name: int(headers[name]) if name in headers else None
    stated = headers["warc-payload-digest"].removeprefix("sha1:")
    page = {"page_id": number("x-page-id"), "record_type": headers["warc-type"], "payload_digest": stated}
    if headers["warc-type"] == "revisit":
        return page | {"payload_bytes": int(http[b"content-length"]), "refers_to": number("x-refers-to-page-id")}
    payload = unchunked(body) if http.get(b"transfer-encoding") == b"chunked" else body
    if digest(payload) != stated:
        raise ValueError(f"{headers['warc-record-id']}: the payload doesn't match its digest")
    return page | {"payload": payload, "payload_bytes": len(payload)}


def read_archives(archives: DataFrame) -> DataFrame:
    """The pages in the archives with payload, its size and digest, record type and reference."""
    archives = archives.repartition(max(1, archives.count()))
    ordered = F.array_sort(F.collect_list(F.struct("number", "block")))
    whole = stored_segments(archives, cut=False).select("headers", F.array("block").alias("blocks"), "total")
    joined = (stored_segments(archives, cut=True).groupBy("origin")
              .agg(F.max_by("headers", -F.col("number")).alias("headers"), ordered["block"].alias("blocks"), F.max("total").alias("total"))
              .drop("origin"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [page_of(dict(h), b, t) for h, b, t in zip(*(batch.column(c).to_pylist() for c in ("headers", "blocks", "total")))], PAGE)

    return whole.unionByName(joined).mapInArrow(
        decode, "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")
