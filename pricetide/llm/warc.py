"""Web archives: written with segmented and revisit records, read back whole.

A record whose block is longer than a segment goes on in continuation records,
which may stand in any archive file. Reading brings the segments of a record
together by the id of its first one, orders them by number, checks their total
length, and then takes the payload out of the stored HTTP response, whose body
is in chunked transfer framing.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.columns import with_python_columns
from pricetide.llm.sharedfiles import read_file, write_file
from pricetide.session import job_dir, staged

SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
_DATE = "2000-01-01T00:00:00Z"  # the tables hold no capture time


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(body: bytes) -> bytes:
    """A body in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(p), p) for p in (body[i:i + CHUNK_BYTES] for i in range(0, len(body), CHUNK_BYTES))]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The body of chunked transfer framing; chunk extensions and trailers are left out."""
    parts, at = [], 0
    while True:
        line_end = framed.index(b"\r\n", at)
        size = int(framed[at:line_end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        start = line_end + 2
        if framed[start + size:start + size + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than it says")
        parts.append(framed[start:start + size])
        at = start + size + 2


def headers_of(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[1:] if line)
    return {k.strip().lower().decode(): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, without its transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if "chunked" in headers_of(head).get("transfer-encoding", "").lower() else body


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One record, compressed by itself so that a reader may start at any of them."""
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    data = head.encode() + b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def segmented(fields: dict[str, object], block: bytes, size: int) -> Iterator[bytes]:
    """The record, or its segments if the block is longer than `size`."""
    if len(block) <= size:
        yield record(fields, block)
        return
    starts = range(0, len(block), size)
    for number, at in enumerate(starts, 1):
        own = fields if number == 1 else {
            "WARC-Type": "continuation", "WARC-Record-ID": f"{fields['WARC-Record-ID'][:-1]}:{number}>",
            "WARC-Date": _DATE, "WARC-Segment-Origin-ID": fields["WARC-Record-ID"]}
        last = {"WARC-Segment-Total-Length": len(block)} if number == len(starts) else {}
        yield record(own | {"WARC-Segment-Number": number} | last, block[at:at + size])


def page_records(page_id, url, html, digest, owner, least_bytes: int, segment_bytes: int) -> Iterator[bytes]:
    payload = (html or "").encode()
    name = lambda page: f"<urn:page:{'' if page is None else page}:{digest}>"
    fields = {"WARC-Record-ID": name(page_id), "WARC-Date": _DATE,
              "WARC-Target-URI": None if url is None else "".join(url.split()),
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if len(payload) >= least_bytes and owner is not None and owner != page_id:
        head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield record({"WARC-Type": "revisit", "WARC-Profile": profile, "WARC-Refers-To": name(owner)} | fields, head)
        return
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    yield from segmented({"WARC-Type": "response"} | fields, head + chunked(payload), segment_bytes)


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES,
               file_bytes: int = 16_000_000) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) and return the list of files (`path`).

    Of rows with equal payloads of at least `least_bytes`, the one with the
    smallest page_id becomes a response and the others revisit it; rows that
    repeat a response's page_id and payload are responses too. Null html counts
    as empty. A null page_id is never revisited by others.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(payload).alias("sha1"))
    owners = pages.groupBy("sha1").agg(F.min("page_id").alias("owner"))
    rows = pages.join(owners, "sha1").select("page_id", "url", "html", "sha1", "owner")

    def write(batches):
        held, size, paths = [], 0, []
        for batch in batches:
            for page_id, url, html, sha1, owner in zip(*(batch.column(i) for i in range(5))):
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                for data in page_records(page_id.as_py(), url.as_py(), html.as_py(), digest, owner.as_py(),
                                         least_bytes, segment_bytes):
                    held.append(data)
                    size += len(data)
                    if size >= file_bytes:
                        paths.append(write_file(folder, "pages.warc.gz", b"".join(held)))
                        held, size = [], 0
        if held:
            paths.append(write_file(folder, "pages.warc.gz", b"".join(held)))
        if paths:
            yield pa.RecordBatch.from_pydict({"path": paths})

    return staged(rows.mapInArrow(write, "path string"), "warc-list")


def members(data: bytes) -> Iterator[bytes]:
    """The text of every compressed member of a file; text that is not compressed comes as it is."""
    view, at, step = memoryview(data), 0, 16_384
    while at < len(view):
        if view[at:at + 2] != b"\x1f\x8b":
            yield bytes(view[at:])
            return
        # In small steps, since what follows a member's end is copied.
        unpacker, parts = zlib.decompressobj(31), []
        while at < len(view) and not unpacker.eof:
            parts.append(unpacker.decompress(view[at:at + step]))
            at = min(at + step, len(view))
        at -= len(unpacker.unused_data)
        yield b"".join(parts)


def records_of(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of every record of an archive file, compressed or not."""
    for text in members(data):
        at = 0
        while at < len(text):
            block = text.index(b"\r\n\r\n", at) + 4
            fields = headers_of(text[at:block - 4])
            end = block + int(fields["content-length"])
            if end > len(text):
                raise ValueError("a record is shorter than it says")
            yield fields, text[block:end]
            at = end + 4


_RECORD = ("record_id string, record_type string, refers_to string, digest string, segment int, total long, "
           "block binary")


def _scan(files: DataFrame, segments: bool) -> DataFrame:
    """Records of the archives that are whole (or those that are segments), with `origin` as the first one's id."""
    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for f, block in records_of(read_file(path)):
                    if ("warc-segment-number" in f) != segments:
                        continue
                    number, total = f.get("warc-segment-number"), f.get("warc-segment-total-length")
                    rows.append((f.get("warc-segment-origin-id", f["warc-record-id"]), f["warc-type"],
                                 f.get("warc-refers-to"), f.get("warc-payload-digest"), number and int(number),
                                 total and int(total), block))
                    size += len(block)
                    if size > 4_000_000:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    def table(rows):
        types = pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          [c.split(" ")[0] for c in _RECORD.split(", ")])

    return files.select("path").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path") \
        .mapInArrow(read, _RECORD)


def reassembled(segments: DataFrame) -> DataFrame:
    """One row per segmented record, its block whole.

    Segments may come in any order and from any file. A record written more
    than once comes back as often. Missing segments or a wrong total fail the job.
    """
    parts = segments.groupBy("record_id", "segment").agg(
        F.count("*").alias("copies"), F.max("total").alias("total"), F.first("block").alias("block"),
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("record_type", "refers_to", "digest")])
    whole = parts.groupBy("record_id").agg(
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.max("total").alias("total"),
        F.max("copies").alias("copies"), *[F.max(c).alias(c) for c in ("record_type", "refers_to", "digest")])
    block = F.aggregate(F.col("parts.block"), F.lit(b""), lambda a, b: F.concat(a, b))
    whole = whole.withColumn("block", block).withColumn("block", F.when(
        (F.octet_length("block") == F.col("total")) & (F.size("parts") == F.element_at("parts", -1)["segment"]),
        F.col("block")).otherwise(F.raise_error(F.concat(F.lit("segments are missing of "), "record_id")).cast("binary")))
    return whole.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))) \
        .select("record_id", "record_type", "refers_to", "digest", "block")


def read_warc(files: DataFrame) -> DataFrame:
    """record_id, record_type, refers_to, digest and block of every record, segmented ones reassembled."""
    whole = _scan(files, segments=False).select("record_id", "record_type", "refers_to", "digest", "block")
    return whole.unionByName(reassembled(_scan(files, segments=True)))


def payloads(records: DataFrame) -> DataFrame:
    """`records` with payload (null for a revisit), payload_bytes and payload_digest.

    A revisit's length and digest are those that its own headers give for the full payload.
    """
    def start():
        def read(blocks):
            found = [(None, int(headers_of(b.partition(b"\r\n\r\n")[0]).get("content-length", 0)), None)
                     if b.endswith(b"\r\n\r\n") and b.count(b"\r\n\r\n") == 1 else (p := http_payload(b), len(p), sha1_base32(p))
                     for b in blocks]
            return list(zip(*found)) if found else [[], [], []]
        return read

    found = with_python_columns(records, "block", "payload binary, payload_bytes long, payload_sha1 string", start)
    return found.drop("block").withColumn("payload_digest", F.coalesce(
        "payload_sha1", F.regexp_replace("digest", "^sha1:", ""))).drop("payload_sha1", "digest")


def archived_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all pages as web archives, read them back, and report every page's record."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    files = write_warc(pages, job_dir(spark, "warc", out_dir))
    page_of = lambda c: F.nullif(F.split_part(F.col(c), F.lit(":"), F.lit(3)), F.lit("")).cast("long")
    return payloads(read_warc(files)).select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of("refers_to").alias("refers_to"))
