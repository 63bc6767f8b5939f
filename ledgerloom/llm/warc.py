"""Web archives: WARC files of HTTP responses, with segmented records put together again.

``write_archives`` stores one record per row. Payloads travel in chunked
transfer framing; a block longer than ``segment_bytes`` is split into a response
record and continuation records. A payload that an earlier row has too is
stored once; the other rows become revisit records that name it.
``read_archives`` reads the files back: it groups segments by the identifier of
their origin, orders them by number, checks the total length and removes the
chunk framing.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
RECORDS_PER_FILE = 2_000
END = b"\r\n\r\n"
PARTS = pa.schema([
    ("origin", pa.string()), ("segment", pa.int64()), ("total_length", pa.int64()), ("segmented", pa.bool_()),
    ("record_type", pa.string()), ("row_id", pa.int64()), ("refers_to", pa.int64()), ("url", pa.string()),
    ("digest", pa.string()), ("block", pa.binary()),
])
PARTS_DDL = ("origin string, segment long, total_length long, segmented boolean, record_type string, row_id long, "
             "refers_to long, url string, digest string, block binary")
RECORDS = pa.schema([
    ("row_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload", pa.binary()), ("payload_digest", pa.string()), ("intact", pa.bool_()),
])
RECORDS_DDL = ("row_id long, url string, record_type string, refers_to long, payload binary, payload_digest string, "
               "intact boolean")


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(part), part)
             for part in (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes | None:
    """The payload inside chunked framing; None if the framing is broken or cut short."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].partition(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or line + 4 + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One record without the two line ends that close it; headers with value None are left out."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items() if value is not None),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END + block


def row_records(row_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
                segment_bytes: int) -> Iterator[bytes]:
    """The records that store one row."""
    url = "".join(url.split()) if url else None
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url, "X-Row-ID": row_id,
            "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}", "Content-Type": "application/http; msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + END
    if revisit:
        yield record(head | {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                             "X-Refers-To-Row-ID": refers_to}, http)
        return
    block = http + chunked(payload)
    if len(block) <= segment_bytes:
        yield record(head, block)
        return
    yield record(head | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
                      "WARC-Date": head["WARC-Date"], "WARC-Segment-Origin-ID": head["WARC-Record-ID"],
                      "WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if last else None},
                     block[at : at + segment_bytes])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   revisit_from: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per row of ``pages`` to gzipped WARC files in the new folder ``path``.

    Null payloads are empty. Of rows with equal payloads of at least
    ``revisit_from`` bytes, the one with the smallest id is stored as response
    and the others revisit it; rows that repeat that id as well are stored too.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("row_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = (rows.where(F.length("payload") >= revisit_from).groupBy(F.col("digest").alias("of"))
             .agg(F.min("row_id").alias("first_id")))
    rows = rows.join(first, F.col("digest") == F.col("of"), "left").select(
        "row_id", "url", "payload", "first_id",
        (F.col("of").isNotNull() & ~F.col("row_id").eqNullSafe(F.col("first_id"))).alias("revisit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                columns = batch.slice(at, 256).to_pydict()
                records = [one for row in zip(*(columns[c] for c in ("row_id", "url", "payload", "first_id", "revisit")))
                           for one in row_records(*row, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # The text writer puts the two line ends that close a record after each row.
    (rows.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def records_of(packed: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of a gzipped or plain WARC file."""
    data = packed
    if packed[:2] == b"\x1f\x8b":
        parts = []
        while packed[:2] == b"\x1f\x8b":  # one member per file or per record
            inflate = zlib.decompressobj(31)
            parts.append(inflate.decompress(packed))
            packed = inflate.unused_data
        data = b"".join(parts)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0 and (end := data.find(END, at)) >= 0:
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(headers.get("content-length", 0))
        yield headers, data[end + 4 : end + 4 + length]
        at = end + 4 + length


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda value: None if value is None else int(value)

    def flushed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), PARTS)], schema=PARTS)

    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            for head, block in records_of(content.as_py()):
                kind = head.get("warc-type")
                if kind not in ("response", "revisit", "continuation"):
                    continue
                rows.append((head.get("warc-segment-origin-id", head.get("warc-record-id")),
                             int(head.get("warc-segment-number", 1)), number(head.get("warc-segment-total-length")),
                             "warc-segment-number" in head, kind, number(head.get("x-row-id")),
                             number(head.get("x-refers-to-row-id")), head.get("warc-target-uri"),
                             head.get("warc-payload-digest", "").removeprefix("sha1:") or None, block))
                size += len(block)
                if size > 4_000_000:
                    yield flushed(rows)
                    rows, size = [], 0
            if rows:
                yield flushed(rows)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records from (record_type, row_id, refers_to, url, digest, total_length, segments)."""
    for batch in batches:
        for at in range(0, len(batch), 256):
            rows = []
            for row in batch.slice(at, 256).to_pylist():
                segments = sorted(row["segments"], key=lambda one: one["segment"])
                block = b"".join(one["block"] for one in segments)
                whole = ([one["segment"] for one in segments] == list(range(1, len(segments) + 1))
                         and row["total_length"] in (None, len(block))
                         and (len(segments) == 1 or row["total_length"] is not None))
                if row["record_type"] == "revisit":
                    rows.append((row["row_id"], row["url"], "revisit", row["refers_to"], None, row["digest"], whole))
                    continue
                headers, _, body = block.partition(END)
                payload = unchunked(body) if b"transfer-encoding: chunked" in headers.lower() else body
                digest = None if payload is None else base32_sha1(payload)
                rows.append((row["row_id"], row["url"], row["record_type"], None, payload, digest,
                             whole and payload is not None and row["digest"] in (None, digest)))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), RECORDS)], schema=RECORDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of the WARC files in ``path``, segments put together.

    Columns: row_id, url, record_type, refers_to, payload (null for revisits),
    payload_digest (of the decoded payload; for revisits the one they name) and
    intact: every segment is there, the total length is right, and framing and
    digest hold. A damaged record stays with intact = false. Only segmented
    records are shuffled.
    """
    parts = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
             .select("content").mapInArrow(_parse, PARTS_DDL))
    columns = ["record_type", "row_id", "refers_to", "url", "digest", "total_length", "segments"]
    single = parts.where("NOT segmented").withColumn("segments", F.array(F.struct("segment", "block"))).select(columns)
    head = F.struct("row_id", "url", "digest")
    joined = (
        parts.where("segmented").groupBy("origin")
        .agg(F.max(F.when(F.col("segment") == 1, head)).alias("head"), F.max("total_length").alias("total_length"),
             F.collect_list(F.struct("segment", "block")).alias("segments"))
        .select(F.lit("response").alias("record_type"), "head.row_id", F.lit(None).cast("long").alias("refers_to"),
                "head.url", "head.digest", F.coalesce("total_length", F.lit(-1)).alias("total_length"), "segments"))
    return single.unionByName(joined).mapInArrow(_decode, RECORDS_DDL)
