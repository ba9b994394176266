"""WARC archives of web pages: a writer that stores equal payloads once, and a splittable reader.

Archives are gzip files with one member per record.  Tasks reach them through
Arrow's file systems, so a folder may be on any store that Arrow can open
(local or shared disks, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from adpulse.runtime import scratch_path

#: Start of a gzip member: magic, deflate, and the flags that a plain header may have.
_MEMBER = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")
#: Size of the byte ranges that reading tasks own, and of the pieces they read.
RANGE_BYTES, READ_BYTES = 16 << 20, 64 << 10
_NOT_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def open_store(path: str):
    """Arrow's file system for a folder, and the folder's path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def digest(payload: bytes) -> str:
    return base64.b32encode(sha1(payload).digest()).decode()


def format_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit with the response's HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>"]
    if uri is not None:
        head.append("WARC-Target-URI: " + _NOT_IN_HEADER.sub(lambda m: f"%{ord(m[0]):02X}", uri))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    head += [
        f"WARC-Payload-Digest: sha1:{digest(payload)}", "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", "",
    ]
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + member.flush()


def parse_record(data: bytes) -> dict[str, object]:
    """The fields of one decoded record; the payload is null for a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = re.search(rb"(?i)content-length: *(\d+)", http)
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"), "record_type": fields["WARC-Type"],
        "target_uri": fields.get("WARC-Target-URI"), "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") if revisit else digest(payload),
        "payload_bytes": int(length[1]) if revisit and length else len(payload), "payload": None if revisit else payload,
    }


def write_warcs(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Write one record per page under ``folder`` and return the files written: ``path``, ``bytes``.

    A null page body counts as empty.  Of pages with equal payloads of at least
    ``least_bytes`` bytes, that with the smallest id is stored as response and
    the others refer to it; rows without an id are always responses.  Every task attempt writes a file of its
    own name, and only the files of finished tasks are returned, so a lost
    executor leaves no half-written archive in use.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload")
    ).withColumn("sha", F.sha1("payload"))
    first = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha").agg(
        F.min("id").alias("first"), F.count("*").alias("n")
    ).where("n > 1").select("sha", "first")
    rows = rows.join(first, "sha", "left").select(
        "id", "url", "payload", F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        path, size, out = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, None
        name = lambda x: None if x is None else f"urn:page:{x}"
        for batch in batches:
            for page, url, payload, other in zip(*(batch[c] for c in ("id", "url", "payload", "refers_to"))):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                member = format_record(name(page.as_py()) or "urn:page:", url.as_py(), payload.as_py(), name(other.as_py()))
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            yield pa.record_batch({"path": [path], "bytes": pa.array([size], pa.int64())})

    return rows.mapInArrow(write, "path string, bytes bigint").checkpoint()


def read_range(file, start: int, end: int) -> Iterator[bytes]:
    """Decode the records of a gzip archive whose first byte lies in ``[start, end)``.

    Gzip's magic may also occur by chance inside compressed data.  So each
    candidate in the range is decoded, and taken as a record only if a WARC
    header comes out; from there on, the members follow each other.
    """
    file.seek(start)
    place, ahead = start, b""  # ``ahead`` holds what has been read from ``place`` on
    while place < end:
        if len(ahead) < 4:
            more = file.read(READ_BYTES)
            if not more:
                return
            ahead += more
        found = _MEMBER.search(ahead)
        if not found:
            place, ahead = place + max(0, len(ahead) - 3), ahead[-3:]
            continue
        place, ahead = place + found.start(), ahead[found.start() :]
        while place < end:
            member = _read_member(file, ahead)
            if member is None:  # magic by chance, or damage: look on behind it
                place, ahead = place + 1, ahead[1:]
                file.seek(place + len(ahead))
                break
            data, length, ahead = member
            place += length
            yield data


def _read_member(file, ahead: bytes) -> tuple[bytes, int, bytes] | None:
    """The record at the start of ``ahead`` and the file behind it: its content, its length there and what was read beyond it.

    None if there is no record.
    """
    decoder, parts, checked, taken = zlib.decompressobj(31), [], False, 0
    try:
        while not decoder.eof:
            data = ahead if ahead and not taken else file.read(READ_BYTES)
            if not data:
                return None
            taken += len(data)
            parts.append(decoder.decompress(data))
            if not checked and len(start := b"".join(parts)) >= 5:
                if not start.startswith(b"WARC/"):
                    return None
                checked = True
    except zlib.error:
        return None
    rest = decoder.unused_data
    return (b"".join(parts), taken - len(rest), rest) if checked else None


def read_warcs(spark: SparkSession, files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the records of archives (``path``, ``bytes``) of one store; ``folder`` names the store.

    Files are cut into byte ranges that are read side by side; a record belongs
    to the range that holds its first byte.  A record that cannot be decoded is
    passed over.  No archives give no records.
    """
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint"))
    ranges = files.select("path", "bytes", F.explode(starts).alias("start"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = [part.split()[0] for part in RECORD.split(", ")]
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(RECORD))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for batch in batches:
            for path, size, start in zip(*(batch[c].to_pylist() for c in ("path", "bytes", "start"))):
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for data in read_range(file, start, min(size, start + range_bytes)):
                        rows.append(parse_record(data))
                        held += len(data)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORD).select(*columns)


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder, read them back and describe each page's record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to`` as found in the archives; a page without an id has a null one.
    """
    spark = pages.sparkSession
    folder = scratch_path(spark, "warc")
    records = read_warcs(spark, write_warcs(pages, folder, least_bytes=least_bytes), folder)
    page = lambda c: F.nullif(F.replace(c, F.lit("urn:page:"), F.lit("")), F.lit("")).cast("bigint")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
