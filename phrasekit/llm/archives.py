"""Web archives: WARC records inside ZIP packages, written by Spark tasks and read back by byte ranges.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz`` with one gzip member per record, and
``indexes/index.cdxj`` with a line per record that says where it lies. A reader needs the end of the package, its
directory and the index to fetch any record with one range read; nothing is unpacked. Directories in ZIP64 form,
needed beyond 4 GB or 65,535 members, are read too.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasekit.llm.common import read, written
from phrasekit.session import new_work_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payloads shorter than this are always stored in full.
MIN_SHARED_BYTES = 100
#: A task starts another package beyond this size, and reads about so much at once.
PACKAGE_BYTES, RANGE_BYTES = 256 << 20, 8 << 20

RECORDS = (
    "record_id long, url string, record_type string, refers_to long, payload binary, payload_digest string, "
    "payload_bytes long"
)
RECORDS_ARROW = pa.schema(
    [
        ("record_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
    ]
)
RANGES_ARROW = pa.schema([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))])


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:/", path) else (fs.LocalFileSystem(), path)


# Records


def _escaped(url: str) -> str:
    return re.sub(r"[%\r\n]", lambda m: f"%{ord(m[0]):02X}", url)


def _unescaped(url: str) -> str:
    return re.sub(r"%(0D|0A|25)", lambda m: chr(int(m[1], 16)), url)


def record(page: dict) -> bytes:
    """One gzip-compressed WARC record of a page; a revisit carries the headers but not the payload."""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n"
    body = http.encode() + (b"" if revisit else page["payload"])
    head = ["WARC/1.1", f"WARC-Type: {page['record_type']}", f"WARC-Record-ID: <urn:page:{page['record_id']}>"]
    if page["url"] is not None:
        head.append(f"WARC-Target-URI: {_escaped(page['url'])}")
    if revisit:
        head.append(f"WARC-Refers-To: <urn:page:{page['refers_to']}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head += [
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{page['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """The page of a compressed record. Stored payloads must match their digest; revisits have a null payload."""
    raw = zlib.decompress(data, wbits=31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']}: the payload doesn't match its digest")
    return {
        "record_id": number("WARC-Record-ID"),
        "url": _unescaped(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": None if revisit else payload,
        "payload_digest": digest,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
    }


# Packages


def write_package(stream, pages: Iterator[dict], limit: int = PACKAGE_BYTES) -> int:
    """Write pages into one package until it exceeds ``limit`` bytes or they run out; the number written."""
    lines, at = [], 0
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        with package.open(DATA, "w", force_zip64=True) as member:
            for page in pages:
                data = record(page)
                member.write(data)
                lines.append(json.dumps({"offset": at, "length": len(data), "page": page["record_id"]}))
                at += len(data)
                if at >= limit:
                    break
        package.writestr(INDEX, "\n".join(lines))
    return len(lines)


def directory(file) -> dict[str, tuple[int, int, int]]:
    """Members of a ZIP file, from its central directory: name -> (offset of the local header, size, method)."""
    file.seek(0, 2)
    size = file.tell()
    tail_at = max(0, size - 65557)  # the end record and the longest comment
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    count, length, start = struct.unpack("<HLL", tail[end + 10 : end + 20])
    if tail[max(0, end - 20) : end][:4] == b"PK\x06\x07":  # points to the ZIP64 end record
        file.seek(struct.unpack("<Q", tail[end - 12 : end - 4])[0])
        count, length, start = struct.unpack("<QQQ", file.read(56)[32:56])
    file.seek(start)
    data, at, members = file.read(length), 0, {}
    for _ in range(count):
        flags, method = struct.unpack("<HH", data[at + 8 : at + 12])
        packed, full, name, extra, comment = struct.unpack("<LLHHH", data[at + 20 : at + 34])
        offset = struct.unpack("<L", data[at + 42 : at + 46])[0]
        title = data[at + 46 : at + 46 + name].decode("utf-8" if flags & 0x800 else "cp437")
        more = data[at + 46 + name : at + 46 + name + extra]
        while len(more) >= 4:
            kind, long = struct.unpack("<HH", more[:4])
            if kind == 1:  # 64-bit values of those fields that are full of ones, in this order
                wide = iter(struct.unpack(f"<{long // 8}Q", more[4 : 4 + long // 8 * 8]))
                full, packed, offset = (
                    next(wide) if value == 0xFFFFFFFF else value for value in (full, packed, offset)
                )
            more = more[4 + long :]
        members[title] = (offset, packed, method)
        at += 46 + name + extra + comment
    return members


def stored_at(file, member: tuple[int, int, int]) -> int:
    """Where the bytes of a stored member begin."""
    offset, _, method = member
    if method != zipfile.ZIP_STORED:
        raise ValueError("the member is compressed; only stored members can be read by ranges")
    file.seek(offset)
    name, extra = struct.unpack("<HH", file.read(30)[26:30])
    return offset + 30 + name + extra


# Spark jobs


def write_archives(pages: DataFrame, folder: str, limit: int = PACKAGE_BYTES) -> DataFrame:
    """Write pages (record_id, url, payload, ...) to packages in a folder; one row (path, records) for each package.

    A task starts another package when one exceeds ``limit`` bytes.
    Names are drawn anew by each attempt of a task, and the list is written once: packages of lost or repeated
    attempts are never listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for piece in _slices(batch) for page in piece.to_pylist())
        for first in pages:
            path = f"{folder}/{uuid.uuid4().hex}.zip"
            store, at = _filesystem(path)
            store.create_dir(at.rpartition("/")[0], recursive=True)
            with store.open_output_stream(at) as stream:
                count = write_package(stream, chain([first], pages), limit)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([count], pa.int64())})

    columns = ["record_id", "url", "record_type", "refers_to", "payload", "payload_digest", "payload_bytes"]
    return written(pages.select(columns).mapInArrow(write, "path string, records long"), "packages")


def _slices(batch: pa.RecordBatch, rows: int = 64) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of the packages in column ``path``, as ``RECORDS``; payloads of revisits are null."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            store, at = _filesystem(path)
            with store.open_input_file(at) as file:
                members = directory(file)
                start = stored_at(file, members[DATA])
                file.seek(stored_at(file, members[INDEX]))
                index = [json.loads(line)["length"] for line in file.read(members[INDEX][1]).splitlines()]
            lengths, size = [], 0
            for length in [*index, None]:
                if lengths and (length is None or size + length > RANGE_BYTES):
                    yield pa.RecordBatch.from_pylist([{"path": path, "start": start, "lengths": lengths}], RANGES_ARROW)
                    start, lengths, size = start + size, [], 0
                if length is not None:
                    lengths.append(length)
                    size += length

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in batch.to_pylist()):
            store, at = _filesystem(part["path"])
            with store.open_input_file(at) as file:
                file.seek(part["start"])
                data, at = file.read(sum(part["lengths"])), 0
            rows = []
            for length in part["lengths"]:
                rows.append(parse_record(data[at : at + length]))
                at += length
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS_ARROW)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, RECORDS_ARROW)

    count = max(1, packages.count())
    ranges = packages.select("path").repartition(count).mapInArrow(locate, "path string, start long, lengths array<long>")
    return ranges.repartition(4 * count).mapInArrow(fetch, RECORDS)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Pages (record_id, url, html) as archive records: of equal payloads the first is stored, others refer to it.

    The payload is the html in UTF-8, empty for null. Short payloads are always stored, as are rows without an id, and
    repeated rows stay as many as they are. Other columns are ignored; no pages give no records. Only ids are gathered
    by digest; the html itself is not shuffled unless the list of revisits is large.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.encode(F.lit(""), "UTF-8"))
    pages = pages.select("record_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha2("payload", 256))
    pages = pages.withColumn("payload_bytes", F.length("payload").cast("long"))
    ids = pages.where(F.col("payload_bytes") >= MIN_SHARED_BYTES).select("record_id", "payload_digest")
    shared = ids.groupBy("payload_digest").agg(F.min("record_id").alias("refers_to"), F.count("*").alias("n"))
    shared = written(shared.where("n > 1").drop("n"), "shared_payloads")  # so that the join can split a frequent one
    revisits = written(ids.join(shared, "payload_digest").where("record_id <> refers_to"), "revisits").distinct()
    return pages.join(revisits, ["record_id", "payload_digest"], "left").withColumn(
        "record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page, read the archives back, and list what each record holds."""
    pages = read(spark, data_dir, "pages").select(F.col("page_id").alias("record_id"), "url", "html")
    packages = write_archives(with_revisits(pages), new_work_path(spark, "archives"))
    return read_archives(packages).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
