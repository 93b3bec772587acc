"""WARC records in ZIP packages, read in place.

A package is a ZIP file that stores its members without compression: the archive
(WARC records, each a gzip member of its own) and an index of the records. A
reader finds the members through the ZIP directory, takes the records' places
from the index and reads just those ranges; nothing is unpacked.

Tasks write packages of bounded size under names of their own. A package counts
once the list of packages, itself a table, names it; what a lost or repeated task
left behind is in no list.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import read_table, written
from shelfmark.session import scratch_path

#: Bytes of records after which a package is closed.
PACKAGE_BYTES = 64 << 20
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Bytes to read at once for neighbouring records.
READ_BYTES = 8 << 20

RECORD_SCHEMA = ("record_type string, record_id string, refers_to string, uri string, payload_digest string, "
                 "payload_bytes long, payload binary")


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URL and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", path))


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_type: str, record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None,
           date: str) -> bytes:
    """One WARC record: an HTTP response, of which a revisit keeps only the header."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if record_type == "revisit" else http + payload
    fields = [("WARC-Type", record_type), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", uri and re.sub(r"\s", "%20", uri)), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("WARC-Refers-To", refers_to and f"<{refers_to}>"),
              ("WARC-Profile", refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parsed(raw: bytes) -> tuple:
    """A record as a row of RECORD_SCHEMA. The digest and size of a payload that is there are worked out anew."""
    head, _, body = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    there = fields["WARC-Type"] != "revisit"
    size = len(payload) if there else int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = digest_of(payload) if there else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return (fields["WARC-Type"], bare("WARC-Record-ID"), bare("WARC-Refers-To"), fields.get("WARC-Target-URI"), digest, size,
            payload if there else None)


class PackageWriter:
    """Writes records into one ZIP package; the sizes are open until the end, so the large format is always used."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.zip"
        system, path = opened(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.archive = self.zip.open(ARCHIVE, "w", force_zip64=True)
        self.places: list[str] = []
        self.size = 0

    def add(self, raw: bytes, record_id: str) -> None:
        packed = gzip.compress(raw, 1, mtime=0)
        self.archive.write(packed)
        self.places.append(json.dumps({"id": record_id, "offset": self.size, "length": len(packed)}))
        self.size += len(packed)

    def close(self) -> str:
        self.archive.close()
        with self.zip.open(INDEX, "w", force_zip64=True) as index:
            index.write("\n".join(self.places).encode())
        self.zip.close()
        self.out.close()
        return self.path


def stored_members(read: Callable[[int, int], bytes], size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member of a ZIP file, from its directory. ``read(offset, length)`` reads a range."""
    tail_at = max(0, size - 65_557 - 20)  # the end record with the longest comment, and the locator before it
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    entries, length, offset = struct.unpack_from("<HLL", tail, end + 10)
    if end >= 20 and tail[end - 20: end - 16] == b"PK\6\7":
        wide = read(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        entries, length, offset = struct.unpack_from("<QQQ", wide, 32)
    directory, at, members = read(offset, length), 0, {}
    for _ in range(entries):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, names, extras, notes = struct.unpack_from("<LLHHH", directory, at + 20)
        start, = struct.unpack_from("<L", directory, at + 42)
        name = directory[at + 46: at + 46 + names].decode()
        extra, k = directory[at + 46 + names: at + 46 + names + extras], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # the large format holds, in this order, only the values that didn't fit
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                full, packed, start = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, start))
            k += 4 + n
        if method == 0:
            names_here, extras_here = struct.unpack("<HH", read(start + 26, 4))
            members[name] = (start + 30 + names_here + extras_here, packed)
        at += 46 + names + extras + notes
    return members


def package_records(path: str) -> Iterator[tuple]:
    """The records of a package in order, as rows of RECORD_SCHEMA."""
    system, inner = opened(path)
    with system.open_input_file(inner) as file:
        def read(offset: int, length: int) -> bytes:
            file.seek(offset)
            return file.read(length)

        members = stored_members(read, file.size())
        base, _ = members[ARCHIVE]
        places = [json.loads(line) for line in read(*members[INDEX]).splitlines()]
        at = 0
        while at < len(places):  # neighbours are fetched together
            first, last = places[at]["offset"], at
            while last + 1 < len(places) and places[last + 1]["offset"] + places[last + 1]["length"] - first <= READ_BYTES:
                last += 1
            block = read(base + first, places[last]["offset"] + places[last]["length"] - first)
            for p in places[at: last + 1]:
                yield parsed(gzip.decompress(block[p["offset"] - first: p["offset"] - first + p["length"]]))
            at = last + 1


def write_packages(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write pages (page_id, url, html) as WARC records into packages under ``folder``; returns their list (path, records).

    Of pages with equal payloads the one with the largest page_id is a response, and the others refer to it. A null
    html is an empty payload, a null url is left out. Rows that repeat the largest page_id are responses as well; a
    null page_id is smaller than any other and referred to only if there is no other. An empty table gives no packages.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce("html", F.lit(""))
    digest = F.unhex(F.sha1(body))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", body.alias("html"), digest.alias("digest"))
    repeated = written(pages.groupBy(F.col("digest").alias("same")).agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                       .where("n > 1").select("same", "first_id"), "repeated-payloads")
    pages = (pages.join(repeated, F.col("digest") == F.col("same"), "left")
             .select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("first_id")))
    name = lambda n: f"urn:page:{'' if n is None else n}"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = lambda p: pa.RecordBatch.from_pydict({"path": [p.close()], "records": [len(p.places)]})
        package = None
        for batch in batches:
            for page_id, url, html, first in zip(*(c.to_pylist() for c in batch.columns)):
                package = package or PackageWriter(folder)
                payload = html.encode("utf-8", "surrogatepass")
                raw = record("response" if first is None else "revisit", name(page_id), url, payload, digest_of(payload),
                             None if first is None else name(first), date)
                package.add(raw, name(page_id))
                if package.size >= PACKAGE_BYTES:
                    yield listed(package)
                    package = None
        if package:
            yield listed(package)

    return written(pages.mapInArrow(work, "path string, records long"), "packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """The WARC records of the packages in column ``path``, as RECORD_SCHEMA. A revisit has no payload."""
    schema = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                for row in package_records(path):
                    rows.append(row)
                    size += len(row[-1] or b"") + 200
                    if size >= READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    paths = packages.select("path")
    return paths.repartition(max(1, packages.sparkSession.sparkContext.defaultParallelism)).mapInArrow(work, RECORD_SCHEMA)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a data folder and list the records that are read back, one row per page."""
    records = read_packages(write_packages(read_table(spark, folder, "pages"), scratch_path(spark, "archives")))
    number = lambda c: F.nullif(F.regexp_replace(c, "^urn:page:", ""), F.lit("")).cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number("refers_to").alias("refers_to"))
