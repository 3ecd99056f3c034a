"""Web archives in WARC form with a two-level capture index.

Every task writes its pages as one archive of separately compressed records. The index holds one line
per capture, sorted by the URL with its host reversed, in compressed blocks. Each index part has a
sparse directory with the first key of every block. A lookup finds the part, then the block, by
binary search, reads that range of the index, and then the record's range of the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldgrade.llm.corpus import documents, rows_of, stored
from fieldgrade.session import work_path

BLOCK_LINES = 1000
DATE = "1970-01-01T00:00:00Z"


def reversed_host_key(url: str | None) -> str:
    """``com,example,www)/path?query`` for sorting; a text that is no URL stands for itself."""
    try:
        parts = urlsplit(url or "")
    except ValueError:
        return url or ""
    host, _, port = parts.netloc.rpartition("@")[2].lower().partition(":")
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{':' + port if port else ''}){parts.path or '/'}{query}" if host else url or ""


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One compressed record; a revisit keeps the HTTP header and leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    content = http + (payload if refers_to is None else b"")
    # Line ends in a URL would end its header line.
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{uuid.UUID(int=page_id % 2**64).urn}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{uuid.UUID(int=refers_to % 2**64).urn}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(content)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + content + b"\r\n\r\n", 6, mtime=0)


def parse(packed: bytes) -> dict:
    """Page id, type, digest, payload length, referred page and payload (none for revisits) of one record."""
    head, _, content = gzip.decompress(packed).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = content[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda urn: (uuid.UUID(urn.strip("<>")).int + 2**63) % 2**64 - 2**63
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"], "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "refers_to": number(fields["WARC-Refers-To"]) if revisit else None,
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder``; (key, page_id, file, offset, length) of all records.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the smallest id is a
    response and the others revisit it. A null html is an empty payload, a null url an empty one.
    Each task attempt writes a file of its own, and only files of finished tasks are referred to.
    """
    pages = documents(pages, "url", "html", key="page_id")
    marks = pages.select("page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"), F.octet_length(F.coalesce("html", F.lit(""))).alias("size")).where(F.col("size") >= least_bytes)
    firsts = marks.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    revisits = stored(marks.join(firsts, "digest").where("page_id != refers_to").select(F.col("page_id").alias("doc_id"), "refers_to"), "revisits")
    rows = rows_of(pages.withColumnRenamed("page_id", "doc_id"), revisits, "left").select("doc_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        system, base = fs.FileSystem.from_uri(folder)
        name, at = f"archive-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.gz", 0
        with system.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                found = []
                for page in batch.to_pylist():
                    packed = record(page["doc_id"], page["url"], (page["html"] or "").encode(), page["refers_to"])
                    out.write(packed)
                    found.append({"key": reversed_host_key(page["url"]), "page_id": page["doc_id"], "file": name, "offset": at, "length": len(packed)})
                    at += len(packed)
                yield pa.RecordBatch.from_pylist(found, schema=_CAPTURE)

    make_folder(folder)
    return stored(rows.mapInArrow(write, "key string, page_id long, file string, offset long, length long"), "captures")


_CAPTURE = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def make_folder(folder: str) -> None:
    system, base = fs.FileSystem.from_uri(folder)
    system.create_dir(base)


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> list[tuple[str, int, str]]:
    """Write the capture index; first key, first page and name of each part, in order."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        lines: list[dict] = []
        name, directory, at = f"index-{uuid.uuid4().hex}", [], 0
        with system.open_output_stream(f"{base}/{name}.cdx", compression=None) as out:
            def close_block():
                nonlocal at
                packed = gzip.compress("\n".join(json.dumps(list(r.values())) for r in lines).encode(), 6, mtime=0)
                directory.append([lines[0]["key"], lines[0]["page_id"], at, len(packed)])
                out.write(packed)
                at += len(packed)
                lines.clear()

            for batch in batches:
                for row in batch.to_pylist():
                    lines.append(row)
                    if len(lines) == block_lines:
                        close_block()
            if lines:
                close_block()
        with system.open_output_stream(f"{base}/{name}.directory", compression=None) as out:
            out.write(json.dumps(directory).encode())
        if directory:
            yield pa.RecordBatch.from_pydict({"key": [directory[0][0]], "page_id": [directory[0][1]], "name": [name]})

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id")
    return sorted((r.key, r.page_id, r.name) for r in ordered.mapInArrow(write, "key string, page_id long, name string").collect())


class CaptureIndex:
    """Binary search in an index; the directory and block read last stay in memory."""

    def __init__(self, folder: str, parts: list[tuple[str, int, str]]):
        self.system, self.base = fs.FileSystem.from_uri(folder)
        self.parts, self.part, self.block = parts, None, None

    def find(self, key: str, page_id: int) -> tuple[str, int, int] | None:
        """File, offset and length of a capture."""
        place = bisect_right(self.parts, (key, page_id, "~")) - 1
        if place < 0:
            return None
        name = self.parts[place][2]
        if self.part != name:
            with self.system.open_input_file(f"{self.base}/{name}.directory") as file:
                self.directory, self.part, self.block = json.loads(file.read()), name, None
        block = bisect_right(self.directory, [key, page_id, float("inf")]) - 1
        if self.block != block:
            _, _, at, length = self.directory[block]
            with self.system.open_input_file(f"{self.base}/{name}.cdx") as file:
                file.seek(at)
                self.lines, self.block = [json.loads(x) for x in gzip.decompress(file.read(length)).decode().split("\n")], block
        line = bisect_right(self.lines, [key, page_id, "~"]) - 1
        return tuple(self.lines[line][2:]) if line >= 0 and self.lines[line][:2] == [key, page_id] else None


def read_captures(wanted: DataFrame, folder: str, parts: list[tuple[str, int, str]]) -> DataFrame:
    """The records of ``wanted`` (page_id, url), looked up in the index and read by range; missing ones are left out."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder, parts)
        for batch in batches:
            keys = sorted((reversed_host_key(r["url"]), r["page_id"]) for r in batch.to_pylist())
            found = [f for f in (index.find(*k) for k in keys) if f]
            yield pa.RecordBatch.from_pylist([dict(zip(("file", "offset", "length"), f, strict=True)) for f in found], schema=pa.schema(list(_CAPTURE)[2:]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        name = file = None
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if r["file"] != name:
                    name, file = r["file"], system.open_input_file(f"{base}/{r['file']}")
                file.seek(r["offset"])
                rows.append(parse(file.read(r["length"])))
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)

    places = wanted.select("page_id", "url").mapInArrow(find, "file string, offset long, length long")
    # With a number of its own the exchange is not merged into few tasks, small as its rows are against the records.
    tasks = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (places.repartition(tasks, "file", F.floor(F.col("offset") / (16 << 20))).sortWithinPartitions("file", "offset")
            .mapInArrow(read, "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"))


_RECORD = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("refers_to", pa.int64()), ("payload", pa.binary())])


def archive_and_read(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive and index all pages in the shared folder, then read every record back through the index.

    A response's length and digest are taken anew from the payload that was read. Rows without a
    page_id go, and rows that repeat one are one page, as ``corpus.documents`` says.
    """
    folder = work_path(pages.sparkSession, "warc")
    parts = write_index(write_archives(pages, folder, least_bytes), folder)
    rows = read_captures(documents(pages, "url", key="page_id"), folder, parts)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = batch.to_pylist()
            for r in out:
                payload = r.pop("payload")
                if payload is not None:
                    r["payload_bytes"], r["payload_digest"] = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(list(_RECORD)[:-1]))

    return rows.mapInArrow(verify, rows.drop("payload").schema).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
