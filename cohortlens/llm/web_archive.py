"""WARC archives in seekable Zstandard files.

Records are packed into frames that decompress on their own.  A seek table at
the end of the file lists the frames' sizes, and an index maps every record to
its frame and to its place in the decompressed frame, so one record is read
without the rest of the archive.  A page whose payload another record holds is
written as a revisit, without the payload.
"""

from __future__ import annotations

import hashlib
import struct
import urllib.parse
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.files import new_name, open_store
from cohortlens.llm.tables import read, stored
from cohortlens.sources import storage

FRAME_BYTES = 1 << 20
#: Payloads below this size are stored in every record.
REVISIT_BYTES = 1000

#: The seekable Zstandard format: a skippable frame with a table of sizes and a footer.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ID = "urn:page:"


class ArchiveWriter:
    """Packs records into independent frames and appends the seek table on closing."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.sink, self.packer = store.open_output_stream(path, compression=None), zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.waiting, self.size = [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame number and place in the frame of the record."""
        if self.size and self.size + len(record) > FRAME_BYTES:
            self._end_frame()
        place = len(self.frames), self.size
        self.waiting.append(record)
        self.size += len(record)
        return place

    def _end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.waiting))
        self.sink.write(packed)
        self.frames.append((len(packed), self.size))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.sink.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.sink.close()


class ArchiveReader:
    """Reads single frames of a seekable Zstandard file."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        table = self.file.read_at(8 * frames, size - 9 - 8 * frames)
        self.starts, at = [], 0
        for packed, _ in struct.iter_unpack("<II", table):
            self.starts.append((at, packed))
            at += packed
        self.number, self.content = -1, b""

    def record(self, frame: int, offset: int, length: int) -> bytes:
        if frame != self.number:
            at, packed = self.starts[frame]
            self.number, self.content = frame, zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at))
        return self.content[offset:offset + length]


def _lines(*fields: tuple[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields).encode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with the payload, or a revisit record that refers to another page's."""
    digest = hashlib.sha1(payload).hexdigest()
    name = f"none-{uuid.uuid4().hex}" if page_id is None else page_id
    content = b"HTTP/1.1 200 OK\r\n" + _lines(("Content-Type", "text/html; charset=utf-8"),
                                              ("Content-Length", len(payload))) + b"\r\n"
    content += payload if refers_to is None else b""
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{_ID}{name}>"),
              ("WARC-Date", date), ("WARC-Target-URI", urllib.parse.quote(url or f"{_ID}{name}", safe="!#$%&'()*+,/:;=?@[]~")),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<{_ID}{refers_to}>")]
    return b"WARC/1.1\r\n" + _lines(*fields, ("Content-Length", len(content))) + b"\r\n" + content + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record; a damaged payload is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']} doesn't match its digest")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def revisits(pages: DataFrame) -> DataFrame:
    """(page, refers_to) for pages (page_id, html) whose payload the page with the largest id holds."""
    hashed = stored(pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size"))
                    .filter(F.col("size") >= REVISIT_BYTES).drop("size"), "web-archive")
    holders = hashed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    return hashed.join(holders.filter("n > 1").repartition("refers_to"), "digest").filter(
        "page_id != refers_to").select(F.col("page_id").alias("page"), "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record for every page (page_id, url, html) under ``folder``; returns the record index.

    Index columns: page_id, file, frame, offset, length.  A null html is an empty
    payload and a null url is replaced by the record's id.  A page
    without an id gets a record id of its own and is always a response; repeated
    rows have a record each.  Pages that share an id must have the same html.  Other columns are ignored; without pages no file is written.
    """
    store, path = open_store(folder)
    store.create_dir(path)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name = None, new_name("pages", TaskContext.get().partitionId(), "warc.zst")
        for batch in batches:
            if not batch.num_rows:
                continue
            out, places = out or ArchiveWriter(f"{folder}/{name}"), []
            for page_id, url, html, refers_to in zip(*batch.columns):
                record = warc_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                places.append((*out.add(record), len(record)))
            frame, offset, length = zip(*places)
            yield pa.record_batch([batch.column(0), pa.array([name] * len(places)), pa.array(frame, pa.int32()),
                                   pa.array(offset, pa.int64()), pa.array(length, pa.int64())],
                                  ["page_id", "file", "frame", "offset", "length"])
        if out:
            out.close()

    rows = pages.select("page_id", "url", "html").join(
        revisits(pages), F.col("page_id") == F.col("page"), "left").select("page_id", "url", "html", "refers_to")
    return stored(rows.mapInArrow(write, "page_id long, file string, frame int, offset long, length long"), "web-archive")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the index's records: page_id, url, payload_bytes, payload_digest, record_type, refers_to, html.

    A revisit has a null html; its size and digest are those of the payload it refers to.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            rows = []
            for file, frame, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "frame", "offset", "length"))):
                if file != name:
                    name, reader = file, ArchiveReader(f"{folder}/{file}")
                fields, http, payload = parse_record(reader.record(frame, offset, length))
                ids = {k: v.strip("<>").removeprefix(_ID) for k, v in fields.items() if k in ("WARC-Record-ID", "WARC-Refers-To")}
                ids = {k: int(v) for k, v in ids.items() if not v.startswith("none-")}
                rows.append((ids.get("WARC-Record-ID"), fields["WARC-Target-URI"], int(http["Content-Length"]),
                             fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"],
                             ids.get("WARC-Refers-To"), payload.decode() if fields["WARC-Type"] == "response" else None))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
            names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
            yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    return index.mapInArrow(check, "page_id long, url string, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long, html string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list what the archives hold."""
    folder = storage.run_dir(spark, "web-archive")
    return read_archives(write_archives(read(spark, data_dir, "pages"), folder), folder).drop("url", "html")
