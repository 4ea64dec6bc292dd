"""WARC archives of web pages: writing, normalising whole-file gzip, and reading single records.

Some archives are compressed as one gzip stream, so a record in the middle can't be
reached without inflating all that stands before it.  The normaliser inflates
such a stream once, writes every record again as a gzip member of its own, and
notes where each member starts in an index beside the archive.  Readers then
seek to the records they want, and many tasks can share one archive.

Archives lie in any folder that ``pyarrow.fs`` can open.  A task writes files under
new names and reports them in its result; files of a task that was lost are never
named there and are not read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import written

#: Bytes of a record's block held in memory while it is copied.
COPY_BYTES = 1 << 20
INDEX_SUFFIX = ".index.jsonl"
RECORD_ID = "<urn:page:{}>"

RECORD_SCHEMA = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, refers_to``: the smallest page id with the same payload, NULL for that page itself.

    Payloads under ``least_bytes`` never refer to another page.  A NULL payload is
    the empty one.  Repeated rows stay, and those of the smallest id are all full
    records; a NULL id is never referred to, and refers to no other NULL id.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    ids = pages.select("page_id", "digest", F.octet_length("html").alias("size"))
    first = ids.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    # Only ids and digests meet by payload; the payloads themselves are dealt out by page.
    revisits = (
        ids.join(first, "digest")
        .where(~F.col("page_id").eqNullSafe(F.col("first_id")))
        .select(F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), F.col("first_id").alias("refers_to"))
        .distinct()
    )
    same = F.col("page_id").eqNullSafe(F.col("revisit_id")) & (F.col("digest") == F.col("revisit_digest"))
    return pages.join(revisits.hint("shuffle_hash"), same, "left").select("page_id", "url", "html", "refers_to")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has no payload but keeps its digest and length."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else json.dumps(url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": RECORD_ID.format(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_whole_file_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Writes ``page_id, url, html, refers_to`` as one gzip stream per partition; returns the ``archive`` names.

    A NULL ``html`` is an empty payload.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, stream = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            if stream is None:
                system.create_dir(path)
                target = system.open_output_stream(f"{path}/{name}", compression=None)
                stream = gzip.GzipFile(fileobj=target, mode="wb", compresslevel=6, mtime=0)
            for row in zip(*(batch.column(column) for column in ("page_id", "url", "html", "refers_to"))):
                page_id, url, html, refers_to = (value.as_py() for value in row)
                stream.write(record_bytes(page_id, url, (html or "").encode(), refers_to, date))
        if stream is not None:
            stream.close()
            target.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["archive"])

    return written(pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "archive string"), "archives")


def read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """The next record's header lines, or None at the end; blank lines before the record are skipped."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    headers = {"": line.decode()}
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError("the archive ends within a record's header")
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
        headers[""] += line.decode("utf-8", "replace")
    return headers


def split_members(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Copies every record of an inflated stream to a gzip member of its own; yields offset, length and headers."""
    offset = 0
    while (headers := read_headers(source)) is not None:
        member = zlib.compressobj(6, zlib.DEFLATED, 31)
        length = 0
        left = int(headers["content-length"])
        parts = [headers[""].encode() + b"\r\n"]
        while parts:
            length += target.write(member.compress(parts.pop()))
            if left:
                part = source.read(min(left, COPY_BYTES))
                if not part:
                    raise ValueError("the archive ends within a record")
                left -= len(part)
                parts = [part]
        length += target.write(member.compress(b"\r\n\r\n") + member.flush())
        yield offset, length, headers
        offset += length


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites every ``archive`` with a gzip member per record; returns the index of all records.

    The index has ``archive, offset, length, record_id, record_type`` and also lies
    beside each new archive as JSON lines.  A broken archive fails its task with a
    ``ValueError``.  A gzip stream can only be inflated from its start, so one
    archive is the work of one task, in bounded memory.
    """
    names = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                system.create_dir(path)
                name = f"{uuid.uuid4().hex}.warc.gz"
                source_system, source_path = open_folder(archive)
                with (
                    source_system.open_input_stream(source_path, compression=None) as packed,
                    gzip.GzipFile(fileobj=packed) as source,
                    system.open_output_stream(f"{path}/{name}", compression=None) as target,
                ):
                    rows = [
                        (f"{folder}/{name}", offset, length, headers.get("warc-record-id"), headers.get("warc-type"))
                        for offset, length, headers in split_members(source, target)
                    ]
                with system.open_output_stream(f"{path}/{name}{INDEX_SUFFIX}") as index:
                    index.write("".join(json.dumps(dict(zip(names[1:], row[1:]))) + "\n" for row in rows).encode())
                columns = zip(*rows) if rows else [[]] * len(names)
                types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return written(spread.mapInArrow(run, INDEX_SCHEMA), "archive-index")


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, each inflated from its own place in the archive.

    ``payload`` is NULL for revisits; digest and length are those of the full payload.
    """
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def parse(member: bytes) -> tuple:
        stream = io.BytesIO(gzip.decompress(member))
        headers = read_headers(stream)
        http, _, payload = stream.read(int(headers["content-length"])).partition(b"\r\n\r\n")
        revisit = headers["warc-type"] == "revisit"
        length = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
        digest = headers["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload)
        url = headers.get("warc-target-uri")
        return (
            _page_of(headers["warc-record-id"]),
            None if url is None else json.loads(url),
            None if revisit else payload,
            length,
            digest,
            headers["warc-type"],
            _page_of(headers.get("warc-refers-to")),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: tuple[str, pa.NativeFile] | None = None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch.column(name).to_pylist() for name in ("archive", "offset", "length"))):
                if opened is None or opened[0] != archive:
                    system, path = open_folder(archive)
                    opened = archive, system.open_input_file(path)
                rows.append(parse(opened[1].read_at(length, offset)))
                if len(rows) == 256:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return index.select("archive", "offset", "length").mapInArrow(run, RECORD_SCHEMA)
