"""Writes pages as web archives (WARC) and reads archives back, damaged ones too.

An archive is a gzip file with one member per record. Pages with the same
payload are stored once: one of them is a response, the others are revisit
records that name it.

The reader checks every record: its member must decompress, begin with a
version line, have the length its header states and the digest it names. Where a
check fails, the reader searches on from the failed record for the next byte
that begins a valid member, or a version line in an uncompressed archive, and
goes on there. The bytes in between are reported as a gap; records after the
damage are not lost.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from .files import NewFile, StoredFile, full_url
from .tables import open_table, stored, text_or_empty

_VERSION = b"WARC/1."
_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_GZIP = b"\x1f\x8b\x08"
_CHUNK = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"

RECORDS = (
    "path string, start long, gap_bytes long, gap_reason string, page_id long, url string, record_type string,"
    " payload_bytes long, payload_digest string, refers_to long, payload binary"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """An uncompressed WARC record: a response with ``payload``, or a revisit that names the page it repeats."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_PAGE}{'' if page_id is None else page_id}>"),
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", f"<{_PAGE}{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    c = zlib.compressobj(1, zlib.DEFLATED, 31)
    return c.compress(record) + c.flush()


@dataclass
class Record:
    start: int
    end: int
    fields: dict[str, str]
    block: bytes


@dataclass
class Gap:
    start: int
    end: int
    reason: str


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _checked(start: int, end: int, record: bytes) -> Record:
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found or not head.startswith(_VERSION):
        raise ValueError("no record header")
    if _VERSION_LINE.search(head, 1):
        raise ValueError("header runs into another record")
    fields = _fields(head)
    length = fields.get("content-length", "")
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("length differs from header")
    block = rest[:-4]
    stated = fields.get("warc-block-digest")
    if stated and stated != f"sha1:{digest(block)}":
        raise ValueError("digest differs from header")
    return Record(start, end, fields, block)


def _read_member(file: StoredFile, start: int) -> Record:
    d, at, parts, size = zlib.decompressobj(31), start, [], 0
    while not d.eof:
        chunk = file.read(at, _CHUNK)
        if not chunk:
            raise ValueError("member is cut short")
        at += len(chunk)
        try:
            parts.append(d.decompress(chunk))
        except zlib.error:
            raise ValueError("member doesn't decompress") from None
        size += len(parts[-1])
        if size >= len(_VERSION) and not b"".join(parts[:1] if len(parts[0]) >= len(_VERSION) else parts).startswith(_VERSION):
            raise ValueError("member holds no record")
    return _checked(start, at - len(d.unused_data), b"".join(parts))


def _read_plain(file: StoredFile, start: int) -> Record:
    n = _CHUNK
    while b"\r\n\r\n" not in (head := file.read(start, n)):
        if start + n >= file.size:
            raise ValueError("header is cut short")
        n *= 2
    head = head[: head.index(b"\r\n\r\n") + 4]
    length = _fields(head[:-4]).get("content-length", "")
    if not length.isdigit():
        raise ValueError("no length in header")
    end = start + len(head) + int(length) + 4
    if end > file.size:
        raise ValueError("record is cut short")
    return _checked(start, end, file.read(start, end - start))


def _read_record(file: StoredFile, start: int) -> Record:
    mark = file.read(start, len(_VERSION))
    if mark.startswith(_GZIP):
        return _read_member(file, start)
    if mark == _VERSION:
        return _read_plain(file, start)
    raise ValueError("no record begins here")


def _next_mark(file: StoredFile, at: int) -> int:
    """The next place from ``at`` where a member or a version line could begin, or the file's end."""
    overlap = len(_VERSION) - 1
    while at < file.size:
        window = file.read(at, _CHUNK)
        found = [i for i in (window.find(_GZIP), window.find(_VERSION)) if i >= 0]
        if found:
            return at + min(found)
        at += max(1, len(window) - overlap)
    return file.size


def salvage(file: StoredFile) -> Iterator[Record | Gap]:
    """All valid records of an archive in order, and a gap for each run of bytes that belongs to none."""
    at = 0
    while at < file.size:
        try:
            record = _read_record(file, at)
        except ValueError as e:
            start, reason, record = at, str(e), None
            while record is None and (at := _next_mark(file, at + 1)) < file.size:
                try:
                    record = _read_record(file, at)
                except ValueError:
                    pass
            yield Gap(start, at, reason)
        if record:
            yield record
            at = record.end


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """One record per row of ``page_id``, ``url`` and ``html``; returns a stored table of the archives' paths.

    Of rows with equal html, the one with the largest page_id is the response.
    Null html counts as empty, a null url as an empty one. A row without a
    page_id is a revisit if another row with its html has one. Rows that repeat
    the response's id are responses too. Other columns are ignored.
    """
    keyed = pages.select("page_id", "url", text_or_empty("html").alias("html")).withColumn("key", F.sha1(F.col("html").cast("binary")))
    # Only payloads that occur more than once are joined: few and short rows, next to the pages.
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.max("page_id").alias("first")).where("n > 1 and first is not null")
    rows = keyed.join(shared.select("key", "first"), "key", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )

    folder = full_url(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                archive = archive or NewFile(folder, "pages")
                archive.write(_member(page_record(page_id, url, html.encode("utf-8", "replace"), refers_to)))
        if archive:
            archive.close()
            yield pa.RecordBatch.from_pydict({"path": [archive.url], "bytes": [archive.size]})

    return stored(rows.mapInArrow(write, "path string, bytes long"), "archives")


def _page(name: str | None) -> int | None:
    number = (name or "").strip("<>").removeprefix(_PAGE)
    return int(number) if number.lstrip("-").isdigit() else None


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Rows of ``RECORDS`` for the archives that the column ``path`` lists.

    A gap has its bytes and reason, and no record columns; a record has no gap
    columns. A revisit has the size and digest of the payload it stands for,
    and a null payload.
    """
    def row(path: str, x: Record | Gap) -> tuple:
        if isinstance(x, Gap):
            return path, x.start, x.end - x.start, x.reason, None, None, None, None, None, None, None
        head, _, payload = x.block.partition(b"\r\n\r\n")
        kind = x.fields.get("warc-type")
        stated = x.fields.get("warc-payload-digest", "").removeprefix("sha1:")
        if kind == "response":
            size, own = len(payload), digest(payload)
        else:
            size, own, payload = int(_fields(head).get("content-length", "0")), stated, None
        return (
            path, x.start, None, None, _page(x.fields.get("warc-record-id")), x.fields.get("warc-target-uri"), kind,
            size, own, _page(x.fields.get("warc-refers-to")), payload if with_payload else None,
        )

    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    types = [kinds[c.split()[1]] for c in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for path in (p for b in batches for p in b.column(0).to_pylist()):
            file, rows, held = StoredFile(path), [], 0
            for x in salvage(file):
                rows.append(row(path, x))
                held += len(rows[-1][-1] or b"") + 200
                if held > _CHUNK * 64:
                    yield batch(rows)
                    rows, held = [], 0
            file.close()
            if rows:
                yield batch(rows)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, reads the archives back and tells how each page is recorded."""
    archives = write_archives(open_table(spark, folder, "pages"), session.new_run_dir(spark, "web-archives"))
    return read_archives(archives, with_payload=False).where("record_type is not null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
