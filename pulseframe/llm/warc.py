"""WARC archives with an index of byte ranges: writing pages, and reading selected records back.

Each writing task appends one gzip member per record to an archive of its own and returns the index
rows: archive, offset, length, URL and payload digest. The index is stored as a table, which only
holds rows of tasks that succeeded; an archive left by a lost task has no index rows and is never
read. Reading starts from the index: the wanted byte ranges are sorted by archive and offset, close
ranges are joined into one read, and each record is unpacked from its own member.

Of records with the same payload, the one with the largest id holds it as a response; the others are
revisits that name it. Payloads smaller than ``min_revisit_bytes`` are always stored as responses.
Length and digest of a response are taken from the body that was read; where they differ from its header, or
where a record can't be unpacked, the row is not ``intact``. Null payloads are empty ones, null URLs are written as an empty target. Ids should be unique; rows
that repeat one are written and read as records of their own.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.shared import Intermediates, read_table

RANGE_GAP = 64 * 1024
RANGE_BYTES = 8 * 1024 * 1024
INDEX_SCHEMA = "archive string, offset long, length long, url string, payload_digest string, page_id long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, intact boolean"
)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path on it; a path without a scheme is a local one."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    folder = re.sub("^s3[an]://", "s3://", folder)  # Spark's names for S3
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One record as its own gzip member. A revisit has no body; it names the response's record."""
    revisit = refers_to is not None
    body = b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": len(payload),
        **({"WARC-Refers-To": f"<urn:page:{refers_to}>"} if revisit else {}),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(level=4, wbits=31)
    return pack.compress(head.encode()) + pack.compress(body + b"\r\n\r\n") + pack.flush()


def parse_record(member: bytes) -> dict:
    """The fields and body of one record's gzip member."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    identifier = lambda name: None if (v := fields[name][10:-1]) == "None" else int(v)
    stated = (int(fields["WARC-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    payload = rest[: int(fields["Content-Length"])]
    size, digest = (len(payload), payload_digest(payload)) if fields["WARC-Type"] == "response" else stated
    return {
        "page_id": identifier("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": identifier("WARC-Refers-To") if "WARC-Refers-To" in fields else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
        "intact": (size, digest) == stated,
    }


def read_record(member: bytes, page_id: int | None, url: str | None) -> dict:
    """The record, or what the index knows of it if it can't be unpacked."""
    try:
        return parse_record(member)
    except (zlib.error, KeyError, ValueError):
        nothing = dict.fromkeys(field.split()[0] for field in RECORD_SCHEMA.split(", "))
        return nothing | {"page_id": page_id, "url": url, "intact": False}


def with_revisits(pages: DataFrame, tables: Intermediates, min_revisit_bytes: int = 0) -> DataFrame:
    """Adds ``digest`` and ``refers_to`` (the page holding the payload, null for responses) to the pages."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [(p.as_py() or "").encode() for p in batch.column("html")]
            cells = [batch.column("page_id"), [payload_digest(p) for p in payloads], [len(p) for p in payloads]]
            yield pa.RecordBatch.from_arrays([pa.array(cells[0]), *map(pa.array, cells[1:])], ["page_id", "digest", "size"])

    known = pages.select("page_id", "html").mapInArrow(digests, "page_id long, digest string, size long")
    known = tables.table(known, "digests")
    repeated = known.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    repeated = repeated.agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = known.join(repeated, "digest").where("page_id <> holder")
    revisits = revisits.select("page_id", F.col("holder").alias("refers_to")).distinct()
    return pages.select("page_id", "url", "html").join(revisits, "page_id", "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes one archive per task into ``folder``; returns the index rows, to be stored before use."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(posixpath.join(root, name), compression=None) as out:
            for batch in batches:
                index = []
                for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                    payload = (html.as_py() or "").encode()
                    digest = payload_digest(payload)
                    record = record_bytes(page_id.as_py(), url.as_py(), payload, digest, refers_to.as_py())
                    out.write(record)
                    index.append((name, offset, len(record), url.as_py(), digest, page_id.as_py()))
                    offset += len(record)
                if index:
                    yield _batch(index, INDEX_SCHEMA)

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX_SCHEMA)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [f.split() for f in schema.split(", ")]
    columns = [pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*rows), fields)]
    return pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])


def joined_ranges(wanted: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Sorted (offset, length) pairs as fewer reads: (start, end, pairs); a read stays below 8 MB unless one record is larger."""
    start, end, held = 0, 0, []
    for offset, length in wanted:
        if held and (offset - end > RANGE_GAP or offset + length - start > RANGE_BYTES):
            yield start, end, held
            held = []
        if not held:
            start = offset
        end = offset + length
        held.append((offset, length))
    if held:
        yield start, end, held


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Reads the records of the given index rows. Without payloads, that column is null."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for batch in batches:
            archives: dict[str, list] = {}
            indexed: dict[tuple[str, int], tuple] = {}
            for name, offset, length, *page in zip(*(batch.column(c).to_pylist() for c in located)):
                archives.setdefault(name, []).append((offset, length))
                indexed[name, offset] = page
            for name, spans in archives.items():
                with files.open_input_file(posixpath.join(root, name)) as archive:
                    for start, end, held in joined_ranges(spans):
                        data = archive.read_at(end - start, start)
                        records = [read_record(data[o - start : o - start + n], *indexed[name, o]) for o, n in held]
                        keep = (lambda r: r) if with_payload else (lambda r: r | {"payload": None})
                        yield _batch([tuple(keep(r).values()) for r in records], RECORD_SCHEMA)

    located = ("archive", "offset", "length", "page_id", "url")
    ranges = index.select(*located).repartitionByRange("archive", "offset")
    return ranges.sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page to WARC archives in the shared folder and returns what reading them back gives."""
    tables = Intermediates(spark, "warc")
    pages = with_revisits(read_table(spark, tables_dir, "pages"), tables)
    folder = f"{tables.root}/archives"
    index = tables.table(write_archives(pages, folder), "index")
    records = read_records(index, folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")
