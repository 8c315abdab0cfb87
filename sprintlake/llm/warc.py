"""WARC archives: write one record per page, and read selected records back through an index.

Archives are written by the tasks that hold the pages, each record as its own gzip member, and the index
comes first: writing returns one row per record with file, offset, length, URL and payload digest.
Reading starts from any selection of index rows, sorts them by place, joins neighbouring byte ranges into
one read each, and unpacks the records. Pages with equal payloads are stored once; the others become
revisit records that refer to it.

The folder for archives is a URI that Arrow's file systems can open from every executor (a shared mount,
HDFS, S3 or GCS).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.sources.tables import fresh_path, materialize

MIN_REVISIT_BYTES = 0
READ_BYTES = 8 << 20
READ_GAP = 64 << 10
SPLIT_BYTES = 8 << 20

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_TYPE = (
    "page_id long, file string, offset long, length long, url string, payload_digest string, record_type string"
)
RECORD_TYPE = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"
)


def _header_safe(url: str) -> str:
    """Control characters would end the header line, so they are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC/1.1 record; with `refers_to` a revisit without payload."""
    block = _HTTP % len(payload) + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header_safe(url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """What `warc_record` was given; the payload of a revisit is null."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    refers_to = fields.get("WARC-Refers-To")
    page_id = fields["WARC-Record-ID"][len("<urn:page:") : -1]
    return {
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": int(refers_to[len("<urn:page:") : -1]) if refers_to else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": block.partition(b"\r\n\r\n")[2] if refers_to is None else None,
    }


def _write_archive(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write one archive for the task. A repeated task writes a new file, and only its index rows count."""
    out, place, name = None, 0, f"{folder}/{uuid.uuid4().hex}.warc.gz"
    try:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if out is None:
                    store, path = fs.FileSystem.from_uri(name)
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                payload = (row["html"] or "").encode()
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                record = warc_record(row["page_id"], row["url"], payload, digest, row["refers_to"])
                member = packer.compress(record) + packer.flush()
                out.write(member)
                kind = "response" if row["refers_to"] is None else "revisit"
                rows.append((row["page_id"], name, place, len(member), row["url"], digest, kind))
                place += len(member)
            yield _batch(rows, ("page_id", "file", "offset", "length", "url", "payload_digest", "record_type"),
                         (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))
    finally:
        if out is not None:
            out.close()


def _batch(rows: list[tuple], names: tuple[str, ...], types: tuple[pa.DataType, ...]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=list(names)
    )


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Archive all rows of `pages` (page_id, url, html) under `folder` and return the stored index.

    A null html is an empty payload. Of rows with equal payloads of at least `min_revisit_bytes` the one
    with the largest page_id is a response and the others revisit it; rows without a page_id, and rows
    that repeat that page_id, are responses too.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", "html", F.sha1(html).alias("digest"))
    shared = (
        rows.where((F.octet_length(F.coalesce("html", F.lit(""))) >= min_revisit_bytes) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "original")
    )
    original = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    placed = rows.join(shared.hint("shuffle_hash"), "digest", "left").select(
        "page_id", "url", "html", "digest", original.alias("refers_to")
    )
    return materialize(placed.mapInArrow(partial(_write_archive, folder), INDEX_TYPE), "warc-index")


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records of index rows sorted by file and offset, neighbouring ones with one read."""
    opened, name = None, None
    names = ("page_id", "url", "record_type", "refers_to", "payload_digest", "payload")
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
    for batch in batches:
        places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True))
        at = 0
        while at < len(places):
            file, begin, length = places[at]
            end, last = begin + length, at + 1
            while last < len(places) and places[last][0] == file and places[last][1] <= end + READ_GAP and (
                places[last][1] + places[last][2] - begin <= READ_BYTES
            ):
                end = places[last][1] + places[last][2]
                last += 1
            if file != name:
                store, path = fs.FileSystem.from_uri(file)
                opened, name = store.open_input_file(path), file
            data = opened.read_at(end - begin, begin)
            rows = []
            for _, offset, size in places[at:last]:
                record = parse_record(zlib.decompress(data[offset - begin : offset - begin + size], 31))
                rows.append(tuple(record[c] for c in names))
            yield _batch(rows, names, types)
            at = last


def read_records(index: DataFrame) -> DataFrame:
    """The records that rows of an index point to, as written; revisits have no payload.

    The work is dealt out by the bytes to read, since the index itself is small.
    """
    part = F.floor(F.col("offset") / SPLIT_BYTES)
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // SPLIT_BYTES + 1
    return (
        index.select("file", "offset", "length")
        .repartition(2 * tasks, "file", part)
        .sortWithinPartitions("file", "offset")
        .mapInArrow(_read_ranges, RECORD_TYPE)
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and digest of each payload as read, so that what comes out is what the archive holds."""
    for batch in batches:
        payloads = batch.column("payload").to_pylist()
        kept = [batch.column(c) for c in ("page_id", "record_type", "refers_to")]
        digests = [
            stated if p is None else _digest(p)
            for p, stated in zip(payloads, batch.column("payload_digest").to_pylist(), strict=True)
        ]
        sizes = pa.array([None if p is None else len(p) for p in payloads], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*kept, sizes, pa.array(digests, pa.string())],
            names=["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"],
        )


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read all archives back, and report each record with its full payload's size and digest."""
    index = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), fresh_path(spark, "warc", "pages"))
    read = materialize(
        read_records(index).mapInArrow(
            _measured,
            "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string",
        ),
        "warc-records",
    )
    originals = read.where("record_type = 'response' AND page_id IS NOT NULL").select(
        F.col("page_id").alias("original"), F.col("payload_digest").alias("digest"), F.col("payload_bytes").alias("size")
    ).distinct()
    revisits = read.where("record_type = 'revisit'").drop("payload_bytes")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    resolved = revisits.join(
        originals, (revisits["refers_to"] == originals["original"]) & (revisits["payload_digest"] == originals["digest"])
    )
    return read.where("record_type = 'response'").select(columns).union(
        resolved.withColumn("payload_bytes", F.col("size")).select(columns)
    )
