"""Web archives: pages written as WARC records and read back one after another.

Every record is a gzip member of its own. A page whose content an earlier page
holds already is stored as a revisit of that page, without the content.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import files
from keelson.llm.frames import column, documents, settled
from keelson.session import scratch_path

# Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 100
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record as a gzip member."""
    headers = headers | {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def read_records(source, chunk_bytes: int = 1 << 18) -> Iterator[Record]:
    """The records of a stream, in order, with never more than one of them in memory.

    Raises ``ValueError`` for a record that is cut short, of another length than
    its header says, or whose block or payload does not match its digest.
    """
    data = b""
    while True:
        data = data or source.read(chunk_bytes)
        if not data:
            return
        member, unpacker = bytearray(), zlib.decompressobj(31)
        while not unpacker.eof:
            if not data and not (data := source.read(chunk_bytes)):
                raise ValueError("the archive ends within a record")
            member += unpacker.decompress(data)
            data = unpacker.unused_data
        yield _parsed(bytes(member))


def _parsed(member: bytes) -> Record:
    head, found, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(x.split(": ", 1) for x in lines)
    size = int(headers.get("Content-Length", -1))
    if not found or not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n" or size < 0:
        raise ValueError(f"not one whole WARC record: {head[:200]!r}")
    block = rest[:size]
    if headers["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
        raise ValueError(f"block digest differs: {headers['WARC-Record-ID']}")
    if headers["WARC-Type"] == "response":
        if headers["WARC-Payload-Digest"] != f"sha256:{hashlib.sha256(payload(block)).hexdigest()}":
            raise ValueError(f"payload digest differs: {headers['WARC-Record-ID']}")
    return Record(headers, block)


def payload(block: bytes) -> bytes:
    """What follows the HTTP header."""
    return block.partition(b"\r\n\r\n")[2]


def mark_revisits(pages: DataFrame, page_id: str = "page_id", html: str = "html", url: str = "url") -> DataFrame:
    """Pages with their payload's digest and, where an equal payload has a smaller id, that page's id.

    Null html is an empty payload. Rows that share their id and payload are all
    treated alike; rows without an id are never referred to.
    """
    rows = pages.select(
        column(page_id).alias("page_id"), column(url).cast("string").alias("url"),
        F.coalesce(column(html).cast("string"), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    shared = (
        rows.where(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where(F.col("first_id") < F.col("last_id")).drop("last_id")
    )
    return rows.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(F.coalesce(F.col("page_id") != F.col("first_id"), F.col("first_id").isNotNull()), F.col("first_id"))
    ).drop("first_id")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page; one row per archive with its path. ``pages`` is as :func:`mark_revisits` gives it."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, out = files.create(folder, ".warc.gz")
                content = row["html"].encode()
                headers = {
                    "WARC-Type": "response" if row["refers_to"] is None else "revisit",
                    "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
                    "WARC-Target-URI": " ".join((row["url"] or "").split()),
                    "WARC-Date": "1970-01-01T00:00:00Z",
                    "WARC-Payload-Digest": f"sha256:{row['digest']}",
                    "Payload-Length": len(content),
                    "Content-Type": "application/http; msgtype=response",
                }
                if row["refers_to"] is not None:
                    headers |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": REVISIT_PROFILE}
                    content = b""
                out.write(record(headers, HTTP_HEAD + content))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return settled(pages.mapInArrow(write, "path string"))


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives in column ``path``, each checked against its digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda urn: None if urn is None or urn == "<urn:page:None>" else int(urn[len("<urn:page:") : -1])
        for path in (x for batch in batches for x in batch.column(0).to_pylist()):
            with files.stream(path) as source:
                rows = [
                    (number(h["WARC-Record-ID"]), int(h["Payload-Length"]), h["WARC-Payload-Digest"].removeprefix("sha256:"),
                     h["WARC-Type"], number(h.get("WARC-Refers-To")), h["WARC-Target-URI"])
                    for h, _ in read_records(source)
                ]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"],
            )

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    folder = scratch_path(spark, "archives")
    return read_archives(write_archives(mark_revisits(documents(spark, source, "pages")), folder))
