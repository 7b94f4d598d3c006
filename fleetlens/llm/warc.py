"""Writes web pages to WARC files and reads them back in pieces of bounded size.

Each task writes one archive, a compressed member per record, and reports it in a manifest; files of failed
attempts are in no manifest and so are never read.  The reader yields a table of record ids and chunk numbers.
Every chunk carries the digest of the payload up to its end, so the last one has the digest of the whole,
and neither side holds more than one chunk of a large payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import read_table, sliced
from fleetlens.session import scratch_path

CHUNK_BYTES = 1 << 20
SMALLEST_REVISIT = 0
_IDS = uuid.UUID("8f1d2c52-6a2b-4a8e-9a53-1f0c5d0b7e11")


def opened(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI that Spark knows, and the path in it."""
    uri = re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]:", "s3:", path))
    return FileSystem.from_uri(uri if ":" in uri else f"file://{uri}")


def payload_digest(sha1: bytes) -> str:
    """A SHA-1 digest as archives write it: 32 capital letters and digits."""
    return base64.b32encode(sha1).decode()


def _record_id(page: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_IDS, f'{page} {digest}')}>"


def _header(page: int | None, url: str | None, digest: str, size: int, response: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if response is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page, digest)}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if page is not None:
        lines.append(f"Page-ID: {page}")
    if response is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_record_id(response, digest)}", f"Refers-To-Page-ID: {response}"]
    lines.append(f"Content-Length: {len(http) + (size if response is None else 0)}")
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, smallest_revisit: int = SMALLEST_REVISIT,
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Writes a record per row of ``page_id``, ``url`` and ``html`` into ``folder``; returns the manifest of its files.

    Of rows with one payload of at least ``smallest_revisit`` bytes, that with the largest id holds the
    payload and the others refer to it.  A null html is an empty payload, a null url ``about:blank``.  Rows
    that repeat the largest id all hold the payload, as do rows without an id if no equal row has one.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("sha1", F.sha1("payload"))
    holders = rows.where(F.octet_length("payload") >= smallest_revisit).groupBy("sha1").agg(F.max("page_id").alias("holder"))
    rows = rows.join(holders, "sha1", "left").select(
        "page_id", "url", "payload", "sha1", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).cast("long").alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date, path, records, out = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in sliced(batches, "payload"):
            if out is None:
                system, at = opened(path)
                system.create_dir(at.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(at)
            for page, url, payload, sha1, response in zip(*(c.to_pylist() if i != 2 else c for i, c in enumerate(batch.columns))):
                data = memoryview(payload.as_buffer())
                member = zlib.compressobj(3, wbits=31)
                out.write(member.compress(_header(page, url, payload_digest(bytes.fromhex(sha1)), len(data), response, date)))
                for start in range(0, len(data) if response is None else 0, chunk_bytes):
                    out.write(member.compress(data[start:start + chunk_bytes]))
                out.write(member.compress(b"\r\n\r\n") + member.flush())
                records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([records], pa.int64())})

    manifest = f"{folder}/manifest"
    rows.mapInArrow(run, "path string, records long").write.parquet(manifest)
    return spark.read.parquet(manifest)


class _Stream:
    """The bytes of an archive, member after member, a bounded piece at a time."""

    def __init__(self, source, piece: int):
        self.source, self.piece, self.packed, self.ready, self.member = source, piece, b"", b"", zlib.decompressobj(wbits=31)

    def more(self) -> bool:
        """Unpacks another piece; false at the end of the archive."""
        while True:
            if self.member.eof:
                self.packed, self.member = self.member.unused_data, zlib.decompressobj(wbits=31)
            if not self.packed:
                self.packed = self.source.read(self.piece)
                if not self.packed:
                    return False
            got = self.member.decompress(self.packed, self.piece)
            self.packed = self.member.unconsumed_tail
            if got:
                self.ready += got
                return True

    def until(self, mark: bytes) -> bytes | None:
        """Everything up to and with ``mark``; None at the end."""
        while mark not in self.ready:
            if not self.more():
                return None
        head, _, self.ready = self.ready.partition(mark)
        return head + mark

    def take(self, most: int) -> bytes:
        """The next ``most`` bytes, fewer only at the end."""
        while len(self.ready) < most and self.more():
            pass
        got, self.ready = self.ready[:most], self.ready[most:]
        return got


def read_records(source, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The chunks of every record of an open archive; an empty payload has one empty chunk."""
    stream = _Stream(source, chunk_bytes)
    while (head := stream.until(b"\r\n\r\n")) is not None:
        fields = dict(line.split(": ", 1) for line in head.decode().strip().split("\r\n")[1:])
        page, refers = (fields.get(k) for k in ("Page-ID", "Refers-To-Page-ID"))
        left = int(fields["Content-Length"]) - len(stream.until(b"\r\n\r\n"))
        record = {"record_id": fields["WARC-Record-ID"], "page_id": page and int(page), "record_type": fields["WARC-Type"],
                  "refers_to": refers and int(refers), "declared": fields["WARC-Payload-Digest"].removeprefix("sha1:")}
        digest, number, size = hashlib.sha1(), 0, 0
        while number == 0 or left:
            chunk = stream.take(min(left, chunk_bytes))
            if len(chunk) < min(left, chunk_bytes):
                raise EOFError(f"{record['record_id']} ends early")
            digest.update(chunk)
            size, left = size + len(chunk), left - len(chunk)
            yield record | {"chunk_no": number, "chunk": chunk, "bytes_so_far": size, "digest_so_far": payload_digest(digest.digest()), "last": not left}
            number += 1
        stream.take(4)


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives in a manifest: record, chunk number, bytes, and size and digest up to there."""
    schema = pa.schema([("record_id", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("declared", pa.string()),
                        ("chunk_no", pa.int32()), ("chunk", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, at = opened(path)
                rows, size = [], 0
                with system.open_input_stream(at) as source:
                    for row in read_records(source, chunk_bytes):
                        rows.append(row)
                        size += len(row["chunk"]) + 200
                        if size > chunk_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # A task per archive: the rows are too small for Spark to see the work behind them.
    return manifest.select("path").repartitionByRange(max(1, manifest.count()), "path").mapInArrow(
        run, "record_id string, page_id long, record_type string, refers_to long, declared string, chunk_no int, chunk binary, "
             "bytes_so_far long, digest_so_far string, last boolean")


def archived_pages(chunks: DataFrame) -> DataFrame:
    """One row per record of a chunk table with the size and digest of its whole payload, as it was read.

    A record that refers to another one has the payload of that one.
    """
    records = chunks.where("last").select("page_id", "record_type", "refers_to", "declared", "bytes_so_far", "digest_so_far")
    holders = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), F.col("digest_so_far").alias("declared")).agg(
        F.max("bytes_so_far").alias("held"))
    found = records.join(holders, ["refers_to", "declared"], "left")
    own = F.col("record_type") == "response"
    return found.select("page_id", F.when(own, F.col("bytes_so_far")).otherwise(F.col("held")).alias("payload_bytes"),
                        F.when(own, F.col("digest_so_far")).when(F.col("held").isNotNull(), F.col("declared")).alias("payload_digest"), "record_type", "refers_to")


def archived_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to archives in the shared scratch folder and lists what reading them back gives."""
    chunks = read_archives(write_archives(spark, read_table(spark, folder, "pages"), scratch_path(spark, "archives")))
    # Stored without the payloads, the list of records is read twice and the archives once.
    path = scratch_path(spark, "records")
    chunks.where("last").drop("chunk").write.parquet(path)
    return archived_pages(spark.read.parquet(path))
