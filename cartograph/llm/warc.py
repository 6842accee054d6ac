"""WARC archives as a Spark data source: `spark.read.format("warc").load(folder)`.

Each record is a gzip member of its own whose header states the member's length
(the skip-length field of the WARC format), so a reader inflates a record's
headers first and jumps over the rest of records that it doesn't want. Filters
on record_type and target_uri reach the reader, and a schema without `payload`
leaves all payloads packed. Archives that other programs wrote can be read too,
packed without such headers or not packed at all; there, unwanted payloads are
passed over in order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith, WriterCommitMessage

from cartograph.llm import files
from cartograph.session import scratch_folder
from cartograph.sources.tables import read_table

SCHEMA = "record_id string, record_type string, target_uri string, record_date string, refers_to string, payload_digest string, payload_bytes long, payload binary"
SUFFIX = ".warc.gz"
READABLE = (".warc.gz", ".warc")
# Start of a gzip member with an extra field, which holds the skip length.
WITH_EXTRA = b"\x1f\x8b\x08\x04"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A file is closed beyond this size, and a reading task takes files up to this size together.
FILE_BYTES = 256_000_000
TASK_BYTES = 64_000_000
BATCH_BYTES, BATCH_ROWS = 16_000_000, 5_000


class WarcSource(DataSource):
    """Options: path, the folder of the archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, columns: list[str]):
        self.folder, self.columns, self.wanted = folder, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take the filters on headers; Spark applies the others itself."""
        for f in filters:
            column = getattr(f, "attribute", ())
            if column in (("record_type",), ("target_uri",)) and isinstance(f, (EqualTo, In, StringStartsWith)):
                self.wanted.append((column[0], "prefix" if isinstance(f, StringStartsWith) else "any", f.value if not isinstance(f, EqualTo) else (f.value,)))
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        """Whole files, small ones together; the writer bounds the size of a file."""
        tasks, size = [[]], 0
        for path, length in files.sizes(self.folder, READABLE):
            if size and size + length > TASK_BYTES:
                tasks.append([])
                size = 0
            tasks[-1].append(path)
            size += length
        return [InputPartition(paths) for paths in tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, types.get(c, pa.string())) for c in self.columns])
        rows, size = [], 0
        for path in partition.value:
            with files.open_input(path) as source:
                for record in read_records(source, self._accepts, "payload" in self.columns):
                    rows.append({c: record.get(c) for c in self.columns})
                    size += len(record.get("payload") or b"")
                    if size >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _accepts(self, record: dict) -> bool:
        value = lambda column: record.get(column)
        return all(value(c) is not None and (value(c).startswith(v) if how == "prefix" else value(c) in v) for c, how, v in self.wanted)


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of the source's columns; the files of failed tasks are not part of the archive."""

    def __init__(self, folder: str):
        self.folder, self.staged = folder.rstrip("/"), f"{folder.rstrip('/')}/_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        paths, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    path, out = files.create(self.staged, SUFFIX)
                    paths.append(path)
                out.write(pack_record(row))
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
        if out:
            out.close()
        return WrittenFiles(paths)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        for path in (p for m in messages if m for p in m.paths):
            files.move(path, f"{self.folder}/{path.rsplit('/', 1)[1]}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        for path in (p for m in messages if m for p in m.paths):
            files.remove(path)


class WrittenFiles(WriterCommitMessage):
    def __init__(self, paths: list[str]):
        self.paths = paths


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers state it."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(row: dict) -> bytes:
    """One record as a gzip member. A revisit leaves out the payload, but states its digest and length."""
    payload = row.get("payload") or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["record_date"],
        "WARC-Target-URI": row.get("target_uri"),
        "WARC-Refers-To": row.get("refers_to") and f"<{row['refers_to']}>",
        "WARC-Profile": PROFILE if row["record_type"] == "revisit" else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {' '.join(str(value).splitlines())}" for name, value in headers.items() if value is not None]
    record = "\r\n".join(["WARC/1.1", *lines, "\r\n"]).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    packed = packer.compress(record) + packer.flush()
    # Header with an extra field "sl": packed length of the whole member, and unpacked length.
    extra = b"sl" + (8).to_bytes(2, "little") + (24 + len(packed) + 8).to_bytes(4, "little") + (len(record) & 0xFFFFFFFF).to_bytes(4, "little")
    start = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + len(extra).to_bytes(2, "little") + extra
    return start + packed + zlib.crc32(record).to_bytes(4, "little") + (len(record) & 0xFFFFFFFF).to_bytes(4, "little")


def read_records(source: io.RawIOBase, accepts, with_payload: bool) -> Iterator[dict]:
    """Yield the headers of accepted records and, if wanted, their payloads; where members state their length, others are skipped packed."""
    at = 0
    while start := source.read(24):
        if start[:4] != WITH_EXTRA or start[12:14] != b"sl":
            source.seek(at)
            yield from _read_in_order(gzip.GzipFile(fileobj=source) if start[:2] == WITH_EXTRA[:2] else source, accepts, with_payload)
            return
        size = int.from_bytes(start[16:20], "little")
        unpack, text = zlib.decompressobj(-15), b""
        left = size - 32
        while text.count(b"\r\n\r\n") < 2 and left:  # the record's headers and those of the response
            part = source.read(min(1024, left))
            left -= len(part)
            text += unpack.decompress(part)
        warc, http, body = text.split(b"\r\n\r\n", 2)
        record = _headers(warc.split(b"\r\n"), http.split(b"\r\n"))
        if accepts(record):
            if with_payload and record["record_type"] != "revisit":
                body += unpack.decompress(source.read(left)) + unpack.flush()
                record["payload"] = body[: record["payload_bytes"]]
            yield record
        at += size
        source.seek(at)


def _read_in_order(source: io.RawIOBase, accepts, with_payload: bool) -> Iterator[dict]:
    """Records of any kind from an unpacked stream."""
    text = io.BufferedReader(source, 1 << 20)
    while line := text.readline():
        if not line.strip():
            continue  # between records
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        warc, http = _until_blank(text), []
        left = int(_fields(warc)["content-length"])
        if _fields(warc).get("content-type", "").startswith("application/http"):
            http = _until_blank(text, left)
            left -= sum(map(len, http))
        record = _headers([b"", *warc], http, left)
        wanted = accepts(record)
        if wanted and with_payload and record["record_type"] != "revisit":
            record["payload"] = text.read(left)
            left = 0
        while left > 0:
            left -= len(text.read(min(left, 1 << 20))) or left
        if wanted:
            yield record


def _until_blank(source: io.RawIOBase, most: int | None = None) -> list[bytes]:
    """Header lines with the blank line that ends them, of `most` bytes together."""
    lines = []
    while (most is None or most > 0) and (line := source.readline() if most is None else source.readline(most)):
        lines.append(line)
        most = None if most is None else most - len(line)
        if not line.strip():
            break
    return lines


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name."""
    named = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in named if colon}


def _headers(warc: list[bytes], http: list[bytes], payload_bytes: int | None = None) -> dict:
    """A record's columns from the lines of its headers. A revisit has no payload, but may state its length."""
    fields, response = _fields(warc[1:]), _fields(http[1:])
    kind = fields.get("warc-type")
    if payload_bytes is None or (kind == "revisit" and response.get("content-length", "").isdigit()):
        payload_bytes = int(response["content-length"])
    digest_ = fields.get("warc-payload-digest")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": kind,
        "target_uri": fields["warc-target-uri"].strip("<>") if "warc-target-uri" in fields else None,
        "record_date": fields.get("warc-date"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": digest_ and digest_.removeprefix("sha1:"),
        "payload_bytes": payload_bytes,
    }


def read_archives(spark: SparkSession, folder: str, columns: str = SCHEMA) -> DataFrame:
    """Records of all archives in a folder; name fewer columns to leave payloads packed."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(columns).load(folder)


def archive_pages(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write one record per row of (page_id, url, html).

    Of pages with equal payloads of at least `min_revisit_bytes` the one with
    the largest page_id is stored, others refer to it. A null html is an empty
    payload, a null url has no header, and rows that repeat the largest
    page_id are each stored. Pages are joined to the ids of repeated payloads,
    which moves them unless those ids are few. Other columns are left out.
    """
    pages.sparkSession.dataSource.register(WarcSource)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("sha", F.sha1("payload"))
    large = pages.where(F.octet_length("payload") >= min_revisit_bytes)
    stored = large.groupBy("sha").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("sha", "stored")
    record_id = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    revisit = F.coalesce(F.col("stored") != F.col("page_id"), F.lit(False))
    records = pages.join(stored, "sha", "left").select(
        record_id("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit(date).alias("record_date"),
        F.when(revisit, record_id("stored")).alias("refers_to"),
        F.lit(None).cast("string").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )
    records.write.format("warc").mode("append").save(folder)


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list the records from the archives' headers."""
    folder = scratch_folder(spark, "archives")
    archive_pages(read_table(spark, root, "pages"), folder)
    records = read_archives(spark, folder, SCHEMA.removesuffix(", payload binary"))
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri")
