"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records.

Only headers are shuffled to find duplicate payloads and resolve revisits. Each record is a separate
gzip member, as archive tools expect. File I/O goes through Spark, so any filesystem it supports can
be used, and a failed task leaves no partial output.
"""

import gzip
import io
import string
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tunetally.llm.arrays import split_batches
from tunetally.llm.tables import (
    materialize_ids,
    anti_join,
    deduplicate_by_key,
    materialize,
)
from tunetally.operators.skew import enable_skew_join

# Standard WARC profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

_BATCH_BYTES = 1 << 22
_CHUNK_BYTES = 1 << 20
_HEX_DIGEST_CHARS = 40
_GZIP_MAGIC = b"\x1f\x8b"
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_RECORD_DDL = (
    "record_id string, record_type string, page_id long, url string, date string, "
    "payload_digest string, refers_to_record string, payload_bytes long, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = UNKNOWN_DATE,
    min_bytes: int = 0,
    file_bytes: int = 1 << 26,
) -> None:
    """Write a record for each page (`page_id`, `url`, `html`) to `*.warc.gz` files in a new folder.

    Among pages with identical payloads of at least `min_bytes`, the one with the largest id is
    written as a response and the rest as revisits. Smaller payloads are always responses.

    Files are capped at `file_bytes` regardless of partitioning, so that a single task can read one
    back. Records are never split, so those over a megabyte compressed can exceed the cap.

    Null `html` becomes an empty payload, a missing URL defaults to `urn:page:<id>`, and invalid URL
    characters are percent-encoded. Rows with a null id are dropped, rows with the same id are
    deduplicated by keeping the greatest `html`, and other columns are ignored. Empty input produces
    an archive with no records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = deduplicate_by_key(
        pages.select("page_id", "url", payload.alias("html")), "page_id", "html"
    )
    headers = materialize(
        pages.select(
            "page_id",
            "url",
            F.sha1("html").alias("digest"),
            F.length("html").alias("payload_bytes"),
        ).filter(col("payload_bytes") >= min_bytes)
    )
    originals = (
        headers.groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("captures"),
        )
        .filter(col("captures") > 1)
    )
    revisits = materialize(
        headers.join(
            enable_skew_join(originals.drop("captures"), "digest"), "digest"
        ).filter(col("page_id") != col("original.page_id"))
    )
    responses = anti_join(pages, materialize_ids(revisits.select("page_id")), "page_id")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    chunk_bytes = min(_CHUNK_BYTES, file_bytes)
    chunks = responses.unionByName(revisits, allowMissingColumns=True).mapInArrow(
        partial(_gzip_chunks, date=date, chunk_bytes=chunk_bytes), "chunk binary"
    )
    # The text writer passes bytes through; its line separator restores each chunk's trailing zero.
    writer = chunks.select(col("chunk").cast("string")).write
    writer.option("maxRecordsPerFile", file_bytes // chunk_bytes).text(
        folder, "none", lineSep="\0"
    )
    _rename_archive_files(pages.sparkSession, folder)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the `*.warc` and `*.warc.gz` records in a folder, headers only if `payloads` is false.

    A response's length and digest are computed from its bytes. A truncated record or a payload
    SHA-1 mismatch fails the job with an error naming the file. Each task loads one whole compressed
    file at a time, so files must be under 2 GB.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    parse = partial(_read_record_batches, payloads=payloads)
    records = files.select("path", "content").mapInArrow(parse, _RECORD_DDL)
    return records if payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return response and revisit headers, joining each revisit to its original by digest.

    A revisit gets the full `payload_bytes`, and the original's `page_id` as `refers_to`. If several
    responses match, the one with the largest `page_id` is the original. If none match, both columns
    are null.
    """
    headers = materialize(
        records.select([name for name in _RECORD_SCHEMA.names if name != "payload"])
    )
    responses = headers.filter(col("record_type") == "response")
    originals = responses.groupBy("payload_digest").agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits = (
        headers.filter(col("record_type") == "revisit")
        .drop("payload_bytes")
        .join(enable_skew_join(originals, "payload_digest"), "payload_digest", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _rename_archive_files(spark: SparkSession, folder: str) -> None:
    """Rename the `.txt` output files to `.warc.gz` so that archive tools recognize them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    filesystem = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in filesystem.listStatus(hadoop_path(folder)):
        source = status.getPath()
        stem, _, extension = source.getName().rpartition(".")
        if extension == "txt" and not filesystem.rename(
            source, hadoop_path(folder, f"{stem}.warc.gz")
        ):
            raise OSError(f"could not rename {source.toString()}")


def _gzip_chunks(
    batches: Iterator[pa.RecordBatch], date: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one gzip member per page, in chunks of up to `chunk_bytes` or one oversized member."""
    filled_batches = (
        batch.drop_columns("html").append_column("html", batch["html"].fill_null(b""))
        for batch in batches
    )
    chunk = bytearray()
    for batch in split_batches(filled_batches, "html", _BATCH_BYTES):
        for page in batch.to_pylist():
            member = gzip.compress(_serialize_record(page, date), 6, mtime=0)
            if chunk and len(chunk) + len(member) > chunk_bytes:
                yield _strip_trailing_zero(chunk)
                chunk = bytearray()
            chunk += member
    if chunk:
        yield _strip_trailing_zero(chunk)


def _strip_trailing_zero(chunk: bytearray) -> pa.RecordBatch:
    """Return the chunk as a single-row batch without its trailing zero byte.

    That byte is the high byte of the last record's length (gzip ISIZE). It can be nonzero for
    records of 16 MiB or more, in which case an empty gzip member is appended first.
    """
    padded = chunk + gzip.compress(b"", mtime=0) if chunk[-1] else chunk
    return pa.record_batch({"chunk": pa.array([bytes(padded[:-1])], pa.binary())})


def _serialize_record(page: dict, date: str) -> bytes:
    original, payload = page["original"], page["html"]
    digest = bytes.fromhex(page["digest"]) if original else sha1(payload).digest()
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes'] if original else len(payload)}\r\n\r\n"
    )
    block = http_header.encode() + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{_base32(digest)}",
        "WARC-Block-Digest": f"sha1:{_base32(sha1(block).digest())}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    warc_header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or f"urn:page:{page['page_id']}", safe=string.punctuation)


def _record_id(page: dict, date: str) -> str:
    name = f"{page['page_id']} {date} {page['url']}"
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def _base32(digest: bytes) -> str:
    return b32encode(digest).decode()


def _read_record_batches(
    files: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in files:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                for fields, block in _iter_records(_open_archive(content.as_py())):
                    rows.append(_record_to_row(fields, block, payloads))
                    buffered_bytes += len(block) + sum(map(len, fields.values()))
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            except (ValueError, EOFError, gzip.BadGzipFile) as error:
                raise ValueError(f"damaged archive {path}: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open_archive(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields and block. Blocks are length-delimited and may hold any bytes."""
    while version := stream.readline():
        if not version.strip():
            continue
        fields = _read_header_fields(stream)
        if not version.startswith(b"WARC/") or "content-length" not in fields:
            raise ValueError("a record has no version or no length")
        block = stream.read(length := int(fields["content-length"]))
        if len(block) != length:
            raise ValueError("the last record is cut short")
        yield fields, block


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next blank line. Indented lines continue the previous field."""
    fields, name = {}, ""
    while line := stream.readline().rstrip().decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields


def _declared_digest(fields: dict[str, str]) -> str | None:
    """Return the declared payload SHA-1 (base32 or hex) as base32, or None if there is none."""
    algorithm, _, declared = fields.get("warc-payload-digest", "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    is_hex = len(declared) == _HEX_DIGEST_CHARS
    return _base32(bytes.fromhex(declared)) if is_hex else declared.upper()


def _record_to_row(fields: dict[str, str], block: bytes, payloads: bool) -> dict:
    record_type = fields.get("warc-type")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    digest = _declared_digest(fields)
    if record_type != "revisit":
        computed = _base32(sha1(payload).digest())
        if digest not in (None, computed):
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} has another digest"
            )
        digest = computed
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": record_type,
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": digest,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": len(payload),
        "payload": payload if payloads else None,
    }
