"""Write pages to WARC archives and read archives record by record.

Tasks read and write files directly through Arrow's file systems, one file at a time.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.errors import ConfigError
from larder.llm.frames import stage, use_small_batches
from larder.llm.warc_records import (
    CorruptArchiveError,
    format_record,
    iter_gzip_members,
    parse_record,
    parse_int64,
)
from larder.operators.joins import lookup_join
from larder.sources.files import HadoopPath

RECORDS = """
    archive string, offset long, length long, record_type string, record_id string, url string,
    date string, page_id long, refers_to_record string, payload binary, payload_bytes long,
    payload_digest string, error string
"""

_ARROW_SCHEMES = ("file", "hdfs", "s3", "gs", "abfs", "abfss")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new or empty folder.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the lowest `page_id` is stored as a response
    and the others as revisits that refer to it. Exact duplicates of that row are also responses,
    and null ids sort last. The header for a null URL or id is omitted, and spaces and control
    characters in URLs are percent-encoded. Other columns are ignored. `date` is the capture time
    and defaults to now.

    Each task writes one archive to a hidden temporary file and then renames it, so a retried task
    overwrites its own output. Returns `archive`, `n_records` and `n_bytes` per file. Empty input
    produces no files.
    """
    target = HadoopPath(pages.sparkSession, folder)
    if target.names():
        raise ConfigError(
            f"archives need a folder of their own, and {folder} is not empty"
        )
    target.make_folder()
    use_small_batches(pages.sparkSession)

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    records = pages.select(F.col("page_id").cast("long"), "url", payload)
    records = records.withColumn("digest", F.sha2("payload", 256))
    duplicate_digests = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    records = lookup_join(
        records, stage(duplicate_digests.drop("copies")), "digest", spread_by="page_id"
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, target.qualified(), timestamp)
    return stage(
        records.mapInArrow(
            write_partition, "archive string, n_records long, n_bytes long"
        )
    )


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Recursively read all `.warc.gz` files at `path` into a DataFrame with the `RECORDS` schema.

    Block and payload digests are verified. A revisit has no payload, but reports the size and
    digest of the payload it refers to. Corrupt records fail the job. With `strict=False` they
    produce a row with an `error` instead, and reading continues unless the gzip stream is corrupt.

    Files are streamed, so memory use scales with the largest record. On file systems that only
    Spark can open, each compressed file is loaded into memory in full.
    """
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    can_stream = urlsplit(HadoopPath(spark, path).qualified()).scheme in _ARROW_SCHEMES
    files = reader.load(path, "binaryFile").select(
        "path", *([] if can_stream else ["content"])
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORDS))
    return files.mapInArrow(
        partial(_read_archives, schema, strict, max_record_bytes), RECORDS
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add `refers_to`: the `page_id` of the response a revisit refers to, if their digests match.

    The input is scanned twice, so materialise it first, dropping the payload if it is not needed.
    """
    responses = (
        records.where("record_type = 'response'")
        .groupBy(F.concat_ws(" ", "record_id", "payload_digest").alias("original"))
        .agg(F.min("page_id").alias("refers_to"))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    join_key = F.concat_ws(" ", "refers_to_record", "payload_digest")
    revisits = records.where(is_revisit).withColumn("original", join_key)
    resolved = lookup_join(revisits, responses, "original", spread_by="record_id").drop(
        "original"
    )
    return resolved.unionByName(records.where(~is_revisit), allowMissingColumns=True)


def _resolve_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Convert a Hadoop path (an unescaped URI) to an Arrow file system and path."""
    return pyarrow.fs.FileSystem.from_uri(
        re.sub("^s3a:", "s3:", quote(path, safe="/:@"))
    )


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so a revisit can refer to a response in any archive."""
    key_hash = hashlib.sha1(f"{page_id} {digest}".encode()).digest()
    return f"<{uuid.UUID(bytes=key_hash[:16], version=5).urn}>"


def _format_page_record(page: dict[str, Any], date: str) -> bytes:
    is_revisit = page["first_id"] not in (None, page["page_id"])
    url = page["url"] and re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), page["url"]
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["first_id"], page["digest"]) if is_revisit else None
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = _HTTP_HEAD.format(len(page["payload"])).encode()
    return format_record(
        warc_headers, http_headers if is_revisit else http_headers + page["payload"]
    )


def _write_archive(folder: str, date: str, batches: Batches) -> Batches:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    filesystem, directory = _resolve_path(folder)
    filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{directory}/_{filename}.{uuid.uuid4().hex}.open"
    n_records = 0
    n_bytes = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for page in chain([first_page], pages):
            n_records += 1
            n_bytes += stream.write(_format_page_record(page, date))
    filesystem.move(temp_path, f"{directory}/{filename}")
    row = {
        "archive": f"{folder}/{filename}",
        "n_records": n_records,
        "n_bytes": n_bytes,
    }
    yield pa.RecordBatch.from_pylist([row])


def _parse_record_columns(data: bytes) -> dict[str, Any]:
    try:
        warc_headers, http_headers, payload = parse_record(data)
    except CorruptArchiveError as error:
        return {"error": str(error)}
    is_revisit = warc_headers.get("warc-type") == "revisit"
    content_length = parse_int64(http_headers.get("content-length"))
    return {
        "record_type": warc_headers.get("warc-type"),
        "record_id": warc_headers.get("warc-record-id"),
        "url": warc_headers.get("warc-target-uri"),
        "date": warc_headers.get("warc-date"),
        "page_id": parse_int64(warc_headers.get("page-id")),
        "refers_to_record": warc_headers.get("warc-refers-to"),
        "payload": None if is_revisit else payload,
        "payload_bytes": content_length if is_revisit else len(payload),
        "payload_digest": warc_headers.get("warc-payload-digest"),
    }


def _open_archive(file: dict[str, Any]) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"])
    filesystem, path = _resolve_path(file["path"])
    return filesystem.open_input_stream(path, compression=None)


def _read_records(file: dict[str, Any], max_bytes: int) -> Iterator[dict[str, Any]]:
    next_offset = 0
    with _open_archive(file) as stream:
        try:
            for offset, length, data in iter_gzip_members(stream, max_bytes):
                yield {
                    "archive": file["path"],
                    "offset": offset,
                    "length": length,
                } | _parse_record_columns(data)
                next_offset = offset + length
        except CorruptArchiveError as error:
            yield {"archive": file["path"], "offset": next_offset, "error": str(error)}


def _read_archives(
    schema: pa.Schema, strict: bool, max_bytes: int, batches: Batches
) -> Batches:
    rows, n_bytes = [], 0
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in _read_records(file, max_bytes):
            if strict and "error" in row:
                raise CorruptArchiveError(
                    "{archive} at byte {offset}: {error}".format_map(row)
                )
            rows.append(row)
            n_bytes += row.get("length", 0) + len(row.get("payload") or b"")
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
