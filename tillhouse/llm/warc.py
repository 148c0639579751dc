"""Read and write web pages as Zstandard-compressed WARC archives, with one task per file."""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import warc_format
from tillhouse.llm.frames import null_to_empty
from tillhouse.llm.locations import resolve_filesystem
from tillhouse.operators.keyed import aggregate_by_key

PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# WARC header fields that are also exposed as top-level columns.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_RECORDS = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | dict.fromkeys(_FIELD_COLUMNS, pa.string())
    | {
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1 << 10


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row (`page_id`, `url`, `html`) to an empty shared folder and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is stored as the response
    and the rest as revisits. Null ids sort lowest, ties are broken by record id, and exact duplicate rows produce
    identical records. A null `html` becomes an empty payload, a missing `url` becomes `about:blank`, and whitespace
    in URLs is percent-encoded. Other columns are ignored, and an empty DataFrame writes no files.

    Each partition is written to a temporary file that is renamed on completion, so tasks are safe to retry.
    """
    fs, path = resolve_filesystem(folder)
    if fs.get_file_info(FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    fs.create_dir(path)

    payload = null_to_empty("html").cast("binary")
    digest = F.unhex(F.sha1(payload))
    captures = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        digest.alias("digest"),
        F.md5(F.to_json(F.struct("page_id", "url", digest.alias("digest")))).alias(
            "capture"
        ),
    )
    large = captures.where(F.length("payload") >= min_revisit_bytes)
    originals = aggregate_by_key(
        large,
        ["digest"],
        F.max(F.struct("page_id", "capture"))["capture"].alias("original"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    counts = captures.join(originals, "digest", "left").mapInArrow(
        partial(_write_file, folder, date), "records long"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read all records from the `*.warc.zst` files under a folder or glob, validating checksums, fields and lengths.

    Columns: the frame's `path`, `offset` and `length`; `record_type`, `record_id`, `target_uri`, `refers_to` and
    a map of all `fields` keyed by lowercase name; `payload`; `error`. A corrupt or oversized frame fails the job.
    With `strict=False`, it produces a row with `error` set instead, and subsequent frames are still read.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(
        partial(_read_files, strict, max_record_bytes), from_arrow_schema(_RECORDS)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the `columns` of each revisit's source response, or null. Scans `records` twice."""
    responses = records.where(F.col("record_type") == "response")
    responses = responses.select(
        F.col("record_id").alias("source"), F.struct(*columns).alias("original")
    )
    originals = aggregate_by_key(
        responses, ["source"], F.first("original").alias("original")
    )
    # Responses join on their own record id to avoid skew from a null join key.
    joined = records.join(
        originals, F.coalesce("refers_to", "record_id") == originals["source"], "left"
    )
    original = F.when(F.col("record_type") == "revisit", F.col("original"))
    return joined.select(*records.columns, original.alias("original"))


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    row_counts = []

    def iter_records() -> Iterator[bytes]:
        for batch in batches:
            row_counts.append(batch.num_rows)
            yield from (_format_page_record(date, **page) for page in batch.to_pylist())

    records = iter_records()
    if (first_record := next(records, None)) is not None:
        fs, path = resolve_filesystem(folder)
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            warc_format.write_archive(stream, chain([first_record], records))
        fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06}.warc.zst")
        yield pa.record_batch({"records": [sum(row_counts)]})


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    capture: str,
    original: str | None,
) -> bytes:
    is_revisit = original not in (None, capture)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": warc_format.format_digest(digest),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original) if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_format.format_record(
        fields, header.encode() + (b"" if is_revisit else payload)
    )


def _record_id(capture_hash: str) -> str:
    return f"<{uuid.UUID(capture_hash, version=3).urn}>"


def _read_files(
    strict: bool, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, fs_path = resolve_filesystem(path)
        with io.BufferedReader(fs.open_input_file(fs_path), 1 << 20) as stream:
            for record in warc_format.read_archive(stream, max_record_bytes):
                if strict and record.error:
                    raise warc_format.CorruptArchiveError(
                        f"{path} at byte {record.offset}: {record.error}"
                    )
                field_values = {
                    column: record.fields.get(field)
                    for column, field in _FIELD_COLUMNS.items()
                }
                rows.append({"path": path, **field_values, **record._asdict()})
                buffered_bytes += _ROW_BYTES + len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS)
