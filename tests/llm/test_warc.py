"""Test WARC round trips and corruption detection. All pages and corrupt inputs are synthetic."""

import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, run_sql
from tests.support import frame, sort_rows, collect_rows
from tillhouse.llm import definitions, queries, warc, warc_format

PAGES_SCHEMA = "page_id bigint, url string, html string"
DEFAULT_HEADERS = {
    "WARC-Type": "metadata",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2025-01-02T03:04:05Z",
}


def _make_record(block: bytes, **fields: str | None) -> bytes:
    return warc_format.format_record(DEFAULT_HEADERS | fields, block)


def _compress_frame(content: bytes) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True).compress(content)


def _read_records(archive: bytes, max_bytes: int = 1 << 20) -> list[warc_format.Record]:
    return list(warc_format.read_archive(io.BytesIO(archive), max_bytes))


def test_pages_round_trip_with_large_duplicates_as_revisits(spark, tmp_path):
    large = "é" * 500
    small = "é" * 499 + "e"
    huge = random_text(1, 200_000)
    rows = [
        (page_id, None, text)
        for page_id, text in enumerate(
            [*EDGE_CASE_TEXTS, huge, "a\r\n\r\nWARC/1.1\r\n"], 100
        )
    ]
    rows += [
        (page_id, "https://a.test/x y\r\nWARC-Type: x", large)
        for page_id in (1, 3, 3, None)
    ]
    rows += [(4, "", small), (5, "https://a.test", small)]
    pages_df = frame(spark, PAGES_SCHEMA, *rows).withColumns(
        {"digest": F.lit(1), "payload": F.lit(2)}
    )
    archive_dir = f"file://{tmp_path}/with space"
    assert warc.write_archives(pages_df, archive_dir) == len(rows)

    records_df = warc.read_archives(spark, archive_dir).withColumn(
        "page_id", F.col("fields")["warc-page-id"].cast("long")
    )
    actual = collect_rows(
        warc.resolve_revisits(records_df, "page_id"),
        "page_id",
        "record_type",
        "payload",
        "original.page_id",
    )
    assert actual == sort_rows(
        (
            (page_id, "revisit", b"", 3)
            if page_id in (1, None)
            else (page_id, "response", (html or "").encode(), None)
        )
        for page_id, _, html in rows
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert warc.write_archives(frame(spark, PAGES_SCHEMA), str(tmp_path)) == 0
    assert warc.read_archives(spark, str(tmp_path)).isEmpty()


def test_corruption_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(
        _compress_frame(_make_record(b"one"))
        + _compress_frame(_make_record(b"two"))[:-6]
    )
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        warc.read_archives(spark, str(tmp_path)).collect()
    lenient_df = warc.read_archives(spark, str(tmp_path), strict=False)
    assert collect_rows(lenient_df, "payload", "error") == [
        (None, "the file ends inside a frame"),
        (b"one", None),
    ]


def test_each_record_is_one_frame_requiring_the_leading_dictionary():
    blocks = [random_text(seed, 200).encode() for seed in range(80)]
    stream = io.BytesIO()
    warc_format.write_archive(stream, map(_make_record, blocks))
    archive = stream.getvalue()
    records = _read_records(archive)
    assert [record.payload for record in records] == blocks

    magic, size = struct.unpack("<II", archive[:8])
    assert (magic, records[0].offset) == (0x184D2A5D, 8 + size)
    dictionary = zstandard.decompress(archive[8 : 8 + size])
    record_frame = archive[records[7].offset :][: records[7].length]
    assert zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(record_frame) == _make_record(blocks[7])
    assert _read_records(record_frame)[0].error
    assert (
        _read_records(
            struct.pack("<II", magic, len(dictionary)) + dictionary + record_frame
        )[0].payload
        == blocks[7]
    )


def test_accepts_header_variants_and_unknown_skippable_frames():
    record = _make_record(b"x" * 300_000, Note="folded\r\n  line").replace(
        b"WARC/1.1", b"WARC/1.0"
    )
    streamed_frame = zstandard.ZstdCompressor(write_content_size=False).compress(
        record.replace(b"WARC-Date", b"warc-DATE")
    )
    (parsed,) = _read_records(
        struct.pack("<II", 0x184D2A50, 3) + b"abc" + streamed_frame
    )
    assert (parsed.fields["note"], len(parsed.payload)) == ("folded line", 300_000)


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (
            _compress_frame(_make_record(b"body").replace(b"Length: 4", b"Length: 5")),
            "Content-Length is 5",
        ),
        (
            _compress_frame(_make_record(b"body").replace(b"Length: 4", b"Length: -4")),
            "malformed content-length",
        ),
        (
            _compress_frame(_make_record(b"one") + _make_record(b"two")),
            "does not end there",
        ),
        (
            _compress_frame(_make_record(b"").replace(b"WARC/1.1", b"WARC/9.0")),
            "unknown version",
        ),
        (
            _compress_frame(_make_record(b"", **{"WARC-Date": None})),
            "missing warc-date",
        ),
        (
            _compress_frame(_make_record(b"", **{"WARC-Date": "yesterday"})),
            "malformed warc-date",
        ),
        (
            _compress_frame(_make_record(b"", **{"WARC-Type": "response"})),
            "missing warc-target-uri",
        ),
        (
            _compress_frame(_make_record(b"", **{"content-length": "0"})),
            "repeated content-length",
        ),
        (_compress_frame(_make_record(b"", **{"Bad Name": "x"})), "malformed field"),
        (
            _compress_frame(
                _make_record(b"body", **{"WARC-Block-Digest": "sha1:AAAA"})
            ),
            "wrong warc-block-digest",
        ),
        (_compress_frame(_make_record(b"body"))[:-4] + b"\0\0\0\0", "checksum"),
        (_compress_frame(_make_record(bytes(2 << 20))), "holds more than"),
        (b"stray bytes", "not a Zstandard frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_frame_and_reads_adjacent_frames(damaged, complaint):
    before, corrupt, after = _read_records(
        _compress_frame(_make_record(b"before"))
        + damaged
        + _compress_frame(_make_record(b"after"))
    )
    assert (before.payload, after.payload, corrupt.length) == (
        b"before",
        b"after",
        len(damaged),
    )
    assert complaint in corrupt.error


def test_round_trip_matches_reference_sql(spark, medium_extract):
    expected = run_sql(definitions.REVISITED_PAGES_SQL, medium_extract)
    assert collect_rows(queries.warc_round_trip(spark, medium_extract)) == expected
