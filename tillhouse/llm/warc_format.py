"""Read and write a single `.warc.zst` file: an optional dictionary followed by WARC 1.1 records in Zstandard frames.

The layout follows the IIPC's "Zstandard Compression for WARC Files"; the frame format is specified in RFC 8878.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers: a compressed frame, the skippable frame that holds the dictionary, and all skippable frames.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
SKIPPABLE_MAGICS = frozenset(
    struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)
)

# Header fields that the WARC standard requires for all records and for specific record types.
REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
REQUIRED_BY_TYPE = {
    "request": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}

_FIELD = re.compile(r"([!#-'*+.^-~0-9A-Z-]+):[ \t]*(.*)")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_RLE_BLOCK = 1
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 2 << 20
_SEARCH_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A WARC record and its frame's byte range. Field names are lowercase. If `error` is set, nothing was decoded."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes | None
    error: str | None


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def write_archive(stream: BinaryIO, records: Iterable[bytes]) -> None:
    """Write a dictionary trained on the first records, if there is enough data, followed by one frame per record."""
    records = iter(records)
    sample = []
    sample_bytes = 0
    while (
        sample_bytes < _TRAINING_BYTES and (record := next(records, None)) is not None
    ):
        sample.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            min(_DICTIONARY_BYTES, sample_bytes // 8), sample, k=200, d=8
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        stream.write(
            DICTIONARY_MAGIC + struct.pack("<I", len(compressed_dict)) + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for record in chain(sample, records):
        stream.write(compressor.compress(record))


def read_archive(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield every record, holding one frame in memory at a time. After corrupt data, resume at the next frame."""
    decompressor = zstandard.ZstdDecompressor()
    while magic := stream.read(4):
        offset = stream.tell() - len(magic)
        try:
            if magic == FRAME_MAGIC:
                content = _decompress(
                    decompressor, _read_frame_chunks(stream), max_record_bytes
                )
            elif magic in SKIPPABLE_MAGICS:
                frame_data = _read_skippable_frame(stream, max_record_bytes)
                if magic == DICTIONARY_MAGIC:
                    decompressor = _build_dictionary_decompressor(
                        frame_data, max_record_bytes
                    )
                continue
            else:
                raise CorruptArchiveError("not a Zstandard frame")
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            _seek_frame(stream, offset + 1)
            yield Record(offset, stream.tell() - offset, {}, None, str(error))
        else:
            yield _try_parse_record(offset, stream.tell() - offset, content)


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into its header fields and payload. For an HTTP message, the payload is the raw body."""
    header, _, rest = content.partition(b"\r\n\r\n")
    fields = _parse_fields(header)
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise CorruptArchiveError(
            f"Content-Length is {length}, but the record does not end there with its frame"
        )
    block = rest[:length]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = (
        [*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""][1] if is_http else block
    )
    _check_digest(fields, "warc-block-digest", block)
    # For revisit, truncated and segmented records, the payload digest covers data that is not in the record.
    if fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def _try_parse_record(offset: int, length: int, content: bytes) -> Record:
    try:
        return Record(offset, length, *parse_record(content), None)
    except CorruptArchiveError as error:
        return Record(offset, length, {}, None, str(error))


def _parse_fields(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptArchiveError(f"unknown version {version[:20]!r}")
    fields: dict[str, str] = {}
    for line in lines:
        if not (field_match := _FIELD.fullmatch(line)):
            raise CorruptArchiveError(f"malformed field {line[:40]!r}")
        name = field_match[1].lower()
        value = field_match[2].rstrip(" \t")
        if name in fields and name in REQUIRED_FIELDS:
            raise CorruptArchiveError(f"repeated {name}")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name in (*REQUIRED_FIELDS, *REQUIRED_BY_TYPE.get(fields.get("warc-type"), ())):
        if not fields.get(name):
            raise CorruptArchiveError(f"missing {name}")
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise CorruptArchiveError("malformed content-length")
    if not _DATE.fullmatch(fields["warc-date"]):
        raise CorruptArchiveError("malformed warc-date")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptArchiveError(f"wrong {name}")


def _read_frame_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the header, blocks and optional checksum of the frame whose magic number was just read."""
    header = FRAME_MAGIC + _read_exactly(stream, 1)
    header += _read_exactly(stream, zstandard.frame_header_size(header) - len(header))
    yield header
    is_last = False
    while not is_last:
        block_header = _read_exactly(stream, 3)
        bits = int.from_bytes(block_header, "little")
        is_last = bits & 1
        block_type = bits >> 1 & 3
        block_size = bits >> 3
        yield block_header + _read_exactly(
            stream, 1 if block_type == _RLE_BLOCK else block_size
        )
    if zstandard.get_frame_parameters(header).has_checksum:
        yield _read_exactly(stream, 4)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, chunks: Iterable[bytes], max_bytes: int
) -> bytes:
    decoder = decompressor.decompressobj()
    content = bytearray()
    for chunk in chunks:
        content += decoder.decompress(chunk)
        if len(content) > max_bytes:
            raise CorruptArchiveError(f"frame holds more than {max_bytes} bytes")
    return bytes(content)


def _read_skippable_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    (size,) = struct.unpack("<I", _read_exactly(stream, 4))
    if size > max_bytes:
        raise CorruptArchiveError(f"frame holds more than {max_bytes} bytes")
    return _read_exactly(stream, size)


def _build_dictionary_decompressor(
    content: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if content.startswith(FRAME_MAGIC):
        chunks = (content[start : start + 256] for start in range(0, len(content), 256))
        content = _decompress(zstandard.ZstdDecompressor(), chunks, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise CorruptArchiveError("the file ends inside a frame")
    return data


def _seek_frame(stream: BinaryIO, start: int) -> None:
    """Seek to the first frame magic number at or after `start`, or to EOF if there is none."""
    while True:
        stream.seek(start)
        data = stream.read(_SEARCH_BYTES + len(FRAME_MAGIC))
        if (magic_offset := data.find(FRAME_MAGIC)) >= 0:
            stream.seek(start + magic_offset)
        if magic_offset >= 0 or len(data) <= _SEARCH_BYTES:
            return
        start += _SEARCH_BYTES
