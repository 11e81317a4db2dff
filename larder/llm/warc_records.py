"""Read and write individual WARC records (ISO 28500), each compressed as one gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

READ_CHUNK_BYTES = 1 << 16

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is not valid WARC, or fails digest verification."""


class GzipMember(NamedTuple):
    """A decompressed gzip member with its byte offset and compressed length in the file."""

    offset: int
    length: int
    data: bytes


class WarcRecord(NamedTuple):
    """A parsed record: WARC and HTTP headers keyed by lowercase name, and the payload."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzipped record, adding the block's length and digest and omitting None fields."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP_WBITS
    )


def iter_gzip_members(stream: BinaryIO, max_bytes: int) -> Iterator[GzipMember]:
    """Decompress the stream incrementally, buffering one member of at most `max_bytes` at a time."""
    offset, pending = 0, b""
    while pending := pending or stream.read(READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        data = bytearray()
        length = 0
        while not decompressor.eof:
            if not (chunk := pending or stream.read(READ_CHUNK_BYTES)):
                raise CorruptArchiveError("the file ends within a record")
            try:
                data += decompressor.decompress(chunk, max_bytes + 1 - len(data))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"not a sound gzip member: {error}"
                ) from error
            if len(data) > max_bytes:
                raise CorruptArchiveError(f"a record is larger than {max_bytes} bytes")
            pending = decompressor.unused_data
            length += len(chunk) - len(pending)
        yield GzipMember(offset, length, bytes(data))
        offset += length


def parse_record(data: bytes) -> WarcRecord:
    """Parse one record using its Content-Length and verify any declared digests."""
    header, _, body = data.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    length = parse_int64(fields.get("content-length"))
    if not header.startswith(b"WARC/") or length is None or length < 0:
        raise CorruptArchiveError("not a WARC record with a Content-Length")
    block, trailer = body[:length], body[length:]
    if trailer != _BLANK_LINE:
        raise CorruptArchiveError(
            "the record does not end where its Content-Length says"
        )
    _verify_digest(fields, "warc-block-digest", block)

    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    # A revisit record's payload digest refers to a payload stored elsewhere.
    if fields.get("warc-type") != "revisit":
        _verify_digest(fields, "warc-payload-digest", payload)
    return WarcRecord(fields, _parse_header_fields(http_header), payload)


def parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if it is missing, malformed or out of range."""
    digits = (text or "").removeprefix("-")
    is_int64 = digits.isdecimal() and len(digits) < 20 and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").decode(errors="replace")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _verify_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    """Check `content` against an `algorithm:value` digest header (hex or Base32), if present."""
    if name not in fields:
        return
    label, _, expected = fields[name].lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptArchiveError(f"{name} uses the unknown algorithm {label!r}")
    digest = hashlib.new(algorithm, content).digest()
    if expected != digest.hex() and expected.rstrip("=") != _encode_base32(digest):
        raise CorruptArchiveError(f"the content does not match {name}")


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
