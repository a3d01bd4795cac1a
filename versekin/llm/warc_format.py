"""Parse and serialize WARC records (ISO 28500) in Zstandard archives.

An archive starts with an optional skippable frame containing its compression dictionary. Each
record is stored in its own frame, so it can be located and decompressed independently.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import zstandard

# Zstandard frame magic numbers and required WARC header fields.
FRAME_START = (0xFD2FB528).to_bytes(4, "little")
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")

MAX_RECORD_BYTES = 2**30
MAX_DICTIONARY_BYTES = 2**24

_MAX_FRAME_HEADER_BYTES = 18
_SEARCH_BYTES = 2**16
_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):[ \t]*([^\r\n]*)", re.ASCII)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class ArchiveError(ValueError):
    """Raised when archive data is malformed."""


@dataclass(frozen=True)
class Record:
    """A parsed frame with lowercase header names. Corrupt frames have an error but no content."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: str | None = None
    payload: bytes | None = None
    error: str | None = None


def skippable_frame(content: bytes = b"", magic: int = SKIPPABLE_MAGICS[0]) -> bytes:
    """Build a skippable frame, which standard Zstandard decoders ignore."""
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest and omitting fields set to None."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join([VERSIONS[-1], *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def read_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Decode and validate one frame at a time, resuming at the next frame after corrupt data.

    ``chunks`` are the archive's bytes in order, split at arbitrary boundaries. Only the current
    frame is buffered.
    """
    cursor = _Cursor(chunks)
    try:
        decoder = zstandard.ZstdDecompressor(dict_data=_read_dictionary(cursor))
    except (ArchiveError, zstandard.ZstdError) as exc:
        while remaining := cursor.peek(_SEARCH_BYTES):
            cursor.advance(len(remaining))
        yield Record(0, cursor.offset, error=f"Unusable dictionary: {exc}")
        return
    while cursor.peek(1):
        start = cursor.offset
        try:
            frame = _next_frame(cursor)
            if not frame.startswith(FRAME_START):
                cursor.advance(len(frame))
                continue
            content = _decompress(decoder, frame, MAX_RECORD_BYTES)
            cursor.advance(len(frame))
            yield Record(start, len(frame), *_parse_record(content))
        except (ArchiveError, zstandard.ZstdError) as exc:
            if cursor.offset == start:
                cursor.advance(1)
                cursor.advance_to(FRAME_START)
            yield Record(start, cursor.offset - start, error=str(exc))


class _Cursor:
    """A cursor over a byte stream with a lazily filled lookahead buffer."""

    def __init__(self, chunks: Iterable[bytes]):
        self.parts = iter(chunks)
        self.ahead = bytearray()
        self.offset = 0

    def peek(self, size: int, after: int = 0) -> bytes:
        """Return ``size`` bytes at relative offset ``after`` (fewer at EOF) without advancing."""
        while (
            len(self.ahead) < after + size
            and (chunk := next(self.parts, None)) is not None
        ):
            self.ahead += chunk
        return bytes(self.ahead[after : after + size])

    def advance(self, size: int) -> None:
        """Consume ``size`` bytes that are already buffered."""
        del self.ahead[:size]
        self.offset += size

    def advance_to(self, marker: bytes) -> None:
        """Advance to the start of the next ``marker``, or to EOF if there is none."""
        while window := self.peek(_SEARCH_BYTES + len(marker)):
            if marker in window:
                self.advance(window.index(marker))
                return
            self.advance(min(len(window), _SEARCH_BYTES))


def _read_dictionary(cursor: _Cursor) -> zstandard.ZstdCompressionDict | None:
    """Read the dictionary, if any, from the leading skippable frame, decompressing it if needed."""
    if _decode_uint_le(cursor.peek(4)) != DICTIONARY_MAGIC:
        return None
    content = _next_frame(cursor)[8:]
    if content.startswith(FRAME_START):
        content = _decompress(
            zstandard.ZstdDecompressor(), content, MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdCompressionDict(content)


def _next_frame(cursor: _Cursor) -> bytes:
    """Peek at the next frame, computing its length from its block headers (RFC 8878)."""
    frame_header = cursor.peek(_MAX_FRAME_HEADER_BYTES)
    if _decode_uint_le(frame_header[:4]) in SKIPPABLE_MAGICS:
        size = 8 + _decode_uint_le(frame_header[4:8])
    elif frame_header.startswith(FRAME_START):
        size = zstandard.frame_header_size(frame_header)
        is_last_block = False
        while not is_last_block and size <= MAX_RECORD_BYTES:
            if len(block_header_bytes := cursor.peek(3, after=size)) < 3:
                raise ArchiveError("The frame is cut short")
            block_header = _decode_uint_le(block_header_bytes)
            is_last_block = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            size += 3 + (1 if is_rle_block else block_header >> 3)
        size += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise ArchiveError("Not a Zstandard frame")
    if size > MAX_RECORD_BYTES:
        raise ArchiveError(f"The frame takes over {MAX_RECORD_BYTES} bytes")
    if len(frame := cursor.peek(size)) < size:
        raise ArchiveError("The frame is cut short")
    return frame


def _decompress(
    decoder: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    """Decompress a frame. The decoder validates the frame's declared size and checksum."""
    content = bytearray()
    for chunk in decoder.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise ArchiveError(f"The frame holds over {max_bytes} bytes")
    return bytes(content)


def _parse_record(content: bytes) -> tuple[dict[str, str], str | None, bytes]:
    """Parse (WARC headers, HTTP headers, payload) from a frame, which must hold a single record."""
    header_bytes, _, remaining = content.partition(_BLANK_LINE)
    headers = _parse_fields(header_bytes)
    content_length = headers["content-length"]
    if (
        not re.fullmatch("[0-9]{1,18}", content_length)
        or remaining[int(content_length) :] != _BLANK_LINE
    ):
        raise ArchiveError(
            f"The block does not have the Content-Length of {content_length[:20]}"
        )
    block = payload = remaining[: int(content_length)]
    _check_digest(headers, "warc-block-digest", block)
    http_headers = None
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http_headers = http_head.decode("latin-1")
        payload = b"".join(body)
    partial_fields = headers.keys() & {"warc-truncated", "warc-segment-number"}
    if headers["warc-type"] != "revisit" and not partial_fields:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, http_headers, payload


def _parse_fields(header_bytes: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in VERSIONS:
        raise ArchiveError(f"Not a WARC version: {version[:20]!r}")
    headers: dict[str, str] = {}
    for line in lines:
        if not (match := _FIELD_PATTERN.fullmatch(line)):
            raise ArchiveError(f"Not a field: {line[:40]!r}")
        name, value = match[1].lower(), match[2].rstrip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in REQUIRED_FIELDS if not headers.get(name)]:
        raise ArchiveError(f"Missing fields: {', '.join(missing)}")
    return headers


def _check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    """Verify an optional base32 or hex digest. Unknown algorithms are skipped."""
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if expected.rstrip("=") not in encoded_digests:
            raise ArchiveError(f"The content does not match its {header_name}")


def _decode_uint_le(data: bytes) -> int:
    return int.from_bytes(data, "little")
