"""Serialise and parse WARC records (ISO 28500): named headers, a blank line and a content block."""

import gzip
import io
import math
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

Headers = dict[str, str]
Record = tuple[Headers, bytes | None]

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
# Other readers ignore the field. It allows a record to be skipped without decompressing it.
_SIZED_MEMBER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_PAIR, _PAIR_BYTES = "<II", 8
_HEADER_READ_BYTES = 512
_MAX_LINE_BYTES = 2**24

CORRUPTION_ERRORS = (EOFError, ValueError, zlib.error, gzip.BadGzipFile, struct.error)


def gzip_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as a standalone gzip member. Line breaks in header values are percent-encoded."""
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers.items()
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    record = b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE])
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    sizes = struct.pack(
        _PAIR,
        len(_SIZED_MEMBER_PREFIX) + len(compressed) + 2 * _PAIR_BYTES,
        len(record),
    )
    return b"".join(
        [
            _SIZED_MEMBER_PREFIX,
            sizes,
            compressed,
            struct.pack(_PAIR, zlib.crc32(record), len(record)),
        ]
    )


def read_records(
    file: BinaryIO, predicate: Callable[[Headers], bool], with_blocks: bool
) -> Iterator[Record]:
    """Yield the records matching `predicate` from a plain or gzipped archive, with lowercase header names.

    Headers are parsed first. Unneeded blocks are skipped with a seek in plain files and in gzip
    members that store their size. In other gzip files they are decompressed in chunks and discarded.
    """
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    while prefix := file.read(len(_SIZED_MEMBER_PREFIX)):
        if prefix == _SIZED_MEMBER_PREFIX:
            yield from _read_gzip_member(file, file_size, predicate, with_blocks)
        else:
            file.seek(-len(prefix), io.SEEK_CUR)
            stream_and_size = (
                (gzip.GzipFile(fileobj=file), math.inf)
                if prefix.startswith(_GZIP_MAGIC)
                else (file, file_size)
            )
            yield from _read_stream_records(*stream_and_size, predicate, with_blocks)


def split_block(headers: Headers, block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP header section (None if it is not an HTTP message) and raw payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return None, block
    http_head, _, payload = block.partition(_BLANK_LINE)
    return http_head.decode("latin-1"), payload


def join_block(http_head: str | None, payload: bytes | None) -> bytes:
    """Combine an HTTP header section and a payload into a block. The inverse of `split_block`."""
    return (b"" if http_head is None else http_head.encode("latin-1") + _BLANK_LINE) + (
        payload or b""
    )


def _read_gzip_member(
    file: BinaryIO,
    file_size: int,
    predicate: Callable[[Headers], bool],
    with_blocks: bool,
) -> Iterator[Record]:
    sizes = file.read(_PAIR_BYTES)
    member_end = (
        file.tell()
        + struct.unpack(_PAIR, sizes)[0]
        - len(_SIZED_MEMBER_PREFIX)
        - len(sizes)
    )
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = decompressor.decompress(_SIZED_MEMBER_PREFIX + sizes)
    while _BLANK_LINE not in content:
        if not (
            chunk := file.read(
                min(_HEADER_READ_BYTES + len(content), member_end - file.tell())
            )
        ):
            raise EOFError("The archive ends within a record's headers.")
        content += decompressor.decompress(chunk)
    header_bytes, _, block = content.partition(_BLANK_LINE)
    headers, content_length = _parse_headers(header_bytes)
    if predicate(headers):
        if with_blocks:
            block += decompressor.decompress(file.read(member_end - file.tell()))
            if not decompressor.eof or len(block) < content_length:
                raise EOFError("The archive ends within a record's block.")
        yield headers, block[:content_length] if with_blocks else None
    _skip_bytes(file, member_end - file.tell(), file_size)


def _read_stream_records(
    stream: BinaryIO,
    max_size: float,
    predicate: Callable[[Headers], bool],
    with_blocks: bool,
) -> Iterator[Record]:
    header_lines: list[bytes] = []
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.strip():
            if not header_lines and not line.startswith(b"WARC/"):
                raise ValueError(f"A record cannot begin with {line[:40]!r}.")
            header_lines.append(line)
        elif header_lines:
            (headers, content_length), header_lines = (
                _parse_headers(b"".join(header_lines)),
                [],
            )
            is_match = predicate(headers)
            block = stream.read(content_length) if is_match and with_blocks else None
            _skip_bytes(stream, content_length - len(block or b""), max_size)
            if is_match:
                yield headers, block
    if header_lines:
        raise EOFError("The archive ends within a record's headers.")


def _skip_bytes(stream: BinaryIO, n_bytes: int, max_size: float) -> None:
    """Seek forward `n_bytes` in a stream of at most `max_size` bytes, raising EOFError if it is truncated."""
    target_offset = stream.tell() + n_bytes
    if n_bytes and (
        target_offset > max_size or stream.seek(target_offset) < target_offset
    ):
        raise EOFError("The archive ends within a record's block.")


def _parse_headers(header_bytes: bytes) -> tuple[Headers, int]:
    """Parse a record's headers, unfolding continuation lines, and return them with the block length."""
    text = (
        header_bytes.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    fields = (line.partition(":") for line in text.split("\n")[1:] if line)
    headers = {name.strip().lower(): value.strip(" \t") for name, _, value in fields}
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal():
        raise ValueError("A record has no valid Content-Length.")
    return headers, int(content_length)
