"""The WARC 1.1 record format (ISO 28500), with one gzip member per record to allow random access."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from pyarrow.fs import FileSystem

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 2**14
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed record: header fields by lowercase name, content block, and its gzip member's byte offset and size."""

    fields: dict[str, str]
    block: bytes
    offset: int
    size: int


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path that a task can open."""
    return FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", location))
    )


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record as a gzip member, omitting fields whose value is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, level=1, wbits=_GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from the stream's current position. Raises `ValueError` on a truncated or malformed record."""
    offset, buffer = stream.tell(), b""
    while buffer := buffer or stream.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        size = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_CHUNK_BYTES)):
                raise ValueError(f"The record at byte {offset} is cut short")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise ValueError(f"The record at byte {offset} is damaged") from error
            size += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        version, fields, body = split_message(b"".join(chunks))
        content_length = int(fields.get("content-length", 0))
        if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
            raise ValueError(f"The gzip member at byte {offset} is not one WARC record")
        yield WarcRecord(fields, body[:content_length], offset, size)
        offset += size


def split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its start line, header fields by lowercase name, and body."""
    header, _, body = message.partition(_BLANK_LINE)
    start_line, *lines = header.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    return start_line, {name.lower(): value.strip() for name, _, value in fields}, body
