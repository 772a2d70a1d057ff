"""Encode and decode WARC 1.1 records, each compressed as a separate gzip member."""

import gzip
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_VERSION = "WARC/1.1"
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_COMPRESSION_LEVEL = 3


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise and compress one record, omitting fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    record = _HEADER_TERMINATOR.join(
        ["\r\n".join([_VERSION, *lines]).encode(), block, b""]
    )
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def decode_records(
    stream: BinaryIO,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield each record's offset, compressed length, fields keyed by lowercase name, and block.

    A truncated or corrupt file raises ``ValueError`` rather than silently returning partial data.
    """
    for offset, length, record in _gzip_members(stream):
        header, _, body = record.partition(_HEADER_TERMINATOR)
        version, *lines = header.decode(errors="replace").split("\r\n")
        pairs = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
        content_length = len(body) - len(_HEADER_TERMINATOR)
        if not version.startswith("WARC/") or fields.get("content-length") != str(
            content_length
        ):
            raise ValueError(f"no whole WARC record at offset {offset}")
        yield offset, length, fields, body[:content_length]


def http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message."""
    return block.partition(_HEADER_TERMINATOR)[2]


def _gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"the record at offset {offset} is cut short")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise ValueError(f"the record at offset {offset} is damaged") from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length
