"""Encoding and parsing of WARC records (ISO 28500), uncompressed or as one gzip member each."""

import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from io import BufferedReader, RawIOBase
from typing import BinaryIO

Headers = dict[str, str]

_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_BYTES = 1 << 16
_MAX_LINE_BYTES = 1 << 24

# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed
# lengths. The WARC format suggests it so that readers can skip a member without decompressing it.
_GZIP_HEADER_PREFIX = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
_GZIP_HEADER_BYTES = len(_GZIP_HEADER_PREFIX) + 8


class MalformedRecord(ValueError):
    """Raised when a WARC record is invalid or truncated."""


def encode_record(
    headers: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize one record, compressed as a gzip member unless `gzip_level` is None."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("a WARC header cannot hold a line break")
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = b"".join([header_text.encode(), block, b"\r\n\r\n"])
    if gzip_level is None:
        return record
    compressed = zlib.compress(record, gzip_level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    lengths = struct.pack(
        "<II", _GZIP_HEADER_BYTES + len(compressed) + len(trailer), len(record)
    )
    return b"".join([_GZIP_HEADER_PREFIX, lengths, compressed, trailer])


def scan_records(
    file: BufferedReader,
) -> Iterator[tuple[int, Headers, Callable[[], bytes]]]:
    """Yield each record's offset, headers keyed by lowercase name, and a lazy block reader.

    A block is skipped unless it is read before advancing to the next record. A skipped block is
    decompressed, in chunks, only to find the end of a gzip member that does not declare its length.
    """
    file_size = file.seek(0, 2)
    offset = file.seek(0)
    while offset < file_size:
        prefix = file.read(_GZIP_HEADER_BYTES)
        file.seek(offset)
        member = _GzipMemberReader(file) if prefix.startswith(_GZIP_MAGIC) else None
        stream = BufferedReader(member, 1024) if member else file
        headers = _read_headers(stream)
        length = int(headers["content-length"])
        record_end = stream.tell() + length + len(b"\r\n\r\n")

        def read_block(stream: BinaryIO = stream, length: int = length) -> bytes:
            block = stream.read(length)
            if stream.read(4) != b"\r\n\r\n":
                raise MalformedRecord("a block does not end where its length says")
            return block

        yield offset, headers, read_block
        if not member:
            offset = record_end
        elif member_length := _parse_member_length(prefix):
            offset += member_length
        else:
            offset = member.drain(record_end)
        if offset > file_size:
            raise MalformedRecord("the last record is cut off")
        file.seek(offset)


def _parse_member_length(gzip_header: bytes) -> int:
    has_length_field = (
        gzip_header[3] & 0x04 and gzip_header[10:16] == _GZIP_HEADER_PREFIX[10:]
    )
    return int.from_bytes(gzip_header[16:20], "little") if has_length_field else 0


def _read_headers(stream: BinaryIO) -> Headers:
    if not stream.readline(16).startswith(b"WARC/"):
        raise MalformedRecord("a record does not start with its version")
    headers: Headers = {}
    name = None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    if not headers.get("content-length", "").isdecimal():
        raise MalformedRecord("a record does not state its length")
    return headers


class _GzipMemberReader(RawIOBase):
    """Lazily decompresses the gzip member that starts at the file's current position."""

    def __init__(self, file: BinaryIO):
        self._file, self._position = file, 0
        self._inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise MalformedRecord(f"a gzip member is damaged: {error}") from error
            if not compressed and not data:
                raise MalformedRecord("the last record is cut off")
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def drain(self, record_end: int) -> int:
        """Discard the rest of the member's record and return the offset of the next member."""
        while self.read(_CHUNK_BYTES):
            pass
        if self._position > record_end:
            raise MalformedRecord("a gzip member holds more than one record")
        return self._file.tell() - len(self._inflater.unused_data)
