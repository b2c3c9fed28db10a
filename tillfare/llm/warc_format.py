"""Parsing and serialization of WARC records (ISO 28500). Record blocks are read lazily, on demand."""

import base64
import hashlib
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
# Gzip header with the "sl" extra field, which the WARC standard defines for a member's compressed and uncompressed size.
_SIZED_GZIP_HEADER = _GZIP_MAGIC + b"\x04\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
_TWO_NUMBERS, _SIZES_BYTES = "<II", 8
_RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES, _MAX_LINE_BYTES = 1 << 16, 1 << 24
_CONTROL_ESCAPES = {code: f"%{code:02X}" for code in [*range(32), 127]}


class WarcError(ValueError):
    """Raised when an archive is truncated, corrupt or otherwise invalid."""


def payload_digest(payload: bytes) -> str:
    """Return the conventional WARC payload digest: base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize WARC or HTTP headers, omitting None values and percent-encoding control characters."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    escaped_lines = (
        line if line.isprintable() else line.translate(_CONTROL_ESCAPES)
        for line in lines
    )
    return "\r\n".join([first_line, *escaped_lines, "", ""]).encode()


def serialize_gzip_record(
    headers: Mapping[str, object], block: bytes, level: int
) -> bytes:
    """Serialize a record as a separate gzip member, which readers can skip without decompressing it."""
    record = (
        serialize_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _RECORD_END
    )
    compressed = zlib.compress(record, level, wbits=-15) + struct.pack(
        _TWO_NUMBERS, zlib.crc32(record), len(record)
    )
    sizes = struct.pack(
        _TWO_NUMBERS,
        len(_SIZED_GZIP_HEADER) + _SIZES_BYTES + len(compressed),
        len(record),
    )
    return _SIZED_GZIP_HEADER + sizes + compressed


def _read_headers(stream: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Read up to an empty line or ``limit`` bytes. Return the headers keyed by lowercase name, and the bytes read."""
    headers, name, bytes_read = {}, None, 0
    while line := stream.readline(limit - bytes_read):
        bytes_read += len(line)
        if not (text := line.decode(errors="replace").rstrip("\r\n")):
            break
        if text[0] in " \t" and name is not None:
            headers[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers, bytes_read


class WarcRecord:
    """A record with parsed WARC ``headers``. It is only valid until the next record is fetched."""

    def __init__(self, stream: BinaryIO, offset: int, version_line: bytes):
        self.headers, header_size = _read_headers(stream, _MAX_LINE_BYTES)
        if (
            not version_line.startswith(b"WARC/")
            or not self.headers.get("content-length", "").isdecimal()
        ):
            raise WarcError(f"No WARC record at offset {offset}")
        self._stream, self.offset, self.unread = (
            stream,
            offset,
            int(self.headers["content-length"]),
        )
        self.size = len(version_line) + header_size + self.unread + len(_RECORD_END)

    def read_http_head(self) -> tuple[int | None, dict[str, str]]:
        """Return the status code and headers of the HTTP message in the block, if there is one."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, {}
        first_line = self._stream.readline(self.unread)
        headers, header_size = _read_headers(
            self._stream, self.unread - len(first_line)
        )
        self.unread -= len(first_line) + header_size
        status = first_line.partition(b" ")[2][:3]
        return (
            int(status)
            if first_line.startswith(b"HTTP/") and status.isdigit()
            else None
        ), headers

    def read_payload(self, limit: int | None = None) -> bytes:
        """Return the remaining raw bytes of the block, up to ``limit`` if given."""
        bytes_to_read = min(self.unread, limit or self.unread)
        if len(payload := self._stream.read(bytes_to_read)) < bytes_to_read:
            raise WarcError(f"The record at offset {self.offset} is cut off")
        self.unread -= bytes_to_read
        return payload


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at a given offset."""

    def __init__(self, file: BinaryIO, offset: int):
        file.seek(offset)
        self._file = file
        self._offset = offset
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                min(len(buffer) + 512, _CHUNK_BYTES)
            )
            try:
                decompressed = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise WarcError(
                    f"The gzip member at offset {self._offset} is damaged"
                ) from error
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed:
                raise WarcError(f"The gzip member at offset {self._offset} is cut off")
        return 0

    def end(self) -> int:
        """Return the offset of the next member. Only valid once this member has been fully read."""
        return self._file.tell() - len(self._inflater.unused_data)


def _read_version_line(stream: BinaryIO) -> bytes:
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    return line


def _find_first_member_offset(file: BinaryIO, start: int, end: int) -> int:
    """Return the offset of the first gzip member in the range that holds a WARC record, or ``end`` if none does."""
    for chunk_start in range(start, end, _CHUNK_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_CHUNK_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1)
        index = -1
        while (index := chunk.find(_GZIP_MAGIC, index + 1)) >= 0:
            try:
                if (
                    io.BufferedReader(
                        _GzipMemberReader(file, chunk_start + index), 5
                    ).read(5)
                    == b"WARC/"
                ):
                    return chunk_start + index
            except WarcError:
                continue
    return end


def iter_gzip_records(file: BinaryIO, start: int, end: int) -> Iterator[WarcRecord]:
    """Yield the records of the gzip members that start within a byte range."""
    offset = _find_first_member_offset(file, start, end) if start else 0
    file_size = file.seek(0, io.SEEK_END)
    while offset < end:
        file.seek(offset)
        header = file.read(len(_SIZED_GZIP_HEADER))
        sizes = file.read(_SIZES_BYTES)
        has_sizes = (
            header[10:] == _SIZED_GZIP_HEADER[10:] and len(sizes) == _SIZES_BYTES
        )
        compressed_size, uncompressed_size = (
            struct.unpack(_TWO_NUMBERS, sizes) if has_sizes else (0, 0)
        )
        stream = io.BufferedReader(member := _GzipMemberReader(file, offset), 1024)
        while line := _read_version_line(stream):
            yield (record := WarcRecord(stream, offset, line))
            if (
                record.unread
                and record.size == uncompressed_size
                and 0 < compressed_size <= file_size - offset
            ):
                offset += compressed_size
                break
            while record.unread:
                record.read_payload(_CHUNK_BYTES)
        else:
            offset = member.end()
    if _find_first_member_offset(file, end, offset) < offset:
        raise WarcError(
            "A record holds a zipped archive, so this file cannot be split; raise partition_bytes"
        )


def iter_uncompressed_records(file: BinaryIO, file_size: int) -> Iterator[WarcRecord]:
    """Yield the records of an uncompressed file."""
    while line := _read_version_line(file):
        yield (record := WarcRecord(file, file.tell() - len(line), line))
        if file.seek(record.unread, io.SEEK_CUR) > file_size:
            raise WarcError(f"The record at offset {record.offset} is cut off")
