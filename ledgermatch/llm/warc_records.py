"""Read and write WARC/1.1 records (ISO 28500), reading uncompressed or per-record gzip without decoding skipped blocks.

Gzip members written by this module store their length in an extra field, which other tools ignore. This lets the
reader seek to the next record after parsing the headers. Other gzip members must be decompressed to find their end.
"""

import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with no timestamp and a "WL" extra field that stores the member length in four bytes.
_GZIP_HEADER = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x08\x00WL\x04\x00"
_MAX_HEADER_BYTES = 1 << 24


def encode_record(headers: Mapping[str, object], block: bytes, level: int = 1) -> bytes:
    """Encode a record as one gzip member, omitting null headers and percent-encoding line breaks in headers."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    body = zlib.compress(record, level, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return _GZIP_HEADER + struct.pack("<I", len(_GZIP_HEADER) + 4 + len(body)) + body


class _UncompressedReader:
    def __init__(self, file: BinaryIO):
        self._file, self.read = file, file.read

    def finish(self, remaining_bytes: int) -> None:
        self._file.seek(remaining_bytes, 1)


class _GzipMemberReader:
    def __init__(self, file: BinaryIO):
        self._file, self._start = file, file.tell()
        self._pending = file.read(4096)
        self._inflater = zlib.decompressobj(31)
        has_length = self._pending.startswith(_GZIP_HEADER)
        self._length = (
            struct.unpack_from("<I", self._pending, len(_GZIP_HEADER))[0]
            if has_length
            else None
        )

    def read(self, size: int) -> bytes:
        chunks = []
        while size and not self._inflater.eof:
            compressed = self._pending or self._file.read(1 << 15)
            chunks.append(self._inflater.decompress(compressed, size))
            if not compressed and not chunks[-1]:
                raise ValueError(f"the WARC record at byte {self._start} is cut short")
            self._pending, size = self._inflater.unconsumed_tail, size - len(chunks[-1])
        return b"".join(chunks)

    def finish(self, remaining_bytes: int) -> None:
        """Advance to the next member. If the block was fully read, decompress to the end to verify the CRC."""
        if self._length and remaining_bytes > len(_BLANK_LINE):
            self._file.seek(self._start + self._length)
            return
        while self.read(1 << 20):
            pass
        self._file.seek(-len(self._inflater.unused_data), 1)


def read_records(
    file: BinaryIO,
    start: int,
    end: int,
    predicate: Callable[[dict[str, str]], bool],
    include_blocks: bool = True,
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the headers (with lowercase names) and block of each matching record in byte range ``[start, end)``."""
    file.seek(start)
    reader_cls = (
        _GzipMemberReader if file.read(2) == _GZIP_MAGIC else _UncompressedReader
    )
    file.seek(start)
    while (position := file.tell()) < end:
        reader, buf = reader_cls(file), b""
        while (
            _BLANK_LINE not in buf
            and len(buf) < _MAX_HEADER_BYTES
            and (chunk := reader.read(len(buf) or 512))
        ):
            buf += chunk
        head, separator, block = buf.partition(_BLANK_LINE)
        headers = _parse_headers(head)
        if (
            not separator
            or not head.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"no WARC record starts at byte {position}")
        length = int(headers["content-length"])
        is_match = predicate(headers)
        if is_match and include_blocks:
            block += reader.read(max(length - len(block), 0))
            if len(block) < length:
                raise ValueError(f"the WARC record at byte {position} is cut short")
        reader.finish(length + len(_BLANK_LINE) - len(block))
        if is_match:
            yield headers, block[:length] if include_blocks else None


def _parse_headers(head: bytes) -> dict[str, str]:
    lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines[1:])
    }


def split_block(headers: Mapping[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP headers (None if it is not an HTTP message) and its raw payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return None, block
    head, _, payload = block.partition(_BLANK_LINE)
    return head.decode("latin-1"), payload


def join_block(http_headers: str | None, payload: bytes | None) -> bytes:
    return (
        b"" if http_headers is None else http_headers.encode("latin-1") + _BLANK_LINE
    ) + (payload or b"")
