"""List ZIP members from the central directory using a few range reads, without extracting."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct format of each ZIP record type; "x" skips unused fields.
_EOCD = b"PK\x05\x06", "<12xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<40xQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"

_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF


class Member(NamedTuple):
    name: str
    method: int
    encrypted: bool
    size: int
    stored_size: int
    header_offset: int


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the central directory entries. Raise ValueError if the directory is missing."""
    directory_size, directory_offset = _locate_directory(file)
    directory = _read(file, directory_offset, directory_size)
    pos = 0
    while pos < directory_size:
        flags, method, stored_size, size, name_len, extra_len, comment_len, offset = (
            _unpack(_CENTRAL_HEADER, directory, pos)
        )
        pos += _size(_CENTRAL_HEADER)
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        zip64_values = _parse_zip64_extra(
            directory[pos + name_len : pos + name_len + extra_len]
        )
        fields = [
            next(zip64_values, n) if n == _ZIP64_SENTINEL else n
            for n in (size, stored_size, offset)
        ]
        yield Member(name, method, bool(flags & _ENCRYPTED), *fields)
        pos += name_len + extra_len + comment_len


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local and central headers may differ in length."""
    header = _read(file, member.header_offset, _size(_LOCAL_HEADER))
    name_len, extra_len = _unpack(_LOCAL_HEADER, header)
    return member.header_offset + len(header) + name_len + extra_len


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    signature = _EOCD[0]
    eocd_size = _size(_EOCD)
    locator_size = _size(_ZIP64_LOCATOR)
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = _read(file, file.size() - tail_size, tail_size)
    # The signature may also occur inside the comment; the real EOCD record's comment ends at EOF.
    pos = max(0, len(tail) - eocd_size + len(signature))
    while (pos := tail.rfind(signature, 0, pos)) >= 0:
        size, offset, comment_len = _unpack(_EOCD, tail, pos)
        if pos + eocd_size + comment_len == len(tail):
            break
    else:
        raise ValueError("not a ZIP file, or cut off: it has no end record")
    if pos >= locator_size and tail.startswith(_ZIP64_LOCATOR[0], pos - locator_size):
        (eocd_offset,) = _unpack(_ZIP64_LOCATOR, tail, pos - locator_size)
        size, offset = _unpack(
            _ZIP64_EOCD, _read(file, eocd_offset, _size(_ZIP64_EOCD))
        )
    return size, offset


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    """Yield the ZIP64 values for whichever of size, stored size and offset overflow 32 bits."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        body = extra[4 : 4 + size]
        extra = extra[4 + size :]
        if header_id == _ZIP64_EXTRA_ID:
            yield from struct.unpack_from(f"<{len(body) // 8}Q", body)


def _read(file: pa.NativeFile, offset: int, size: int) -> bytes:
    if offset + size > file.size():
        raise ValueError("a ZIP record points outside the file")
    return file.read_at(size, offset)


def _size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _unpack(record_spec: tuple[bytes, str], data: bytes, offset: int = 0) -> tuple:
    signature, fmt = record_spec
    if not data.startswith(signature, offset) or len(data) < offset + _size(
        record_spec
    ):
        raise ValueError(f"a ZIP record {signature!r} is damaged")
    return struct.unpack_from(fmt, data, offset)
