"""Locate and parse the records in a WARC archive."""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 13
_SEARCH_BYTES = 1 << 16
# Pattern for the start of an uncompressed or gzipped record, and an upper bound on its length.
_RECORD_START = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n|\x1f\x8b\x08")
_RECORD_START_MAX_BYTES = 16
_STATUS = re.compile(r"HTTP/\S+ +([0-9]{3})\b")
_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]{1,15}) *(?:;[^\r\n]*)?\r\n")


def parse_record(raw: bytes) -> dict:
    """Parse one WARC record, which may be a gzip member, into a dict of fields."""
    if raw.startswith(_GZIP_MAGIC):
        raw = zlib.decompress(raw, wbits=31)
    raw_headers, _, rest = raw.partition(_HEADER_TERMINATOR)
    headers, size = _parse_warc_headers(raw_headers)
    if size > len(rest):
        raise ValueError("its block is cut off")
    is_http = headers.get("content-type", "").startswith("application/http")
    content = _parse_http_message(rest[:size]) if is_http else {"payload": rest[:size]}
    if headers["warc-type"] == "revisit":
        content |= {"payload": None, "refers_to": headers.get("warc-refers-to")}
    return {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        **content,
    }


def scan_record_offsets(
    file: BinaryIO, start: int, end: int
) -> Iterator[tuple[int, int, str | None]]:
    """Yield `(offset, length, error)` ranges covering `start` to `end`, without buffering records.

    `error` is None for a valid record. A corrupt range reports the error of its first record and
    extends to the start of the next valid record.
    """
    first_error = None
    while start < end:
        try:
            record_end = _find_record_end(file, start, end)
        except (ValueError, EOFError, zlib.error) as exc:
            first_error = first_error or (start, str(exc))
            start = _find_next_record_start(file, start + 1, end)
            continue
        if first_error:
            yield first_error[0], start - first_error[0], first_error[1]
        yield start, record_end - start, None
        start, first_error = record_end, None
    if first_error:
        yield first_error[0], end - first_error[0], first_error[1]


class _GzipMemberReader(io.RawIOBase):
    """Stream that decompresses the single gzip member at the file's current position."""

    def __init__(self, file: BinaryIO, end: int):
        self._file = file
        self._end = end
        self._inflater = zlib.decompressobj(wbits=31)
        self.n_plain = 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            remaining = self._end - self._file.tell()
            compressed = self._inflater.unconsumed_tail or self._file.read(
                min(_READ_CHUNK_BYTES, remaining)
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or data or self._inflater.eof):
                raise EOFError("a record is cut off")
        buffer[: len(data)] = data
        self.n_plain += len(data)
        return len(data)

    def skip_to_end(self) -> int:
        """Consume the rest of the member and return its end offset in the file."""
        while self.read(8 * _READ_CHUNK_BYTES):
            pass
        return self._file.tell() - len(self._inflater.unused_data)


def _find_record_end(file: BinaryIO, start: int, end: int) -> int:
    file.seek(start)
    is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(start)
    if is_gzipped:
        with io.BufferedReader(member := _GzipMemberReader(file, end)) as stream:
            declared_length, record_end = (
                _read_declared_length(stream),
                member.skip_to_end(),
            )
        if member.n_plain > declared_length:
            raise ValueError(
                "several records are compressed as one, so none can be read by range"
            )
        return record_end
    if (record_end := start + _read_declared_length(file)) > end:
        raise EOFError("a record is cut off")
    file.seek(record_end - len(_HEADER_TERMINATOR))
    if file.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
        raise ValueError("a record does not end where its length says")
    return record_end


def _read_declared_length(stream: BinaryIO) -> int:
    """Read all of a record's headers, with no size limit, and return its total declared length."""
    line = stream.readline(_READ_CHUNK_BYTES)
    if not _RECORD_START.fullmatch(line):
        raise ValueError("it does not begin with a WARC version")
    n_header_bytes, content_length = len(line), None
    while True:
        is_line_start = line.endswith(b"\n")
        line = stream.readline(_READ_CHUNK_BYTES)
        n_header_bytes += len(line)
        if not line or (is_line_start and _RECORD_START.fullmatch(line)):
            raise ValueError("a record's headers do not end")
        if is_line_start and line == b"\r\n":
            break
        name, _, value = line.partition(b":")
        if is_line_start and name.rstrip().lower() == b"content-length":
            content_length = int(value)
    if content_length is None or content_length < 0:
        raise ValueError("a record has no usable length")
    return n_header_bytes + content_length + len(_HEADER_TERMINATOR)


def _find_next_record_start(file: BinaryIO, start: int, end: int) -> int:
    """Return the offset of the next candidate record start, or `end` if there is none."""
    for offset in range(start, end, _SEARCH_BYTES):
        file.seek(offset)
        if match := _RECORD_START.search(
            file.read(min(_SEARCH_BYTES + _RECORD_START_MAX_BYTES, end - offset))
        ):
            return offset + match.start()
    return end


def _parse_warc_headers(raw_headers: bytes) -> tuple[dict[str, str], int]:
    """Return a record's parsed headers and the length of its content block."""
    version, headers = _parse_headers(raw_headers)
    if not version.startswith("WARC/"):
        raise ValueError("it does not begin with a WARC version")
    if (content_length := int(headers["content-length"])) < 0:
        raise ValueError("its length is negative")
    return headers, content_length


def _parse_headers(raw_headers: bytes) -> tuple[str, dict[str, str]]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    first_line, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines if line)
    return first_line, {
        name.strip().lower(): value.strip() for name, _, value in fields
    }


def _parse_http_message(block: bytes) -> dict:
    raw_headers, _, body = block.partition(_HEADER_TERMINATOR)
    first_line, headers = _parse_headers(raw_headers)
    status = _STATUS.match(first_line)
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    return {
        "http_status": status and int(status[1]),
        "http_headers": headers,
        "payload": body,
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if it is not validly chunked.

    Some crawlers de-chunk the body but keep the Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while chunk_header := _CHUNK_SIZE.match(body, offset):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        offset = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : offset])
    return body
