"""Streaming parser that splits an arbitrarily large JSON document using a bounded buffer.

Spark parses a document as a single column value. This module finds the item boundaries of one
large array so that Spark can parse chunks of it in parallel, by the same rules as any document.
"""

import io
import json
import re
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

WINDOW_CHARS = 1 << 20

# A nested projection: maps each field to retain to the subfields to retain within it.
Fields = Mapping[str, "Fields"]

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_STRING_BODY = re.compile(r'(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+')


def split_document(
    open_file: Callable[[], BinaryIO],
    array_name: str,
    projection: Fields,
    window_chars: int = WINDOW_CHARS,
) -> Iterator[tuple[int, str]]:
    """Yield `(first item index, JSON document)` for each chunk of the array `array_name`.

    Items are copied verbatim, except that those too large for the buffer (`window_chars`) are
    pruned to `projection`. The whole file is validated first. An invalid file yields none of its
    items, only a short placeholder with the same error: malformed JSON or a missing array.
    """
    try:
        with open_file() as file:
            array_field_index = _find_array_field_index(
                JsonStream(file, window_chars), array_name
            )
    except (ValueError, RecursionError):
        yield 0, "{"
        return
    if array_field_index is None:
        yield 0, "{}"
        return
    with open_file() as file:
        stream = JsonStream(file, window_chars)
        for field_index, _ in enumerate(stream.names()):
            if field_index == array_field_index:
                break
            stream.read(None)
        start_index = 0
        for chunk in _chunk_items(
            (stream.read(projection) for _ in stream.items()), window_chars
        ):
            yield start_index, f"{{{json.dumps(array_name)}:[{','.join(chunk)}]}}"
            start_index += len(chunk)


class JsonStream:
    """Pull parser for strict UTF-8 JSON. Raises `ValueError` on malformed input."""

    def __init__(self, file: BinaryIO, window_chars: int = WINDOW_CHARS):
        self._source = io.TextIOWrapper(file, "utf-8", newline="")
        self._window = window_chars
        self._held, self._at, self._ended = "", 0, False
        # Only the end offset of a value is needed, so skip number conversion.
        self._decoder = json.JSONDecoder(
            parse_int=len, parse_float=len, parse_constant=refuse_constant
        )

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it; empty string at EOF."""
        while True:
            self._fill()
            start, self._at = self._at, _WHITESPACE.match(self._held, self._at).end()
            if start == self._at:
                return self._held[start : start + 1]

    def items(self) -> Iterator[None]:
        """Iterate over an array, yielding before each item. The caller must `read` the item."""
        return self._elements("[", "]")

    def names(self) -> Iterator[str]:
        """Iterate over an object, yielding each field name. The caller must `read` the value."""
        for _ in self._elements("{", "}"):
            name = json.loads(self._string(keep=True))
            self._take(":")
            yield name

    def read(self, projection: Fields | None) -> str:
        """Return the next value as JSON text, pruned to `projection` if it exceeds the buffer."""
        first_char = self.peek()
        if (text := self._short_value()) is not None:
            return text
        if first_char == "[":
            for _ in self.items():
                self.read(None)
            return "[]"
        if first_char != "{":
            return self._string(keep=projection is not None)
        selected_fields, projection = {}, projection or {}
        for name in self.names():
            text = self.read(projection.get(name))
            if name in projection:
                selected_fields[name] = f"{json.dumps(name)}:{text}"
        return f"{{{','.join(selected_fields.values())}}}"

    def _short_value(self) -> str | None:
        """Fast path: read a fully buffered value with the standard library decoder, if possible."""
        try:
            _, end = self._decoder.raw_decode(self._held, self._at)
        except json.JSONDecodeError:
            return None
        start, self._at = self._at, end
        return self._held[start:end]

    def _string(self, keep: bool) -> str:
        self._take('"')
        parts = []
        while True:
            self._fill()
            body = _STRING_BODY.match(self._held, self._at)[0]
            if not body:
                break
            self._at += len(body)
            parts += [body] if keep else []
        if not self._held.startswith('"', self._at):
            raise ValueError("A string is not closed, or holds what it must not.")
        self._at += 1
        return f'"{"".join(parts)}"'

    def _elements(self, open_char: str, close_char: str) -> Iterator[None]:
        self._take(open_char)
        if self.peek() != close_char:
            yield
            while self.peek() == ",":
                self._take(",")
                yield
        self._take(close_char)

    def _take(self, expected_char: str) -> None:
        if self.peek() != expected_char:
            raise ValueError(f"Expected {expected_char!r}, not {self.peek()!r}.")
        self._at += 1

    def _fill(self) -> None:
        """Refill the buffer to at least one window of lookahead, unless EOF is reached first."""
        if len(self._held) - self._at < self._window and not self._ended:
            chunk = self._source.read(self._window)
            self._held, self._at = self._held[self._at :] + chunk, 0
            self._ended = len(chunk) < self._window


def refuse_constant(constant: str) -> None:
    """Reject NaN and Infinity, which `json.loads` accepts by default (`parse_constant` hook)."""
    raise ValueError(f"{constant} is not JSON.")


def _find_array_field_index(stream: JsonStream, array_name: str) -> int | None:
    """Validate the whole document and return the index of the array field, or None if absent.

    For duplicate keys, the last occurrence is used.
    """
    array_field_index = None
    for field_index, field_name in enumerate(stream.names()):
        if field_name == array_name:
            array_field_index = field_index if stream.peek() == "[" else None
        stream.read(None)
    if stream.peek():
        raise ValueError("The text goes on after its object.")
    return array_field_index


def _chunk_items(items: Iterator[str], target_chars: int) -> Iterator[list[str]]:
    chunk, chunk_chars = [], 0
    for item in items:
        if chunk_chars >= target_chars:
            yield chunk
            chunk, chunk_chars = [], 0
        chunk.append(item)
        chunk_chars += len(item) + 1
    yield chunk
