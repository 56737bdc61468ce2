"""Seek-based reads from an open WAV file, using the same parsing rules as `functions.wav`.

Files over 4 GiB, which are too large for a binary column, use the RF64 format: the 32-bit size
fields are set to 0xFFFFFFFF and the actual sizes are stored in a leading 'ds64' chunk.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from speakerlake.functions.wav import (
    EXTENSIBLE_FORMAT,
    PCM_FORMAT,
    CANONICAL_HEADER_BYTES,
    SAMPLE_BYTES,
)

_RF64_SIZE_SENTINEL = 0xFFFFFFFF
# Fields: chunk tag, chunk size, file size, data size, frame count and table length (zero).
_DS64_STRUCT_FORMAT = "<4sIQQQI"


@dataclass(frozen=True)
class WavReader:
    """Random-access reader for an open WAV file whose samples start at byte offset `data_at`."""

    file: BinaryIO
    sample_rate: int
    channels: int
    data_at: int
    n_frames: int
    duration_ms: int

    def cut(self, start_ms: int, end_ms: int) -> tuple[int, int, bytes]:
        """`(sample_rate, channels, pcm)` of a span that ends within the recording."""
        frame_bytes = self.channels * SAMPLE_BYTES
        start, end = (
            ms * self.sample_rate // 1000 * frame_bytes for ms in (start_ms, end_ms)
        )
        self.file.seek(self.data_at + start)
        return self.sample_rate, self.channels, self.file.read(end - start)

    def mono(self, start_frame: int, end_frame: int) -> np.ndarray:
        """Read `[start_frame, end_frame)` downmixed to mono, zero-padded outside the recording."""
        frame_bytes = self.channels * SAMPLE_BYTES
        signal = np.zeros(end_frame - start_frame)
        start = max(start_frame, 0)
        end = min(end_frame, self.n_frames)
        if start < end:
            self.file.seek(self.data_at + start * frame_bytes)
            samples = np.frombuffer(self.file.read((end - start) * frame_bytes), "<i2")
            for channel in range(self.channels):
                signal[start - start_frame : end - start_frame] += samples[
                    channel :: self.channels
                ]
        return signal / self.channels


def build_mono_header(sample_rate: int, n_frames: int) -> bytes:
    """Build the header of a mono WAV file, using RF64 if the file is too large for RIFF."""
    fmt_fields = (
        PCM_FORMAT,
        1,
        sample_rate,
        sample_rate * SAMPLE_BYTES,
        SAMPLE_BYTES,
        8 * SAMPLE_BYTES,
    )
    chunks = struct.pack("<4sIHHIIHH", b"fmt ", 16, *fmt_fields)
    data_bytes = n_frames * SAMPLE_BYTES
    magic = b"RIFF"
    file_bytes = data_bytes + CANONICAL_HEADER_BYTES - 8
    if file_bytes >= _RF64_SIZE_SENTINEL:
        ds64_bytes = struct.calcsize(_DS64_STRUCT_FORMAT)
        sizes = file_bytes + ds64_bytes, data_bytes, n_frames
        chunks = (
            struct.pack(_DS64_STRUCT_FORMAT, b"ds64", ds64_bytes - 8, *sizes, 0)
            + chunks
        )
        magic = b"RF64"
        file_bytes = _RF64_SIZE_SENTINEL
        data_bytes = _RF64_SIZE_SENTINEL
    riff_header = struct.pack("<4sI4s", magic, file_bytes, b"WAVE")
    return riff_header + chunks + struct.pack("<4sI", b"data", data_bytes)


def open_recording(
    file: BinaryIO | None, size: int
) -> tuple[WavReader | None, str | None]:
    """Return `(reader, None)` or `(None, error)` for a file of `size` bytes. Reads only headers."""
    if file is None or not size:
        return None, "no_audio" if file is None else "empty"
    magic = file.read(12)
    ds64_chunk = file.read(struct.calcsize(_DS64_STRUCT_FORMAT))
    is_rf64 = (
        size > _RF64_SIZE_SENTINEL
        and magic[:4] + magic[8:] + ds64_chunk[:4] == b"RF64WAVEds64"
    )
    if magic[:4] + magic[8:] != b"RIFFWAVE" and not is_rf64:
        return None, "not_wav"
    chunks = _find_riff_chunks(file, size)
    if len(chunks) < 2:
        return None, "incomplete_header"
    (fmt_offset, fmt_bytes), (data_offset, data_bytes) = (
        chunks[b"fmt "],
        chunks[b"data"],
    )
    if is_rf64:
        data_bytes = struct.unpack(_DS64_STRUCT_FORMAT, ds64_chunk)[3]
    file.seek(fmt_offset)
    fmt_body = file.read(26)
    if min(fmt_bytes, len(fmt_body)) < 16:
        return None, "incomplete_header"
    encoding, channels, rate, bits = struct.unpack_from("<HHi6xH", fmt_body)
    if encoding == EXTENSIBLE_FORMAT:
        encoding = int.from_bytes(fmt_body[24:], "little")
    if encoding != PCM_FORMAT or bits != 8 * SAMPLE_BYTES or min(channels, rate) < 1:
        return None, "not_16_bit_pcm"
    if data_offset + data_bytes > size:
        return None, "cut_off"
    n_frames = data_bytes // (channels * SAMPLE_BYTES)
    return (
        WavReader(file, rate, channels, data_offset, n_frames, n_frames * 1000 // rate),
        None,
    )


def _find_riff_chunks(file: BinaryIO, size: int) -> dict[bytes, tuple[int, int]]:
    """Return the body offset and declared length of the first 'fmt ' and 'data' chunks, by tag."""
    chunks, offset = {}, 12
    while len(chunks) < 2 and offset <= size - 8:
        file.seek(offset)
        tag, length = struct.unpack("<4sI", file.read(8))
        if tag in (b"fmt ", b"data"):
            chunks.setdefault(tag, (offset + 8, length))
        offset += 8 + length + length % 2
    return chunks
