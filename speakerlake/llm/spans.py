"""Vectorized NumPy operations on words, lines and shingles over a text batch's UTF-8 buffer."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Spans(NamedTuple):
    """Byte spans `data[starts[k]:ends[k]]`. Text i contains spans `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self, indices: np.ndarray) -> list[str]:
        raw = self.data.tobytes()
        byte_ranges = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [raw[start:end].decode() for start, end in byte_ranges]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each span to 64 bits by mixing each 8-byte lane with its position and summing."""
        lengths = self.ends - self.starts
        n_lanes = (lengths + 7) >> 3
        lane_offsets = sizes_to_offsets(n_lanes)
        span_ids = segment_ids(lane_offsets)
        lane_indices = np.arange(len(span_ids)) - lane_offsets[span_ids]
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        values = uint64_view[self.starts[span_ids] + 8 * lane_indices]
        values &= _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - 8 * lane_indices, 8)]
        keys = np.arange(1, n_lanes.max(initial=0) + 1, dtype=np.uint64) + np.uint64(
            seed
        )
        values ^= splitmix64_mix(keys)[lane_indices]
        return splitmix64_mix(
            segment_sums(splitmix64_mix(values), lane_offsets)
            + lengths.astype(np.uint64)
        )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[k], starts[k] + sizes[k])` for every k."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and the offsets of each text within it."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def words(texts: pa.Array, word_byte_table: np.ndarray | None = None) -> Spans:
    """Split texts into runs of non-whitespace bytes, or of bytes flagged in `word_byte_table`."""
    data, text_offsets = utf8_buffers(texts)
    is_word_byte = (
        ~is_whitespace(data) if word_byte_table is None else word_byte_table[data]
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    return Spans(data, starts, ends, np.searchsorted(starts, text_offsets))


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's `width`-word shingles, in order, and per-text offsets.

    A text with fewer words yields a single shingle, and a text without words yields none.
    """
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    # Zero-pad each text so that a short shingle is completed without reading into the next text.
    padded_offsets = sizes_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = hashes
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        window_hashes *= _GOLDEN_RATIO
        window_hashes += padded[shift : shift + len(window_hashes)]
    return splitmix64_mix(
        window_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    ), sizes_to_offsets(n_shingles)


def duplicate_masks(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of items repeated within a text: all occurrences, and all but the first."""
    keys = hashes + segment_ids(offsets).astype(np.uint64) * _GOLDEN_RATIO
    sorted_keys = np.sort(keys)
    repeated_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    is_repeated = np.zeros(len(keys), bool)
    is_duplicate = np.zeros(len(keys), bool)
    if len(repeated_keys):
        is_repeated = (
            repeated_keys[
                np.minimum(np.searchsorted(repeated_keys, keys), len(repeated_keys) - 1)
            ]
            == keys
        )
        indices = np.flatnonzero(is_repeated)
        is_duplicate[
            np.delete(indices, np.unique(keys[indices], return_index=True)[1])
        ] = True
    return is_repeated, is_duplicate
