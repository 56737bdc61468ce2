"""Pre-tokenization at safe token boundaries, with a cache of each pre-token's token ids.

Words repeat often, so nearly every pre-token is a cache hit. Lookups are vectorized per batch,
using a 64-bit hash into flat arrays, and only cache misses are sent to the tokenizer.
"""

import os
import secrets
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from speakerlake.llm.spans import (
    Spans,
    sizes_to_offsets,
    is_whitespace,
    concat_ranges,
    utf8_buffers,
)

EncodeFn = Callable[[list[str]], list[list[int]]]
PretokenizeFn = Callable[[pa.Array], Spans]

# Each worker's cache has 2^21 slots (32 MB) and is cleared once it exceeds MAX_CACHED_IDS (32 MB).
CACHE_SLOT_BITS = 21
MAX_CACHED_IDS = 1 << 23

_IS_ALPHANUMERIC_BYTE = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_PUNCTUATION_BYTE = np.array([byte in b".,;:!?" for byte in range(256)])
_PROBE_TEXT = "It's 12.5, isn't it?\nYes!\n\n  Café  au lait;\tthe end...  \r\n1:2 "
_PIECES_PER_CALL = 4096


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def cut(texts: pa.Array, only_at_spaces: bool = False) -> Spans:
    """Split texts before each run of whitespace, and between a word and its trailing punctuation.

    These are a subset of the tokenizer's pre-token boundaries; it finds the rest within each span.
    Omitting a split is always safe, and `only_at_spaces` restricts splits to those before an ASCII
    space.
    """
    data, text_bounds = utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_separator = data[1:] == 0x20 if only_at_spaces else is_whitespace(data[1:])
    is_boundary[1:-1] = is_separator & (data[:-1] > 0x20)
    # Avoid splitting after non-ASCII whitespace, whose UTF-8 lead byte is C2, E1, E2 or E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    if not only_at_spaces:
        before_punct = np.flatnonzero(_IS_PUNCTUATION_BYTE[data[1:]])
        is_boundary[before_punct[_IS_ALPHANUMERIC_BYTE[data[before_punct]]] + 1] = True
    is_boundary[text_bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, text_bounds)
    )


def validate_pretoken_boundaries(
    encode: EncodeFn,
    special_tokens: Sequence[str] = (),
    cut: PretokenizeFn = cut,
    encode_whole: EncodeFn | None = None,
) -> None:
    """Raise `ValueError` if the tokens of a probe text cross the boundaries produced by `cut`."""
    text = _PROBE_TEXT + "".join(
        f"a {token} b{token}. {token}" for token in special_tokens
    )
    pretokens = cut(pa.array([text]))
    ids_per_pretoken = encode(pretokens.strings(np.arange(len(pretokens.starts))))
    if (
        list(chain.from_iterable(ids_per_pretoken))
        != (encode_whole or encode)([text])[0]
    ):
        raise ValueError(
            "The tokenizer must split texts before white space and sentence marks."
        )


def read_tokenizer(path: str) -> str:
    """Read a `tokenizers` JSON definition and validate that it is compatible with `cut`."""
    definition = Path(path).read_text(encoding="utf-8")
    added_tokens = Tokenizer.from_str(definition).get_added_tokens_decoder().values()
    validate_pretoken_boundaries(
        library_encoder(definition), [token.content for token in added_tokens]
    )
    return definition


def library_encoder(definition: str) -> EncodeFn:
    """Build a `tokenizers` encoder that does not add special tokens, pad or truncate."""
    # Disable tokenizer parallelism, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pretokens: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for start in range(0, len(pretokens), _PIECES_PER_CALL)
            for encoding in tokenizer.encode_batch_fast(
                pretokens[start : start + _PIECES_PER_CALL], add_special_tokens=False
            )
        ]

    return encode


class SlotTable:
    """A fixed-size, direct-mapped hash table in which a new key evicts the one in its slot."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values

    @classmethod
    def empty(cls, slot_bits: int, value_dtype: type = np.int64) -> "SlotTable":
        # Each empty slot holds a sentinel key that maps to the next slot, so no lookup matches it.
        keys = np.arange(1, (1 << slot_bits) + 1, dtype=np.uint64)
        return cls(keys, np.zeros(len(keys), value_dtype))

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `keys` and return their values and the indices of the misses."""
        slots = self._slots(keys)
        return self.values[slots].astype(np.int64), np.flatnonzero(
            self.keys[slots] != keys
        )

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert entries. If several map to the same slot, only the first is stored."""
        slots, first_indices = np.unique(self._slots(keys), return_index=True)
        self.keys[slots], self.values[slots] = (
            keys[first_indices],
            values[first_indices],
        )

    def get_or_compute(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the values for `keys`, passing `compute` one index per distinct missing key."""
        values, missing = self.get(keys)
        new_keys, first_indices, inverse = np.unique(
            keys[missing], return_index=True, return_inverse=True
        )
        new_values = compute(missing[first_indices])
        self.put(new_keys, new_values)
        values[missing] = new_values[inverse]
        return values

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self.keys) - 1)


def random_seed() -> int:
    """Return a random hash seed to guard against crafted collisions. It does not affect results."""
    return secrets.randbits(62)


class CachedEncoder:
    """Encodes whole texts, calling `encode` only for pre-tokens that are not cached."""

    def __init__(
        self,
        encode: EncodeFn,
        cut: PretokenizeFn = cut,
        slot_bits: int = CACHE_SLOT_BITS,
        max_ids: int = MAX_CACHED_IDS,
    ):
        self._encode = encode
        self._cut = cut
        self._slot_bits = slot_bits
        self._max_ids = max_ids
        self._seed = random_seed()
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._used > self._max_ids:
            self._forget()
        pretokens = self._cut(texts)
        packed_ranges = self._places.get_or_compute(
            pretokens.hashes(self._seed),
            lambda miss_indices: self._store(pretokens.strings(miss_indices)),
        )
        starts = packed_ranges >> 32
        sizes = packed_ranges & 0xFFFFFFFF
        offsets = sizes_to_offsets(sizes)[pretokens.bounds]
        return pa.ListArray.from_arrays(
            offsets, self._ids[concat_ranges(starts, sizes)]
        )

    def _store(self, pretokens: list[str]) -> np.ndarray:
        """Encode pre-tokens into the id buffer and return their ranges as `start << 32 | size`."""
        encoded = self._encode(pretokens)
        bounds = self._used + sizes_to_offsets(
            np.array([len(ids) for ids in encoded], np.int64)
        )
        if bounds[-1] > len(self._ids):
            self._ids = np.resize(self._ids, bounds[-1])
        self._ids[self._used : bounds[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.int32
        )
        self._used = int(bounds[-1])
        return bounds[:-1] << 32 | np.diff(bounds)

    def _forget(self) -> None:
        self._places = SlotTable.empty(self._slot_bits)
        self._ids, self._used = np.empty(self._max_ids, np.int32), 0


def pack_ids(ids: pa.ListArray) -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    bounds = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    data = ids.flatten().to_numpy().astype("<u4")
    buffers = [None, pa.py_buffer(4 * bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(pa.binary())
