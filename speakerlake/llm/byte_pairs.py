"""Byte-level BPE encoding and decoding as Spark column expressions."""

import base64
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from speakerlake.llm.pretokens import (
    CachedEncoder,
    EncodeFn,
    pack_ids,
    validate_pretoken_boundaries,
)
from speakerlake.llm.spans import sizes_to_offsets, utf8_buffers
from speakerlake.llm.tasks import WorkerSingleton, convert, sanitize_text
from speakerlake.llm.transducer import MergeTransducer, IncrementalUtf8Decoder

# Standard pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DECODE_CHUNK_IDS = 4096
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_FIRST_UNASSIGNED = "\u0378"
_NEVER_ASSIGNED = "\uffff"


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a rank file. Each line holds a base64 token and its rank, which is also its token id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some byte has no token."
        )
    return ranks


def make_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a pre-tokenizer that matches `pattern` using the tokenizer libraries' Unicode version.

    The `regex` package recognizes newer letters and digits that those libraries treat as unassigned
    code points, so they are masked as unassigned before matching.
    """
    compiled = regex.compile(pattern)
    mask_unassigned = normalizers.Replace(
        Regex(r"\p{Cn}"), _NEVER_ASSIGNED
    ).normalize_str

    def pretokenize(text: str) -> list[str]:
        if text.isascii() or max(text) < _FIRST_UNASSIGNED:
            return compiled.findall(text)
        return [
            text[match.start() : match.end()]
            for match in compiled.finditer(mask_unassigned(text))
        ]

    return pretokenize


def transducer_encoder(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> EncodeFn:
    """Build an encoder that pre-tokenizes with `pattern` and applies the BPE merge transducer."""
    encode = MergeTransducer(ranks).encode
    pretokenize = make_pretokenizer(pattern)
    return lambda texts: [
        [rank for pretoken in pretokenize(text) for rank in encode(pretoken.encode())]
        for text in texts
    ]


class StreamingDecoder:
    """Decodes token ids to text, replacing unknown ids and invalid UTF-8 with U+FFFD."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens) + 1
        tokens_by_id = [
            tokens.get(rank, _REPLACEMENT_CHAR_BYTES)
            for rank in range(self._unknown + 1)
        ]
        self._tokens = pa.array(tokens_by_id, pa.large_binary())

    def stream(self, id_chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Yield the text completed by each chunk of ids, then flush any buffered bytes."""
        utf8_decoder = IncrementalUtf8Decoder()
        for ids in id_chunks:
            clamped_ids = np.minimum(
                np.asarray(ids, np.int32).view(np.uint32), self._unknown
            )
            yield utf8_decoder.feed(
                utf8_buffers(self._tokens.take(clamped_ids))[0].tobytes()
            )
        yield utf8_decoder.finish()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        texts = []
        for start, end in pairwise(
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ):
            chunk_offsets = [*range(start, end, _DECODE_CHUNK_IDS), end]
            texts.append(
                "".join(self.stream(ids[a:b] for a, b in pairwise(chunk_offsets)))
            )
        return pa.array(texts, pa.string())


class BytePairCodec:
    """BPE encoder and decoder for the rank file at `path`. Uses no special tokens and no shuffle.

    Each Python worker builds the transducer lazily and keeps a pre-token cache in front of it; both
    are bounded in size. The methods return column expressions, so other columns and duplicate rows
    are preserved.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        ranks = read_ranks(path)
        validate_pretoken_boundaries(transducer_encoder(ranks, pattern))
        self._encoder = WorkerSingleton(spark, _build_cached_encoder, ranks, pattern)
        self._decoder = WorkerSingleton(spark, StreamingDecoder, ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array."""
        return convert(
            lambda texts: self._encoder.get().encode(texts),
            "array<int>",
            sanitize_text(text),
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. A null or empty array yields an empty string."""
        ids = (F.col(ids) if isinstance(ids, str) else ids).cast("array<int>")
        return convert(
            lambda id_lists: self._decoder.get().decode(id_lists), "string", ids
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, to validate a vocabulary against a corpus.

        Returns an `(ids, decoded)` struct, with ids packed as little-endian unsigned 32-bit integers.
        """

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encoder.get().encode(texts)
            decoded = self._decoder.get().decode(ids)
            return pa.StructArray.from_arrays(
                [pack_ids(ids), decoded], ["ids", "decoded"]
            )

        return convert(
            encode_and_decode, "ids binary, decoded string", sanitize_text(text)
        )


def _build_cached_encoder(ranks: dict[bytes, int], pattern: str) -> CachedEncoder:
    return CachedEncoder(transducer_encoder(ranks, pattern))
