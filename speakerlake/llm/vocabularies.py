"""A common pre-tokenization and encoding interface for three tokenizer file formats."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from speakerlake.llm.byte_pairs import read_ranks, transducer_encoder
from speakerlake.llm.pretokens import (
    PretokenizeFn,
    EncodeFn,
    cut,
    library_encoder,
    read_tokenizer,
    validate_pretoken_boundaries,
)
from speakerlake.llm.spans import Spans

# The symbol that SentencePiece uses to represent a space.
_METASPACE = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer components for a worker: `cut` splits text into pre-tokens, which are encoded."""

    new_encoder: Callable[[], EncodeFn]
    cut: PretokenizeFn
    largest_id: int


def read_vocabulary(path: str) -> Vocabulary:
    """Read a `tokenizers` file (.json), a SentencePiece model (.model) or BPE ranks (.tiktoken).

    As in the original libraries, special tokens that appear in a text are encoded as single tokens
    for .json and as ordinary text otherwise. Vocabularies with tokens that span words are rejected.
    """
    match Path(path).suffix:
        case ".json":
            tokenizer_json = read_tokenizer(path)
            ids = Tokenizer.from_str(tokenizer_json).get_vocab().values()
            return Vocabulary(partial(library_encoder, tokenizer_json), cut, max(ids))
        case ".tiktoken":
            ranks = read_ranks(path)
            return Vocabulary(
                partial(transducer_encoder, ranks), cut, max(ranks.values())
            )
        case ".model":
            return _read_sentencepiece_model(path)
    raise ValueError(f"{path} is not a .json, .model or .tiktoken vocabulary.")


def _read_sentencepiece_model(path: str) -> Vocabulary:
    model = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    tokens = [processor.id_to_piece(token_id) for token_id in range(len(processor))]
    if any(_METASPACE in token.lstrip(_METASPACE) for token in tokens):
        raise ValueError(f"{path} has tokens that reach across a space.")
    validate_pretoken_boundaries(
        _make_word_encoder(model), cut=_split_on_spaces, encode_whole=processor.encode
    )
    return Vocabulary(
        partial(_make_word_encoder, model), _split_on_spaces, len(tokens) - 1
    )


def _split_on_spaces(texts: pa.Array) -> Spans:
    """Prepend a space to each non-empty text, as the model does, and split only before spaces."""
    texts = texts.cast(pa.string())
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )
    return cut(prefixed, only_at_spaces=True)


def _make_word_encoder(model: bytes) -> EncodeFn:
    """Build an encoder that prepends a dummy word so no pre-token is treated as start of text."""
    encode = partial(SentencePieceProcessor(model_proto=model).encode, num_threads=1)
    n_prefix = len(encode("a"))
    return lambda words: [
        ids[n_prefix:] for ids in encode([f"a{word}" for word in words])
    ]
