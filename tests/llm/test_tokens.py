import hashlib
import zlib
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from speakerlake.llm import queries, token_files
from speakerlake.llm.byte_pairs import (
    BytePairCodec,
    StreamingDecoder,
    read_ranks,
    make_pretokenizer,
    transducer_encoder,
)
from speakerlake.llm.pretokens import (
    CachedEncoder,
    validate_pretoken_boundaries,
    vocabulary_path,
)
from speakerlake.llm.token_counts import (
    count_tokens,
    find_frequent_pretokens,
    token_count,
)
from speakerlake.llm.transducer import MergeTransducer, IncrementalUtf8Decoder
from speakerlake.llm.vocabularies import read_vocabulary
from tests.compare import assert_rows_equal, explain_plan
from tests.llm import by_hand
from tests.llm.made_up import EDGE_CASE_TEXTS, make_prose

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

_TEXT_FRAGMENTS = [
    *"aAst19.,!?:'-<|> \n\r\t\x1c\x85\xa0 　́éΣİ語😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]
# A letter and a digit that exist only in recent Unicode versions.
_TEXT_FRAGMENTS += ["\U000323b0", "\U00011de0"]
# SentencePiece's whitespace marker and one of its special tokens.
_TEXT_FRAGMENTS += ["\u2581", "<s>"]
tricky_texts = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
)


@pytest.fixture(
    scope="module",
    params=[WORDS, BYTES, SENTENCEPIECE_MODEL, RANKS, "byte_bpe_multi_50k.tiktoken"],
)
def encoders(request):
    """Return an encoder with a tiny cache to force frequent evictions, and a reference encoder."""
    vocabulary = read_vocabulary(vocabulary_path(request.param))
    encoder = CachedEncoder(
        vocabulary.new_encoder(), vocabulary.cut, slot_bits=4, max_ids=200
    )
    return encoder, partial(by_hand.library_ids, request.param)


@settings(max_examples=300, deadline=None)
@given(some=tricky_texts)
def test_pretokenization_and_caching_preserve_tokens(encoders, some):
    encoder, reference = encoders
    assert encoder.encode(pa.array(some, pa.string())).to_pylist() == reference(some)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.text("abc", max_size=60),
)
def test_transducer_matches_tiktoken_for_arbitrary_ranks(merges, text):
    tokens = [bytes([byte]) for byte in range(256)] + [
        merge.encode() for merge in merges
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "abc", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    assert MergeTransducer(ranks, max_entries=40).encode(
        text.encode()
    ) == reference.encode(text)


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_every_code_point(kind):
    all_chars = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "bytes", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    assert not set(make_pretokenizer(kind)(all_chars)) ^ set(
        reference.decode(reference.encode_ordinary(all_chars))
    )


@pytest.mark.parametrize("unit", ["a", "-", "ab", "theremustbenoend", "語"])
def test_transducer_lookahead_is_bounded(unit):
    transducer = MergeTransducer(read_ranks(vocabulary_path(RANKS)))
    state = b""
    max_lookahead = 0
    for byte in (unit * 2000).encode():
        state, _ = transducer.step(state, byte)
        max_lookahead = max(max_lookahead, len(state))
    assert max_lookahead < 256


@given(
    st.lists(
        st.binary(max_size=4)
        | st.sampled_from([b"\xf0\x9f", b"\x98", b"\x80", b"\xe2"])
    )
)
def test_incremental_utf8_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = IncrementalUtf8Decoder()
    decoded = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert decoded == b"".join(chunks).decode(errors="replace")


def test_streaming_decoder_emits_characters_as_soon_as_complete():
    decoder = StreamingDecoder(read_ranks(vocabulary_path(RANKS)))
    ids = by_hand.rank_encoding().encode_ordinary("a😀")
    assert list(decoder.stream([token_id] for token_id in ids)) == ["a", "", "😀", ""]
    assert "".join(decoder.stream([ids[:2], [-1, 10**6]])) == "a" + 3 * "�"


def test_rejects_tokenizer_that_merges_across_words():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"s ": 256}
    with pytest.raises(ValueError, match="must split"):
        validate_pretoken_boundaries(transducer_encoder(ranks, r"(?s).+"))


def test_round_trip_matches_tiktoken(spark, corpus, texts):
    expected = []
    for doc_id, text in texts.items():
        ids = by_hand.rank_encoding().encode_ordinary(text or "")
        payloads = by_hand.packed(ids), (text or "").encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
    assert_rows_equal(queries.byte_pair_round_trip(spark, corpus), expected)


def test_codec_handles_edge_case_rows(spark, documents):
    codec = BytePairCodec(spark, vocabulary_path(RANKS))
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_prose(0, 200_000)]
    ]
    # Add a synthetic row containing invalid UTF-8.
    docs = documents(rows).union(spark.sql("SELECT 1L, string(X'61FF62')"))
    encoded = docs.withColumn("ids", codec.encode("text"))
    expected = [*((text or "",) for _, text in rows), ("a�b",)]
    assert_rows_equal(encoded.select(codec.decode("ids")), expected)
    edge_case_ids = spark.createDataFrame(
        [(None,), ([],), ([64, None],)], "ids array<bigint>"
    )
    assert_rows_equal(
        edge_case_ids.select(codec.decode("ids")), [("",), ("",), ("a�",)]
    )
    assert not documents([]).select(codec.encode("text")).collect()


def test_token_counts_match_reference_without_shuffle(spark, corpus, texts):
    counts = map(len, by_hand.library_ids(WORDS, list(texts.values())))
    expected = [
        (n, len((texts[n] or "").encode()), k, k > 2048) for n, k in zip(texts, counts)
    ]
    result = queries.token_counts(spark, corpus)
    assert_rows_equal(result, expected)
    assert "Exchange" not in explain_plan(result)


def test_token_counts_are_independent_of_frequent_pretoken_table(spark, documents):
    docs = documents(
        [(None, text) for text in 2 * EDGE_CASE_TEXTS], "n_tokens", "piece", "count"
    )
    assert find_frequent_pretokens(docs, 2) == [" la", " #*$%&|<>"]
    result = count_tokens(docs, vocabulary_path(WORDS))
    baseline_count = token_count(spark, read_vocabulary(vocabulary_path(WORDS)), "text")
    expected = [
        (len(ids), len(ids), "mine")
        for ids in by_hand.library_ids(WORDS, 2 * EDGE_CASE_TEXTS)
    ]
    assert_rows_equal(result.select("n_tokens", baseline_count, "piece"), expected)
    assert not count_tokens(documents([]), vocabulary_path(WORDS)).collect()


@pytest.mark.parametrize("name", [SENTENCEPIECE_MODEL, RANKS])
def test_token_counts_and_files_support_other_vocabulary_formats(
    spark, documents, texts, tmp_path, name
):
    docs = documents(texts.items())
    path = vocabulary_path(name)
    ids_by_doc = dict(zip(texts, by_hand.library_ids(name, list(texts.values()))))
    assert_rows_equal(
        count_tokens(docs, path).drop("text"),
        [(n, len(ids)) for n, ids in ids_by_doc.items()],
    )
    token_files.write_token_files(docs, str(tmp_path), path, end_id=2)
    stored = token_files.read_token_files(spark, str(tmp_path)).select("doc_id", "ids")
    assert_rows_equal(
        stored, [(n, by_hand.packed([*ids, 2])) for n, ids in ids_by_doc.items()]
    )
    assert not count_tokens(documents([]), path).collect()


def test_rejects_unknown_vocabulary_format():
    with pytest.raises(ValueError, match="not a .json"):
        read_vocabulary("merges.txt")


def test_token_files_round_trip_every_document(spark, corpus, texts):
    encoded = [[*ids, 0] for ids in by_hand.library_ids(BYTES, list(texts.values()))]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(by_hand.packed(ids)))
        for doc_id, start, ids in zip(texts, starts, encoded)
    ]
    assert_rows_equal(queries.token_shards(spark, corpus), expected)


def test_shards_support_zero_copy_random_access(spark, documents, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id!"),
        (0, "a"),
        (0, "b"),
        (0, "b"),
        *enumerate(EDGE_CASE_TEXTS, 1),
    ]
    docs = documents(reversed(rows), "path", "ids")
    shards = token_files.write_token_files(
        docs, str(tmp_path), vocabulary_path(BYTES), 0, 7, 3
    )
    encoded = [
        [*ids, 0] for ids in by_hand.library_ids(BYTES, [text for _, text in rows])
    ]
    stored = (
        token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    )
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    assert [bytes(row.ids) for row in stored] == list(map(by_hand.packed, encoded))
    assert [row.start for row in stored] == [0, *accumulate(map(len, encoded[:-1]))]

    tokens, n_sequences = [], 0
    assert shards.count() > 3
    for shard_info in shards.orderBy("path").collect():
        shard = token_files.TokenShard(str(tmp_path / shard_info.path))
        assert (shard_info.first_token, shard_info.first_sequence) == (
            len(tokens),
            n_sequences,
        )
        allocated = pa.total_allocated_bytes()
        sequences = list(shard)
        assert (
            pa.total_allocated_bytes() <= allocated
            and len(sequences) == shard_info.n_sequences
        )
        assert np.array_equal(shard[-1][0], sequences[-1][0])
        for ids, mask in sequences:
            assert len(ids) == len(mask) == 7 and ids.dtype == np.uint16
            tokens += ids[mask.to_pylist()].tolist()
        n_sequences += len(shard)
    assert tokens == list(chain.from_iterable(encoded))


def test_empty_input_produces_no_shards(spark, documents, tmp_path):
    token_files.write_token_files(
        documents([]), str(tmp_path), vocabulary_path(BYTES), 0
    )
    assert not token_files.read_token_files(spark, str(tmp_path)).collect()
