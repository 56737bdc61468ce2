"""Exact counts of all frequent phrases (n-grams) in a corpus.

Most phrases occur only once, so one row per phrase would be many times larger than the corpus.
Instead, each task pre-aggregates a chunk of texts by sorting and shuffles the result as one
compressed block per hash bucket. The number of buckets scales with the corpus size, and a phrase
produces one entry per chunk regardless of its frequency, so a bucket is about the size of a chunk.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.llm import spans
from speakerlake.llm.tasks import chunk_slices, sanitize_text

# Phrases never span these characters. Spaces and tabs only separate words.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# Bytes of text a task counts at once (or one longer text). Memory use is about 30 times that.
CHUNK_BYTES = 6 << 20

_IS_DELIMITER_BYTE = np.isin(np.arange(256), list(PHRASE_DELIMITERS))
_IS_WORD_BYTE = ~_IS_DELIMITER_BYTE & ~spans.is_whitespace(np.arange(256))


def count_phrases(
    docs: DataFrame,
    group_col: Column,
    max_words: int,
    min_count: int,
    run_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return `(group, phrase, count)` for phrases of up to `max_words` with count >= `min_count`.

    Phrases are ASCII-lowercased words joined by spaces. Overlapping occurrences and duplicate rows
    are all counted. The empty phrase holds the group's total word count. Null texts are treated as
    empty, and `group_col` must be a non-null string column.
    """
    texts = docs.select(
        F.hex(group_col).alias("group"), sanitize_text("text").alias("text")
    )
    (n_bytes,) = docs.select(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, math.ceil(n_bytes / run_bytes))

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, run_bytes):
            yield _partition_into_buckets(
                *_count_chunk_phrases(chunk, max_words), n_buckets
            )

    blocks = texts.mapInArrow(count_chunks, "bucket int, lines binary, counts binary")
    totals = (
        blocks.repartitionById(n_buckets, "bucket")
        .mapInArrow(
            partial(_sum_bucket_counts, min_count=min_count),
            "line string, count bigint",
        )
        .selectExpr("split(line, ' ', 2) AS parts", "count")
    )
    return totals.selectExpr(
        "string(unhex(parts[0])) AS group",
        "coalesce(get(parts, 1), '') AS phrase",
        "count",
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], run_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending, n_bytes = [], 0
    for sub_batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    ):
        pending.append(sub_batch)
        n_bytes += sub_batch.nbytes
        if n_bytes >= run_bytes:
            yield pa.concat_batches(pending)
            pending, n_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _count_chunk_phrases(
    chunk: pa.RecordBatch, max_words: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the key (group followed by phrase), hash and count of each distinct phrase.

    Each n-gram is integer-encoded from the ids of its (n-1)-gram prefix and its last word.
    """
    words, text_ids, clause_ids = _words(pc.ascii_lower(chunk["text"]))
    groups = chunk["group"].dictionary_encode()
    word_hashes = _hash_strings(words.dictionary)
    vocab_size = max(len(words.dictionary), 1)
    starts = np.arange(len(words))
    phrase_ids = groups.indices.to_numpy()[text_ids].astype(np.int64)
    keys = groups.dictionary
    hashes = _hash_strings(groups.dictionary)
    results = [(keys, hashes, np.bincount(phrase_ids, minlength=len(keys)))]
    clause_ids = np.append(clause_ids, -1)
    for offset in range(max_words):
        in_same_clause = clause_ids[starts + offset] == clause_ids[starts]
        starts = starts[in_same_clause]
        codes = (
            phrase_ids[in_same_clause] * vocab_size
            + words.indices.to_numpy()[starts + offset]
        )
        codes, phrase_ids, counts = np.unique(
            codes, return_inverse=True, return_counts=True
        )
        prefix_ids, last_word_ids = np.divmod(codes, vocab_size)
        keys = pc.binary_join_element_wise(
            keys.take(prefix_ids), words.dictionary.take(last_word_ids), " "
        )
        hashes = spans.splitmix64_mix(
            spans.splitmix64_mix(hashes)[prefix_ids] + word_hashes[last_word_ids]
        )
        results.append((keys, hashes, counts))
    keys, hashes, counts = zip(*results)
    return pa.concat_arrays(keys), np.concatenate(hashes), np.concatenate(counts)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return all words in order, with the ids of the text and delimited clause containing each."""
    data, starts, ends, bounds = spans.words(texts, _IS_WORD_BYTE)
    offsets = spans.sizes_to_offsets(ends - starts).astype(np.int32)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data[_IS_WORD_BYTE[data]])
    text_ids = spans.segment_ids(bounds)
    clause_ids = text_ids + np.searchsorted(
        np.flatnonzero(_IS_DELIMITER_BYTE[data]), starts
    )
    return (
        pa.StringArray.from_buffers(len(starts), *buffers).dictionary_encode(),
        text_ids,
        clause_ids,
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, bounds = spans.utf8_buffers(strings)
    return spans.Spans(data, bounds[:-1], bounds[1:], bounds).hashes()


def _partition_into_buckets(
    keys: pa.Array, hashes: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    bucket_ids = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    buckets, sizes = np.unique(bucket_ids, return_counts=True)
    bounds, counts = spans.sizes_to_offsets(sizes), counts[order].astype("<u4")
    key_blocks = pc.binary_join(
        pa.ListArray.from_arrays(bounds, keys.take(order)), "\n"
    )
    compress = partial(pa.Codec("zstd").compress, asbytes=True)
    return pa.record_batch(
        {
            "bucket": pa.array(buckets, pa.int32()),
            "lines": pa.array(
                [compress(block.as_buffer()) for block in key_blocks], pa.binary()
            ),
            "counts": pa.array(
                [compress(counts[start:end]) for start, end in pairwise(bounds)],
                pa.binary(),
            ),
        }
    )


def _sum_bucket_counts(
    batches: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts in one bucket and keep the phrases that reach `min_count`."""

    def decompress(block: pa.BinaryScalar) -> bytes:
        return pa.input_stream(block.as_buffer(), compression="zstd").read()

    blocks = [
        block for batch in batches for block in zip(batch["lines"], batch["counts"])
    ]
    if blocks:
        key_blocks = pa.array(
            (decompress(key_block) for key_block, _ in blocks), pa.large_string()
        )
        counts = np.frombuffer(
            b"".join(decompress(count_block) for _, count_block in blocks), "<u4"
        )
        keys = pc.split_pattern(key_blocks, "\n").flatten().dictionary_encode()
        totals = np.zeros(len(keys.dictionary), np.int64)
        np.add.at(totals, keys.indices.to_numpy(), counts.astype(np.int64))
        frequent_indices = np.flatnonzero(totals >= min_count)
        frequent_keys = keys.dictionary.take(frequent_indices).cast(pa.string())
        yield pa.record_batch(
            {"line": frequent_keys, "count": totals[frequent_indices]}
        )
