"""Exact token counts from a two-tier lookup, without a shuffle.

The first tier is a small broadcast table with the token counts of the corpus's frequent
pre-tokens. Misses fall through to a per-worker cache, and only cache misses are encoded. The tiers
affect performance only, never the result.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from speakerlake.llm.pretokens import (
    CACHE_SLOT_BITS,
    PretokenizeFn,
    SlotTable,
    cut,
    random_seed,
)
from speakerlake.llm.spans import Spans, segment_sums, utf8_buffers
from speakerlake.llm.tasks import (
    WorkerSingleton,
    chunk_slices,
    apply_arrow_kernel,
    sanitize_text,
)
from speakerlake.llm.vocabularies import Vocabulary, read_vocabulary
from speakerlake.scratch import scratch_table

# The broadcast table has 2^19 slots of nine bytes each, regardless of corpus size.
NUM_FREQUENT_PRETOKENS = 1 << 16
_FREQUENT_SLOT_BITS = 19
_MAX_FREQUENT_PRETOKEN_BYTES = 32

_SUMMARY_SCHEMA = "piece string, count bigint"
_SUMMARIES_PER_TASK = 64
_MAX_PENDING_SUMMARIES = 8


def count_tokens(docs: DataFrame, path: str, output_col: str = "n_tokens") -> DataFrame:
    """Return `docs` with the token count of each full text in `output_col`.

    `path` is any file supported by `read_vocabulary`. No special tokens are added, and a null text
    has zero tokens. All rows are preserved, including duplicates, and an existing `output_col` is
    overwritten.
    """
    vocabulary = read_vocabulary(path)
    frequent_pretokens = find_frequent_pretokens(docs, cut=vocabulary.cut)
    return docs.withColumn(
        output_col,
        token_count(docs.sparkSession, vocabulary, "text", frequent_pretokens),
    )


def token_count(
    spark: SparkSession,
    vocabulary: Vocabulary,
    text: Column | str,
    frequent_pretokens: Sequence[str] = (),
) -> Column:
    """Return the token count of `text` as a column.

    `frequent_pretokens` can be reused from an earlier corpus to save a pass over the data.
    """
    (data, offsets), seed = (
        utf8_buffers(pa.array(frequent_pretokens, pa.string())),
        random_seed(),
    )
    pretokens = Spans(data, offsets[:-1], offsets[1:], np.arange(len(offsets)))
    counts = np.array(
        [len(ids) for ids in vocabulary.new_encoder()(list(frequent_pretokens))],
        np.int64,
    )
    table = SlotTable.empty(_FREQUENT_SLOT_BITS, np.uint8)
    table.put(pretokens.hashes(seed)[counts < 256], counts[counts < 256])
    counter = WorkerSingleton(
        spark, TwoTierCounter, vocabulary, seed, table.keys, table.values
    )
    return apply_arrow_kernel(
        lambda texts: counter.get().count(texts), "bigint", sanitize_text(text)
    )


class TwoTierCounter:
    """Per-worker token counter that tries the broadcast table, a cache, and then the tokenizer."""

    def __init__(
        self, vocabulary: Vocabulary, seed: int, keys: np.ndarray, counts: np.ndarray
    ):
        self._cut = vocabulary.cut
        self._encode = vocabulary.new_encoder()
        self._seed = seed
        self._frequent = SlotTable(keys, counts)
        self._cache = SlotTable.empty(CACHE_SLOT_BITS)

    def count(self, texts: pa.Array) -> pa.Array:
        pretokens = self._cut(texts)
        keys = pretokens.hashes(self._seed)
        counts, misses = self._frequent.get(keys)

        def compute_counts(indices: np.ndarray) -> np.ndarray:
            return np.array(
                [*map(len, self._encode(pretokens.strings(misses[indices])))], np.int64
            )

        counts[misses] = self._cache.get_or_compute(keys[misses], compute_counts)
        return pa.array(segment_sums(counts, pretokens.bounds))


def find_frequent_pretokens(
    docs: DataFrame, n: int = NUM_FREQUENT_PRETOKENS, cut: PretokenizeFn = cut
) -> list[str]:
    """Return the approximate top `n` pre-tokens of the corpus, in descending order of frequency.

    Each task reduces its texts to a summary of `n` heavy hitters, and the summaries are merged by
    tree aggregation. Nothing is partitioned by pre-token, so a very common one causes no skew.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text_chunks = (
            batch["text"][chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"])
        )
        return _merge_heavy_hitters(
            (_count_pretokens(cut(texts)) for texts in text_chunks), n
        )

    texts_df = docs.select(sanitize_text("text").alias("text"))
    summaries = texts_df.mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
    n_tasks = None
    while n_tasks != 1:
        materialized = scratch_table(summaries)
        n_tasks = max(
            1, math.ceil(len(materialized.inputFiles()) / _SUMMARIES_PER_TASK)
        )
        summaries = materialized.coalesce(n_tasks).mapInArrow(
            lambda batches: _merge_heavy_hitters(batches, n), _SUMMARY_SCHEMA
        )
    return summaries.toArrow()["piece"].to_pylist()


def _count_pretokens(pretoken_spans: Spans) -> pa.RecordBatch:
    data, starts, _, _ = pretoken_spans
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    value_counts = pc.value_counts(
        pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
    )
    is_short = pc.less_equal(
        pc.binary_length(value_counts.field(0)), _MAX_FREQUENT_PRETOKEN_BYTES
    )
    pretokens, counts = value_counts.filter(is_short).flatten()
    return pa.record_batch({"piece": pretokens.cast(pa.string()), "count": counts})


def _merge_heavy_hitters(
    counts: Iterable[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    """Sum counts by pre-token, keeping the top `n` whenever the buffer fills and at the end."""

    def aggregate_top_n(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(batches).group_by("piece", use_threads=False)
        totals = groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        top_indices = np.argsort(-totals["count"].to_numpy(), kind="stable")[:n]
        return totals.select(["piece", "count"]).take(top_indices).to_batches()

    buffer: list[pa.RecordBatch] = []
    for batch in counts:
        buffer.append(batch)
        if sum(map(len, buffer)) > _MAX_PENDING_SUMMARIES * n:
            buffer = aggregate_top_n(buffer)
    if buffer:
        yield from aggregate_top_n(buffer)
