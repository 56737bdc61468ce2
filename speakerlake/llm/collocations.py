"""Mine collocations: phrases whose parts co-occur much more often than they occur separately.

N-gram counts are laid out as in streaming language model estimation (Heafield et al., "Scalable
Modified Kneser-Ney Language Model Estimation", 2013). In prefix order, n-grams of all lengths are
interleaved: a phrase follows all of its prefixes and immediately precedes its extensions. A single
pass with a stack of one phrase per length can therefore join them without a hash table. The same
pass in suffix order finds the suffixes and left extensions.

Each sort uses balanced range partitions, so phrases sharing a very common word span many tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from speakerlake.llm.phrase_counts import count_phrases
from speakerlake.operators.ranking import top_n_per_group
from speakerlake.scratch import checkpoint, scratch_table

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
PHRASES_PER_RANGE = 2_000_000

# Cap the partition count, since each partition's boundary phrases are broadcast to every task.
_MAX_RANGES = 1 << 14
_ROWS_PER_BATCH = 1 << 14
_MERGED_SCHEMA = pa.struct(
    {
        "group": pa.string(),
        "key": pa.string(),
        "count": pa.int64(),
        "extension": pa.int64(),
        "parts": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for collocation mining.

    Candidates have 2 to `max_words` words and occur at least `min_count` times. A candidate is
    dropped if a longer candidate containing it has at least `subsumed_percent` percent of its count.
    """

    max_words: int = 3
    min_count: int = 10
    subsumed_percent: int = 50


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Find all collocations per `lang` in the full texts. See `score_phrases` for the columns.

    A null language becomes 'und' and null text is treated as empty. Duplicate rows are each counted
    and other columns are ignored. The result is empty if no phrase is frequent enough.
    """
    language = F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE))
    counts = scratch_table(
        count_phrases(docs, language, config.max_words, config.min_count)
    )
    return score_phrases(counts, config.subsumed_percent).withColumnRenamed(
        "group", "lang"
    )


def top_collocations(
    docs: DataFrame, n: int, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top `n` collocations by score for each language, with their `rank`.

    Ties are broken by descending count, then by ascending phrase.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = top_n_per_group(
        scratch_table(mine_collocations(docs, config)), ["lang"], order, n, "rank"
    )
    return ranked.selectExpr("lang", "bigint(rank) AS rank", "* EXCEPT (lang, rank)")


def score_phrases(
    counts: DataFrame, subsumed_percent: int, phrases_per_range: int = PHRASES_PER_RANGE
) -> DataFrame:
    """Compute `(group, phrase, a, l, r, n, score)` from the materialized `count_phrases` output.

    `a` is the phrase count and `n` is the group's total word count. Splitting the phrase in two
    gives parts with counts `l` and `r`, and a `score` of a^2 / (l * r) in whole millionths. The
    lowest-scoring split is used, with ties going to the earliest. The arithmetic is exact.
    """
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        max(parallelism, counts.count() // phrases_per_range), _MAX_RANGES
    )
    ngrams = counts.selectExpr(
        "group",
        "phrase AS key",
        "count",
        "0L AS extension",
        "array_repeat(0L, 0) AS parts",
    )
    by_suffix = _merge_range_partitions(_reverse_key_words(ngrams), n_partitions)
    by_prefix = _merge_range_partitions(
        scratch_table(_reverse_key_words(by_suffix)), n_partitions
    )

    # `parts` now holds the suffix counts, then the prefix counts, each from length zero upward.
    phrases = by_prefix.selectExpr(
        "*", "count AS a", "int(size(parts) / 2) AS n_words"
    ).where(
        f"n_words > 1 AND (extension = 0 OR 100 * extension < {subsumed_percent:d} * a)"
    )
    left = "parts[n_words + k]"
    right = "parts[n_words - k]"
    score = f"cast(a AS decimal(38)) * a * {SCORE_SCALE} div (cast({left} AS decimal(38)) * {right})"
    split = f"struct({score} AS score, k, {left} AS l, {right} AS r)"
    splits = f"transform(sequence(1, n_words - 1), k -> {split})"
    return phrases.selectExpr("*", f"inline(array(array_min({splits})))").selectExpr(
        "group", "rtrim(key) AS phrase", "a", "l", "r", "parts[0] AS n", "score"
    )


def merge_sorted_prefixes(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Join sorted `(group, key, count, extension, parts)` rows with their prefix rows.

    Appends the counts of a row's prefixes to `parts` and raises `extension` to the highest count
    among the rows that extend it. Rows whose `parts` is None provide context but are not emitted.
    """
    stack: list[list] = []
    for group, key, count, extension, parts in chain(rows, [(None, "", 0, 0, None)]):
        while stack and not (group == stack[-1][0] and key.startswith(stack[-1][1])):
            if (completed := stack.pop())[4] is not None:
                yield tuple(completed)
        if stack:
            stack[-1][3] = max(stack[-1][3], count)
        if parts is not None:
            parts = parts + [prefix[2] for prefix in stack]
        stack.append([group, key, count, extension, parts])


def _reverse_key_words(ngrams: DataFrame) -> DataFrame:
    """Reverse each key's words, adding a trailing space so prefixes match only on whole words."""
    words = "reverse(array_remove(split(key, ' '), ''))"
    return ngrams.withColumn(
        "key", F.expr(f"array_join(array_append({words}, ''), ' ')")
    )


def _merge_range_partitions(ngrams: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition and sort n-grams, then merge each partition with the others' boundary rows.

    A partition has two boundary rows per phrase length: its last phrase, which may be a prefix of
    later ones, and the most frequent extension of its first parent phrase, which may itself be in
    an earlier partition.
    """
    partitioned = checkpoint(
        ngrams.repartitionByRange(n_partitions, "group", "key")
        .sortWithinPartitions("group", "key")
        .withColumn("range", F.spark_partition_id())
    )
    parent_key = "if(n_words > 1, substring_index(key, ' ', n_words - 1) || ' ', '')"
    boundaries = (
        partitioned.withColumn(
            "n_words", F.expr("length(key) - length(replace(key, ' '))")
        )
        .groupBy("range", "n_words")
        .agg(
            F.expr("max(struct(group, key, count)) AS last"),
            F.expr(
                f"min_by(struct(group, key, count), struct(group, {parent_key}, -count)) AS first"
            ),
        )
    )
    boundary_rows = sorted(
        map(
            tuple,
            boundaries.selectExpr("inline(array(first, last))", "range").collect(),
        )
    )
    boundaries_bc = ngrams.sparkSession.sparkContext.broadcast(
        list(dict.fromkeys(boundary_rows))
    )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            current_pid = first_batch["range"][0].as_py()
            preceding = (
                (*row, 0, None)
                for *row, pid in boundaries_bc.value
                if pid < current_pid
            )
            following = (
                (*row, 0, None)
                for *row, pid in boundaries_bc.value
                if pid > current_pid
            )
            tables = (
                batch.drop_columns("range").to_pydict()
                for batch in chain([first_batch], batches)
            )
            rows = (row for table in tables for row in zip(*table.values()))
            for chunk in batched(
                merge_sorted_prefixes(chain(preceding, rows, following)),
                _ROWS_PER_BATCH,
            ):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, _MERGED_SCHEMA))

    return partitioned.mapInArrow(merge_partition, from_arrow_type(_MERGED_SCHEMA))
