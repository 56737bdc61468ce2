"""Split time segments into short chunks for use as classifier input."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.functions.times import has_valid_time_span

# Chunk indexes are 32-bit integers, which covers 136 years at the default chunk length.
MAX_CHUNKS = 1 << 31

# Long segments are exploded in two stages, so no array of start times exceeds this length.
_FAN_OUT = 1 << 16


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks are `max_ms` long; a shorter final chunk is kept if it is at least `min_ms`."""

    max_ms: int = 2000
    min_ms: int = 500

    def __post_init__(self) -> None:
        if not 0 < self.min_ms <= self.max_ms:
            raise ValueError(
                f"Chunk lengths must satisfy 0 < min_ms <= max_ms, unlike {self}."
            )


def chunk_segments(
    segments: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Explode each valid segment into one row per chunk, with `chunk_index`, `start_ms` and `end_ms`.

    Long segments are first split into blocks, which are repartitioned across all tasks. A segment
    with more than `MAX_CHUNKS` chunks must have an incorrect end time; it yields no rows and is
    reported by `find_oversized_segments`.
    """

    def explode_starts(step_ms: int, df: DataFrame) -> DataFrame:
        max_offset_ms = min(step_ms * _FAN_OUT, 1 << 63) - 1
        last_start_expr = (
            f"_start + least(end_ms - {chunking.min_ms} - _start, {max_offset_ms}L)"
        )
        return df.withColumn(
            "_start",
            F.expr(f"explode(sequence(_start, {last_start_expr}, {step_ms}L))"),
        )

    is_long_enough = F.expr(f"try_subtract(end_ms, start_ms) >= {chunking.min_ms}")
    df = segments.where(
        has_valid_time_span() & is_long_enough & (_n_chunks(chunking) <= MAX_CHUNKS)
    )
    block_ms = min(chunking.max_ms * _FAN_OUT, (1 << 63) - 1)
    df = explode_starts(block_ms, df.withColumn("_start", F.col("start_ms")))
    n_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_cols = {
        "start_ms": F.col("_start"),
        "end_ms": F.expr(f"_start + least({chunking.max_ms}, end_ms - _start)"),
        "chunk_index": F.expr(f"int((_start - start_ms) div {chunking.max_ms})"),
    }
    starts_df = explode_starts(chunking.max_ms, df.repartition(n_partitions))
    return starts_df.withColumns(chunk_cols).drop("_start")


def find_oversized_segments(
    segments: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the segments that would overflow the chunk index, with `n_chunks` and a `reason`."""
    with_counts_df = segments.where(has_valid_time_span()).withColumn(
        "n_chunks", _n_chunks(chunking)
    )
    return with_counts_df.where(f"n_chunks > {MAX_CHUNKS}").withColumn(
        "reason", F.lit("too_many_chunks")
    )


def _n_chunks(chunking: ChunkingConfig) -> Column:
    excess_ms_expr = f"try_subtract(try_subtract(end_ms, start_ms), {chunking.min_ms})"
    return F.expr(f"{excess_ms_expr} div {chunking.max_ms} + 1")
