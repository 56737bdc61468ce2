"""Extract metadata from recordings and slice them into chunks."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakerlake.functions import wav
from speakerlake.functions.resampling import BLOCK_FRAMES
from speakerlake.functions.wav_stream import open_recording
from speakerlake.operators.chunks import ChunkingConfig
from speakerlake.sources.files import is_loose
from speakerlake.sources.in_place import (
    locate,
    locate_all,
    with_read_ahead,
    map_located_files,
)

_AUDIO_METADATA_SCHEMA = """size bigint, problem string, channels int, sample_rate int, n_frames bigint,
    duration_ms bigint"""
_SLICE_SCHEMA = """chunk_index int, start_ms bigint, end_ms bigint, problem string, n_missing bigint,
    sample_rate int, channels int, pcm binary"""
_LEVELS_SCHEMA = "n_frames bigint, rms double, step_rms double"
_TYPICAL_CHUNKS_PER_SEGMENT = 3


def describe_audio(files: DataFrame) -> DataFrame:
    """Return each file's size, format and duration; `problem` explains why it is not `readable`.

    For loose files, only the headers are read.
    """
    if is_loose(files) or "place" in files.columns:
        metadata_df = map_located_files(
            locate_all(files), [], _describe_file, _AUDIO_METADATA_SCHEMA
        )
    else:
        size = F.expr("bigint(length(content)) AS size")
        metadata_df = files.select("path", size, wav.parse_metadata("content"))
    return metadata_df.withColumn("readable", F.col("problem").isNull())


def measure_levels(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each file's `n_frames` and loudness (null if unreadable), plus `passthrough_cols`.

    `rms` is the root mean square of the samples, averaged across channels. `step_rms` is the RMS of
    the differences between adjacent samples, which increases with high-frequency content. Both are
    null for fewer than two frames. Files are read in blocks, so they can be arbitrarily long.
    """
    return map_located_files(
        locate_all(files, *passthrough_cols), [], _measure_file_levels, _LEVELS_SCHEMA
    )


def slice_audio(
    segments: DataFrame,
    recordings: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Slice the segments given by `audio_path`, `start_ms` and `end_ms`; see `slice_segments`."""
    return slice_segments(locate(segments, recordings, "audio_path"), chunking)


def slice_segments(
    located_df: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Slice segments into sample-accurate chunks in the tasks that read their recordings.

    Each chunk fully contained in a readable recording yields a row with its own `chunk_index`,
    `start_ms` and `end_ms`, plus `sample_rate`, `channels` and `pcm`. A segment's remaining chunks
    are collapsed into one row with the first index, their count `n_missing`, and the `problem`.
    The work is therefore bounded by the recording's actual duration, even for a corrupt end time.

    A row without a valid time span only checks its recording and is returned with any `problem`.
    """
    slice_file = partial(_cut, chunking=chunking)
    return map_located_files(
        located_df,
        ["start_ms", "end_ms"],
        slice_file,
        _SLICE_SCHEMA,
        _TYPICAL_CHUNKS_PER_SEGMENT,
    )


def encode_wav(slices: DataFrame) -> DataFrame:
    """Replace `pcm` and `channels` with a WAV-encoded `audio` column and its `n_frames`."""
    n_frames = F.expr(f"length(pcm) div (channels * {wav.SAMPLE_BYTES})")
    return slices.withColumns({"n_frames": n_frames, "audio": wav.encode()}).drop(
        "pcm", "channels"
    )


def _describe_file(
    file: BinaryIO | None, size: int, requests: Iterable[tuple]
) -> Iterator[tuple]:
    recording, problem = open_recording(file, size)
    metadata = recording and (
        recording.channels,
        recording.sample_rate,
        recording.n_frames,
        recording.duration_ms,
    )
    return (
        (request_id, file and size, problem, *(metadata or [None] * 4))
        for (request_id,) in requests
    )


def _measure_file_levels(
    file: BinaryIO | None, size: int, requests: Iterable[tuple]
) -> Iterator[tuple]:
    recording, _ = open_recording(file, size)
    n_frames, levels = recording and recording.n_frames, (None, None)
    if n_frames and n_frames > 1:
        sum_squares = diff_sum_squares = 0.0
        for block_start in range(0, n_frames, BLOCK_FRAMES):
            # Read one extra frame to include the difference across the block boundary.
            signal = recording.mono(
                block_start, min(block_start + BLOCK_FRAMES + 1, n_frames)
            )
            sum_squares += np.square(signal[:BLOCK_FRAMES]).sum()
            diff_sum_squares += np.square(np.diff(signal)).sum()
        levels = math.sqrt(sum_squares / n_frames), math.sqrt(
            diff_sum_squares / (n_frames - 1)
        )
    return ((request_id, n_frames, *levels) for (request_id,) in requests)


def _cut(
    file: BinaryIO | None,
    size: int,
    requests: Iterable[tuple],
    chunking: ChunkingConfig,
) -> Iterator[tuple]:
    recording, problem = open_recording(file and with_read_ahead(file), size)
    null_audio = None, None, None
    for request_id, start, end in requests:
        if start is None or end is None or not 0 <= start < end:
            yield request_id, None, start, end, problem, 0, *null_audio
            continue
        chunk_starts = range(start, end - chunking.min_ms + 1, chunking.max_ms)
        for index, chunk_start in enumerate(chunk_starts):
            chunk_end = min(chunk_start + chunking.max_ms, end)
            if problem or chunk_end > recording.duration_ms:
                reason = problem or "past_end_of_audio"
                yield request_id, index, chunk_start, end, reason, len(
                    chunk_starts
                ) - index, *null_audio
                break
            yield request_id, index, chunk_start, chunk_end, None, 0, *recording.cut(
                chunk_start, chunk_end
            )
