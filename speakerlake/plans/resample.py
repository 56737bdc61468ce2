"""Convert recordings to mono at the sample rate that a speech model requires."""

from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakerlake.functions.resampling import Resampler
from speakerlake.functions.wav_stream import (
    WavReader,
    build_mono_header,
    open_recording,
)
from speakerlake.scratch import checkpoint
from speakerlake.session import run_concurrently
from speakerlake.sources.files import resolve_folder
from speakerlake.sources.in_place import (
    locate_all,
    with_read_ahead,
    map_located_files,
    with_file_location,
)
from speakerlake.sources.outputs import save_table
from speakerlake.sources.reports import write_quarantine
from speakerlake.sources.storage import Folder

_RESAMPLE_RESULT_SCHEMA = "problem string, source_rate int, n_frames bigint"
_FILTER_CACHE_SIZE = 8


def resample_recordings(
    recordings: DataFrame, target_rate: int, output: str
) -> DataFrame:
    """Write every readable recording as a mono WAV file at `target_rate`, with anti-aliasing.

    The task that reads a recording streams it block by block to the output file, so no audio is
    shuffled and memory use is independent of its length. Unreadable recordings are listed in the
    'recordings' quarantine table.

    Returns the table `{output}/recordings`: each `path` with its `modified_at`, `source_rate`, new
    `n_frames` and file location (`place`). It can be passed to `Archive.with_tables` as
    `audio_files`.
    """
    if target_rate < 1:
        raise ValueError(f"The target rate must be positive, not {target_rate}.")
    spark = recordings.sparkSession
    folder = resolve_folder(spark, f"{output}/audio-{target_rate}")
    # Name output files by path hash, because one source path may be a parent directory of another.
    output_name = F.expr(
        "concat(left(sha2(path, 256), 2), '/', sha2(path, 256), '.wav')"
    )
    located = locate_all(recordings, "modified_at").withColumn("name", output_name)
    results = checkpoint(
        map_located_files(
            located,
            ["name"],
            _RecordingResampler(folder, target_rate),
            _RESAMPLE_RESULT_SCHEMA,
        )
    )

    written = results.where("problem IS NULL").withColumnsRenamed(
        {"path": "of", "name": "path"}
    )
    listing = with_file_location(
        written.withColumn("folder", F.lit(folder.uri))
    ).selectExpr("`of` AS path", "modified_at", "source_rate", "n_frames", "place")
    unreadable = results.selectExpr("path", "problem AS reason").dropna()
    table, _ = run_concurrently(
        spark,
        lambda: save_table(listing, f"{output}/recordings"),
        lambda: write_quarantine(output, "recordings", file=unreadable),
    )
    return table


class _RecordingResampler:
    """Callback that resamples and writes a recording, with a bounded filter cache by source rate."""

    def __init__(self, folder: Folder, rate: int):
        self._folder, self._rate = folder, rate
        self._resamplers: dict[int, Resampler] = {}

    def __call__(
        self, file: BinaryIO | None, size: int, requests: Iterable
    ) -> Iterator[tuple]:
        recording, problem = open_recording(file and with_read_ahead(file), size)
        for request_id, output_name in requests:
            if problem:
                yield request_id, problem, None, None
            else:
                yield request_id, None, recording.sample_rate, self._write(
                    recording, output_name
                )

    def _write(self, recording: WavReader, output_name: str) -> int:
        n_frames = recording.n_frames * self._rate // recording.sample_rate
        limits = np.iinfo(np.int16)
        with self._folder.create(output_name) as file:
            file.write(build_mono_header(self._rate, n_frames))
            if n_frames:
                resampler = self._resampler(recording.sample_rate)
                for block in resampler.convert(recording.mono, n_frames):
                    file.write(
                        np.rint(block)
                        .clip(limits.min, limits.max)
                        .astype("<i2")
                        .tobytes()
                    )
        return n_frames

    def _resampler(self, source_rate: int) -> Resampler:
        if source_rate not in self._resamplers:
            if len(self._resamplers) == _FILTER_CACHE_SIZE:
                self._resamplers.popitem()
            self._resamplers[source_rate] = Resampler(source_rate, self._rate)
        return self._resamplers[source_rate]
