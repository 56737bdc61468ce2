"""Register transcripts, recordings and clips in a catalog as they arrive."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from speakerlake.scratch import checkpoint
from speakerlake.sources.archive import Archive
from speakerlake.sources.catalog import KIND_BY_TABLE, MediaCatalog
from speakerlake.sources.in_place import with_file_location
from speakerlake.streaming.runner import Pace, stream_archive_table, start


def catalog_archive(
    archive: Archive,
    catalog: MediaCatalog,
    tables: Sequence[str] = tuple(KIND_BY_TABLE),
    prefix: str = "",
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Stream an archive's tables or folders and register files whose paths start with `prefix`.

    Folders that cannot match the prefix are not listed. `tables` must not change across restarts.
    """
    journal = f"{catalog.folder}/journal"
    streams = {
        KIND_BY_TABLE[name]: stream_archive_table(archive, name, journal, prefix)
        for name in tables
    }
    return catalog_media(streams, catalog, pace)


def catalog_media(
    streams: Mapping[str, DataFrame], catalog: MediaCatalog, pace: Pace = Pace()
) -> StreamingQuery:
    """Register each streamed file in the catalog exactly once, without reading its content.

    `streams` maps each media kind to a stream from `runner.stream_archive_table`,
    `runner.read_feed` or `stream_folder`.
    """
    entry_streams = []
    for kind, files in streams.items():
        if "place" not in (with_location := with_file_location(files)).columns:
            raise ValueError(
                f"The {kind} files are computed, so they have no place to enter."
            )
        entry_streams.append(
            with_location.select(
                F.lit(kind).alias("kind"), "path", "modified_at", "place"
            )
        )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        # Even a replayed batch must be fully consumed, or the streaming state does not advance.
        catalog.add(checkpoint(batch_df), tag)

    return start(
        reduce(DataFrame.union, entry_streams), catalog.folder, write_batch, pace
    )
