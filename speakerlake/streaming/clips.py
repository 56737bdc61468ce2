"""Incrementally build a training dataset as labeled clips land in the working folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from speakerlake.operators import clips
from speakerlake.operators.chunks import ChunkingConfig
from speakerlake.operators.examples import assign_splits
from speakerlake.plans.prepare import to_chunk_schema
from speakerlake.scratch import checkpoint
from speakerlake.session import run_concurrently
from speakerlake.sources.datasets import dataset_table
from speakerlake.sources.files import is_loose, defer_content_read
from speakerlake.sources.reports import to_quarantine_rows, quarantine_table
from speakerlake.streaming.runner import Pace, start


def ingest_clips(
    files: DataFrame,
    output: str,
    root: str = clips.CLIP_ROOT,
    chunking: ChunkingConfig = ChunkingConfig(),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append the chunks of each new clip to `{output}/dataset`, and quarantine unusable files.

    `files` is a stream of table rows or loose files, as returned by `runner.stream_archive_table`.
    Split assignment depends only on the conversation, so no audio is kept in state or shuffled.
    """
    if is_loose(files):
        files = files.withColumn("content", F.lit(None).cast("binary"))

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        spark = batch_df.sparkSession
        # Checkpoint loose files because their deduplication state must be read exactly once.
        batch_df = (
            defer_content_read(checkpoint(batch_df)) if is_loose(batch_df) else batch_df
        )
        labeled_clips = clips.select_labeled_clips(batch_df, root)
        chunks = to_chunk_schema(clips.slice_clips(labeled_clips, chunking), "clip")
        examples = assign_splits(chunks.where("problem IS NULL").drop("problem"))
        unusable_clips = clips.find_unusable_clips(
            clips.describe_clips(labeled_clips), chunking
        )
        rejects = to_quarantine_rows(
            file=clips.find_non_clip_files(batch_df, root), clip=unusable_clips
        )
        run_concurrently(
            spark,
            lambda: dataset_table(spark, f"{output}/dataset").append(examples, tag),
            lambda: quarantine_table(spark, output, "clips").append(rejects, tag),
        )

    return start(files, output, write_batch, pace)
