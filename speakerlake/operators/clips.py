"""Single-speaker clips, stored at `{root}/{conversation_id}/{label}/{name}.wav`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.functions import wav
from speakerlake.operators.chunks import ChunkingConfig, chunk_segments
from speakerlake.operators.joins import keep_listed

CLIP_ROOT = "training-data/diarized"


def select_labeled_clips(files: DataFrame, root: str = CLIP_ROOT) -> DataFrame:
    """Return `(path, conversation_id, label, content)` for files matching the clip path layout."""
    return files.where(_is_clip(root)).selectExpr(
        "path",
        "split_part(path, '/', -3) AS conversation_id",
        "split_part(path, '/', -2) AS label",
        "content",
    )


def find_non_clip_files(files: DataFrame, root: str = CLIP_ROOT) -> DataFrame:
    """Return `(path, reason)` for the files that are not clips."""
    path = F.col("path")
    reason = (
        F.when(~path.startswith(f"{root}/"), "outside_clip_folder")
        .when(~path.endswith(".wav"), "not_a_wav_name")
        .otherwise("not_under_conversation_and_label")
    )
    return files.where(~_is_clip(root)).select("path", reason.alias("reason"))


def describe_clips(clips: DataFrame) -> DataFrame:
    """Replace each clip's content with its `size`, `duration_ms` and any decoding `problem`."""
    size = F.expr("bigint(length(content)) AS size")
    metadata_df = clips.select(
        "path", "conversation_id", "label", size, wav.parse_metadata("content")
    )
    return metadata_df.drop("channels", "sample_rate", "n_frames")


def find_unusable_clips(
    metadata_df: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return `(path, reason)` for the clips from `describe_clips` that yield no chunks."""
    return metadata_df.selectExpr(
        "path", f"{_clip_problem_expr(chunking)} AS reason"
    ).dropna()


def filter_conversations(df: DataFrame, conversation_ids: DataFrame) -> DataFrame:
    """Keep the rows whose `conversation_id` appears in the single-column `conversation_ids`."""
    return keep_listed(df, conversation_ids.toDF("conversation_id").distinct())


def chunk_clips(
    metadata_df: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Split the clips from `describe_clips` into chunks, with times relative to the clip start."""
    segment_exprs = [
        "path",
        "conversation_id",
        "label",
        "0L AS start_ms",
        "duration_ms AS end_ms",
    ]
    return chunk_segments(metadata_df.selectExpr(*segment_exprs), chunking)


def slice_clips(
    clips: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the chunks of `chunk_clips` with their audio, sliced in the task that reads each clip.

    A clip with no chunks yields one row with a `problem`, so reporting it needs no second read.
    """
    start_expr = f"piece * {chunking.max_ms}"
    return (
        clips.select("*", wav.split_into_chunks("content", chunking.max_ms))
        .where(f"piece = 0 OR duration_ms - {start_expr} >= {chunking.min_ms}")
        .selectExpr(
            "* EXCEPT (content, piece, problem, duration_ms)",
            f"{_clip_problem_expr(chunking)} AS problem",
            "int(piece) AS chunk_index",
            f"{start_expr} AS start_ms",
            f"least({start_expr} + {chunking.max_ms}, duration_ms) AS end_ms",
        )
    )


def _clip_problem_expr(chunking: ChunkingConfig) -> str:
    return f"coalesce(problem, if(duration_ms < {chunking.min_ms}, 'too_short', NULL))"


def _is_clip(root: str) -> Column:
    relative_path = F.expr(f"substring(path, {len(root) + 2})")
    return F.col("path").startswith(f"{root}/") & relative_path.rlike(
        r"\A[^/]+/[^/]+/[^/]+\.wav\z"
    )
