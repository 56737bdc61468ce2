"""Prepare a training dataset from annotated recordings and labeled clips.

In the output folder, `dataset` holds the examples by split, `chunks` the audio chunks by origin,
`unpacked` the members of the annotation archives, `large-members` the members too large for that
table, and `quarantine` the rejected inputs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speakerlake.operators import annotations, archives, clips
from speakerlake.operators.audio import encode_wav, slice_audio
from speakerlake.operators.chunks import ChunkingConfig
from speakerlake.operators.examples import (
    SEED,
    assign_splits,
    balance_labels,
    union_examples,
)
from speakerlake.operators.joins import allow_skew_join
from speakerlake.operators.sessions import extract_session_metadata
from speakerlake.plans.snapshots import read_snapshot
from speakerlake.scratch import checkpoint
from speakerlake.session import run_concurrently
from speakerlake.sources import schemas
from speakerlake.sources.archive import Archive
from speakerlake.sources.datasets import read_chunks, write_chunks, write_dataset
from speakerlake.sources.outputs import OutputTable
from speakerlake.sources.reports import write_quarantine
from speakerlake.sources.store import PackageSource
from speakerlake.sources.tables import LARGE_ROW_PARQUET_OPTIONS

EXAMPLE_KEY = ["origin", "source_path", "segment_index", "chunk_index"]


@dataclass(frozen=True)
class DataVersion:
    """A published version of the clips (the latest if `top_hash` is None) and its clip folder."""

    store: PackageSource
    package: str
    top_hash: str | None = None
    folder: str = "diarized"

    def files(self) -> DataFrame:
        return read_snapshot(self.store, self.package, self.top_hash)


@dataclass(frozen=True)
class PreparedDataset:
    """The location of a dataset, and all chunks with their `split` and `kept` flag."""

    folder: str
    chunks: DataFrame


def prepare_dataset(
    archive: Archive,
    output: str,
    conversations: DataFrame | Sequence[str] | None = None,
    data_version: DataVersion | None = None,
    equalize: bool = False,
    chunking: ChunkingConfig = ChunkingConfig(),
    seed: int = SEED,
    largest_cell: int = archives.MAX_INLINE_BYTES,
) -> PreparedDataset:
    """Chunk annotated recordings and labeled clips into examples, assign splits and write them.

    Clips are read from `data_version` if given, otherwise from the archive's working folder. They
    are filtered to `conversations`, which defaults to the archive's sessions. With `equalize`, each
    label is downsampled to the count of the rarest label in its split. Zipped annotations larger
    than `largest_cell` bytes are streamed, which bounds memory use without changing the output.
    """
    spark = archive.spark
    if conversations is None:
        conversations = archive.sessions.select("id")
    elif not isinstance(conversations, DataFrame):
        conversations = spark.createDataFrame(
            [(c,) for c in conversations], "id string"
        )
    if data_version is None:
        clip_files, root = (
            archive.files_below("clip_files", clips.CLIP_ROOT),
            clips.CLIP_ROOT,
        )
    else:
        clip_files, root = data_version.files(), data_version.folder

    def process_annotations() -> None:
        members = unpack_archives(archive.packed_annotations, output, largest_cell)
        unpacked_annotations = archives.members_as_annotations(members)
        files = union_examples(
            archive.annotations.select("path", "content"), unpacked_annotations
        )
        store_annotation_chunks(archive, files, output, chunking)

    run_concurrently(
        spark,
        process_annotations,
        lambda: store_clip_chunks(clip_files, output, conversations, root, chunking),
    )
    return assemble_dataset(spark, output, equalize, seed)


def assemble_dataset(
    spark: SparkSession, output: str, equalize: bool = False, seed: int = SEED
) -> PreparedDataset:
    """Assign splits to the stored chunks and write the dataset without shuffling audio data."""
    chunks = assign_splits(read_chunks(spark, f"{output}/chunks"), seed=seed)
    if equalize:
        chunks = balance_labels(chunks, EXAMPLE_KEY, seed).drop("quota")
    else:
        chunks = chunks.withColumn("kept", F.lit(True))
    write_dataset(chunks.where("kept").drop("kept"), f"{output}/dataset")
    return PreparedDataset(f"{output}/dataset", chunks)


def unpack_archives(
    zip_files: DataFrame,
    output: str,
    largest_cell: int = archives.MAX_INLINE_BYTES,
    split_bytes: int = archives.SPLIT_BYTES,
) -> DataFrame:
    """Overwrite the `unpacked` table with the members of `zip_files` and return the valid ones."""
    spark = zip_files.sparkSession
    large_members_folder = f"{output}/large-members"
    table = OutputTable(
        spark, f"{output}/unpacked", schemas.MEMBERS, options=LARGE_ROW_PARQUET_OPTIONS
    )
    table.replace(
        archives.expand_archives(
            zip_files, large_members_folder, largest_cell, split_bytes
        )
    )
    members = table.read()
    write_quarantine(
        output, "archives", archive=archives.find_invalid_archives(members)
    )
    return members.where("problem IS NULL")


def store_annotation_chunks(
    archive: Archive,
    files: DataFrame,
    output: str,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Overwrite the chunks of origin 'annotation' with those built from `files`, and return them.

    Every chunk of a valid monologue is either written or counted in the 'chunks' quarantine table.
    """
    validated = checkpoint(annotations.validate_annotations(files, chunking.min_ms))
    session_recordings = extract_session_metadata(archive.sessions).selectExpr(
        "session_id AS conversation_id", "audio_path", "true AS has_session"
    )

    def slice_and_write_chunks() -> DataFrame:
        valid_segments = validated.where("reason IS NULL").drop("reason")
        slice_requests = valid_segments.join(
            allow_skew_join(session_recordings), "conversation_id", "left"
        )
        slices = slice_audio(slice_requests, archive.recordings, chunking)
        slices = slices.withColumn(
            "problem", F.expr("if(has_session, problem, 'no_session')")
        )
        stored_chunks = write_chunks(
            to_chunk_schema(slices, "annotation"), f"{output}/chunks", "annotation"
        )
        column_renames = {
            "source_path": "path",
            "problem": "reason",
            "n_missing": "n_chunks",
        }
        failed_chunks = stored_chunks.dropna(subset="problem").withColumnsRenamed(
            column_renames
        )
        write_quarantine(output, "chunks", chunk=failed_chunks)
        return stored_chunks.where("problem IS NULL")

    def quarantine_invalid_annotations() -> None:
        invalid = validated.dropna(subset="reason")
        is_file_level = F.col("segment_index").isNull()
        invalid_by_kind = {
            "file": invalid.where(is_file_level),
            "segment": invalid.where(~is_file_level),
        }
        write_quarantine(output, "annotations", **invalid_by_kind)

    return run_concurrently(
        archive.spark, slice_and_write_chunks, quarantine_invalid_annotations
    )[0]


def store_clip_chunks(
    files: DataFrame,
    output: str,
    conversations: DataFrame | None = None,
    root: str = clips.CLIP_ROOT,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> None:
    """Overwrite the chunks of origin 'clip' with those built from the labeled clips in `files`."""
    labeled_clips = clips.select_labeled_clips(files, root)
    if conversations is not None:
        labeled_clips = clips.filter_conversations(labeled_clips, conversations)
    chunks = to_chunk_schema(clips.slice_clips(labeled_clips, chunking), "clip")
    stored_chunks = write_chunks(chunks, f"{output}/chunks", "clip")
    invalid_clips = stored_chunks.selectExpr(
        "source_path AS path", "problem AS reason"
    ).dropna()
    write_quarantine(
        output, "clips", file=clips.find_non_clip_files(files, root), clip=invalid_clips
    )


def to_chunk_schema(slices: DataFrame, origin: str) -> DataFrame:
    """Encode audio slices as WAV and conform them to the chunk schema. Clips get segment index 0."""
    chunks = encode_wav(slices).withColumns(
        {"origin": F.lit(origin), "source_path": F.col("path")}
    )
    if "segment_index" not in chunks.columns:
        chunks = chunks.withColumn("segment_index", F.lit(0))
    return chunks.to(StructType.fromDDL(schemas.CUTS))
