"""Queries that build a training dataset from manual annotations and labeled clips."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.functions import wav
from speakerlake.operators import annotations, archives, chunks, clips, examples
from speakerlake.operators.sessions import extract_session_metadata
from speakerlake.plans import prepare
from speakerlake.plans.prepare import EXAMPLE_KEY, DataVersion
from speakerlake.queries.packages import DATA_PACKAGE, publish_clips_twice
from speakerlake.scratch import checkpoint, new_scratch_path
from speakerlake.session import run_concurrently
from speakerlake.sources.archive import Archive
from speakerlake.sources.datasets import read_chunks, read_dataset, write_dataset
from speakerlake.sources.files import ensure_folder, write_files
from speakerlake.sources.folder_source import scan_folder
from speakerlake.sources.reports import write_quarantine
from speakerlake.sources.store import PackageStore

_SPEECH_COLUMNS = ["conversation_id", "label", "start_ms", "end_ms"]


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and store the dataset, and list its examples with a digest of their samples."""
    prepared = prepare.prepare_dataset(
        Archive(spark, data_dir), new_scratch_path(spark, "prepare")
    )
    dataset = read_dataset(spark, prepared.folder)
    return dataset.select(*EXAMPLE_KEY, *_SPEECH_COLUMNS, pcm_digest(), "split")


def prepare_dataset_equalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the dataset with balanced labels in each split and flag the retained chunks."""
    archive = Archive(spark, data_dir)
    output = new_scratch_path(spark, "prepare_equalized")
    prepared = prepare.prepare_dataset(archive, output, equalize=True)
    return prepared.chunks.select(
        *EXAMPLE_KEY, "conversation_id", "label", "split", "kept"
    )


def prepare_from_pinned_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare datasets from the pinned and latest clip snapshots and summarize each by label."""
    archive = Archive(spark, data_dir)
    folder = new_scratch_path(spark, "prepare_pinned")
    store = PackageStore(spark, f"{folder}/store")
    first_hash, _ = publish_clips_twice(archive, store)

    def prepare_version(version_name: str, top_hash: str | None) -> DataFrame:
        version = DataVersion(store, DATA_PACKAGE, top_hash)
        output = f"{folder}/{version_name}"
        session_ids = archive.sessions.select("id")
        prepare.store_clip_chunks(version.files(), output, session_ids, version.folder)
        dataset = read_dataset(spark, prepare.assemble_dataset(spark, output).folder)
        return dataset.withColumn("choice", F.lit(version_name))

    datasets = run_concurrently(
        spark,
        partial(prepare_version, "pinned", first_hash),
        partial(prepare_version, "latest", None),
    )
    return (
        examples.union_examples(*datasets)
        .groupBy("choice", "label")
        .agg(
            F.count_distinct("conversation_id").alias("n_conversations"),
            F.expr("count_if(chunk_index = 0) AS n_clips"),
            F.count("*").alias("n_examples"),
            F.expr("sum(end_ms - start_ms) AS total_ms"),
        )
    )


def refresh_chunk_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store chunks for data through 2021, rebuild only the clip chunks and return chunk counts."""
    archive = Archive(spark, data_dir)
    output = new_scratch_path(spark, "chunk_store")
    initial_archive = archive.before("2022-01-01", "annotation_files", "clip_files")
    run_concurrently(
        spark,
        lambda: prepare.store_annotation_chunks(
            archive, initial_archive.annotations, output
        ),
        lambda: prepare.store_clip_chunks(initial_archive.clips, output),
    )
    prepare.store_clip_chunks(archive.clips, output)
    grouped_chunks = read_chunks(spark, f"{output}/chunks").groupBy(
        "origin", "conversation_id"
    )
    return grouped_chunks.agg(
        F.count("*").alias("n_chunks"), F.sum("n_frames").alias("n_frames")
    )


def read_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monologues of every annotation file, quarantining files that cannot be parsed."""
    files = Archive(spark, data_dir).annotations
    invalid = annotations.find_invalid_annotations(files)
    write_quarantine(
        new_scratch_path(spark, "read_annotations"), "annotations", file=invalid
    )
    return annotations.read_annotations(files)


def read_labeled_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each clip's conversation, speaker and duration, quarantining misplaced files."""
    files = Archive(spark, data_dir).clips
    write_quarantine(
        new_scratch_path(spark, "read_clips"),
        "clips",
        file=clips.find_non_clip_files(files),
    )
    return clips.describe_clips(clips.select_labeled_clips(files)).drop("problem")


def read_clip_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the working folder as plain files and scan its clips without listing other paths."""
    folder = ensure_folder(spark, new_scratch_path(spark, "clip_folder"))
    write_files(Archive(spark, data_dir).clips, {"path": folder})
    files = scan_folder(spark, folder, F.col("path").startswith(f"{clips.CLIP_ROOT}/"))
    return clips.describe_clips(clips.select_labeled_clips(files)).drop("problem")


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the annotation archives and list their members."""
    annotation_archives = Archive(spark, data_dir).packed_annotations
    members = prepare.unpack_archives(
        annotation_archives, new_scratch_path(spark, "unpack")
    )
    return members.select("archive_path", "member", "size", "sha256")


def read_packed_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all monologues in the annotation archives, streaming each member regardless of size."""
    annotation_archives = Archive(spark, data_dir).packed_annotations
    output = new_scratch_path(spark, "read_packed")
    members = prepare.unpack_archives(annotation_archives, output, largest_cell=0)
    files = checkpoint(archives.members_as_annotations(members))
    write_quarantine(
        output, "annotations", file=annotations.find_invalid_annotations(files)
    )
    return annotations.read_annotations(files)


def pair_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each annotation has a matching session, recording and transcript."""
    archive = Archive(spark, data_dir)
    return annotations.match_annotations_to_sessions(
        archive.annotations,
        extract_session_metadata(archive.sessions),
        archive.transcripts,
        archive.recordings,
    )


def restrict_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clips whose conversation matches a session in the archive."""
    archive = Archive(spark, data_dir)
    labeled_clips = clips.select_labeled_clips(archive.clips).drop("content")
    return clips.filter_conversations(labeled_clips, archive.sessions.select("id"))


def chunk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid annotated segments into training chunks, quarantining oversized segments."""
    segments = checkpoint(
        annotations.extract_valid_segments(Archive(spark, data_dir).annotations)
    )
    write_quarantine(
        new_scratch_path(spark, "chunks"),
        "chunks",
        segment=chunks.find_oversized_segments(segments),
    )
    return chunks.chunk_segments(segments).select(
        "path", "segment_index", "chunk_index", *_SPEECH_COLUMNS
    )


def chunk_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split clips into training chunks, quarantining clips that yield none."""
    labeled_clips = clips.select_labeled_clips(Archive(spark, data_dir).clips)
    clip_metadata = checkpoint(clips.describe_clips(labeled_clips))
    write_quarantine(
        new_scratch_path(spark, "chunk_clips"),
        "clips",
        clip=clips.find_unusable_clips(clip_metadata),
    )
    return clips.chunk_clips(clip_metadata).select(
        "path", "chunk_index", *_SPEECH_COLUMNS
    )


def slice_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice and store the audio of every annotated chunk, and list the digests of the samples."""
    archive = Archive(spark, data_dir)
    output = new_scratch_path(spark, "slices")
    stored_chunks = prepare.store_annotation_chunks(
        archive, archive.annotations, output
    )
    return stored_chunks.withColumnRenamed("source_path", "path").select(
        "path",
        "segment_index",
        "chunk_index",
        "label",
        "sample_rate",
        "n_frames",
        pcm_digest(),
    )


def labeled_audio_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the amount of labeled speech per speaker to prioritize further labeling."""
    clip_metadata = clips.describe_clips(
        clips.select_labeled_clips(Archive(spark, data_dir).clips)
    )
    all_chunks = examples.union_examples(
        chunk_segments(spark, data_dir).withColumn("origin", F.lit("annotation")),
        clips.chunk_clips(clip_metadata).withColumn("origin", F.lit("clip")),
    )
    return examples.summarize_labels(all_chunks)


def assign_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign the prepared examples to splits by conversation."""
    prepared_examples = Archive(spark, data_dir).examples
    return examples.assign_splits(
        prepared_examples.select("example_id", "conversation_id")
    )


def equalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which prepared examples are retained when balancing speakers within each split."""
    prepared_examples = Archive(spark, data_dir).examples.select(
        "example_id", "split", "label"
    )
    return examples.balance_labels(prepared_examples, ["example_id"])


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for speakers missing from a split and for conversation leakage before training."""
    return examples.count_by_split_and_label(Archive(spark, data_dir).examples)


def store_and_load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the prepared examples by split, and load the validation split back."""
    folder = new_scratch_path(spark, "dataset")
    write_dataset(Archive(spark, data_dir).examples, folder)
    digest = F.sha2("audio", 256).alias("audio_sha256")
    return read_dataset(spark, folder, "valid").select(
        "example_id", "instance", "conversation_id", "label", "origin", digest
    )


def pcm_digest() -> Column:
    """Return the SHA-256 of a stored chunk's PCM samples, used in place of its audio in results."""
    return F.sha2(wav.extract_pcm("audio"), 256).alias("pcm_sha256")
