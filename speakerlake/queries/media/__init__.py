"""Queries over the archive's sessions, transcripts and recordings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from speakerlake.functions.variants import VARIANT_MAP_TYPE, cast_variant_strict
from speakerlake.operators import transcripts
from speakerlake.operators.audio import describe_audio, measure_levels
from speakerlake.operators.sessions import (
    audit_media,
    filter_sessions,
    group_linked_sessions,
    extract_session_metadata,
)
from speakerlake.plans import resample
from speakerlake.plans.transcript_fields import (
    explode_transcript_sentences,
    store_transcript_fields,
)
from speakerlake.scratch import new_scratch_path
from speakerlake.sources.archive import Archive
from speakerlake.sources.reports import write_quarantine

TARGET_RATE = 800
WORDS_SCHEMA = """source string,
    sentences array<struct<text string, confidence double, words array<struct<text string>>>>"""


def select_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `city_b` sessions from March 2021 onward with the metadata needed for annotation."""
    sessions = filter_sessions(
        Archive(spark, data_dir).sessions, "city_b", start="2021-03-01"
    )
    return extract_session_metadata(sessions).drop("instance")


def read_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sentences of every transcript, quarantining files that cannot be parsed."""
    files = Archive(spark, data_dir).transcripts
    invalid = transcripts.find_invalid_transcripts(files)
    write_quarantine(
        new_scratch_path(spark, "read_transcripts"), "transcripts", file=invalid
    )
    return transcripts.read_transcripts(files)


def read_transcript_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every sentence with its words, confidence and any fields not declared in the schema."""
    files = Archive(spark, data_dir).transcripts
    output = new_scratch_path(spark, "transcript_fields")
    sentences = explode_transcript_sentences(
        store_transcript_fields(files, WORDS_SCHEMA, output)
    )
    other_fields = F.expr("coalesce(sentence.other_fields, parse_json('{}'))")
    return sentences.select(
        *(
            "path",
            "sentence_index",
            "document.source",
            "sentence.text",
            "sentence.confidence",
        ),
        F.array_size("sentence.words").cast("bigint").alias("n_words"),
        F.array_join("sentence.words.text", " ").alias("words"),
        F.to_json(other_fields).alias("other_fields"),
        F.array_join(
            F.sort_array(F.map_keys(other_fields.cast(VARIANT_MAP_TYPE))), ","
        ).alias("other_names"),
        cast_variant_strict(
            F.variant_get(other_fields, "$.index", "variant"), LongType()
        ).alias("stated_index"),
    )


def read_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format and duration of every recording, flagging unreadable files."""
    return describe_audio(Archive(spark, data_dir).recordings).select(
        "path", "size", "readable", "channels", "sample_rate", "n_frames", "duration_ms"
    )


def resample_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every readable recording to 800 Hz mono and measure the output files' levels."""
    recordings = Archive(spark, data_dir).recordings
    output = new_scratch_path(spark, "resampled")
    resampled = resample.resample_recordings(recordings, TARGET_RATE, output)
    return measure_levels(resampled, "source_rate")


def media_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report media files that are missing, shared between sessions or orphaned."""
    archive = Archive(spark, data_dir)
    return audit_media(
        extract_session_metadata(archive.sessions),
        archive.transcripts,
        archive.recordings,
    )


def linked_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked sessions so that a joint meeting is counted once."""
    return group_linked_sessions(
        extract_session_metadata(Archive(spark, data_dir).sessions)
    )


def approx_sentence_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentence length quantiles per instance to help choose a chunk size."""
    return transcripts.sentence_length_quantiles(
        all_sentences(Archive(spark, data_dir))
    )


def all_sentences(archive: Archive) -> DataFrame:
    """Join every session in the archive to the sentences of its transcript."""
    return transcripts.session_sentences(
        extract_session_metadata(archive.sessions), archive.transcripts
    )
