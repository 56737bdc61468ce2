"""Validate sessions for annotation and summarize their outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.functions.documents import parse_transcript_sentences
from speakerlake.operators.audio import describe_audio
from speakerlake.operators.joins import left_join
from speakerlake.operators.scoring import Scorer

SUMMARY_TEMPLATE = "Annotated %d transcripts; %d errored"


def error_code() -> Column:
    """Return the error code of a session's first failed check, or null if all checks pass.

    Reads `model_hash` and the `transcript_ok` and `audio_ok` flags (null if the file is missing).
    """
    return F.expr("""CASE WHEN transcript_ok IS NULL THEN 'missing_transcript'
                WHEN NOT transcript_ok THEN 'bad_transcript'
                WHEN audio_ok IS NULL THEN 'missing_audio'
                WHEN NOT audio_ok THEN 'bad_audio'
                WHEN model_hash IS NULL THEN 'no_model' END AS error""")


def capture_errors(
    sessions: DataFrame, transcripts: DataFrame, recordings: DataFrame, scorer: Scorer
) -> DataFrame:
    """Add the `error` that annotation would report for each session, without running a model.

    Files are validated at scan time, so only their paths and validity flags are joined.
    """
    transcript_flags = transcripts.select(
        "path", parse_transcript_sentences().isNotNull()
    )
    audio_flags = describe_audio(recordings).select("path", "readable")
    checked_df = scorer.with_model_hash(sessions)
    for kind, flags in {"transcript": transcript_flags, "audio": audio_flags}.items():
        checked_df = left_join(
            checked_df, flags.toDF(f"{kind}_path", f"{kind}_ok"), f"{kind}_path"
        )
    outcomes = checked_df.select(*sessions.columns, error_code())
    return outcomes.withColumnRenamed("transcript_path", "transcript")


def speaker_counts() -> dict[str, Column]:
    """Derive `n_sentences`, `n_named` and `n_speakers` from `sentences` and the voted `names`."""
    unvoted_indices = (
        "array_except(transform(sentences, (s, n) -> n), names.sentence_index)"
    )
    existing_names = (
        f"array_compact(transform({unvoted_indices}, n -> sentences[n].speaker_name))"
    )
    return {
        "n_sentences": F.expr("bigint(size(sentences))"),
        "n_named": F.expr(f"bigint(size(names) + size({existing_names}))"),
        "n_speakers": F.expr(
            f"bigint(size(array_union(names.speaker, {existing_names})))"
        ),
    }


def nullify_on_error(outcomes: DataFrame, *columns: str) -> DataFrame:
    """Set `columns` to null in rows that have an `error`."""
    return outcomes.withColumns(
        {c: F.expr(f"if(error IS NULL, {c}, NULL)") for c in columns}
    )


def failed_outcomes(outcomes: DataFrame) -> DataFrame:
    """Select the failed sessions for the errors table."""
    return outcomes.where("error IS NOT NULL").select("transcript", "error")


def successful_outcomes(outcomes: DataFrame) -> DataFrame:
    """Select the successful sessions for the results table."""
    return outcomes.where("error IS NULL").select(
        "annotated_transcript_path",
        "event_id",
        "session_id",
        "session_datetime",
        "stored_annotated_transcript_uri",
    )


def count_outcomes(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count annotated and errored sessions, and add a formatted `summary` message."""
    counts = outcomes.groupBy(*by).agg(
        F.count("*").alias("n_sessions"),
        F.expr("count_if(error IS NULL) AS n_annotated"),
        F.count("error").alias("n_errored"),
    )
    return counts.withColumn(
        "summary", F.format_string(SUMMARY_TEMPLATE, "n_annotated", "n_errored")
    )
