"""Queries over the chunk score log of the externally hosted classifiers."""

from pyspark.sql import DataFrame, SparkSession

from speakerlake.operators import annotations, score_log, votes
from speakerlake.operators.chunks import find_oversized_segments
from speakerlake.operators.sessions import extract_session_metadata
from speakerlake.queries.media import all_sentences
from speakerlake.scratch import checkpoint, new_scratch_path
from speakerlake.sources.archive import Archive
from speakerlake.sources.reports import write_quarantine

PREVIOUS_SCORER = "main-v1"
CURRENT_SCORER = "main-v2"


def vote_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's predicted speaker per sentence, or null where confidence is low."""
    return votes.vote_speakers(Archive(spark, data_dir).scores)


def unscored_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks to backfill because the current scorer skipped or failed on them."""
    archive = Archive(spark, data_dir)
    span_columns = [
        "session_id",
        "sentence_index",
        "transcript_path",
        "start_ms",
        "end_ms",
    ]
    sentences = checkpoint(all_sentences(archive).select(span_columns))
    column_mapping = {"transcript_path": "path", "sentence_index": "segment_index"}
    oversized = find_oversized_segments(sentences).withColumnsRenamed(column_mapping)
    write_quarantine(
        new_scratch_path(spark, "unscored_chunks"), "chunks", sentence=oversized
    )
    return score_log.unscored_chunks(sentences, archive.scores, CURRENT_SCORER)


def label_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground-truth speaker of each sentence covered by the manual annotations."""
    archive = Archive(spark, data_dir)
    segments = annotations.extract_valid_segments(archive.annotations)
    return annotations.label_sentences(all_sentences(archive), segments)


def evaluate_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each scorer against the manual annotations."""
    return score_log.evaluate_scorers(_labeled_votes(spark, data_dir)).select(
        "scorer", "n_sentences", "accuracy", "precision", "macro_recall", "loss"
    )


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trade-off between coverage and misidentification at each confidence threshold."""
    return score_log.sweep_thresholds(_labeled_votes(spark, data_dir))


def compare_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's predicted speakers between the previous and current scorers."""
    scores = Archive(spark, data_dir).scores
    return score_log.compare_scorers(scores, PREVIOUS_SCORER, CURRENT_SCORER)


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence quantiles per scorer and speaker to show who needs more examples."""
    return score_log.confidence_quantiles(vote_speakers(spark, data_dir))


def approx_speaker_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of sessions each speaker was detected in, per month and overall."""
    archive = Archive(spark, data_dir)
    return score_log.speaker_attendance(
        archive.scores, extract_session_metadata(archive.sessions)
    )


def _labeled_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = Archive(spark, data_dir).scores
    return score_log.join_votes_with_labels(scores, label_sentences(spark, data_dir))
