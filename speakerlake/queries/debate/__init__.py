"""Speaking time and turn-taking queries based on transcripts and the current scorer's votes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.operators import debate, transcripts
from speakerlake.operators.sessions import extract_session_metadata
from speakerlake.operators.transcripts import SENTENCE_KEY
from speakerlake.operators.votes import vote_speakers
from speakerlake.plans.annotate import annotate_from_votes
from speakerlake.queries.media import all_sentences
from speakerlake.queries.scores import CURRENT_SCORER
from speakerlake.scratch import new_scratch_path
from speakerlake.sources.archive import Archive


def attach_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each session's transcript with the predicted speakers and return its sentences."""
    archive = Archive(spark, data_dir)
    output = new_scratch_path(spark, "attach_speakers")
    sessions = extract_session_metadata(archive.sessions).select(
        "session_id", "transcript_path"
    )
    return annotate_from_votes(
        sessions, archive.transcripts, _speaker_votes(archive), output
    )


def annotation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much speech has an identified speaker, per instance and month."""
    archive = Archive(spark, data_dir)
    return debate.annotation_coverage(
        extract_session_metadata(archive.sessions), _sentences_with_speakers(archive)
    )


def speaking_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each speaker's speaking time and rank per meeting."""
    return debate.speaking_time(_sentences_with_speakers(Archive(spark, data_dir)))


def speaker_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speaker and timing of each turn."""
    return debate.speaker_turns(_sentences_with_speakers(Archive(spark, data_dir)))


def interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count turn transitions and interruptions between pairs of speakers."""
    return debate.interruptions(_sentences_with_speakers(Archive(spark, data_dir)))


def speaking_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speaking time and interruptions by gender and office."""
    archive = Archive(spark, data_dir)
    return debate.speaking_by_demographic(
        _sentences_with_speakers(archive), archive.roster
    )


def interruption_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how gender and office affect the odds of interrupting and being interrupted."""
    archive = Archive(spark, data_dir)
    return debate.fit_interruption_odds(
        _sentences_with_speakers(archive), archive.roster
    )


def out_of_term_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speakers identified outside their term of office, a sign of a stale model."""
    archive = Archive(spark, data_dir)
    return debate.find_out_of_term_speakers(
        _sentences_with_speakers(archive), archive.roster
    )


def floor_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each speaker's centrality in their council's turn-transition graph."""
    return debate.speaker_centrality(interruptions(spark, data_dir))


def _speaker_votes(archive: Archive) -> DataFrame:
    votes = vote_speakers(archive.scores.where(F.col("scorer") == CURRENT_SCORER))
    return votes.where("speaker IS NOT NULL").select(*SENTENCE_KEY, "speaker")


def _sentences_with_speakers(archive: Archive) -> DataFrame:
    return transcripts.attach_speakers(all_sentences(archive), _speaker_votes(archive))
