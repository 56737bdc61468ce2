"""Predict the speaker of each sentence from the session's recording."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakerlake.batches import short_batches
from speakerlake.functions.times import has_valid_time_span
from speakerlake.operators.audio import slice_segments
from speakerlake.operators.chunks import ChunkingConfig
from speakerlake.operators.outcomes import error_code
from speakerlake.operators.scoring import Scorer
from speakerlake.operators.transcripts import (
    SENTENCE_KEY,
    attach_speakers,
    attach_transcripts,
    explode_sentences,
    collect_speaker_names,
)
from speakerlake.operators.votes import MIN_CONFIDENCE, vote_on_chunks, with_speaker
from speakerlake.scratch import checkpoint, scratch_table
from speakerlake.session import run_concurrently
from speakerlake.sources.in_place import locate

# Sentinel sentence index for each session's probe row. The row is retained if and only if the
# recording is readable, so validating the recordings needs no second pass over the audio.
_PROBE_INDEX = -1

# Rewriting a transcript is expensive for its size, so use small row groups to allow finer splits.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "128"}


@dataclass(frozen=True)
class AnnotationRules:
    """Sentence chunking settings and the confidence threshold, applied after rounding to `digits`."""

    chunking: ChunkingConfig = ChunkingConfig()
    min_confidence: float = MIN_CONFIDENCE
    digits: int | None = 6


@dataclass(frozen=True)
class AnnotationResult:
    """The results of one pass over the audio. Both tables are materialized in the shared folder."""

    paired: DataFrame
    votes: DataFrame

    @cached_property
    def sessions(self) -> DataFrame:
        """All sessions with their `content`, `sentences`, `error` and predicted speaker `names`."""
        speaker_names = collect_speaker_names(
            self.votes, F.min("failure").alias("failure")
        )
        with_audio_status = self.paired.join(
            speaker_names, "session_id", "left"
        ).withColumn("audio_ok", F.expr("if(place IS NULL, NULL, names IS NOT NULL)"))
        error = F.coalesce(error_code(), F.expr("'model_failed: ' || failure"))
        return with_audio_status.withColumn("error", error).drop(
            "place", "transcript_ok", "audio_ok", "failure"
        )

    def sentences(self, *keep: str) -> DataFrame:
        """Return the sentences and votes of error-free sessions, plus the columns in `keep`."""
        sentences_df = explode_sentences(self.sessions.where("error IS NULL"), *keep)
        return attach_speakers(sentences_df, self.votes.drop("failure")).fillna(
            0, "n_chunks"
        )


def attach_media(
    sessions: DataFrame, transcripts: DataFrame, recordings: DataFrame
) -> DataFrame:
    """Add each session's transcript, a `transcript_ok` flag and its recording location (`place`)."""
    with_media = attach_transcripts(
        locate(sessions, recordings, "audio_path"), transcripts
    )
    is_valid = F.expr("if(content IS NULL, NULL, sentences IS NOT NULL)")
    return with_media.withColumn("transcript_ok", is_valid)


def annotate(
    sessions: DataFrame,
    transcripts: DataFrame,
    recordings: DataFrame,
    load_scorer: Callable[[], Scorer],
    rules: AnnotationRules = AnnotationRules(),
    keep_voices: bool = False,
) -> AnnotationResult:
    """Score each sentence's chunks and vote on its speaker. Failures are isolated per session.

    `sessions` must have a unique `session_id`, a `transcript_path`, an `audio_path` and the model's
    `package`. The scorer is loaded concurrently while sessions are joined to their files. If
    `keep_voices` is set, each vote also includes the sentence's mean feature vector as `voice`.
    """

    def materialize_media() -> DataFrame:
        return scratch_table(
            attach_media(sessions, transcripts, recordings),
            options=_SMALL_ROW_GROUP_OPTIONS,
        )

    scorer, with_media = run_concurrently(
        sessions.sparkSession, load_scorer, materialize_media
    )
    with_media = scorer.with_model_hash(with_media)

    candidates = with_media.where("transcript_ok AND place IS NOT NULL")
    sentences = explode_sentences(
        candidates.dropna(subset="model_hash"), "package", "place"
    )
    spans = sentences.where(has_valid_time_span()).drop("text", "speaker_name")
    probes = candidates.selectExpr(
        "session_id", f"{_PROBE_INDEX}", "package", "place", "NULL", "NULL"
    )
    slices = slice_segments(spans.union(probes), rules.chunking).where(
        "problem IS NULL"
    )

    chunks = slices.select(*SENTENCE_KEY, "package", "sample_rate", "channels", "pcm")
    with short_batches(sessions.sparkSession):
        scored = scorer.score(chunks)
        votes = with_speaker(vote_on_chunks(scored), rules.min_confidence, rules.digits)
        return AnnotationResult(
            with_media, checkpoint(votes if keep_voices else votes.drop("voice"))
        )
