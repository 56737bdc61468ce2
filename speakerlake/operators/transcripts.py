"""Parsing transcripts into sentence tables and annotating them with speakers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.functions.documents import (
    parse_transcript_sentences,
    invalid_document_reason,
)
from speakerlake.functions.times import (
    day_pruning_filter,
    epoch_day_sql,
    has_valid_time_span,
)
from speakerlake.operators.chunks import ChunkingConfig
from speakerlake.operators.joins import Demand, broadcast_if_small, left_join
from speakerlake.sources.files import defer_content_read

SENTENCE_KEY = ["session_id", "sentence_index"]

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Processing a session's transcript costs about as much as this many audio chunks.
_TRANSCRIPT_COST_FACTOR = 20


def read_transcripts(files: DataFrame) -> DataFrame:
    """Parse valid transcript files into one row per sentence, indexed by position in the file."""
    indexed_sentences = F.posexplode(parse_transcript_sentences()).alias(
        "sentence_index", "sentence"
    )
    return files.select("path", indexed_sentences).select(
        "path", "sentence_index", "sentence.*"
    )


def find_invalid_transcripts(files: DataFrame) -> DataFrame:
    """Return `(path, reason)` for files that are not one JSON object with a `sentences` array."""
    invalid_files = files.where(parse_transcript_sentences().isNull())
    return invalid_files.select(
        "path", invalid_document_reason("content", "sentences").alias("reason")
    )


def session_sentences(sessions: DataFrame, files: DataFrame) -> DataFrame:
    """Join each session to its transcript, returning one row per sentence."""
    lookup = Demand(
        sessions.withColumnRenamed("transcript_path", "path"),
        "path",
        _TRANSCRIPT_COST_FACTOR,
    )
    sentences = lookup.join(
        files,
        split=lambda matched_files: read_transcripts(defer_content_read(matched_files)),
    )
    return sentences.withColumnRenamed("path", "transcript_path")


def attach_transcripts(sessions: DataFrame, files: DataFrame) -> DataFrame:
    """Add each session's transcript `content` (null if missing) and `sentences` (null if invalid).

    The transcripts' arrival times are looked up first. If the table is laid out by arrival time,
    a date range or micro-batch can then skip reading content from unrelated days.
    """

    def parse_files(matched_files: DataFrame) -> DataFrame:
        sentences = parse_transcript_sentences().alias("sentences")
        return defer_content_read(matched_files).select("path", "content", sentences)

    file_listing = files.selectExpr(
        "path", "modified_at AS _arrived", "true AS _listed"
    )
    requests = left_join(
        sessions.withColumnRenamed("transcript_path", "path"), file_listing, "path"
    )
    lookup = Demand(
        requests,
        "path",
        _TRANSCRIPT_COST_FACTOR,
        days=f"collect_set({epoch_day_sql('_arrived')})",
    )
    pruned_files = files.where(
        day_pruning_filter("modified_at", lookup.observed["days"])
    )
    joined_df = lookup.join(pruned_files, split=parse_files).unionByName(
        lookup.rows.where("_listed IS NULL"), allowMissingColumns=True
    )
    return joined_df.drop("_arrived", "_listed").withColumnRenamed(
        "path", "transcript_path"
    )


def explode_sentences(transcripts: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `sentences` to one row per sentence, retaining `session_id` and `keep_cols`."""
    indexed_sentences = F.posexplode("sentences").alias("sentence_index", "sentence")
    return transcripts.select("session_id", *keep_cols, indexed_sentences).select(
        *SENTENCE_KEY, *keep_cols, "sentence.*"
    )


def attach_speakers(sentences: DataFrame, votes: DataFrame) -> DataFrame:
    """Set each sentence's `speaker_name` to the voted `speaker`, falling back to the existing name.

    `source` records the name's origin: 'vote', 'kept', or 'none' if the sentence remains unnamed.
    """
    source_expr = """CASE WHEN speaker IS NOT NULL THEN 'vote'
                     WHEN speaker_name IS NOT NULL THEN 'kept' ELSE 'none' END"""
    updates = {
        "source": F.expr(source_expr),
        "speaker_name": F.coalesce("speaker", "speaker_name"),
    }
    return sentences.join(votes, SENTENCE_KEY, "left").withColumns(updates)


def collect_speaker_names(votes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Collect `(sentence_index, speaker)` pairs into `names` per session, along with `extra_aggs`.

    Votes with a speaker must refer to sentences in the transcript, so the array is never longer
    than the session's `sentences` array. The result is marked for a broadcast join if it is small.
    """
    names_expr = "collect_list(struct(sentence_index, speaker)) FILTER (WHERE speaker IS NOT NULL)"
    return broadcast_if_small(
        votes.groupBy("session_id").agg(F.expr(names_expr).alias("names"), *extra_aggs)
    )


def sentence_length_quantiles(
    sentences: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Per instance, count sentences too short to chunk and compute approximate length quantiles."""
    percents = (10, 50, 90, 99)
    length_ms = F.expr("end_ms - start_ms")
    summary = (
        sentences.where(has_valid_time_span())
        .groupBy("instance")
        .agg(
            F.count("*").alias("n_sentences"),
            F.count_if(length_ms < chunking.min_ms).alias("n_too_short"),
            F.percentile_approx(
                length_ms, [p / 100 for p in percents], QUANTILE_ACCURACY
            ).alias("q"),
        )
    )
    quantile_exprs = [f"q[{i}] AS p{percent}_ms" for i, percent in enumerate(percents)]
    return summary.selectExpr("* EXCEPT (q)", *quantile_exprs)
