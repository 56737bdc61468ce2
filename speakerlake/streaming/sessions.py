"""Streaming jobs that detect when sessions are ready and annotate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from speakerlake.operators.annotate import AnnotationRules
from speakerlake.operators.outcomes import failed_outcomes, successful_outcomes
from speakerlake.operators.scoring import Scorer
from speakerlake.operators.sessions import extract_session_metadata
from speakerlake.plans.annotate import identify_speakers, write_transcripts
from speakerlake.plans.backlog import outcome_table, find_pending_sessions
from speakerlake.session import run_concurrently
from speakerlake.sources.archive import Archive
from speakerlake.sources.reports import errors_table, results_table
from speakerlake.sources.tables import BatchTable
from speakerlake.streaming.runner import COMPACT_AFTER, Pace, start, start_table_sink


def annotate_feed(
    feed: DataFrame,
    archive: Archive,
    scorer: Scorer,
    output: str,
    rules: AnnotationRules = AnnotationRules(),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Annotate each new session in the feed and append it to the results or errors table.

    The outcome table is the only record of processed sessions. It is shared with the batch jobs in
    `plans.backlog`, so the stream can resume where one of them stopped.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        spark = batch_df.sparkSession
        table = outcome_table(spark, output)
        batch = table.find(tag)
        if batch is None:
            pending = find_pending_sessions(
                extract_session_metadata(batch_df), table.read()
            )
            annotation = identify_speakers(archive, pending, scorer, rules=rules)
            batch = table.append(write_transcripts(annotation, output), tag)
        outcomes = table.read([batch])
        run_concurrently(
            spark,
            lambda: results_table(spark, output).append(
                successful_outcomes(outcomes), tag
            ),
            lambda: errors_table(spark, output).append(failed_outcomes(outcomes), tag),
        )
        table.compact("session_id", max_batches=COMPACT_AFTER)

    return start(feed, output, process_batch, pace)


def ready_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the output table of `watch_media`, with exactly one row per ready session."""
    schema = (
        "session_id string, ready_at timestamp, waited_for string, wait_seconds bigint"
    )
    return BatchTable(spark, f"{output}/ready", schema)


def watch_media(
    feed: DataFrame,
    transcripts: DataFrame,
    recordings: DataFrame,
    output: str,
    lanes: int = 4096,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Add a session to `ready_table` once it, its transcript and its recording have all arrived.

    The join state holds only paths and timestamps. Join keys are salted to limit skew: each session
    is hashed into one of `lanes` buckets, and a file is replicated only to the buckets that
    reference it. Sessions sharing a hot file are thus spread across tasks at no cost to other
    files. Like the number of partitions, `lanes` must stay the same across restarts.
    """
    sessions = feed.dropna(subset=["transcript_path", "audio_path"]).selectExpr(
        "id AS session_id",
        "listed_at",
        "transcript_path",
        "audio_path",
        f"int(pmod(xxhash64(id), {lanes:d})) AS lane",
    )

    def salt_file_arrivals(files: DataFrame, kind: str) -> DataFrame:
        path_col = f"{kind}_path"
        salted_keys = sessions.select(path_col, "lane").distinct()
        return salted_keys.join(
            files.selectExpr(f"path AS {path_col}", f"modified_at AS {kind}_at"),
            path_col,
        )

    ready_sessions = (
        sessions.dropDuplicates(["session_id"])
        .join(
            salt_file_arrivals(transcripts, "transcript"), ["transcript_path", "lane"]
        )
        .join(salt_file_arrivals(recordings, "audio"), ["audio_path", "lane"])
        .withColumn("ready_at", F.greatest("listed_at", "transcript_at", "audio_at"))
        .selectExpr(
            "session_id",
            "ready_at",
            """CASE ready_at WHEN listed_at THEN 'session' WHEN transcript_at THEN 'transcript'
                ELSE 'audio' END AS waited_for""",
            "(unix_micros(ready_at) - unix_micros(listed_at)) div 1000000 AS wait_seconds",
        )
    )
    return start_table_sink(
        ready_sessions, output, ready_table(feed.sparkSession, output), pace
    )
