"""Streaming results match batch results regardless of arrival order and across restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from speakerlake.operators.score_log import daily_volume
from speakerlake.operators.versions import summarize_packages
from speakerlake.operators.votes import vote_speakers
from speakerlake.plans.models import load_stored_scorer
from speakerlake.queries import annotation, preparation
from speakerlake.sources.datasets import read_dataset
from speakerlake.sources.outputs import OutputTable
from speakerlake.sources.reports import errors_table, quarantine_table, results_table
from speakerlake.sources.tables import BatchTable
from speakerlake.streaming import clips, replay, runner, scores, sessions, versions
from speakerlake.streaming.runner import Pace, read_feed
from tests.compare import assert_rows_equal

STREAM_CONFIG = Pace(partitions=2)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def jumbled(spark, tmp_path_factory):
    """Stream a DataFrame, spreading adjacent and duplicate rows across micro-batches."""

    def create_stream(df, n_batches=2):
        feed_dir = str(tmp_path_factory.mktemp("feed"))
        df.coalesce(1).repartition(n_batches).write.parquet(feed_dir, "append")
        return read_feed(spark, feed_dir, df.schema, files_per_batch=1)

    return create_stream


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Fail a query right after its first write to a table, then restart it and run to completion."""

    def run(start_query, table_name: str) -> None:
        def inject_failure(append):
            def append_and_fail(table, df, tag=None):
                batch = append(table, df, tag)
                if table_name in table.folder.rpartition("/")[2]:
                    raise RuntimeError("made to crash")
                return batch

            return append_and_fail

        with monkeypatch.context() as patch:
            for table_cls in (BatchTable, OutputTable):
                patch.setattr(table_cls, "append", inject_failure(table_cls.append))
            with pytest.raises(StreamingQueryException, match="made to crash"):
                start_query(pace=STREAM_CONFIG).awaitTermination()
        start_query(pace=STREAM_CONFIG).awaitTermination()

    return run


def test_streaming_votes_match_batch_after_restart(
    odd, output, jumbled, crash_and_restart
):
    crash_and_restart(
        partial(scores.follow_votes, jumbled(odd.scores, 3), output), "votes"
    )
    assert_rows_equal(scores.read_votes(odd.spark, output), vote_speakers(odd.scores))


def test_scoring_monitor_matches_batch_after_restart(
    odd, output, jumbled, crash_and_restart
):
    crash_and_restart(
        partial(scores.monitor_scoring, jumbled(odd.scores), output), "days"
    )
    assert_rows_equal(
        scores.read_scoring_days(odd.spark, output), daily_volume(odd.scores)
    )


@pytest.mark.parametrize(
    "follow, read, at_once, n_touched",
    [
        (scores.follow_votes, scores.read_votes, vote_speakers, 1),
        (scores.monitor_scoring, scores.read_scoring_days, daily_volume, 2),
    ],
)
def test_micro_batch_updates_only_affected_state_rows(
    spark, output, tmp_path, follow, read, at_once, n_touched
):
    def append_and_process(start: int, end: int):
        log_df = spark.range(start, end).selectExpr(
            *(
                "id + 4611686018427387904 AS score_id",
                "'s' scorer",
                "string(id % 100) session_id",
            ),
            *(
                "int(id % 3) sentence_index",
                "0 chunk_index",
                "'ada' label",
                "id / 4000D score",
            ),
            "timestamp_seconds(id div 1000 * 86400) AS scored_at",
        )
        log_df.write.parquet(f"{tmp_path}/log", "append")
        query = follow(
            read_feed(spark, f"{tmp_path}/log", log_df.schema),
            output,
            pace=STREAM_CONFIG,
        )
        query.awaitTermination()
        return query.lastProgress

    append_and_process(0, 3000)
    # Send ten duplicate records and one new record.
    progress = append_and_process(2990, 3001)
    assert progress.numInputRows == 11
    assert sum(state.numRowsUpdated for state in progress.stateOperators) == n_touched
    assert_rows_equal(
        read(spark, output), at_once(spark.read.parquet(f"{tmp_path}/log"))
    )


def test_version_feed_with_compaction(
    odd, output, jumbled, crash_and_restart, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_AFTER", 1)
    original_conf = odd.spark.conf.getAll
    crash_and_restart(
        partial(versions.follow_versions, jumbled(odd.versions), output), "packages"
    )
    assert_rows_equal(
        versions.read_packages(odd.spark, output), summarize_packages(odd.versions)
    )
    assert odd.spark.conf.getAll == original_conf


def test_query_with_trigger_interval_stays_active(odd, output, jumbled):
    query = versions.follow_versions(
        jumbled(odd.versions), output, Pace("1 second", partitions=2)
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert_rows_equal(
        versions.read_packages(odd.spark, output), summarize_packages(odd.versions)
    )


def test_clip_ingest_matches_batch_after_restart(
    odd, odd_dir, output, jumbled, crash_and_restart
):
    crash_and_restart(
        partial(clips.ingest_clips, jumbled(odd.clips), output), "dataset"
    )
    stored_df = read_dataset(odd.spark, f"{output}/dataset").select(
        "source_path", "chunk_index"
    )
    assert_rows_equal(
        stored_df,
        preparation.chunk_clips(odd.spark, odd_dir).select("path", "chunk_index"),
    )
    quarantined_df = (
        quarantine_table(odd.spark, output, "clips").read().where("kind = 'clip'")
    )
    assert_rows_equal(
        quarantined_df.select("reason"), [("cut_off",), ("empty",), ("too_short",)]
    )


def test_sessions_with_transcript_and_audio_are_ready(
    odd, output, jumbled, crash_and_restart
):
    feeds = map(jumbled, [odd.sessions, odd.transcripts, odd.recordings])
    crash_and_restart(partial(sessions.watch_media, *feeds, output), "ready")
    with_transcript_df = odd.sessions.join(
        odd.transcripts, F.expr("path = transcript_path"), "left_semi"
    )
    complete_df = with_transcript_df.join(
        odd.recordings, F.expr("path = audio_path"), "left_semi"
    )
    ready_df = sessions.ready_table(odd.spark, output).read()
    assert_rows_equal(
        ready_df.select("session_id"), complete_df.select("id").distinct()
    )


def test_file_state_is_replicated_only_to_requesting_buckets(spark, output, jumbled):
    timestamp_expr = "timestamp_seconds(id)"
    sessions_df = spark.range(200).selectExpr(
        "string(id) id",
        f"{timestamp_expr} listed_at",
        "'0' transcript_path",
        "'1' audio_path",
    )
    files_df = spark.range(1000).selectExpr(
        "string(id) path", f"{timestamp_expr} modified_at"
    )
    query = sessions.watch_media(
        *map(jumbled, [sessions_df, files_df, files_df]), output, pace=STREAM_CONFIG
    )
    query.awaitTermination()
    ready_df = sessions.ready_table(spark, output).read()
    assert_rows_equal(ready_df.select("session_id"), sessions_df.select("id"))
    state_metrics = [
        state for batch in query.recentProgress for state in batch.stateOperators
    ]
    assert (
        2 * 1000
        < sum(state.numRowsUpdated for state in state_metrics)
        <= 2 * 1000 + 9 * 200
    )


def test_annotation_matches_batch_after_restart(
    odd, odd_dir, output, jumbled, crash_and_restart
):
    job = partial(
        sessions.annotate_feed,
        jumbled(odd.sessions),
        odd,
        load_stored_scorer(odd),
        output,
    )
    crash_and_restart(job, "results")
    failed_df = annotation.capture_errors(odd.spark, odd_dir)
    assert_rows_equal(
        errors_table(odd.spark, output).read(), failed_df.drop("session_id")
    )
    annotated_df = results_table(odd.spark, output).read().select("session_id")
    assert_rows_equal(
        annotated_df, odd.sessions.select("id").subtract(failed_df.select("session_id"))
    )


def test_replay_state_partitions_exceed_cores_only_for_large_inputs(spark, configure):
    configure({"spark.sql.shuffle.partitions": "10000"})
    n_cores = spark.sparkContext.defaultParallelism
    row_counts = [0, n_cores * 100_000, n_cores * 1_000_000, n_cores * 5_000_000]
    partitions = [
        replay._stream_config_for_rows(spark, n_rows).partitions
        for n_rows in row_counts
    ]
    assert partitions == [2, max(2, n_cores), max(2, n_cores), 3 * n_cores]


def test_scores_are_combined_per_state_key_before_shuffle(spark):
    log_df = spark.range(600).selectExpr(
        *(
            "id score_id",
            "'s' scorer",
            "string(id % 2) session_id",
            "int(id % 5) sentence_index",
        ),
        *(
            "int(id % 3) chunk_index",
            "'ada' label",
            "0.5D score",
            "id scored_at",
            "0L stretch",
        ),
    )
    (combined_pdf,) = scores._deduplicate_scores(iter([log_df.toPandas()]))
    assert sorted(combined_pdf["session_id"]) == ["0", "1"]
