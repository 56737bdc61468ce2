"""Streaming jobs that replay the archive's tables in arrival order, restarting along the way."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from speakerlake.operators.clips import CLIP_ROOT
from speakerlake.operators.manifests import build_manifest
from speakerlake.plans.backlog import outcome_table
from speakerlake.plans.models import load_stored_scorer
from speakerlake.queries.preparation import pcm_digest
from speakerlake.scratch import new_scratch_path
from speakerlake.session import run_concurrently
from speakerlake.sources.archive import Archive
from speakerlake.sources.catalog import KIND_BY_TABLE, MediaCatalog
from speakerlake.sources.datasets import read_dataset
from speakerlake.streaming import clips, scores, sessions, versions
from speakerlake.streaming.catalog import catalog_media
from speakerlake.streaming.replay import replay, replay_as_files
from speakerlake.streaming.runner import Pace


def stream_annotate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate sessions as they arrive in the feed and return each session's outcome."""
    archive = Archive(spark, data_dir)
    output = new_scratch_path(spark, "stream_annotate")
    scorer = load_stored_scorer(archive)
    job = partial(sessions.annotate_feed, archive=archive, scorer=scorer, output=output)
    replay([(archive.sessions, "listed_at")], f"{output}/landing", job)
    outcomes_df = outcome_table(spark, output).read()
    return outcomes_df.select(
        "session_id",
        "event_id",
        "session_datetime",
        "error",
        "annotated_transcript_path",
        "n_sentences",
        "n_named",
    )


def stream_media_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each session became ready for annotation and which input it waited for."""
    archive = Archive(spark, data_dir)
    output = new_scratch_path(spark, "stream_media")
    files = [
        (df.drop("content"), "modified_at")
        for df in (archive.transcripts, archive.recordings)
    ]
    job = partial(sessions.watch_media, output=output)
    replay([(archive.sessions, "listed_at"), *files], f"{output}/landing", job)
    return sessions.ready_table(spark, output).read().drop("batch")


def stream_vote_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all scores and return the final speaker vote for each sentence."""
    scores_df = Archive(spark, data_dir).scores
    output = new_scratch_path(spark, "stream_votes")
    replay(
        [(scores_df, "scored_at")],
        f"{output}/landing",
        partial(scores.follow_votes, output=output),
    )
    return scores.read_votes(spark, output)


def stream_scoring_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, failure and confidence metrics for each scorer."""
    scores_df = Archive(spark, data_dir).scores
    output = new_scratch_path(spark, "stream_monitor")
    job = partial(scores.monitor_scoring, output=output)
    replay([(scores_df, "scored_at")], f"{output}/landing", job)
    return scores.read_scoring_days(spark, output)


def stream_clip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest clips into a dataset and return its examples."""
    clips_df = Archive(spark, data_dir).clips
    output = new_scratch_path(spark, "stream_clips")
    job = partial(clips.ingest_clips, output=output)
    replay([(clips_df, "modified_at")], f"{output}/landing", job)
    return _ingested_chunks(spark, output)


def stream_clip_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest raw clip files from nested folders and return the dataset's examples."""
    clips_df = Archive(spark, data_dir).clips
    output = new_scratch_path(spark, "stream_clip_folder")
    job = partial(clips.ingest_clips, output=output)
    replay_as_files(clips_df, f"{output}/landing", job, prefix=f"{CLIP_ROOT}/")
    return _ingested_chunks(spark, output)


def stream_media_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog files as they arrive, then fetch them through the catalog to build a manifest."""
    archive = Archive(spark, data_dir)
    output = new_scratch_path(spark, "stream_catalog")
    catalog = MediaCatalog(spark, f"{output}/catalog")

    def start_query(*streams: DataFrame, pace: Pace) -> StreamingQuery:
        return catalog_media(dict(zip(KIND_BY_TABLE.values(), streams)), catalog, pace)

    def build_kind_manifest(kind: str) -> DataFrame:
        paths_df = catalog.entries().where(f"kind = '{kind}'").select("path")
        return build_manifest(catalog.fetch(kind, paths_df)).selectExpr(
            f"'{kind}' AS kind",
            "path",
            "modified_at",
            "address AS place",
            "size",
            "sha256",
        )

    replay(
        [(archive.table(name), "modified_at") for name in KIND_BY_TABLE],
        f"{output}/landing",
        start_query,
    )
    manifests = run_concurrently(
        spark, *(partial(build_kind_manifest, kind) for kind in KIND_BY_TABLE.values())
    )
    return reduce(DataFrame.union, manifests)


def stream_version_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and the most accurate version of each package, updated on every push."""
    versions_df = Archive(spark, data_dir).versions
    output = new_scratch_path(spark, "stream_versions")
    job = partial(versions.follow_versions, output=output)
    replay([(versions_df, "created_at")], f"{output}/landing", job)
    return versions.read_packages(spark, output)


def _ingested_chunks(spark: SparkSession, output: str) -> DataFrame:
    dataset_df = read_dataset(spark, f"{output}/dataset").withColumnRenamed(
        "source_path", "path"
    )
    return dataset_df.select(
        "path", "chunk_index", "conversation_id", "label", pcm_digest(), "split"
    )
