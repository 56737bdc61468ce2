"""Queries that apply the stored models to the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.functions.paths import model_package
from speakerlake.network.scorer import NetworkScorer
from speakerlake.operators import outcomes
from speakerlake.operators.annotate import AnnotationRules
from speakerlake.operators.clustering import cluster_vectors
from speakerlake.operators.sessions import extract_session_metadata
from speakerlake.operators.transcripts import SENTENCE_KEY
from speakerlake.plans import annotate, backfill, backlog
from speakerlake.plans.annotate_files import annotate_files
from speakerlake.plans.collect import collect_runs
from speakerlake.plans.models import pull_instance_models, load_stored_scorer
from speakerlake.scratch import checkpoint, new_scratch_path
from speakerlake.session import run_concurrently
from speakerlake.sources.archive import Archive
from speakerlake.sources.files import sanitize_path_column, write_files
from speakerlake.sources.reports import errors_table


def annotate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate the sessions of `city_a` from March 2021 through October 2022, storing copies."""
    folder = new_scratch_path(spark, "annotate_sessions")
    return annotate.annotate_sessions(
        Archive(spark, data_dir),
        f"{folder}/output",
        instance="city_a",
        start="2021-03-01",
        end="2022-11-01",
        storage_folder=f"{folder}/storage",
    ).outcomes


def annotate_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate every session's transcript and return the sentences with their speakers."""
    archive = Archive(spark, data_dir)
    output = new_scratch_path(spark, "annotate_transcripts")
    run = annotate.annotate_transcripts(
        archive, extract_session_metadata(archive.sessions), output
    )
    return run.annotation.sentences().select(
        *SENTENCE_KEY, "text", "speaker_name", "confidence"
    )


def annotate_with_speech_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate the whole archive with per-instance networks and return the sentences."""
    archive = Archive(spark, data_dir)
    folder = new_scratch_path(spark, "annotate_network")
    scorer = NetworkScorer.per_instance(archive.networks, f"{folder}/networks")
    output = f"{folder}/output"
    unrounded_rules = AnnotationRules(digits=None)
    run = annotate.annotate_sessions(
        archive, output, model=scorer, rules=unrounded_rules
    )
    return run.annotation.sentences().select(
        *SENTENCE_KEY, "n_chunks", "best_label", "confidence", "speaker_name"
    )


def annotate_file_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export media and models, then annotate each transcript/audio pair using only those files."""
    archive = Archive(spark, data_dir)
    folder = new_scratch_path(spark, "file_pairs")
    transcript_files = archive.transcripts.selectExpr(
        "path", "binary(content) AS content"
    )
    run_concurrently(
        spark,
        lambda: write_files(transcript_files, {"path": f"{folder}/transcript"}),
        lambda: write_files(archive.recordings, {"path": f"{folder}/audio"}),
        lambda: pull_instance_models(archive, f"{folder}/model"),
    )
    source_columns = {
        "model": "instance",
        "transcript": "transcript_path",
        "audio": "audio_path",
    }
    pairs = archive.sessions.select(*source_columns.values()).dropna().distinct()
    for input_type, source_column in source_columns.items():
        location = F.concat(
            F.lit(f"{folder}/{input_type}/"), sanitize_path_column(F.col(source_column))
        )
        pairs = pairs.withColumn(input_type, location)
    return annotate_files(pairs).selectExpr(
        "instance",
        "transcript_path AS transcript",
        "audio_path AS audio",
        "error IS NOT NULL AS failed",
        *("error", "annotated_transcript_path", "n_sentences", "n_named", "n_speakers"),
    )


def collect_annotated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate two overlapping date ranges and merge the stored runs into one sentence table."""
    archive = Archive(spark, data_dir)
    folder = new_scratch_path(spark, "collect_runs")
    scorer = load_stored_scorer(archive)
    storage = f"{folder}/storage"
    for start, end in [(None, "2022-03-01"), ("2021-11-01", None)]:
        annotate.annotate_sessions(
            archive, f"{folder}/output", None, start, end, scorer, storage
        )
    return collect_runs(spark, storage, f"{folder}/collected")


def annotate_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate the archive in two runs: the first stops halfway and the second resumes it."""
    archive = Archive(spark, data_dir)
    output = new_scratch_path(spark, "annotate_resume")
    scorer = load_stored_scorer(archive)
    backlog.annotate_resumably(archive, output, n_waves=2, stop_after=1, scorer=scorer)
    return backlog.annotate_resumably(
        archive, output, n_waves=1, scorer=scorer
    ).selectExpr(
        "session_id",
        "error",
        "annotated_transcript_path",
        "n_sentences",
        "n_named",
        "run_no AS attempt",
    )


def annotate_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate the data received by the end of 2021, then process later data incrementally."""
    archive = Archive(spark, data_dir)
    output = new_scratch_path(spark, "annotate_incremental")
    scorer = load_stored_scorer(archive)
    initial_archive = archive.before(
        "2022-01-01", "meeting_sessions", "transcript_files", "audio_files"
    )
    backlog.annotate_incrementally(initial_archive, output, run_no=1, scorer=scorer)
    return backlog.annotate_incrementally(
        archive, output, run_no=2, scorer=scorer
    ).selectExpr("session_id", "error", "n_named", "first_error", "run_no AS last_run")


def reannotate_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentences whose speaker changes under each instance's most accurate model."""
    archive = Archive(spark, data_dir)
    folder = new_scratch_path(spark, "sentences")
    _, best_scorer = run_concurrently(
        spark,
        lambda: backfill.store_sentences(archive, folder),
        lambda: backfill.load_most_accurate_scorer(archive),
    )
    return backfill.reannotate(archive, folder, best_scorer)


def capture_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that cannot be annotated, with reasons, and write them to an errors table."""
    sessions = _sessions_with_errors(Archive(spark, data_dir))
    failed = checkpoint(
        sessions.dropna(subset="error").select("session_id", "transcript", "error")
    )
    table = errors_table(spark, new_scratch_path(spark, "capture_errors"))
    table.replace(outcomes.failed_outcomes(failed))
    return failed


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per instance for which annotation would succeed or fail."""
    return outcomes.count_outcomes(
        _sessions_with_errors(Archive(spark, data_dir)), ["instance"]
    )


def cluster_unnamed_voices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sentences with no identified speaker by voice vector for bulk labeling."""
    archive = Archive(spark, data_dir)
    sessions = extract_session_metadata(archive.sessions)
    annotation = annotate.identify_speakers(archive, sessions, keep_voices=True)
    unidentified = annotation.sentences("instance").where(
        "confidence IS NOT NULL AND speaker_name IS NULL"
    )
    voice_vectors = unidentified.selectExpr(
        *SENTENCE_KEY, "instance", "voice AS vector"
    )
    return cluster_vectors(voice_vectors, "instance", SENTENCE_KEY, k=8)


def _sessions_with_errors(archive: Archive) -> DataFrame:
    sessions = extract_session_metadata(archive.sessions).withColumn(
        "package", model_package()
    )
    scorer = load_stored_scorer(archive)
    return outcomes.capture_errors(
        sessions, archive.transcripts, archive.recordings, scorer
    )
