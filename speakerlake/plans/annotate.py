"""Annotate one transcript/audio pair, many pairs, or all sessions in a date range."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speakerlake.functions import paths
from speakerlake.functions.documents import with_speaker_names
from speakerlake.functions.times import TimeLike
from speakerlake.operators.annotate import AnnotationResult, AnnotationRules, annotate
from speakerlake.operators.outcomes import (
    failed_outcomes,
    count_outcomes,
    speaker_counts,
    successful_outcomes,
    nullify_on_error,
)
from speakerlake.operators.scoring import Scorer
from speakerlake.operators.sessions import filter_sessions, extract_session_metadata
from speakerlake.operators.transcripts import (
    SENTENCE_KEY,
    attach_speakers,
    attach_transcripts,
    explode_sentences,
    collect_speaker_names,
)
from speakerlake.plans.models import load_stored_scorer
from speakerlake.scratch import checkpoint
from speakerlake.session import single_row_df, run_concurrently
from speakerlake.sources import schemas
from speakerlake.sources.archive import Archive
from speakerlake.sources.files import resolve_folder, sanitize_path_column, write_files
from speakerlake.sources.reports import copy_reports, errors_table, results_table
from speakerlake.sources.storage import Folder

log = logging.getLogger(__name__)

_PAIRS_SCHEMA = """session_id string, instance string, event_id string, session_datetime timestamp,
    transcript_path string, audio_path string, destination string"""


@dataclass(frozen=True)
class AnnotationRun:
    """A completed run: its annotations, one outcome per session, and the results table path."""

    annotation: AnnotationResult
    outcomes: DataFrame
    results_path: str
    summary: str


@dataclass(frozen=True)
class RunCopyLocation:
    """The folder for a run's output copies, and its unresolved `address` in the caller's format."""

    folder: Folder
    address: str


def annotate_sessions(
    archive: Archive,
    output: str | Folder,
    instance: str | None = None,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    model: str | Scorer | None = None,
    storage_folder: str | None = None,
    model_cache: str | None = None,
    rules: AnnotationRules = AnnotationRules(),
    model_name: str = paths.MODEL_FOLDER,
    storage_options: Mapping[str, Any] | None = None,
) -> AnnotationRun:
    """Annotate the sessions that started in `[start, end)`, optionally filtered by instance.

    `model` is the hash of a stored version, or a scorer, e.g. from `plans.models.load_local_scorer`.
    By default, each instance uses its pinned or latest model. `model_name` is the model's folder
    within a version. If a `model_cache` folder is set, each version is downloaded only by the first
    run that needs it.

    The annotated transcripts, results table and errors table are written to `output`. If
    `storage_folder` is set, they are also copied to a per-run subfolder there. `storage_options`
    configure its account or endpoint for this call only; see `sources.storage.Folder`.

    A transcript becomes visible only after it is fully written to both folders, and the tables are
    written last. Failed reads and writes are retried. The job fails once retries are exhausted, so
    a storage failure is never recorded as a session error.
    """
    copy_location = _allocate_run_copy_location(
        archive, storage_folder, storage_options
    )
    archive.validate("meeting_sessions", "transcript_files", "audio_files")
    if instance is not None and isinstance(model, str):
        archive.store.resolve(instance + paths.MODEL_PACKAGE_SUFFIX, model)
    sessions = extract_session_metadata(
        filter_sessions(archive.sessions, instance, start, end)
    )
    annotation = identify_speakers(
        archive, sessions, model, model_cache, rules, model_name
    )
    return _write_run(annotation, output, copy_location, start, end)


def annotate_transcripts(
    archive: Archive,
    pairs: DataFrame,
    output: str | Folder,
    model: str | Scorer | None = None,
    storage_folder: str | None = None,
    model_cache: str | None = None,
    rules: AnnotationRules = AnnotationRules(),
    model_name: str = paths.MODEL_FOLDER,
    storage_options: Mapping[str, Any] | None = None,
) -> AnnotationRun:
    """Like `annotate_sessions`, for rows with an `instance`, `transcript_path` and `audio_path`.

    An optional `destination` column sets the path relative to `output`. The optional `session_id`
    (must be unique), `event_id` and `session_datetime` columns are passed through to the results.
    """
    copy_location = _allocate_run_copy_location(
        archive, storage_folder, storage_options
    )
    if missing := {"instance", "transcript_path", "audio_path"} - set(pairs.columns):
        raise ValueError(f"The pairs lack the columns {sorted(missing)}.")
    if "session_id" not in pairs.columns:
        pairs = pairs.distinct().withColumn(
            "session_id", F.expr("sha2(to_json(struct(*)), 256)")
        )
    sessions = pairs.to(StructType.fromDDL(_PAIRS_SCHEMA))
    annotation = identify_speakers(
        archive, sessions, model, model_cache, rules, model_name
    )
    return _write_run(annotation, output, copy_location)


def annotate_transcript(
    archive: Archive,
    instance: str,
    transcript_path: str,
    audio_path: str,
    output: str,
    destination: str | None = None,
    model: str | Scorer | None = None,
    storage_folder: str | None = None,
    model_cache: str | None = None,
    model_name: str = paths.MODEL_FOLDER,
    storage_options: Mapping[str, Any] | None = None,
) -> Row:
    """Annotate one transcript and return a row with `annotated_transcript_path` or `error`."""
    input_paths = {"transcript_path": transcript_path, "audio_path": audio_path}
    pair = single_row_df(
        archive.spark, instance=instance, **input_paths, destination=destination
    )
    kwargs = {"model_name": model_name, "storage_options": storage_options}
    run = annotate_transcripts(
        archive, pair, output, model, storage_folder, model_cache, **kwargs
    )
    return run.outcomes.first()


def annotate_from_votes(
    sessions: DataFrame, transcripts: DataFrame, votes: DataFrame, output: str
) -> DataFrame:
    """Annotate transcripts with an external classifier's votes and return their sentences.

    Writes `{output}/{session_id}.json` for each session with a valid transcript. Documents that
    cannot be written are recorded in the errors table in `output`.
    """
    joined = checkpoint(attach_transcripts(sessions, transcripts)).where(
        "sentences IS NOT NULL"
    )
    votes = votes.where("speaker IS NOT NULL").select(*SENTENCE_KEY, "speaker")
    sentences = checkpoint(attach_speakers(explode_sentences(joined), votes))
    annotated = joined.join(
        collect_speaker_names(sentences), "session_id", "left"
    ).selectExpr(
        "*", "string(NULL) AS error", "concat(url_encode(session_id), '.json') AS path"
    )
    documents = with_speaker_names(annotated).selectExpr(
        "transcript_path AS transcript", "error", "path", "content"
    )
    write_results = write_files(documents, {"path": output}, "error")
    errors_table(sessions.sparkSession, output).replace(failed_outcomes(write_results))
    return sentences.drop("speaker")


def identify_speakers(
    archive: Archive,
    sessions: DataFrame,
    model: str | Scorer | None = None,
    model_cache: str | None = None,
    rules: AnnotationRules = AnnotationRules(),
    model_name: str = paths.MODEL_FOLDER,
    keep_voices: bool = False,
) -> AnnotationResult:
    """Score each session with its instance's model, without writing any output."""

    def load_scorer() -> Scorer:
        if isinstance(model, str | None):
            return load_stored_scorer(archive, model, model_name, model_cache)
        return model

    sessions = sessions.withColumn("package", paths.model_package())
    transcripts = archive.files_at(
        "transcript_files", sessions.select("transcript_path")
    )
    recordings = archive.files_at("audio_files", sessions.select("audio_path"))
    return annotate(sessions, transcripts, recordings, load_scorer, rules, keep_voices)


def write_transcripts(
    annotation: AnnotationResult,
    output: str | Folder,
    copy_location: RunCopyLocation | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Write the transcript of each successful session and return the outcomes of all sessions.

    Sessions may have two optional columns: `destination` overrides the default path, and
    `written_before` skips writing that file. Columns in `keep` are passed through to the outcomes.
    Outcomes report the path actually written; a session with an invalid path gets an error.
    """
    sessions = annotation.sessions
    defaults = {
        "destination": F.lit(None).cast("string"),
        "written_before": F.lit(False),
    }
    for name in defaults.keys() - set(sessions.columns):
        sessions = sessions.withColumn(name, defaults[name])

    file_name = paths.session_file_name("session_id")
    path = sanitize_path_column(
        F.coalesce("destination", paths.annotated_path("transcript_path"))
    )
    counts = speaker_counts()
    success_columns = {
        "annotated_transcript_path": path,
        "n_sentences": counts["n_sentences"],
        "n_named": counts["n_named"],
        "stored_annotated_transcript_uri": paths.stored_uri(
            copy_location and copy_location.address, file_name
        ),
    }
    documents = (
        with_speaker_names(sessions.withColumns(success_columns))
        .withColumnRenamed("transcript_path", "transcript")
        .select(
            *StructType.fromDDL(schemas.OUTCOMES).names,
            *keep,
            F.expr("if(written_before, NULL, annotated_transcript_path) AS _path"),
            file_name.alias("_copy"),
            "content",
        )
    )
    folders = {"_path": output} | (
        {"_copy": copy_location.folder} if copy_location else {}
    )
    write_results = write_files(documents, folders, "error").drop("_path", "_copy")
    return nullify_on_error(write_results, *success_columns)


def write_reports(
    outcomes: DataFrame,
    folder: str,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    tag: str | None = None,
) -> str:
    """Overwrite the results and errors tables in `folder` and return the results table path."""
    spark = outcomes.sparkSession
    results = results_table(spark, folder, start, end)
    run_concurrently(
        spark,
        lambda: results.replace(successful_outcomes(outcomes), tag),
        lambda: errors_table(spark, folder).replace(failed_outcomes(outcomes), tag),
    )
    return results.folder


def _allocate_run_copy_location(
    archive: Archive, storage_folder: str | None, options: Mapping[str, Any] | None
) -> RunCopyLocation | None:
    """Find an unused timestamped run folder, advancing one second on each collision."""
    if options and not storage_folder:
        raise ValueError("Storage options need a storage folder.")
    timestamp = datetime.now(UTC)
    while address := paths.run_folder(storage_folder, timestamp):
        folder = resolve_folder(archive.spark, address, options)
        if not folder.has_folder():
            return RunCopyLocation(folder, address)
        timestamp += timedelta(seconds=1)
    return None


def _write_run(
    annotation: AnnotationResult,
    output: str | Folder,
    copy_location: RunCopyLocation | None,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> AnnotationRun:
    """Write a run's outputs. The results table in `output` is written last to mark completion."""
    outcomes = write_transcripts(annotation, output, copy_location)

    def publish_reports() -> str:
        if copy_location:
            copy_reports(outcomes, copy_location.folder, start, end)
        return write_reports(outcomes, str(output), start, end)

    counts, results_path = run_concurrently(
        outcomes.sparkSession, count_outcomes(outcomes).first, publish_reports
    )
    log.info(counts.summary)
    return AnnotationRun(annotation, outcomes, results_path, counts.summary)
