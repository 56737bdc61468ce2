"""Resumable and incremental annotation of an archive across multiple runs.

Both jobs track progress solely through an outcomes table in the output folder. An outcome is
committed only after its transcript is written, so it never references a missing file.
"""

from collections.abc import Iterator
from itertools import islice, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.functions.paths import annotated_path
from speakerlake.operators.annotate import AnnotationRules
from speakerlake.operators.joins import (
    build_pushdown_filter,
    left_join,
    allow_skew_join,
)
from speakerlake.operators.scoring import Scorer
from speakerlake.operators.sessions import extract_session_metadata
from speakerlake.plans.annotate import (
    identify_speakers,
    write_reports,
    write_transcripts,
)
from speakerlake.plans.models import load_stored_scorer
from speakerlake.scratch import checkpoint_and_observe
from speakerlake.sources import schemas
from speakerlake.sources.archive import Archive
from speakerlake.sources.files import sanitize_path_column
from speakerlake.sources.tables import BatchTable

# Bloom filters let a lookup of a few sessions skip row groups that contain none of them.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#session_id": "true",
    "parquet.bloom.filter.enabled#annotated_transcript_path": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def outcome_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the outcomes table, which adds `run_no` and the `first_error` from an earlier run."""
    schema = f"{schemas.OUTCOMES}, run_no int, first_error string"
    return BatchTable(spark, f"{output}/outcomes", schema, _BLOOM_FILTER_OPTIONS)


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest outcome for each session across all runs."""
    return outcome_table(spark, output).latest("session_id")


def annotate_resumably(
    archive: Archive,
    output: str,
    n_waves: int = 10,
    stop_after: int | None = None,
    scorer: Scorer | None = None,
    rules: AnnotationRules = AnnotationRules(),
) -> DataFrame:
    """Annotate sessions with no stored outcome in up to `n_waves` batches, committing after each.

    A run that crashes, or stops after `stop_after` batches, loses at most one batch of work. The
    run that completes the archive writes the results and errors tables. Returns all stored outcomes.
    """
    table = outcome_table(archive.spark, output)
    stored_outcomes = table.read()
    batches = list(
        _split_into_batches(
            find_pending_sessions(
                extract_session_metadata(archive.sessions), stored_outcomes
            ),
            archive,
            n_waves,
        )
    )
    if batches:
        scorer = scorer or load_stored_scorer(archive)
        run_no = F.lit(
            stored_outcomes.agg(F.expr("coalesce(max(run_no), 0) + 1")).first()[0]
        )
    for batch in islice(batches, stop_after):
        outcomes = write_transcripts(
            identify_speakers(archive, batch, scorer, rules=rules), output
        )
        table.append(outcomes.withColumn("run_no", run_no))
    if stop_after is None or stop_after >= len(batches):
        _refresh_reports(table, output)
    return read_outcomes(archive.spark, output)


def annotate_incrementally(
    archive: Archive,
    output: str,
    run_no: int,
    scorer: Scorer | None = None,
    rules: AnnotationRules = AnnotationRules(),
) -> DataFrame:
    """Annotate new sessions and retry failed ones, upserting their outcomes by session.

    `run_no` increases with each scheduled run. Reruns are idempotent, because a failed session is
    retried only by a run with a higher `run_no`. Returns all stored outcomes.
    """
    table = outcome_table(archive.spark, output)
    previous = table.latest("session_id").selectExpr(
        "session_id",
        f"error IS NULL OR run_no >= {run_no:d} AS settled",
        "coalesce(first_error, error) AS first_error",
    )
    sessions = extract_session_metadata(archive.sessions).join(
        previous, "session_id", "left"
    )
    pending, observed = checkpoint_and_observe(
        sessions.where("settled IS NOT TRUE"), n="count(1)"
    )
    if observed["n"]:
        annotation = identify_speakers(archive, pending, scorer, rules=rules)
        outcomes = write_transcripts(annotation, output, keep=["first_error"])
        table.append(outcomes.withColumn("run_no", F.lit(run_no)))
    _refresh_reports(table, output)
    return read_outcomes(archive.spark, output)


def find_pending_sessions(sessions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the sessions that have no stored outcome.

    `written_before` flags those that share an annotated transcript with a completed session. For
    small inputs, such as a micro-batch, predicate pushdown limits the scan of `outcomes`.
    """
    sessions, observed = checkpoint_and_observe(
        sessions.withColumn(
            "_path", sanitize_path_column(annotated_path("transcript_path"))
        ),
        n="count(1)",
    )
    id_filter = build_pushdown_filter(
        "session_id", sessions.select("session_id"), observed["n"]
    )
    path_filter = build_pushdown_filter(
        "annotated_transcript_path", sessions.select("_path"), observed["n"]
    )
    written_paths = outcomes.where(path_filter).selectExpr(
        "annotated_transcript_path _path", "true _written"
    )
    pending = sessions.join(outcomes.where(id_filter), "session_id", "left_anti")
    return left_join(
        pending, allow_skew_join(written_paths.dropna().distinct()), "_path"
    ).selectExpr("* EXCEPT (_path, _written)", "_written IS NOT NULL AS written_before")


def _split_into_batches(
    pending: DataFrame, archive: Archive, n_waves: int
) -> Iterator[DataFrame]:
    """Split the sessions into at most `n_waves` non-empty batches of roughly equal size.

    Sessions are ordered by recording modification time, so each batch reads its own range of the
    archive. A hash of the session ID breaks ties when many sessions share a recording.
    """
    if n_waves < 1:
        raise ValueError(f"There must be at least one wave, not {n_waves}.")
    recordings = archive.files_at("audio_files", pending.select("audio_path"))
    arrival_times = recordings.selectExpr(
        "path AS audio_path", "modified_at AS _arrived"
    )
    sort_key = "coalesce(unix_seconds(_arrived), 0) * 1048576 + pmod(xxhash64(session_id), 1048576)"
    quantiles = ", ".join(f"{n / n_waves}D" for n in range(1, n_waves + 1))
    keyed, observed = checkpoint_and_observe(
        left_join(pending, arrival_times, "audio_path").selectExpr(
            *pending.columns, f"{sort_key} _turn"
        ),
        ends=f"percentile_approx(_turn, array({quantiles}), {100 * n_waves})",
    )
    upper_bounds = sorted(set(observed["ends"] or ()))
    for lower, upper in pairwise([None, *upper_bounds]):
        batch = keyed.where(F.col("_turn") <= upper)
        yield (batch if lower is None else batch.where(F.col("_turn") > lower)).drop(
            "_turn"
        )


def _refresh_reports(table: BatchTable, output: str) -> None:
    """Rebuild the results and errors tables from the stored outcomes if they are out of date."""
    write_reports(
        table.latest("session_id"), output, tag=f"outcomes up to {table.batches()[-1:]}"
    )
