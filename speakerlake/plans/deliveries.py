"""Audit an annotation run's output by reading back the files it wrote."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakerlake.functions.documents import parse_transcript_sentences
from speakerlake.functions.paths import annotated_path
from speakerlake.operators.joins import left_join
from speakerlake.operators.sessions import extract_session_metadata
from speakerlake.session import run_concurrently
from speakerlake.sources.files import (
    qualify_path_column,
    sanitize_path_column,
    read_files_by_path,
)
from speakerlake.sources.storage import NO_ROOT


def check_annotated_files_exist(feed: DataFrame, output: str) -> DataFrame:
    """Return `(session_id, has_file)`: whether each session's annotated file exists in `output`."""
    path = sanitize_path_column(annotated_path("transcript_path")).alias("path")
    sessions = extract_session_metadata(feed).select("session_id", path)
    files = read_files_by_path(sessions.select("path"), output).selectExpr(
        "path", "true AS found"
    )
    return left_join(sessions, files, "path").selectExpr(
        "session_id", "found IS TRUE AS has_file"
    )


def audit_delivery(outcomes: DataFrame, output: str) -> DataFrame:
    """Verify the output and storage copies of each transcript in a run's `outcomes`.

    Returns `session_id`, `error`, `n_copies` (the number of complete copies), and the
    `n_sentences` and `n_named` of the storage copy, which are null if it is missing or invalid.
    """
    spark = outcomes.sparkSession
    copy_paths = outcomes.select(
        "session_id",
        "error",
        F.col("annotated_transcript_path").alias("in_output"),
        qualify_path_column(spark, "stored_annotated_transcript_uri").alias(
            "in_storage"
        ),
    )

    def count_sentences(path_column: str, folder: str) -> DataFrame:
        files = read_files_by_path(copy_paths.select(path_column), folder, as_text=True)
        sentences = F.explode(
            F.array_compact(F.array(parse_transcript_sentences()))
        ).alias("sentences")
        return files.select("path", sentences).selectExpr(
            f"path AS {path_column}",
            "bigint(size(sentences)) AS n_sentences",
            "bigint(size(array_compact(sentences.speaker_name))) AS n_named",
        )

    output_counts, storage_counts = run_concurrently(
        spark,
        lambda: count_sentences("in_output", output),
        lambda: count_sentences("in_storage", NO_ROOT),
    )
    audited = left_join(
        copy_paths, output_counts.selectExpr("in_output", "true AS found"), "in_output"
    )
    return left_join(audited, storage_counts, "in_storage").selectExpr(
        "session_id",
        "error",
        "int(found IS TRUE) + int(n_sentences IS NOT NULL) AS n_copies",
        "n_sentences",
        "n_named",
    )
