"""Naming conventions for files, folders and packages."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from speakerlake.functions.times import TimeLike, to_utc

# External tools depend on these names in our output and in the package store.
ANNOTATED_SUFFIX = "-annotated.json"
RESULTS_NAME = "results--start_{start}--end_{end}.parquet"
ERRORS_NAME = "errors.csv"
DRY_RUN_MANIFEST_NAME = "upload-manifest.jsonl"
MODEL_PACKAGE_SUFFIX = "/model"
DATA_PACKAGE_SUFFIX = "/training-data"
MODEL_FOLDER = "trained-model"
MODEL_FILE = "model.json"
PIPELINE_FILE = "pipeline.json"
PIPELINE_FOLDER = "pipeline"
EVALUATION_FILE = "evaluation.json"
NETWORK_PACKAGE_SUFFIX = "/network"

# Marks a cached model folder as fully downloaded.
PULL_MARKER_FILE = "_PULLED"

# Matches the folder names generated by `run_folder`.
RUN_FOLDER_GLOB = f"{'[0-9]' * 8}T{'[0-9]' * 6}"


def annotated_path(transcript_path: str) -> Column:
    """Return the annotated transcript path: the source path with its last extension replaced.

    A leading or trailing dot in the file name is not treated as an extension separator.
    """
    stem = F.regexp_replace(transcript_path, r"(?<=[^/])\.[^./]+\z", "")
    return F.concat(stem, F.lit(ANNOTATED_SUFFIX))


def session_file_name(session_id: str) -> Column:
    """Return a path-safe file name that is unique per session and stable across retries."""
    return F.concat(F.sha2(session_id, 256), F.lit(".json"))


def run_folder(storage_folder: str | None, started_at: datetime) -> str | None:
    """Return the folder for a run's output copies, or None if no storage folder is configured.

    The timestamp omits colons because Hadoop paths reject them.
    """
    if not storage_folder:
        return None
    return f"{storage_folder.rstrip('/')}/{to_utc(started_at):%Y%m%dT%H%M%S}"


def stored_uri(folder: str | None, file_name: Column) -> Column:
    """Return the URI of a file in a run's folder; null if the run has no storage folder."""
    return F.concat(F.lit(folder).cast("string"), F.lit("/"), file_name)


def results_name(start: TimeLike | None = None, end: TimeLike | None = None) -> str:
    """Return the results table name for a date range; a missing bound is rendered as `None`."""
    return RESULTS_NAME.format(start=start, end=end).replace(":", "").replace(" ", "T")


def model_package(instance: str = "instance") -> Column:
    """Return the name of an instance's model package."""
    return F.concat(F.col(instance), F.lit(MODEL_PACKAGE_SUFFIX))


def is_model_package(package: str = "package") -> Column:
    return F.col(package).endswith(MODEL_PACKAGE_SUFFIX)


def package_instance(package: str = "package") -> Column:
    """Extract the instance from a model package name."""
    return F.expr(f"left({package}, length({package}) - {len(MODEL_PACKAGE_SUFFIX)})")
