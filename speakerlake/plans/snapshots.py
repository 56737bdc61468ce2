"""Publish training data folders as versioned snapshots, and download snapshots as files."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.functions.messages import data_message
from speakerlake.functions.paths import DRY_RUN_MANIFEST_NAME
from speakerlake.operators.hash_trees import fingerprint
from speakerlake.operators.manifests import build_manifest, is_intact, select_folders
from speakerlake.operators.versions import get_recent_versions
from speakerlake.sources.files import sanitize_path_column, write_files
from speakerlake.sources.outputs import OutputTable
from speakerlake.sources.reports import write_quarantine
from speakerlake.sources.store import PackageSource, PackageStore

log = logging.getLogger(__name__)


def snapshot_training_data(
    files: DataFrame,
    folders: Sequence[str],
    store: PackageStore,
    package: str,
    revision: str,
    dry_run: bool = False,
    manifest_folder: str = ".",
) -> str:
    """Publish the `files` under `folders` as one version and return its hash.

    `revision` identifies the code that produced the data. A dry run returns the same hash without
    modifying the store, and writes the manifest to `manifest_folder` for inspection.
    """
    selected_files = select_folders(files, folders)
    if dry_run:
        manifest = dry_run_manifest_table(files.sparkSession, manifest_folder)
        manifest.replace(build_manifest(selected_files.drop("place")))
        log.info("Wrote %s", manifest.folder)
        return fingerprint(manifest.read()).first().fingerprint
    return store.publish_one(selected_files, package, data_message(revision))


def dry_run_manifest_table(spark: SparkSession, folder: str) -> OutputTable:
    """Return the dry-run manifest table, stored as one JSON line per file."""
    schema = "logical_key string, size bigint, sha256 string"
    return OutputTable(
        spark, f"{folder}/{DRY_RUN_MANIFEST_NAME}", schema, file_format="json"
    )


def list_versions(store: PackageSource, package: str, limit: int = 10) -> DataFrame:
    """Return the last `limit` pushes to a package, newest first, or all of them if `limit` <= 0."""
    return get_recent_versions(
        store.versions.where(F.col("package") == package), limit
    ).orderBy("recency")


def read_snapshot(
    store: PackageSource, package: str, top_hash: str | None = None
) -> DataFrame:
    """Read a version (default: latest) as `(path, content)`. Corrupt files have null content."""
    return store.files_of(store.version(package, top_hash)).select(
        F.col("logical_key").alias("path"),
        F.when(is_intact(), F.col("content")).alias("content"),
    )


def resolve_verified_version(
    store: PackageSource, package: str, top_hash: str | None = None
) -> str:
    """Return the hash of a version (default: latest). Raises if any of its files is corrupt."""
    version = store.version(package, top_hash)
    if (
        corrupt_file := store.files_of(version)
        .where(~is_intact())
        .select("logical_key")
        .first()
    ):
        raise OSError(
            f"The stored file {corrupt_file.logical_key!r} of {package!r} is damaged."
        )
    return version.first().top_hash


def fetch_snapshot(
    store: PackageSource, package: str, destination: str, top_hash: str | None = None
) -> DataFrame:
    """Download one version of a package (default: latest). Raises if the hash is unknown."""
    return fetch_snapshots(store, store.version(package, top_hash), destination)


def fetch_snapshots(
    store: PackageSource, versions: DataFrame, destination: str
) -> DataFrame:
    """Download `(package, top_hash)` versions to `{destination}/{package}/{logical_key}`."""
    target_path = F.concat_ws("/", "package", "logical_key")
    write_results = write_verified_files(
        store.files_of(versions), target_path, destination
    )
    write_quarantine(destination, "fetch", file=find_corrupt_files(write_results))
    return write_results


def write_verified_files(
    files: DataFrame, target_path: Column, destination: str
) -> DataFrame:
    """Write each file that passes the integrity check to its `target_path` under `destination`.

    Returns all input files, with `path`, `intact`, and the `size` and `sha256` of their content.
    """
    checked_files = files.withColumns(
        {
            "path": sanitize_path_column(target_path),
            "intact": is_intact(),
            "size": F.expr("bigint(length(content))"),
            "sha256": F.sha2("content", 256),
        }
    ).withColumn("_write_to", F.expr("if(intact, path, NULL)"))
    return write_files(checked_files, {"_write_to": destination}).drop("_write_to")


def find_corrupt_files(write_results: DataFrame) -> DataFrame:
    """Return `(path, reason)` for the corrupt files that `write_verified_files` skipped."""
    return write_results.where("NOT intact").selectExpr("path", "'damaged' AS reason")
