"""Queries over versioned training data and model packages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.functions.paths import (
    DATA_PACKAGE_SUFFIX,
    MODEL_FOLDER,
    is_model_package,
)
from speakerlake.operators import manifests, versions
from speakerlake.operators.clips import CLIP_ROOT
from speakerlake.operators.joins import allow_skew_join
from speakerlake.plans import snapshots
from speakerlake.plans.models import pull_instance_models
from speakerlake.plans.version_trees import VersionTrees
from speakerlake.scratch import new_scratch_path
from speakerlake.sources.archive import Archive
from speakerlake.sources.store import PackageStore

DATA_PACKAGE = "meetings/training-data"
REVISION = "0a1b2c3"


def snapshot_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clip folder as a version and list its files as read back from the store."""
    store = PackageStore(spark, new_scratch_path(spark, "store"))
    _publish_clips(Archive(spark, data_dir), store)
    stored_files = store.files_of(store.versions.select("top_hash", "message"))
    return manifests.build_manifest(stored_files).select(
        "logical_key", "size", "sha256", "message", "top_hash"
    )


def snapshot_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the manifest and top hash for the current and old clips without uploading them."""
    folder = new_scratch_path(spark, "dry_run")
    top_hash = snapshots.snapshot_training_data(
        Archive(spark, data_dir).clips,
        [CLIP_ROOT, f"{CLIP_ROOT}-old"],
        PackageStore(spark, f"{folder}/store"),
        DATA_PACKAGE,
        REVISION,
        dry_run=True,
        manifest_folder=folder,
    )
    manifest = snapshots.dry_run_manifest_table(spark, folder).read()
    return manifest.withColumn("top_hash", F.lit(top_hash))


def snapshot_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two successive snapshots of the clips and report how much new data each adds."""
    store = PackageStore(spark, new_scratch_path(spark, "store"))
    publish_clips_twice(Archive(spark, data_dir), store)
    return store.growth().select(
        "version_no",
        "n_files",
        "total_bytes",
        "n_new_contents",
        "new_bytes",
        "top_hash",
    )


def pull_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download each instance's pinned or latest model folder, and list the files."""
    return pull_instance_models(
        Archive(spark, data_dir), new_scratch_path(spark, "models")
    )


def fetch_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the latest version of each training data package and verify every file."""
    store = Archive(spark, data_dir).store
    data_versions = store.versions.where(F.col("package").endswith(DATA_PACKAGE_SUFFIX))
    latest_versions = versions.resolve_versions(data_versions)
    return snapshots.fetch_snapshots(
        store, latest_versions, new_scratch_path(spark, "snapshots")
    ).select("package", "logical_key", "top_hash", "size", "sha256", "intact")


def list_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten latest pushes to each package, with their messages."""
    return versions.get_recent_versions(Archive(spark, data_dir).versions, 10)


def drop_training_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in each stored model folder, excluding run logs and checkpoints."""
    archive = Archive(spark, data_dir)
    model_hashes = (
        archive.versions.where(is_model_package()).select("top_hash").distinct()
    )
    model_files = manifests.drop_training_artifacts(
        manifests.select_prefix(archive.package_files, MODEL_FOLDER)
    )
    return model_files.join(
        allow_skew_join(model_hashes), "top_hash", "left_semi"
    ).select("top_hash", "relative_path", "size", "sha256")


def fingerprint_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each version's set of files to detect identical versions."""
    return manifests.find_identical_versions(Archive(spark, data_dir).package_files)


def verify_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the whole store for corrupt files and incomplete pushes."""
    archive = Archive(spark, data_dir)
    return versions.verify_versions(archive.versions, archive.package_files)


def diff_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that each push added, removed or changed."""
    archive = Archive(spark, data_dir)
    return versions.diff_versions(archive.versions, archive.package_files)


def diff_version_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version's hash tree and traverse the trees to find each push's changes."""
    store = Archive(spark, data_dir).store
    trees = VersionTrees(spark, new_scratch_path(spark, "trees"))
    trees.add(store.entries)
    changes = trees.diff(versions.get_version_transitions(store.versions))
    return changes.select(
        *versions.CHANGE_KEY, "previous_hash", "change", "old_size", "new_size"
    )


def training_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every training run with its metrics, flagging runs that stopped before evaluation."""
    return versions.reconstruct_training_runs(Archive(spark, data_dir).versions)


def best_model_per_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's most accurate model and whether it is pinned."""
    archive = Archive(spark, data_dir)
    return versions.select_best_models(
        versions.reconstruct_training_runs(archive.versions), archive.pins
    )


def publish_clips_twice(archive: Archive, store: PackageStore) -> tuple[str, str]:
    """Publish the clips received by the end of 2021, then all clips, and return both hashes."""
    first_hash = _publish_clips(archive.before("2022-01-01", "clip_files"), store)
    return first_hash, _publish_clips(archive, store)


def _publish_clips(archive: Archive, store: PackageStore) -> str:
    return snapshots.snapshot_training_data(
        archive.clips, [CLIP_ROOT], store, DATA_PACKAGE, REVISION
    )
