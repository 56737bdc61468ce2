"""Build and query manifests, which list the key, size and digest of each file in a version."""

import operator
import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.operators.hash_trees import fingerprint
from speakerlake.operators.joins import allow_skew_join
from speakerlake.scratch import checkpoint
from speakerlake.sources.in_place import with_file_location


def select_folders(files: DataFrame, folders: Sequence[str]) -> DataFrame:
    """`(logical_key, content)` of the files below `folders`, keyed from each folder's base name.

    Files that are loose or come straight from Parquet also have their `place`.
    """
    folders = [folder.rstrip("/") for folder in folders]
    basenames = [posixpath.basename(folder) for folder in folders]
    if not basenames or "" in basenames or len(set(basenames)) < len(basenames):
        raise ValueError(
            f"Give one or more folders with distinct base names, not {folders}."
        )
    prefix_filters = [F.col("path").startswith(f"{folder}/") for folder in folders]
    # Folders may be nested, so one file can have several keys.
    keys = [
        F.when(
            has_prefix, F.expr(f"substring(path, {len(folder) - len(basename) + 1})")
        )
        for has_prefix, folder, basename in zip(prefix_filters, folders, basenames)
    ]
    located_df = with_file_location(files)
    return located_df.where(reduce(operator.or_, prefix_filters)).select(
        F.explode(F.array_compact(F.array(keys))).alias("logical_key"),
        F.col("content").cast("binary"),
        *{"place"} & {*located_df.columns},
    )


def build_manifest(files: DataFrame) -> DataFrame:
    """Replace `content` with its `size` and `sha256`."""
    metadata_cols = {
        "size": F.expr("bigint(octet_length(content))"),
        "sha256": F.sha2("content", 256),
    }
    return files.withColumns(metadata_cols).drop("content")


def is_intact() -> Column:
    """Return whether `content` matches the recorded `size` and `sha256`; never null."""
    return F.expr(
        "coalesce(octet_length(content) = size AND sha2(content, 256) = sha256, false)"
    )


def in_folder(folder: str) -> Column:
    return F.col("logical_key").startswith(f"{folder}/")


def select_prefix(files: DataFrame, folder: str) -> DataFrame:
    """Select a version's files under `folder` and add their `relative_path` within it."""
    relative_path = F.expr(f"substring(logical_key, {len(folder) + 2})")
    return files.where(in_folder(folder)).withColumn("relative_path", relative_path)


def drop_training_artifacts(files: DataFrame) -> DataFrame:
    """Drop files whose `relative_path` is under a top-level `runs/` or `checkpoint-*/` folder."""
    return files.where(~F.col("relative_path").rlike(r"\A(?:runs|checkpoint-[^/]*)/"))


def find_identical_versions(manifests: DataFrame) -> DataFrame:
    """Fingerprint each version; `same_as` is the smallest `top_hash` with identical files."""
    fingerprints_df = checkpoint(fingerprint(manifests, ["top_hash"]))
    canonical_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("top_hash").alias("same_as")
    )
    return fingerprints_df.join(allow_skew_join(canonical_df), "fingerprint").select(
        *fingerprints_df.columns, "same_as"
    )
