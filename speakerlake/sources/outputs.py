"""Job output tables: plain Spark output folders, readable by any tool, each holding one run.

Data is never deleted. An overwrite is written to a hidden staging folder and then swapped in, and
the previous version is moved to a sibling `_replaced/` folder.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from speakerlake.session import empty_df
from speakerlake.sources.files import (
    exists,
    hadoop_path,
    is_nonempty_folder,
    glob_paths,
    not_a_glob,
)

REPLACED_FOLDER = "_replaced"

# Distinguishes tables written by this module from the caller's own folders, which are never moved.
_TABLE_MARKER = "_speakerlake_table"


@dataclass(frozen=True)
class OutputTable:
    """A table with an explicit schema. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str
    schema: str
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not exists(self.spark, self.folder):
            return empty_df(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return reader.options(**self.options, **self.read_options).load(
            not_a_glob(self.folder)
        )

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with `df`, unless its last write had the same `tag`.

        A failed write leaves the existing table unchanged.
        """
        parent, name = posixpath.split(self.folder.rstrip("/"))
        if tag and exists(self.spark, f"{self.folder}/{_tag_marker_name(tag)}"):
            return
        if not is_nonempty_folder(self.spark, self.folder):
            self._write(df, self.folder)
        elif exists(self.spark, f"{self.folder}/{_TABLE_MARKER}"):
            unique_name = (
                f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            )
            staging_path = posixpath.join(parent, f"_draft-{unique_name}")
            self._write(df, staging_path)
            self._move(
                self.folder, posixpath.join(parent, REPLACED_FOLDER, unique_name)
            )
            self._move(staging_path, self.folder)
        else:
            raise FileExistsError(
                f"{self.folder} holds other files; name a new or empty folder."
            )
        if tag:
            self._touch(f"{self.folder}/{_tag_marker_name(tag)}")

    def append(self, df: DataFrame, tag: str) -> None:
        """Append a micro-batch exactly once, using `tag` as the idempotency key."""
        committed_path = f"{self.folder}/_appended/{_tag_marker_name(tag)}"
        if not exists(self.spark, committed_path):
            self._claim(self.folder)
            staging_path = f"{self.folder}/_appended/_draft-{uuid.uuid4().hex}"
            self._write(df, staging_path)
            self._move(staging_path, committed_path)
        depth = len(self.partition_by)
        for part_file in glob_paths(
            self.spark, f"{not_a_glob(committed_path)}{'/*' * depth}/part-*"
        ):
            self._move(
                part_file,
                posixpath.join(self.folder, *part_file.split("/")[-depth - 1 :]),
            )

    def _write(self, df: DataFrame, folder: str) -> None:
        self._claim(folder)
        writer = df.write.format(self.file_format).options(**self.options)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.save(folder, mode="append", partitionBy=list(self.partition_by) or None)

    def _claim(self, folder: str) -> None:
        self._touch(f"{folder}/{_TABLE_MARKER}")

    def _touch(self, location: str) -> None:
        filesystem, path = hadoop_path(self.spark, location)
        filesystem.createNewFile(path)

    def _move(self, source: str, target: str) -> None:
        filesystem, path = hadoop_path(self.spark, target)
        filesystem.mkdirs(path.getParent())
        if not filesystem.rename(hadoop_path(self.spark, source)[1], path):
            raise OSError(f"Could not move {source} to {target}.")


def save_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in `folder` with `df` and read it back."""
    table = OutputTable(df.sparkSession, folder, df.schema.toNullable().toDDL())
    table.replace(df)
    return table.read()


def _tag_marker_name(tag: str) -> str:
    return f"_tag-{hashlib.sha256(tag.encode()).hexdigest()[:16]}"
