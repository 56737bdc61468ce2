"""Distributed listing, reading and writing of loose (standalone) files on shared storage.

Spark's `binaryFile` source skips empty files and names starting with a dot or an underscore, and
its writers generate their own file names. These functions use Arrow file systems instead (local or
mounted folders, HDFS, S3, GCS, Azure), with each executor's own credentials.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched, groupby
from typing import Any

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from speakerlake.batches import map_batches, release_memory, short_batches
from speakerlake.scratch import checkpoint, checkpoint_and_observe
from speakerlake.sources.storage import (
    NO_ROOT,
    ENTRIES_PER_BATCH,
    FILE_SYSTEMS,
    MAX_NAME_BYTES,
    Folder,
    mtime_microseconds,
    get_uri_scheme,
    write_to_folders,
)

# Target number of bytes read by each task.
BYTES_PER_READ_TASK = 128 << 20
# Maximum number of files a task reads before yielding a batch.
FILES_PER_READ = 128

_LISTING_SCHEMA = "path string, is_folder boolean, size bigint, modified_us bigint"


def read_folder(spark: SparkSession, folder: str, as_text: bool = False) -> DataFrame:
    """Read `folder` recursively into `(path, modified_at, content)` rows with relative paths.

    A file is opened only if its row passes the filters and its content is used. An extra `folder`
    column lets operators defer reads until they know which files they need.
    """
    root = qualify_path(spark, folder)
    return listing_to_files(
        repartition_by_size(*_list_files(spark, root)), root, as_text
    )


def read_files_by_path(
    paths_df: DataFrame, folder: str = NO_ROOT, as_text: bool = False
) -> DataFrame:
    """Like `read_folder`, but read only the existing files named in the single-column `paths_df`.

    No listing is performed, so the cost scales with the number of paths, not the folder size.
    """
    root = folder and qualify_path(paths_df.sparkSession, folder)
    return listing_to_files(checkpoint(stat_files(paths_df, root)), root, as_text)


def stat_files(paths_df: DataFrame, root: str = NO_ROOT) -> DataFrame:
    """Return the `path`, `size` and `modified_us` of each file in the single-column `paths_df`."""
    entry_type = pa.struct(to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA)))

    def stat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = Folder(root)
        for batch in batches:
            paths = batch["path"].to_pylist()
            infos = zip(paths, source.for_each(source.file_info, paths))
            entries = [
                (path, False, info.size, mtime_microseconds(info))
                for path, info in infos
                if info
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(entries, entry_type))

    n_tasks = int(paths_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_paths_df = (
        paths_df.toDF("path").dropna().distinct().repartition(n_tasks, "path")
    )
    return distinct_paths_df.mapInArrow(stat_batches, _LISTING_SCHEMA)


def listing_to_files(
    listing_df: DataFrame, root: str, as_text: bool = False
) -> DataFrame:
    """Convert a `path` and `modified_us` listing under the URI `root` to a table of loose files."""
    return listing_df.select(
        "path",
        F.timestamp_micros("modified_us").alias("modified_at"),
        _content_column(F.lit(root))
        .cast("string" if as_text else "binary")
        .alias("content"),
        F.lit(root).alias("folder"),
    )


def repartition_by_size(listing_df: DataFrame, total_bytes: int) -> DataFrame:
    n_cores = listing_df.sparkSession.sparkContext.defaultParallelism
    return listing_df.repartition(
        max(n_cores, total_bytes // BYTES_PER_READ_TASK), "path"
    )


def is_loose(files_df: DataFrame) -> bool:
    """Return whether `files_df` is backed by loose files, like the output of `read_folder`."""
    return "folder" in files_df.columns


def defer_content_read(files_df: DataFrame) -> DataFrame:
    """Defer reading loose files until after upstream joins. By default, Spark reads them first."""
    if not is_loose(files_df):
        return files_df
    content = _content_column(F.col("folder")).cast(files_df.schema["content"].dataType)
    return files_df.withColumn("content", content)


def write_files(
    df: DataFrame,
    folder_by_column: Mapping[str, str | Folder],
    error_column: str | None = None,
) -> DataFrame:
    """Eagerly write each row's `content` and return the rows without that column.

    `folder_by_column` maps each path column to its base folder. A row's copies become visible only
    after all of them are fully written. Null paths are skipped, and if rows share a path, an
    arbitrary one is written. Writes are idempotent, so task retries are safe.

    Persistent storage errors fail the job. So do unwritable paths, unless `error_column` is set. In
    that case the error is recorded in that column, and rows with an error are not written.
    """
    folders = [
        resolve_folder(df.sparkSession, folder) for folder in folder_by_column.values()
    ]
    path_columns = list(folder_by_column)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = (
                batch[error_column].to_pylist() if error_column else [None] * len(batch)
            )
            indexed_paths = enumerate(
                zip(*(batch[name].to_pylist() for name in path_columns))
            )
            paths_by_row = {
                row: paths for row, paths in indexed_paths if not errors[row]
            }
            for row, error in _write_rows(
                folders, paths_by_row, batch["content"]
            ).items():
                if not error_column:
                    raise error
                errors[row] = f"write_failed: {error}"
            if error_column:
                column_index = batch.schema.get_field_index(error_column)
                batch = batch.set_column(
                    column_index, error_column, pa.array(errors, pa.string())
                )
            yield batch.drop_columns(["content"])

    with short_batches(df.sparkSession):
        return checkpoint(map_batches(df, write_batches, df.drop("content").schema))


def resolve_folder(
    spark: SparkSession, folder: str | Folder, options: Mapping[str, Any] | None = None
) -> Folder:
    """Resolve a location to a `Folder`. A URI with `options` may use storage unknown to Spark."""
    if isinstance(folder, Folder):
        return folder
    use_as_is = folder == NO_ROOT or (options and get_uri_scheme(folder))
    return Folder(folder if use_as_is else qualify_path(spark, folder), options)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return `folder` as a fully qualified URI, resolved as Spark's readers and writers would."""
    filesystem, path = hadoop_path(spark, folder)
    return filesystem.makeQualified(path).toString()


def qualify_path_column(spark: SparkSession, path_column: str) -> Column:
    """Return the column expression equivalent of `qualify_path`."""
    root, working_dir = (
        F.lit(qualify_path(spark, base).rstrip("/") + "/") for base in ("/", ".")
    )
    path = F.col(path_column)
    return (
        F.when(path.rlike(r"\A[A-Za-z][\w+.-]*:/"), path)
        .when(path.startswith("/"), F.concat(root, F.regexp_replace(path, r"\A/+", "")))
        .otherwise(F.concat(working_dir, path))
    )


def is_arrow_accessible(spark: SparkSession, location: str) -> bool:
    """Return whether Arrow, and not just Spark, supports the file system of `location`."""
    return get_uri_scheme(qualify_path(spark, location)) in FILE_SYSTEMS


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, path = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


def not_a_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = hadoop_path(spark, location)
    return filesystem.exists(path)


def is_nonempty_folder(spark: SparkSession, folder: str) -> bool:
    filesystem, path = hadoop_path(spark, folder)
    return filesystem.exists(path) and filesystem.listStatusIterator(path).hasNext()


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` if needed, so that it can be listed before any file is written to it."""
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    return folder


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of `folder`, raising if it is non-empty to avoid overwrites."""
    if is_nonempty_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty; name a new folder.")
    return qualify_path(spark, folder)


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location. PySpark has no API for these."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def sanitize_path_column(path: Column) -> Column:
    """Return the relative path `write_files` writes to; the column version of `sanitize_path`."""

    def sanitize_component(name: Column) -> Column:
        is_too_long = F.octet_length(name) > MAX_NAME_BYTES
        is_invalid = name.isin(".", "..") | name.contains("\0") | is_too_long
        return F.when(is_invalid, F.sha2(name, 256)).otherwise(name)

    return F.array_join(F.transform(F.split(path, "/"), sanitize_component), "/")


def _write_rows(
    folders: Sequence[Folder], paths_by_row: Mapping[int, tuple], contents: pa.Array
) -> dict[int, Exception]:
    """Write the given rows and return errors for unwritable paths, keyed by row index.

    When rows share a primary (first) path, only one writes that file. The rest write just their
    secondary copies, and only if the primary write succeeded.
    """
    primary_rows = {
        paths[0]: row for row, paths in paths_by_row.items() if paths[0] is not None
    }

    def write_row(row: int) -> Exception | None:
        targets = list(zip(folders, paths_by_row[row]))[
            0 if primary_rows.get(paths_by_row[row][0]) == row else 1 :
        ]
        try:
            if targets := [
                (folder, path) for folder, path in targets if path is not None
            ]:
                write_to_folders(targets, contents[row].as_buffer())
        except (OSError, ValueError) as error:
            return error

    slowest_folder = min(folders, key=lambda folder: folder.is_mounted)
    errors_by_path = dict(
        zip(primary_rows, slowest_folder.for_each(write_row, primary_rows.values()))
    )
    errors = {row: errors_by_path.get(paths[0]) for row, paths in paths_by_row.items()}
    remaining_rows = [
        row for row in paths_by_row.keys() - primary_rows.values() if not errors[row]
    ]
    errors |= zip(remaining_rows, slowest_folder.for_each(write_row, remaining_rows))
    return {row: error for row, error in errors.items() if error}


def _content_column(folder: Column) -> Column:
    return F.arrow_udf(_load_content_batches, BinaryType())(folder, "path")


def _load_content_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield file contents in smaller batches, since Spark sizes input batches by the paths alone."""
    for uris, paths in batches:
        for uri, rows in groupby(
            zip(uris.to_pylist(), paths.to_pylist()), lambda row: row[0]
        ):
            source = Folder(uri)
            for path_batch in batched((path for _, path in rows), FILES_PER_READ):
                yield pa.array(
                    source.for_each(source.try_to_read, path_batch), pa.binary()
                )
    release_memory()


def _list_files(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """List `root` breadth-first, each level in parallel. Return the listing and its total bytes."""
    schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(root)
        for batch in batches:
            for parent in batch["path"].to_pylist():
                entries = (
                    (
                        path,
                        info.type == fs.FileType.Directory,
                        info.size,
                        mtime_microseconds(info),
                    )
                    for path, info in folder.children(parent)
                )
                for entry_batch in batched(entries, ENTRIES_PER_BATCH):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(entry_batch, pa.struct(schema))
                    )

    level_dfs, total_bytes, n_folders = [], 0, 1
    folders_df = spark.sql("SELECT '' AS path")
    while n_folders:
        n_tasks = min(n_folders, spark.sparkContext.defaultParallelism)
        level_df, metrics = checkpoint_and_observe(
            folders_df.repartition(n_tasks).mapInArrow(list_children, _LISTING_SCHEMA),
            n_folders="count_if(is_folder)",
            n_bytes="coalesce(sum(size), 0)",
        )
        level_dfs.append(level_df.where("NOT is_folder AND size IS NOT NULL"))
        folders_df = level_df.where("is_folder").select("path")
        total_bytes = total_bytes + metrics["n_bytes"]
        n_folders = metrics["n_folders"]
    return reduce(DataFrame.unionByName, level_dfs), total_bytes
