"""Partition narrow request rows by file location so that file content is never shuffled.

The `place` column holds the location of a file's bytes: a loose file or a row of a Parquet file.
Locations are resolved from the key columns alone. Requests are then range-partitioned by location,
and each task opens only what its rows need. Each row group is decoded by one task unless it is hot,
in which case its rows, and even the requests for a single file, are split across several tasks.
"""

import io
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speakerlake.batches import map_batches, release_memory
from speakerlake.operators.joins import (
    HOT_KEY_ROWS_CONF,
    broadcast_if_small,
    prefilter_by_keys,
    left_join,
    get_int_conf,
)
from speakerlake.scratch import checkpoint_and_observe, new_scratch_path
from speakerlake.sources.files import is_loose, is_arrow_accessible
from speakerlake.sources.storage import (
    NO_ROOT,
    NON_RETRYABLE_ERRORS,
    READ_AHEAD_BYTES,
    Folder,
)
from speakerlake.sources.tables import LARGE_ROW_PARQUET_OPTIONS

# Takes an open file (or None), its size and indexed requests; yields `(index, *values)` responses.
RequestHandler = Callable[[BinaryIO | None, int, Iterable[tuple]], Iterator[tuple]]

_STORED_MARKER = "as_stored"
# (min, max) loose files per task. The minimum applies until each core has a few tasks.
_LOOSE_FILES_PER_TASK = 64, 2048
_TASKS_PER_CORE = 4
_BATCH_BYTES = 2 << 20
_RESPONSE_OVERHEAD_BYTES = 1 << 10


def as_stored(files_df: DataFrame, location: str) -> DataFrame:
    """Mark `content` as read directly from the Parquet files at `location`.

    The marker is column metadata, so it survives filters but not transformations of the column.
    """
    if not is_arrow_accessible(files_df.sparkSession, location):
        return files_df
    return files_df.withMetadata("content", {_STORED_MARKER: True})


def with_file_location(files_df: DataFrame) -> DataFrame:
    """Add the `place` column if it is missing and the files are loose or marked by `as_stored`."""
    if "place" in files_df.columns:
        return files_df
    if is_loose(files_df):
        location_expr = (
            "struct(folder, path AS file, bigint(NULL) AS row, bigint(NULL) AS block)"
        )
        return files_df.withColumn("place", F.expr(location_expr))
    if _STORED_MARKER not in files_df.schema["content"].metadata:
        return files_df
    try:
        metadata = files_df.metadataColumn("_metadata")
        fields = {
            "file": metadata.file_path,
            "row": metadata.row_index,
            "block": metadata.file_block_start,
        }
        columns = (column.alias(name) for name, column in fields.items())
        return files_df.withColumn(
            "place", F.struct(F.lit(NO_ROOT).alias("folder"), *columns)
        )
    # Operations such as checkpoints and unions keep the marker but hide the scan's `_metadata`.
    except AnalysisException:
        return files_df


def locate(df: DataFrame, files_df: DataFrame, path: str) -> DataFrame:
    """Add the `place` of the file referenced by the column named `path`, or null if not found.

    Computed files have no location, so they are first materialized in the shared scratch folder.
    """
    located_df = with_file_location(files_df).withColumnRenamed("path", path)
    if "place" not in located_df.columns:
        spark = files_df.sparkSession
        requested_df = prefilter_by_keys(located_df.select(path, "content"), df, path)
        scratch_path = new_scratch_path(spark, "files")
        requested_df.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(scratch_path)
        stored_df = spark.read.schema(requested_df.schema).parquet(scratch_path)
        located_df = with_file_location(
            stored_df.withMetadata("content", {_STORED_MARKER: True})
        )
    return left_join(df, located_df.select(path, "place"), path)


def locate_all(files_df: DataFrame, *keep: str) -> DataFrame:
    """Return `path`, the `keep` columns and `place` for every file."""
    if "place" in (located_df := with_file_location(files_df)).columns:
        return located_df.select("path", *keep, "place")
    return locate(files_df.select("path", *keep), files_df, "path")


def address(location_column: str = "place") -> Column:
    """Format a location as a file URI, with a `#row=N` suffix for a row of a Parquet file."""
    uri_expr = f"concat_ws('/', nullif({location_column}.folder, '{NO_ROOT}'), {location_column}.file)"
    return F.expr(f"nullif(concat_ws('#row=', {uri_expr}, {location_column}.row), '')")


def map_located_files(
    located_df: DataFrame,
    arguments: Sequence[str],
    handler: RequestHandler,
    added_ddl: str,
    cost: int = 1,
) -> DataFrame:
    """Apply `handler` at each `place`. Each response emits its input row plus `added_ddl` columns.

    A request is a row index followed by the values of the `arguments` columns. `cost` is the work
    per row, measured in audio chunks.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_schema = StructType(
        [f for f in located_df.schema if f.name not in ["place", *added_schema.names]]
    )
    response_type = pa.struct(
        [pa.field("number", pa.int64()), *to_arrow_schema(added_schema)]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = _SequentialFileOpener()
        for batch in batches:
            locations = zip(
                *(field.to_pylist() for field in batch["place"].flatten()[:3])
            )
            requests = zip(
                range(len(batch)), *batch.select(arguments).to_pydict().values()
            )
            responses = (
                response
                for location, group in groupby(zip(locations, requests), itemgetter(0))
                for response in handler(
                    *opener.open(*location), map(itemgetter(1), group)
                )
            )
            for response_batch in _batch_responses(responses):
                indices, *values = pa.array(response_batch, response_type).flatten()
                columns = [
                    *batch.select(passthrough_schema.names).take(indices).columns,
                    *values,
                ]
                yield pa.record_batch(
                    columns, passthrough_schema.names + added_schema.names
                )

    return map_batches(
        _partition_by_location(located_df, arguments, cost),
        process_batches,
        StructType([*passthrough_schema, *added_schema]),
    )


def read_contents(located_df: DataFrame) -> DataFrame:
    """Replace each row's `place` with the `content` stored there, or null if there is none."""

    def read_file(
        file: BinaryIO | None, _: int, requests: Iterable[tuple]
    ) -> Iterator[tuple]:
        content = file.read() if file else None
        return ((index, content) for (index,) in requests)

    return map_located_files(located_df, [], read_file, "content binary")


def _partition_by_location(
    located_df: DataFrame, arguments: Sequence[str], cost: int
) -> DataFrame:
    """Range-partition rows by location and sort within each partition.

    A row group can only be decoded from its start, so tasks that share one duplicate work.
    Partition boundaries therefore align with blocks: the runs of whole row groups that a scan
    assigns to one task. Only hot blocks, with more than one task's share of the rows, are split. If
    there are too few blocks to occupy half the cores, all are split without checking for skew.
    """
    located_df, metrics = checkpoint_and_observe(
        located_df,
        n_rows="count(1)",
        n_blocks="approx_count_distinct(concat(place.file, place.block))",
        n_loose="approx_count_distinct(if(place.row IS NULL, place.file, NULL))",
    )
    n_cores = located_df.sparkSession.sparkContext.defaultParallelism
    n_base_tasks = max(
        n_cores, metrics["n_rows"] * cost // get_int_conf(located_df, HOT_KEY_ROWS_CONF)
    )
    # To compute range bounds, Spark collects a few hundred locations per task on the driver.
    max_loose_tasks, min_loose_tasks = (
        metrics["n_loose"] // n_files for n_files in _LOOSE_FILES_PER_TASK
    )
    n_loose_tasks = max(
        min_loose_tasks, min(max_loose_tasks, _TASKS_PER_CORE * n_cores)
    )
    n_tasks = max(n_base_tasks, metrics["n_blocks"] + n_loose_tasks)

    file_keys = ["place.folder", "place.file"]
    request_keys = ["place.row", *arguments]
    flagged_df, split_keys = located_df, [
        *map(F.col, request_keys),
        F.xxhash64(*located_df.columns),
    ]
    if 2 * metrics["n_blocks"] > n_cores:
        block_hash = F.xxhash64("place.file", "place.block")
        block_counts_df = (
            located_df.where("place.row IS NOT NULL")
            .groupBy(block_hash.alias("_hot"))
            .count()
        )
        hot_blocks_df = block_counts_df.where(
            F.col("count") * n_base_tasks > metrics["n_rows"]
        ).select("_hot")
        flagged_df = located_df.join(
            broadcast_if_small(hot_blocks_df), block_hash == F.col("_hot"), "left"
        )
        is_splittable = F.expr("_hot IS NOT NULL OR place.row IS NULL")
        split_keys = [
            "place.block",
            *(F.when(is_splittable, key) for key in split_keys),
        ]
    partitioned_df = flagged_df.repartitionByRange(
        n_tasks, *file_keys, *split_keys
    ).select(located_df.columns)
    return partitioned_df.sortWithinPartitions(*file_keys, *request_keys)


class _SequentialFileOpener:
    """Opens locations in ascending order, keeping its position in the current Parquet file."""

    def __init__(self):
        self._folders: dict[str, Folder] = {}
        self._parquet: _ParquetContentReader | None = None

    def open(
        self, folder: str, file: str | None, row: int | None
    ) -> tuple[BinaryIO | None, int]:
        if file is None:
            return None, 0
        if folder not in self._folders:
            self._folders[folder] = Folder(folder)
        if row is None:
            try:
                handle = self._folders[folder].open(file)
            except NON_RETRYABLE_ERRORS:
                return None, 0
            return handle, handle.size()
        if self._parquet is None or self._parquet.name != file:
            self._parquet = _ParquetContentReader(
                file, self._folders[folder].open(unquote(file))
            )
        content = self._parquet.at(row)
        return (
            (None, 0) if content is None else (pa.BufferReader(content), content.size)
        )


def with_read_ahead(file: BinaryIO) -> BinaryIO:
    """Buffer a file from `map_located_files` so that small reads need fewer storage requests."""
    return (
        file
        if isinstance(file, pa.BufferReader)
        else io.BufferedReader(file, READ_AHEAD_BYTES)
    )


class _ParquetContentReader:
    """Reads `content` for rows requested in ascending order, skipping unneeded row groups."""

    def __init__(self, name: str, file: pa.NativeFile):
        self.name = name
        self._file = pq.ParquetFile(
            file, buffer_size=READ_AHEAD_BYTES, pre_buffer=False
        )
        self._groups = [
            self._file.metadata.row_group(n) for n in range(self._file.num_row_groups)
        ]
        self._firsts = list(
            accumulate((group.num_rows for group in self._groups), initial=0)
        )
        self._group = None

    def at(self, row: int) -> pa.Buffer | None:
        group_index = bisect_right(self._firsts, row) - 1
        if group_index != self._group:
            group = self._groups[group_index]
            batch_size = min(
                max(1, group.num_rows * _BATCH_BYTES // group.total_byte_size), 512
            )
            self._batches = self._file.iter_batches(
                batch_size, [group_index], ["content"], False
            )
            self._group, self._first, self._contents = (
                group_index,
                self._firsts[group_index],
                [],
            )
            release_memory()
        while row >= self._first + len(self._contents):
            self._first += len(self._contents)
            self._contents = next(self._batches)["content"]
        return self._contents[row - self._first].as_buffer()


def _batch_responses(responses: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group responses into size-bounded batches. Only a response's last value may be large."""
    batch, n_bytes = [], 0
    for response in responses:
        batch.append(response)
        n_bytes += _RESPONSE_OVERHEAD_BYTES + (
            len(response[-1]) if isinstance(response[-1], bytes) else 0
        )
        if n_bytes >= _BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
