"""A batch and streaming Spark data source that lists a tree of loose files in parallel.

Filters on `path` are pushed down to prune folders that cannot contain a match. Unlike Spark's
`binaryFile`, this source lists on the executors and includes empty and hidden files. It returns
only paths, sizes and modification times; files are opened lazily, if their content is used.

A stream relists the tree in every micro-batch and deduplicates paths using the query's state. It
does not rely on timestamps, so it also picks up backdated files and folders moved into the tree.
The latest listing is saved to a journal so that a replayed micro-batch sees the same files.
"""

import json
import posixpath
import time
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
)
from pyspark.sql.types import StructType

from speakerlake.scratch import checkpoint_and_observe
from speakerlake.session import changed_settings
from speakerlake.sources.files import (
    listing_to_files,
    qualify_path,
    repartition_by_size,
)
from speakerlake.sources.storage import (
    ENTRIES_PER_BATCH,
    Folder,
    sanitize_path,
    mtime_microseconds,
)

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_us": pa.int64()}
)
_FILTER_PUSHDOWN_SETTINGS = {"spark.sql.python.filterPushdown.enabled": "true"}

# Limits on the folders, and entries per folder, that the driver inspects when planning partitions.
_MAX_PLANNED_FOLDERS = 64
_ENTRIES_PLANNED = 1000
_FOLDERS_PER_TASK = 4
# A folder over the entry limit has its subfolders sharded across at most this many tasks.
_MAX_SHARDS = 256
_PLAN_FILE = "plan.json"


def scan_folder(
    spark: SparkSession, folder: str, wanted: Column, as_text: bool = False
) -> DataFrame:
    """Like `files.read_folder`, but filtered by `wanted`, a predicate on `path` or `size`.

    Path prefixes and path lists in the predicate prune the listing, which runs once, eagerly.
    """
    root = qualify_path(spark, folder)
    with changed_settings(spark, _FILTER_PUSHDOWN_SETTINGS):
        listing_df = spark.read.format(_register_source(spark)).load(
            **_options(spark, root)
        )
        listing_df, metrics = checkpoint_and_observe(
            listing_df.where(wanted), size="coalesce(sum(size), 0)"
        )
    return listing_to_files(
        repartition_by_size(listing_df, metrics["size"]), root, as_text
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    journal: str,
    prefix: str = "",
    as_text: bool = False,
) -> DataFrame:
    """Stream the files under `folder` whose paths start with `prefix`, emitting each file once.

    `journal` is a folder on shared storage that, like a checkpoint, must be unique to the query.
    Files must appear atomically, by upload or rename; later modifications are ignored.
    """
    root = qualify_path(spark, folder)
    options = _options(spark, root) | {
        "journal": qualify_path(spark, journal),
        "prefix": prefix,
    }
    listing_df = spark.readStream.format(_register_source(spark)).load(**options)
    return listing_to_files(listing_df.dropDuplicates(["path"]), root, as_text)


class FolderSource(DataSource):
    """Lists the folder URI given by the `root` option, using up to `n_tasks` tasks."""

    @classmethod
    def name(cls) -> str:
        return "speakerlake_folder"

    def schema(self) -> str:
        return "path string, size bigint, modified_us bigint"

    def reader(self, schema: StructType) -> DataSourceReader:
        return FolderReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return FolderStreamReader(self.options)


class FolderReader(DataSourceReader):
    """Lists the files whose paths start with any of the configured prefixes.

    Each partition is a list of `(folder, recursive, shard, n_shards)` splits. A split covers one
    shard of the folder's entries, plus their descendants if it is recursive.
    """

    def __init__(self, options: Mapping[str, str]):
        self._root = Folder(options["root"])
        self._n_tasks = int(options["n_tasks"])
        self._prefixes = (options.get("prefix", ""),)

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Narrow the prefixes. Prefix matching is inexact, so Spark still applies every filter."""
        for predicate in filters:
            if isinstance(
                predicate, StringStartsWith | EqualTo | In
            ) and predicate.attribute == ("path",):
                values = set(
                    predicate.value if isinstance(predicate, In) else [predicate.value]
                ) - {None}
                pairs = (
                    sorted((prefix, value))
                    for prefix in self._prefixes
                    for value in values
                )
                self._prefixes = tuple(
                    {long for short, long in pairs if long.startswith(short)}
                )
        return filters

    def partitions(self) -> list[InputPartition]:
        """Plan partitions by expanding folders breadth-first until every task has enough work."""
        if not self._root.has_folder():
            raise FileNotFoundError(f"There is no folder {self._root}.")
        queue, splits = deque(self._topmost_folders()), []
        for _ in range(_MAX_PLANNED_FOLDERS):
            if not 0 < len(queue) < _FOLDERS_PER_TASK * self._n_tasks:
                break
            parent = queue.popleft()
            entries = list(islice(self._entries(parent), _ENTRIES_PLANNED + 1))
            subfolders = [path for path, info in entries if not info.is_file]
            if len(entries) > _ENTRIES_PLANNED:
                n_shards = max(1, min(len(subfolders), self._n_tasks, _MAX_SHARDS))
                splits += [(parent, True, shard, n_shards) for shard in range(n_shards)]
            else:
                splits += (
                    [(parent, False, 0, 1)] if len(subfolders) < len(entries) else []
                )
                queue += subfolders
        splits += [(folder, True, 0, 1) for folder in queue]
        n_tasks = max(1, min(self._n_tasks, len(splits)))
        return [InputPartition(splits[task::n_tasks]) for task in range(n_tasks)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files = (file for split in partition.value for file in self._walk(*split))
        for file_batch in batched(files, ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(
                pa.array(file_batch, pa.struct(_LISTING_SCHEMA))
            )

    def _walk(
        self, parent: str, recursive: bool, shard: int, n_shards: int
    ) -> Iterator[tuple]:
        for path, info in self._entries(parent):
            if n_shards > 1 and zlib.crc32(path.encode()) % n_shards != shard:
                continue
            if info.is_file:
                yield path, info.size, mtime_microseconds(info)
            elif recursive:
                yield from self._walk(path, True, 0, 1)

    def _topmost_folders(self) -> list[str]:
        """Return the topmost folders named by the prefixes. Their ancestors need no listing."""
        topmost: list[str] = []
        for folder in sorted(
            {prefix[: prefix.rfind("/") + 1] for prefix in self._prefixes}
        ):
            is_sanitized = posixpath.join(sanitize_path(folder), "") == folder
            if is_sanitized and not (topmost and folder.startswith(topmost[-1])):
                topmost.append(folder)
        return [name[:-1] for name in topmost if self._root.has_folder(name[:-1])]

    def _entries(self, parent: str) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the matching files in `parent` and the subfolders that may contain a match."""
        try:
            for path, info in self._root.children(parent):
                if info.type == fs.FileType.Directory:
                    is_ancestor = any(
                        prefix.startswith(f"{path}/") for prefix in self._prefixes
                    )
                    if is_ancestor or path.startswith(self._prefixes):
                        yield path, info
                elif info.is_file and path.startswith(self._prefixes):
                    yield path, info
        # The folder may have been moved since its parent was listed.
        except FileNotFoundError:
            return


class FolderStreamReader(DataSourceStreamReader):
    """Emits the full listing in every micro-batch. Each offset identifies one scan of the tree.

    Only the latest micro-batch can be replayed, so each scan overwrites the journal.
    """

    def __init__(self, options: Mapping[str, str]):
        self._reader = FolderReader(options)
        self._journal = Folder(options["journal"])

    def initialOffset(self) -> dict:
        return {"sweep": ""}

    def latestOffset(self) -> dict:
        return {"sweep": str(time.time_ns())}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        plan = (
            json.loads(self._journal.read(_PLAN_FILE))
            if self._journal.has(_PLAN_FILE)
            else {}
        )
        if plan.get("sweep") != end["sweep"]:
            plan = end | {"tasks": [task.value for task in self._reader.partitions()]}
            self._journal.write(_PLAN_FILE, json.dumps(plan).encode())
        return [
            InputPartition((end["sweep"], *task)) for task in enumerate(plan["tasks"])
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        scan_id, task_index, splits = partition.value
        name = f"task-{task_index}.arrow"
        tagged_schema = _LISTING_SCHEMA.with_metadata({"sweep": scan_id})
        if not self._holds(name, tagged_schema):
            with self._journal.create(name) as file, pa.ipc.new_stream(
                file, tagged_schema
            ) as writer:
                for batch in self._reader.read(InputPartition(splits)):
                    writer.write(batch)
        with self._journal.open(name) as file:
            yield from (
                batch.replace_schema_metadata() for batch in pa.ipc.open_stream(file)
            )

    def _holds(self, name: str, tagged_schema: pa.Schema) -> bool:
        if not self._journal.has(name):
            return False
        with self._journal.open(name) as file:
            return pa.ipc.open_stream(file).schema.equals(
                tagged_schema, check_metadata=True
            )


def _register_source(spark: SparkSession) -> str:
    spark.dataSource.register(FolderSource)
    return FolderSource.name()


def _options(spark: SparkSession, root: str) -> dict[str, str]:
    return {"root": root, "n_tasks": str(spark.sparkContext.defaultParallelism)}
