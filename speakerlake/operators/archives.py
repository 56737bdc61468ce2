"""Extract ZIP archives of annotations. Both archives and members can be arbitrarily large."""

import hashlib
import io
import posixpath
import shutil
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speakerlake.functions.documents import MONOLOGUE_FIELDS, MONOLOGUES
from speakerlake.functions.json_stream import WINDOW_CHARS, Fields, split_document
from speakerlake.operators.annotations import ANNOTATION_SUFFIX
from speakerlake.operators.joins import broadcast_if_small
from speakerlake.scratch import checkpoint, checkpoint_and_observe
from speakerlake.sources import schemas
from speakerlake.sources.files import is_loose, qualify_path
from speakerlake.sources.retries import StorageError
from speakerlake.sources.storage import NON_RETRYABLE_ERRORS, Folder

MAX_INLINE_BYTES = 32 << 20
SPLIT_BYTES = 256 << 20

# Each task adds driver overhead, so small splits are combined into tasks of about this size.
_MIN_TASK_BYTES = 32 << 20
_BATCH_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 1 << 10
_MEMBER_PATH_EXPR = "concat(archive_path, '/', member) AS path"
_FRAGMENT_SCHEMA = "path string, first_index int, content string"
_SPLIT_SCHEMA = (
    "folder string, archive_path string, first int, last int, n_bytes double"
)
_VALIDATED_MEMBER_SCHEMA = """folder string, archive_path string, first int, entry int, member string, size bigint,
    sha256 string, problem string"""


def expand_archives(
    archives: DataFrame,
    spill_dir: str,
    largest_cell: int = MAX_INLINE_BYTES,
    share_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Return one row per file in each archive, with its `size`, `sha256` and `content`.

    A member larger than `largest_cell` bytes is streamed to a file under `spill_dir` instead, and
    its path is recorded in `stored_at`. If an archive has duplicate names, the last entry is kept.
    An archive that cannot be fully extracted yields a single row with only its first `problem`.

    Archives stored as loose files are not subject to the size limit of a table cell. They are read
    with random access, and their members are distributed across tasks in splits of about
    `share_bytes` uncompressed.
    """
    spill_folder = Folder(qualify_path(archives.sparkSession, spill_dir))
    with_content = partial(_with_content, large=spill_folder, largest_cell=largest_cell)
    if is_loose(archives):
        return _expand_by_split(archives, with_content, share_bytes)

    def extract_members(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                archive, members = _validate_split(io.BytesIO(content.as_py() or b""))
                for member in members:
                    member["archive_path"] = path
                    yield with_content(archive, member) if archive else member

    return _flat_map_in_arrow(
        archives.select("path", "content"), extract_members, schemas.MEMBERS
    )


def members_as_annotations(
    members_df: DataFrame, fragment_chars: int = WINDOW_CHARS
) -> DataFrame:
    """Convert members to text files for `operators.annotations`, at `{archive_path}/{member}`.

    A member spilled to a file is split into documents of about `fragment_chars`, each holding
    consecutive monologues starting at `first_index`. One task streams the file, and the fragments
    are rebalanced across all tasks. They yield the same monologues and errors as the full text.
    """
    required_fields = _field_names(StructType.fromDDL(MONOLOGUE_FIELDS))

    def split_members(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for member in _iter_rows(batches):
            folder, name = posixpath.split(member["stored_at"])
            open_file = partial(Folder(folder).open_buffered, name)
            for first_index, text in split_document(
                open_file, MONOLOGUES, required_fields, fragment_chars
            ):
                yield {
                    "path": member["path"],
                    "first_index": first_index,
                    "content": text,
                }

    # Members with any other suffix are skipped by name, so there is no need to read them.
    is_streamed = F.col("stored_at").isNotNull() & F.col("member").endswith(
        ANNOTATION_SUFFIX
    )
    inline_df = members_df.dropna(subset="member").where(~is_streamed)
    documents_df = inline_df.selectExpr(
        _MEMBER_PATH_EXPR, "0 AS first_index", "string(content) AS content"
    )
    spilled_df = members_df.where(is_streamed).selectExpr(
        _MEMBER_PATH_EXPR, "stored_at"
    )
    n_partitions = int(members_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return documents_df.union(
        _flat_map_in_arrow(
            spilled_df.repartition(n_partitions), split_members, _FRAGMENT_SCHEMA
        ).hint("rebalance")
    )


def find_invalid_archives(members_df: DataFrame) -> DataFrame:
    """Return `(path, reason)` for the archives that could not be extracted."""
    return members_df.dropna(subset="problem").selectExpr(
        "archive_path AS path", "problem AS reason"
    )


def _expand_by_split(
    archives: DataFrame, with_content: Callable, share_bytes: int
) -> DataFrame:
    """Validate all splits, then extract those of valid archives. Only metadata is shuffled."""

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _iter_rows(batches):
            with _open_archive_file(row["folder"], row["archive_path"]) as archive_file:
                yield from (
                    row | split for split in _plan_splits(archive_file, share_bytes)
                )

    def validate_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for split in _iter_rows(batches):
            with _open_archive_file(
                split["folder"], split["archive_path"]
            ) as archive_file:
                _, members = _validate_split(
                    archive_file, split["first"], split["last"]
                )
            yield from (split | member for member in members)

    def extract_members(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for source, members in groupby(
            _iter_rows(batches), itemgetter("folder", "archive_path")
        ):
            with _open_archive_file(*source) as archive_file, zipfile.ZipFile(
                archive_file
            ) as archive:
                yield from (with_content(archive, member) for member in members)

    planned_df = _flat_map_in_arrow(
        archives.selectExpr("folder", "path AS archive_path"),
        plan_splits,
        _SPLIT_SCHEMA,
    )
    # Sizes in the ZIP central directory are untrusted, so each split counts as at most one task.
    task_bytes = max(share_bytes, _MIN_TASK_BYTES)
    task_count_expr = f"coalesce(ceil(sum(least(n_bytes / {task_bytes:d}, 1))), 0)"
    splits_df, metrics = checkpoint_and_observe(planned_df, load=task_count_expr)
    n_partitions = max(
        archives.sparkSession.sparkContext.defaultParallelism, metrics["load"]
    )

    def repartition_by_split(df: DataFrame) -> DataFrame:
        return df.repartition(n_partitions, "archive_path", "first")

    validated_df = checkpoint(
        _flat_map_in_arrow(
            repartition_by_split(splits_df), validate_splits, _VALIDATED_MEMBER_SCHEMA
        )
    )
    first_problem = F.min_by("problem", "first").alias("problem")
    invalid_df = (
        validated_df.dropna(subset="problem").groupBy("archive_path").agg(first_problem)
    )
    valid_df = validated_df.join(
        broadcast_if_small(invalid_df), "archive_path", "left_anti"
    )
    sorted_df = repartition_by_split(valid_df).sortWithinPartitions(
        "archive_path", "entry"
    )
    members = _flat_map_in_arrow(sorted_df, extract_members, schemas.MEMBERS)
    return members.unionByName(invalid_df, allowMissingColumns=True)


def _open_archive_file(folder: str, path: str) -> BinaryIO:
    try:
        return Folder(folder).open_buffered(path)
    except NON_RETRYABLE_ERRORS:
        return io.BytesIO()


def _plan_splits(archive_file: BinaryIO, share_bytes: int) -> list[dict]:
    """Group consecutive entries into splits, reading only the central directory.

    If the directory is unreadable, return a single split so that validation reports the error.
    """
    entries, _ = _try_read(lambda: zipfile.ZipFile(archive_file).infolist())
    offsets = list(
        accumulate(
            (_ROW_OVERHEAD_BYTES + entry.file_size for entry in entries or ()),
            initial=0,
        )
    )
    boundaries = [0]
    for index, offset in enumerate(offsets[1:-1], 1):
        if offset - offsets[boundaries[-1]] >= share_bytes:
            boundaries.append(index)
    return [
        {"first": first, "last": last, "n_bytes": float(offsets[last] - offsets[first])}
        for first, last in pairwise([*boundaries, len(offsets) - 1])
    ]


def _validate_split(
    archive_file: BinaryIO, first: int = 0, last: int | None = None
) -> tuple[zipfile.ZipFile | None, list[dict]]:
    """Return the open archive and the members in an entry range, or None and the problem.

    All checksums are verified before any content is retained, so only one member is in memory at
    a time.
    """

    def validate_entries() -> tuple[zipfile.ZipFile, list[dict]]:
        archive = zipfile.ZipFile(archive_file)
        members = []
        for index, entry in enumerate(archive.infolist()[first:last], first):
            with archive.open(entry) as stream:
                digest, size = (
                    hashlib.file_digest(stream, "sha256").hexdigest(),
                    stream.tell(),
                )
            if archive.getinfo(name := entry.filename) is entry and not name.endswith(
                "/"
            ):
                members.append(
                    {"entry": index, "member": name, "size": size, "sha256": digest}
                )
        return archive, members

    result, problem = _try_read(validate_entries)
    return result or (None, [{"problem": problem}])


def _try_read(read: Callable[[], Any]) -> tuple[Any, str | None]:
    try:
        return read(), None
    except (MemoryError, StorageError):
        raise
    # The ZIP reader and each decompressor raise many unrelated exception types on corrupt data.
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"


def _with_content(
    archive: zipfile.ZipFile, member: dict, large: Folder, largest_cell: int
) -> dict:
    if member["size"] <= largest_cell:
        return member | {"content": archive.read(member["member"])}
    with archive.open(member["member"]) as stream, large.create(
        member["sha256"]
    ) as file:
        shutil.copyfileobj(stream, file)
    return member | {"stored_at": f"{large}/{member['sha256']}"}


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _flat_map_in_arrow(
    df: DataFrame, generate_rows: Callable, schema: str
) -> DataFrame:
    """Apply a row generator with `mapInArrow`, bounding batch size since `content` can be large."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in generate_rows(batches):
            buffer.append(row)
            n_bytes += _ROW_OVERHEAD_BYTES + len(row.get("content", ""))
            if n_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(generate_batches, schema)


def _field_names(schema: StructType) -> Fields:
    nested = {f.name: f.dataType for f in schema if isinstance(f.dataType, StructType)}
    return {name: _field_names(nested.get(name, StructType())) for name in schema.names}
