"""Read WARC records from ZIP packages (WACZ layout) without extracting them.

A package contains WARC files under `archive/`, stored without ZIP compression, and CDXJ indexes
under `indexes/` that give each record's byte range. Reading has three steps, each returning a
DataFrame that can be filtered before the next: `list_members`, `read_index` and `read_records`.
Only the selected records' byte ranges are fetched, and large packages are split across tasks.

Corrupt data never fails the job. An unreadable package, index line or record produces a row with
the reason in its `error` column, and later steps pass that row through.
"""

import gzip
import io
import json
import posixpath
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speakerlake.llm.warc_records import parse_record, scan_record_offsets
from speakerlake.llm.zip_directory import (
    DEFLATED,
    STORED,
    read_data_offset,
    read_members,
)
from speakerlake.operators.joins import allow_skew_join
from speakerlake.scratch import scratch_table
from speakerlake.sources.files import read_folder
from speakerlake.sources.storage import Folder

# Target number of archive bytes to read per task.
RANGE_READ_BYTES = 8 << 20

_READ_AHEAD_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1 << 10
_CORRUPT_DATA_ERRORS = (
    ValueError,
    KeyError,
    TypeError,
    EOFError,
    OverflowError,
    zlib.error,
    gzip.BadGzipFile,
)

_COMMON_FIELDS = "folder string, package string, error string"
_MEMBER_SCHEMA = f"{_COMMON_FIELDS}, name string, kind string, method int, offset bigint, length bigint"
_INDEX_SCHEMA = (
    f"{_COMMON_FIELDS}, url string, timestamp string, mime string, digest string, "
    "archive string, offset bigint, length bigint"
)
_RECORD_SCHEMA = (
    f"{_COMMON_FIELDS}, offset bigint, record_type string, record_id string, refers_to string, "
    "url string, headers map<string, string>, http_status int, http_headers map<string, string>, "
    "payload binary"
)


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all packages under `folder`. See `read_index` and `read_records`."""
    return read_records(read_index(list_members(spark, folder)))


def list_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the members of each `.wacz` or `.zip` file under `folder`, with their byte ranges.

    `kind` is 'archive', 'index' or null.
    """

    def list_package_members(file: pa.NativeFile, _: Iterable[dict]) -> Iterator[dict]:
        try:
            yield from _read_zip_members(file)
        except _CORRUPT_DATA_ERRORS as exc:
            yield {"error": f"unreadable package: {exc}"}

    files = read_folder(spark, folder).where(F.col("path").rlike(r"(?i)\.(wacz|zip)$"))
    packages = files.selectExpr("folder", "path AS package", "string(NULL) AS error")
    return scratch_table(
        _map_per_package(packages, list_package_members, _MEMBER_SCHEMA)
    )


def read_index(members: DataFrame) -> DataFrame:
    """Return each index line's `archive`, and its record's `offset` and `length` in the package.

    A line references its archive by full path or path suffix; an ambiguous match is an error.
    Each archive that no line references is instead scanned sequentially by a single task. The scan
    yields byte ranges without metadata, reports one error per corrupt range and resumes after it.
    """

    def read_entries(file: pa.NativeFile, indexes: Iterable[dict]) -> Iterator[dict]:
        archives = _index_archives_by_suffix(_read_zip_members(file))
        for index in indexes:
            resolve = lru_cache(
                partial(_resolve_archive, index=index["name"], archives=archives)
            )
            try:
                for line in _read_member_lines(file, index):
                    if line.strip() and not line.startswith(b"!"):
                        yield _parse_index_entry(line, resolve)
            except _CORRUPT_DATA_ERRORS as exc:
                yield {"error": f"unreadable index {index['name']}: {exc}"}

    def scan_archives(file: pa.NativeFile, archives: Iterable[dict]) -> Iterator[dict]:
        return (entry for archive in archives for entry in _walk(file, archive))

    def rebalance(df: DataFrame) -> DataFrame:
        return df.repartition(max(1, min(_n_tasks(df), df.count())))

    indexes = members.where("kind = 'index' OR error IS NOT NULL")
    entries = scratch_table(
        _map_per_package(rebalance(indexes), read_entries, _INDEX_SCHEMA)
    )
    indexed = entries.selectExpr("folder", "package", "archive AS name").distinct()
    unindexed = members.where("kind = 'archive'").join(
        indexed, indexed.columns, "left_anti"
    )
    if (unindexed := scratch_table(unindexed)).isEmpty():
        return entries
    return entries.union(
        scratch_table(
            _map_per_package(rebalance(unindexed), scan_archives, _INDEX_SCHEMA)
        )
    )


def read_records(index: DataFrame, stretch_bytes: int = RANGE_READ_BYTES) -> DataFrame:
    """Range-read the record for each row of `index`, which may be filtered beforehand.

    Keys in `headers` and `http_headers` are lowercase. `payload` is the record block or, for an
    HTTP message, the de-chunked body with any content encoding left intact. Revisit records have
    a null payload; see `resolve_revisits`.
    """

    def fetch_records(file: pa.NativeFile, entries: Iterable[dict]) -> Iterator[dict]:
        # Coalesce nearby records into a single range request.
        for _, group in groupby(
            entries, lambda entry: entry["offset"] // _READ_AHEAD_BYTES
        ):
            ranges = [
                (entry["offset"], entry["offset"] + entry["length"]) for entry in group
            ]
            base = ranges[0][0]
            data = file.read_at(max(end for _, end in ranges) - base, base)
            for start, end in ranges:
                try:
                    yield {
                        "offset": start,
                        **parse_record(data[start - base : end - base]),
                    }
                except _CORRUPT_DATA_ERRORS as exc:
                    yield {"offset": start, "error": f"unreadable record: {exc}"}

    offset_bucket = F.expr(f"offset div {min(stretch_bytes, _READ_AHEAD_BYTES)}")
    sorted_ranges = (
        index.select("folder", "package", "error", "offset", "length")
        .repartition(_n_tasks(index, stretch_bytes), "package", offset_bucket)
        .sortWithinPartitions("folder", "package", "offset")
    )
    return _map_per_package(sorted_ranges, fetch_records, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the record a revisit refers to, or null.

    Revisits are matched by record id first. If `records` has a `headers` column, unmatched revisits
    fall back to the original's target URI and date, and then to the payload digest.

    Only revisits are joined to the originals, and skew joins split frequently revisited records
    across tasks. `records` is scanned several times, so materialize it first and drop the payloads
    unless they are needed.
    """
    records = records.drop("original")
    non_revisits = records.where("record_type IS DISTINCT FROM 'revisit'")
    revisits = records.where("record_type = 'revisit'").withColumn(
        "original", F.lit(None)
    )
    for original_key, revisit_key in _revisit_join_keys(
        has_headers="headers" in records.columns
    ):
        by_key = non_revisits.where(original_key.isNotNull()).groupBy(
            original_key.alias("_key")
        )
        originals = allow_skew_join(
            by_key.agg(F.min(F.struct(*columns)).alias("_found"))
        )
        # Salt null keys to avoid skew. Headers never contain CRLF, so salted keys cannot match.
        join_key = F.coalesce(revisit_key, F.concat(F.lit("\r\n"), "record_id"))
        joined = revisits.join(originals, join_key == F.col("_key"), "left")
        revisits = joined.withColumn("original", F.coalesce("original", "_found"))
        revisits = revisits.drop("_key", "_found")
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def _revisit_join_keys(has_headers: bool) -> Iterator[tuple[Column, Column]]:
    """Yield `(original_key, revisit_key)` join key pairs, most specific first."""

    def header_key(*names: str) -> Column:
        values = (f"trim(BOTH '<>' FROM headers['warc-{name}'])" for name in names)
        return F.expr(" || ' ' || ".join(values))

    yield F.col("record_id"), F.col("refers_to")
    if has_headers:
        # Exclude request records, which share their response's target URI and date.
        has_payload = F.col("record_type").isin("response", "resource")
        capture_key = header_key("refers-to-target-uri", "refers-to-date")
        yield F.when(has_payload, header_key("target-uri", "date")), capture_key
        yield F.when(has_payload, header_key("payload-digest")), header_key(
            "payload-digest"
        )


def _read_zip_members(file: pa.NativeFile) -> list[dict]:
    def infer_kind(name: str) -> str | None:
        name = name.removesuffix(".gz")
        if name.endswith((".cdx", ".cdxj")):
            return "index"
        return "archive" if name.endswith(".warc") else None

    rows = []
    for member in read_members(file):
        offset = read_data_offset(file, member)
        if member.encrypted or offset + member.stored_size > file.size():
            raise ValueError(f"{member.name} is encrypted or cut off")
        location = {
            "method": member.method,
            "offset": offset,
            "length": member.stored_size,
        }
        rows.append({"name": member.name, "kind": infer_kind(member.name), **location})
    return rows


def _walk(file: pa.NativeFile, archive: dict) -> Iterator[dict]:
    name = archive["name"]
    start = archive["offset"]
    size = archive["length"]
    buffered = io.BufferedReader(file, _READ_AHEAD_BYTES)
    ranges = scan_record_offsets(buffered, start, start + size)
    if archive["method"] != STORED:
        ranges = [(start, size, "it is compressed, so it cannot be read by range")]
    try:
        for offset, length, reason in ranges:
            error = (
                reason
                and f"unreadable archive {name}: {length} bytes at {offset}: {reason}"
            )
            yield {"archive": name, "offset": offset, "length": length, "error": error}
    finally:
        buffered.detach()


def _index_archives_by_suffix(members: list[dict]) -> dict[str, list[dict]]:
    """Group archives by every path suffix, including the full path with a leading slash."""
    archives = defaultdict(list)
    for member in members:
        if member["kind"] == "archive":
            parts = ["", *member["name"].split("/")]
            for start in range(len(parts)):
                archives["/".join(parts[start:])].append(member)
    return archives


def _resolve_archive(
    filename: str, index: str, archives: dict[str, list[dict]]
) -> dict:
    """Find an archive by standard WACZ path, then root-relative path, then suffix or basename."""
    standard_path = posixpath.join("/", index, "../../archive", filename)
    for path in map(
        posixpath.normpath, (standard_path, posixpath.join("/", filename), filename)
    ):
        if matches := archives.get(path):
            break
    else:
        matches = archives.get(posixpath.basename(filename), [])
    if len(matches) != 1:
        raise ValueError(f"{len(matches)} archives are named {filename}")
    return matches[0]


def _parse_index_entry(line: bytes, find_archive: Callable[[str], dict]) -> dict:
    archive = {"name": None}
    try:
        _, timestamp, json_block = line.decode().split(" ", 2)
        entry = json.loads(json_block)
        archive = find_archive(entry["filename"])
        offset = int(entry["offset"])
        length = int(entry["length"])
        if archive["method"] != STORED:
            raise ValueError(
                f"{archive['name']} is compressed, so it cannot be read by range"
            )
        if not 0 <= offset < offset + length <= archive["length"]:
            raise ValueError(f"the record lies outside {archive['name']}")
        metadata = {
            key: str(entry[key]).encode()
            for key in entry.keys() & {"url", "mime", "digest"}
        }
    except _CORRUPT_DATA_ERRORS as exc:
        return {"archive": archive["name"], "error": f"unusable index line: {exc}"}
    location = {
        "archive": archive["name"],
        "offset": archive["offset"] + offset,
        "length": length,
    }
    return {**metadata, **location, "timestamp": timestamp}


class _MemberStream(io.RawIOBase):
    """Stream that incrementally reads a stored or deflated ZIP member, decompressing as needed."""

    def __init__(self, file: pa.NativeFile, member: dict):
        if member["method"] not in (STORED, DEFLATED):
            raise ValueError(f"unknown compression method {member['method']}")
        self._source = file.get_stream(member["offset"], member["length"])
        self._inflater = (
            zlib.decompressobj(wbits=-15) if member["method"] == DEFLATED else None
        )

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = (
            self._inflate(len(buffer))
            if self._inflater
            else self._source.read(len(buffer))
        )
        buffer[: len(data)] = data
        return len(data)

    def _inflate(self, max_bytes: int) -> bytes:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                _READ_AHEAD_BYTES
            )
            if data := self._inflater.decompress(compressed, max_bytes):
                return data
            if not compressed and not self._inflater.eof:
                raise EOFError("it is cut off")
        return b""


def _read_member_lines(file: pa.NativeFile, member: dict) -> Iterable[bytes]:
    stream = io.BufferedReader(_MemberStream(file, member), _READ_AHEAD_BYTES)
    return gzip.open(stream) if member["name"].endswith(".gz") else stream


def _n_tasks(ranges: DataFrame, bytes_per_task: int = RANGE_READ_BYTES) -> int:
    n_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    return max(
        ranges.sparkSession.sparkContext.defaultParallelism, n_bytes // bytes_per_task
    )


def _map_per_package(
    df: DataFrame,
    read_fn: Callable[[pa.NativeFile, Iterable[dict]], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `read_fn` to consecutive rows of a package, opened once. Error rows pass through."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        group_key = itemgetter("folder", "package", "error")
        for (folder, package, error), group in groupby(input_rows, group_key):
            common_fields = {"folder": folder, "package": package, "error": error}
            if error:
                yield from (common_fields for _ in group)
            else:
                with Folder(folder).open(package) as file:
                    yield from (
                        common_fields | result for result in read_fn(file, group)
                    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in read_rows(batches):
            buffer.append(row)
            n_bytes += _ROW_OVERHEAD_BYTES + len(row.get("payload") or b"")
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(process_partition, schema_ddl)
