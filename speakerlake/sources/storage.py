"""Task-side access to shared storage through Arrow file systems.

Errors fall into two categories. Some paths can never be read or written, regardless of storage
health; these are data errors, which callers may record in a row. All others are storage errors:
the request is retried, and a `StorageError` is raised if it keeps failing.
"""

import errno
import hashlib
import io
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from itertools import batched
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from speakerlake.sources.retries import RetryPolicy

# Sentinel folder URI indicating that paths are full URIs.
NO_ROOT = ""

# Per-file errors that a retry cannot fix. The file is treated as missing.
NON_RETRYABLE_ERRORS = (FileNotFoundError, PermissionError, NotADirectoryError)

MAX_NAME_BYTES = 255
ENTRIES_PER_BATCH = 10_000
READ_AHEAD_BYTES = 1 << 20

# URI schemes that tasks can open, mapped to their Arrow file system classes.
FILE_SYSTEMS = {
    "file": "LocalFileSystem",
    "hdfs": "HadoopFileSystem",
    "s3": "S3FileSystem",
    "s3a": "S3FileSystem",
    "s3n": "S3FileSystem",
    "gs": "GcsFileSystem",
    "abfs": "AzureFileSystem",
    "abfss": "AzureFileSystem",
}

_URI_PATTERN = re.compile(
    r"(?P<scheme>[^:/]+):(?://(?P<host>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Object stores have no real directories, and an upload becomes visible only once it is complete.
_OBJECT_STORES = ("s3", "gcs", "abfs")
_MAX_CONCURRENT_REQUESTS = 16
_INVALID_PATH_ERRNOS = {
    *(errno.ENAMETOOLONG, errno.ELOOP, errno.EILSEQ),
    *(errno.ENOTDIR, errno.EISDIR, errno.EEXIST, errno.ENOTEMPTY),
}
_FORBIDDEN_PATH_ERRNOS = {errno.EACCES, errno.EPERM, errno.EROFS, errno.ENOENT}


class Folder:
    """A folder on shared storage, identified by a URI or `NO_ROOT`.

    `options` are passed to the Arrow file system for the URI's scheme, such as `access_key` or
    `endpoint_override` for S3. The `file_system` option overrides the file system class. Options
    apply only to this instance; if none are given, each machine uses its own credentials.
    """

    def __init__(
        self,
        uri: str,
        options: Mapping[str, Any] | None = None,
        retry_policy: RetryPolicy = RetryPolicy(),
    ):
        self.uri = uri
        self._options = dict(options or {})
        self._patience = retry_policy
        self._opened: dict[str, tuple[fs.FileSystem, str]] = {}
        self._made: set[str] = set()

    def __getstate__(self) -> dict:
        """Omit the connection and directory caches when serializing the folder for a task."""
        return vars(self) | {"_opened": {}, "_made": set()}

    def __str__(self) -> str:
        return self.uri

    @property
    def is_mounted(self) -> bool:
        return self.uri.startswith("file:")

    def children(self, path: str) -> Iterator[tuple[str, fs.FileInfo]]:
        system, location = self._find(path)
        for info in _entries(system, location):
            yield posixpath.join(path, info.base_name), info

    def for_each(self, operation: Callable, *iterables: Iterable) -> list:
        """Map `operation` over the iterables, running requests concurrently on remote storage."""
        if self.is_mounted:
            return list(map(operation, *iterables))
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            return list(pool.map(operation, *iterables))

    def file_info(self, path: str) -> fs.FileInfo | None:
        """Return a file's metadata, or None if the path is invalid or is not a file."""
        info = self._info(path)
        return info if info and info.is_file else None

    def has(self, path: str) -> bool:
        return self.file_info(path) is not None

    def has_folder(self, path: str = "") -> bool:
        """Return whether a folder exists. Raises if the file system rejects the options."""
        self._find(path)
        info = self._info(path)
        return info is not None and info.type == fs.FileType.Directory

    def open(self, path: str) -> pa.NativeFile:
        system, location = self._find(path)
        return self._ask(system.open_input_file, location)

    def open_buffered(self, path: str) -> BinaryIO:
        """Open a buffered reader for many small reads. Reads fail only with `StorageError`."""
        return io.BufferedReader(
            _RetryingReader(self.open(path), self._patience), READ_AHEAD_BYTES
        )

    def read(self, path: str) -> bytes:
        return self._ask(_read_bytes, *self._find(path))

    def try_to_read(self, path: str) -> bytes | None:
        with suppress(*NON_RETRYABLE_ERRORS):
            return self.read(path)

    def write(self, path: str, content: bytes | pa.Buffer) -> None:
        """Write a file atomically."""
        with self._draft(path) as (system, staging_path):
            self._change(_write_bytes, system, staging_path, content)

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Open an output stream for an atomic write. A mid-stream error fails the task."""
        with self._draft(path) as (system, staging_path):
            with self._change(system.open_output_stream, staging_path, None) as file:
                yield file

    @contextmanager
    def staged(self, path: str, content: bytes | pa.Buffer) -> Iterator[None]:
        """Write a hidden staging file and rename it to `path` if the block exits without error."""
        with self._draft(path, always_hidden=True) as (system, staging_path):
            self._change(_write_bytes, system, staging_path, content)
            yield

    @contextmanager
    def _draft(
        self, path: str, always_hidden: bool = False
    ) -> Iterator[tuple[fs.FileSystem, str]]:
        system, target = self._find(sanitize_path(path) if self.uri else path)
        parent = posixpath.dirname(target)
        if system.type_name not in _OBJECT_STORES:
            self._make(system, parent)
        elif not always_hidden:
            yield system, target
            return
        staging_path = f"{parent}/.{uuid.uuid4().hex}.part"
        try:
            yield system, staging_path
            self._change(_rename_idempotent, system, staging_path, target)
        except BaseException:
            with suppress(OSError):
                system.delete_file(staging_path)
            raise

    def _make(self, system: fs.FileSystem, folder: str) -> None:
        # Failure to create the root folder is not caused by a row's path, so it is always retryable.
        if self.uri and not self._made:
            self._patience.attempt(system.create_dir, self._find("")[1])
        if folder not in self._made:
            self._change(system.create_dir, folder)
            self._made.add(folder)

    def _info(self, path: str) -> fs.FileInfo | None:
        with suppress(OSError, ValueError):
            system, location = self._find(path)
            return self._ask(system.get_file_info, location)

    def _ask(self, request: Callable, *args: Any) -> Any:
        def is_non_retryable(error: OSError) -> bool:
            return (
                isinstance(error, NON_RETRYABLE_ERRORS)
                or error.errno in _INVALID_PATH_ERRNOS
            )

        return self._patience.attempt(request, *args, is_final=is_non_retryable)

    def _change(self, request: Callable, *args: Any) -> Any:
        """Run a write request with retries.

        Access errors are non-retryable only under `NO_ROOT`: a job must have write access to its
        own folder, but not to every URI that a row may contain.
        """
        non_retryable = (
            _INVALID_PATH_ERRNOS
            if self.uri
            else _INVALID_PATH_ERRNOS | _FORBIDDEN_PATH_ERRNOS
        )
        return self._patience.attempt(
            request, *args, is_final=lambda e: e.errno in non_retryable
        )

    def _find(self, path: str) -> tuple[fs.FileSystem, str]:
        root = self.uri
        if root == NO_ROOT:
            scheme, host, path = _split_uri(path)
            root = f"{scheme}://{host}/"
            path = posixpath.normpath(path).lstrip("/")
        if root not in self._opened:
            self._opened[root] = self._patience.attempt(
                _resolve_file_system, root, self._options
            )
        system, prefix = self._opened[root]
        return system, f"{prefix.rstrip('/')}/{path}"


def write_to_folders(
    destinations: Sequence[tuple[Folder, str]], content: bytes | pa.Buffer
) -> None:
    """Write the same file to several folders, staging every copy before committing any.

    The first destination is committed first, so if its path is invalid, no copy is committed.
    """
    if len(destinations) == 1:
        ((folder, path),) = destinations
        folder.write(path, content)
        return
    with ExitStack() as stack:
        for folder, path in reversed(destinations):
            stack.enter_context(folder.staged(path, content))


def sanitize_path(path: str) -> str:
    """Sanitize a path from the input data for use under an output folder.

    Segments that allow path traversal or are invalid file names are replaced with their digest.
    """

    def sanitize_segment(segment: str) -> str:
        encoded = segment.encode()
        is_invalid = (
            segment in (".", "..") or "\0" in segment or len(encoded) > MAX_NAME_BYTES
        )
        return hashlib.sha256(encoded).hexdigest() if is_invalid else segment

    return "/".join(sanitize_segment(segment) for segment in path.split("/") if segment)


def get_uri_scheme(location: str) -> str | None:
    return parts["scheme"] if (parts := _URI_PATTERN.fullmatch(location)) else None


def mtime_microseconds(info: fs.FileInfo) -> int | None:
    """Return a file's modification time in microseconds, or None if it is unknown."""
    return None if info.mtime_ns is None else info.mtime_ns // 1000


class _RetryingReader(io.RawIOBase):
    """A reader that uses positional reads so that failed requests can be retried safely."""

    def __init__(self, file: pa.NativeFile, retry_policy: RetryPolicy):
        self._file, self._patience = file, retry_policy
        self._at = 0
        self._size = retry_policy.attempt(file.size)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = os.SEEK_SET) -> int:
        origin = {os.SEEK_SET: 0, os.SEEK_CUR: self._at, os.SEEK_END: self._size}[
            whence
        ]
        self._at = max(0, origin + offset)
        return self._at

    def readinto(self, buffer: memoryview) -> int:
        if self._at >= self._size:
            return 0
        data = self._patience.attempt(self._file.read_at, len(buffer), self._at)
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


def _resolve_file_system(
    uri: str, options: Mapping[str, Any]
) -> tuple[fs.FileSystem, str]:
    """Return the file system for a folder URI and the folder's path within it."""
    scheme, host, folder = _split_uri(uri)
    if not options:
        arrow_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(folder)}"
        return fs.FileSystem.from_uri(arrow_uri)
    kwargs = dict(options)
    fs_class = kwargs.pop("file_system", None) or getattr(fs, FILE_SYSTEMS[scheme])
    bucket = "" if scheme in ("file", "hdfs") else host.partition("@")[0]
    return fs_class(**kwargs), bucket + folder


def _read_bytes(system: fs.FileSystem, location: str) -> bytes:
    with system.open_input_file(location) as file:
        return file.read()


def _write_bytes(
    system: fs.FileSystem, location: str, content: bytes | pa.Buffer
) -> None:
    with system.open_output_stream(location, None) as file:
        file.write(content)


def _rename_idempotent(system: fs.FileSystem, draft: str, target: str) -> None:
    """Rename a file, tolerating an earlier attempt that succeeded but whose response was lost."""
    try:
        system.move(draft, target)
    except FileNotFoundError:
        if (
            system.get_file_info(draft).is_file
            or not system.get_file_info(target).is_file
        ):
            raise


def _entries(system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """List a folder, in batches if it is local. Arrow can only list other storage all at once."""
    if system.type_name != "local":
        yield from system.get_file_info(fs.FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        for batch in batched(entries, ENTRIES_PER_BATCH):
            yield from system.get_file_info([entry.path for entry in batch])


def _split_uri(uri: str) -> tuple[str, str, str]:
    if not (parts := _URI_PATTERN.fullmatch(uri)):
        raise ValueError(f"{uri!r} is not a URI.")
    return parts["scheme"], parts["host"] or "", parts["path"]
