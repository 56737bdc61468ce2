"""Write web pages as indexed WARC files in ZIP packages, deduplicating payloads."""

import base64
import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from posixpath import basename
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.llm.tasks import chunk_slices, sanitize_text
from speakerlake.operators.joins import checkpoint_with_metrics, allow_skew_join
from speakerlake.scratch import scratch_table
from speakerlake.sources.files import require_empty_folder
from speakerlake.sources.storage import Folder

PAGE_ID_HEADER = "WARC-Page-ID"

# Names defined by the WARC 1.1 and WACZ 1.1 specifications.
_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_DESCRIPTION = "datapackage.json"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_GZIP_LEVEL = 1


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per `(page_id, url, html)` row to a new `folder`, one package per task.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the page with the lowest id is written as a response
    record and the others as revisit records. Duplicate rows are all written, a page with a null id
    is always a response, and a missing URL defaults to `urn:page:{id}`. Other columns are ignored,
    and empty input produces no packages.

    A retried task overwrites its own package. The package manifest is written last, to
    `packages.parquet`, and returned.
    """
    root = require_empty_folder(pages.sparkSession, folder)
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span] for batch in batches for span in chunk_slices(batch["payload"])
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        if first_row := next(rows, None):
            name = f"pages-{TaskContext.get().partitionId():07d}.wacz"
            with Folder(root).create(name) as file:
                n_records = _write_package(file, chain([first_row], rows), capture_time)
            yield pa.RecordBatch.from_pylist(
                [{"package": name, "n_records": n_records}]
            )

    records = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("identity", F.unhex(F.sha2("payload", 256)))
    joined = records.join(
        _find_revisits(records, min_revisit_bytes), ["page_id", "identity"], "left"
    )
    manifest = joined.mapInArrow(write_partition, "package string, n_records bigint")
    manifest.write.parquet(f"{root}/packages.parquet")
    return pages.sparkSession.read.schema(manifest.schema).parquet(
        f"{root}/packages.parquet"
    )


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's base32 SHA-1, as it appears after 'sha1:' in WARC headers."""

    def hex_to_base32(sha1: Column) -> Column:
        # Every ten hex digits map to eight base32 digits.
        groups = [
            F.lpad(F.conv(sha1.substr(pos, 10), 16, 32), 8, "0")
            for pos in range(1, 40, 10)
        ]
        alphabets = (
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )
        return F.translate(F.concat(*groups), *alphabets)

    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of an `original` page, using only ids and hashes.

    A small enough result gets a broadcast hint, which avoids shuffling the pages in the join.
    """
    eligible = records.where(f"page_id IS NOT NULL AND length(payload) >= {min_bytes}")
    eligible = scratch_table(eligible.select("page_id", "identity").distinct())
    originals = (
        eligible.groupBy("identity")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where("original < last")
    )
    revisits, metrics = checkpoint_with_metrics(
        eligible.join(allow_skew_join(originals.drop("last")), "identity").where(
            "page_id > original"
        )
    )
    return revisits.hint("broadcast" if metrics["small"] else "shuffle_hash")


def _write_package(
    file: BinaryIO, pages: Iterable[dict], capture_time: datetime
) -> int:
    """Stream records into an uncompressed ZIP member to allow range reads. Return their count."""
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    with zipfile.ZipFile(file, "w") as package:
        with package.open(zipfile.ZipInfo(_ARCHIVE), "w", force_zip64=True) as archive:
            for page in pages:
                entry, record = _record(page, date)
                entry |= {
                    "filename": basename(_ARCHIVE),
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(
                    f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
                )
                offset += archive.write(record)
                checksum.update(record)
        index = "".join(sorted(index_lines)).encode()
        package.writestr(zipfile.ZipInfo(_INDEX), index, zipfile.ZIP_DEFLATED)
        members = [
            (_ARCHIVE, checksum, offset),
            (_INDEX, hashlib.sha256(index), len(index)),
        ]
        resources = [
            {
                "name": basename(path),
                "path": path,
                "hash": f"sha256:{sha.hexdigest()}",
                "bytes": n,
            }
            for path, sha, n in members
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(zipfile.ZipInfo(_DESCRIPTION), json.dumps(descriptor))
    return len(index_lines)


def _record(page: dict, date: str) -> tuple[dict, bytes]:
    """Build a page's index entry and its WARC record, compressed as a gzip member."""
    page_id = page["page_id"]
    payload = page["payload"]
    is_revisit = page["original"] is not None
    url = quote(page["url"] or f"urn:page:{page_id}", safe=_URL_SAFE_CHARS)
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if is_revisit else payload)
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, page["identity"], date),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        PAGE_ID_HEADER: page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(
            page["original"], page["identity"], date
        )
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)
    mime = "warc/revisit" if is_revisit else "text/html"
    entry = {"url": url, "mime": mime, "status": 200, "digest": digest}
    return entry, zlib.compress(record, _GZIP_LEVEL, wbits=31)


def _make_record_id(page_id: int | None, payload_hash: bytes, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference a record in another package."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{payload_hash.hex()}').urn}>"


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (host labels reversed), so a site's pages sort together."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"
