import base64
import gzip
import hashlib
import io
import json
import random
import zipfile

import pyarrow as pa
import pytest

from speakerlake.llm import queries, warc_reader, warc_writer
from speakerlake.llm.warc_records import parse_record, scan_record_offsets
from speakerlake.llm.zip_directory import read_data_offset, read_members
from speakerlake.operators.joins import BROADCAST_LIMIT_CONF
from tests.compare import assert_rows_equal
from tests.llm import by_hand

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(
    url: str, body: bytes, kind: str = "resource", **headers: str
) -> bytes:
    head = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Target-URI:\r\n {url}\r\n"
    head += "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    return f"{head}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def make_index_line(filename: str, offset: int, length: int, url: str = "u") -> bytes:
    entry = {
        "url": url,
        "filename": filename,
        "offset": str(offset),
        "length": str(length),
    }
    return f"key 20240101000000 {json.dumps(entry)}\n".encode()


def test_pages_round_trip_with_payloads(spark, corpus):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        by_hand.read_rows(corpus, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = "revisit" if payload in first_id_by_payload else "response"
        expected.append(
            (
                page["page_id"],
                len(payload),
                digest,
                kind,
                first_id_by_payload.get(payload),
                None,
            )
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
    assert_rows_equal(queries.archive_pages(spark, corpus).drop("url"), expected)


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_directory_reader_matches_zipfile(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    contents = {
        "empty": b"",
        "archive/é.warc": b"abc" * 50,
        "small": b"x",
        "last": b"z" * 99,
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = (
            b"PK\x05\x06 in a comment must not be taken for the end record"
        )
        for name, content in contents.items():
            package.writestr(name, content)
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == zip64
    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        actual = {
            m.name: file.read_at(m.size, read_data_offset(file, m))
            for m in read_members(file)
        }
    assert actual == contents


def test_packages_are_interoperable_and_deduplicate_hot_payload(
    spark, tmp_path, configure
):
    configure({BROADCAST_LIMIT_CONF: "0"})
    rows = [
        (n, f"http://example.com/{n}", "hot page" if n % 3 else f"{n % 2}")
        for n in range(60)
    ]
    rows += [
        rows[1],
        rows[2],
        (None, None, "hot page"),
        (99, None, "é long page " * 1_000_000),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS identity"
    )
    packages = warc_writer.write_packages(
        pages, str(tmp_path), min_revisit_bytes=2
    ).collect()
    assert sum(package.n_records for package in packages) == len(rows)

    warc_bytes = b""
    for package in packages:
        with zipfile.ZipFile(tmp_path / package.package) as zip_file:
            assert zip_file.testzip() is None
            warc_bytes += gzip.decompress(zip_file.read("archive/data.warc.gz"))
    assert warc_bytes.count(b"hot page") == 3

    records = warc_reader.read_packages(spark, str(tmp_path))
    resolved = warc_reader.resolve_revisits(records, "payload").selectExpr(
        "bigint(headers['warc-page-id'])", "string(coalesce(payload, original.payload))"
    )
    assert_rows_equal(resolved, [(page_id, html) for page_id, _, html in rows])
    assert records.where("record_type = 'revisit'").count() == 40
    responses = records.selectExpr(
        "http_status", "http_headers['content-type']"
    ).distinct()
    assert_rows_equal(responses, [(200, "text/html; charset=utf-8")])
    with pytest.raises(FileExistsError):
        warc_writer.write_packages(pages, str(tmp_path))


def test_reads_external_packages_by_range_and_reports_corruption_as_rows(
    spark, tmp_path
):
    # Synthetic packages with intentional corruption.
    plain = make_warc_record("a", b"first")
    gzipped = gzip.compress(make_warc_record("b", b"second"))
    with zipfile.ZipFile(tmp_path / "good.wacz", "w") as package:
        package.writestr("archive/plain.warc", plain)
        package.writestr("archive/packed.warc.gz", b"garbage!" + gzipped)
        package.writestr("archive/squeezed.warc", plain, zipfile.ZIP_DEFLATED)
        package.writestr(
            "indexes/a.cdx", b"!meta\n" + make_index_line("plain.warc", 0, len(plain))
        )
        lines = [
            make_index_line("packed.warc.gz", 8, len(gzipped), url="wanted"),
            make_index_line("packed.warc.gz", 0, 8),
            make_index_line("packed.warc.gz", 8, 10**6),
            make_index_line("squeezed.warc", 0, 5),
            b"no entry\n",
        ]
        blocks = b"".join(map(gzip.compress, lines))
        package.writestr("indexes/b.cdx.gz", blocks, zipfile.ZIP_DEFLATED)
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "good.wacz").read_bytes()[:-9])
    (tmp_path / "empty.zip").touch()
    with zipfile.ZipFile(tmp_path / "unindexed.wacz", "w") as package:
        package.writestr("archive/plain.warc", plain)

    index = warc_reader.read_index(warc_reader.list_members(spark, str(tmp_path)))
    records = warc_reader.read_records(index, stretch_bytes=64)
    assert_rows_equal(
        records.selectExpr("package", "url", "string(payload)", "split(error, ':')[0]"),
        [
            ("good.wacz", "a", "first", None),
            ("good.wacz", "b", "second", None),
            ("good.wacz", None, None, "unreadable record"),
            *3 * [("good.wacz", None, None, "unusable index line")],
            ("cut.wacz", None, None, "unreadable package"),
            ("empty.zip", None, None, "unreadable package"),
            ("unindexed.wacz", "a", "first", None),
        ],
    )
    assert_rows_equal(
        warc_reader.read_records(index.where("url = 'wanted'")).select("url"), [("b",)]
    )


def test_unindexed_archives_are_scanned_sequentially(spark, tmp_path):
    # Synthetic package with three intentionally corrupt or unsupported archives.
    bodies = [
        b"",
        b"\r\n\r\nWARC/1.0\r\n",
        random.Random(0).randbytes(3 << 20),
        b"\0" * 10**6,
    ]
    records = [make_warc_record(str(n), body) for n, body in enumerate(bodies)]
    with zipfile.ZipFile(tmp_path / "crawl.zip", "w") as package:
        package.writestr("cut.warc", b"".join(records[:2])[:-9])
        package.writestr("plain.warc", b"".join(records))
        package.writestr("packed.warc.gz", b"".join(map(gzip.compress, records)))
        package.writestr("solid.warc.gz", gzip.compress(b"".join(records)))
        package.writestr("squeezed.warc", records[0], zipfile.ZIP_DEFLATED)
        package.writestr("empty.warc", b"")
    valid_rows = [
        (str(n), hashlib.sha1(body).hexdigest(), None) for n, body in enumerate(bodies)
    ]
    errors = [
        f"unreadable archive {n}"
        for n in ("cut.warc", "solid.warc.gz", "squeezed.warc")
    ]
    actual = warc_reader.read_packages(spark, str(tmp_path))
    assert_rows_equal(
        actual.selectExpr("url", "sha1(payload)", "split(error, ':')[0]"),
        [
            valid_rows[0],
            *valid_rows,
            *valid_rows,
            *((None, None, error) for error in errors),
        ],
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_scan_handles_any_header_length_and_recovers_from_corruption(pack):
    # Synthetic records; every other one is intentionally corrupt.
    base_record = make_warc_record("u", random.Random(0).randbytes(100_000))
    valid_records = [
        pack(make_warc_record("a", b"x", note="n" * size))
        for size in (8179, 8180, 8181, 3 << 20, 0, 1)
    ]
    corrupt_records = [
        b"garbage \x1f\x8b\x08 WARC/1.0\r\n",
        pack(base_record)[:-5000],
        pack(base_record.replace(b"Length: 100000", b"Length: 99")),
        pack(base_record.replace(b"Content-Length", b"Content-Width")),
        b"\0" * 65_530,
        pack(base_record)[:30],
    ]
    records = [
        record for pair in zip(valid_records, corrupt_records) for record in pair
    ]
    content = b"".join(records)
    spans = scan_record_offsets(io.BytesIO(content + valid_records[0]), 0, len(content))
    actual = [
        (content[offset : offset + length], error is None)
        for offset, length, error in spans
    ]
    assert actual == [(record, record in valid_records) for record in records]
    assert len(parse_record(valid_records[3])["headers"]["warc-note"]) == 3 << 20


def test_reads_each_archive_once_regardless_of_index_paths_or_missing_entries(
    spark, tmp_path
):
    names = [
        "d1/data",
        "d2/data",
        "d1/twin",
        "d2/twin",
        "left-out",
        "p/archive/x",
        "q/archive/x",
    ]
    records = {name: make_warc_record(name, b"body") for name in names}
    indexed_paths = {
        "d1/data": "d1/data.warc",
        "d2/data": "./d2/data.warc",
        "d1/twin": "twin.warc",
    }
    with zipfile.ZipFile(tmp_path / "crawl.wacz", "w") as package:
        for name, content in records.items():
            package.writestr(f"{name}.warc", content)
        lines = (
            make_index_line(path, 0, len(records[name]))
            for name, path in indexed_paths.items()
        )
        package.writestr("indexes/a.cdx", b"".join(lines))
        package.writestr(
            "q/indexes/a.cdx", make_index_line("x.warc", 0, len(records["q/archive/x"]))
        )
    actual = warc_reader.read_packages(spark, str(tmp_path)).select("url", "error")
    ambiguous_row = None, "unusable index line: 2 archives are named twin.warc"
    assert_rows_equal(actual, [*((name, None) for name in names), ambiguous_row])


def test_resolves_revisits_by_record_id_capture_or_digest(spark, tmp_path):
    capture = {"refers_to_target_uri": "<page>", "refers_to_date": "2020"}
    revisits = {
        "first": {"refers_to": "<1>", **capture},
        "second": {"refers_to": "<lost>", "payload_digest": "sha1:A", **capture},
        "third": {"payload_digest": "sha1:C", **capture, "refers_to_date": "1999"},
        None: {"payload_digest": "sha1:unknown"},
    }
    records = [
        make_warc_record(
            "page", b"first", record_id="<1>", date="2019", payload_digest="sha1:A"
        ),
        make_warc_record("page", b"a request", "request", date="2020"),
        make_warc_record("page", b"second", date="2020"),
        make_warc_record("other", b"third", payload_digest="sha1:C"),
        *(
            make_warc_record(str(name), b"", "revisit", **headers)
            for name, headers in revisits.items()
        ),
    ]
    with zipfile.ZipFile(tmp_path / "crawl.wacz", "w") as package:
        package.writestr("data.warc", b"".join(records))
    records_df = warc_reader.read_packages(spark, str(tmp_path))
    resolved = warc_reader.resolve_revisits(records_df, "payload")
    actual = resolved.where("record_type = 'revisit'").selectExpr(
        "url", "string(original.payload)"
    )
    assert_rows_equal(actual, [(str(name), name) for name in revisits])


@pytest.mark.parametrize(
    "body, payload",
    [
        (b"2\r\nab\r\nA;note=1\r\n0\r\n3456789\r\n0\r\n\r\n", b"ab0\r\n3456789"),
        (b"joined already", b"joined already"),
        (b"face\r\nis a word", b"face\r\nis a word"),
    ],
)
def test_decodes_chunked_transfer_encoding(body, payload):
    block = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: Chunked\r\n\r\n" + body
    raw = make_warc_record("a", block).replace(
        b"resource", b"response\r\nContent-Type: application/http"
    )
    parsed = parse_record(raw)
    assert (parsed["http_status"], parsed["payload"]) == (404, payload)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc_writer.write_packages(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert warc_reader.read_packages(spark, str(tmp_path)).isEmpty()
