"""Tests for archives too large for one task, using synthetic archives, some deliberately corrupt."""

import zipfile

import pytest
from pyspark.sql import functions as F

from speakerlake.operators.archives import expand_archives
from speakerlake.session import local_table
from speakerlake.sources.files import read_folder
from tests.by_hand import sha256
from tests.compare import assert_rows_equal
from tests.made_up import packed

MEMBERS = [
    *(("twice", b"early"), ("folder/", b""), ("empty", b""), ("large", b"x" * 9000)),
    *((f"folder/{n}.json", f"<member {n}>".encode()) for n in range(60)),
    ("twice", b"late"),
]
UNCOMPRESSED_ZIP = packed(*MEMBERS, method=zipfile.ZIP_STORED)
ARCHIVES = {
    "sound.zip": packed(*MEMBERS),
    "no members.zip": packed(),
    "two bad checksums.zip": UNCOMPRESSED_ZIP.replace(b" 9>", b" 8>").replace(
        b" 58>", b" 85>"
    ),
    "cut off.zip": UNCOMPRESSED_ZIP[:-30],
    "empty.zip": b"",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives")
    (folder / "packed").mkdir()
    for name, content in ARCHIVES.items():
        (folder / "packed" / name).write_bytes(content)
    return folder


@pytest.fixture(scope="module")
def in_shares(spark, folder) -> list:
    archives_df = read_folder(spark, f"{folder}/packed")
    expanded_df = expand_archives(
        archives_df, f"{folder}/large", largest_cell=100, share_bytes=4000
    )
    return expanded_df.withColumn("task", F.spark_partition_id()).collect()


def test_single_archive_is_extracted_by_multiple_tasks(spark, in_shares, folder):
    members = [row for row in in_shares if row.member is not None]
    files = {name: content for name, content in MEMBERS if name != "folder/"}
    expected_rows = [
        ("sound.zip", name, len(content), sha256(content))
        for name, content in files.items()
    ]
    assert_rows_equal([row[:4] for row in members], expected_rows)
    assert all(
        row.content == files[row.member] for row in members if row.member != "large"
    )
    assert (folder / "large" / sha256(files["large"])).read_bytes() == files["large"]
    assert len({row.task for row in members}) >= min(
        spark.sparkContext.defaultParallelism, 3
    )


def test_corruption_in_any_split_rejects_whole_archive(in_shares):
    rejected_rows = [row for row in in_shares if row.archive_path != "sound.zip"]
    errors = {row.archive_path: row.problem for row in rejected_rows}
    assert len(rejected_rows) == 3 and all(errors.values())
    assert "folder/9.json" in errors["two bad checksums.zip"]


def test_split_extraction_matches_binary_column_extraction(spark, in_shares, folder):
    archives_df = local_table(spark, ARCHIVES.items(), "path string, content binary")
    expanded_df = expand_archives(archives_df, f"{folder}/large", largest_cell=100)
    assert_rows_equal(expanded_df, [row[:-1] for row in in_shares])


def test_small_splits_are_grouped_into_few_partitions(spark, tmp_path):
    members = [(f"{n}.json", f"<member {n}>".encode()) for n in range(300)]
    (tmp_path / "packed").mkdir()
    (tmp_path / "packed" / "many.zip").write_bytes(packed(*members))
    archives_df = read_folder(spark, f"{tmp_path}/packed")
    expanded_df = expand_archives(archives_df, f"{tmp_path}/large", share_bytes=1000)
    assert (
        expanded_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    )
    assert_rows_equal(expanded_df.select("member", "content"), members)
