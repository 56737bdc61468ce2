"""Tests for batch and streaming directory listing, and for the media catalog."""

import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, In, StringStartsWith

from speakerlake.plans.annotate import annotate_sessions
from speakerlake.plans.prepare import store_clip_chunks
from speakerlake.queries import load_specification, streams
from speakerlake.session import local_table
from speakerlake.sources import folder_source
from speakerlake.sources.archive import Archive
from speakerlake.sources.catalog import MediaCatalog
from speakerlake.sources.datasets import read_chunks, read_dataset
from speakerlake.sources.folder_source import FolderReader, scan_folder
from speakerlake.sources.outputs import OutputTable
from speakerlake.sources.storage import Folder
from speakerlake.streaming.catalog import catalog_archive, catalog_media
from speakerlake.streaming.clips import ingest_clips
from speakerlake.streaming.runner import Pace, stream_archive_table
from tests.compare import (
    assert_rows_equal,
    explain_plan,
    collect_sorted_rows,
    scan_metric,
)
from tests.made_up import make_recording
from tests.odd_archive import DEBATE_TRANSCRIPT

STREAM_CONFIG = Pace(partitions=2)
TREE_PATHS = [
    "top",
    "a/.hidden",
    "a/b/_x",
    "a/b/c/d/deep",
    "a/bc/y",
    "a/other/z",
    "ab/w",
    "é [1]/%20",
]


def write_file_tree(folder: Path, files: dict[str, bytes]) -> None:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)


def list_paths_by_task(reader: FolderReader) -> list[list[str]]:
    tasks = map(reader.read, reader.partitions())
    return [
        [path for batch in task for path in batch["path"].to_pylist()] for task in tasks
    ]


def make_paths_df(spark, *paths: str | None):
    return local_table(spark, [(path,) for path in paths], "wanted string")


@pytest.mark.parametrize(
    "filters, found, listed",
    [
        (
            [StringStartsWith(("path",), "a/b/")],
            TREE_PATHS[2:4],
            {"a/b", "a/b/c", "a/b/c/d"},
        ),
        ([StringStartsWith(("path",), "a/bc")], ["a/bc/y"], {"a", "a/bc"}),
        (
            [In(("path",), ("ab/w", "top", "no/such", None))],
            ["top", "ab/w"],
            {"", "ab"},
        ),
        ([StringStartsWith(("path",), "a/"), EqualTo(("path",), "ab/w")], [], set()),
        ([StringStartsWith(("path",), "a/../")], [], set()),
    ],
)
def test_pushed_filters_prune_directories(
    tmp_path, monkeypatch, filters, found, listed
):
    write_file_tree(tmp_path, dict.fromkeys(TREE_PATHS, b""))
    visited, children = set(), Folder.children
    monkeypatch.setattr(
        Folder, "children", lambda f, path: visited.add(path) or children(f, path)
    )
    reader = FolderReader({"root": f"file:{tmp_path}", "n_tasks": "3"})
    assert list(reader.pushFilters(filters)) == filters
    assert sorted(sum(list_paths_by_task(reader), [])) == sorted(found)
    assert visited == listed


def test_large_directory_is_split_across_tasks_without_duplicates(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_source, "_ENTRIES_PLANNED", 20)
    files = [
        *TREE_PATHS,
        *(f"crowd/{n}/x" for n in range(200)),
        *(f"crowd/f{n}" for n in range(9)),
    ]
    write_file_tree(tmp_path, dict.fromkeys(files, b""))
    reader = FolderReader({"root": f"file:{tmp_path}", "n_tasks": "4"})
    paths_by_task = list_paths_by_task(reader)
    assert (
        sorted(sum(paths_by_task, [])) == sorted(files)
        and max(map(len, paths_by_task)) < 80
    )


def test_path_filter_is_pushed_down_to_listing(spark, tmp_path):
    clip_path = "training-data/diarized/7/ada/x.wav"
    write_file_tree(
        tmp_path / "clip_files",
        {clip_path: make_recording([("ada", 2500)]), "old/x": b""},
    )
    # Create a file whose name is invalid UTF-8, so that listing its directory fails.
    os.close(os.open(bytes(tmp_path / "clip_files" / "old") + b"/\xff", os.O_CREAT))
    files_df = Archive(spark, str(tmp_path)).files_below(
        "clip_files", "training-data/diarized"
    )
    store_clip_chunks(files_df, str(tmp_path))
    chunks_df = read_chunks(spark, f"{tmp_path}/chunks").select(
        "source_path", "chunk_index"
    )
    assert_rows_equal(chunks_df, [(clip_path, 0), (clip_path, 1)])
    with pytest.raises(Exception, match="surrogates"):
        scan_folder(spark, f"{tmp_path}/clip_files", F.col("size") > 0)


def test_clip_files_are_ingested_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    root = tmp_path / "clip_files" / "training-data" / "diarized"
    clip = make_recording([("ada", 900)])
    write_file_tree(
        root, {"1/ada/a.wav": clip, "1/ada/.b.wav": clip, "1/ada/empty.wav": b""}
    )
    # Late-arriving file: its mtime predates the first run, but its directory is moved in afterwards.
    write_file_tree(tmp_path, {"waiting/ada/old.wav": clip})
    os.utime(tmp_path / "waiting/ada/old.wav", (0, 0))
    output = f"{tmp_path}/output"
    original_append = OutputTable.append
    stream = stream_archive_table(
        Archive(spark, str(tmp_path)), "clip_files", f"{output}/journal"
    )

    def append_then_fail(*args):
        original_append(*args)
        raise RuntimeError("made to crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="to crash"
    ):
        patch.setattr(OutputTable, "append", append_then_fail)
        ingest_clips(stream, output, pace=STREAM_CONFIG).awaitTermination()
    (tmp_path / "waiting" / "ada").rename(root / "1" / "bo")
    write_file_tree(root, {"1/ada/late.wav": clip})
    for _ in range(2):
        ingest_clips(stream, output, pace=STREAM_CONFIG).awaitTermination()
    dataset_df = read_dataset(spark, f"{output}/dataset")
    filenames_df = dataset_df.select(F.substring_index("source_path", "/", -1))
    assert_rows_equal(
        filenames_df, [("a.wav",), (".b.wav",), ("old.wav",), ("late.wav",)]
    )


def test_catalog_fetches_all_files_unchanged(spark, data_dir, duck):
    rows = collect_sorted_rows(streams.stream_media_catalog(spark, data_dir))
    expected_rows = duck.sql(load_specification("catalogued_files")).fetchall()
    assert_rows_equal([row[:3] + row[4:] for row in rows], expected_rows)
    assert len({row[3] for row in rows} - {None}) == len(rows)


def test_annotation_with_catalog_reads_only_required_files(odd, scorer, tmp_path):
    spark = odd.spark
    table_dir = tmp_path / "100% é" / "audio_files.parquet"
    write_file_tree(
        table_dir.parent / "transcript_files",
        {"t/b.json": DEBATE_TRANSCRIPT.encode(), "t/gone": b"", "u": b""},
    )
    table_dir.mkdir()
    recordings = odd.recordings.toArrow()
    for i, path in enumerate(recordings["path"].to_pylist()):
        pq.write_table(recordings.slice(i, 1), table_dir / f"{Path(path).stem}.parquet")
    catalog = MediaCatalog(spark, f"{tmp_path}/the catalog's [1]", n_buckets=4)
    source_archive = Archive(spark, str(table_dir.parent))
    tables = ["transcript_files", "audio_files"]
    catalog_archive(
        source_archive, catalog, tables, pace=STREAM_CONFIG
    ).awaitTermination()

    # Corrupt the other files so that any later listing or full scan of the table fails.
    for file in set(table_dir.iterdir()) - {table_dir / "debate.parquet"}:
        file.write_bytes(b"made unreadable")
    (table_dir.parent / "transcript_files" / "t" / "gone").unlink()
    catalog = MediaCatalog(spark, catalog.folder)
    archive = Archive(spark, str(table_dir.parent), catalog=catalog)
    archive = archive.with_tables(meeting_sessions=odd.sessions)
    run = annotate_sessions(archive, f"{tmp_path}/output", "city_b", model=scorer)
    expected_failures = [
        (id, "missing_transcript", None) for id in ("b-undated", "b-before")
    ]
    outcomes_df = run.outcomes.select("session_id", "error", "n_sentences")
    assert_rows_equal(outcomes_df, [("b-first", None, 14), *expected_failures])

    paths_df = make_paths_df(spark, "u", "u", "t/gone", "a/debate.wav", None)
    assert_rows_equal(
        catalog.fetch("transcript", paths_df).select("path", "content", "problem"),
        [
            ("u", b"", None),
            ("t/gone", None, "vanished"),
            ("a/debate.wav", None, "not_in_catalog"),
        ],
    )
    assert_rows_equal(
        catalog.missing("transcript", paths_df), [("a/debate.wav", "not_in_catalog")]
    )


def test_point_lookup_prunes_buckets_and_bulk_lookup_avoids_catalog_shuffle(
    spark, tmp_path, configure
):
    catalog = MediaCatalog(spark, str(tmp_path), n_buckets=16)
    with pytest.raises(FileNotFoundError, match="no catalog"):
        catalog.entries()
    location_expr = "struct('' AS folder, 'f' AS file, id AS row, 0L AS block) AS place"
    for start, tag in [(0, "a"), (2000, "b"), (2000, "b")]:
        columns = (
            "'audio' kind",
            "string(id % 3000) path",
            "timestamp_seconds(id) modified_at",
        )
        catalog.add(
            spark.range(start, start + 2000).selectExpr(*columns, location_expr), tag
        )
    assert catalog.entries().count() == 4000

    configure({"spark.sql.adaptive.enabled": "false"})
    point_df = catalog.look_up("audio", make_paths_df(spark, "7")).select("place.row")
    assert "SelectedBucketsCount: 1 out of 16" in explain_plan(point_df, "formatted")
    assert_rows_equal(point_df, [(3007,)])
    assert scan_metric(point_df, "numOutputRows") < 4000 / 8

    configure({"spark.speakerlake.broadcastLimitBytes": "0"})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bulk_df = catalog.look_up("audio", spark.range(3500).selectExpr("string(id)"))
    assert not re.search(
        r"Exchange\nInput.*(place|latest|max)#", explain_plan(bulk_df, "formatted")
    )
    rows_before = collect_sorted_rows(bulk_df.select("path", "place.row"))
    assert sum(row is not None for _, row in rows_before) == 3000
    catalog.compact()
    assert len(catalog.entries().inputFiles()) == 16
    compacted_df = catalog.look_up("audio", spark.range(3500).selectExpr("string(id)"))
    assert_rows_equal(compacted_df.select("path", "place.row"), rows_before)


def test_catalog_rejects_derived_content(odd, tmp_path):
    stream = stream_archive_table(odd, "audio_files", str(tmp_path)).withColumn(
        "content", F.lit(b"")
    )
    with pytest.raises(ValueError, match="no place"):
        catalog_media({"audio": stream}, MediaCatalog(odd.spark, str(tmp_path)))
