"""Tests for tables, file I/O, the shared scratch folder and the package store."""

import json
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from speakerlake.operators.annotations import read_annotations
from speakerlake.operators.audio import describe_audio
from speakerlake.operators.clips import CLIP_ROOT
from speakerlake.operators.hash_trees import fingerprint, compute_fingerprint
from speakerlake.operators.joins import keep_listed
from speakerlake.operators.manifests import build_manifest, select_folders
from speakerlake.plans import models, snapshots
from speakerlake.queries import packages
from speakerlake.scratch import get_scratch_folder
from speakerlake.session import single_row_df
from speakerlake.sources.files import sanitize_path_column, read_folder, write_files
from speakerlake.sources.outputs import OutputTable
from speakerlake.sources.reports import errors_table, quarantine_table
from speakerlake.sources.storage import Folder, sanitize_path
from speakerlake.sources.store import PackageStore, UnknownVersionError
from speakerlake.sources.tables import BatchTable
from tests.by_hand import sha256
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.odd_archive import NEW_YEAR, version


@pytest.fixture
def store(spark, tmp_path) -> PackageStore:
    return PackageStore(spark, str(tmp_path / "store"))


def create_files_df(spark, **contents: str):
    values = ", ".join(f"('{key}', binary('{text}'))" for key, text in contents.items())
    return spark.sql(f"SELECT * FROM VALUES {values} AS files(logical_key, content)")


def build_expected_manifest(expected, *folders: str, before=None) -> list[tuple]:
    return [
        (path.removeprefix("training-data/"), len(content), sha256(content))
        for path, content in expected.files("clip_files", before).items()
        if path.startswith(tuple(f"{folder}/" for folder in folders))
    ]


def test_batch_table_appends_upserts_replaces_and_compacts(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "a [b] *"), "k int, v string")
    assert table.read().columns == ["k", "v", "batch"] and table.read().isEmpty()
    table.append(spark.sql("VALUES (1, 'old'), (2, 'old') AS t(k, v)"), tag="first")
    table.append(spark.sql("VALUES (9, 'again') AS t(k, v)"), tag="first")
    table.append(spark.sql("VALUES (2, 'new') AS t(k, v)"))
    assert table.read().count() == 3
    assert_rows_equal(table.latest("k"), [(1, "old"), (2, "new")])

    table.compact("k")
    assert_rows_equal(table.read().drop("batch"), [(1, "old"), (2, "new")])
    assert len(table.superseded()) == 2 and table.find("first")


def test_partitioned_table_ignores_empty_and_replayed_micro_batches(spark, tmp_path):
    table = OutputTable(
        spark, str(tmp_path / "a [b] *"), "id bigint, split string", ["split"]
    )
    for tag, n_rows in [("a", 0), ("b", 2), ("b", 5), ("c", 0)]:
        table.append(spark.range(n_rows).withColumn("split", F.lit("007")), tag)
    assert_rows_equal(table.read(), [(0, "007"), (1, "007")])


@pytest.mark.parametrize("kind", [BatchTable, OutputTable])
def test_failed_replace_preserves_existing_rows(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path / "table"), "id bigint")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('made to fail')) id")
        )
    assert_rows_equal(table.read().select("id"), spark.range(3))


def test_replace_backs_up_old_table_and_rejects_folder_with_unrelated_files(
    spark, tmp_path
):
    for n_rows in (3, 2):
        OutputTable(spark, str(tmp_path / "table"), "id bigint").replace(
            spark.range(n_rows)
        )
    (backup,) = (tmp_path / "_replaced").iterdir()
    counts = [
        spark.read.parquet(str(folder)).count()
        for folder in (backup, tmp_path / "table")
    ]
    assert counts == [3, 2]
    with pytest.raises(FileExistsError, match="holds other files"):
        OutputTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))


def test_errors_table_round_trips_special_characters_and_nulls(spark, tmp_path):
    names = [
        'a,"b"',
        "line\nbreak",
        "c\r\nd",
        "e\rf",
        " blank ",
        "back\\",
        "#hash",
        "é",
        "",
        None,
    ]
    rows = [(name, "bad_audio") for name in names]
    table = errors_table(spark, str(tmp_path))
    table.replace(spark.createDataFrame(rows, "transcript string, error string"))
    assert_rows_equal(table.read(), rows)


def test_read_folder_matches_archive_tables(odd, tmp_path):
    folder = tmp_path / "100% é"
    tables = {"clips": odd.clips, "audio": odd.recordings, "notes": odd.annotations}
    for name, files in tables.items():
        binary_files = files.selectExpr("path", "binary(content) content")
        write_files(binary_files, {"path": f"{folder}/{name}"})
    clips = read_folder(odd.spark, f"{folder}/clips").drop("folder")
    assert clips.dtypes == odd.clips.dtypes
    assert_rows_equal(clips.drop("modified_at"), odd.clips.drop("modified_at"))
    audio = read_folder(odd.spark, f"file://{folder}/audio/")
    assert_rows_equal(describe_audio(audio), describe_audio(odd.recordings))
    annotations = read_folder(odd.spark, f"{folder}/notes", as_text=True)
    assert_rows_equal(read_annotations(annotations), read_annotations(odd.annotations))


def test_remote_storage_supports_concurrent_reads_and_writes(tmp_path, monkeypatch):
    # Simulate an object store with a wrapped local filesystem.
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    remote_fs.create_dir("bucket/a b")
    filesystems = {"s3://bucket/a%20b": (remote_fs, "bucket/a b")}
    monkeypatch.setattr(fs, "FileSystem", SimpleNamespace(from_uri=filesystems.get))
    folder = Folder("s3a://bucket/a b")
    files = {f"{n}.gz": bytes([n]) for n in range(40)}
    folder.for_each(folder.write, files, files.values())
    assert folder.for_each(folder.read, files) == list(files.values())
    assert {path for path, _ in folder.children("")} == set(files)


@pytest.mark.parametrize(
    "path", ["../x", "/etc/x", "a/../../x", "a//./x", "a\0/x", "é" * 200 + "/x"]
)
def test_sanitize_path_prevents_path_traversal(spark, path):
    parts = sanitize_path(path).split("/")
    (column_path,) = (
        single_row_df(spark, path=path)
        .select(sanitize_path_column(F.col("path")))
        .first()
    )
    assert [part for part in column_path.split("/") if part] == parts
    assert parts[-1] == "x" and not {"", ".", ".."} & set(parts)
    assert all(len(part.encode()) <= 255 and "\0" not in part for part in parts)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_a_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_snapshot_contains_all_source_files(spark, data_dir, expected):
    rows = collect_sorted_rows(packages.snapshot_training_data(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in rows], build_expected_manifest(expected, CLIP_ROOT)
    )
    ((message, top_hash),) = {row[3:] for row in rows}
    assert message == "From commit: 0a1b2c3" and len(bytes.fromhex(top_hash)) == 32


def test_dry_run_lists_all_source_files(spark, data_dir, expected):
    rows = collect_sorted_rows(packages.snapshot_dry_run(spark, data_dir))
    expected_rows = build_expected_manifest(expected, CLIP_ROOT, f"{CLIP_ROOT}-old")
    assert_rows_equal([row[:3] for row in rows], expected_rows)
    assert len({row[3] for row in rows}) == 1


def test_incremental_snapshot_stores_only_new_contents(spark, data_dir, expected):
    expected_rows, stored_sizes = [], {}
    for version_no, before in [(1, NEW_YEAR), (2, None)]:
        entries = build_expected_manifest(expected, CLIP_ROOT, before=before)
        new_sizes = {
            digest: size for _, size, digest in entries if digest not in stored_sizes
        }
        stored_sizes |= new_sizes
        total_bytes = sum(size for _, size, _ in entries)
        expected_rows.append(
            (
                version_no,
                len(entries),
                total_bytes,
                len(new_sizes),
                sum(new_sizes.values()),
            )
        )
    rows = collect_sorted_rows(packages.snapshot_incremental(spark, data_dir))
    assert_rows_equal([row[:-1] for row in rows], expected_rows)
    assert rows[0][-1] != rows[1][-1]


def test_dry_run_returns_same_hash_as_push_without_publishing(odd, store, tmp_path):
    folders = [CLIP_ROOT, f"{CLIP_ROOT}-old/"]
    preview = snapshots.snapshot_training_data(
        odd.clips, folders, store, "p", "r", dry_run=True, manifest_folder=str(tmp_path)
    )
    assert not (tmp_path / "store").exists()
    parts = tmp_path.glob("upload-manifest.jsonl/part-*")
    entries = [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]
    assert len(entries) == odd.clips.count()
    assert preview == snapshots.snapshot_training_data(
        odd.clips, folders[::-1], store, "p", "r"
    )


def test_select_folders_rejects_duplicate_base_names(odd):
    with pytest.raises(ValueError, match="distinct base names"):
        select_folders(odd.clips, ["one/clips", "two/clips"])


def test_fingerprint_depends_only_on_keys_and_contents(spark):
    def hash_files(files) -> str:
        return fingerprint(build_manifest(files)).first().fingerprint

    variants = [
        {"a": "2", "b": "1"},
        {"a": "1", "c": "2"},
        {"a": "1"},
        {"a": "1", "b": "2", "c": ""},
    ]
    baseline = hash_files(create_files_df(spark, a="1", b="2"))
    assert baseline == hash_files(create_files_df(spark, b="2", a="1").coalesce(1))
    assert len(
        {baseline, *(hash_files(create_files_df(spark, **files)) for files in variants)}
    ) == 1 + len(variants)
    assert hash_files(create_files_df(spark, a="1").limit(0)) == compute_fingerprint([])


def test_versions_round_trip_and_contents_are_deduplicated(spark, store):
    first_hash = store.publish_one(
        create_files_df(spark, a="1", b="1", c=""), "p", "first"
    )
    store.publish_one(create_files_df(spark, a="2", b="1"), "p", "second")
    assert_rows_equal(snapshots.read_snapshot(store, "p"), [("a", b"2"), ("b", b"1")])
    assert (
        store.publish_one(create_files_df(spark, c="", b="1", a="1"), "p", "again")
        == first_hash
    )
    assert store.resolve("p") == first_hash
    assert_rows_equal(
        snapshots.read_snapshot(store, "p", first_hash),
        [("a", b"1"), ("b", b"1"), ("c", b"")],
    )
    assert_rows_equal(
        store.contents.read().select("content"), [(b"",), (b"1",), (b"2",)]
    )
    assert_rows_equal(
        store.growth().select("version_no", "n_new_contents"), [(1, 2), (2, 1), (3, 0)]
    )
    for package, top_hash in [("p", "0" * 64), ("q", None), ("q", first_hash)]:
        with pytest.raises(UnknownVersionError):
            store.resolve(package, top_hash)


def test_in_memory_files_and_dataframe_publish_the_same_version(spark, store):
    store.publish_one(create_files_df(spark, old="1"), "p", "first")
    push_df = single_row_df(spark, package="p", message="second")
    top_hash = store.publish_files({"a": b"1", "é": b"22", "c": b"22"}, push_df)
    assert_rows_equal(
        snapshots.read_snapshot(store, "p"), [("a", b"1"), ("é", b"22"), ("c", b"22")]
    )
    assert top_hash == store.publish_one(
        create_files_df(spark, a="1", é="22", c="22"), "p", "third"
    )
    growth = store.growth().select("version_no", "total_bytes", "n_new_contents")
    assert_rows_equal(growth, [(1, 1, 1), (2, 5, 1), (3, 5, 0)])


def test_empty_version_can_be_published(spark, store):
    assert store.publish_one(
        create_files_df(spark, a="1").limit(0), "p", "-"
    ) == compute_fingerprint([])
    assert_rows_equal(
        store.growth().select("n_files", "total_bytes", "new_bytes"), [(0, 0, 0)]
    )
    assert snapshots.read_snapshot(store, "p").isEmpty()


def test_interrupted_push_is_not_listed_and_can_be_retried(spark, store, monkeypatch):
    files = create_files_df(spark, a="1", b="2")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.setattr(store, "history", None)
        store.publish_one(files, "p", "stopped")
    assert store.versions.isEmpty() and not store.manifests.read().isEmpty()
    store.publish_one(files, "p", "finished")
    assert_rows_equal(snapshots.read_snapshot(store, "p"), files)
    assert store.contents.read().count() == 2


@pytest.mark.parametrize(
    "later", [{"a": "1"}, {"a": "1", "b": "3"}], ids=["vanished", "changed"]
)
def test_push_fails_if_file_changes_between_hashing_and_copying(
    spark, store, monkeypatch, later
):
    changed_files = create_files_df(spark, **later).withColumn("package", F.lit("p"))
    monkeypatch.setattr(
        "speakerlake.sources.store.keep_listed",
        lambda _, keys: keep_listed(changed_files, keys),
    )
    with pytest.raises(Exception, match="during the push: b"):
        store.publish_one(create_files_df(spark, a="1", b="2"), "p", "first")
    assert store.versions.isEmpty()


def test_file_with_missing_content_is_reported_as_damaged(spark, store, tmp_path):
    top_hash = store.publish_one(create_files_df(spark, a="1"), "p", "first")
    # Synthetic data: a manifest entry that references content missing from the store.
    orphan = {"logical_key": F.lit("b"), "sha256": F.lit("f" * 64)}
    store.manifests.append(store.manifests.read().drop("batch").withColumns(orphan))
    fetched = snapshots.fetch_snapshot(store, "p", str(tmp_path / "out"), top_hash)
    assert_rows_equal(
        fetched.select("logical_key", "intact"), [("a", True), ("b", False)]
    )
    assert [path.name for path in (tmp_path / "out" / "p").iterdir()] == ["a"]


@pytest.mark.parametrize(
    ("n", "n_listed"), [(1, 1), (10, 10), (0, 12), (-1, 12), (5000, 12)]
)
def test_list_versions_orders_by_recency_and_applies_limit(odd, n, n_listed):
    rows = snapshots.list_versions(odd.store, "city_a/model", n).collect()
    names = "a2 a3 a3 a3 a3 a3 a1 a2 a3 a0 a1 a0".split()[:n_listed]
    expected_rows = list(enumerate(map(version, names), start=1))
    assert [(row.recency, row.top_hash) for row in rows] == expected_rows


def test_pull_instance_models_writes_folders_and_quarantines_failures(odd, tmp_path):
    for instance, path, _, _, digest in collect_sorted_rows(
        models.pull_instance_models(odd, str(tmp_path))
    ):
        assert sha256((tmp_path / instance / path).read_bytes()) == digest
    quarantined = (
        quarantine_table(odd.spark, str(tmp_path), "pull")
        .read()
        .select("path", "reason")
    )
    expected_rows = [
        ("city_d/model.json", "damaged"),
        (f"city_e/model@{version('a2')}", "unknown_hash"),
    ]
    assert_rows_equal(quarantined, expected_rows)
    assert not (tmp_path / "city_d").exists()


def test_pull_model_raises_on_missing_folder_or_damaged_file(odd, tmp_path):
    with pytest.raises(FileNotFoundError, match="no folder"):
        models.pull_model(odd.store, "city_b/model", str(tmp_path), version("b2"))
    with pytest.raises(OSError, match="damaged"):
        models.pull_model(odd.store, "city_d/model", str(tmp_path))


def test_model_cache_avoids_refetch_and_is_keyed_by_version(odd, tmp_path):
    def load_model_hashes(archive, name: str) -> list[tuple]:
        model_version = odd.store.version("city_a/model", version(name))
        models_df = models.load_models(
            archive.store, model_version, cache_folder=str(tmp_path)
        )
        return collect_sorted_rows(models_df.select("top_hash"))

    offline_archive = odd.with_tables(package_files=odd.package_files.limit(0))
    assert (
        load_model_hashes(odd, "a1")
        == load_model_hashes(offline_archive, "a1")
        == [(version("a1"),)]
    )
    assert load_model_hashes(offline_archive, "a2") == []
