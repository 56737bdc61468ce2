"""Tests for writing transcripts to two destinations under injected storage failures."""

import errno
import hashlib
from itertools import count
from pathlib import Path

import pytest
from pyarrow import fs

from speakerlake.functions.spectrum import band_features
from speakerlake.operators import features
from speakerlake.plans import backlog
from speakerlake.plans.annotate import annotate_sessions, annotate_transcripts
from speakerlake.plans.deliveries import audit_delivery, check_annotated_files_exist
from speakerlake.sources import retries
from speakerlake.sources.files import resolve_folder
from speakerlake.sources.reports import errors_table, results_table
from speakerlake.sources.retries import (
    RetryPolicy,
    StorageError,
    retry_on_storage_errors,
)
from speakerlake.sources.storage import Folder, write_to_folders
from speakerlake.streaming.runner import read_feed
from speakerlake.streaming.sessions import annotate_feed
from tests.compare import assert_rows_equal

NO_WAIT_RETRY_POLICY = RetryPolicy(attempts=3, first_wait_seconds=0)
STORAGE_OPERATIONS = ["create_dir", "open_output_stream", "move", "open_input_file"]


def fault_injection_options(
    operation: str, should_fail, after_doing_it: bool = False
) -> dict:
    """Return local storage options that make `operation` raise if `should_fail(call_index, path)`."""

    class FaultyFileSystem(fs.LocalFileSystem):
        def __init__(self):
            super().__init__()
            self.calls = count()

    def inject_fault(self, path, *args):
        is_failure = should_fail(next(self.calls), path)
        if after_doing_it or not is_failure:
            result = getattr(fs.LocalFileSystem, operation)(self, path, *args)
        if is_failure:
            raise OSError(errno.EIO, "made to fail")
        return result

    setattr(FaultyFileSystem, operation, inject_fault)
    return {"file_system": FaultyFileSystem}


def list_relative_files(folder: Path) -> list[str]:
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )


def test_retry_uses_exponential_backoff_and_reports_last_error(monkeypatch):
    def raise_timeout():
        raise TimeoutError("made to fail")

    delays = []
    monkeypatch.setattr(retries.time, "sleep", delays.append)
    with pytest.raises(StorageError, match="4 times: TimeoutError: made to fail"):
        RetryPolicy(4, 1).attempt(raise_timeout)
    assert [0.5 <= delay / 2**n <= 1 for n, delay in enumerate(delays)] == [True] * 3


@pytest.mark.parametrize("after_doing_it", [False, True])
@pytest.mark.parametrize("operation", STORAGE_OPERATIONS)
def test_storage_operations_recover_from_transient_failure(
    tmp_path, operation, after_doing_it
):
    flaky_options = fault_injection_options(
        operation, lambda call_index, _: call_index % 2 == 0, after_doing_it
    )
    folders = [
        Folder(f"file:{tmp_path}/{name}", flaky_options, NO_WAIT_RETRY_POLICY)
        for name in "ab"
    ]
    write_to_folders([(folder, "d/x") for folder in folders], b"whole")
    assert [folder.read("d/x") for folder in folders] == [b"whole"] * 2
    assert list_relative_files(tmp_path) == ["a/d/x", "b/d/x"]


@pytest.mark.parametrize("broken", ["a", "b"])
def test_no_copy_is_committed_if_any_write_fails(tmp_path, broken):
    options = {
        broken: fault_injection_options(
            "open_output_stream", lambda *_: True, after_doing_it=True
        )
    }
    targets = [
        (
            Folder(f"file:{tmp_path}/{name}", options.get(name), NO_WAIT_RETRY_POLICY),
            "x",
        )
        for name in "ab"
    ]
    with pytest.raises(StorageError, match="made to fail"):
        write_to_folders(targets, b"whole")
    assert not list_relative_files(tmp_path)


def test_storage_options_are_isolated_per_folder(tmp_path, monkeypatch):
    # Simulate two object store accounts with local directories and dummy access keys.
    def make_filesystem(access_key: str) -> fs.FileSystem:
        return fs.SubTreeFileSystem(f"{tmp_path}/{access_key}", fs.LocalFileSystem())

    monkeypatch.setattr(fs, "S3FileSystem", make_filesystem, raising=False)
    for account in ("one", "other"):
        Folder("s3a://bucket/runs", {"access_key": account}).write("x", b"")
    assert list_relative_files(tmp_path) == ["one/bucket/runs/x", "other/bucket/runs/x"]


def test_persistent_failures_publish_nothing_and_transient_failures_recover(
    odd, odd_by_hand, scorer, tmp_path
):
    output = f"{tmp_path}/output"
    storage = f"{tmp_path}/storage"
    job_kwargs = {"model": scorer, "storage_folder": storage}
    failing_options = fault_injection_options("open_output_stream", lambda *_: True)
    with pytest.raises(Exception, match="Storage failed 5 times: .* made to fail"):
        annotate_sessions(odd, output, **job_kwargs, storage_options=failing_options)
    assert not list_relative_files(tmp_path)

    flaky_options = fault_injection_options(
        "open_output_stream", lambda call_index, _: call_index % 2 == 0
    )
    run = annotate_sessions(
        odd,
        resolve_folder(odd.spark, output, flaky_options),
        **job_kwargs,
        storage_options=flaky_options,
    )
    outcomes = {
        id: odd_by_hand.outcome(session) for id, session in odd_by_hand.sessions.items()
    }
    expected_rows = [
        (id, error, 0 if error else 2, *counts)
        for id, (error, _, *counts) in outcomes.items()
    ]
    assert_rows_equal(audit_delivery(run.outcomes, output), expected_rows)
    assert not list(tmp_path.rglob("*.part"))
    (run_dir,) = [path.parent for path in tmp_path.glob("storage/*/errors.csv")]
    for table in (results_table, errors_table):
        assert_rows_equal(
            table(odd.spark, str(run_dir)).read(), table(odd.spark, output).read()
        )

    (tmp_path / "output" / "t" / "b-annotated.json").write_text('{"sentences": [')
    assert (
        audit_delivery(run.outcomes, output).where("n_copies = 1").first()[0]
        == "b-first"
    )
    exists_df = check_annotated_files_exist(odd.sessions, output).where(
        "session_id IN ('7', 'bad-1')"
    )
    assert_rows_equal(exists_df, [("7", True), ("bad-1", False)])


def test_storage_options_apply_to_transcript_and_table_writes(odd, scorer, tmp_path):
    def make_filesystem(endpoint_override: str) -> fs.FileSystem:
        return fs.SubTreeFileSystem(endpoint_override, fs.LocalFileSystem())

    (tmp_path / "output" / "a folder").mkdir(parents=True)
    destinations = enumerate(["shared", "shared", "a folder", "a folder"])
    rows = [
        (str(i), "city_a", "t/talk.json", "a/debate.wav", dest)
        for i, dest in destinations
    ]
    columns = ["session_id", "instance", "transcript_path", "audio_path", "destination"]
    options = {
        "file_system": make_filesystem,
        "endpoint_override": f"{tmp_path}/remote",
    }
    pairs_df = odd.spark.createDataFrame(rows, columns).coalesce(1)
    output = f"{tmp_path}/output"
    run = annotate_transcripts(
        odd, pairs_df, output, scorer, "s3://bucket/", storage_options=options
    )

    outcome_exprs = [
        "session_id",
        "split(error, ':')[0]",
        "left(stored_annotated_transcript_uri, 12)",
    ]
    success = (None, "s3://bucket/")
    failure = ("write_failed", None)
    expected_rows = [(str(i), *(success if i < 2 else failure)) for i in range(4)]
    assert_rows_equal(run.outcomes.selectExpr(*outcome_exprs), expected_rows)
    (run_dir,) = (tmp_path / "remote" / "bucket").iterdir()
    assert (
        len(list(run_dir.glob("*.json"))) == len(list(run_dir.glob("*/_SUCCESS"))) == 2
    )
    assert not list(tmp_path.rglob("*.part"))


def test_invalid_storage_folder_fails_even_with_no_sessions(odd, scorer, tmp_path):
    (tmp_path / "a file").touch()
    with pytest.raises(StorageError, match="a file"):
        annotate_sessions(
            odd, f"{tmp_path}/out", "none", None, None, scorer, f"{tmp_path}/a file"
        )
    assert list_relative_files(tmp_path) == ["a file"]


def test_transient_model_timeout_does_not_fail_sessions(
    odd, odd_by_hand, scorer, tmp_path, monkeypatch
):
    def flaky_band_features(pcm, sample_rate, channels):
        marker_file = (
            tmp_path / f"timed-out-{hashlib.sha256(pcm[0].as_py()).hexdigest()}"
        )
        if not marker_file.exists():
            marker_file.touch()
            raise TimeoutError("made to fail once")
        return band_features(pcm, sample_rate, channels)

    monkeypatch.setattr(features, "band_features", flaky_band_features)
    output = f"{tmp_path}/output"
    backlog.annotate_resumably(odd, output, n_waves=2, stop_after=1, scorer=scorer)
    n_timeouts = len(list(tmp_path.glob("timed-out-*")))
    odd.sessions.write.parquet(f"{tmp_path}/feed")
    feed = read_feed(odd.spark, f"{tmp_path}/feed", odd.sessions.schema)
    annotate_feed(feed, odd, scorer, output).awaitTermination()

    assert 0 < n_timeouts < len(list(tmp_path.glob("timed-out-*")))
    columns = [
        "session_id",
        "error",
        "annotated_transcript_path",
        "n_sentences",
        "n_named",
    ]
    expected_rows = [
        (id, *odd_by_hand.outcome(session))
        for id, session in odd_by_hand.sessions.items()
    ]
    assert_rows_equal(
        backlog.read_outcomes(odd.spark, output).select(columns), expected_rows
    )


def test_spark_job_is_retried_only_on_storage_errors(spark, tmp_path):
    spark.range(3).coalesce(1).write.parquet(f"{tmp_path}/table")
    df, (part_file,) = spark.read.parquet(f"{tmp_path}/table"), tmp_path.glob(
        "table/part-*"
    )
    contents = [part_file.read_bytes(), bytes(part_file.stat().st_size)]

    def flaky_read() -> list:
        part_file.write_bytes(contents.pop())
        return df.collect()

    assert len(retry_on_storage_errors(flaky_read, NO_WAIT_RETRY_POLICY)) == 3
    with pytest.raises(Exception, match="^.USER_RAISED_EXCEPTION. made to fail"):
        retry_on_storage_errors(
            df.selectExpr("raise_error('made to fail')").collect, NO_WAIT_RETRY_POLICY
        )
