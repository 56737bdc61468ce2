"""End-to-end CLI tests, from a directory of clips to annotated transcripts."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from speakerlake.cli import main
from speakerlake.sources.files import write_files
from tests.odd_archive import DEBATE_WAV, DEBATE_TRANSCRIPT, version


@pytest.fixture
def run(capsys):
    def run_command(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out.strip()

    return run_command


def test_snapshot_prepare_train_list_pull_and_annotate(odd, odd_dir, tmp_path, run):
    write_files(odd.clips, {"path": f"{tmp_path}/clips"})
    store_args = f"--store {tmp_path}/store"
    archive_args = f"--archive {odd_dir} --output {tmp_path}/out"
    package_args = f"{store_args} --package city_a/model"

    folder_args = f"--root {tmp_path}/clips --folders training-data/diarized"
    data_hash = run(
        f"snapshot {folder_args} {store_args} --package data --revision abc"
    )
    dataset = run(
        f"prepare-dataset {archive_args} {store_args} --data-package data --data-hash {data_hash}"
    )
    top_hash = run(
        f"train-and-evaluate --dataset {dataset} {package_args} --model-name mine"
    )

    newest, oldest = run(f"list-versions {package_args}").splitlines()
    assert newest.startswith(f"hash: {top_hash} -- message: '") and "eval acc" in newest
    assert oldest.endswith("-- initial storage before eval'")
    assert (
        run(f"pull-model {package_args} --model-name mine --output {tmp_path}/model")
        == top_hash
    )
    assert (
        "ada" in json.loads((tmp_path / "model" / "model.json").read_text())["labels"]
    )

    run_args = "--instance city_a --start 2022-01-01 --end 2022-11-01"
    run_args += f" --storage {tmp_path}/runs"
    for model_args in (
        f"--top-hash {top_hash} --model-name mine",
        f"--model-folder {tmp_path}/model",
    ):
        results_path = run(
            f"annotate-sessions {archive_args} {store_args} {model_args} {run_args}"
        )
        assert sorted(pq.read_table(results_path)["session_id"].to_pylist()) == [
            "1e3",
            "7",
        ]
    sentences_path = run(
        f"collect-runs --storage {tmp_path}/runs --output {tmp_path}/all"
    )
    assert pq.read_table(sentences_path)["n_runs"].unique().to_pylist() == [2]

    (tmp_path / "talk.json").write_text(DEBATE_TRANSCRIPT)
    (tmp_path / "talk.wav").write_bytes(DEBATE_WAV)
    input_args = f"--transcript {tmp_path}/talk.json --audio {tmp_path}/talk.wav"
    output_path = run(f"annotate-files {input_args} --model-folder {tmp_path}/model")
    assert output_path == f"file:{tmp_path}/talk-annotated.json"


def test_failed_annotation_exits_with_error(spark, odd_dir, tmp_path, run):
    input_args = "--instance city_a --transcript t/talk.json --audio a/cut.wav"
    with pytest.raises(SystemExit, match="t/talk.json: bad_audio"):
        run(f"annotate-transcript --archive {odd_dir} --output {tmp_path} {input_args}")
    assert not list(tmp_path.rglob("*.json"))


def test_rejects_command_without_source(run):
    with pytest.raises(SystemExit):
        run("list-versions --package city_a/model")


def test_catalog_resample_read_and_diff(spark, odd_dir, tmp_path, run):
    archive_args = f"--archive {odd_dir}"
    catalog_args = f"--catalog {tmp_path}/catalog"
    run(
        f"catalog-media {archive_args} {catalog_args} --tables transcript_files audio_files"
    )
    (tmp_path / "options.json").write_text('{"use_mmap": true}')
    input_args = "--instance city_a --transcript t/talk.json --audio a/debate.wav"
    storage_args = (
        f"--storage {tmp_path}/runs --storage-options {tmp_path}/options.json"
    )
    output_path = run(
        f"annotate-transcript {archive_args} {catalog_args} {input_args} {storage_args} --output {tmp_path}/a"
    )
    (stored_copy,) = tmp_path.glob("runs/*/*.json")
    assert stored_copy.read_text() == Path(output_path).read_text()

    resampled = pq.read_table(
        run(f"resample {archive_args} --output {tmp_path}/b --rate 1000")
    )
    assert 16_000 in resampled["n_frames"].to_pylist()
    parsed_path = run(
        f"read-transcripts {archive_args} --output {tmp_path}/c --schema source:string"
    )
    assert spark.read.parquet(parsed_path).select("document.source").count() == 12

    diff_args = f"--previous-hash {version('t1')} --top-hash {version('t2')} --output {tmp_path}/d"
    changes = run(
        f"diff-versions {archive_args} --package city_a/training-data {diff_args}"
    ).splitlines()
    assert changes[:2] == ["removed diarized/altered", "added diarized/new name"]
