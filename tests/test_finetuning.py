"""Tests for fine-tuning validation, reporting and publishing, on synthetic audio and networks."""

import json
import sys
from contextlib import nullcontext
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.resource import ResourceInformation

from speakerlake.functions.messages import METRICS
from speakerlake.network.devices import get_task_gpu
from speakerlake.network.export import INPUT, OUTPUT, to_onnx
from speakerlake.network.finetune import (
    TrainingSchedule,
    finetune_network,
    train_replica,
)
from speakerlake.network.layers import Network
from speakerlake.network.scorer import NetworkScorer, load_network
from speakerlake.operators.features import decode_examples
from speakerlake.operators.metrics import evaluate
from speakerlake.operators.scoring import predict
from speakerlake.plans.snapshots import resolve_verified_version
from speakerlake.plans.train import with_run_details
from speakerlake.session import local_table
from speakerlake.sources.store import PackageStore, PackageTables
from tests import by_hand, made_up
from tests.compare import assert_rows_equal
from tests.made_up import PITCHES

# This network requires at least 70 input samples.
PRETRAINED = made_up.network([*PITCHES], width=3)


class DeviceArray(np.lib.mixins.NDArrayOperatorsMixin):
    """Fake GPU array that, like a real one, cannot be mixed with host arrays."""

    def __init__(self, array: np.ndarray):
        self.held = array

    def __array__(self, *_, **__):
        raise TypeError("An array left the device without being asked to.")

    def __array_ufunc__(self, ufunc, method, *arguments, **kwargs):
        return run_on_device(getattr(ufunc, method), *arguments, **kwargs)

    def __array_function__(self, function, _, arguments, kwargs):
        return run_on_device(function, *arguments, **kwargs)

    def __getattr__(self, name: str):
        if name.startswith("__"):
            raise AttributeError(name)
        if callable(attr := getattr(self.held, name)):
            return lambda *arguments, **kwargs: run_on_device(
                attr, *arguments, **kwargs
            )
        return run_on_device(lambda: attr)

    def __getitem__(self, key):
        return run_on_device(self.held.__getitem__, key)

    def __setitem__(self, key, value):
        run_on_device(self.held.__setitem__, key, value)

    def __len__(self) -> int:
        return len(self.held)


def run_on_device(function, *arguments, **kwargs):
    def unwrap(value):
        if isinstance(value, np.ndarray):
            raise TypeError("An array of the host met one of the device.")
        if isinstance(value, list | tuple):
            return type(value)(map(unwrap, value))
        return value.held if isinstance(value, DeviceArray) else value

    def wrap(value):
        if isinstance(value, list):
            return [wrap(item) for item in value]
        return DeviceArray(value) if isinstance(value, np.ndarray) else value

    return wrap(
        function(*unwrap(arguments), **{name: unwrap(v) for name, v in kwargs.items()})
    )


def make_speech_batch() -> pa.RecordBatch:
    turns = [
        (speaker, ms, rate)
        for speaker in PITCHES
        for ms in (300, 410)
        for rate in (500, 1000)
    ]
    rows = [
        {
            "label": speaker,
            "sample_rate": rate,
            "channels": 1,
            "pcm": made_up.synthesize_speech([(speaker, ms)], rate),
        }
        for speaker, ms, rate in turns
    ]
    return pa.RecordBatch.from_pylist(rows)


def test_training_uses_assigned_gpu_and_matches_cpu_weights(monkeypatch):
    document = json.loads(PRETRAINED)
    selected_devices = []
    arguments = document, [make_speech_batch()], TrainingSchedule(batch_size=5), 0
    cuda = SimpleNamespace(
        Device=lambda device_id: nullcontext(selected_devices.append(device_id))
    )
    monkeypatch.setitem(
        sys.modules, "cupy", SimpleNamespace(asarray=DeviceArray, cuda=cuda)
    )

    def train_with_resources(**resources) -> tuple:
        task_context = SimpleNamespace(resources=lambda: resources)
        monkeypatch.setattr(TaskContext, "get", lambda: task_context)
        return train_replica(*arguments, get_task_gpu())

    n_examples, loss, weights = train_with_resources()
    assert (
        n_examples == 16 and weights != Network.from_document(document).flat().tolist()
    )
    assert train_with_resources(gpu=ResourceInformation("gpu", ["3"])) == (
        n_examples,
        loss,
        weights,
    )
    assert selected_devices == [3]

    monkeypatch.setitem(sys.modules, "cupy", None)
    with pytest.raises(ImportError, match="Install CuPy"):
        train_replica(*arguments, gpu=0)


def test_onnx_export_matches_network_and_rejects_short_input():
    onnxruntime = pytest.importorskip("onnxruntime")
    rng = np.random.default_rng(0)
    pretrained = Network.from_document(json.loads(PRETRAINED))
    network = pretrained.viewing(
        pretrained.flat() + rng.normal(0, 0.1, len(pretrained.flat()))
    )
    session = onnxruntime.InferenceSession(to_onnx(network))
    for n_samples in (70, 71, 99, 1000):
        waveforms = rng.normal(size=(3, n_samples)) * [[0], [0.001], [0.3]]
        (actual,) = session.run([OUTPUT], {INPUT: waveforms.astype(np.float32)})
        assert actual == pytest.approx(network.classify(waveforms), abs=1e-5)
    for n_samples in (1, 45, 50, 69):
        with pytest.raises(Exception, match="Conv"):
            session.run([OUTPUT], {INPUT: np.ones((1, n_samples), np.float32)})


def test_falls_back_to_json_network_without_onnxruntime(monkeypatch):
    monkeypatch.setitem(sys.modules, "onnxruntime", None)
    files = {"n/network.json": PRETRAINED, "n/network.onnx": b"never opened"}
    encode = load_network(files.get, "n")
    assert (
        encode(pa.array([made_up.synthesize_speech([("bo b", 900)])]), 500, 1).argmax()
        == 1
    )


def test_corrupt_file_outside_model_folder_fails_version_verification(spark):
    digest = by_hand.sha256(b"abc")
    rows = [
        ("a", "trained-model/x", b"abc"),
        ("b", "trained-model/x", b"abc"),
        ("b", "n", b"ab"),
    ]
    files_df = local_table(
        spark,
        [(*row, 3, digest) for row in rows],
        "top_hash string, logical_key string, content binary, size bigint, sha256 string",
    )
    versions_df = spark.sql(
        "VALUES ('p', 'a', timestamp_seconds(1)), ('p', 'b', timestamp_seconds(2))"
    )
    store = PackageTables(
        versions_df.toDF("package", "top_hash", "created_at"), files_df
    )
    assert resolve_verified_version(store, "p", "a") == "a"
    with pytest.raises(OSError, match="'n' of 'p' is damaged"):
        resolve_verified_version(store, "p")


def test_finetuning_quarantines_invalid_examples_and_rejects_mismatched_resume(
    spark, tmp_path
):
    usable_examples = [
        (speaker, split, made_up.make_recording([(speaker, 600)], seed=seed))
        for speaker in PITCHES
        for seed, split in enumerate(["train", "train", "valid"])
    ]
    invalid_examples = {
        "no_audio": ("ada", "train", None),
        "no_label": (None, "train", made_up.make_recording([("ada", 600)])),
        "rate_too_low": (
            "ada",
            "valid",
            made_up.make_recording([("ada", 600)], rate=400),
        ),
        "too_short": ("nobody else", "train", made_up.make_recording([("ada", 138)])),
    }
    rows = [
        (i, *row)
        for i, row in enumerate([*invalid_examples.values(), *usable_examples])
    ]
    schema = "example_id bigint, label string, split string, audio binary"
    examples_df = local_table(spark, rows, schema)
    store = PackageStore(spark, f"{tmp_path}/store")
    (tmp_path / "network.json").write_bytes(PRETRAINED)
    finetune_args = str(tmp_path), f"{tmp_path}/work", store, "x/network"
    finetune_network(examples_df, *finetune_args, schedule=TrainingSchedule(n_epochs=1))

    quarantine_df = spark.read.parquet(f"{tmp_path}/work/quarantine/examples")
    assert_rows_equal(
        quarantine_df.select("example_id", "reason"), list(enumerate(invalid_examples))
    )
    run_details = with_run_details(store.versions).where("version_no = 2").first()
    assert (run_details.n_train, run_details.n_valid) == (8, 4)
    published_scorer = NetworkScorer.from_store(store, "x/network", f"{tmp_path}/cache")
    validation_df = decode_examples(examples_df.where("split = 'valid'"))
    metrics = evaluate(predict(published_scorer.score(validation_df))).first()
    assert [metrics[name] for name in METRICS] == pytest.approx(
        [run_details[name] for name in METRICS]
    )

    with pytest.raises(ValueError, match=r"differs in \['examples'\]"):
        finetune_network(examples_df.where("example_id != 4"), *finetune_args)
    with pytest.raises(ValueError, match=r"differs in \['momentum'\]"):
        finetune_network(
            examples_df.repartition(3),
            *finetune_args,
            schedule=TrainingSchedule(momentum=0),
        )
