"""Tests for neural models, using synthetic networks that detect each test speaker's pitch."""

import json
import os
import uuid
from collections import Counter

import numpy as np
import pytest

from speakerlake.network import scorer as network_scorer
from speakerlake.network.finetune import TrainingSchedule, finetune_network
from speakerlake.network.layers import Network
from speakerlake.network.scorer import NetworkScorer
from speakerlake.operators.features import decode_examples
from speakerlake.operators.joins import BROADCAST_LIMIT_CONF
from speakerlake.operators.sessions import extract_session_metadata
from speakerlake.plans.annotate import annotate_sessions, identify_speakers
from speakerlake.plans.train import with_run_details
from speakerlake.queries import annotation, training
from speakerlake.sources.store import PackageStore
from tests import by_hand, made_up
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.made_up import PITCHES

pytest.importorskip("onnxruntime")


def instance_network(expected: by_hand.Archive, instance: str) -> dict | None:
    versions = [
        v
        for v in expected.rows("network_versions")
        if v.package == f"{instance}/network"
    ]
    latest = min(
        versions, key=lambda v: (-v.created_at.timestamp(), v.top_hash), default=None
    )
    files = [
        f
        for f in expected.rows("network_files")
        if latest and f.top_hash == latest.top_hash
    ]
    if not files or any(by_hand.sha256(file.content) != file.sha256 for file in files):
        return None
    (document,) = (
        json.loads(f.content) for f in files if f.logical_key.endswith("network.json")
    )
    for layer in document.get("layers", []):
        layer["weights"] = np.array(layer["weights"])
    return document


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode `(field number, value)` pairs as a protobuf message."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    def encode_field(field_number: int, value) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


@pytest.fixture
def network(tmp_path):
    filters = np.cos(
        2 * np.pi * np.outer([*PITCHES.values()], np.arange(50)) / 500
    ).astype("<f4")
    nodes = [
        ("Unsqueeze", "waves", "axis"),
        ("Conv", "Unsqueeze", "filters"),
        ("Mul", "Conv", "Conv"),
        ("GlobalMaxPool", "Mul"),
        ("Flatten", "GlobalMaxPool"),
        ("Softmax", "Flatten"),
    ]
    float_tensor_type = encode_protobuf((1, encode_protobuf((1, 1))))
    graph = encode_protobuf(
        *(
            (1, encode_protobuf(*((1, name) for name in inputs), (2, op), (4, op)))
            for op, *inputs in nodes
        ),
        (2, "pitches"),
        (5, encode_protobuf((1, 1), (2, 7), (7, 1), (8, "axis"))),
        (
            5,
            encode_protobuf(
                (1, 4), (1, 1), (1, 50), (2, 1), (8, "filters"), (9, filters.tobytes())
            ),
        ),
        (11, encode_protobuf((1, "waves"), (2, float_tensor_type))),
        (12, encode_protobuf((1, "Softmax"), (2, float_tensor_type))),
    )
    folder = tmp_path / "network"
    folder.mkdir()
    (folder / "network.onnx").write_bytes(
        encode_protobuf((1, 7), (7, graph), (8, encode_protobuf((2, 13))))
    )
    (folder / "network.json").write_text(
        json.dumps({"sample_rate": 500, "labels": [*PITCHES]})
    )
    return str(folder)


def test_custom_network_identifies_speakers_at_any_sample_rate(odd, network):
    scorer = NetworkScorer.from_folder(odd.spark, network)
    result = identify_speakers(odd, extract_session_metadata(odd.sessions), scorer)
    session_ids = ("007", "7", "of-f")
    speakers = {0: "ada", 4: "çel'o", 7: "guest"}
    sentences_df = result.sentences().where(
        f"session_id IN {session_ids} AND sentence_index IN {(*speakers,)}"
    )
    expected_rows = [
        (session_id, *item) for session_id in session_ids for item in speakers.items()
    ]
    assert_rows_equal(
        sentences_df.select("session_id", "sentence_index", "speaker_name"),
        expected_rows,
    )
    assert (
        result.sessions.where("session_id = 'sound-cut'").first().error == "bad_audio"
    )


def test_per_instance_networks_match_reference(spark, data_dir, expected):
    instances = {session.instance for session in expected.sessions.values()}
    networks = {name: instance_network(expected, name) for name in instances}
    expected_rows = []
    for session_id, session in expected.sessions.items():
        model, audio = networks[session.instance], expected.sound(session.audio_path)
        if not model or expected.error(session) not in (None, "no_model"):
            continue
        rows = []
        text = expected.files("transcript_files")[session.transcript_path]
        for index, sentence in enumerate(by_hand.parse_json_array(text, "sentences")):
            chunks = by_hand.chunks(
                audio, *by_hand.to_milliseconds(sentence, "start_time", "end_time")
            )
            chunk_probs = [
                by_hand.network_probabilities(model, frames, audio.rate)
                for *_, frames in chunks
            ]
            if None in chunk_probs:
                break
            means = {
                k: np.mean([probs[k] for probs in chunk_probs])
                for k in model["labels"]
                if chunk_probs
            }
            best = by_hand.most_likely_label(means) if means else None
            name = (
                best if means and means[best] >= 0.75 else sentence.get("speaker_name")
            )
            rows.append(
                (
                    session_id,
                    index,
                    len(chunks),
                    best,
                    means and float(means[best]) or None,
                    name,
                )
            )
        else:
            expected_rows += rows
    assert_rows_equal(
        annotation.annotate_with_speech_network(spark, data_dir),
        expected_rows,
        tolerance=1e-4,
    )


def test_model_failure_is_reported_as_session_error(odd, tmp_path):
    scorer = NetworkScorer.per_instance(odd.networks, f"{tmp_path}/networks")
    outcomes_df = annotate_sessions(odd, f"{tmp_path}/output", model=scorer).outcomes
    errors = dict(collect_sorted_rows(outcomes_df.select("session_id", "error")))
    assert (
        errors["b-first"]
        == "model_failed: ValueError: 250 samples are too few for layer 1."
    )
    assert errors["of-c"] == "model_failed: KeyError: 'layers'"
    assert [errors[session_id] for session_id in ("007", "b-undated", "of-d")] == [
        None,
        None,
        "no_model",
    ]


@pytest.mark.parametrize("is_shipped", [True, False])
def test_worker_caches_network_and_retries_failed_load(
    odd, odd_by_hand, tmp_path, configure, monkeypatch, is_shipped
):
    original_load = network_scorer.load_network
    document = made_up.network([*PITCHES])

    def fail_first_load(*args):
        is_first_attempt = not any(tmp_path.glob(f"load-{os.getpid()}-*"))
        (tmp_path / f"load-{os.getpid()}-{uuid.uuid4().hex}").touch()
        if is_first_attempt:
            raise TimeoutError("made to fail once")
        return original_load(*args)

    monkeypatch.setattr(network_scorer, "load_network", fail_first_load)
    configure({} if is_shipped else {BROADCAST_LIMIT_CONF: "1000"})
    (tmp_path / "network.json").write_bytes(document)
    scorer = NetworkScorer.from_folder(odd.spark, str(tmp_path))
    if is_shipped:
        (tmp_path / "network.json").write_text("no longer needed")

    expected_probs = {}
    for example in odd_by_hand.usable():
        audio = by_hand.decode(example.audio)
        probs = by_hand.network_probabilities(
            json.loads(document), audio.frames, audio.rate
        )
        expected_probs[example.example_id] = pytest.approx(
            [probs[label] for label in sorted(probs)]
        )
    slices_df = decode_examples(odd.examples).where("problem IS NULL").repartition(30)
    for _ in range(2):
        assert (
            dict(
                scorer.score(slices_df).select("example_id", "probabilities").collect()
            )
            == expected_probs
        )
    attempts_by_pid = Counter(
        path.name.split("-")[1] for path in tmp_path.glob("load-*")
    )
    assert set(attempts_by_pid.values()) == {2} and len(attempts_by_pid) < 60


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = Network.from_document(json.loads(made_up.network([*PITCHES], width=3)))
    weights = model.flat() + rng.normal(0, 0.1, len(model.flat()))
    batch = rng.normal(size=(3, 137)), np.array([0, 3, 1])
    _, gradient = model.viewing(weights).gradient(*batch)
    for step in rng.normal(0, 1e-6, (5, len(weights))):
        loss_plus, loss_minus = (
            model.viewing(weights + s).gradient(*batch)[0] for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(gradient @ step, rel=1e-5)


def test_finetuned_network_meets_holdout_accuracy_threshold(spark, data_dir):
    initial, evaluated = sorted(
        training.finetune_speech_network(spark, data_dir).collect()
    )
    assert (
        initial.message.endswith("initial storage before eval")
        and initial.accuracy is None
    )
    assert initial.top_hash != evaluated.top_hash and evaluated.accuracy >= 0.65


def test_finetuning_updates_all_layers_and_resumes_from_checkpoints(odd, tmp_path):
    (tmp_path / "network.json").write_bytes(made_up.network([*PITCHES]))
    store = PackageStore(odd.spark, str(tmp_path / "store"))
    work_dir = tmp_path / "work"
    args = odd.examples, str(tmp_path), str(work_dir), store, "x/network"
    finetune_network(*args, schedule=TrainingSchedule(n_epochs=1))
    checkpoint_mtime = (work_dir / "checkpoint-1" / "network.json").stat().st_mtime_ns
    top_hash = finetune_network(*args, schedule=TrainingSchedule(n_epochs=2))
    assert (
        work_dir / "checkpoint-1" / "network.json"
    ).stat().st_mtime_ns == checkpoint_mtime
    assert (
        with_run_details(store.versions).where("version_no = 4").first().accuracy
        >= 0.85
    )

    NetworkScorer.from_store(store, "x/network", str(tmp_path / "cache"))
    cache_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "cache").rglob("*.*")
    }
    assert {path.name for path in cache_mtimes} == {
        "network.json",
        "network.onnx",
        "evaluation.json",
    }
    scorer = NetworkScorer.from_store(store, "x/network", str(tmp_path / "cache"))
    assert cache_mtimes == {path: path.stat().st_mtime_ns for path in cache_mtimes}
    assert scorer.with_model_hash(odd.spark.range(1)).first().model_hash == top_hash

    (published_path,) = (tmp_path / "cache").rglob("network.json")
    before, after = (
        json.loads(p.read_text()) for p in (tmp_path / "network.json", published_path)
    )
    assert all(
        a["weights"] != b["weights"] for a, b in zip(before["layers"], after["layers"])
    )
