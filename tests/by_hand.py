"""Row-by-row reference implementations of the jobs, independent of the library code."""

import hashlib
import io
import json
import math
import re
import wave
import zipfile
from collections import Counter
from datetime import datetime
from functools import cache, cached_property
from types import SimpleNamespace as Record

import numpy as np
import pyarrow.parquet as pq


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def decode(content: bytes | None) -> Record | None:
    try:
        with wave.open(io.BytesIO(content or b"")) as file:
            channels, sample_width, rate, n_frames, *_ = file.getparams()
            pcm = file.readframes(n_frames)
    except (wave.Error, EOFError):
        return None
    if sample_width != 2 or len(pcm) < n_frames * channels * 2:
        return None
    frames = np.frombuffer(pcm, "<i2").reshape(-1, channels)
    return Record(frames=frames, rate=rate, duration_ms=n_frames * 1000 // rate)


def chunks(audio: Record, start: int | None, end: int | None) -> list[tuple]:
    """Split a span into `(chunk_index, start_ms, end_ms, frames)` chunks within the recording."""
    if start is None or end is None or start < 0:
        return []
    spans = [
        (start_ms, min(start_ms + 2000, end)) for start_ms in range(start, end, 2000)
    ]
    return [
        (
            n,
            start_ms,
            end_ms,
            audio.frames[start_ms * audio.rate // 1000 : end_ms * audio.rate // 1000],
        )
        for n, (start_ms, end_ms) in enumerate(spans)
        if end_ms - start_ms >= 500 and end_ms <= audio.duration_ms
    ]


def features(frames: np.ndarray, rate: int) -> np.ndarray:
    n = rate // 10
    windows = frames.mean(axis=1)[: len(frames) // n * n].reshape(-1, n)
    power = np.abs(np.fft.fft(windows)) ** 2
    log_power = np.log(1 + (power[:, 1:25:2] + power[:, 2:25:2]) / n**2)
    return np.concatenate([log_power.mean(axis=0), log_power.std(axis=0)])


def mel_band_edges() -> list[float]:
    return [700 * (math.exp(i / 81 * math.log(1 + 8000 / 700)) - 1) for i in range(82)]


def mel_features(frames: np.ndarray, rate: int) -> np.ndarray:
    """Compute log-mel features using a direct DFT instead of an FFT."""
    n = rate // 10
    signal = frames.mean(axis=1)
    band_edges = mel_band_edges()
    j, k = np.arange(n), np.arange(n // 2 + 1)
    dft_basis = np.exp(-2j * np.pi * np.outer(k, j) / n) * (
        0.5 - 0.5 * np.cos(2 * np.pi * j / n)
    )
    filterbank = [
        np.interp(k * rate / n, band_edges[b : b + 3], [0, 1, 0]) for b in range(80)
    ]
    windows = (
        signal[start : start + n] for start in range(0, len(signal) - n + 1, n // 2)
    )
    log_power = [
        np.log(1 + filterbank @ np.abs(dft_basis @ window) ** 2 / n**2)
        for window in windows
    ]
    return np.concatenate([np.mean(log_power, axis=0), np.std(log_power, axis=0)])


def ideal_resampled_levels(
    audio: Record, rate: int, cutoff_hz: float
) -> tuple[float, float]:
    """Return `rms` and `step_rms` after resampling to `rate` with an ideal low-pass at `cutoff_hz`."""
    seconds = 2 * (len(audio.frames) // audio.rate + 2)
    spectrum = np.fft.rfft(audio.frames.mean(axis=1), seconds * audio.rate)
    passband = spectrum[: math.ceil(cutoff_hz * seconds)]
    signal = np.fft.irfft(passband, seconds * rate)[
        : len(audio.frames) * rate // audio.rate
    ]
    samples = np.rint(signal * rate / audio.rate).clip(-32768, 32767)
    return math.sqrt(np.mean(samples**2)), math.sqrt(np.mean(np.diff(samples) ** 2))


def logits(model: dict, vector: np.ndarray) -> np.ndarray:
    return np.array(model["weights"]) @ vector + model["bias"]


def probabilities(model: dict, vector: np.ndarray) -> dict[str, float]:
    z = logits(model, vector)
    exp_logits = np.exp(z - z.max())
    return dict(zip(model["labels"], (exp_logits / exp_logits.sum()).tolist()))


def network_probabilities(
    network: dict, frames: np.ndarray, rate: int
) -> dict[str, float] | None:
    """Return the network's label probabilities, or None if inference fails on the audio."""
    n_samples = len(frames) * 500 // rate
    samples = frames.mean(axis=1) / 32768
    if rate != 500:
        samples = [
            samples[n * rate // 500 : (n + 1) * rate // 500].mean()
            for n in range(n_samples)
        ]
    activations = np.array([samples]) / math.sqrt(np.mean(np.square(samples)) + 1e-7)
    for layer in network.get("layers", []):
        weights = np.asarray(layer["weights"])
        kernel_size = weights.shape[2]
        starts = range(0, activations.shape[1] - kernel_size + 1, layer["stride"])
        if not starts:
            return None
        windows = np.array(
            [activations[:, start : start + kernel_size].ravel() for start in starts]
        )
        z = (windows @ weights.reshape(len(weights), -1).T + layer["bias"]).T
        activations = np.tanh(z) if layer["activation"] == "tanh" else np.log(1 + z * z)
    head = network.get("head")
    return head and probabilities(
        {"labels": network["labels"], **head}, activations.mean(axis=1)
    )


def most_likely_label(probs: dict[str, float]) -> str:
    return min(probs, key=lambda label: (-probs[label], label))


def metrics(model: dict, examples: list[Record]) -> tuple:
    """Return count, accuracy, weighted precision and recall, log loss, and macro precision and recall."""
    probs = [probabilities(model, example.features) for example in examples]
    y_true = [example.label for example in examples]
    y_pred = [most_likely_label(p) for p in probs]
    support = Counter(y_true)
    pred_counts = Counter(y_pred)
    true_positives = Counter(
        label for label, pred in zip(y_true, y_pred) if label == pred
    )
    precisions = [
        true_positives[label] / pred_counts[label] if pred_counts[label] else 0
        for label in support
    ]
    recalls = [true_positives[label] / support[label] for label in support]
    scores = (
        true_positives.total() / len(y_true),
        np.average(precisions, weights=list(support.values())),
        np.average(recalls, weights=list(support.values())),
        np.mean(
            [-math.log(max(p.get(label, 0), 1e-15)) for p, label in zip(probs, y_true)]
        ),
        np.mean(precisions),
        np.mean(recalls),
    )
    return len(y_true), *map(float, scores)


def parse_json_array(content: str | bytes, key: str) -> list | None:
    try:
        document = json.loads(content)
    except ValueError:
        return None
    items = document.get(key) if isinstance(document, dict) else None
    return [item or {} for item in items] if isinstance(items, list) else None


def to_milliseconds(item: dict, *keys: str) -> list[int | None]:
    return [None if item.get(key) is None else round(item[key] * 1000) for key in keys]


def annotated_path(path: str) -> str:
    dot = path.rfind(".")
    has_suffix = path.rfind("/") + 1 < dot < len(path) - 1
    return (path[:dot] if has_suffix else path) + "-annotated.json"


class Archive:
    def __init__(self, folder: str):
        self.folder = folder

    @cache
    def rows(self, table: str) -> list[Record]:
        arrow_table = pq.read_table(f"{self.folder}/{table}.parquet")
        return [Record(**row) for row in arrow_table.to_pylist()]

    @cache
    def files(self, table: str, before: datetime | None = None) -> dict:
        return {
            f.path: f.content
            for f in self.rows(table)
            if not before or f.modified_at < before
        }

    @cached_property
    def sessions(self) -> dict[str, Record]:
        return {session.id: session for session in self.rows("meeting_sessions")}

    @cache
    def sound(self, path: str | None) -> Record | None:
        return decode(self.files("audio_files").get(path))

    @cache
    def model(self, top_hash: str) -> dict | None:
        for file in self.rows("package_files"):
            if (file.top_hash, file.logical_key) == (
                top_hash,
                "trained-model/model.json",
            ):
                if (len(file.content), sha256(file.content)) != (
                    file.size,
                    file.sha256,
                ):
                    return None
                labels, weights = (
                    parse_json_array(file.content, key) for key in ("labels", "weights")
                )
                well_formed = labels and np.shape(weights) == (len(labels), 24)
                return json.loads(file.content) if well_formed else None
        return None

    @cache
    def instance_model(self, instance: str) -> dict | None:
        pinned_hashes = [
            pin.top_hash for pin in self.rows("model_pins") if pin.instance == instance
        ]
        pushes = [
            (-push.created_at.timestamp(), push.top_hash)
            for push in self.rows("package_versions")
            if push.package == f"{instance}/model"
            and (not pinned_hashes or push.top_hash in pinned_hashes)
        ]
        return self.model(min(pushes)[1]) if pushes else None

    def error(self, session: Record, before: datetime | None = None) -> str | None:
        transcript = self.files("transcript_files", before).get(session.transcript_path)
        if transcript is None:
            return "missing_transcript"
        if parse_json_array(transcript, "sentences") is None:
            return "bad_transcript"
        if session.audio_path not in self.files("audio_files", before):
            return "missing_audio"
        if self.sound(session.audio_path) is None:
            return "bad_audio"
        return None if self.instance_model(session.instance) else "no_model"

    def annotate(self, session: Record, model: dict) -> list[Record]:
        audio = self.sound(session.audio_path)
        sentences = []
        transcript = self.files("transcript_files")[session.transcript_path]
        for item in parse_json_array(transcript, "sentences"):
            audio_chunks = chunks(
                audio, *to_milliseconds(item, "start_time", "end_time")
            )
            vectors = [features(frames, audio.rate) for *_, frames in audio_chunks]
            sentence = Record(
                text=item.get("text"),
                speaker=item.get("speaker_name"),
                vectors=vectors,
                best=None,
                confidence=None,
            )
            if vectors:
                probs = [probabilities(model, vector) for vector in vectors]
                mean_probs = {
                    label: sum(p[label] for p in probs) / len(audio_chunks)
                    for label in probs[0]
                }
                sentence.best, sentence.confidence = most_likely_label(mean_probs), max(
                    mean_probs.values()
                )
                if round(sentence.confidence, 6) >= 0.75:
                    sentence.speaker = sentence.best
            sentences.append(sentence)
        return sentences

    @cached_property
    def annotated(self) -> dict[str, list[Record]]:
        """The sentences of each error-free session, annotated with its instance's model."""
        return {
            session_id: self.annotate(session, self.instance_model(session.instance))
            for session_id, session in self.sessions.items()
            if not self.error(session)
        }

    def outcome(self, session: Record) -> tuple:
        """Return the error, annotated path, sentence count and count of sentences with a speaker."""
        if error := self.error(session):
            return error, None, None, None
        has_speaker = [
            sentence.speaker is not None for sentence in self.annotated[session.id]
        ]
        path = annotated_path(session.transcript_path).replace(
            "../", f"{sha256(b'..')}/"
        )
        return None, path, len(has_speaker), sum(has_speaker)

    @cache
    def usable(self, *splits: str) -> list[Record]:
        """Return prepared examples with extractable features from the given splits (default: all)."""
        return [
            Record(**vars(example), features=features(audio.frames, audio.rate))
            for example in self.rows("prepared_examples")
            if not splits or example.split in splits
            if (audio := decode(example.audio)) and audio.duration_ms >= 100
        ]

    @cached_property
    def members(self) -> dict[tuple[str, str], bytes]:
        extracted = {}
        for path, content in self.files("annotation_archives").items():
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zip_file:
                    entries = [
                        entry for entry in zip_file.infolist() if not entry.is_dir()
                    ]
                    extracted |= {
                        (path, entry.filename): zip_file.read(entry)
                        for entry in entries
                    }
            except zipfile.BadZipFile:
                continue
        return extracted

    @cached_property
    def dataset(self) -> list[tuple]:
        """One `(origin, source, segment, chunk, conversation, label, start, end, digest)` row per sample."""
        spans = []
        extracted = {"/".join(key): content for key, content in self.members.items()}
        for path, content in (self.files("annotation_files") | extracted).items():
            session = self.sessions.get(path.rpartition("/")[2].removesuffix(".json"))
            if (
                path.endswith(".json")
                and session
                and (audio := self.sound(session.audio_path))
            ):
                for n, item in enumerate(parse_json_array(content, "monologues") or ()):
                    if label := (item.get("speaker") or {}).get("id"):
                        audio_chunks = chunks(
                            audio, *to_milliseconds(item, "start", "end")
                        )
                        spans.append(
                            ("annotation", path, n, session.id, label, audio_chunks)
                        )
        for path, content in self.files("clip_files").items():
            path_match = re.fullmatch(
                r"training-data/diarized/([^/]+)/([^/]+)/[^/]+\.wav", path
            )
            if (
                path_match
                and path_match[1] in self.sessions
                and (audio := decode(content))
            ):
                audio_chunks = chunks(audio, 0, audio.duration_ms)
                spans.append(("clip", path, 0, *path_match.groups(), audio_chunks))
        return [
            (
                origin,
                path,
                segment,
                n,
                conversation,
                label,
                start,
                end,
                sha256(frames.tobytes()),
            )
            for origin, path, segment, conversation, label, audio_chunks in spans
            for n, start, end, frames in audio_chunks
        ]
