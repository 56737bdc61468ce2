"""Builders for synthetic audio and documents. All voices, names and texts are fictional."""

import io
import json
import struct
import warnings
import zipfile
from collections.abc import Sequence

import numpy as np

# Tone frequency in Hz per speaker. Each voice is simulated as a sine wave plus noise.
PITCHES = {"ada": 30, "bo b": 90, "çel'o": 150, "guest": 210}


def synthesize_speech(
    turns: Sequence[tuple[str, int]], rate: int = 500, channels: int = 1, seed: int = 0
):
    """Return 16-bit PCM bytes for a sequence of `(speaker, duration_ms)` turns."""
    pitch = np.concatenate(
        [np.full(ms * rate // 1000, PITCHES[speaker]) for speaker, ms in turns]
    )
    tone = 3000 * np.sin(2 * np.pi * pitch * np.arange(len(pitch)) / rate)
    noise = np.random.default_rng(seed).normal(0, 300, (len(pitch), channels))
    return (tone[:, None] + noise).astype("<i2").tobytes()


def block(tag: bytes, body: bytes) -> bytes:
    return tag + struct.pack("<I", len(body)) + body + b"\0" * (len(body) % 2)


def format_block(rate=500, channels=1, bits=16, encoding=1, extra=b"") -> bytes:
    frame_size = channels * bits // 8
    fields = struct.pack(
        "<HHIIHH", encoding, channels, rate, rate * frame_size, frame_size, bits
    )
    return block(b"fmt ", fields + extra)


def make_riff(*blocks: bytes) -> bytes:
    return block(b"RIFF", b"WAVE" + b"".join(blocks))


def make_recording(
    turns, rate: int = 500, channels: int = 1, seed: int = 0, notes: bytes = b""
):
    data_block = block(b"data", synthesize_speech(turns, rate, channels, seed))
    return make_riff(format_block(rate, channels), notes, data_block)


def synthesize_tones(pitches: Sequence[float], n_frames: int, rate: int) -> np.ndarray:
    return sum(
        3000 * np.sin(2 * np.pi * pitch * np.arange(n_frames) / rate)
        for pitch in pitches
    )


def signal_to_wav(signal: np.ndarray, rate: int) -> bytes:
    """Encode a signal of shape `(frames,)` or `(frames, channels)` as 16-bit PCM WAV."""
    frames = np.rint(signal).astype("<i2").reshape(len(signal), -1)
    return make_riff(
        format_block(rate, frames.shape[1]), block(b"data", frames.tobytes())
    )


def transcript(*sentences: tuple | dict | None, **fields) -> str:
    """Build transcript JSON from `(start_sec, end_sec[, speaker])` tuples or raw JSON values."""

    def to_json_value(n: int, sentence):
        if not isinstance(sentence, tuple):
            return sentence
        attrs = dict(zip(("start_time", "end_time", "speaker_name"), sentence))
        return {
            "index": n + 1,
            **attrs,
            "text": f"Line {n},\n“so”",
            "words": [{"w": None}],
        }

    records = [to_json_value(n, sentence) for n, sentence in enumerate(sentences)]
    return json.dumps({"source": None, "sentences": records, **fields}, indent=1)


def annotation(*monologues: tuple | None) -> str:
    records = [
        m and {"speaker": {"id": m[0]}, "start": m[1], "end": m[2]} for m in monologues
    ]
    return json.dumps({"format": 2, "monologues": records}, ensure_ascii=False)


def model(voice_by_label: dict[str, str], gain: float = 1.0) -> bytes:
    """Build a serialized linear model that predicts each label for its mapped voice."""
    weights = np.zeros((len(voice_by_label), 24))
    for row, voice in zip(weights, voice_by_label.values()):
        row[(PITCHES[voice] - 10) // 20] = gain
    document = {
        "labels": [*voice_by_label],
        "weights": weights.tolist(),
        "bias": [0] * len(voice_by_label),
    }
    return json.dumps(document, ensure_ascii=False).encode()


def network(voices: Sequence[str], width: int = 1) -> bytes:
    """Build a serialized network that detects each voice by its pitch.

    The network requires at least `40 + 10 * width` input samples.
    """
    angles = (
        2 * np.pi * np.outer([PITCHES[voice] for voice in voices], np.arange(50)) / 500
    )
    filters = np.concatenate([np.cos(angles), np.sin(angles)])
    identity = np.eye(len(voices))
    pooling = np.repeat(np.hstack([identity, identity])[:, :, None], width, axis=2) / (
        8 * width
    )
    layers = [
        {
            "stride": stride,
            "activation": name,
            "weights": w.tolist(),
            "bias": [0.01] * len(w),
        }
        for stride, name, w in [
            (10, "log_power", filters[:, None] / 5),
            (2, "tanh", pooling),
        ]
    ]
    head = {"weights": (9 * identity).tolist(), "bias": [0] * len(voices)}
    return json.dumps({"labels": voices, "layers": layers, "head": head}).encode()


def packed(
    *members: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()
