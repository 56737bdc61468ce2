"""Tests for mel features and resampling. All signals are synthetic tones or noise."""

import io
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from speakerlake.functions.resampling import Resampler
from speakerlake.functions.wav_stream import build_mono_header, open_recording
from speakerlake.operators.audio import describe_audio, measure_levels
from speakerlake.operators.features import (
    LinearBands,
    MelBands,
    extract_features,
    parse_feature_spec,
)
from speakerlake.plans.annotate import annotate_sessions
from speakerlake.plans.resample import resample_recordings
from speakerlake.queries import media
from speakerlake.sources.in_place import address
from speakerlake.sources.reports import quarantine_table
from tests import by_hand
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.made_up import synthesize_tones, signal_to_wav

RATE_PAIRS = [
    (48_000, 16_000),
    (44_100, 16_000),
    (8000, 16_000),
    (500, 800),
    (1010, 800),
    (997, 331),
]


def resample_in_blocks(
    signal: np.ndarray, source_rate: int, target_rate: int, **kwargs
) -> np.ndarray:
    content = signal_to_wav(signal, source_rate)
    recording, _ = open_recording(io.BytesIO(content), len(content))
    n_frames = len(signal) * target_rate // source_rate
    blocks = Resampler(source_rate, target_rate).convert(
        recording.mono, n_frames, **kwargs
    )
    return np.concatenate(list(blocks))


@pytest.mark.parametrize(
    "rate, channels", [(500, 1), (1010, 2), (16_000, 1), (22_050, 3)]
)
def test_mel_features_match_reference_implementation(rate, channels):
    rng = np.random.default_rng(0)
    window_size = rate // 10
    lengths = [
        window_size,
        window_size + window_size // 2 - 1,
        window_size + window_size // 2,
        7 * window_size + 3,
    ]
    clips = [rng.integers(-32768, 32768, (n, channels)).astype("<i2") for n in lengths]
    clips.append(np.zeros((rate, channels), "<i2"))
    actual = MelBands().encoder()(
        pa.array(clip.tobytes() for clip in clips), rate, channels
    )
    reference = np.array([by_hand.mel_features(clip, rate) for clip in clips])
    assert actual == pytest.approx(reference, abs=1e-8)


def test_mel_features_of_band_limited_signal_match_across_sample_rates(spark):
    rows = [
        (rate, signal_to_wav(synthesize_tones([220, 3100], rate, rate), rate))
        for rate in (8000, 16_000, 44_100)
    ]
    rows += [(0, None), (1, signal_to_wav(np.zeros(1599), 16_000))]
    mel = MelBands(n_bands=40)
    features_df = extract_features(
        spark.createDataFrame(rows, "id int, audio binary"), mel
    )
    results = (
        features_df.withColumn("n_heard", mel.n_heard("sample_rate"))
        .orderBy("id")
        .collect()
    )
    assert [row.problem for row in results] == [
        "no_audio",
        "too_short",
        None,
        None,
        None,
    ]
    assert [row.n_heard for row in results[2:]] == [31, 40, 40]
    for row in results[3:]:
        assert row.features == pytest.approx(results[2].features, abs=0.02)


def test_feature_spec_round_trips_through_settings():
    for spec in (LinearBands(), MelBands(), MelBands(20, 4000)):
        assert parse_feature_spec(spec.settings()) == spec
    assert parse_feature_spec(None) == LinearBands()
    mel = MelBands().settings()
    for invalid_settings in (
        {},
        {"kind": "cepstra"},
        mel | {"hop": 3},
        mel | {"top_hz": 0},
    ):
        with pytest.raises(ValueError):
            parse_feature_spec(invalid_settings)


@pytest.mark.parametrize("source_rate, target_rate", RATE_PAIRS)
def test_resampling_preserves_passband_without_aliasing_or_imaging(
    source_rate, target_rate
):
    min_rate = min(source_rate, target_rate)
    passband_hz = [0.03 * min_rate, 0.399 * min_rate]
    stopband_hz = [
        hz for hz in (0.501 * min_rate, 0.62 * min_rate) if hz < source_rate / 2
    ]
    signal = synthesize_tones(passband_hz + stopband_hz, 2 * source_rate, source_rate)
    actual = resample_in_blocks(signal, source_rate, target_rate)
    reference = synthesize_tones(passband_hz, 2 * target_rate, target_rate)
    # Skip both ends of the signal, where zero padding causes edge effects.
    assert np.abs(actual - reference)[70:-70].max() < 1.5


@pytest.mark.parametrize("source_rate, target_rate", [*RATE_PAIRS, (800, 800)])
def test_resampling_is_independent_of_block_size_and_downmixes_to_mono(
    source_rate, target_rate
):
    mono = np.random.default_rng(0).integers(-9000, 9000, 5003)
    stereo = np.column_stack([mono + 100, mono - 100])
    small_block_result = resample_in_blocks(
        stereo, source_rate, target_rate, block_frames=1
    )
    assert len(small_block_result) == 5003 * target_rate // source_rate
    assert np.allclose(
        small_block_result, resample_in_blocks(mono, source_rate, target_rate)
    )


def test_wav_output_larger_than_4_gib_is_readable(tmp_path):
    # Synthetic data: a sparse file of silence.
    n_frames = 2**31 + 5
    header = build_mono_header(16_000, 2**31 + 5)
    with open(tmp_path / "long.wav", "w+b") as file:
        file.write(header)
        file.seek(len(header) + 2 * (n_frames - 1))
        size = file.tell() + file.write(b"\x07\x00")
        file.seek(0)
        recording, _ = open_recording(file, size)
        assert (recording.sample_rate, recording.n_frames) == (16_000, n_frames)
        assert recording.mono(n_frames - 2, n_frames + 1).tolist() == [0, 7, 0]


def test_resampled_levels_are_bounded_by_ideal_low_pass_filters(
    spark, data_dir, expected
):
    rows = collect_sorted_rows(media.resample_recordings(spark, data_dir))
    recordings = {
        p: audio for p in expected.files("audio_files") if (audio := expected.sound(p))
    }
    expected_rows = [
        (path, audio.rate, len(audio.frames) * 800 // audio.rate)
        for path, audio in recordings.items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected_rows)
    for path, rate, n_frames, *levels in rows:
        assert (levels == [None, None]) == (n_frames < 2)
        if recordings[path].duration_ms >= 1000:
            cutoffs = (fraction * min(rate, 800) for fraction in (0.4, 0.5))
            ideal_levels = [
                by_hand.ideal_resampled_levels(recordings[path], 800, hz)
                for hz in cutoffs
            ]
            for level, *bounds in zip(levels, *ideal_levels):
                assert 0.98 * min(bounds) - 1 <= level <= 1.02 * max(bounds) + 1


def test_resampled_recordings_are_valid_wav_files_usable_for_annotation(
    odd, scorer, tmp_path
):
    full_scale_wav = signal_to_wav(np.tile(np.repeat([32767, -32768], 25), 4000), 500)
    full_scale_df = odd.spark.createDataFrame(
        [("a", None, full_scale_wav)], odd.recordings.schema
    )
    recordings = resample_recordings(
        odd.recordings.union(full_scale_df), 2000, str(tmp_path)
    )
    levels = measure_levels(recordings.withColumn("uri", address()), "uri")
    for path, uri, n_frames, rms, step_rms in collect_sorted_rows(levels):
        audio = by_hand.decode(Path(uri.removeprefix("file:")).read_bytes())
        assert (audio.rate, audio.frames.shape) == (2000, (n_frames, 1))
        if path == "a":
            samples = audio.frames.ravel().astype(float)
            assert (samples.min(), samples.max()) == (-32768, 32767) and step_rms < 4000
            expected_levels = [
                np.sqrt(np.mean(values**2)) for values in (samples, np.diff(samples))
            ]
            assert [rms, step_rms] == pytest.approx(expected_levels)
    unreadable = describe_audio(odd.recordings).select("path", "problem").dropna()
    quarantined = quarantine_table(odd.spark, str(tmp_path), "recordings").read()
    assert_rows_equal(quarantined.select("path", "reason"), unreadable)

    archive = odd.with_tables(audio_files=recordings)
    run = annotate_sessions(archive, f"{tmp_path}/annotated", "city_b", model=scorer)
    sentences = run.annotation.sentences().where("sentence_index IN (0, 4)")
    assert_rows_equal(sentences.select("speaker_name"), [("ada",), ("çel'o",)])
