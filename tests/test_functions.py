"""Edge case tests for column expressions. All malformed input is synthetic."""

import io
import json
import struct
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from speakerlake.functions import documents, messages, paths, times, wav
from speakerlake.functions.wav_stream import open_recording
from speakerlake.operators.features import extract_features
from speakerlake.operators.sessions import filter_sessions
from speakerlake.operators.transcripts import find_invalid_transcripts
from tests import by_hand
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.made_up import block, format_block, model, make_riff

DATA_CHUNK = block(b"data", bytes(range(200)) * 5)
PLAIN_WAV = make_riff(format_block(), DATA_CHUNK)


def evaluate_columns(spark, data_type: str, values, *columns) -> list[tuple]:
    """Evaluate `columns` on a DataFrame that holds `values` in a column named `value`."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [tuple(row) for row in df.coalesce(1).select(*columns).collect()]


def assert_seek_matches_slice(spark, files) -> None:
    """Assert that reading from a file handle matches slicing the same bytes in a DataFrame."""
    expected_rows = []
    for file in files:
        recording, error = open_recording(
            None if file is None else io.BytesIO(file), len(file or "")
        )
        expected_rows.append(
            (
                error,
                *(recording.cut(0, recording.duration_ms) if recording else [None] * 3),
            )
        )
    chunks = evaluate_columns(
        spark, "binary", files, wav.split_into_chunks("value", 10**9)
    )
    assert [
        (error, rate, channels, pcm) for _, error, channels, rate, _, pcm in chunks
    ] == expected_rows


def extensible_format_block(encoding: int) -> bytes:
    return format_block(
        encoding=0xFFFE, extra=struct.pack("<HHIH14x", 22, 16, 0, encoding)
    )


def test_parses_wav_metadata_for_any_chunk_layout(spark):
    one_second = (None, 1, 500, 500, 1000)
    cases = {
        PLAIN_WAV: one_second,
        PLAIN_WAV + b"trailing": one_second,
        PLAIN_WAV[:4] + bytes(4) + PLAIN_WAV[8:]: one_second,
        make_riff(block(b"JUNK", b"data\0"), format_block(), DATA_CHUNK): one_second,
        make_riff(format_block(), block(b"pad ", b"") * 500, DATA_CHUNK): one_second,
        make_riff(
            format_block(extra=bytes(2)), DATA_CHUNK, block(b"data", b"")
        ): one_second,
        make_riff(DATA_CHUNK, format_block()): one_second,
        make_riff(extensible_format_block(1), DATA_CHUNK): one_second,
        make_riff(format_block(44100, 3), DATA_CHUNK): (None, 3, 44100, 166, 3),
        make_riff(format_block(), block(b"data", b"")): (None, 1, 500, 0, 0),
        make_riff(format_block(), block(b"data", b"odd"))[:-1]: (None, 1, 500, 1, 2),
    }
    assert evaluate_columns(
        spark, "binary", cases, wav.parse_metadata("value")
    ) == list(cases.values())
    assert_seek_matches_slice(spark, cases)


def test_invalid_wav_files_report_error_reason(spark):
    cases = {
        None: "no_audio",
        b"": "empty",
        b"RIFX" + PLAIN_WAV[4:]: "not_wav",
        make_riff(DATA_CHUNK): "incomplete_header",
        make_riff(block(b"fmt ", bytes(14)), DATA_CHUNK): "incomplete_header",
        make_riff(
            b"LIST\xff\xff\xff\xff", format_block(), DATA_CHUNK
        ): "incomplete_header",
        make_riff(format_block(encoding=3), DATA_CHUNK): "not_16_bit_pcm",
        make_riff(extensible_format_block(3), DATA_CHUNK): "not_16_bit_pcm",
        make_riff(format_block(bits=24), DATA_CHUNK): "not_16_bit_pcm",
        make_riff(format_block(channels=0), DATA_CHUNK): "not_16_bit_pcm",
        make_riff(format_block(rate=0), DATA_CHUNK): "not_16_bit_pcm",
        make_riff(format_block(), b"data\xff\xff\xff\xff"): "cut_off",
        PLAIN_WAV[:-1]: "cut_off",
    }
    expected_rows = [(error, None, None, None, None) for error in cases.values()]
    assert (
        evaluate_columns(spark, "binary", cases, wav.parse_metadata("value"))
        == expected_rows
    )
    assert_seek_matches_slice(spark, cases)


def test_truncated_or_corrupt_wav_header_does_not_fail_job(spark):
    truncated = [PLAIN_WAV[:n] for n in range(60)]
    assert all(
        row[0]
        for row in evaluate_columns(spark, "binary", truncated, wav.decode("value"))
    )
    boundary_bytes = (b"\0", b"\1", b"\x7f", b"\xff")
    corrupted = [
        PLAIN_WAV[:n] + byte + PLAIN_WAV[n + 1 :]
        for n in range(44)
        for byte in boundary_bytes
    ]
    assert evaluate_columns(
        spark, "binary", corrupted, wav.split_into_chunks("value", 2000)
    )
    assert_seek_matches_slice(spark, truncated + corrupted)
    examples_df = spark.createDataFrame(
        [(audio,) for audio in corrupted], "audio binary"
    )
    assert (
        extract_features(examples_df)
        .where("(problem IS NULL) = (features IS NULL)")
        .isEmpty()
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.binary(max_size=40), st.integers(1, 384_000), st.integers(1, 300))
    )
)
def test_wav_encode_decode_round_trip(spark, formats):
    rows = [(pcm * 2 * channels, rate, channels) for pcm, rate, channels in formats]
    pcm_df = spark.createDataFrame(
        rows, "pcm binary, sample_rate int, channels int"
    ).coalesce(1)
    encoded_df = pcm_df.select(wav.encode().alias("audio"))
    assert_rows_equal(
        encoded_df,
        [(make_riff(format_block(r, c), block(b"data", pcm)),) for pcm, r, c in rows],
    )
    assert_rows_equal(
        encoded_df.select(wav.decode("audio")).select(pcm_df.columns), rows
    )


def test_transcript_must_be_single_json_object(spark):
    cases = {
        ' {"sentences": []}\n': None,
        '{"sentences": [], "end_of_text": true}': None,
        '{"sentences": [], "end_of_text": "x", "unused": {}}': None,
        "": "empty",
        "null": "not_a_json_object",
        '{"sentences": []} x': "not_a_json_object",
        '{"sentences": []},{"sentences": []}': "not_a_json_object",
        '{"sentences": []},{}]': "not_a_json_object",
        '{"sentences": []},{"end_of_text":true}] junk': "not_a_json_object",
        '{"sentences": [{"start_time": NaN}]}': "not_a_json_object",
        '{"sentences": [{"text": "a"}], "more":': "not_a_json_object",
        '{"sentences": null}': "no_sentences_array",
        '{"sentences": {}}': "no_sentences_array",
        '{"Sentences": []}': "no_sentences_array",
    }
    files_df = spark.createDataFrame(
        [(text, text) for text in cases], "path string, content string"
    )
    assert_rows_equal(
        find_invalid_transcripts(files_df), [case for case in cases.items() if case[1]]
    )


def test_invalid_sentence_times_parse_as_null(spark):
    text = '{"sentences": [{"start_time": "x", "end_time": 1e400}, {"start_time": -1.0006e0}]}'
    sentences = F.inline(documents.parse_transcript_sentences("value"))
    assert evaluate_columns(spark, "string", [text], sentences) == [
        (None,) * 4,
        (-1001, None, None, None),
    ]


def test_type_mismatch_yields_null_without_affecting_other_elements(spark):
    text = '{"sentences": [1, "two", [3], {"text": "four", "end_time": 4}]}'
    sentences = evaluate_columns(
        spark, "string", [text], F.inline(documents.parse_transcript_sentences("value"))
    )
    assert sentences == [(None,) * 4] * 3 + [(None, 4000, "four", None)]
    text = '{"monologues": [{"speaker": ["a"], "end": 1}, {"speaker": {"id": "b"}, "start": {}}]}'
    segments = evaluate_columns(
        spark, "string", [text], F.inline(documents.parse_annotation_segments("value"))
    )
    assert segments == [(None, None, 1000), ("b", None, None)]


def test_only_well_formed_models_are_loaded(spark):
    valid_model = json.loads(model({"b": "ada", "a": "guest"}))
    invalid_overrides = [
        {"labels": [], "weights": [], "bias": []},
        {"labels": ["a", "a"]},
        {"labels": ["a", None]},
        {"labels": ["a", 1]},
        {"labels": None},
        {"bias": [0]},
        {"bias": [0, None]},
        {"bias": [0, "1"]},
        {"weights": valid_model["weights"][:1]},
        {"weights": [[0] * 24, [0] * 23]},
        {"weights": [[0] * 24, None]},
    ]
    files = [
        json.dumps(valid_model | override).encode()
        for override in [{}, *invalid_overrides]
    ] + [b"\xff", b""]
    valid_row, *invalid_rows = evaluate_columns(
        spark, "binary", files, documents.parse_linear_model("value")["label"]
    )
    assert valid_row == (["a", "b"],)
    assert invalid_rows == [(None,)] * len(invalid_rows)


def test_annotated_paths(spark):
    stems = {
        "d/t.json": "d/t",
        "d/a.b.json": "d/a.b",
        "d.v1/bare": "d.v1/bare",
        "d/.hidden": "d/.hidden",
        ".hidden.json": ".hidden",
        "d/dot.": "d/dot.",
        "d/t.json\n": "d/t",
    }
    expected_rows = [(f"{stem}-annotated.json",) for stem in stems.values()]
    assert (
        evaluate_columns(spark, "string", stems, paths.annotated_path("value"))
        == expected_rows
    )


def test_run_folders_and_result_names():
    started_at = datetime(2022, 6, 29, 11, 14, 42, 5, tzinfo=UTC)
    assert (
        paths.run_folder("s3a://bucket/runs/", started_at)
        == "s3a://bucket/runs/20220629T111442"
    )
    assert (
        paths.results_name("2021-01-01")
        == "results--start_2021-01-01--end_None.parquet"
    )


def test_eval_message_round_trips_in_utc(spark):
    # This time falls in a daylight saving gap in the session time zone.
    run_df = spark.sql(
        """SELECT TIMESTAMP'2021-03-14 02:30:05Z' started_at, 0.015625D accuracy, 1D precision,
            double('nan') recall, 34.538776D loss"""
    )
    message_df = run_df.select(messages.eval_message().alias("message"))
    text = "2021-03-14T02:30:05 -- eval acc: 0.01562, pre: 1.00000, rec: nan, loss: 34.53878"
    expected_row = (
        text,
        datetime(2021, 3, 14, 2, 30, 5),
        True,
        0.01562,
        1.0,
        None,
        34.53878,
    )
    assert_rows_equal(
        message_df.withColumns(messages.parse_training_message()), [expected_row]
    )


@pytest.mark.parametrize(
    "moment",
    ["2022-01-01", "2021-12-31T16:00:00-08:00", date(2022, 1, 1), datetime(2022, 1, 1)],
)
def test_to_utc_accepts_string_date_or_datetime(moment):
    assert times.to_utc(moment) == datetime(2022, 1, 1, tzinfo=UTC)


def test_adjacent_date_ranges_do_not_overlap(odd):
    before = collect_sorted_rows(filter_sessions(odd.sessions, end="2022-01-01"))
    after = collect_sorted_rows(filter_sessions(odd.sessions, start="2022-01-01"))
    assert "1e3" in {row[0] for row in after}
    assert_rows_equal(before + after, odd.sessions.dropna(subset="session_datetime"))
    assert_rows_equal(filter_sessions(odd.sessions), odd.sessions)


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 9) | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(
        st.sampled_from(["sentences", "text", "end_time", "x"]), children, max_size=3
    ),
)
SENTENCE_LISTS = st.fixed_dictionaries(
    {"sentences": st.lists(JSON_VALUES), "x": JSON_VALUES}
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(SENTENCE_LISTS | JSON_VALUES, min_size=5))
def test_parser_matches_python_on_complete_and_truncated_json(spark, values):
    json_texts = [json.dumps(value) for value in values]
    prefixes = [text[:n] for text in json_texts for n in range(len(text) + 1)]
    parsed = [by_hand.parse_json_array(text, "sentences") for text in prefixes]
    expected_rows = [
        (None if sentences is None else len(sentences),) for sentences in parsed
    ]
    assert (
        evaluate_columns(
            spark,
            "string",
            prefixes,
            F.size(documents.parse_transcript_sentences("value")),
        )
        == expected_rows
    )
