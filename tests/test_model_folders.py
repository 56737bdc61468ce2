"""Tests for using every model folder type in a single job. All audio and models are synthetic."""

import json

import pytest

from speakerlake.operators import scoring
from speakerlake.operators.features import LinearBands
from speakerlake.operators.pipelines import SpeakerPipeline
from speakerlake.plans.annotate_files import annotate_files
from speakerlake.session import local_table
from tests import made_up
from tests.compare import assert_rows_equal, collect_sorted_rows

TWO_LABELS = b'{"labels": ["a", "b"]}'


def test_each_file_pair_uses_its_own_model_folder_for_any_model_type(spark, tmp_path):
    files = {
        "t.json": made_up.transcript((0, 2), (2, 3)).encode(),
        "a.wav": made_up.make_recording([("ada", 2000), ("bo b", 1000)]),
        "linear/model.json": made_up.model({"first": "ada", "second": "bo b"}),
        "network/network.json": made_up.network(["bo b", "ada"]),
        "network/model.json": made_up.model({"passed over": "ada"}),
        "wide network/network.json": made_up.network(["bo b", "ada"], width=60),
        "no stages/pipeline.json": TWO_LABELS,
        "cut off/pipeline.json": TWO_LABELS[:-1],
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    SpeakerPipeline(("alone",), LinearBands(), None).save(spark, f"{tmp_path}/mllib")

    expected_speakers = {
        "linear": ["first", "second"],
        "network": ["ada", "bo b"],
        "mllib": ["alone"] * 2,
    }
    errors = dict.fromkeys(expected_speakers) | dict.fromkeys(
        ["no stages", "cut off", "absent"], "no_model"
    )
    errors["wide network"] = "model_failed"
    rows = [
        (
            model,
            *(
                f"{tmp_path}/{name}"
                for name in ("t.json", "a.wav", model, f"out/{model}")
            ),
        )
        for model in errors
    ]
    schema = (
        "name string, transcript string, audio string, model string, destination string"
    )
    outcomes_df = annotate_files(local_table(spark, rows, schema))
    assert_rows_equal(
        outcomes_df.selectExpr("name", "split(error, ':')[0]"), list(errors.items())
    )
    outputs = {
        file.name: json.loads(file.read_text()) for file in (tmp_path / "out").iterdir()
    }
    speakers = {
        name: [s["speaker_name"] for s in doc["sentences"]]
        for name, doc in outputs.items()
    }
    assert speakers == expected_speakers


@pytest.mark.parametrize("step", ["with_model_hash", "score_features"])
def test_inlined_models_avoid_join_and_match_joined_results(
    spark, scorer, monkeypatch, capsys, step
):
    packages = ["city_a/model", "city_b/model", "unknown", None]
    schema = "features array<double>, package string"
    features_df = local_table(
        spark, [([0.5] * 24, package) for package in packages], schema
    )
    inline_df = getattr(scorer, step)(features_df)
    monkeypatch.setattr(scoring, "_MAX_INLINE_CHARS", 0)
    joined_df = getattr(scorer, step)(features_df)
    for result_df, has_join in [(inline_df, False), (joined_df, True)]:
        result_df.explain()
        assert ("Join" in capsys.readouterr().out) == has_join
    assert inline_df.columns == joined_df.columns
    assert sorted(collect_sorted_rows(inline_df), key=repr) == sorted(
        collect_sorted_rows(joined_df), key=repr
    )
    assert any(row[-1] for row in collect_sorted_rows(inline_df))
