"""Tests for MLlib models: training, publishing, pulling by hash, and use alongside linear models."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.sql import functions as F

from speakerlake.operators.features import LinearBands, MelBands, decode_examples
from speakerlake.operators.pipelines import (
    SpeakerPipeline,
    fit_pipelines,
    random_forest,
)
from speakerlake.operators.scoring import predict
from speakerlake.plans import models, rollout, train
from speakerlake.plans.annotate import annotate_transcript
from speakerlake.queries import load_specification, training
from speakerlake.session import single_row_df
from speakerlake.sources.archive import Archive
from speakerlake.sources.reports import errors_table, results_table
from speakerlake.sources.store import PackageStore
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.made_up import synthesize_tones, transcript, signal_to_wav

# Two synthetic voices sampled at 16 kHz that differ only in an overtone above 1 kHz.
OVERTONES = {"ada": 1500, "bo": 3000}
FEW_BANDS = MelBands(n_bands=12)


def voice(speaker: str, seed: int) -> np.ndarray:
    noise = np.random.default_rng(seed).normal(0, 300, 8000)
    return synthesize_tones([120, OVERTONES[speaker]], 8000, 16_000) + noise


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (
            n,
            speaker,
            "valid" if n >= 80 else "train",
            signal_to_wav(voice(speaker, n), 16_000),
        )
        for n, speaker in enumerate([*OVERTONES] * 60)
    ]
    df = spark.createDataFrame(rows, "id int, label string, split string, audio binary")
    return df.coalesce(2).withColumn("package", F.lit("city_a/model"))


@pytest.fixture
def store(spark, tmp_path) -> PackageStore:
    return PackageStore(spark, f"{tmp_path}/store")


def test_mel_features_distinguish_speakers_that_linear_bands_cannot(
    odd, examples, store, tmp_path
):
    package = "city_a/model"
    forest = random_forest(8, 4).setFeatureSubsetStrategy("all")
    linear_hash = train.train_and_evaluate(examples, store, package)
    mel_hash = rollout.train_and_evaluate_pipeline(
        examples, forest, store, package, FEW_BANDS
    )
    accuracy = dict(
        train.with_run_details(store.versions).select("top_hash", "accuracy").collect()
    )
    assert (
        len(accuracy) == 4
        and accuracy[linear_hash] <= 0.7
        and accuracy[mel_hash] >= 0.9
    )

    audio = signal_to_wav(np.concatenate([voice("bo", 501), voice("ada", 502)]), 16_000)
    text = transcript((0, 0.5), (0.5, 1))
    archive = Archive(odd.spark, odd.folder, store).with_tables(
        audio_files=odd.spark.createDataFrame(
            [("a", None, audio)], odd.recordings.schema
        ),
        transcript_files=odd.spark.createDataFrame(
            [("t", None, text)], odd.transcripts.schema
        ),
    )
    cache_dir = f"{tmp_path}/cache"
    annotate_transcript(
        archive, "city_a", "t", "a", str(tmp_path), "new", mel_hash, None, cache_dir
    )
    sentences = json.loads((tmp_path / "new").read_text())["sentences"]
    assert [sentence["speaker_name"] for sentence in sentences] == ["bo", "ada"]
    (metadata_path,) = tmp_path.glob(f"cache/pipelines/{mel_hash}/*/pipeline.json")
    assert json.loads(metadata_path.read_text())["features"] == FEW_BANDS.settings()


def test_custom_pipeline_predictions_match_after_save_and_load(
    spark, examples, tmp_path
):
    def build_mlp_pipeline(n_features: int, n_labels: int) -> Pipeline:
        layers = [n_features, 8, n_labels]
        mlp = MultilayerPerceptronClassifier(
            featuresCol="id", layers=layers, maxIter=8, seed=1
        )
        scaler = StandardScaler(withMean=True, inputCol="features", outputCol="id")
        return Pipeline(stages=[scaler, mlp])

    features_df = train.featurize_usable_examples(examples, features=FEW_BANDS)
    trained = fit_pipelines(features_df, build_mlp_pipeline, FEW_BANDS)
    ((package, original),) = trained.items()
    original.save(spark, f"{tmp_path}/model")
    loaded = models.load_local_scorer(spark, f"{tmp_path}/model")
    columns = ["id", "prediction", "confidence"]
    expected_df = predict(original.score_features(features_df)).select(columns)
    assert_rows_equal(
        predict(loaded.score(decode_examples(examples))).select(columns), expected_df
    )

    rollout.verify_predictions_match(trained, trained, features_df)
    forest_pipelines = fit_pipelines(features_df, random_forest(1, 1), FEW_BANDS)
    for pulled in (
        forest_pipelines,
        {},
        {package: replace(original, features=LinearBands())},
    ):
        with pytest.raises(rollout.ModelMismatchError, match="city_a/model"):
            rollout.verify_predictions_match(trained, pulled, features_df)
    with pytest.raises(ValueError, match="must give a `probability`"):
        fit_pipelines(features_df, LinearSVC(maxIter=1), FEW_BANDS)


def test_pull_pipelines_defaults_to_linear_bands_and_skips_invalid_versions(
    spark, store
):
    documents = {
        "plain": '{"labels": ["ada"]}',
        "cut": '{"labels": [',
        "none": '{"labels": []}',
    }
    for package, text in documents.items():
        files = {"trained-model/pipeline.json": text.encode()}
        store.publish_files(files, single_row_df(spark, package=package, message="-"))
    pulled = models.pull_pipelines(store, store.versions)
    expected_pipeline = SpeakerPipeline(
        ("ada",), LinearBands(), None, store.resolve("plain")
    )
    assert pulled == {"plain": expected_pipeline}


def test_rollout_annotates_with_both_new_and_existing_models(
    spark, data_dir, expected, duck
):
    rows = {
        row[:2]: row
        for row in training.roll_out_speech_models(spark, data_dir).collect()
    }
    labels_by_instance = {}
    for example in expected.usable("train"):
        labels_by_instance.setdefault(example.instance, set()).add(example.label)

    dummy_model = {"labels": ["-"], "weights": [[0] * 24], "bias": [0]}
    n_sentences = 0
    for session_id, session in expected.sessions.items():
        labels = labels_by_instance.get(session.instance)
        if expected.error(session) not in (None, "no_model" if labels else None):
            continue
        sentences = (
            expected.annotate(session, dummy_model)
            if labels
            else expected.annotated[session_id]
        )
        n_sentences += len(sentences)
        for row, sentence in (
            (rows[session_id, index], s) for index, s in enumerate(sentences)
        ):
            assert row.features == ("mel" if labels else "bands")
            assert row.n_chunks == len(sentence.vectors)
            if not labels:
                assert_rows_equal(
                    [row[-3:]], [(sentence.best, sentence.confidence, sentence.speaker)]
                )
            elif row.n_chunks:
                assert row.best_label in labels and (
                    len(labels) > 1 or row.confidence == 1
                )
                assert row.speaker_name == row.best_label or row.confidence < 0.75
    assert len(rows) == n_sentences

    if len(expected.usable("train")) >= 500:
        ground_truth = duck.sql(load_specification("label_sentences")).fetchall()
        labeled_rows = [
            (rows[t[:2]], t[2])
            for t in ground_truth
            if t[:2] in rows and rows[t[:2]].n_chunks
        ]
        is_correct = [
            row.best_label == label
            for row, label in labeled_rows
            if row.features == "mel"
        ]
        assert np.mean(is_correct) >= 0.75


@pytest.mark.parametrize(
    "conversations", [["of-c"], []], ids=["one lone label", "no examples"]
)
def test_rollout_reports_every_session_once(
    odd, odd_by_hand, store, tmp_path, conversations
):
    # As in a dataset prepared from the archive, the instance must be derived from the conversation ID.
    dataset_df = odd.examples.where("label = 'ada'").withColumns(
        {
            "instance": F.lit(None).cast("string"),
            "conversation_id": F.explode(F.lit([*conversations, "unknown"])),
        }
    )
    result = rollout.roll_out(odd, dataset_df, random_forest(), store, str(tmp_path))
    assert_rows_equal(
        result.models.select("instance"), [("city_c",)] * len(conversations)
    )
    annotated_ids = [
        (session_id,) for session_id in [*odd_by_hand.annotated, *conversations]
    ]
    assert_rows_equal(
        results_table(odd.spark, str(tmp_path)).read().select("session_id"),
        annotated_ids,
    )
    n_failed = len(collect_sorted_rows(errors_table(odd.spark, str(tmp_path)).read()))
    assert n_failed == len(odd_by_hand.sessions) - len(annotated_ids)
