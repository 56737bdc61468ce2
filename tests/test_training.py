"""Check features, scores and metrics against reference code, and models by held-out accuracy."""

import json
import math
import re
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from speakerlake.operators.metrics import evaluate
from speakerlake.operators.training import DiscriminantTrainer, LogisticTrainer
from speakerlake.operators.versions import reconstruct_training_runs
from speakerlake.plans import experiments, train
from speakerlake.plans.models import load_models, pull_model
from speakerlake.queries import packages, scores, training
from speakerlake.sources.datasets import write_dataset
from speakerlake.sources.store import PackageStore
from tests import by_hand
from tests.compare import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def featured(odd):
    return train.featurize_usable_examples(odd.examples).withColumn(
        "package", F.lit("x/model")
    )


@pytest.fixture(scope="session")
def scored(expected):
    """Return (example, probabilities) for each usable example whose instance has a model."""
    return [
        (example, by_hand.probabilities(model, example.features))
        for example in expected.usable()
        if (model := expected.instance_model(example.instance))
    ]


def get_min_accuracy(expected) -> float:
    """Return the minimum acceptable accuracy, based on the mean training examples per label."""
    labels = [example.label for example in expected.usable("train")]
    return 0.75 if len(labels) >= 15 * len(set(labels)) else 0.3


def format_eval_message(started_at: str, metrics) -> str:
    return (
        started_at
        + " -- eval acc: {:.5f}, pre: {:.5f}, rec: {:.5f}, loss: {:.5f}".format(
            *metrics
        )
    )


def get_validation_examples(expected, instance):
    return [
        example for example in expected.usable("valid") if example.instance == instance
    ]


def test_features_match_reference_fourier_transform(spark, data_dir, expected):
    expected_rows = [
        (example.example_id, band + 1, *example.features[band::12].tolist())
        for example in expected.usable()
        for band in range(12)
    ]
    assert_rows_equal(training.extract_features(spark, data_dir), expected_rows)


def test_scores_match_stored_model_softmax(spark, data_dir, scored):
    expected_rows = [
        (example.example_id, label, prob, label == by_hand.most_likely_label(probs))
        for example, probs in scored
        for label, prob in probs.items()
    ]
    assert_rows_equal(training.score_chunks(spark, data_dir), expected_rows)


def test_stored_model_metrics_match_reference(spark, data_dir, expected):
    expected_rows = [
        (instance, *by_hand.metrics(model, get_validation_examples(expected, instance)))
        for instance in {example.instance for example in expected.usable("valid")}
        if (model := expected.instance_model(instance))
    ]
    assert_rows_equal(training.evaluate_models(spark, data_dir), expected_rows)


def test_metrics_match_mllib(spark):
    predictions_df = spark.range(500).selectExpr(
        "double(id * id % 5) label",
        "double(id % 3) prediction",
        "1D true_label_probability",
    )
    metrics = evaluate(predictions_df).first()
    for metric_name, mllib_name in [
        ("accuracy", "accuracy"),
        ("precision", "weightedPrecision"),
    ]:
        evaluator = MulticlassClassificationEvaluator(metricName=mllib_name)
        assert metrics[metric_name] == pytest.approx(evaluator.evaluate(predictions_df))
    assert math.copysign(1, metrics.loss) == 1


def test_confusion_matrix(spark, data_dir, scored):
    cells = {}
    for e, probs in scored:
        key = (e.instance, e.split, e.label, by_hand.most_likely_label(probs))
        cells.setdefault(key, []).append(max(probs.values()))
    totals = Counter((e.instance, e.split, e.label) for e, _ in scored)
    expected_rows = [
        (*key, len(c), len(c) / totals[key[:3]], sum(c) / len(c))
        for key, c in cells.items()
    ]
    assert_rows_equal(training.confusion_matrix(spark, data_dir), expected_rows)


def test_calibrated_temperature_minimizes_loss(spark, data_dir, expected, scored):
    eligible = [e for e, probs in scored if e.split == "valid" and e.label in probs]
    rows = collect_sorted_rows(training.calibrate_confidence(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in rows], Counter(e.instance for e in eligible).items()
    )
    for instance, _, loss_before, temperature, loss_after in rows:
        model, examples = expected.instance_model(instance), [
            e for e in eligible if e.instance == instance
        ]
        logits = np.array([by_hand.logits(model, e.features) for e in examples])
        true_logits = logits[
            range(len(examples)), [model["labels"].index(e.label) for e in examples]
        ]
        baseline_loss, calibrated_loss, *grid_losses = (
            np.mean(np.logaddexp.reduce(logits / t, axis=1) - true_logits / t)
            for t in [1, temperature, *np.geomspace(0.25, 8, 1000)]
        )
        assert (loss_before, loss_after) == pytest.approx(
            (baseline_loss, calibrated_loss)
        )
        assert 0.25 <= temperature <= 8 and loss_after <= min(
            loss_before, min(grid_losses) + 1e-5
        )


def test_run_publishes_before_and_after_evaluation(spark, data_dir, expected):
    first, second = collect_sorted_rows(training.train_and_evaluate(spark, data_dir))
    split_sizes = (len(expected.usable("train")), len(expected.usable("valid")))
    started_at = first[2][:19]
    age = datetime.now(UTC) - datetime.fromisoformat(f"{started_at}Z")
    assert 0 <= age.total_seconds() < 600
    assert first == (
        1,
        first[1],
        f"{started_at} -- initial storage before eval",
        *split_sizes,
        *[None] * 4,
    )
    assert second[:5] == (
        2,
        second[1],
        format_eval_message(started_at, second[5:]),
        *split_sizes,
    )
    assert first[1] != second[1] and re.fullmatch("[0-9a-f]{128}", first[1] + second[1])
    assert second[5] == second[7] >= get_min_accuracy(expected)


def test_end_to_end_job_publishes_model_from_annotations(spark, data_dir, expected):
    row = training.prepare_train_evaluate(spark, data_dir).first()
    assert (
        row.n_examples
        == row.n_train + row.n_test + row.n_valid
        == len(expected.dataset)
    )
    assert row.n_conversations == len({example[4] for example in expected.dataset})
    assert row.n_labels == len({example[5] for example in expected.dataset})
    assert row.recall == row.accuracy and re.fullmatch("[0-9a-f]{64}", row.top_hash)
    if row.n_train >= 500 and row.n_valid >= 100:
        assert row.accuracy >= 0.6


def test_stored_classifier_predicts_held_out_examples(spark, data_dir, expected):
    rows = collect_sorted_rows(training.train_classifier(spark, data_dir))
    held_out = [
        (example.example_id, example.label) for example in expected.usable("test")
    ]
    assert_rows_equal([row[:2] for row in rows], held_out)
    train_labels = {example.label for example in expected.usable("train")}
    for _, label, prediction, confidence, true_label_prob in rows:
        assert prediction in train_labels and 0 <= true_label_prob <= confidence <= 1
        assert true_label_prob == confidence or prediction != label
        assert true_label_prob == 0 or label in train_labels
    assert np.mean([row[1] == row[2] for row in rows]) >= get_min_accuracy(expected)


def test_trains_separate_model_per_instance(spark, data_dir, expected):
    train_counts = Counter(example.instance for example in expected.usable("train"))
    train_labels = {
        (example.instance, example.label) for example in expected.usable("train")
    }
    rows = collect_sorted_rows(training.train_per_instance(spark, data_dir))
    valid_examples = [e for e in expected.usable("valid") if e.instance in train_counts]
    expected_rows = [
        (e.example_id, e.instance, e.label, train_counts[e.instance])
        for e in valid_examples
    ]
    assert_rows_equal([row[:4] for row in rows], expected_rows)
    assert all((row[1], row[4]) in train_labels and 0 < row[5] <= 1 for row in rows)
    assert np.mean([row[2] == row[4] for row in rows]) >= get_min_accuracy(expected)


def test_new_model_annotates_every_instance(spark, data_dir, expected):
    model = discriminant(expected.usable("train"))
    expected_rows = [
        (
            session_id,
            index,
            len(sentence.vectors),
            sentence.best,
            sentence.confidence,
            sentence.speaker,
        )
        for session_id, session in expected.sessions.items()
        if expected.error(session) in (None, "no_model")
        for index, sentence in enumerate(expected.annotate(session, model))
    ]
    rows = collect_sorted_rows(training.train_and_annotate(spark, data_dir))
    assert_rows_equal(rows, expected_rows, tolerance=1e-7)
    if len(expected.usable("train")) >= 500:
        true_labels = {
            row[:2]: row[2]
            for row in collect_sorted_rows(scores.label_sentences(spark, data_dir))
        }
        matches = [
            row[3] == true_labels[row[:2]]
            for row in rows
            if row[3] and row[:2] in true_labels
        ]
        assert np.mean(matches) > 0.65


def test_stopped_run_metrics_match_reference(spark, data_dir, expected):
    runs = collect_sorted_rows(
        packages.training_run_history(spark, data_dir).where("status = 'stopped'")
    )
    expected_rows = []
    for package in {run[0] for run in runs}:
        started_at, top_hash = max(run[1:3] for run in runs if run[0] == package)
        instance = package.removesuffix("/model")
        if (model := expected.model(top_hash)) and (
            examples := get_validation_examples(expected, instance)
        ):
            n_valid, *metrics = by_hand.metrics(model, examples)[:5]
            message = format_eval_message(started_at.isoformat(), metrics)
            expected_rows.append(
                (instance, started_at, top_hash, n_valid, *metrics, message)
            )
    assert_rows_equal(
        training.finish_stopped_evaluation(spark, data_dir), expected_rows
    )


def test_tuning_selects_most_accurate_setting(spark, data_dir, expected):
    rows = collect_sorted_rows(training.tune_classifier(spark, data_dir))
    conversation_ids = [example.conversation_id for example in expected.usable("train")]
    assert [row[0] for row in rows] == [1, 2, 3] and len({row[1] for row in rows}) == 3
    assert {row[2:4] for row in rows} == {
        (len(conversation_ids), len(set(conversation_ids)))
    }
    best = max(rows, key=lambda row: row[4])
    assert [row for row in rows if row[6]] == [best]
    assert best[5] == best[4] / best[2] >= get_min_accuracy(expected)


def test_balanced_training_is_compared_per_label(spark, data_dir, expected):
    train_counts, valid_counts = (
        Counter(e.label for e in expected.usable(s)) for s in ("train", "valid")
    )
    min_count = min(train_counts.values())
    expected_rows = [
        ("all", label, train_counts[label], n) for label, n in valid_counts.items()
    ]
    expected_rows += [
        ("equalized", label, min(train_counts[label], min_count), n)
        for label, n in valid_counts.items()
    ]
    rows = collect_sorted_rows(training.compare_equalized_training(spark, data_dir))
    assert_rows_equal([row[:4] for row in rows], expected_rows)
    for *_, n_train, n_valid, n_correct, recall in rows:
        assert recall == n_correct / n_valid and (n_train or not n_correct)
    accuracy = sum(row[4] for row in rows if row[0] == "all") / valid_counts.total()
    assert accuracy >= get_min_accuracy(expected)


def test_both_trainers_reach_min_accuracy(spark, data_dir, expected):
    rows = collect_sorted_rows(training.compare_trainers(spark, data_dir))
    n_valid = len(expected.usable("valid"))
    assert [row[:2] for row in rows] == [
        ("discriminant", n_valid),
        ("logistic", n_valid),
    ]
    assert min(row[2] for row in rows) >= get_min_accuracy(expected)


def discriminant(examples, shrinkage: float = 0.1) -> dict:
    """Fit a reference LDA model in memory, using the pooled within-class covariance."""
    features = np.array([example.features for example in examples])
    true_labels = [example.label for example in examples]
    labels, label_indices, counts = np.unique(
        true_labels, return_inverse=True, return_counts=True
    )
    means = np.array(
        [features[label_indices == i].mean(axis=0) for i in range(len(labels))]
    )
    cov = np.cov((features - means[label_indices]).T, bias=True)
    cov = (1 - shrinkage) * cov + (shrinkage * cov.diagonal().mean() + 1e-6) * np.eye(
        24
    )
    weights = means @ np.linalg.inv(cov)
    bias = np.log(counts / len(features)) - np.diag(weights @ means.T) / 2
    return {"labels": labels.tolist(), "weights": weights, "bias": bias}


def test_cross_validation_makes_out_of_fold_predictions(
    odd, odd_dir, featured, tmp_path
):
    shrinkages = (0.9, 0.2)
    train_df = featured.where("split = 'train'")
    report_df = experiments.tune_shrinkage(train_df, str(tmp_path), shrinkages)
    predictions_df = odd.spark.read.parquet(f"{tmp_path}/predictions")
    folds = dict(collect_sorted_rows(predictions_df.select("conversation_id", "fold")))
    examples = by_hand.Archive(odd_dir).usable("train")
    expected_rows = []
    for setting_no, shrinkage in enumerate(shrinkages, start=1):
        for example in examples:
            fold = folds[example.conversation_id]
            train_examples = [
                other for other in examples if folds[other.conversation_id] != fold
            ]
            model = discriminant(train_examples, shrinkage)
            probs = by_hand.probabilities(model, example.features)
            expected_rows.append(
                (setting_no, example.example_id, fold, probs[example.label])
            )
    assert_rows_equal(
        predictions_df.select(
            "setting_no", "example_id", "fold", "true_label_probability"
        ),
        expected_rows,
    )

    saved_model = json.loads((tmp_path / "trained-model" / "model.json").read_text())
    expected_model = discriminant(
        examples, shrinkages[report_df.where("chosen").first().setting_no - 1]
    )
    assert np.allclose(saved_model["weights"], expected_model["weights"])


@pytest.mark.parametrize(
    "trainer", [DiscriminantTrainer(), LogisticTrainer()], ids=repr
)
def test_fit_handles_single_label_with_identical_examples(featured, trainer):
    fitted = trainer.fit(
        featured.where("instance = 'city_b' AND split = 'train'")
    ).first()
    assert fitted.n_train == 2
    assert by_hand.probabilities(json.loads(fitted.document), np.ones(24)) == {
        "ada": 1.0
    }


def test_published_model_reproduces_recorded_metrics(odd, odd_dir, tmp_path):
    store = PackageStore(odd.spark, f"{tmp_path}/store")
    dataset_path = f"{tmp_path}/dataset"
    write_dataset(odd.examples, dataset_path)
    top_hash = train.train_and_evaluate(
        dataset_path, store, "x/model", "mine", report_folder=str(tmp_path)
    )
    pull_model(store, "x/model", f"{tmp_path}/pulled", model_folder="mine")
    model, recorded_metrics = (
        json.loads((tmp_path / "pulled" / name).read_text())
        for name in ("model.json", "evaluation.json")
    )
    recomputed_metrics = by_hand.metrics(
        model, by_hand.Archive(odd_dir).usable("valid")
    )[:5]
    metric_names = ("n_valid", "accuracy", "precision", "recall", "loss")
    assert [recorded_metrics[name] for name in metric_names] == pytest.approx(
        recomputed_metrics
    )
    runs_df = reconstruct_training_runs(store.versions)
    assert_rows_equal(runs_df.select("eval_hash", "status"), [(top_hash, "evaluated")])
    quarantined_df = odd.spark.read.parquet(f"{tmp_path}/quarantine/examples")
    expected_reasons = [(-1, "no_audio"), (-2, "cut_off"), (-3, "too_short")]
    assert_rows_equal(quarantined_df.select("example_id", "reason"), expected_reasons)


def test_failed_evaluation_leaves_loadable_model(odd, tmp_path, monkeypatch):
    store = PackageStore(odd.spark, str(tmp_path))
    monkeypatch.setattr(train, "evaluate", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        train.train_and_evaluate(odd.examples, store, "x/model")
    assert reconstruct_training_runs(store.versions).first().status == "stopped"
    assert load_models(store, store.version("x/model")).count() == 1


@pytest.mark.parametrize("split", ["train", "valid"])
def test_empty_split_raises_before_publishing(odd, tmp_path, split):
    store = PackageStore(odd.spark, str(tmp_path))
    null_audio_df = odd.examples.withColumn(
        "audio", F.expr(f"if(split = '{split}', NULL, audio)")
    )
    with pytest.raises(train.EmptySplitError, match=split):
        train.train_and_evaluate(null_audio_df, store, "x/model")
    assert store.versions.isEmpty()


def test_end_to_end_job_keeps_dataset_on_empty_split(odd, tmp_path):
    store = PackageStore(odd.spark, str(tmp_path / "store"))
    one_conversation = odd.with_tables(
        meeting_sessions=odd.sessions.where("id = '007'")
    )
    with pytest.raises(train.EmptySplitError):
        train.prepare_train_evaluate(one_conversation, str(tmp_path), store, "x/model")
    assert (
        store.versions.isEmpty()
        and odd.spark.read.parquet(f"{tmp_path}/dataset").count()
    )


def test_finishing_stopped_run_is_idempotent(odd, tmp_path):
    store = PackageStore(odd.spark, str(tmp_path))
    assert train.finish_stopped_evaluations(odd, store).count() == 1
    assert train.finish_stopped_evaluations(odd, store).isEmpty()
    assert store.versions.count() == 1
    published_df = store.files_of(store.version("city_a/model"))
    files = dict(collect_sorted_rows(published_df.select("logical_key", "content")))
    assert json.loads(files.pop("trained-model/evaluation.json"))["n_valid"] == 18
    assert "trained-model/model.json" in files and "trained-model/runs/0/x" not in files
    assert files.items() <= set(
        collect_sorted_rows(odd.package_files.select("logical_key", "content"))
    )
