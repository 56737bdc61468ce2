"""Queries that train speaker models and evaluate new and stored models on prepared examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.functions.messages import METRICS
from speakerlake.functions.paths import model_package, package_instance
from speakerlake.network.finetune import finetune_network
from speakerlake.operators import features, metrics
from speakerlake.operators.annotate import AnnotationRules
from speakerlake.operators.examples import SPLITS
from speakerlake.operators.pipelines import random_forest
from speakerlake.operators.scoring import (
    LinearScorer,
    explode_label_probabilities,
    predict,
)
from speakerlake.operators.training import DiscriminantTrainer, LogisticTrainer
from speakerlake.operators.transcripts import SENTENCE_KEY
from speakerlake.plans import experiments, rollout, train
from speakerlake.plans.annotate import annotate_sessions
from speakerlake.plans.models import load_models, pull_model, load_stored_linear_scorer
from speakerlake.plans.snapshots import resolve_verified_version
from speakerlake.scratch import new_scratch_path
from speakerlake.sources.archive import Archive
from speakerlake.sources.datasets import read_dataset
from speakerlake.sources.store import PackageStore

MODEL_PACKAGE = "meetings/model"
NETWORK_PACKAGE = "meetings/network"
PRETRAINED_PACKAGE = "pretrained/network"


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate one model, and list the two versions that the run published."""
    folder = new_scratch_path(spark, "train")
    store = PackageStore(spark, f"{folder}/store")
    examples_df = Archive(spark, data_dir).examples
    train.train_and_evaluate(examples_df, store, MODEL_PACKAGE, report_folder=folder)
    return _list_published_versions(store)


def train_and_evaluate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a random forest on mel features, and list the two published versions."""
    folder = new_scratch_path(spark, "train_forest")
    store = PackageStore(spark, f"{folder}/store")
    examples_df = Archive(spark, data_dir).examples
    rollout.train_and_evaluate_pipeline(
        examples_df, random_forest(), store, MODEL_PACKAGE, report_folder=folder
    )
    return _list_published_versions(store)


def roll_out_speech_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a mel-feature random forest per instance with labeled audio; annotate the archive."""
    archive = Archive(spark, data_dir)
    folder = new_scratch_path(spark, "roll_out")
    store = PackageStore(spark, f"{folder}/store")
    result = rollout.roll_out(
        archive, archive.examples, random_forest(), store, f"{folder}/output"
    )
    return result.run.annotation.sentences("package", "model_hash").select(
        *SENTENCE_KEY,
        result.scorer.feature_kind().alias("features"),
        F.col("model_hash").alias("top_hash"),
        *("n_chunks", "best_label", "confidence", "speaker_name"),
    )


def finetune_speech_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the pretrained network on the examples, and list the two published versions."""
    archive = Archive(spark, data_dir)
    folder = new_scratch_path(spark, "finetune")
    store = PackageStore(spark, f"{folder}/store")
    pretrained_dir = f"{folder}/pretrained"
    top_hash = resolve_verified_version(archive.networks, PRETRAINED_PACKAGE)
    pull_model(archive.networks, PRETRAINED_PACKAGE, pretrained_dir, top_hash)
    finetune_network(
        archive.examples, pretrained_dir, f"{folder}/work", store, NETWORK_PACKAGE
    )
    return _list_published_versions(store)


def prepare_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a model from annotations and clips; return dataset counts and metrics."""
    folder = new_scratch_path(spark, "prepare_train")
    store = PackageStore(spark, f"{folder}/store")
    top_hash = train.prepare_train_evaluate(
        Archive(spark, data_dir), folder, store, MODEL_PACKAGE
    )
    version_df = train.with_run_details(store.versions).where(
        F.col("top_hash") == top_hash
    )
    counts_df = read_dataset(spark, f"{folder}/dataset").agg(
        F.count("*").alias("n_examples"),
        F.count_distinct("label").alias("n_labels"),
        F.count_distinct("conversation_id").alias("n_conversations"),
        *(F.expr(f"count_if(split = '{split}') AS n_{split}") for split in SPLITS),
    )
    result = version_df.select(F.struct(*METRICS, "top_hash")).scalar()
    return counts_df.withColumn("result", result).select(*counts_df.columns, "result.*")


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish one model, then reload it and predict on the test split."""
    store = PackageStore(spark, new_scratch_path(spark, "store"))
    examples_df = _read_example_splits(spark, data_dir, "train", "test").withColumn(
        "package", F.lit(MODEL_PACKAGE)
    )
    features_df = train.featurize_usable_examples(examples_df, required=["train"])
    published_df = train.train_and_publish(features_df.where("split = 'train'"), store)
    scorer = LinearScorer(load_models(store, published_df))
    return predict(scorer.score_features(features_df.where("split = 'test'"))).select(
        "example_id", "label", "prediction", "confidence", "true_label_probability"
    )


def train_per_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a model for each instance, then predict on its validation split."""
    folder = new_scratch_path(spark, "train_per_instance")
    store = PackageStore(spark, f"{folder}/store")
    features_df = train.featurize_usable_examples(
        _read_example_splits(spark, data_dir, "train", "valid")
    )
    published_df = train.train_per_instance(features_df, store, folder)
    validation_df = features_df.where("split = 'valid'").join(
        published_df.drop("top_hash"), "instance"
    )
    return predict(
        LinearScorer(load_models(store, published_df)).score_features(validation_df)
    ).select("example_id", "instance", "label", "n_train", "prediction", "confidence")


def train_and_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish one model, load it by hash, and use it to annotate every instance."""
    archive = Archive(spark, data_dir)
    folder = new_scratch_path(spark, "train_and_annotate")
    store = PackageStore(spark, f"{folder}/store")
    examples_df = _read_example_splits(spark, data_dir, "train").withColumn(
        "package", F.lit(MODEL_PACKAGE)
    )
    published_df = train.train_and_publish(
        train.featurize_usable_examples(examples_df, required=["train"]), store
    )

    packages_df = archive.sessions.select(model_package().alias("package")).distinct()
    pins_df = packages_df.withColumn(
        "top_hash", published_df.select("top_hash").scalar()
    )
    scorer = LinearScorer(load_models(store, pins_df))
    run = annotate_sessions(
        archive, f"{folder}/output", model=scorer, rules=AnnotationRules(digits=None)
    )
    return run.annotation.sentences().select(
        *SENTENCE_KEY, "n_chunks", "best_label", "confidence", "speaker_name"
    )


def finish_stopped_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and publish each instance's last run that was interrupted after saving its model."""
    store = PackageStore(spark, new_scratch_path(spark, "store"))
    return train.finish_stopped_evaluations(Archive(spark, data_dir), store).select(
        package_instance().alias("instance"),
        "started_at",
        "initial_hash",
        F.col("n_valid").alias("n_examples"),
        *METRICS,
        "message",
    )


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select among three shrinkage values using cross-validation grouped by conversation."""
    features_df = train.featurize_usable_examples(
        _read_example_splits(spark, data_dir, "train")
    )
    return experiments.tune_shrinkage(features_df, new_scratch_path(spark, "tune"))


def compare_equalized_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-speaker performance with and without class balancing of the training split."""
    features_df = train.featurize_usable_examples(
        _read_example_splits(spark, data_dir, "train", "valid")
    )
    output = new_scratch_path(spark, "compare_equalized")
    return experiments.compare_balanced_training(features_df, ["example_id"], output)


def compare_trainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare iterative logistic regression with the default single-pass discriminant trainer."""
    features_df = train.featurize_usable_examples(
        _read_example_splits(spark, data_dir, "train", "valid"), required=["train"]
    )
    trainers = {"discriminant": DiscriminantTrainer(), "logistic": LogisticTrainer()}
    return experiments.compare_trainers(features_df, trainers)


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return band levels for each usable example and report rejected examples with a reason."""
    examples_df = Archive(spark, data_dir).examples.select(
        "example_id", "split", "audio"
    )
    features_df = train.featurize_usable_examples(
        examples_df, new_scratch_path(spark, "features")
    )
    return features.explode_band_levels(features_df, "example_id")


def extract_mel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mel levels for each usable example, limited to the bands its sample rate supports."""
    examples_df = Archive(spark, data_dir).examples.select(
        "example_id", "split", "audio"
    )
    mel = features.MelBands()
    features_df = train.featurize_usable_examples(
        examples_df, new_scratch_path(spark, "mel_features"), features=mel
    )
    return features.explode_band_levels(
        features_df, "example_id", n_listed=mel.n_heard("sample_rate")
    )


def score_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-speaker probabilities for each example, using its instance's stored model."""
    archive = Archive(spark, data_dir)
    features_df = _featurize_examples(archive.examples, "example_id")
    return explode_label_probabilities(
        load_stored_linear_scorer(archive).score_features(features_df), "example_id"
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation accuracy, precision, recall and loss for each instance's stored model."""
    validation_df = _featurize_examples(
        _read_example_splits(spark, data_dir, "valid"), "instance", "label"
    )
    scored_df = load_stored_linear_scorer(Archive(spark, data_dir)).score_features(
        validation_df
    )
    return metrics.evaluate(predict(scored_df), ["instance"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored models' speaker confusion matrix for each instance and split."""
    archive = Archive(spark, data_dir)
    features_df = _featurize_examples(archive.examples, "instance", "split", "label")
    predictions_df = predict(
        load_stored_linear_scorer(archive).score_features(features_df)
    )
    return metrics.confusion_matrix(predictions_df, ["instance", "split"])


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the temperature that calibrates each stored model's confidence on validation data."""
    validation_df = _featurize_examples(
        _read_example_splits(spark, data_dir, "valid"), "instance", "label"
    )
    logits_df = load_stored_linear_scorer(Archive(spark, data_dir)).with_logits(
        validation_df
    )
    return metrics.fit_temperature(logits_df, ["instance"])


def _list_published_versions(store: PackageStore) -> DataFrame:
    return train.with_run_details(store.versions).select(
        "version_no", "top_hash", "message", "n_train", "n_valid", *METRICS
    )


def _read_example_splits(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    return Archive(spark, data_dir).examples.where(F.col("split").isin(*splits))


def _featurize_examples(examples_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Extract features and add each example's instance model package for scoring."""
    package = model_package().alias("package")
    return features.extract_features(examples_df.select(*keep_cols, package, "audio"))
