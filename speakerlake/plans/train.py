"""Train, evaluate and publish speaker models.

A run publishes twice: first the unevaluated model, so that it is not lost if evaluation fails, and
then the model with its metrics. Both commit messages include the run's start time.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.batches import short_batches
from speakerlake.functions.messages import METRICS, eval_message, initial_message
from speakerlake.functions.paths import (
    EVALUATION_FILE,
    MODEL_FILE,
    MODEL_FOLDER,
    model_package,
    package_instance,
)
from speakerlake.functions.times import current_second_literal
from speakerlake.operators.examples import SPLITS
from speakerlake.operators.features import FeatureSpec, LinearBands, extract_features
from speakerlake.operators.manifests import (
    drop_training_artifacts,
    in_folder,
    is_intact,
    select_prefix,
)
from speakerlake.operators.metrics import evaluate
from speakerlake.operators.scoring import LinearScorer, predict
from speakerlake.operators.training import (
    DiscriminantTrainer,
    Trainer,
    build_unpublished_scorer,
)
from speakerlake.operators.versions import (
    get_latest_stopped_runs,
    reconstruct_training_runs,
)
from speakerlake.plans.models import load_models
from speakerlake.plans.prepare import DataVersion, prepare_dataset
from speakerlake.scratch import checkpoint, checkpoint_and_observe
from speakerlake.session import local_table
from speakerlake.sources.archive import Archive
from speakerlake.sources.datasets import read_dataset
from speakerlake.sources.outputs import save_table
from speakerlake.sources.store import PackageStore

log = logging.getLogger(__name__)

# Schema of the run metadata stored with each version in the history table.
_RUN_DETAILS_SCHEMA = """n_train bigint, n_valid bigint, accuracy double, precision double, recall double,
    loss double, initial_hash string"""


class EmptySplitError(ValueError):
    """Raised when a required split has no usable examples."""


def featurize_usable_examples(
    examples: DataFrame,
    report_folder: str | None = None,
    required: Sequence[str] = (),
    features: FeatureSpec = LinearBands(),
) -> DataFrame:
    """Return usable examples with `features` instead of audio, checkpointed so audio is read once.

    The number of unusable examples is logged. If `report_folder` is set, they are also quarantined
    there with their reasons.
    """
    return _extract_features_with_counts(examples, report_folder, required, features)[0]


def _extract_features_with_counts(
    examples: DataFrame,
    report_folder: str | None,
    required: Sequence[str],
    features: FeatureSpec = LinearBands(),
) -> tuple[DataFrame, dict[str, int]]:
    with short_batches(examples.sparkSession):
        featurized, counts = checkpoint_and_observe(
            extract_features(examples, features),
            n_unusable="count(problem)",
            **{
                split: f"count_if(problem IS NULL AND split = '{split}')"
                for split in SPLITS
            },
        )
    log.info("%d examples are not usable.", counts["n_unusable"])
    if report_folder is not None:
        unusable = featurized.dropna(subset="problem").withColumnRenamed(
            "problem", "reason"
        )
        save_table(unusable.drop("features"), f"{report_folder}/quarantine/examples")
    if empty_splits := [split for split in required if not counts[split]]:
        raise EmptySplitError(
            f"The dataset has no usable example in: {', '.join(empty_splits)}."
        )
    return featurized.where("problem IS NULL").drop("problem"), counts


def train_and_evaluate(
    dataset: str | DataFrame,
    store: PackageStore,
    package: str,
    model_name: str = MODEL_FOLDER,
    trainer: Trainer = DiscriminantTrainer(),
    report_folder: str | None = None,
) -> str:
    """Train on 'train', publish, evaluate on 'valid', republish, and return the final hash.

    `dataset` is a stored dataset's folder or a DataFrame of examples. Neither split may be empty.
    """
    started_at = current_second_literal()
    if not isinstance(dataset, DataFrame):
        dataset = read_dataset(store.spark, dataset)
    examples = dataset.where("split IN ('train', 'valid')").withColumn(
        "package", F.lit(package)
    )
    featurized, counts = _extract_features_with_counts(
        examples, report_folder, ["train", "valid"]
    )
    fitted_models = trainer.fit(featurized.where("split = 'train'"))
    (model,) = fitted_models.collect()
    run = local_table(store.spark, [model], fitted_models.schema.toDDL()).withColumns(
        {"started_at": started_at, "n_valid": F.lit(counts["valid"])}
    )
    validation_set = featurized.where("split = 'valid'")
    return publish_and_evaluate(
        store,
        run,
        {MODEL_FILE: model.document.encode()},
        lambda: build_unpublished_scorer(run).score_features(validation_set),
        model_name,
    )


def publish_and_evaluate(
    store: PackageStore,
    run: DataFrame,
    files: Mapping[str, bytes],
    score_validation_set: Callable[[], DataFrame],
    model_name: str = MODEL_FOLDER,
) -> str:
    """Publish one model's files, evaluate it, republish with metrics, and return the final hash.

    `run` is a single row with `package`, `started_at`, `n_train` and `n_valid`.
    """
    files_by_key = {f"{model_name}/{name}": content for name, content in files.items()}
    store.publish_files(files_by_key, _build_push_records(run, initial_message()))

    (metrics,) = evaluate(predict(score_validation_set())).collect()
    run = run.withColumns(
        {name: F.lit(metrics[name]).cast("double") for name in METRICS}
    )
    push_records = _build_push_records(run, eval_message())
    (push_record,) = push_records.collect()
    report = {f"{model_name}/{EVALUATION_FILE}": push_record.details.encode()}
    top_hash = store.publish_files(files_by_key | report, push_records)
    log.info("%s: %s", top_hash, push_record.message)
    return top_hash


def prepare_train_evaluate(
    archive: Archive,
    output: str,
    store: PackageStore,
    package: str,
    data_version: DataVersion | None = None,
    equalize: bool = False,
    model_name: str = MODEL_FOLDER,
) -> str:
    """Prepare a dataset in `output`, train and evaluate a model on it, and return the model's hash.

    Splits are assigned by conversation, so a small archive may leave one empty. In that case
    `EmptySplitError` is raised, the written dataset is kept, and nothing is published.
    """
    prepared = prepare_dataset(
        archive, output, data_version=data_version, equalize=equalize
    )
    return train_and_evaluate(
        prepared.folder, store, package, model_name, report_folder=output
    )


def train_and_publish(
    featurized: DataFrame,
    store: PackageStore,
    model_name: str = MODEL_FOLDER,
    trainer: Trainer = DiscriminantTrainer(),
) -> DataFrame:
    """Fit one model per `package` and publish them all in a single push.

    Returns `(package, top_hash, n_train)`.
    """
    started_at = current_second_literal()
    fitted_models = checkpoint(
        trainer.fit(featurized).withColumn("started_at", started_at)
    )
    published = publish_unevaluated_models(
        store, _to_model_files(fitted_models), fitted_models, model_name
    )
    return with_run_details(published).select("package", "top_hash", "n_train")


def train_per_instance(
    featurized: DataFrame, store: PackageStore, output: str
) -> DataFrame:
    """Train a model for each instance and publish it to `{instance}/model`.

    The new versions are listed in `{output}/models`, which can be used as a pins table.
    """
    training_set = featurized.where("split = 'train'").withColumn(
        "package", model_package()
    )
    published = train_and_publish(training_set, store).withColumn(
        "instance", package_instance()
    )
    return save_table(published, f"{output}/models")


def finish_stopped_evaluations(
    archive: Archive, store: PackageStore, model_name: str = MODEL_FOLDER
) -> DataFrame:
    """Evaluate each instance's latest stopped run and publish the evaluated version to `store`.

    A run is skipped if `store` already has its evaluation, its model cannot be loaded, or the
    instance has no validation examples. Returns the new history rows with their run details.
    """
    evaluated_runs = reconstruct_training_runs(store.versions).where(
        "status = 'evaluated'"
    )
    stopped_runs = checkpoint(
        get_latest_stopped_runs(reconstruct_training_runs(archive.store.versions))
        .join(evaluated_runs, ["package", "started_at"], "left_anti")
        .withColumn("top_hash", F.col("initial_hash"))
    )
    scorer = LinearScorer(load_models(archive.store, stopped_runs, model_name))
    validation_set = archive.examples.where("split = 'valid'").withColumn(
        "package", model_package()
    )
    validation_set = scorer.with_model_hash(validation_set).dropna(subset="model_hash")
    scored = scorer.score_features(
        extract_features(validation_set.select("package", "label", "audio"))
    )
    metrics = evaluate(predict(scored), ["package"]).withColumnRenamed(
        "n_examples", "n_valid"
    )
    runs, counts = checkpoint_and_observe(
        stopped_runs.join(metrics, "package"), n="count(1)"
    )

    published = store.history.read([]).drop("batch")
    if counts["n"]:
        files = archive.store.files_of(
            runs.select("package", "top_hash"), in_folder(model_name)
        )
        files = select_prefix(files.where(is_intact()), model_name)
        published = publish_evaluated_models(store, checkpoint(files), runs, model_name)
    return with_run_details(published).join(
        runs.select("package", "started_at"), "package"
    )


def publish_unevaluated_models(
    store: PackageStore, files: DataFrame, runs: DataFrame, model_name: str
) -> DataFrame:
    """Publish files `(package, relative_path, content)` for runs `(package, started_at, ...)`."""
    return _publish_model_files(store, files, runs, initial_message(), model_name)


def publish_evaluated_models(
    store: PackageStore, files: DataFrame, runs: DataFrame, model_name: str
) -> DataFrame:
    """Publish like `publish_unevaluated_models`, adding an evaluation file of each run's metrics."""
    runs = checkpoint(runs)
    reports = runs.select(
        "package", F.lit(EVALUATION_FILE), _run_details_json(runs).cast("binary")
    )
    model_files = files.select("package", "relative_path", "content")
    model_files = model_files.where(F.col("relative_path") != EVALUATION_FILE)
    return _publish_model_files(
        store, model_files.union(reports), runs, eval_message(), model_name
    )


def with_run_details(versions: DataFrame) -> DataFrame:
    """Expand the `details` JSON into columns, including example counts and unrounded metrics."""
    return versions.withColumn(
        "details", F.from_json("details", _RUN_DETAILS_SCHEMA)
    ).selectExpr("* EXCEPT (details)", "details.*")


def _publish_model_files(
    store: PackageStore,
    files: DataFrame,
    runs: DataFrame,
    message: Column,
    model_name: str,
) -> DataFrame:
    logical_key = F.concat(F.lit(f"{model_name}/"), "relative_path")
    model_files = drop_training_artifacts(files).withColumn("logical_key", logical_key)
    return store.publish(model_files, _build_push_records(runs, message))


def _build_push_records(runs: DataFrame, message: Column) -> DataFrame:
    return runs.select(
        "package", message.alias("message"), _run_details_json(runs).alias("details")
    )


def _run_details_json(runs: DataFrame) -> Column:
    detail_columns = ("n_train", "n_valid", *METRICS, "initial_hash")
    return F.to_json(
        F.struct(*(name for name in detail_columns if name in runs.columns))
    )


def _to_model_files(fitted_models: DataFrame) -> DataFrame:
    return fitted_models.selectExpr(
        "package", f"'{MODEL_FILE}' AS relative_path", "binary(document) AS content"
    )
