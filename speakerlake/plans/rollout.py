"""Train a user-supplied MLlib classifier, publish it, and use it to annotate the archive."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.functions.paths import MODEL_FOLDER, model_package, package_instance
from speakerlake.functions.times import current_second_literal
from speakerlake.operators.annotate import AnnotationRules
from speakerlake.operators.features import FeatureSpec, MelBands
from speakerlake.operators.joins import allow_skew_join
from speakerlake.operators.metrics import evaluate
from speakerlake.operators.pipelines import (
    Classifier,
    PipelineScorer,
    SpeakerPipeline,
    fit_pipelines,
)
from speakerlake.operators.scoring import predict
from speakerlake.plans import train
from speakerlake.plans.annotate import AnnotationRun, annotate_sessions
from speakerlake.plans.models import pull_pipelines, load_stored_scorer
from speakerlake.scratch import checkpoint, new_scratch_path
from speakerlake.session import local_table, run_concurrently
from speakerlake.sources.archive import Archive
from speakerlake.sources.datasets import read_dataset
from speakerlake.sources.files import not_a_glob
from speakerlake.sources.outputs import save_table
from speakerlake.sources.store import PackageStore

# A reloaded model may differ from the original only by floating-point error from summation order.
_TOLERANCE = 1e-12


class ModelMismatchError(RuntimeError):
    """Raised when a model pulled from the store does not match the trained model."""


@dataclass(frozen=True)
class RolloutResult:
    """The pins table of new models, a scorer for new and existing ones, and the annotation run."""

    models: DataFrame
    scorer: PipelineScorer
    run: AnnotationRun


def train_and_evaluate_pipeline(
    dataset: str | DataFrame,
    classifier: Classifier,
    store: PackageStore,
    package: str,
    features: FeatureSpec = MelBands(),
    model_name: str = MODEL_FOLDER,
    report_folder: str | None = None,
) -> str:
    """Run the `train.train_and_evaluate` workflow with any MLlib classifier and feature spec.

    The returned hash can be passed to the annotation jobs like any other model hash.
    """
    started_at = current_second_literal()
    examples = _read_train_valid_examples(store.spark, dataset).withColumn(
        "package", F.lit(package)
    )
    featurized = train.featurize_usable_examples(
        examples, report_folder, ["train", "valid"], features
    )
    pipelines = fit_pipelines(featurized.where("split = 'train'"), classifier, features)
    files = _export_pipeline_files(store.spark, pipelines)
    run = checkpoint(_sizes(featurized).withColumn("started_at", started_at))
    train.publish_unevaluated_models(store, files, run, model_name)

    scored = pipelines[package].score_features(featurized.where("split = 'valid'"))
    run = run.join(evaluate(predict(scored), ["package"]), "package")
    return (
        train.publish_evaluated_models(store, files, run, model_name).first().top_hash
    )


def roll_out(
    archive: Archive,
    dataset: str | DataFrame,
    classifier: Classifier,
    store: PackageStore,
    output: str,
    features: FeatureSpec = MelBands(),
    rules: AnnotationRules = AnnotationRules(),
) -> RolloutResult:
    """Train a model for each instance with examples in 'train', and annotate the whole archive.

    Each model is published as a version of `{instance}/model` in `store`, then pulled back by hash.
    The pulled copy is used for annotation, once its probabilities on the 'valid' split are verified
    against the original's. Other instances keep their existing model and its feature spec. An
    example with a null `instance` inherits it from the session matching its `conversation_id`.

    Writes the results of `annotate_sessions` and a `models` table of the new versions to `output`.
    """
    spark = archive.spark
    started_at = current_second_literal()
    featurized = train.featurize_usable_examples(
        _read_train_valid_examples(spark, dataset), output, features=features
    )
    featurized = checkpoint(_with_package(featurized, archive))
    trained_pipelines, fallback_scorer = run_concurrently(
        spark,
        lambda: fit_pipelines(
            featurized.where("split = 'train'"), classifier, features
        ),
        lambda: load_stored_scorer(archive),
    )

    published = store.history.read([]).drop("batch")
    if trained_pipelines:
        runs = (
            _sizes(featurized).where("n_train > 0").withColumn("started_at", started_at)
        )
        files = _export_pipeline_files(spark, trained_pipelines)
        published = train.publish_unevaluated_models(store, files, runs, MODEL_FOLDER)
    pulled_pipelines = pull_pipelines(store, published.select("package", "top_hash"))
    verify_predictions_match(
        trained_pipelines, pulled_pipelines, featurized.where("split = 'valid'")
    )

    pins = train.with_run_details(published).select(
        package_instance().alias("instance"),
        "top_hash",
        "package",
        "n_train",
        "n_valid",
    )
    scorer = PipelineScorer(pulled_pipelines, fallback_scorer)
    models, run = run_concurrently(
        spark,
        lambda: save_table(pins, f"{output}/models"),
        lambda: annotate_sessions(archive, output, model=scorer, rules=rules),
    )
    return RolloutResult(models, scorer, run)


def verify_predictions_match(
    trained_pipelines: Mapping[str, SpeakerPipeline],
    pulled_pipelines: Mapping[str, SpeakerPipeline],
    featurized: DataFrame,
) -> None:
    """Raise unless each package's trained and pulled models give its rows the same probabilities."""
    comparisons = []
    for package, trained in trained_pipelines.items():
        pulled = pulled_pipelines.get(package)
        if pulled is None or (pulled.labels, pulled.features) != (
            trained.labels,
            trained.features,
        ):
            raise ModelMismatchError(
                f"The model of {package!r} did not come back from the store."
            )
        package_examples = featurized.where(F.col("package") == package).select(
            "package", "features"
        )
        original_scores = trained.score_features(package_examples).selectExpr(
            *package_examples.columns, "probabilities AS original"
        )
        comparisons.append(pulled.score_features(original_scores))
    if comparisons:
        mismatch_predicate = f"(p, q) -> (abs(p - q) <= {_TOLERANCE}) IS NOT TRUE"
        mismatches = reduce(DataFrame.union, comparisons).where(
            f"array_contains(zip_with(original, probabilities, {mismatch_predicate}), true)"
        )
        if counts := dict(mismatches.groupBy("package").count().collect()):
            raise ModelMismatchError(
                f"Pulled models score so many examples differently: {counts}."
            )


def _read_train_valid_examples(
    spark: SparkSession, dataset: str | DataFrame
) -> DataFrame:
    examples = (
        dataset if isinstance(dataset, DataFrame) else read_dataset(spark, dataset)
    )
    return examples.where("split IN ('train', 'valid')")


def _with_package(featurized: DataFrame, archive: Archive) -> DataFrame:
    sessions = archive.sessions.selectExpr(
        "id AS conversation_id", "instance"
    ).distinct()
    without_instance = featurized.where("instance IS NULL").drop("instance")
    matched = without_instance.join(allow_skew_join(sessions), "conversation_id")
    with_instance = featurized.dropna(subset="instance").unionByName(matched)
    return with_instance.select(
        model_package().alias("package"), "split", "label", "features"
    )


def _sizes(featurized: DataFrame) -> DataFrame:
    counts = (
        F.expr(f"count_if(split = '{split}') AS n_{split}")
        for split in ("train", "valid")
    )
    return featurized.groupBy("package").agg(*counts)


def _export_pipeline_files(
    spark: SparkSession, pipelines: Mapping[str, SpeakerPipeline]
) -> DataFrame:
    """Save the models and return their files as `(package, relative_path, content)`.

    Spark's reader skips the checksum and marker files that its writers create, as intended here.
    """
    root = new_scratch_path(spark, "pipelines")
    indexed_packages = list(enumerate(pipelines))
    run_concurrently(
        spark,
        *(
            partial(pipelines[package].save, spark, f"{root}/{i}")
            for i, package in indexed_packages
        ),
    )
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    root_relative_path = F.substring_index("path", f"/{root.rpartition('/')[2]}/", -1)
    files = reader.load(not_a_glob(root)).withColumn(
        "names", F.split(root_relative_path, "/", 2)
    )
    files = files.selectExpr(
        "int(names[0]) AS number", "names[1] AS relative_path", "content"
    )
    packages = local_table(spark, indexed_packages, "number int, package string")
    return files.join(packages, "number").drop("number")
