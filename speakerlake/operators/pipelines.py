"""Speaker models backed by MLlib pipelines, each with its own classifier and feature spec.

A model folder contains `pipeline.json`, which holds the labels and feature settings, and the
fitted `PipelineModel` under `pipeline/`.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.functions.paths import PIPELINE_FILE, PIPELINE_FOLDER
from speakerlake.operators.examples import SEED
from speakerlake.operators.features import (
    FeatureSpec,
    LinearBands,
    parse_feature_spec,
    with_per_row_features,
)
from speakerlake.operators.scoring import LinearScorer
from speakerlake.scratch import scratch_table
from speakerlake.session import run_concurrently
from speakerlake.sources.files import resolve_folder

# An unfitted estimator, or a factory that builds one from the feature and label counts. It must
# use MLlib's default columns: `features` and `label` as input, and `probability` as output.
Classifier = Estimator | Callable[[int, int], Estimator]


def random_forest(n_trees: int = 48, max_depth: int = 10) -> Estimator:
    """Build a random forest, a non-linear classifier that needs no scaling and little tuning.

    Each split considers a third of the features instead of the usual square root, because the
    upper bands are all zero for audio with a low sample rate.
    """
    params = {"featureSubsetStrategy": "onethird", "impurity": "entropy", "seed": SEED}
    return RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, **params)


@dataclass(frozen=True)
class SpeakerPipeline:
    """A fitted model and its sorted `labels`. A single label has probability 1 and no `model`."""

    labels: tuple[str, ...]
    features: FeatureSpec
    model: PipelineModel | None
    top_hash: str | None = None

    def score_features(self, features_df: DataFrame) -> DataFrame:
        """Add `labels` and `probabilities`; the latter is null for rows without `features`."""
        # Pack the input row into a struct to avoid name collisions with columns that stages add.
        filled_features = F.coalesce(
            "features", F.array_repeat(F.lit(0.0), self.features.size)
        )
        df = features_df.select(
            F.struct("*").alias("_row"), _as_vector(filled_features)
        )
        if self.model is None:
            probabilities = F.array(F.lit(1.0))
        else:
            df = self.model.transform(df)
            probabilities = vector_to_array("probability")
        return df.select(
            "_row.*",
            F.lit(list(self.labels)).alias("labels"),
            F.when(F.col("_row.features").isNotNull(), probabilities).alias(
                "probabilities"
            ),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        if self.model is not None:
            self.model.write().session(spark).save(f"{folder}/{PIPELINE_FOLDER}")
        metadata = {"labels": self.labels, "features": self.features.settings()}
        resolve_folder(spark, folder).write(
            PIPELINE_FILE, json.dumps(metadata, indent=2).encode()
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, top_hash: str | None = None
    ) -> Self:
        """Load a model from `folder`, defaulting to `LinearBands` if it has no feature settings."""
        metadata = json.loads(resolve_folder(spark, folder).read(PIPELINE_FILE))
        labels = metadata.get("labels") if isinstance(metadata, dict) else None
        is_str_list = isinstance(labels, list) and all(
            isinstance(label, str) for label in labels
        )
        if not (is_str_list and labels and labels == sorted(set(labels))):
            raise ValueError(
                f"{PIPELINE_FILE} in {folder} must list distinct labels in order."
            )
        features = parse_feature_spec(metadata.get("features"))
        model = (
            PipelineModel.load(f"{folder}/{PIPELINE_FOLDER}") if labels[1:] else None
        )
        return cls(tuple(labels), features, model, top_hash)


def fit_pipelines(
    features_df: DataFrame, classifier: Classifier, features: FeatureSpec
) -> dict[str, SpeakerPipeline]:
    """Fit one model per package on all of its `(package, label, features)` rows.

    Each fit uses the whole cluster and reads only its package's partition; a few run concurrently.
    """
    labels_df = features_df.groupBy("package").agg(F.sort_array(F.collect_set("label")))
    labels_by_package = dict(sorted(labels_df.collect()))
    model_ids = {
        package: model_id for model_id, package in enumerate(labels_by_package)
    }
    indexed_df = features_df.select(
        "label", "features", _lookup_by_package(model_ids, -1).alias("_model")
    )
    partitioned_df = scratch_table(indexed_df, partition_by="_model")

    def fit(package: str) -> SpeakerPipeline:
        labels = labels_by_package[package]
        if len(labels) == 1:
            return SpeakerPipeline(tuple(labels), features, None)
        package_df = partitioned_df.where(F.col("_model") == model_ids[package])
        examples = package_df.select(
            F.col("label").alias("speaker"), _as_vector("features")
        )
        examples = StringIndexerModel.from_labels(labels, "speaker", "label").transform(
            examples
        )
        is_estimator = isinstance(classifier, Estimator)
        estimator = (
            classifier.copy()
            if is_estimator
            else classifier(features.size, len(labels))
        )
        model = Pipeline(stages=[estimator]).fit(examples)
        _drop_training_summary(model, features_df.sparkSession)
        if "probability" not in model.transform(examples.select("features")).columns:
            raise ValueError("The classifier must give a `probability` for each label.")
        return SpeakerPipeline(tuple(labels), features, model)

    fit_jobs = (partial(fit, package) for package in labels_by_package)
    return dict(
        zip(labels_by_package, run_concurrently(features_df.sparkSession, *fit_jobs))
    )


class PipelineScorer:
    """Scores each package with its entry in `pipelines`, falling back to `others` for the rest.

    The audio is read once, and each chunk gets the features its model expects. The features are
    small and are stored partitioned by model, so each pipeline reads only its own rows.
    """

    def __init__(
        self, pipelines: Mapping[str, SpeakerPipeline], others: LinearScorer | Self
    ):
        is_nested = isinstance(others, PipelineScorer)
        self.pipelines = {**(others.pipelines if is_nested else {}), **pipelines}
        self._linear = others._linear if is_nested else others

    def with_model_hash(self, df: DataFrame) -> DataFrame:
        model_hash = self._of_each(
            lambda pipeline: pipeline.top_hash, F.col("model_hash")
        )
        return self._linear.with_model_hash(df).withColumn("model_hash", model_hash)

    def feature_kind(self) -> Column:
        """Return the feature kind expected by the model for each row's `package`."""
        return self._of_each(lambda pipeline: pipeline.features.kind, LinearBands.kind)

    def score(self, slices: DataFrame) -> DataFrame:
        settings = self._of_each(
            lambda pipeline: json.dumps(pipeline.features.settings()), "null"
        )
        model_ids = {
            package: model_id for model_id, package in enumerate(self.pipelines)
        }
        features_df = with_per_row_features(slices, settings)
        partitioned_df = scratch_table(
            features_df.withColumn("_model", _lookup_by_package(model_ids, -1)),
            "_model",
        )

        def read_partition(model_id: int) -> DataFrame:
            return partitioned_df.where(F.col("_model") == model_id).drop("_model")

        scored_df = self._linear.score_features(read_partition(-1))
        for package, pipeline in self.pipelines.items():
            scored_df = scored_df.unionByName(
                pipeline.score_features(read_partition(model_ids[package]))
            )
        return scored_df

    def _of_each(
        self, get_value: Callable[[SpeakerPipeline], str], default: Any
    ) -> Column:
        return _lookup_by_package(
            {name: get_value(pipeline) for name, pipeline in self.pipelines.items()},
            default,
        )


def _drop_training_summary(stage: Transformer, spark: SparkSession) -> None:
    """Drop a model's training summary, which references the non-serializable SparkSession."""
    if isinstance(stage, PipelineModel):
        for child_stage in stage.stages:
            _drop_training_summary(child_stage, spark)
    elif getattr(stage, "hasSummary", False):
        stage._java_obj.setSummary(spark._jvm.scala.Option.empty())


def _lookup_by_package(values: Mapping[str, Any], default: Any) -> Column:
    cases = (
        F.when(F.col("package") == package, value) for package, value in values.items()
    )
    return F.coalesce(*cases, F.lit(default))


def _as_vector(features: Column | str) -> Column:
    return array_to_vector(features).alias("features")
