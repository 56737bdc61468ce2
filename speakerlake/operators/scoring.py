"""Batch inference with speaker models.

Each row's `package` column identifies its model, so a single pass over the data can apply any
number of models. Scoring adds the sorted `labels` and their `probabilities`.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from speakerlake.functions.vectors import from_matrix, softmax, to_matrix
from speakerlake.operators.features import with_features
from speakerlake.operators.joins import checkpoint_with_metrics

# Coefficient matrix with one row per label: the weights followed by the bias.
_COEFFICIENTS_EXPR = "transform(model, m -> array_append(m.weights, m.bias))"
_ARGMAX_EXPR = "int(array_position(probabilities, array_max(probabilities))) - 1"

# Model hashes and labels up to this total length are inlined in the query plan to avoid a join.
_MAX_INLINE_CHARS = 8 << 10
_INLINE_MODELS_TYPE = "map<string, struct<model_hash string, labels array<string>>>"


class Scorer(Protocol):
    """Interface that a speaker model type must implement to be used for annotation."""

    def with_model_hash(self, df: DataFrame) -> DataFrame:
        """Add `model_hash`, the model version that scores each row, or null if there is none."""

    def score(self, slices: DataFrame) -> DataFrame:
        """Compute `features`, `labels` and `probabilities` for audio slices, keeping every row.

        Probabilities are null for rows with no model or no samples. If the model fails on a row,
        `features.encode_audio` records the error message in the `failure` column.
        """


@dataclass(frozen=True)
class SingleModelScorer:
    """Scores every row with `scorer`'s model for `package`, regardless of the row's instance."""

    scorer: Scorer
    package: str

    def with_model_hash(self, df: DataFrame) -> DataFrame:
        return self.scorer.with_model_hash(
            df.withColumn("package", F.lit(self.package))
        )

    def score(self, slices: DataFrame) -> DataFrame:
        return self.scorer.score(slices.withColumn("package", F.lit(self.package)))


class LinearScorer:
    """Scores band features with softmax models given as `(package, top_hash, model)` rows.

    The size of the models is measured first. If they are small enough, their weights are broadcast
    to the executors; otherwise each row is joined to its model's weights.
    """

    def __init__(self, models: DataFrame):
        models, metrics = checkpoint_with_metrics(
            models.select("package", "top_hash", "model")
        )
        self._small = metrics["small"]
        self._models = models.hint("broadcast" if self._small else "merge").selectExpr(
            "package",
            "top_hash AS model_hash",
            "model.label AS labels",
            f"{_COEFFICIENTS_EXPR} AS _coefficients",
        )
        model_rows = (
            self._models.dropna(subset="package").collect() if self._small else []
        )
        matrices = {row.package: np.array(row["_coefficients"]) for row in model_rows}
        self._shared = models.sparkSession.sparkContext.broadcast(matrices)
        self._described = json.dumps(
            {
                row.package: {"model_hash": row.model_hash, "labels": row.labels}
                for row in model_rows
            }
        )

    def with_model_hash(self, df: DataFrame) -> DataFrame:
        return self._with_own(df, "model_hash")

    def score(self, slices: DataFrame) -> DataFrame:
        return self.score_features(with_features(slices))

    def score_features(self, features_df: DataFrame) -> DataFrame:
        """Like `score`, but for rows that already have a `features` column."""
        return self._apply(features_df, "probabilities", softmax)

    def with_logits(self, features_df: DataFrame) -> DataFrame:
        """Add `labels` and their `logits`, the raw scores before softmax."""
        return self._apply(features_df, "logits", np.asarray)

    def _apply(
        self, features_df: DataFrame, name: str, activation: Callable
    ) -> DataFrame:
        broadcast_matrices = self._shared

        def score_batch(
            packages: pa.Array, features: pa.Array, *coefficients: pa.Array
        ) -> pa.Array:
            # Score one model at a time, then restore the input row order. Index 0 holds the null
            # result for rows without a package.
            results = [pa.nulls(1, pa.list_(pa.float64()))]
            result_indices = np.zeros(len(packages), np.int64)
            offset = 1
            for package, indices in _group_indices_by_value(packages):
                matrix = (
                    np.array(coefficients[0][indices[0]].as_py())
                    if coefficients
                    else broadcast_matrices.value[package]
                )
                logits = (
                    to_matrix(features.take(indices)) @ matrix[:, :-1].T + matrix[:, -1]
                )
                results.append(from_matrix(activation(logits)))
                result_indices[indices] = offset + np.arange(len(indices))
                offset += len(indices)
            return pa.concat_arrays(results).take(result_indices)

        scorable_package = F.expr(
            "if(features IS NULL OR labels IS NULL, NULL, package)"
        )
        coefficient_cols = [] if self._small else ["_coefficients"]
        # Mark the UDF nondeterministic so Spark does not duplicate it in filters on its result.
        score_udf = F.arrow_udf(
            score_batch, ArrayType(DoubleType())
        ).asNondeterministic()
        return self._with_own(features_df, "labels", *coefficient_cols).select(
            *features_df.columns,
            "labels",
            score_udf(scorable_package, "features", *coefficient_cols).alias(name),
        )

    def _with_own(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the given columns from each row's model, or nulls if the row has no model."""
        if not self._small or len(self._described) > _MAX_INLINE_CHARS:
            models = self._models.select("package", *columns)
            return df.join(models, "package", "left")
        metadata = F.try_element_at(
            F.from_json(F.lit(self._described), _INLINE_MODELS_TYPE), "package"
        )
        model_fields = F.struct(*(metadata[name].alias(name) for name in columns))
        return df.withColumn("_own", model_fields).selectExpr(
            "package", "* EXCEPT (package, _own)", "_own.*"
        )


def predict(scored_df: DataFrame) -> DataFrame:
    """For the rows that could be scored: `prediction`, `confidence` and `true_label_probability`.

    A tie goes to the smallest label. A true `label` that the model lacks has probability 0.
    """
    true_index_expr = "int(array_position(labels, label)) - 1"
    return scored_df.where("probabilities IS NOT NULL").selectExpr(
        "* EXCEPT (labels, probabilities)",
        f"labels[{_ARGMAX_EXPR}] AS prediction",
        "array_max(probabilities) AS confidence",
        f"coalesce(get(probabilities, {true_index_expr}), 0D) AS true_label_probability",
    )


def explode_label_probabilities(scored_df: DataFrame, *keep: str) -> DataFrame:
    """Explode to one row per model `label` with its `probability`; `predicted` flags the argmax."""
    explode_expr = "posexplode(probabilities) AS (n, probability)"
    return (
        scored_df.selectExpr(
            *keep, "labels", "probabilities", f"{_ARGMAX_EXPR} AS best"
        )
        .selectExpr(*keep, "labels", "best", explode_expr)
        .selectExpr(*keep, "labels[n] AS label", "probability", "n = best AS predicted")
    )


def _group_indices_by_value(values: pa.Array) -> Iterable[tuple[str, np.ndarray]]:
    """Return each distinct non-null value with the indices at which it occurs."""
    series = values.to_pandas()
    return series.groupby(series).indices.items()
