"""Training linear speaker models on feature vectors.

A trainer fits one model per group of rows and returns each as a JSON model document:
`{"labels": [...], "weights": [[...], ...], "bias": [...]}`.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakerlake.functions.documents import parse_linear_model
from speakerlake.functions.spectrum import N_FEATURES
from speakerlake.operators.scoring import LinearScorer

# Keeps the covariance matrix invertible when the within-class variance is zero.
_MIN_VARIANCE = 1e-6


class Trainer(Protocol):
    """Interface that training jobs use to fit models."""

    def fit(self, features_df: DataFrame) -> DataFrame:
        """Fit on `(package, label, features)` rows and return `(package, n_train, document)`."""


@dataclass(frozen=True)
class DiscriminantTrainer:
    """Linear discriminant analysis: models each speaker as a Gaussian with a shared covariance.

    The fit needs only sums, so it is exact and takes a single pass over the examples for any number
    of models. `shrinkage` controls how far the covariance is shrunk toward a multiple of the
    identity (Friedman, "Regularized Discriminant Analysis", 1989).
    """

    shrinkage: float = 0.1

    def fit(self, features_df: DataFrame) -> DataFrame:
        moments = compute_label_moments(features_df, ["package"])
        return solve_discriminants(
            moments.withColumn("shrinkage", F.lit(self.shrinkage))
        )


@dataclass(frozen=True)
class LogisticTrainer:
    """Multinomial logistic regression using MLlib, for a single package.

    Makes no assumptions about the feature distribution, but needs one data pass per iteration.
    """

    regularization: float = 0.001
    max_iterations: int = 50

    def fit(self, features_df: DataFrame) -> DataFrame:
        package_counts = features_df.groupBy("package").agg(
            F.count("*").alias("n_train")
        )
        if len(package_counts.take(2)) != 1:
            raise ValueError(
                "Logistic regression needs the examples of exactly one package."
            )
        indexer = StringIndexer(
            inputCol="label", outputCol="target", stringOrderType="alphabetAsc"
        )
        indexer_model = indexer.fit(features_df)
        model = LogisticRegression(
            labelCol="target",
            family="multinomial",
            regParam=self.regularization,
            maxIter=self.max_iterations,
        ).fit(
            indexer_model.transform(
                features_df.withColumn("features", array_to_vector("features"))
            )
        )
        # With a single label MLlib returns an infinite bias, which JSON cannot represent.
        bias = np.nan_to_num(model.interceptVector.toArray(), posinf=0.0)
        document = serialize_model(
            indexer_model.labels, model.coefficientMatrix.toArray(), bias
        )
        return package_counts.withColumn("document", F.lit(document))


def compute_label_moments(
    features_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute count `n`, sum `total` and summed cross `products` per group, label and feature `i`.

    Moments are additive over disjoint sets of examples, so folds can share a single pass.
    """
    product_sums = ", ".join(f"sum(x * features[{j}])" for j in range(N_FEATURES))
    return (
        features_df.selectExpr(
            *group_cols, "label", "features", "posexplode(features) AS (i, x)"
        )
        .groupBy(*group_cols, "label", "i")
        .agg(
            F.count("*").alias("n"),
            F.sum("x").alias("total"),
            F.expr(f"array({product_sums}) AS products"),
        )
    )


def solve_discriminants(moments: DataFrame) -> DataFrame:
    """Fit a model per `package` from its moments and `shrinkage`; a task gets 24 rows per label."""
    schema = "package string, n_train bigint, document string"
    return moments.groupBy("package").applyInPandas(_solve_discriminant, schema)


def _solve_discriminant(moments: pd.DataFrame) -> pd.DataFrame:
    label_indices, labels = pd.factorize(moments["label"], sort=True)
    feature_indices = moments["i"].to_numpy()
    counts = np.bincount(label_indices, moments["n"]) / N_FEATURES
    totals = np.zeros((len(labels), N_FEATURES))
    products = np.zeros((N_FEATURES, N_FEATURES))
    np.add.at(totals, (label_indices, feature_indices), moments["total"])
    np.add.at(products, feature_indices, np.stack(moments["products"]))

    means = totals / counts[:, None]
    covariance = (products - means.T @ totals) / counts.sum()
    shrinkage = moments["shrinkage"].iloc[0]
    ridge = shrinkage * np.trace(covariance) / N_FEATURES + _MIN_VARIANCE
    weights = np.linalg.solve(
        (1 - shrinkage) * covariance + ridge * np.eye(N_FEATURES), means.T
    ).T
    bias = np.log(counts / counts.sum()) - (weights * means).sum(axis=1) / 2
    return pd.DataFrame(
        {
            "package": [moments["package"].iloc[0]],
            "n_train": [round(counts.sum())],
            "document": [serialize_model(labels, weights, bias)],
        }
    )


def serialize_model(
    labels: Sequence[str], weights: np.ndarray, bias: np.ndarray
) -> str:
    """Serialize a model to JSON, with one row of weights and one bias per label."""
    model = {"labels": list(labels), "weights": weights.tolist(), "bias": bias.tolist()}
    return json.dumps(model, allow_nan=False)


def build_unpublished_scorer(models: DataFrame) -> LinearScorer:
    """Build a scorer for newly fitted models, using each document's SHA-256 as its `top_hash`."""
    top_hash = F.sha2("document", 256).alias("top_hash")
    return LinearScorer(
        models.select(
            "package", top_hash, parse_linear_model("document").alias("model")
        )
    )
