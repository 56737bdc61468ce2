"""Logistic regression on binary terms, with cluster-robust standard errors.

Observations with the same terms are pre-aggregated, so each Newton iteration processes one row per
combination of terms, regardless of the number of observations. Only aggregates per pair of terms
are collected to the driver.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.scratch import scratch_table
from speakerlake.session import local_table

MAX_TERMS = 1000

_ESTIMATES_SCHEMA = (
    "term string, n bigint, n_positive bigint, coefficient double, std_error double"
)
_TOLERANCE = 1e-10


def fit_logistic(
    observations: DataFrame, ridge: float = 1.0, max_steps: int = 100
) -> DataFrame:
    """Fit a ridge-penalized logistic regression to `(cluster, terms, outcome)` rows.

    `terms` lists the distinct names of the indicators that equal 1. Returns one row per `term` with
    its observation count `n`, its count of true outcomes `n_positive`, its `coefficient` and its
    `std_error`. The coefficients maximize the log-likelihood minus `ridge` times half their sum of
    squares, so they are finite even under perfect separation. Standard errors use the sandwich
    estimator (Liang and Zeger, "Longitudinal data analysis using generalized linear models", 1986).
    """
    if ridge <= 0:
        raise ValueError(f"The ridge must be positive, not {ridge}.")
    count_aggs = F.count("*").alias("n"), F.count_if("outcome").alias("n_positive")
    sum_aggs = [F.sum(name).alias(name) for name in ("n", "n_positive")]
    cluster_counts = scratch_table(
        observations.groupBy("cluster", "terms").agg(*count_aggs)
    )
    pattern_counts = scratch_table(cluster_counts.groupBy("terms").agg(*sum_aggs))
    term_counts = (
        pattern_counts.withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(*sum_aggs)
    )
    term_rows = sorted(term_counts.take(MAX_TERMS + 1))
    if len(term_rows) > MAX_TERMS:
        raise ValueError(f"A regression takes at most {MAX_TERMS} terms.")
    term_names = [row.term for row in term_rows]

    coefficients, hessian = _maximize_likelihood(
        pattern_counts, term_names, ridge, max_steps
    )
    inv_hessian = np.linalg.inv(hessian)
    outer_products = _sum_cluster_outer_products(
        cluster_counts, dict(zip(term_names, coefficients.tolist()))
    )
    std_errors = np.sqrt(
        np.maximum(np.diag(inv_hessian @ outer_products @ inv_hessian), 0)
    )
    rows = [
        (*row, *estimate)
        for row, *estimate in zip(term_rows, coefficients.tolist(), std_errors.tolist())
    ]
    return local_table(observations.sparkSession, rows, _ESTIMATES_SCHEMA)


def _maximize_likelihood(
    pattern_counts: DataFrame, term_names: list[str], ridge: float, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal coefficients and the Hessian of the penalized negative log-likelihood.

    Uses Newton's method, halving any step that does not reduce the gradient norm.
    """
    coefficients = step = np.zeros(len(term_names))
    gradient_norm = np.inf
    for _ in range(max_steps):
        candidate = coefficients + step
        probability = _predicted_probability(dict(zip(term_names, candidate.tolist())))
        contributions = pattern_counts.withColumn("p", probability).selectExpr(
            "terms",
            "explode(terms) AS a",
            "n_positive - n * p AS r",
            "n * p * (1 - p) AS w",
        )
        term_pairs = (
            contributions.withColumn("b", F.explode("terms"))
            .groupBy("a", "b")
            .sum("r", "w")
        )
        residuals, weights = _as_matrices(term_pairs, term_names)
        gradient = np.diag(residuals) - ridge * candidate
        hessian = weights + ridge * np.eye(len(term_names))
        newton_step = np.linalg.solve(hessian, gradient)
        if np.abs(newton_step).max(initial=0) < _TOLERANCE:
            return candidate + newton_step, hessian
        if np.linalg.norm(gradient) < gradient_norm:
            coefficients = candidate
            step = newton_step
            gradient_norm = np.linalg.norm(gradient)
        else:
            step = step / 2
    raise ArithmeticError(f"The regression did not settle in {max_steps} steps.")


def _sum_cluster_outer_products(
    cluster_counts: DataFrame, coefficients: Mapping[str, float]
) -> np.ndarray:
    """Sum the outer products gg' over clusters, where g is a cluster's residual sum per term."""
    residual = F.col("n_positive") - F.col("n") * _predicted_probability(coefficients)
    gradients = (
        cluster_counts.repartition("cluster")
        .select("cluster", F.explode("terms").alias("term"), residual.alias("g"))
        .groupBy("cluster", "term")
        .agg(F.sum("g").alias("g"))
        .groupBy("cluster")
        .agg(F.collect_list(F.struct("term", "g")).alias("slope"))
    )
    term_pairs = gradients.selectExpr("slope", "inline(slope) AS (a, x)").selectExpr(
        "a", "x", "inline(slope) AS (b, y)"
    )
    return _as_matrices(
        term_pairs.groupBy("a", "b").agg(F.expr("sum(x * y)")), list(coefficients)
    )[0]


def _predicted_probability(coefficients: Mapping[str, float]) -> Column:
    term_names = F.lit(list(coefficients)).cast("array<string>")
    coef_map = F.map_from_arrays(
        term_names, F.lit(list(coefficients.values())).cast("array<double>")
    )
    log_odds = F.aggregate("terms", F.lit(0.0), lambda acc, term: acc + coef_map[term])
    return 1 / (1 + F.exp(-log_odds))


def _as_matrices(term_pairs: DataFrame, term_names: list[str]) -> np.ndarray:
    """Collect `(term, term, *values)` rows into one square matrix per value column."""
    term_index = {name: i for i, name in enumerate(term_names)}
    matrices = np.zeros((len(term_pairs.columns) - 2, len(term_names), len(term_names)))
    for a, b, *values in term_pairs.collect():
        matrices[:, term_index[a], term_index[b]] = values
    return matrices
