"""Classifier evaluation: accuracy, precision, recall, log loss, confusion matrix, calibration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speakerlake.functions.sql import let
from speakerlake.operators.joins import broadcast_if_small
from speakerlake.scratch import checkpoint

# Probabilities are clipped to this minimum when computing log loss.
MIN_PROBABILITY = 1e-15

# Coarse-to-fine search for temperatures from 2^-2 to 2^3. Each grid is (spacing, points per side)
# in the exponent. The first is centered on temperature 1, and each later one on the best so far.
_EXPONENT_RANGE = (-2, 3)
_SEARCH_GRIDS = ((1 / 2, 6), (1 / 16, 7), (1 / 256, 15))


def evaluate(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Metrics of rows with a `label`, a `prediction` and a `true_label_probability`.

    `precision` and `recall` weight the true labels by their examples, and the `macro_` forms weight
    them equally. A label that is never predicted has precision 0.
    """
    pair_counts = predictions.groupBy(*by, "label", "prediction").agg(
        F.count("*").alias("n"),
        F.expr(
            f"sum(-ln(greatest(true_label_probability, {MIN_PROBABILITY}))) AS loss"
        ),
    )
    # Count each pair once for its true label and once for its predicted label.
    unpivot_expr = """stack(2,
        label, n, if(label = prediction, n, 0L), loss, 0L,
        prediction, 0L, 0L, 0D, n) AS (name, n_true, n_right, loss, n_predicted)"""
    per_label = (
        pair_counts.selectExpr(*by, unpivot_expr)
        .groupBy(*by, "name")
        .agg(*(F.sum(c).alias(c) for c in ("n_true", "n_right", "loss", "n_predicted")))
        .where("n_true > 0")
        .withColumn("precision", F.expr("n_right / greatest(n_predicted, 1)"))
    )
    return per_label.groupBy(*by).agg(
        F.expr("coalesce(sum(n_true), 0) AS n_examples"),
        F.expr("sum(n_right) / sum(n_true) AS accuracy"),
        F.expr("sum(precision * n_true) / sum(n_true) AS precision"),
        F.expr("sum(n_right) / sum(n_true) AS recall"),
        F.expr("sum(loss) / sum(n_true) AS loss"),
        F.expr("avg(precision) AS macro_precision"),
        F.expr("avg(n_right / n_true) AS macro_recall"),
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count, per-label share and mean confidence of each (label, prediction) pair."""
    cells = predictions.groupBy(*by, "label", "prediction").agg(
        F.count("*").alias("n_examples"), F.avg("confidence").alias("mean_confidence")
    )
    share = F.col("n_examples") / F.sum("n_examples").over(
        Window.partitionBy(*by, "label")
    )
    return cells.select(
        *by,
        "label",
        "prediction",
        "n_examples",
        share.alias("share"),
        "mean_confidence",
    )


def fit_temperature(logits_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit the softmax temperature that minimizes log loss for each group (Guo et al., 2017).

    Rows whose true `label` is not in `labels` are excluded. The loss is unimodal in the
    temperature, so each grid narrows the search to the neighbors of its best point. A single pass
    over the data evaluates an entire grid for all groups.
    """
    shifted_logits = let(
        "transform(zs, z -> z - peak)", zs="logits", peak="array_max(zs)"
    )
    examples_df = checkpoint(
        logits_df.where(
            "logits IS NOT NULL AND array_contains(labels, label)"
        ).selectExpr(
            *by,
            f"{shifted_logits} AS gaps",
            "int(array_position(labels, label)) - 1 AS true_at",
        )
    )
    initial_df = examples_df.selectExpr(
        "*", "0D AS exponent", "double(NULL) AS loss_before"
    )
    best_df = _grid_search_exponent(initial_df, by, *_SEARCH_GRIDS[0])
    for grid in _SEARCH_GRIDS[1:]:
        centers_df = broadcast_if_small(best_df.select(*by, "exponent", "loss_before"))
        best_df = _grid_search_exponent(
            examples_df.join(centers_df, list(by)), by, *grid
        )
    return best_df.selectExpr(
        *by,
        "n_examples",
        "loss_before",
        "pow(2, exponent) AS temperature",
        "least(loss_after, loss_before) AS loss_after",
    )


def _grid_search_exponent(
    df: DataFrame, by: Sequence[str], spacing: float, radius: int
) -> DataFrame:
    """Find each group's lowest-loss `exponent` within `radius` steps of its current value."""
    loss_expr = "ln(aggregate(gaps, 0D, (s, gap) -> s + exp(gap * scale))) - gaps[true_at] * scale"
    losses_df = (
        df.selectExpr("*", f"explode(sequence({-radius}, {radius})) AS step")
        .withColumn("exponent", F.expr(f"exponent + step * {spacing}D"))
        .where(F.col("exponent").between(*_EXPONENT_RANGE))
        .withColumn("scale", F.expr("pow(2, -exponent)"))
        .groupBy(*by, "loss_before", "exponent")
        .agg(F.count("*").alias("n"), F.expr(f"avg({loss_expr}) AS loss"))
    )
    return losses_df.groupBy(*by).agg(
        F.max("n").alias("n_examples"),
        F.expr(
            "coalesce(max(loss_before), max(if(exponent = 0, loss, NULL))) AS loss_before"
        ),
        F.expr("min_by(exponent, struct(loss, abs(exponent))) AS exponent"),
        F.min("loss").alias("loss_after"),
    )
