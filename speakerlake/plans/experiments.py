"""Training experiments: hyperparameter tuning, class balancing and trainer comparison."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakerlake.functions.paths import MODEL_FILE, MODEL_FOLDER
from speakerlake.operators.examples import assign_folds, balance_labels, union_examples
from speakerlake.operators.metrics import evaluate
from speakerlake.operators.scoring import predict
from speakerlake.operators.training import (
    DiscriminantTrainer,
    Trainer,
    compute_label_moments,
    solve_discriminants,
    build_unpublished_scorer,
)
from speakerlake.scratch import checkpoint
from speakerlake.sources.files import write_files
from speakerlake.sources.outputs import save_table


def tune_shrinkage(
    train: DataFrame,
    output: str,
    shrinkages: Sequence[float] = (0.01, 0.1, 0.5),
    n_folds: int = 3,
) -> DataFrame:
    """Cross-validate each shrinkage with folds grouped by conversation, and save the best model.

    Writes out-of-fold predictions to `{output}/predictions` and the model, refit on all examples,
    to `{output}/trained-model`. Per-fold moments are computed in a single pass and summed to fit
    each model. Returns one row per shrinkage value.
    """
    examples = assign_folds(train, n_folds)
    moments = checkpoint(compute_label_moments(examples, ["fold"]))

    # Fit one model per shrinkage value and held-out fold, keyed by `package`.
    other_folds = F.expr(f"explode(array_remove(sequence(0, {n_folds - 1:d}), fold))")
    model_name = F.expr("setting_no || '/' || fold")
    train_moments = _explode_shrinkage_grid(
        moments.withColumn("fold", other_folds), shrinkages
    )
    scorer = build_unpublished_scorer(
        solve_discriminants(train_moments.withColumn("package", model_name))
    )
    held_out = _explode_shrinkage_grid(examples, shrinkages).withColumn(
        "package", model_name
    )
    predictions = predict(scorer.score_features(held_out)).drop("features", "package")

    saved_predictions = save_table(predictions, f"{output}/predictions")
    report = checkpoint(_evaluate_shrinkage_grid(saved_predictions, train, shrinkages))
    _save_model(
        moments, shrinkages[report.where("chosen").first().setting_no - 1], output
    )
    return report


def compare_balanced_training(
    examples: DataFrame, key: Sequence[str], output: str
) -> DataFrame:
    """Compare per-label validation recall for full ('all') and balanced ('equalized') training sets.

    `key` identifies an example. Predictions for both variants are written to `{output}/predictions`.
    """
    train = balance_labels(examples.where("split = 'train'"), key).withColumn(
        "package", F.expr("explode(if(kept, array('all', 'equalized'), array('all')))")
    )
    validation = examples.where("split = 'valid'").withColumn(
        "package", F.expr("explode(array('all', 'equalized'))")
    )
    scored = build_unpublished_scorer(DiscriminantTrainer().fit(train)).score_features(
        validation
    )
    predictions = (
        predict(scored).drop("features").withColumnRenamed("package", "variant")
    )
    predictions = save_table(predictions, f"{output}/predictions")

    count_columns = ["n_train", "n_valid", "n_right"]
    return (
        union_examples(
            train.selectExpr("package AS variant", "label", "1 AS n_train"),
            validation.selectExpr("package AS variant", "label", "1 AS n_valid"),
            predictions.where("prediction = label").selectExpr(
                "variant", "label", "1 AS n_right"
            ),
        )
        .groupBy("variant", "label")
        .agg(*(F.count(name).alias(name) for name in count_columns))
        .where("n_valid > 0")
        .withColumn("recall", F.expr("n_right / n_valid"))
    )


def compare_trainers(examples: DataFrame, trainers: Mapping[str, Trainer]) -> DataFrame:
    """Fit each named trainer on the same training set and return its validation metrics."""
    train = examples.where("split = 'train'")
    models = [
        t.fit(train.withColumn("package", F.lit(name))) for name, t in trainers.items()
    ]
    validation = examples.where("split = 'valid'").withColumn(
        "package", F.explode(F.lit([*trainers]))
    )
    scored = build_unpublished_scorer(union_examples(*models)).score_features(
        validation
    )
    return evaluate(predict(scored), ["package"]).withColumnRenamed(
        "package", "trainer"
    )


def _explode_shrinkage_grid(df: DataFrame, shrinkages: Sequence[float]) -> DataFrame:
    """Repeat each row for every shrinkage value, adding `shrinkage` and a 1-based `setting_no`."""
    settings = ", ".join(
        f"struct({n}, {float(s)}D)" for n, s in enumerate(shrinkages, start=1)
    )
    return df.selectExpr("*", f"inline(array({settings})) AS (setting_no, shrinkage)")


def _evaluate_shrinkage_grid(
    predictions: DataFrame, train: DataFrame, shrinkages: Sequence[float]
) -> DataFrame:
    """Compute accuracy per shrinkage. Examples with empty training folds count as misclassified."""
    correct_counts = ", ".join(
        f"count_if(setting_no = {n + 1} AND prediction = label)"
        for n in range(len(shrinkages))
    )
    return (
        _explode_shrinkage_grid(
            predictions.agg(F.expr(f"array({correct_counts}) AS tallies")), shrinkages
        )
        .select(
            "setting_no",
            F.expr("'linear discriminant, shrinkage ' || shrinkage AS setting"),
            train.agg(F.count("*")).scalar().alias("n_examples"),
            train.agg(F.count_distinct("conversation_id"))
            .scalar()
            .alias("n_conversations"),
            F.expr("tallies[setting_no - 1] AS n_right"),
            F.expr(
                "setting_no = array_position(tallies, array_max(tallies)) AS chosen"
            ),
        )
        .selectExpr(
            "* EXCEPT (chosen)", "try_divide(n_right, n_examples) AS accuracy", "chosen"
        )
    )


def _save_model(moments: DataFrame, shrinkage: float, output: str) -> None:
    model_columns = {
        "package": F.lit(MODEL_FOLDER),
        "shrinkage": F.lit(float(shrinkage)),
    }
    model_file = solve_discriminants(moments.withColumns(model_columns)).selectExpr(
        f"'{MODEL_FOLDER}/{MODEL_FILE}' AS path", "binary(document) AS content"
    )
    write_files(model_file, {"path": output})
