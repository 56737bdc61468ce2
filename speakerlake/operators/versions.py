"""Operators on the version history of a package store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.functions.messages import METRICS, parse_training_message, version_line
from speakerlake.functions.paths import (
    is_model_package,
    model_package,
    package_instance,
)
from speakerlake.operators.manifests import is_intact
from speakerlake.operators.ranking import top_n_per_group, with_row_number

CHANGE_KEY = ["package", "created_at", "top_hash", "logical_key"]

# Sorts the newest push first; ties within the same second go to the smallest hash.
_NEWEST_FIRST_ORDER = "-unix_micros(created_at), top_hash"


def get_recent_versions(versions: DataFrame, n: int = 10) -> DataFrame:
    """Return the latest `n` pushes per package (all if `n <= 0`), with a 1-based `recency` rank."""
    order_by = [F.desc("created_at"), "top_hash"]
    if n > 0:
        ranked_df = top_n_per_group(versions, ["package"], order_by, n, "recency")
    else:
        ranked_df = with_row_number(versions, ["package"], order_by, "recency")
    recency = F.col("recency").cast("int")
    line = version_line().alias("line")
    return ranked_df.select(
        "package", recency, "top_hash", "created_at", "message", line
    )


def resolve_versions(versions: DataFrame, pins: DataFrame | None = None) -> DataFrame:
    """Return `(package, top_hash)` for each package's pinned version, or its latest if unpinned.

    `pins` has `package` and `pinned_hash`. Packages pinned to a hash that was never pushed to them
    are omitted.
    """
    if pins is not None:
        versions_with_pins = versions.join(pins, "package", "left")
        versions = versions_with_pins.where(
            "pinned_hash IS NULL OR pinned_hash = top_hash"
        )
    return versions.groupBy("package").agg(
        _first_hash(_NEWEST_FIRST_ORDER).alias("top_hash")
    )


def to_package_pins(model_pins: DataFrame) -> DataFrame:
    """Convert pins keyed by instance to `(package, pinned_hash)` rows."""
    return model_pins.select(model_package(), "top_hash").toDF("package", "pinned_hash")


def reconstruct_training_runs(versions: DataFrame) -> DataFrame:
    """Rebuild one row per training run from push messages; `status` is 'evaluated' or 'stopped'.

    If a run pushed a message twice, the earlier push is used.
    """
    pushes = versions.where(is_model_package()).withColumns(parse_training_message())
    initial_expr = (
        "min(struct(created_at, top_hash)) FILTER (WHERE NOT evaluated) AS initial"
    )
    metric_cols = ", ".join(METRICS)
    final_expr = f"min(struct(created_at, top_hash, {metric_cols})) FILTER (WHERE evaluated) AS final"
    return (
        pushes.where("started_at IS NOT NULL")
        .groupBy("package", "started_at")
        .agg(F.expr(initial_expr), F.expr(final_expr))
        .selectExpr(
            "package",
            "started_at",
            "initial.top_hash AS initial_hash",
            "final.top_hash AS eval_hash",
            "if(final IS NULL, 'stopped', 'evaluated') AS status",
            *(f"final.{name} AS {name}" for name in METRICS),
        )
    )


def get_latest_stopped_runs(runs: DataFrame) -> DataFrame:
    """Return `(package, started_at, initial_hash)` for each package's latest unevaluated run."""
    latest_run = F.expr("max(struct(started_at, initial_hash)) AS run")
    stopped_runs = runs.where("status = 'stopped'")
    return stopped_runs.groupBy("package").agg(latest_run).select("package", "run.*")


def select_best_models(runs: DataFrame, model_pins: DataFrame) -> DataFrame:
    """Return each instance's most accurate run alongside its pinned one; ties go to the latest."""
    return (
        runs.where("accuracy IS NOT NULL")
        .join(to_package_pins(model_pins), "package", "left")
        .groupBy(package_instance().alias("instance"), "pinned_hash")
        .agg(
            F.expr("max(struct(accuracy, started_at, eval_hash)) AS best"),
            F.expr(
                "max(accuracy) FILTER (WHERE eval_hash = pinned_hash) AS pinned_accuracy"
            ),
        )
        .selectExpr(
            "instance",
            "best.eval_hash AS top_hash",
            "best.started_at",
            "best.accuracy",
            "pinned_hash",
            "pinned_accuracy",
            "best.eval_hash <=> pinned_hash AS is_pinned",
        )
    )


def summarize_packages(versions: DataFrame) -> DataFrame:
    """Return each package's push count, latest version and most accurate version.

    Supports streaming input.
    """
    accuracy_order = f"-accuracy, {_NEWEST_FIRST_ORDER}"
    return (
        versions.withColumn("accuracy", parse_training_message()["accuracy"])
        .groupBy("package")
        .agg(
            F.count("*").alias("n_pushes"),
            _first_hash(_NEWEST_FIRST_ORDER).alias("latest_hash"),
            F.max("created_at").alias("latest_at"),
            _first_hash(accuracy_order, among="accuracy IS NOT NULL").alias(
                "best_hash"
            ),
            F.max("accuracy").alias("best_accuracy"),
        )
    )


def verify_versions(versions: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each version as 'ok', 'damaged', 'empty' or 'unlisted'.

    File contents are hashed in the scan stage, before the shuffle.
    """
    pushes = versions.selectExpr(
        "top_hash", "true AS is_push", "string(NULL) AS damaged_key"
    )
    file_checks = files.select(
        "top_hash", F.lit(False), F.when(~is_intact(), F.col("logical_key"))
    )
    status_expr = """CASE WHEN n_pushes = 0 THEN 'unlisted' WHEN n_files = 0 THEN 'empty'
                     WHEN n_damaged > 0 THEN 'damaged' ELSE 'ok' END"""
    return (
        pushes.union(file_checks)
        .groupBy("top_hash")
        .agg(
            F.expr("count_if(is_push) AS n_pushes"),
            F.expr("count_if(NOT is_push) AS n_files"),
            F.count("damaged_key").alias("n_damaged"),
            F.min("damaged_key").alias("first_damaged_key"),
        )
        .withColumn("status", F.expr(status_expr))
    )


def get_version_transitions(versions: DataFrame) -> DataFrame:
    """Return the pushes that change their package's version, each with its `previous_hash`."""
    oldest_first = ["created_at", F.desc("top_hash")]
    pushes = with_row_number(
        versions.select("package", "created_at", "top_hash"),
        ["package"],
        oldest_first,
        "number",
    )
    previous_pushes = pushes.selectExpr(
        "package", "number + 1 AS number", "top_hash AS previous_hash"
    )
    transitions = pushes.join(previous_pushes, ["package", "number"])
    return transitions.where("top_hash != previous_hash").drop("number")


def diff_versions(versions: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the keys that each push added, removed or changed relative to the previous push.

    Scans all manifests once. Use `plans.version_trees` to compare specific versions without a
    full scan.
    """
    unpivot_expr = "stack(2, top_hash, true, previous_hash, false) AS (version, is_new)"
    entries = manifests.selectExpr(
        "top_hash AS version", "logical_key", "size", "sha256"
    )
    entry_pairs = (
        get_version_transitions(versions)
        .selectExpr("*", unpivot_expr)
        .join(entries, "version")
        .groupBy("created_at", "logical_key", "package", "top_hash", "previous_hash")
        .agg(
            F.expr("first(struct(size, sha256)) FILTER (WHERE NOT is_new) AS old"),
            F.expr("first(struct(size, sha256)) FILTER (WHERE is_new) AS new"),
        )
    )
    return classify_file_changes(entry_pairs, *CHANGE_KEY, "previous_hash")


def classify_file_changes(entry_pairs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `change`, `old_size` and `new_size` for keys whose `old` and `new` hashes differ."""
    change_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return entry_pairs.where("old.sha256 IS DISTINCT FROM new.sha256").selectExpr(
        *keep_cols,
        f"{change_expr} AS change",
        "old.size AS old_size",
        "new.size AS new_size",
    )


def _first_hash(order_by: str, among: str = "true") -> Column:
    """Return the `top_hash` of the first push by `order_by`, which must end in `top_hash`."""
    return F.expr(f"(min(struct({order_by})) FILTER (WHERE {among})).top_hash")
