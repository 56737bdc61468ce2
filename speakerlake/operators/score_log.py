"""Reports on externally hosted classifiers, built from their chunk score log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.functions.times import utc_date, utc_month
from speakerlake.operators.chunks import ChunkingConfig, chunk_segments
from speakerlake.operators.joins import broadcast_if_small, prefilter_by_keys
from speakerlake.operators.metrics import evaluate
from speakerlake.operators.transcripts import QUANTILE_ACCURACY, SENTENCE_KEY
from speakerlake.operators.votes import (
    MIN_CONFIDENCE,
    select_best_label,
    is_valid_score,
    compute_label_means,
    vote_speakers,
)
from speakerlake.scratch import scratch_table

DAY_KEY = ["scorer", "scored_on"]


def unscored_chunks(
    sentences: DataFrame,
    log: DataFrame,
    scorer: str,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return chunks with no valid score from `scorer`; `reason` is 'failed' or 'never_scored'."""
    chunk_key = [*SENTENCE_KEY, "chunk_index"]
    chunks = chunk_segments(
        sentences.select(*SENTENCE_KEY, "start_ms", "end_ms"), chunking
    )
    score_status = (
        log.where(F.col("scorer") == scorer)
        .groupBy(*chunk_key)
        .agg(F.bool_or(is_valid_score()).alias("scored"))
    )
    reason_expr = "if(scored IS NULL, 'never_scored', 'failed') AS reason"
    return (
        chunks.join(score_status.hint("merge"), chunk_key, "left")
        .where("scored IS NOT TRUE")
        .selectExpr(*chunk_key, "start_ms", "end_ms", reason_expr)
    )


def join_votes_with_labels(log: DataFrame, labeled_sentences: DataFrame) -> DataFrame:
    """The votes on hand-labeled sentences, with the `label` and its `true_label_probability`."""
    # Materialize the labels so Spark has accurate size statistics. If it overestimated their size,
    # it would scan the log to build a filter for pruning them.
    ground_truth = scratch_table(
        labeled_sentences.selectExpr(*SENTENCE_KEY, "label AS true_label")
    )
    label_means = compute_label_means(
        prefilter_by_keys(log, ground_truth, "session_id")
    )
    return select_best_label(
        label_means.join(broadcast_if_small(ground_truth), SENTENCE_KEY),
        F.expr("first(true_label) AS label"),
        F.expr("max(if(label = true_label, mean, 0D)) AS true_label_probability"),
    )


def evaluate_scorers(votes: DataFrame) -> DataFrame:
    """Compute per-scorer metrics on labeled votes, using the best label at any confidence."""
    metrics = evaluate(votes.withColumnRenamed("best_label", "prediction"), ["scorer"])
    return metrics.withColumnRenamed("n_examples", "n_sentences")


def sweep_thresholds(
    votes: DataFrame, percents: Sequence[int] = range(50, 100, 5)
) -> DataFrame:
    """Compute coverage and precision on labeled votes per scorer and confidence threshold."""
    threshold_structs = ", ".join(
        f"""struct({percent:d} AS threshold_pct, count(*) AS n_sentences,
            count_if(confidence >= {percent / 100}D) AS n_named,
            count_if(confidence >= {percent / 100}D AND best_label = label) AS n_right)"""
        for percent in percents
    )
    return (
        votes.groupBy("scorer")
        .agg(F.expr(f"array({threshold_structs}) AS by_threshold"))
        .selectExpr("scorer", "inline(by_threshold)")
        .selectExpr(
            "*",
            "n_named / n_sentences AS coverage",
            "try_divide(n_right, n_named) AS precision",
        )
    )


def compare_scorers(log: DataFrame, old_scorer: str, new_scorer: str) -> DataFrame:
    """Count, per session, how speaker assignments change from `old_scorer` to `new_scorer`.

    Both votes on a sentence are computed in the same partition, so pairing them needs no shuffle.
    Each partition holds only a few sentences per session, so rows are rebalanced by session before
    counting, rather than partially aggregated in that task's memory.
    """

    def speaker_for_scorer(scorer: str) -> Column:
        return F.max(F.when(F.col("scorer") == scorer, F.col("speaker")))

    return (
        vote_speakers(
            log.where(F.col("scorer").isin(old_scorer, new_scorer)),
            partition_by=SENTENCE_KEY,
        )
        .groupBy(*SENTENCE_KEY)
        .agg(
            speaker_for_scorer(old_scorer).alias("old"),
            speaker_for_scorer(new_scorer).alias("new"),
        )
        .drop("sentence_index")
        .hint("rebalance", "session_id")
        .groupBy("session_id")
        .agg(
            F.expr("count_if(old = new) AS n_same"),
            F.expr("count_if(old != new) AS n_changed"),
            F.expr("count_if(old IS NULL AND new IS NOT NULL) AS n_gained"),
            F.expr("count_if(old IS NOT NULL AND new IS NULL) AS n_lost"),
            F.expr("count_if(old IS NULL AND new IS NULL) AS n_neither"),
        )
        .withColumn("agreement", F.expr("try_divide(n_same, n_same + n_changed)"))
    )


def confidence_quantiles(votes: DataFrame) -> DataFrame:
    """Compute approximate confidence quantiles per scorer and best label."""
    quantiles = F.percentile_approx("confidence", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        votes.groupBy("scorer", "best_label")
        .agg(F.count("*").alias("n_sentences"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90")
    )


def speaker_attendance(
    log: DataFrame, sessions: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Count the sessions in which any scorer confidently detected each label.

    Counts are per month and overall (period 'all'). The log must be deduplicated by session and
    label before the join with sessions. After that a plain count is cheaper than an approximate
    distinct count, so the result is exact.
    """
    confident_scores = log.where(is_valid_score() & (F.col("score") >= min_confidence))
    session_months = sessions.select(
        "session_id", utc_month("session_datetime").alias("month")
    ).dropna()
    return (
        confident_scores.select("session_id", "label")
        .distinct()
        .join(session_months, "session_id")
        .selectExpr("label", "explode(array(month, 'all')) AS period")
        .groupBy("label", "period")
        .agg(F.count("*").alias("n_sessions"))
    )


def daily_volume(log: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Count deduplicated records, invalid scores and confident scores per scorer and UTC day.

    Supports streaming input, where the state holds every `score_id` and one row per scorer and day.
    """
    confident_score = F.when(
        is_valid_score() & (F.col("score") >= min_confidence), F.col("score")
    )
    records = log.select(
        "score_id",
        "scorer",
        utc_date("scored_at").alias("scored_on"),
        is_valid_score().alias("valid"),
        confident_score.alias("confident_score"),
    )
    return (
        records.dropDuplicates(["score_id"])
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("n_records"),
            F.expr("count_if(NOT valid) AS n_invalid"),
            F.count("confident_score").alias("n_confident"),
            F.avg("confident_score").alias("mean_confident_score"),
        )
    )
