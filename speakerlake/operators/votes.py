"""Aggregate chunk-level scores into a speaker prediction for each sentence."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speakerlake.functions.vectors import mean_vector_sql
from speakerlake.operators.transcripts import SENTENCE_KEY

# Minimum mean probability of the best label required to assign a speaker to a sentence.
MIN_CONFIDENCE = 0.75

VOTE_KEY = [*SENTENCE_KEY, "scorer"]
SCORE_KEY = [*VOTE_KEY, "chunk_index", "label"]

# Target number of score log records sorted per task.
RECORDS_PER_TASK = 250_000

# Number of sentence hash buckets used to count records. Bounds the rows collected to the driver.
_SENTENCE_SLOTS = 1024

# A bucket is skewed if it exceeds the mean size by more than this fraction of a task's records.
_SKEW_THRESHOLD = 0.1


def is_valid_score() -> Column:
    """Check that a row has a label and a score in [0, 1]. Never null; NaN sorts above 1."""
    return F.expr(
        "label IS NOT NULL AND score IS NOT NULL AND score >= 0 AND score <= 1"
    )


def get_latest_scores(
    log: DataFrame, partition_by: Sequence[str] = VOTE_KEY
) -> DataFrame:
    """Return the latest valid record for each scorer, chunk and label, with the log's columns.

    Records are many times larger during a sort than on disk, so they are counted and repartitioned
    before any sort. The result is partitioned by sentence, so voting needs no further shuffle.

    Most records are shuffled once. Records of skewed sentences, such as those with a heavily
    duplicated chunk, are first deduplicated per input partition to keep them spread across tasks.
    """
    bucket = F.pmod(F.xxhash64(*partition_by), F.lit(_SENTENCE_SLOTS))
    sizes = dict(log.groupBy(bucket).count().collect())
    n_records = sum(sizes.values())
    n_cores = log.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil(n_records / RECORDS_PER_TASK))
    max_bucket_size = (
        n_records / _SENTENCE_SLOTS + _SKEW_THRESHOLD * n_records / n_tasks
    )

    def deduplicate(df: DataFrame, *extra_keys: str) -> DataFrame:
        latest = F.expr("max(struct(scored_at, score_id, score)) AS latest")
        return (
            df.groupBy(*SCORE_KEY, *extra_keys)
            .agg(latest)
            .select(*SCORE_KEY, "latest.*")
        )

    valid = log.where(is_valid_score())
    if skewed_buckets := [
        bucket_id for bucket_id, size in sizes.items() if size > max_bucket_size
    ]:
        is_skewed = bucket.isin(skewed_buckets)
        skewed = valid.where(is_skewed).withColumn("_part", F.spark_partition_id())
        preaggregated = deduplicate(
            skewed.repartition(n_tasks, *VOTE_KEY, "_part"), "_part"
        )
        valid = valid.where(~is_skewed).unionByName(
            preaggregated, allowMissingColumns=True
        )
    return deduplicate(valid.repartition(n_tasks, *partition_by))


def compute_label_means(log: DataFrame) -> DataFrame:
    """Compute each label's `mean` score over a sentence's `n_chunks`; missing scores count as 0.

    Duplicate and superseded records are dropped before grouping by sentence, so a sentence has at
    most one row per chunk and label. Scores are summed in chunk order, which makes the sums, and
    therefore ties, deterministic.
    """
    return _aggregate_label_means(get_latest_scores(log))


def _aggregate_label_means(current: DataFrame) -> DataFrame:
    chunk_no = F.dense_rank().over(Window.partitionBy(*VOTE_KEY).orderBy("chunk_index"))
    sentence_window = Window.partitionBy(*VOTE_KEY)
    return (
        current.withColumn("chunk_no", chunk_no)
        .withColumn("n_chunks", F.max("chunk_no").over(sentence_window).cast("bigint"))
        .groupBy(*VOTE_KEY, "n_chunks", "label")
        .agg(F.expr("sum(score) / n_chunks AS mean"))
    )


def select_best_label(means: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return `best_label`, its mean as `confidence`, and `extra_aggs` per scorer and sentence.

    Ties are broken by the smallest label.
    """
    best = F.expr("min(struct(-mean, label AS best_label, mean AS confidence)) AS best")
    aggregated = means.groupBy(*VOTE_KEY, "n_chunks").agg(best, *extra_aggs)
    return aggregated.select("*", "best.best_label", "best.confidence").drop("best")


def vote_speakers(
    log: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    partition_by: Sequence[str] = VOTE_KEY,
) -> DataFrame:
    """Return one vote per scorer and sentence in `log`; `speaker` is null below `min_confidence`.

    `partition_by` is the subset of `VOTE_KEY` used as the partition key. Omit the scorer only if
    the log has few scorers, since a single task then processes all scorers of a sentence.
    """
    return vote_on_current(get_latest_scores(log, partition_by), min_confidence)


def vote_on_current(
    current: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Like `vote_speakers`, for input with one valid `score` per scorer, chunk and label."""
    return with_speaker(
        select_best_label(_aggregate_label_means(current)), min_confidence
    ).select("scorer", *SENTENCE_KEY, "n_chunks", "best_label", "confidence", "speaker")


def vote_on_chunks(scored: DataFrame) -> DataFrame:
    """Aggregate scored chunks into `n_chunks`, `best_label`, `confidence` and `voice` per sentence.

    `failure` comes from any one of the chunks on which the model failed.

    `voice` is the mean feature vector. The collected lists hold one short vector per chunk of a
    single sentence, so they are much smaller than the source recording.
    """
    failure = (
        F.col("failure") if "failure" in scored.columns else F.lit(None).cast("string")
    )
    sentences = scored.groupBy(*SENTENCE_KEY).agg(
        F.count("*").alias("n_chunks"),
        F.min(failure).alias("failure"),
        F.first("labels").alias("labels"),
        F.collect_list("probabilities").alias("probabilities"),
        F.collect_list("features").alias("features"),
    )
    return sentences.withColumn(
        "means", F.expr(mean_vector_sql("probabilities"))
    ).selectExpr(
        *SENTENCE_KEY,
        "n_chunks",
        "failure",
        "labels[int(array_position(means, array_max(means))) - 1] AS best_label",
        "array_max(means) AS confidence",
        f"{mean_vector_sql('features')} AS voice",
    )


def with_speaker(
    votes: DataFrame, min_confidence: float, digits: int | None = None
) -> DataFrame:
    """Add `speaker`: the best label if its confidence (optionally rounded) meets the threshold."""
    confidence = (
        F.col("confidence") if digits is None else F.round("confidence", digits)
    )
    return votes.withColumn(
        "speaker", F.when(confidence >= min_confidence, F.col("best_label"))
    )
