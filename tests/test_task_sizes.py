"""Task counts and partition sizes scale with the input. All test data is synthetic."""

import numpy as np
from pyspark.sql import functions as F
from speakerlake.operators.votes import get_latest_scores, vote_speakers
from speakerlake.scratch import checkpoint
from speakerlake.sources.in_place import read_contents
from tests.compare import assert_rows_equal, explain_plan


def test_reading_many_files_uses_few_tasks_per_core(spark):
    n_cores = spark.sparkContext.defaultParallelism
    location_expr = "struct('file:/none' folder, string(id) file, bigint(NULL) row, bigint(NULL) block)"
    locations_df = spark.range(n_cores * 2000).selectExpr(
        "id", f"{location_expr} AS place"
    )
    assert n_cores <= read_contents(locations_df).rdd.getNumPartitions() <= 4 * n_cores


def test_single_partition_log_is_sorted_across_multiple_tasks(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    log_df = spark.range(0, 600_000, 1, 1).selectExpr(
        *(
            "id score_id",
            "'s' scorer",
            "string(id div 10) session_id",
            "0 sentence_index",
        ),
        *(
            "int(id % 10) chunk_index",
            "'ada' label",
            "0.5D score",
            "timestamp(0) scored_at",
        ),
    )
    latest_df = get_latest_scores(checkpoint(log_df))
    partition_sizes = [
        n for _, n in latest_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 400_000


def test_voting_on_skewed_chunk_uses_two_shuffles(spark):
    log_df = spark.range(0, 20_000, 1, 5).selectExpr(
        *(
            "id score_id",
            "'s' scorer",
            "'a' session_id",
            "0 sentence_index",
            "0 chunk_index",
        ),
        *(
            "'ada' label",
            "id / 20000D score",
            "timestamp_seconds(id % 10000) scored_at",
        ),
    )
    votes_df = vote_speakers(checkpoint(log_df))
    assert explain_plan(votes_df).count("Exchange") == 2
    assert_rows_equal(votes_df, [("s", "a", 0, 1, "ada", 19_999 / 20_000, "ada")])


def test_voting_task_count_scales_with_log_size(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr("speakerlake.operators.votes.RECORDS_PER_TASK", 100)
    n_cores = spark.sparkContext.defaultParallelism
    for n_tasks in (2 * n_cores, 4 * n_cores):
        log_df = spark.range(0, 100 * n_tasks, 1, 1).selectExpr(
            *("id score_id", "'s' scorer", "string(id) session_id", "0 sentence_index"),
            *("0 chunk_index", "'ada' label", "1D score", "timestamp(0) scored_at"),
        )
        votes_df = vote_speakers(checkpoint(log_df))
        assert votes_df.rdd.getNumPartitions() == n_tasks
        assert votes_df.where("speaker = 'ada'").count() == 100 * n_tasks
