"""Voting shuffles the score log once, or twice to handle skew. All test data is synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from speakerlake.operators.score_log import compare_scorers
from speakerlake.operators.votes import vote_speakers
from speakerlake.scratch import scratch_table
from speakerlake.sources.schemas import SCORES
from tests.compare import assert_rows_equal, explain_plan

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 1, 2)
EDGE_CASE_RECORDS = [
    (1, "old", None, None, None, "ada", 0.25, None),
    (None, "old", None, None, None, "ada", 1.0, EARLY),
    (2, "new", None, None, 0, "bo", 1.0, EARLY),
    (3, None, "odd", 0, 0, "ada", 0.5, EARLY),
    (4, None, "odd", 0, 0, "Ada", 0.5, EARLY),
    *2 * [(5, "new", "odd", 0, 0, "ada", 1.0, LATE)],
    (6, "new", "odd", 0, 0, "ada", 0.0, EARLY),
    (7, "new", "odd", 0, 1, "ada", 0.25, EARLY),
    (7, "new", "odd", 0, 1, "ada", 0.5, EARLY),
    (8, "new", "odd", 0, 1, "ada", float("nan"), LATE),
    (9, "new", "odd", 0, 2, None, 0.5, LATE),
    (10, "old", "odd", 1, 0, "ada", None, LATE),
]


@pytest.fixture(scope="module")
def log(spark):
    uniform_df = spark.range(0, 40_000, 1, 4).selectExpr(
        *(
            "id + 100 score_id",
            "if(id % 2 = 0, 'old', 'new') scorer",
            "'even' session_id",
        ),
        *("int(id div 2) sentence_index", "0 chunk_index", "'ada' label", "1D score"),
        "timestamp(0) scored_at",
    )
    scores_df = uniform_df.union(spark.createDataFrame(EDGE_CASE_RECORDS, SCORES))
    return scratch_table(scores_df.withColumn("note", F.lit("not a column of the log")))


@pytest.mark.parametrize("n_copies, n_shuffles", [(0, 1), (2000, 2)])
def test_only_skewed_sentences_are_shuffled_twice(spark, log, n_copies, n_shuffles):
    duplicates_df = log.where("session_id IS NULL").select(
        "*", F.expr(f"explode(array_repeat(0, {n_copies})) AS copy")
    )
    votes_df = vote_speakers(log.union(duplicates_df.drop("copy")))
    assert explain_plan(votes_df).count("Exchange") == n_shuffles
    assert_rows_equal(
        votes_df.where("session_id IS DISTINCT FROM 'even'"),
        [
            ("old", None, None, 1, "ada", 1.0, "ada"),
            ("new", None, None, 1, "bo", 1.0, "bo"),
            (None, "odd", 0, 1, "Ada", 0.5, None),
            ("new", "odd", 0, 2, "ada", 0.75, "ada"),
        ],
    )
    assert votes_df.count() == 40_004


def test_empty_log_has_no_votes(log):
    assert_rows_equal(vote_speakers(log.limit(0)), [])


def test_compare_scorers_does_not_reshuffle_votes(log):
    comparison_df = compare_scorers(log, "old", "new")
    assert len(re.findall("Exchange.*sentence_index", explain_plan(comparison_df))) == 1
    assert_rows_equal(
        comparison_df,
        [
            ("even", 20_000, 0, 0, 0, 0, 1.0),
            ("odd", 0, 0, 1, 0, 0, None),
            (None, 0, 1, 0, 0, 0, 0.0),
        ],
    )
    assert_rows_equal(compare_scorers(log, "absent", "unknown"), [])


def test_compare_scorers_preaggregates_skewed_sentences(log):
    duplicates_df = log.where("session_id IS NULL").selectExpr(
        "*", "explode(sequence(1, 2000)) AS copy"
    )
    comparison_df = compare_scorers(duplicates_df, "old", "new")
    assert len(re.findall("Exchange.*sentence_index", explain_plan(comparison_df))) == 2
    assert_rows_equal(comparison_df, [(None, 0, 1, 0, 0, 0, 0.0)])
