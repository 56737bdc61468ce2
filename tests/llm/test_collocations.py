import random

import duckdb
from pyspark.sql import functions as F

from speakerlake.llm import queries
from speakerlake.llm.collocations import (
    CollocationConfig,
    score_phrases,
    top_collocations,
)
from speakerlake.llm.phrase_counts import count_phrases
from speakerlake.scratch import scratch_table
from tests.compare import assert_rows_equal, explain_plan
from tests.llm import by_hand
from tests.llm.made_up import EDGE_CASE_TEXTS, make_prose


def make_small_vocab_text(seed: int, n_words: int) -> str:
    """Generate text from a small vocabulary with shared prefixes and characters that sort before a space."""
    vocab = [
        "a",
        "A",
        "ab",
        "a\x01",
        "b",
        "é",
        "É",
        "😀",
        "￿",
        "b a",
        "b.",
        "c\td",
        "c d e,",
    ]
    return " ".join(
        random.Random(seed).choices(vocab, [30, *range(1, len(vocab))], k=n_words)
    )


def test_collocations_match_reference_and_sql(spark, corpus):
    rows = [
        (row["lang"], row["text"]) for row in by_hand.read_rows(corpus, "documents")
    ]
    expected = by_hand.collocations(rows)
    assert len(expected) > 100
    assert_rows_equal(queries.collocations(spark, corpus), expected)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        assert_rows_equal(connection.sql(queries.COLLOCATIONS_SQL).fetchall(), expected)


def test_handles_edge_cases_ties_and_longer_phrases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_small_vocab_text(n, 90) for n in range(30)),
        make_prose(1, 200_000),
    ]
    rows = 2 * [
        ([None, "und", "", "e n", "é"][n % 5], text) for n, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(rows, "lang string, text string")
    docs = docs.selectExpr("*", "1 AS group", "2 AS count", "3 AS rank", "4 AS phrase")
    config = CollocationConfig(max_words=4, min_count=3, subsumed_percent=60)
    assert_rows_equal(
        top_collocations(docs, 40, config), by_hand.collocations(rows, 4, 3, 60, 40)
    )


def test_small_run_and_range_sizes_do_not_affect_results(spark):
    rows = [("xy"[n % 2], make_small_vocab_text(n, 200)) for n in range(40)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    counts = scratch_table(count_phrases(docs, F.col("lang"), 3, 2, run_bytes=1000))
    scored = score_phrases(counts, 50, phrases_per_range=counts.count() // 40)
    assert "Join" not in explain_plan(scored)
    expected = by_hand.collocations(rows, min_count=2)
    assert_rows_equal(scored, [(lang, *rest) for lang, _, *rest in expected])


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**14
    left_count = 10**14 + 1
    right_count = 10**15
    rows = [("", 10**16), ("x", left_count), ("y", right_count), ("x y", phrase_count)]
    counts = spark.createDataFrame(rows, "phrase string, count bigint")
    scored = score_phrases(counts.withColumn("group", F.lit("en")), 50)
    assert_rows_equal(
        scored, [("en", "x y", phrase_count, left_count, right_count, 10**16, 99_999)]
    )


def test_returns_no_collocations_for_input_without_words(spark):
    for rows in ([], [(None, None), ("en", " .")]):
        docs = spark.createDataFrame(rows, "lang string, text string")
        assert top_collocations(docs, 2000).isEmpty()
