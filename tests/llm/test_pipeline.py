from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from speakerlake.llm import queries, tasks
from speakerlake.scratch import scratch_table
from tests.compare import assert_rows_equal
from tests.llm import by_hand
from tests.llm.made_up import mutate_text, make_prose

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run_stages(spark, docs, data_dir: str) -> list[list]:
    """Run the stages in order and return the input rows followed by each stage's output rows."""
    columns, results = docs.columns, [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = scratch_table(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def expected_canonical_ids(versions: set[tuple[int, str]]) -> set[int]:
    """Return the minimum ID per near-duplicate group, matching on any version of a document."""
    groups = {doc_id: {doc_id} for doc_id, _ in versions}
    texts = {(doc_id, text or ""): text for doc_id, text in versions}
    for (doc_id, _), _, (root_id, _), _ in by_hand.connected_components(texts, width=5):
        merged = groups[doc_id] | groups[root_id]
        groups |= dict.fromkeys(merged, merged)
    return {min(group) for group in groups.values()}


def test_each_stage_processes_previous_stage_output(spark, made_up_corpus):
    docs = queries.read_table(spark, made_up_corpus, "documents")
    # Copies with different line breaks pass line deduplication, so they exercise the next stage.
    reflowed = docs.where("n_chars > 1500").selectExpr(
        "doc_id + 10000", r"replace(text, '\n', ' ') || ' more'", *docs.columns[2:]
    )
    docs = docs.union(reflowed).selectExpr(
        "*", "1 AS removed_lines", "2 AS others", "3 AS score"
    )
    raw, filtered, line_deduped, doc_deduped, mixed, encoded = run_stages(
        spark, docs, made_up_corpus
    )

    labels = {
        row["doc_id"]: row["quality"]
        for row in by_hand.read_rows(made_up_corpus, "labels")
    }
    label_counts = Counter(labels.get(row.doc_id) for row in filtered)
    assert set(filtered) < set(raw) and label_counts[1] >= 148 and label_counts[0] <= 1

    removed_by_doc = by_hand.removed_lines(
        {row.doc_id: row.text for row in filtered}, 3, 200
    )
    expected = []
    for doc_id, text, *_ in filtered:
        if removed := removed_by_doc[doc_id]:
            text = "\n".join(
                line for n, line in enumerate(text.split("\n")) if n not in removed
            )
        if by_hand.words(text) or not removed:
            expected.append((doc_id, text, None if text is None else len(text)))
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_chars) for row in line_deduped], expected
    )

    remaining_ids = {row.doc_id for row in line_deduped}
    canonical_ids = expected_canonical_ids(
        {row[:2] for row in filtered + line_deduped if row.doc_id in remaining_ids}
    )
    assert_rows_equal(
        doc_deduped, [row for row in line_deduped if row.doc_id in canonical_ids]
    )
    assert len(doc_deduped) < len(line_deduped) < len(filtered)

    n_words = [
        sum(len(by_hand.words(row.text)) for row in rows)
        for rows in (doc_deduped, mixed)
    ]
    assert set(mixed) < set(doc_deduped) and max(Counter(mixed).values()) == 3
    assert abs(n_words[0] - n_words[1]) < 0.03 * n_words[0]

    token_ids = [by_hand.rank_encoding().encode_ordinary(row.text) for row in mixed]
    assert_rows_equal(
        encoded,
        [
            (r.doc_id, r.source, len(ids), by_hand.packed(ids), True)
            for r, ids in zip(mixed, token_ids)
        ],
    )


def test_drops_near_duplicates_after_line_dedup_removes_shared_lines(spark, tmp_path):
    texts = {n: make_prose(n, 600, words_per_line=12) for n in range(12)}
    texts |= {100 + n: mutate_text(texts[n], n, 2 + 2 * n) for n in range(12)}
    rows = [(doc_id, text, None, None, len(text)) for doc_id, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs = queries.read_table(spark, str(tmp_path), "documents")
    line_deduped = corpus_pipeline.deduplicate_lines(spark, docs, str(tmp_path))
    # This row has a near duplicate's ID but unrelated text, so it must not be treated as one.
    line_deduped = scratch_table(
        line_deduped.withColumn("text", F.expr("if(doc_id = 100, 'other', text)"))
    )
    assert len(
        expected_canonical_ids({row[:2] for row in line_deduped.collect()})
    ) == len(texts)

    expected_ids = expected_canonical_ids(set(texts.items())) | {100}
    doc_deduped = corpus_pipeline.deduplicate_documents(
        spark, line_deduped, str(tmp_path)
    )
    assert_rows_equal(
        doc_deduped,
        [row for row in line_deduped.collect() if row.doc_id in expected_ids],
    )
    assert 14 < len(expected_ids) < len(texts) - 3


def test_each_stage_handles_nulls_and_duplicates_as_documented(spark, made_up_corpus):
    text = make_prose(1, 90)
    original = (9001, text, "x", "a", len(text))
    duplicate = (9002, text, "x", "a", len(text))
    null_id = (None, text, None, None, len(text))
    blank = (9003, " ", None, None, 1)
    all_null = (None,) * 5
    rows = [original, original, duplicate, null_id, blank, all_null]
    docs = scratch_table(spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1))
    outputs = (
        stage(spark, docs, made_up_corpus) for _, stage in corpus_pipeline.STAGES
    )
    # None of these rows is labeled, so they all score 0.5.
    assert_rows_equal(next(outputs), rows)
    assert_rows_equal(next(outputs), [original, original, null_id, blank, all_null])
    assert_rows_equal(next(outputs), [original, null_id, blank, all_null])
    assert Counter(row.source for row in next(outputs).collect()) == {"a": 3, None: 1}
    expected_counts = [
        (row[0], len(by_hand.rank_encoding().encode(row[1] or "")), True)
        for row in rows
    ]
    assert_rows_equal(
        next(outputs).select("doc_id", "n_tokens", "lossless"), expected_counts
    )


def test_pipeline_handles_empty_corpus(spark, made_up_corpus, tmp_path):
    spark.conf.unset(tasks.MAX_BATCH_BYTES_KEY)
    for name in ("documents", "labels"):
        df = queries.read_table(spark, made_up_corpus, name)
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert spark.conf.get(tasks.MAX_BATCH_BYTES_KEY, None) is None


def test_uses_small_arrow_batches_unless_session_overrides_size(spark, configure):
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    def measure_max_batch_bytes() -> int:
        tasks.use_small_batches(spark)
        df = spark.range(200, numPartitions=1).selectExpr(
            "repeat('x', 100000) || id AS text"
        )
        return df.select(F.max(F.arrow_udf(batch_bytes, "bigint")("text"))).first()[0]

    configure({tasks.MAX_BATCH_BYTES_KEY: "32m"})
    assert measure_max_batch_bytes() > 20_000_000
    spark.conf.unset(tasks.MAX_BATCH_BYTES_KEY)
    assert measure_max_batch_bytes() < 1.1 * tasks.BATCH_BYTES
