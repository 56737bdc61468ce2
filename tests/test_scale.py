"""Scalability tests: query plans, data skew, and code paths used for large inputs."""

import random
import re
import subprocess
import sys
import threading
from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Observation, Window
from pyspark.sql import functions as F

from speakerlake import scratch
from speakerlake.functions.spectrum import band_features
from speakerlake.functions.times import day_pruning_filter
from speakerlake.functions.wav_stream import open_recording
from speakerlake.operators import joins
from speakerlake.operators.annotations import label_sentences
from speakerlake.operators.audio import describe_audio, slice_audio
from speakerlake.operators.clustering import cluster_vectors
from speakerlake.operators.graphs import connected_components, page_rank
from speakerlake.operators.ranking import with_row_number
from speakerlake.operators.transcripts import attach_transcripts, session_sentences
from speakerlake.plans.annotate import annotate_sessions
from speakerlake.plans.prepare import prepare_dataset
from speakerlake.queries import (
    annotation,
    debate,
    media,
    packages,
    preparation,
    scores,
    training,
)
from speakerlake.sources.archive import TABLE_SCHEMAS, Archive
from speakerlake.sources.datasets import read_dataset
from speakerlake.sources.files import read_folder, write_files
from speakerlake.sources.in_place import as_stored, locate, read_contents
from speakerlake.sources.storage import Folder
from tests.compare import assert_rows_equal, explain_plan, collect_sorted_rows
from tests.made_up import format_block, make_riff, transcript

NO_BROADCASTS = {
    joins.BROADCAST_LIMIT_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

RELATIONAL_QUERIES = [
    media.read_audio,
    media.media_audit,
    preparation.chunk_segments,
    preparation.split_label_counts,
    packages.best_model_per_instance,
    packages.fingerprint_versions,
    scores.evaluate_scorers,
    scores.unscored_chunks,
    debate.speaker_turns,
    debate.speaking_by_demographic,
]


@pytest.mark.parametrize("query", RELATIONAL_QUERIES, ids=lambda query: query.__name__)
def test_relational_queries_avoid_udfs_cross_joins_and_single_partitions(
    spark, odd_dir, query
):
    plan = explain_plan(query(spark, odd_dir))
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_jobs_scan_files_once_without_cross_joins(odd, tmp_path, executed):
    file_scan_pattern = (
        "ReadSchema: struct<path:string,(?:modified_at:timestamp,)?content:(\\w+)>"
    )
    annotate_plans = executed(lambda: annotate_sessions(odd, str(tmp_path)))
    assert annotate_plans.count("MapInArrow reply") == 1
    assert re.findall(file_scan_pattern, annotate_plans) == ["string"]
    prepare_plans = executed(lambda: prepare_dataset(odd, str(tmp_path)))
    assert prepare_plans.count("MapInArrow reply") == 1
    # One scan each for clips, packed annotations and individual annotation files.
    assert sorted(re.findall(file_scan_pattern, prepare_plans)) == [
        "binary",
        "binary",
        "string",
    ]
    executed(lambda: preparation.prepare_from_pinned_snapshot(odd.spark, odd.folder))


@pytest.mark.parametrize(
    "query",
    [
        annotation.annotate_transcripts,
        preparation.slice_audio,
        packages.snapshot_training_data,
        packages.snapshot_incremental,
        packages.fetch_snapshot,
    ],
    ids=lambda query: query.__name__,
)
def test_audio_and_file_content_are_not_shuffled_when_broadcast_is_disabled(
    spark, odd_dir, configure, executed, query
):
    baseline = collect_sorted_rows(query(spark, odd_dir))
    configure(
        {
            **NO_BROADCASTS,
            joins.HOT_KEY_ROWS_CONF: "40",
            "spark.sql.ansi.enabled": "false",
        }
    )
    configure({"spark.sql.ui.explainMode": "formatted"})
    plans = executed(lambda: assert_rows_equal(query(spark, odd_dir), baseline))
    exchanges = re.findall(r"Exchange\nInput.*", plans)
    # Transcript text may be shuffled with its sentences, as it is small relative to the recording.
    payload_exchanges = [
        line for line in exchanges if re.search(r"\b(pcm|audio|content)#", line)
    ]
    assert exchanges and all("sentences#" in line for line in payload_exchanges)


def test_hash_filter_is_pushed_down_to_store_scan(spark, odd_dir, executed, configure):
    configure({"spark.sql.ui.explainMode": "formatted"})
    for query in (packages.fetch_snapshot, packages.pull_model):
        plans = executed(lambda: query(spark, odd_dir))
        assert re.search(
            r"PushedFilters: .*In\(top_hash, .*\nReadSchema: .*content", plans
        )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = explain_plan(media.select_sessions(spark, odd_dir), "formatted")
    assert (
        "EqualTo(instance,city_b)" in plan
        and "GreaterThanOrEqual(session_datetime" in plan
    )
    assert "EqualTo(scorer,main-v2)" in explain_plan(
        debate.interruptions(spark, odd_dir), "formatted"
    )
    for query in (packages.fingerprint_versions, preparation.pair_annotations):
        assert "content:binary" not in explain_plan(query(spark, odd_dir), "formatted")


def test_list_versions_applies_window_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        explain_plan(packages.list_versions(spark, odd_dir)),
    )


def test_slices_match_for_file_parquet_and_computed_recordings(
    odd, configure, tmp_path
):
    start_expr = "explode(sequence(0L, 30000L, 777L)) AS start_ms"
    spans = odd.recordings.selectExpr(
        "path AS audio_path", start_expr, "90000L AS end_ms"
    )
    expected_rows = collect_sorted_rows(slice_audio(spans, odd.recordings))
    write_files(odd.recordings, {"path": f"{tmp_path}/loose"})
    (tmp_path / "100% é").mkdir()
    pq.write_table(
        odd.recordings.toArrow(), tmp_path / "100% é" / "audio_files.parquet", 2
    )
    configure(NO_BROADCASTS)
    for recordings in (
        read_folder(odd.spark, f"{tmp_path}/loose"),
        Archive(odd.spark, str(tmp_path / "100% é")).recordings,
        odd.recordings.withColumn("content", F.expr("unhex(hex(content))")),
        scratch.checkpoint(odd.recordings),
    ):
        slices = slice_audio(spans, recordings)
        assert not re.search(
            r"Exchange\nInput.*(pcm|content)", explain_plan(slices, "formatted")
        )
        assert_rows_equal(slices, expected_rows)
    empty_recordings = odd.recordings.withColumn("content", F.lit(b""))
    assert_rows_equal(
        slice_audio(spans, empty_recordings).select("problem").distinct(), [("empty",)]
    )


def test_hot_recording_is_sliced_across_multiple_tasks(odd, configure):
    configure({joins.HOT_KEY_ROWS_CONF: "300"})
    spans = odd.spark.range(900).selectExpr(
        "*", "'a/long.wav' audio_path", "0L start_ms"
    )
    slices = slice_audio(spans.selectExpr("*", "900L end_ms"), odd.recordings)
    assert (
        max(
            n
            for _, n in collect_sorted_rows(
                slices.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 150
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS], ids=["broadcast", "shuffle"])
def test_only_hot_row_groups_are_read_by_multiple_tasks(
    spark, configure, tmp_path, settings
):
    # Synthetic data: 24 row groups of 10 random files, each group larger than an input split.
    rng = random.Random(0)
    contents = {str(n): rng.randbytes(1000) for n in range(240)}
    table = pa.table({"path": list(contents), "content": list(contents.values())})
    pq.write_table(table, tmp_path / "files.parquet", row_group_size=10)
    configure(
        {
            **settings,
            "spark.sql.files.maxPartitionBytes": "8k",
            joins.HOT_KEY_ROWS_CONF: "300",
        }
    )
    files = as_stored(spark.read.parquet(str(tmp_path)), str(tmp_path))
    requests = spark.range(4000).selectExpr(
        "id", "string(if(id <= 240, id, 77)) AS path"
    )

    result = read_contents(locate(requests, files, "path"))
    rows = collect_sorted_rows(
        result.select("id", "path", "content", F.spark_partition_id())
    )
    assert sorted(request_id for request_id, *_ in rows) == list(range(4000))
    counts_by_row_group = {}
    for _, path, content, partition_id in rows:
        assert content == contents.get(path)
        counts_by_row_group.setdefault(int(path) // 10, Counter())[partition_id] += 1
    assert max(counts_by_row_group.pop(7).values()) < 600
    assert [
        len(partition_counts) for partition_counts in counts_by_row_group.values()
    ] == [1] * 24


def test_describe_audio_reads_only_the_file_header(spark, tmp_path):
    # Synthetic data: a sparse file of silence that is too large for a binary column value.
    with open(tmp_path / "long.wav", "wb") as file:
        file.write(
            make_riff(format_block()) + b"data" + (3 * 10**9).to_bytes(4, "little")
        )
        file.truncate(44 + 3 * 10**9)
    metadata = describe_audio(read_folder(spark, str(tmp_path)))
    assert_rows_equal(metadata.select("duration_ms", "readable"), [(3 * 10**9, True)])


def test_transcript_scan_is_pruned_by_date(spark, tmp_path):
    timestamps = [
        datetime(2022, 1, 1, tzinfo=UTC) + timedelta(day) for day in range(50)
    ]
    files = {"path": list(map(str, range(50))), "modified_at": timestamps}
    pq.write_table(
        pa.table(files | {"content": [transcript()] * 50}), tmp_path / "t.parquet", 1
    )
    sessions = spark.sql(
        "VALUES ('s', '7'), ('t', NULL) AS t(session_id, transcript_path)"
    )
    joined = attach_transcripts(sessions, spark.read.parquet(str(tmp_path)))
    assert_rows_equal(
        joined.select("session_id", "sentences"), [("s", []), ("t", None)]
    )
    assert "GreaterThanOrEqual(modified_at,2022-01-0" in explain_plan(
        joined, "formatted"
    )


def test_null_join_keys_do_not_skew_partitions(spark, configure):
    configure(
        {**NO_BROADCASTS, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, string(id), NULL) AS key")
    lookup = spark.range(30).selectExpr("string(id) AS key", "true AS found")
    joined = joins.left_join(df, lookup, "key")
    assert_rows_equal(joined, df.join(lookup, "key", "left").select(joined.columns))
    assert (
        max(
            n
            for _, n in collect_sorted_rows(
                joined.groupBy(F.spark_partition_id()).count()
            )
        )
        < 600
    )


def test_label_sentences_picks_max_overlap_for_any_span_length_and_offset(spark):
    rng = random.Random(0)

    def generate_span() -> tuple[int, int]:
        start = rng.choice([0, 1_612_345_678_000]) + int(10 ** rng.uniform(0, 8))
        return start, start + int(10 ** rng.uniform(2, 15))

    sentences = [(str(n % 9), n, *generate_span()) for n in range(300)]
    segments = [(str(n % 9), f"label {n % 4}", *generate_span()) for n in range(60)]
    expected_rows = []
    for session, n, start, end in sentences:
        overlaps = Counter()
        for seg_session, label, seg_start, seg_end in segments:
            overlaps[label] += (seg_session == session) * max(
                0, min(end, seg_end) - max(start, seg_start)
            )
        label, max_overlap = min(overlaps.items(), key=lambda item: (-item[1], item[0]))
        expected_rows += [(session, n, label, max_overlap, len(+overlaps))] * (
            2 * max_overlap >= end - start
        )
    span_schema = "start_ms bigint, end_ms bigint"
    labeled = label_sentences(
        spark.createDataFrame(
            sentences, f"session_id string, sentence_index int, {span_schema}"
        ),
        spark.createDataFrame(
            segments, f"conversation_id string, label string, {span_schema}"
        ),
    )
    assert_rows_equal(labeled, expected_rows)


def test_only_referenced_transcript_files_are_opened(spark, tmp_path):
    for name in ("wanted", "other"):
        (tmp_path / name).write_text(transcript((0, 1)))
    files = read_folder(spark, str(tmp_path), as_text=True)
    (tmp_path / "other").unlink()
    sessions = spark.sql("SELECT 's' session_id, 'wanted' transcript_path")
    assert len(attach_transcripts(sessions, files).collect()[0].sentences) == 1
    assert len(session_sentences(sessions, files).collect()) == 1


def test_slice_audio_handles_extremely_large_end_time(odd):
    oversized_span = odd.spark.sql(
        "SELECT 'a/debate.wav' audio_path, 0L start_ms, bigint(1e15) end_ms"
    )
    counts = slice_audio(oversized_span, odd.recordings).selectExpr(
        "count(pcm)", "sum(n_missing)"
    )
    assert_rows_equal(counts, [(8, 10**15 // 2000 - 8)])


@pytest.mark.parametrize(
    "query",
    [
        preparation.equalize_labels,
        packages.diff_versions,
        training.confusion_matrix,
        debate.interruptions,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_with_hot_keys_and_no_broadcast(
    spark, odd_dir, configure, query
):
    baseline = collect_sorted_rows(query(spark, odd_dir))
    configure(
        {
            **NO_BROADCASTS,
            joins.HOT_KEY_ROWS_CONF: "2",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_rows_equal(query(spark, odd_dir), baseline)


def test_executor_helpers_unpickle_without_the_package(tmp_path):
    pickled = cloudpickle.dumps([band_features, open_recording, Folder])
    script = "import pickle, sys; sys.modules['speakerlake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_task_retries_do_not_change_results(odd, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    def run_jobs(archive, output_dir) -> list:
        outcomes = annotate_sessions(archive, f"{output_dir}/annotated").outcomes
        dataset = read_dataset(
            odd.spark, prepare_dataset(archive, f"{output_dir}/prepared").folder
        )
        texts = {
            path.name: path.read_text() for path in output_dir.rglob("*-annotated.json")
        }
        return [collect_sorted_rows(outcomes), collect_sorted_rows(dataset), texts]

    tables = {name: odd.table(name) for name in TABLE_SCHEMAS}
    flaky_tables = {
        name: df.mapInArrow(fail_on_first_attempt, df.schema)
        for name, df in tables.items()
    }
    assert run_jobs(odd.with_tables(**flaky_tables), tmp_path / "shaky") == run_jobs(
        odd, tmp_path / "calm"
    )


def test_day_pruning_filter_skips_row_groups_in_time_ordered_table(spark, tmp_path):
    timestamps = [
        datetime(1970, 1, 1, 23, 59, 59, 999, UTC) + timedelta(day)
        for day in range(100)
    ]
    table = pa.table({"day": range(100), "modified_at": timestamps})
    pq.write_table(table, tmp_path / "files.parquet", row_group_size=1)
    day_filter = day_pruning_filter("modified_at", [90, 3, 4, 6, 50], max_spans=3)
    filtered = spark.read.parquet(str(tmp_path)).where(day_filter)
    assert [row.day for row in filtered.collect()] == [3, 4, 5, 6, 50, 90]
    scan_node = filtered._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan_node.metrics().apply("numOutputRows").value() == 6


def test_hot_key_is_spread_across_partitions(spark, configure):
    configure(
        {
            joins.HOT_KEY_ROWS_CONF: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    requests = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    files = spark.range(9000).selectExpr("id AS key", "string(id) AS content")
    joined = joins.Demand(requests, "key").join(files)
    assert_rows_equal(joined, files.join(requests, "key"))
    key_partitions = collect_sorted_rows(joined.select("key", F.spark_partition_id()))
    partition_ids = [partition_id for key, partition_id in key_partitions if key == 0]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_many_rows_without_a_hot_key_are_still_broadcast(spark, configure):
    configure({joins.HOT_KEY_ROWS_CONF: "100"})
    requests = spark.range(6000).selectExpr("id", "id % 60 AS key")
    files = spark.range(9000).selectExpr("id AS key", "string(id) AS content")
    assert "ShuffledHashJoin" not in explain_plan(
        joins.Demand(requests, "key").join(files)
    )


@pytest.mark.parametrize(
    ("n_listed", "stays_put"), [(10, True), (500, False), (990, True)]
)
def test_semi_join_avoids_shuffle_when_few_or_most_keys_match(
    spark, configure, n_listed, stays_put
):
    configure({joins.BROADCAST_LIMIT_CONF: "200"})
    df = spark.range(1001).selectExpr("string(id) AS content", "nullif(id, 1000) AS id")
    matched = joins.keep_listed(df, spark.range(n_listed))
    assert ("Exchange hashpartitioning" not in explain_plan(matched)) == stays_put
    assert_rows_equal(matched, df.where(F.col("id") < n_listed))


def test_aqe_splits_skewed_self_join_with_aggregate(spark, configure):
    configure(
        {
            **NO_BROADCASTS,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    numbers = spark.range(30_000, numPartitions=8)
    df = numbers.selectExpr("if(id % 3 = 0, 0, id) key", "md5(string(id))")
    joined = df.join(joins.allow_skew_join(df.groupBy("key").count()), "key")
    joined.collect()
    assert "skew=true" in explain_plan(joined)


def test_with_row_number_matches_window_function(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).selectExpr(
        "if(id % 2 = 0, 7, id % 13) AS g", "xxhash64(id) AS x"
    )
    row_number = F.row_number().over(Window.partitionBy("g").orderBy(F.desc("x")))
    assert_rows_equal(
        with_row_number(df, ["g"], [F.desc("x")], "n"), df.withColumn("n", row_number)
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(1000, 1200), 200)
    star = [(499, leaf) for leaf in range(100, 499)]
    edges = [*zip(chain, chain[1:]), *star, (1, 2), (2, 3), (3, 1), (1, 2), (5, 5)]
    expected_rows = [(n, 1000) for n in range(1001, 1200)] + [
        (n, 100) for n in range(101, 500)
    ]
    components = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_rows_equal(components, [*expected_rows, (2, 1), (3, 1)])


def test_page_rank_raises_when_it_does_not_converge(spark):
    edges = spark.sql(
        """VALUES ('g', 'a', 'b', 3), ('g', 'a', 'c', 1), ('g', 'b', 'a', 1), ('g', 'd', 'a', 2),
            ('h', 'a', 'b', 1) AS edges(graph, source, target, weight)"""
    )
    assert_rows_equal(
        page_rank(edges.where("graph = 'h'"), 0.5), [("h", "a", 0.4), ("h", "b", 0.6)]
    )
    with pytest.raises(ArithmeticError, match="did not settle"):
        page_rank(edges, max_steps=12, block_nodes=1)


@pytest.mark.parametrize("block_nodes, max_steps", [(8, 1000), (100, 1)])
def test_page_rank_is_independent_of_block_size(spark, block_nodes, max_steps):
    rng = random.Random(0)
    n = 40
    weights = np.zeros((40, 40))
    edges = [("g", rng.randrange(n - 3), k % n, rng.randint(1, 9)) for k in range(400)]
    for _, source, target, weight in edges:
        weights[source, target] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True) + 0.15 / n
    expected_rows = [
        ("g", *pair)
        for pair in enumerate(np.linalg.matrix_power(transitions, 500)[0].tolist())
    ]
    edges_df = spark.createDataFrame(
        edges, "graph string, source int, target int, weight int"
    )
    assert_rows_equal(
        page_rank(edges_df, max_steps=max_steps, block_nodes=block_nodes), expected_rows
    )


def test_rare_vectors_get_clusters_when_one_vector_dominates(spark):
    df = spark.range(40_000).selectExpr(
        "id", "'g' g", "array(if(id < 6, id * 10D, -1D)) vector"
    )
    clustered = cluster_vectors(df, "g", ["id"], k=4)
    assert_rows_equal(
        clustered.select("cluster_no").distinct(), [(0,), (1,), (2,), (3,)]
    )
    assert clustered.where("id >= 6").select("cluster_no").distinct().count() == 1
    with pytest.raises(ArithmeticError, match="did not settle"):
        cluster_vectors(df, "g", ["id"], k=4, max_passes=1)


def test_vectors_that_differ_by_rounding_share_a_cluster(spark):
    df = spark.range(40).selectExpr(
        "id", "'g' g", "array(1D + id % 2, 1D + id * 1e-15) vector"
    )
    clustered = cluster_vectors(df, "g", ["id"], k=4)
    assert clustered.selectExpr("id % 2", "cluster_no").distinct().count() == 2


def test_missing_observation_metrics_do_not_hang_the_job(spark, monkeypatch):
    monkeypatch.setattr(scratch, "OBSERVATION_TIMEOUT_SECONDS", 0.1)
    monkeypatch.setattr(
        Observation, "get", property(lambda _: threading.Event().wait())
    )
    assert scratch.checkpoint_and_observe(spark.range(5), total="sum(id)")[1] == {
        "total": 10
    }
