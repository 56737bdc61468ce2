"""Tests for dataset preparation against a brute-force reference and split/balancing invariants."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from speakerlake.operators import examples
from speakerlake.operators.archives import expand_archives
from speakerlake.operators.audio import slice_audio
from speakerlake.operators.chunks import (
    ChunkingConfig,
    chunk_segments,
    find_oversized_segments,
)
from speakerlake.operators.clips import CLIP_ROOT
from speakerlake.plans import prepare
from speakerlake.plans.snapshots import snapshot_training_data
from speakerlake.queries import preparation
from speakerlake.sources.datasets import read_chunks, read_dataset, write_dataset
from speakerlake.sources.reports import quarantine_table
from speakerlake.sources.store import PackageStore
from tests import by_hand
from tests.compare import assert_rows_equal, explain_plan, collect_sorted_rows
from tests.made_up import annotation, packed
from tests.odd_archive import NEW_YEAR


def assert_equalized(rows):
    """Assert that `(split, label, kept)` rows are balanced within each split and return the quotas."""
    counts = Counter((split, label) for split, label, _ in rows)
    quotas = {
        key: min(n for other_key, n in counts.items() if other_key[0] == key[0])
        for key in counts
    }
    assert (
        Counter((split, label) for split, label, is_kept in rows if is_kept) == quotas
    )
    return quotas


def test_prepared_dataset_matches_reference(spark, data_dir, expected):
    rows = collect_sorted_rows(preparation.prepare_dataset(spark, data_dir))
    assert_rows_equal([row[:-1] for row in rows], expected.dataset)
    assert len({(row[4], row[-1]) for row in rows}) == len({row[4] for row in rows})


def test_balanced_dataset_is_downsampled_to_minority_label(spark, data_dir, expected):
    result_df = preparation.prepare_dataset_equalized(spark, data_dir)
    rows = collect_sorted_rows(result_df)
    assert_rows_equal([row[:6] for row in rows], [row[:6] for row in expected.dataset])
    assert_rows_equal(examples.assign_splits(result_df), rows)
    assert_equalized([(split, label, is_kept) for *_, label, split, is_kept in rows])


def test_pinned_version_returns_clips_as_of_snapshot(spark, data_dir, expected):
    groups = defaultdict(list)
    for origin, path, _, _, conversation, label, start, end, _ in expected.dataset:
        in_snapshot = path in expected.files("clip_files", before=NEW_YEAR)
        for version in (
            ["latest", "pinned"][: 1 + in_snapshot] if origin == "clip" else ()
        ):
            groups[version, label].append((conversation, path, end - start))
    expected_rows = []
    for key, chunks in groups.items():
        conversations, paths, lengths = zip(*chunks)
        expected_rows.append(
            (*key, len({*conversations}), len({*paths}), len(chunks), sum(lengths))
        )
    assert_rows_equal(
        preparation.prepare_from_pinned_snapshot(spark, data_dir), expected_rows
    )


def test_archive_extraction_is_all_or_nothing(spark, data_dir, expected):
    expected_rows = [
        (*key, len(data), by_hand.sha256(data))
        for key, data in expected.members.items()
    ]
    assert_rows_equal(preparation.expand_archives(spark, data_dir), expected_rows)


def test_balances_labels_of_prepared_examples(spark, data_dir, expected):
    rows = collect_sorted_rows(preparation.equalize_labels(spark, data_dir))
    expected_rows = [
        (e.example_id, e.split, e.label) for e in expected.rows("prepared_examples")
    ]
    assert_rows_equal([row[:3] for row in rows], expected_rows)
    quotas = assert_equalized(
        [(split, label, is_kept) for _, split, label, _, is_kept in rows]
    )
    assert all(quota == quotas[split, label] for _, split, label, quota, _ in rows)


def test_label_balancing_is_unbiased_and_independent_of_row_order(spark):
    label_expr = "CASE WHEN id % 10 = 0 THEN 'rare' WHEN id % 10 < 3 THEN 'some' ELSE 'most' END label"
    df = spark.range(60_000).selectExpr(
        "id", "if(id % 7 = 0, 'test', 'train') AS split", label_expr
    )
    balanced_rows = collect_sorted_rows(
        examples.balance_labels(df, ["id"]).drop("quota")
    )
    assert_equalized([row[1:] for row in balanced_rows])
    sampled_ids = [
        row_id
        for row_id, _, label, is_kept in balanced_rows
        if is_kept and label == "most"
    ]
    assert sum(sampled_ids) / len(sampled_ids) == pytest.approx(30_000, rel=0.03)
    shuffled_df = df.orderBy(F.desc("id")).repartition(3)
    assert (
        collect_sorted_rows(examples.balance_labels(shuffled_df, ["id"]).drop("quota"))
        == balanced_rows
    )


def test_splits_respect_weights_and_seed(spark):
    df = spark.range(20_000).selectExpr("string(id) AS conversation_id")
    baseline = collect_sorted_rows(examples.assign_splits(df))
    fractions = {
        split: n / len(baseline)
        for split, n in Counter(row[1] for row in baseline).items()
    }
    assert fractions == pytest.approx(
        {"train": 0.6, "test": 0.2, "valid": 0.2}, abs=0.014
    )
    assert collect_sorted_rows(examples.assign_splits(df, seed=1)) != baseline
    assert (
        examples.assign_splits(df, weights=(1, 0, 1)).where("split = 'test'").isEmpty()
    )
    with pytest.raises(ValueError, match="weight"):
        examples.assign_splits(df, weights=(1, 1))


@pytest.mark.parametrize("n_conversations", [3, 4, 50])
def test_folds_are_grouped_by_conversation_and_non_empty(spark, n_conversations):
    df = spark.range(200).selectExpr(
        f"string(id % {n_conversations}) AS conversation_id"
    )
    assignments = collect_sorted_rows(examples.assign_folds(df, 3).distinct())
    fold_sizes = Counter(fold for _, fold in assignments)
    assert len(assignments) == n_conversations
    assert (
        set(fold_sizes) == {0, 1, 2}
        and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    )


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = spark.sql("SELECT 1 a, 'x' b")
    second_df = spark.sql("SELECT 'y' b, true c")
    union_df = examples.union_examples(first_df, first_df, second_df)
    assert_rows_equal(union_df, [(1, "x", None), (1, "x", None), (None, "y", True)])


def test_chunk_lengths_are_configurable(spark):
    spans = [(10, 260), (10, 259), (0, 49), (-5, 500), (None, 500), (0, -(2**63))]
    segments_df = spark.createDataFrame(spans, "start_ms bigint, end_ms bigint")
    expected_rows = [(10, 110, 0), (110, 210, 1)] * 2 + [(210, 260, 2)]
    assert_rows_equal(
        chunk_segments(segments_df, ChunkingConfig(max_ms=100, min_ms=50)),
        expected_rows,
    )
    with pytest.raises(ValueError, match="min_ms"):
        ChunkingConfig(max_ms=100, min_ms=101)


def test_audio_is_sliced_to_configured_chunk_length(odd):
    segment_df = odd.spark.sql(
        "SELECT 'a/long.wav' audio_path, 31000L start_ms, 36000L end_ms"
    )
    for chunking, lengths in [
        (ChunkingConfig(), [2000, 2000, 1000]),
        (ChunkingConfig(5000), [5000]),
    ]:
        slices_df = slice_audio(segment_df, odd.recordings, chunking)
        assert_rows_equal(
            slices_df.selectExpr("chunk_index", "length(pcm)"), enumerate(lengths)
        )


def test_very_long_segment_is_fully_chunked_across_partitions(spark):
    segment_df = spark.sql("SELECT 7L start_ms, 1612345678507L end_ms")
    chunks_df = chunk_segments(segment_df, ChunkingConfig(200_000)).withColumn(
        "task", F.spark_partition_id()
    )
    agg_exprs = (
        "count(*)",
        "max(chunk_index)",
        "sum(end_ms - start_ms)",
        "count(DISTINCT task)",
    )
    assert chunks_df.selectExpr(*agg_exprs).first() == (
        8_061_729,
        8_061_728,
        1_612_345_678_500,
        8,
    )


def test_chunk_index_overflow_is_reported_and_produces_no_null_keys(spark):
    max_duration_ms = 2000 * 2**31 + 499
    spans = [
        (0, 2500),
        (0, max_duration_ms),
        (0, max_duration_ms + 1),
        (0, 2**63 - 1),
        (0, -(2**63)),
        (0, None),
    ]
    segments_df = spark.createDataFrame(spans, "start_ms bigint, end_ms bigint")
    oversized_df = find_oversized_segments(segments_df).select("end_ms", "n_chunks")
    assert_rows_equal(
        oversized_df,
        [(max_duration_ms + 1, 2**31 + 1), (2**63 - 1, (2**63 - 501) // 2000 + 1)],
    )
    remaining_df = segments_df.where(f"end_ms != {max_duration_ms}")
    assert_rows_equal(chunk_segments(remaining_df), [(0, 2000, 0), (2000, 2500, 1)])


def test_every_chunk_is_stored_or_quarantined_with_reason(odd, tmp_path):
    epoch_seconds = 1_612_345_678
    spans = {
        "007": [(0, 2), (epoch_seconds, epoch_seconds + 6), (0, epoch_seconds)],
        "7": [(20, 24)],
    }
    spans["sound-cut"] = [(0, 3)]
    rows = [
        (f"{name}.json", annotation(*(("ada", *s) for s in segments)))
        for name, segments in spans.items()
    ]
    files_df = odd.spark.createDataFrame(rows, "path string, content string")
    stored_df = prepare.store_annotation_chunks(odd, files_df, str(tmp_path))
    assert_rows_equal(stored_df.groupBy("segment_index").count(), [(0, 1), (2, 8)])
    assert_rows_equal(
        quarantine_table(odd.spark, str(tmp_path), "chunks").read().drop("kind"),
        [
            ("007.json", 1, 0, 3, "past_end_of_audio"),
            ("007.json", 2, 8, epoch_seconds // 2 - 8, "past_end_of_audio"),
            ("7.json", 0, 0, 2, "past_end_of_audio"),
            ("sound-cut.json", 0, 0, 2, "cut_off"),
        ],
    )


def test_oversized_member_spills_to_file_and_small_members_stay_inline(spark, tmp_path):
    rows = [("a.zip", packed(("small", "abc"), ("large", "x" * 100)))]
    archives_df = spark.createDataFrame(rows, "path string, content binary")
    members_df = expand_archives(archives_df, str(tmp_path), 10)
    digest = by_hand.sha256(b"x" * 100)
    expected_rows = [
        ("small", 3, b"abc", None),
        ("large", 100, None, f"file:{tmp_path}/{digest}"),
    ]
    assert_rows_equal(
        members_df.select("member", "size", "content", "stored_at"), expected_rows
    )
    assert (tmp_path / digest).read_text() == "x" * 100


def test_prepare_dataset_stores_valid_audio_and_quarantines_invalid_input(
    odd, tmp_path
):
    prepare.prepare_dataset(odd, str(tmp_path))
    prepared = prepare.prepare_dataset(odd, str(tmp_path), equalize=True)
    stored_df = odd.spark.read.parquet(prepared.folder)
    assert (
        odd.spark.read.parquet(f"{tmp_path}/unpacked").where("problem IS NULL").count()
        == 4
    )
    key_columns = [*prepare.EXAMPLE_KEY, "split"]
    assert_rows_equal(
        stored_df.select(key_columns), prepared.chunks.where("kept").select(key_columns)
    )
    chunks_df = prepared.chunks.select("audio", "sample_rate", "n_frames")
    for audio, rate, n_frames in collect_sorted_rows(chunks_df):
        decoded = by_hand.decode(audio)
        assert (decoded.rate, len(decoded.frames)) == (rate, n_frames)

    def count_quarantine_reasons(source: str) -> Counter:
        rejected_rows = odd.spark.read.parquet(
            f"{tmp_path}/quarantine/{source}"
        ).collect()
        return Counter(
            r.reason.partition(":")[0]
            for r in rejected_rows
            for _ in range(r.n_chunks or 1)
        )

    assert count_quarantine_reasons("archives") == {"BadZipFile": 3}
    assert count_quarantine_reasons("annotations") == {
        "not_a_json_file": 2,
        "not_a_json_object": 2,
        "no_monologues_array": 1,
        "no_label": 3,
        "bad_times": 3,
        "too_short": 2,
    }
    assert count_quarantine_reasons("chunks") == {
        "no_session": 1,
        "no_audio": 3,
        "cut_off": 1,
        "past_end_of_audio": 9,
    }
    assert count_quarantine_reasons("clips") == {
        "outside_clip_folder": 1,
        "not_a_wav_name": 3,
        "not_under_conversation_and_label": 3,
        "too_short": 1,
        "cut_off": 1,
        "empty": 1,
    }


def test_clips_can_be_selected_by_version_and_conversation_ids(odd, odd_dir, tmp_path):
    store = PackageStore(odd.spark, str(tmp_path / "store"))
    snapshot_training_data(odd.clips, [CLIP_ROOT], store, "data", "abc")
    archive_without_clips = odd.with_tables(clip_files=odd.clips.limit(0))
    prepared = prepare.prepare_dataset(
        archive_without_clips,
        str(tmp_path),
        ["7", "7", "unheard of"],
        prepare.DataVersion(store, "data"),
    )
    expected_rows = [
        (row[1].removeprefix("training-data/"), row[3])
        for row in by_hand.Archive(odd_dir).dataset
        if (row[0], row[4]) == ("clip", "7")
    ]
    clips_df = read_dataset(odd.spark, prepared.folder).where("origin = 'clip'")
    assert_rows_equal(clips_df.select("source_path", "chunk_index"), expected_rows)


def test_refreshing_one_origin_preserves_other_origin_files(odd, tmp_path):
    output_dir = str(tmp_path)
    chunks_dir = f"{tmp_path}/chunks"
    annotation_files = prepare.store_annotation_chunks(
        odd, odd.annotations, output_dir
    ).inputFiles()
    prepare.store_clip_chunks(odd.clips, output_dir)
    rows_before = collect_sorted_rows(read_chunks(odd.spark, chunks_dir))
    prepare.store_clip_chunks(odd.clips, output_dir)
    assert_rows_equal(read_chunks(odd.spark, chunks_dir), rows_before)
    assert (
        read_chunks(odd.spark, chunks_dir, "annotation").inputFiles()
        == annotation_files
    )


def test_dataset_round_trips_with_overwrite_and_partition_pruning(odd, tmp_path):
    write_dataset(odd.examples.withColumn("split", F.lit("stale")), str(tmp_path))
    write_dataset(odd.examples, str(tmp_path))
    assert_rows_equal(
        read_dataset(odd.spark, str(tmp_path)).select(odd.examples.columns),
        odd.examples,
    )
    validation_df = read_dataset(odd.spark, str(tmp_path), "valid")
    assert "PartitionFilters: [isnotnull(split" in explain_plan(validation_df)
    write_dataset(odd.examples.limit(0), str(tmp_path))
    assert read_dataset(odd.spark, str(tmp_path), "valid").isEmpty()


def test_reading_missing_or_incomplete_dataset_raises(odd, tmp_path):
    failing_df = odd.examples.withColumn(
        "label", F.expr("string(raise_error('made to fail'))")
    )
    with pytest.raises(Exception, match="made to fail"):
        write_dataset(failing_df, f"{tmp_path}/broken")
    for name in ("mistyped", "broken"):
        with pytest.raises(FileNotFoundError, match="holds no dataset"):
            read_dataset(odd.spark, f"{tmp_path}/{name}")
