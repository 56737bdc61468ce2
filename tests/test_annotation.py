"""Test the annotation jobs against a brute-force reference and verify their output files."""

import csv
import json
import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from speakerlake.functions.spectrum import band_features
from speakerlake.operators import features
from speakerlake.operators.sessions import extract_session_metadata
from speakerlake.operators.votes import vote_speakers
from speakerlake.plans import annotate, backfill, backlog
from speakerlake.plans.annotate_files import annotate_file, annotate_files
from speakerlake.plans.collect import collect_runs
from speakerlake.queries import annotation, packages, streams
from speakerlake.sources.archive import Archive
from speakerlake.sources.reports import errors_table, quarantine_table, results_table
from speakerlake.sources.store import UnknownVersionError
from speakerlake.streaming.runner import read_feed
from speakerlake.streaming.sessions import annotate_feed
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.made_up import model
from tests.odd_archive import (
    EARLY,
    LATE,
    COUNCIL_MEMBERS,
    NEW_YEAR,
    DEBATE_WAV,
    DEBATE_TRANSCRIPT,
    version,
)


def event_id(session):
    return (session.event or {}).get("id")


def get_mtimes(directory: Path, pattern: str = "*") -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob(pattern)
        if path.is_file()
    }


def test_annotates_sessions_in_date_range(spark, data_dir, expected):
    rows = collect_sorted_rows(annotation.annotate_sessions(spark, data_dir))
    expected_rows = [
        (s.id, event_id(s), s.session_datetime, s.transcript_path, *expected.outcome(s))
        for s in expected.sessions.values()
        if s.instance == "city_a"
        and s.session_datetime
        and EARLY <= s.session_datetime < LATE
    ]
    assert_rows_equal([row[:-1] for row in rows], expected_rows)
    stored_uris = [row[-1] for row in rows if row[-1]]
    assert len(set(stored_uris)) == sum(row[4] is None for row in rows)
    for uri in stored_uris:
        assert re.search(r"/storage/\d{8}T\d{6}/[^/]+\.json$", uri)
        assert Path(uri.removeprefix("file:")).is_file()


def test_sentence_speakers_match_brute_force_reference(spark, data_dir, expected):
    expected_rows = [
        (id, n, sentence.text, sentence.speaker, sentence.confidence)
        for id, sentences in expected.annotated.items()
        for n, sentence in enumerate(sentences)
    ]
    assert_rows_equal(annotation.annotate_transcripts(spark, data_dir), expected_rows)


def test_file_pair_annotation_matches_archive_annotation(spark, data_dir, expected):
    expected_rows = set()
    for session in expected.sessions.values():
        pair_key = session.instance, session.transcript_path, session.audio_path
        if None not in pair_key and expected.error(session):
            expected_rows.add((*pair_key, True, None, None, None))
        elif None not in pair_key:
            speakers = [sentence.speaker for sentence in expected.annotated[session.id]]
            counts = (
                len(speakers),
                len(speakers) - speakers.count(None),
                len({*speakers} - {None}),
            )
            expected_rows.add((*pair_key, False, *counts))
    rows = annotation.annotate_file_pairs(spark, data_dir).collect()
    assert_rows_equal([row[:4] + row[6:] for row in rows], expected_rows)
    for row in rows:
        assert bool(row.error) == row.failed == (row.annotated_transcript_path is None)
        assert (
            row.failed
            or Path(row.annotated_transcript_path.removeprefix("file:")).is_file()
        )


def test_deduplicates_sentences_across_overlapping_runs(spark, data_dir, expected):
    first_end = datetime(2022, 3, 1, tzinfo=UTC)
    second_start = datetime(2021, 11, 1, tzinfo=UTC)
    expected_rows = []
    for id, sentences in expected.annotated.items():
        session = expected.sessions[id]
        if started_at := session.session_datetime:
            in_run = started_at < first_end, started_at >= second_start
            session_fields = event_id(session), started_at, 1 + in_run[1], sum(in_run)
            expected_rows += [
                (id, n, *session_fields, s.text, s.speaker)
                for n, s in enumerate(sentences)
            ]
    collected_df = annotation.collect_annotated_runs(spark, data_dir)
    assert_rows_equal(collected_df.drop("start_ms", "end_ms"), expected_rows)


def test_resumed_run_matches_uninterrupted_run(spark, data_dir, expected):
    rows = collect_sorted_rows(annotation.annotate_resume(spark, data_dir))
    expected_rows = [
        (id, *expected.outcome(session)) for id, session in expected.sessions.items()
    ]
    assert_rows_equal([row[:-1] for row in rows], expected_rows)
    assert {row[-1] for row in rows} == {1, 2}


def test_incremental_runs_retry_failures_and_keep_successes(spark, data_dir, expected):
    expected_rows = []
    for id, session in expected.sessions.items():
        in_first_run = session.listed_at < NEW_YEAR
        first_error = expected.error(session, before=NEW_YEAR) if in_first_run else None
        error, *_, n_named = expected.outcome(session)
        expected_rows.append(
            (
                id,
                error,
                n_named,
                first_error,
                1 if in_first_run and not first_error else 2,
            )
        )
    assert_rows_equal(annotation.annotate_incremental(spark, data_dir), expected_rows)


def test_streaming_output_matches_batch(spark, data_dir, expected):
    expected_rows = [
        (id, event_id(session), session.session_datetime, *expected.outcome(session))
        for id, session in expected.sessions.items()
    ]
    assert_rows_equal(streams.stream_annotate_sessions(spark, data_dir), expected_rows)


def test_backfill_returns_sentences_changed_by_best_model(spark, data_dir, expected):
    best_hashes = dict(
        row[:2]
        for row in collect_sorted_rows(
            packages.best_model_per_instance(spark, data_dir)
        )
    )
    expected_rows = []
    for id, before in expected.annotated.items():
        top_hash = best_hashes.get(expected.sessions[id].instance)
        if model := expected.model(top_hash):
            pairs = enumerate(
                zip(before, expected.annotate(expected.sessions[id], model))
            )
            changes = [
                (n, a.speaker, b.speaker)
                for n, (a, b) in pairs
                if a.speaker != b.speaker
            ]
            expected_rows += [(id, *change, top_hash) for change in changes]
    assert_rows_equal(
        annotation.reannotate_with_best_model(spark, data_dir), expected_rows
    )


def test_unnamed_voice_clustering_converges(spark, data_dir, expected):
    sentence_vectors = {
        (id, n, expected.sessions[id].instance): np.mean(sentence.vectors, axis=0)
        for id, sentences in expected.annotated.items()
        for n, sentence in enumerate(sentences)
        if sentence.vectors and sentence.speaker is None
    }
    rows = collect_sorted_rows(annotation.cluster_unnamed_voices(spark, data_dir))
    assert_rows_equal([row[:3] for row in rows], sentence_vectors)
    for instance in {row[2] for row in rows}:
        instance_rows = [
            (sentence_vectors[row[:3]], *row[3:]) for row in rows if row[2] == instance
        ]
        points, cluster_ids, distances = map(np.array, zip(*instance_rows))
        assert set(cluster_ids) <= set(range(8))
        centroids = {c: points[cluster_ids == c].mean(axis=0) for c in set(cluster_ids)}
        centroid_distances = {
            c: np.linalg.norm(points - centroid, axis=1)
            for c, centroid in centroids.items()
        }
        assert distances == pytest.approx(
            [centroid_distances[c][n] for n, c in enumerate(cluster_ids)], abs=1e-8
        )
        assert (
            np.mean(distances <= np.min([*centroid_distances.values()], axis=0) + 1e-8)
            >= 0.95
        )
        n_distinct = len(np.unique(points, axis=0))
        assert (
            len(np.unique(np.column_stack([points, cluster_ids]), axis=0)) == n_distinct
        )
        assert len(centroids) == min(8, n_distinct)
        if n_distinct >= 100:
            assert np.square(distances).sum() <= 0.8 * points.var(axis=0).sum() * len(
                points
            )


def test_run_writes_transcripts_results_errors_and_stored_copies(
    odd, odd_by_hand, scorer, tmp_path
):
    output_dir = tmp_path / "deep" / "down" / "out put"
    storage_dir = f"{tmp_path}/s/"
    run = annotate.annotate_sessions(
        odd, str(output_dir), model=scorer, storage_folder=storage_dir
    )
    (stored_run_dir,) = (tmp_path / "s").iterdir()
    sessions = odd_by_hand.sessions.values()
    expected_errors = [
        (s.transcript_path or "", e) for s in sessions if (e := odd_by_hand.error(s))
    ]
    n_annotated = len(odd_by_hand.annotated)
    assert (
        run.summary
        == f"Annotated {n_annotated} transcripts; {len(expected_errors)} errored"
    )

    for directory in (output_dir, stored_run_dir):
        error_rows = []
        for part in directory.glob("errors.csv/part-*.csv"):
            with open(part, newline="", encoding="utf-8") as file:
                header, *records = csv.reader(file)
            assert header == ["transcript", "error"]
            error_rows += map(tuple, records)
        assert Counter(error_rows) == Counter(expected_errors)
        assert (directory / "results--start_None--end_None.parquet").is_dir()

    results = pq.read_table(run.results_path, partitioning=None).to_pylist()
    assert sorted(row["session_id"] for row in results) == sorted(odd_by_hand.annotated)
    for row in results:
        session = odd_by_hand.sessions[row["session_id"]]
        document = json.loads(
            odd_by_hand.files("transcript_files")[session.transcript_path]
        )
        for n, sentence in enumerate(odd_by_hand.annotated[session.id]):
            if sentence.speaker:
                document["sentences"][n]["speaker_name"] = sentence.speaker
        expected_json = json.dumps(document, indent=4)
        assert Path(row["stored_annotated_transcript_uri"]).parent == stored_run_dir
        assert Path(row["stored_annotated_transcript_uri"]).read_text() == expected_json
        assert (
            output_dir / row["annotated_transcript_path"]
        ).read_text() == expected_json
    written_paths = list(tmp_path.rglob("*-annotated.json"))
    assert len(written_paths) == len(
        {row["annotated_transcript_path"] for row in results}
    )
    assert all(output_dir in path.parents for path in written_paths)


def test_empty_run_preserves_output_schemas(odd, scorer, tmp_path):
    run = annotate.annotate_sessions(
        odd, str(tmp_path), "CITY_A", end=LATE, model=scorer
    )
    assert run.summary == "Annotated 0 transcripts; 0 errored"
    assert "results--start_None--end_2022-11-01T000000+0000.parquet" in run.results_path
    assert pq.read_table(run.results_path, partitioning=None).shape == (0, 5)
    assert [part.read_text() for part in tmp_path.rglob("part-*.csv")] == [
        "transcript,error\n"
    ]


def test_annotate_transcript_uses_given_destination_and_model_hash(odd, tmp_path):
    outcome = annotate.annotate_transcript(
        odd,
        "city_a",
        "t/talk.json",
        "a/debate.wav",
        str(tmp_path),
        "mine.json",
        version("a2"),
    )
    assert (outcome.error, outcome.annotated_transcript_path) == (None, "mine.json")
    assert outcome.stored_annotated_transcript_uri is None
    document = json.loads((tmp_path / "mine.json").read_text())
    assert document["sentences"][0]["speaker_name"] == "bo b"


def test_annotate_files_isolates_failures_and_preserves_numeric_literals(
    spark, tmp_path
):
    numeric_literals = [
        "1612345678.123456789012",
        "1e999",
        "-0.0",
        "1.50",
        "12345678901234567890123",
    ]
    # Synthetic document that Spark's JSON parser accepts but is nested too deeply for Python's.
    nested_json = f'{DEBATE_TRANSCRIPT[:-1]}, "more": {"[" * 990}{"]" * 990}}}'
    files = {
        "t.json": f'{DEBATE_TRANSCRIPT[:-1]}, "more": [{", ".join(numeric_literals)}]}}',
        "deep.json": nested_json,
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "a.wav").write_bytes(DEBATE_WAV)
    (tmp_path / "my model").mkdir()
    (tmp_path / "my model" / "model.json").write_bytes(
        model({speaker: speaker for speaker in COUNCIL_MEMBERS})
    )
    mtimes_before = get_mtimes(tmp_path)
    cases = {
        ("t.json", "a.wav", "my model/", "new/../new/exactly here"): None,
        ("t.json", "a.wav", "my model", "a.wav/below a file"): "write_failed",
        ("t.json", "a.wav", "my model", "x" * 300): "write_failed",
        ("deep.json", "a.wav", "my model", None): "rewrite_failed",
        ("t.json", "t.json", "my model", None): "bad_audio",
        ("t.json", "my model", "my model", None): "missing_audio",
        ("x" * 300, "a.wav", "my model", None): "missing_transcript",
        (None, "nul\0", None, None): "missing_transcript",
        ("t.json", "a.wav", "nowhere", None): "no_model",
    }
    expected_errors = {
        tuple(name and f"{tmp_path}/{name}" for name in case): e
        for case, e in cases.items()
    }
    pairs_df = spark.createDataFrame(
        list(expected_errors), ["transcript", "audio", "model", "destination"]
    )
    outcomes_df = annotate_files(pairs_df).selectExpr(
        *pairs_df.columns, "split(error, ':')[0]"
    )
    assert_rows_equal(
        outcomes_df, [(*pair, error) for pair, error in expected_errors.items()]
    )
    (written_path,) = get_mtimes(tmp_path).keys() - mtimes_before.keys()
    assert written_path == tmp_path / "new" / "exactly here"
    assert (
        json.loads(written_path.read_text(), parse_float=str, parse_int=str)["more"]
        == numeric_literals
    )

    outcome = annotate_file(
        spark, *(f"{tmp_path}/{n}" for n in ("t.json", "a.wav", "my model"))
    )
    assert outcome.annotated_transcript_path == f"file:{tmp_path}/t-annotated.json"
    assert (tmp_path / "t-annotated.json").read_text() == written_path.read_text()


def test_model_exception_fails_only_affected_sessions(
    odd, odd_by_hand, scorer, tmp_path, monkeypatch
):
    def extract_mono_features(pcm, sample_rate, channels):
        if channels > 1:
            raise RuntimeError("made to fail")
        return band_features(pcm, sample_rate, channels)

    monkeypatch.setattr(features, "band_features", extract_mono_features)
    run = annotate.annotate_sessions(odd, f"{tmp_path}/batch", model=scorer)
    odd.sessions.write.parquet(f"{tmp_path}/feed")
    feed_df = read_feed(odd.spark, f"{tmp_path}/feed", odd.sessions.schema)
    annotate_feed(feed_df, odd, scorer, f"{tmp_path}/stream").awaitTermination()

    unaffected_ids = [(id,) for id in odd_by_hand.annotated.keys() - {"7", "late-text"}]
    assert_rows_equal(
        run.annotation.sentences().where("session_id IN ('7', 'late-text')"), []
    )
    for output_dir in (f"{tmp_path}/batch", f"{tmp_path}/stream"):
        errors_df = errors_table(odd.spark, output_dir).read()
        failed_df = errors_df.where(
            "error = 'model_failed: RuntimeError: made to fail'"
        )
        assert_rows_equal(
            failed_df.select("transcript"), [("t/a.b.json",), ("t/late.json",)]
        )
        assert_rows_equal(
            results_table(odd.spark, output_dir).read().select("session_id"),
            unaffected_ids,
        )


def test_collect_runs_quarantines_invalid_inputs_and_can_be_rerun(
    odd, scorer, tmp_path
):
    storage_dir = tmp_path / "runs [1]"
    output_dir = str(tmp_path / "collected")
    assert collect_runs(odd.spark, str(storage_dir), output_dir).isEmpty()
    run = annotate.annotate_sessions(
        odd, output_dir, "city_b", None, None, scorer, str(storage_dir)
    )
    uris = dict(
        collect_sorted_rows(
            run.outcomes.select("session_id", "stored_annotated_transcript_uri")
        )
    )
    Path(uris["b-undated"]).unlink()
    Path(uris["b-before"]).write_text("{")
    (storage_dir / "20200101T000000").mkdir()

    collect_runs(odd.spark, f"{storage_dir}/", output_dir)
    sentences_df = odd.spark.read.parquet(f"{output_dir}/sentences")
    assert_rows_equal(
        sentences_df.groupBy("session_id", "run_no").count(), [("b-first", 2, 14)]
    )
    assert_rows_equal(
        quarantine_table(odd.spark, output_dir, "runs").read().select("reason"),
        [("no_results_table",), ("missing_transcript",), ("bad_transcript",)],
    )


def test_archive_reads_media_from_raw_files(odd, scorer, tmp_path):
    for path, content in {
        "transcript_files/x/.t": DEBATE_TRANSCRIPT.encode(),
        "audio_files/_a": DEBATE_WAV,
    }.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_bytes(content)
    archive = Archive(odd.spark, str(tmp_path))
    output_dir = f"{tmp_path}/out"
    outcome = annotate.annotate_transcript(
        archive, "city_a", "x/.t", "_a", output_dir, model=scorer
    )
    document = json.loads(
        Path(output_dir, outcome.annotated_transcript_path).read_text()
    )
    assert document["sentences"][0]["speaker_name"] == "ada"
    assert archive.recordings.count() == 1
    (tmp_path / "audio_files" / "late").write_bytes(DEBATE_WAV)
    assert (archive.recordings.count(), archive.refreshed().recordings.count()) == (
        1,
        2,
    )


@pytest.mark.parametrize(("instance", "name"), [(None, "unlisted"), ("city_a", "b1")])
def test_rejects_unknown_model_hash(odd, tmp_path, instance, name):
    with pytest.raises(UnknownVersionError):
        annotate.annotate_sessions(odd, str(tmp_path), instance, model=version(name))


def test_rejects_table_missing_required_column(odd, tmp_path):
    invalid_archive = odd.with_tables(
        audio_files=odd.recordings.withColumnRenamed("content", "data")
    )
    with pytest.raises(
        ValueError, match="audio_files lacks the columns: content binary"
    ):
        annotate.annotate_sessions(invalid_archive, str(tmp_path))


def test_restart_skips_completed_sessions_and_ignores_uncommitted_batches(
    odd, scorer, tmp_path
):
    output_dir = str(tmp_path)
    first_run_df = backlog.annotate_resumably(
        odd, output_dir, n_waves=2, stop_after=1, scorer=scorer
    )
    completed_mtimes = get_mtimes(tmp_path, "*-annotated.json")
    assert completed_mtimes and not (tmp_path / "errors.csv").exists()

    # Simulate a partial write: a batch that lists every session but was never committed.
    uncommitted_dir = tmp_path / "outcomes" / "batch=000000002-add--0badc0de"
    uncommitted_dir.mkdir()
    session_ids = odd.sessions.selectExpr("id session_id").toArrow()
    pq.write_table(session_ids, uncommitted_dir / "part.parquet")

    second_run_df = backlog.annotate_resumably(
        odd, output_dir, n_waves=1, scorer=scorer
    )
    assert_rows_equal(second_run_df.where("run_no = 1"), first_run_df)
    assert_rows_equal(
        second_run_df.select("session_id"), odd.sessions.select("id").distinct()
    )
    assert completed_mtimes.items() <= get_mtimes(tmp_path).items()
    row_counts = [
        table(odd.spark, output_dir).read().count()
        for table in (results_table, errors_table)
    ]
    assert sum(row_counts) == second_run_df.count()

    mtimes_before_rerun = get_mtimes(tmp_path)
    assert_rows_equal(backlog.annotate_resumably(odd, output_dir), second_run_df)
    assert get_mtimes(tmp_path) == mtimes_before_rerun


def test_late_arriving_file_clears_error_and_rerun_is_idempotent(odd, scorer, tmp_path):
    output_dir = str(tmp_path)
    errors = errors_table(odd.spark, str(tmp_path))
    backlog.annotate_incrementally(
        odd.before(NEW_YEAR, "transcript_files"), output_dir, 1, scorer
    )
    assert ("t/late.json", "missing_transcript") in collect_sorted_rows(errors.read())
    completed_mtimes = get_mtimes(tmp_path, "*-annotated.json")

    outcomes_df = backlog.annotate_incrementally(odd, output_dir, 2, scorer)
    assert not any(
        "late.json" in p.read_text() for p in tmp_path.glob("errors.csv/**/part-*")
    )
    changed_files = (
        get_mtimes(tmp_path, "*-annotated.json").items() - completed_mtimes.items()
    )
    assert [path.name for path, _ in changed_files] == ["late-annotated.json"]

    mtimes_before_rerun = get_mtimes(tmp_path)
    assert_rows_equal(
        backlog.annotate_incrementally(odd, output_dir, 2, scorer), outcomes_df
    )
    assert get_mtimes(tmp_path) == mtimes_before_rerun


def test_backfill_preserves_row_keys_and_is_idempotent(odd, scorer, tmp_path):
    output_dir = str(tmp_path)
    best_scorer = backfill.load_most_accurate_scorer(odd)
    backfill.store_sentences(odd, output_dir, scorer)
    before = collect_sorted_rows(backfill.read_sentences(odd.spark, output_dir))
    assert not backfill.reannotate(odd, output_dir, best_scorer).isEmpty()
    after = collect_sorted_rows(backfill.read_sentences(odd.spark, output_dir))
    assert [row[:2] for row in after] == [row[:2] for row in before]
    assert {row[-1] for row in after} == {version("a2"), version("b1")}
    assert backfill.reannotate(odd, output_dir, best_scorer).isEmpty()
    assert_rows_equal(backfill.read_sentences(odd.spark, output_dir), after)


def test_annotate_from_votes_writes_one_transcript_per_session(odd, tmp_path):
    votes_df = vote_speakers(odd.scores.where("scorer = 'main-v2'"))
    annotate.annotate_from_votes(
        extract_session_metadata(odd.sessions), odd.transcripts, votes_df, str(tmp_path)
    )
    document = json.loads(DEBATE_TRANSCRIPT)
    for n, speaker in {0: "ada", 1: "bo b", 4: "çel'o"}.items():
        document["sentences"][n]["speaker_name"] = speaker
    document["sentences"][12] = {"speaker_name": "ada"}
    assert json.loads((tmp_path / "007.json").read_text()) == document
    assert json.loads((tmp_path / "no-sound.json").read_text()) == json.loads(
        DEBATE_TRANSCRIPT
    )
    assert json.loads((tmp_path / "b-undated.json").read_text())["sentences"] == []
    assert not (tmp_path / "bad-1.json").exists()
