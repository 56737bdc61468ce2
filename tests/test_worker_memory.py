"""Python worker memory stays bounded regardless of partition size. All test data is synthetic."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from speakerlake.batches import short_batches
from speakerlake.functions import documents, wav
from speakerlake.operators import annotate, pipelines
from speakerlake.operators.features import LinearBands
from speakerlake.operators.sessions import extract_session_metadata
from speakerlake.plans.annotate import annotate_from_votes, identify_speakers
from speakerlake.plans.train import featurize_usable_examples
from speakerlake.sources import files, in_place


def test_files_are_written_in_small_batches(spark, tmp_path):
    def get_batch_bytes(contents: pa.Array) -> pa.Array:
        return pa.array([contents.nbytes] * len(contents))

    original_conf = spark.conf.getAll
    df = spark.range(0, 200, 1, 1).selectExpr(
        "string(id) AS path", "binary(rpad(string(id), 100000, 'x')) AS content"
    )
    df = df.withColumn("seen", F.arrow_udf(get_batch_bytes, "bigint")("content"))
    written_df = files.write_files(df, {"path": str(tmp_path)})
    assert written_df.agg(F.max("seen")).first()[0] < 4 << 20
    assert [file.stat().st_size for file in tmp_path.iterdir()] == [100_000] * 200
    assert spark.conf.getAll == original_conf


def test_file_contents_are_yielded_in_small_batches(tmp_path):
    contents = [str(n).encode() if n % 7 else None for n in range(1000)]
    for content in filter(None, contents):
        (tmp_path / content.decode()).write_bytes(content)
    input_batch = pa.array([f"file:{tmp_path}"] * 1000), pa.array(map(str, range(1000)))
    output_batches = list(files._load_content_batches(iter([input_batch])))
    assert max(map(len, output_batches)) <= 128
    assert pa.concat_arrays(output_batches).to_pylist() == contents


def capture_max_batch_sizes(monkeypatch, module, func_name: str) -> list[int]:
    """Patch a module function to record the Arrow maxRecordsPerBatch setting on each call."""
    limits = []
    original_func = getattr(module, func_name)

    def record_limit(df, *args):
        limit = df.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        limits.append(int(limit))
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, record_limit)
    return limits


def test_chunks_are_scored_in_small_batches(odd, scorer, monkeypatch):
    limits = capture_max_batch_sizes(monkeypatch, annotate, "checkpoint")
    identify_speakers(odd, extract_session_metadata(odd.sessions), scorer)
    assert limits == [2048]


def test_parquet_reader_decodes_small_batches_and_releases_memory(
    tmp_path, monkeypatch
):
    contents = [bytes([n]) * 100_000 for n in range(200)]
    path = f"{tmp_path}/audio.parquet"
    pq.write_table(pa.table({"content": contents}), path, row_group_size=100)
    release_calls = []
    monkeypatch.setattr(in_place, "release_memory", lambda: release_calls.append(True))
    reader = in_place._ParquetContentReader(path, pa.OSFile(path))
    for row_index, content in enumerate(contents):
        assert reader.at(row_index).to_pybytes() == content
        assert reader._contents.nbytes < 4 << 20
    assert len(release_calls) == 2


def test_pipeline_features_are_extracted_in_small_batches(odd, scorer, monkeypatch):
    limits = capture_max_batch_sizes(monkeypatch, pipelines, "scratch_table")
    identify_speakers(
        odd,
        extract_session_metadata(odd.sessions),
        pipelines.PipelineScorer({}, scorer),
    )
    assert limits == [2048]


def test_transcripts_are_rewritten_in_small_batches(spark, tmp_path, monkeypatch):
    original_rewrite = documents._rewrite_transcripts

    def rewrite_with_size_limit(contents: pa.Array, names: pa.Array) -> pa.Array:
        if contents.nbytes > 4 << 20:
            raise MemoryError(f"A batch has {contents.nbytes} bytes.")
        return original_rewrite(contents, names)

    monkeypatch.setattr(documents, "_rewrite_transcripts", rewrite_with_size_limit)
    ids_df = spark.range(0, 100, 1, 1).selectExpr("string(id) AS session_id")
    content_expr = "to_json(struct(array(struct(rpad(session_id, 100000, 'x') AS text)) AS sentences))"
    transcripts_df = ids_df.selectExpr(
        "session_id path", "timestamp_seconds(0) modified_at", f"{content_expr} content"
    )
    votes_df = ids_df.selectExpr(
        "session_id", "0 AS sentence_index", "'ada' AS speaker"
    )
    sessions_df = ids_df.selectExpr("session_id", "session_id AS transcript_path")
    annotate_from_votes(sessions_df, transcripts_df, votes_df, str(tmp_path))
    for n in range(100):
        (sentence,) = json.loads((tmp_path / f"{n}.json").read_text())["sentences"]
        assert sentence == {"text": str(n).ljust(100_000, "x"), "speaker_name": "ada"}


def test_batch_limits_apply_until_last_overlapping_context_exits(spark, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "1024"})
    original_conf = spark.conf.getAll
    first_context = short_batches(spark)
    first_context.__enter__()
    with short_batches(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "2048"
        assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "1024"
    assert spark.conf.getAll == original_conf


def test_training_examples_are_encoded_in_small_batches(spark):
    class BatchLength(LinearBands):
        def encoder(self):
            return lambda pcm, *_: np.full((len(pcm), 1), len(pcm))

    silent_audio_df = spark.range(0, 5000, 1, 1).selectExpr(
        "'train' AS split",
        "500 AS sample_rate",
        "1 AS channels",
        "unhex(repeat('00', 100)) AS pcm",
    )
    examples_df = silent_audio_df.select("split", wav.encode().alias("audio"))
    features_df = featurize_usable_examples(examples_df, features=BatchLength())
    batch_sizes = [row.features[0] for row in features_df.collect()]
    assert len(batch_sizes) == 5000 and max(batch_sizes) <= 2048
