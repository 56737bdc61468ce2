"""Parse, validate and join manual speaker annotations.

A file too large for a single cell may be split into several rows with the same path. Each row is
then a document with a contiguous range of the file's monologues, starting at `first_index`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.functions.documents import (
    parse_annotation_segments,
    invalid_document_reason,
)
from speakerlake.functions.times import has_valid_time_span
from speakerlake.operators.joins import broadcast_if_small, left_join, allow_skew_join
from speakerlake.operators.transcripts import SENTENCE_KEY
from speakerlake.scratch import checkpoint
from speakerlake.session import run_concurrently

ANNOTATION_SUFFIX = ".json"

_SEGMENT_INDEX_EXPR = "first_index + n AS segment_index"

# Bin size for the range join. A span that would cover more than 2^6 bins uses bins 2^6 times larger,
# and so on, which bounds the row explosion for any end time.
_BIN_MS = 10_000
_LEVEL_BITS = 6


def read_annotations(files: DataFrame) -> DataFrame:
    """Return one row per monologue in each valid file; `usable` rows have a label and valid span."""
    indexed_segments = F.posexplode(parse_annotation_segments()).alias("n", "segment")
    return (
        files.where(_is_json())
        .select("path", _first_index(files), indexed_segments)
        .select("path", F.expr(_SEGMENT_INDEX_EXPR), _conversation_id(), "segment.*")
        .withColumn("usable", F.expr(_is_valid_segment_expr()))
    )


def extract_valid_segments(files: DataFrame) -> DataFrame:
    """Return the monologues that have a label and a valid time span."""
    return read_annotations(files).where("usable").drop("usable")


def find_invalid_annotations(files: DataFrame) -> DataFrame:
    """Return `(path, reason)` for the files that `read_annotations` skips."""
    invalid_files = files.where(~_is_json() | parse_annotation_segments().isNull())
    return invalid_files.select("path", _invalid_file_reason().alias("reason"))


def validate_annotations(files: DataFrame, min_ms: int) -> DataFrame:
    """Return one row per monologue and one per invalid file, parsing each file only once.

    Invalid files have a null `segment_index`. `reason` is null for monologues that yield a training
    chunk.
    """
    parsed = F.explode(F.array(F.when(_is_json(), parse_annotation_segments()))).alias(
        "segments"
    )
    monologues = (
        files.select("path", "content", _first_index(files), parsed)
        .where("segments IS NULL OR size(segments) > 0")
        .withColumn(
            "file_reason", F.when(F.col("segments").isNull(), _invalid_file_reason())
        )
        .selectExpr(
            "path", "file_reason", "first_index", "posexplode_outer(segments) AS (n, s)"
        )
        .select(
            "path",
            "file_reason",
            F.expr(_SEGMENT_INDEX_EXPR),
            _conversation_id(),
            "s.*",
        )
    )
    reason_expr = f"""CASE WHEN file_reason IS NOT NULL THEN file_reason
                      WHEN coalesce(label, '') = '' THEN 'no_label'
                      WHEN NOT {_is_valid_segment_expr()} THEN 'bad_times'
                      WHEN end_ms - start_ms < {min_ms} THEN 'too_short' END"""
    return monologues.withColumn("reason", F.expr(reason_expr)).drop("file_reason")


def match_annotations_to_sessions(
    files: DataFrame, sessions: DataFrame, transcripts: DataFrame, recordings: DataFrame
) -> DataFrame:
    """Join each valid annotation file to its session's media files, reading only their paths."""
    annotations = (
        files.where(_is_json())
        .select(
            "path",
            F.explode(F.array_compact(F.array(parse_annotation_segments()))).alias(
                "all"
            ),
        )
        .select(
            "path",
            _conversation_id(),
            F.expr(
                f"bigint(size(filter(all, s -> {_is_valid_segment_expr('s.')}))) AS n_usable"
            ),
        )
    )
    session_paths = sessions.selectExpr(
        "session_id AS conversation_id",
        "audio_path",
        "transcript_path",
        "true AS has_session",
    )
    audio_paths = recordings.selectExpr("path AS audio_path", "true AS has_audio")
    transcript_paths = transcripts.selectExpr(
        "path AS transcript_path", "true AS has_transcript"
    )
    status_expr = """CASE WHEN has_session IS NULL THEN 'no_session'
                     WHEN has_audio IS NULL THEN 'no_audio'
                     WHEN has_transcript IS NULL THEN 'no_transcript'
                     ELSE 'paired' END AS status"""
    joined = annotations.join(allow_skew_join(session_paths), "conversation_id", "left")
    joined = left_join(
        left_join(joined, audio_paths, "audio_path"),
        transcript_paths,
        "transcript_path",
    )
    return joined.selectExpr(
        "path",
        "conversation_id",
        "n_usable",
        "audio_path",
        "transcript_path",
        status_expr,
    )


def label_sentences(sentences: DataFrame, segments: DataFrame) -> DataFrame:
    """Assign each sentence the manual label with the most overlap, if it covers at least half of it.

    This is a binned range join: a sentence joins only segments in the same time bins, and duplicate
    segments are pre-aggregated into one row with a count. A pair joins in the longer span's `grid`
    of bins and is counted only in the bin where its overlap starts, so exactly once. Apart from the
    finest grid, sentences use even grids and segments odd ones, so two short spans never join in a
    long span's grid.
    """
    timed_sentences = sentences.where(has_valid_time_span()).select(
        *SENTENCE_KEY, "start_ms", "end_ms"
    )
    grouped_segments = segments.groupBy(
        F.expr("conversation_id session_id"), "label", "start_ms", "end_ms"
    )
    sentence_spans, segment_spans = run_concurrently(
        sentences.sparkSession,
        lambda: checkpoint(
            timed_sentences.withColumn("own", F.expr(f"2 * {_bin_level_expr()}"))
        ),
        lambda: checkpoint(
            grouped_segments.count().selectExpr(
                "*", f"greatest(2 * {_bin_level_expr()} - 1, 0) own"
            )
        ),
    )
    all_grids = sentence_spans.select("session_id", "own").union(
        segment_spans.select("session_id", "own")
    )
    coarse_grids = (
        all_grids.where("own > 0")
        .groupBy("session_id")
        .agg(F.collect_set("own").alias("grids"))
    )
    coarse_grids = broadcast_if_small(coarse_grids)
    segment_spans = _explode_to_bins(
        segment_spans, coarse_grids, other_parity=0
    ).withColumnsRenamed({"start_ms": "from_ms", "end_ms": "to_ms", "count": "copies"})
    overlap_start = "greatest(start_ms, from_ms)"
    overlap_end = "least(end_ms, to_ms)"
    overlap_by_label = (
        _explode_to_bins(sentence_spans, coarse_grids, other_parity=1)
        .join(segment_spans, ["session_id", "grid", "bin"])
        .where(
            f"{overlap_start} < {overlap_end} AND bin = {_bin_index_expr(overlap_start)}"
        )
        .groupBy(*SENTENCE_KEY, F.expr("end_ms - start_ms AS length_ms"), "label")
        .agg(F.expr(f"sum(({overlap_end} - {overlap_start}) * copies) AS overlap_ms"))
    )
    return (
        overlap_by_label.groupBy(*SENTENCE_KEY, "length_ms")
        .agg(
            F.expr("min_by(label, struct(-overlap_ms, label)) AS label"),
            F.max("overlap_ms").alias("overlap_ms"),
            F.count("*").alias("n_labels"),
        )
        .where("overlap_ms >= length_ms - overlap_ms")
        .drop("length_ms")
    )


def _is_json() -> Column:
    return F.col("path").endswith(ANNOTATION_SUFFIX)


def _first_index(files: DataFrame) -> Column:
    index = F.zeroifnull("first_index") if "first_index" in files.columns else F.lit(0)
    return index.alias("first_index")


def _conversation_id() -> Column:
    stem = f"left(path, length(path) - {len(ANNOTATION_SUFFIX)})"
    return F.expr(f"substring_index({stem}, '/', -1) AS conversation_id")


def _is_valid_segment_expr(prefix: str = "") -> str:
    return f"coalesce({prefix}label != '' AND 0 <= {prefix}start_ms AND {prefix}start_ms < {prefix}end_ms, false)"


def _invalid_file_reason() -> Column:
    return F.when(
        _is_json(), invalid_document_reason("content", "monologues")
    ).otherwise("not_a_json_file")


def _bin_level_expr() -> str:
    return f"int(log2(greatest((end_ms - start_ms) / {_BIN_MS}, 1)) / {_LEVEL_BITS})"


def _bin_index_expr(ms_expr: str) -> str:
    return f"shiftright(({ms_expr}) div {_BIN_MS}, {_LEVEL_BITS} * int((grid + 1) / 2))"


def _explode_to_bins(
    spans: DataFrame, coarse_grids: DataFrame, other_parity: int
) -> DataFrame:
    """Explode each span into one row per bin that it covers.

    Uses the span's `own` grid and its session's coarser grids whose parity is `other_parity`.
    """
    coarser_grids_expr = (
        f"filter(coalesce(grids, array()), g -> g > own AND g % 2 = {other_parity})"
    )
    return (
        spans.join(coarse_grids, "session_id", "left")
        .withColumn("grid", F.expr(f"explode(array_append({coarser_grids_expr}, own))"))
        .withColumn(
            "bin",
            F.expr(
                f"explode(sequence({_bin_index_expr('start_ms')}, {_bin_index_expr('end_ms - 1')}))"
            ),
        )
        .drop("own", "grids")
    )
