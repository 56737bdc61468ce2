"""Explicit schemas for every table that is read. Schema inference is never used."""

SESSIONS = """id string, event struct<id string, body string>, instance string,
    session_datetime timestamp, transcript_path string, audio_path string, listed_at timestamp"""

TEXT_FILES = "path string, modified_at timestamp, content string"

BINARY_FILES = "path string, modified_at timestamp, content binary"

EXAMPLES = """example_id bigint, instance string, conversation_id string, label string,
    origin string, split string, audio binary"""

SCORES = """score_id bigint, scorer string, session_id string, sentence_index int, chunk_index int,
    label string, score double, scored_at timestamp"""

VERSIONS = "top_hash string, package string, created_at timestamp, message string"

MANIFEST = "top_hash string, logical_key string, size bigint, sha256 string"

PACKAGE_FILES = f"{MANIFEST}, content binary"

PINS = "instance string, top_hash string"

ROSTER = """label string, instance string, office string, gender string, term_start date,
    term_end date"""

# Audio chunks extracted from an annotated recording or a clip, keyed by the first four columns.
CHUNKS = """origin string, source_path string, segment_index int, chunk_index int,
    conversation_id string, label string, start_ms bigint, end_ms bigint, sample_rate int,
    n_frames bigint, audio binary"""

# Chunks, plus error rows explaining why `n_missing` chunks from `chunk_index` were not extracted.
CUTS = f"{CHUNKS}, problem string, n_missing bigint"

# A stored dataset contains either chunks or examples with IDs; the other kind's columns are null.
DATASET = f"example_id bigint, instance string, {CHUNKS}, split string"

# Archive members too large to store inline have null `content`; `stored_at` points to their file.
MEMBERS = """archive_path string, member string, size bigint, sha256 string, stored_at string,
    problem string, content binary"""

# Quarantined input. The indexes are null for file-level rejects. A chunk-level reject covers
# `n_chunks` chunks, from `chunk_index` to the end of the segment.
REJECTS = """kind string, path string, segment_index int, chunk_index int, n_chunks bigint,
    reason string"""

OUTCOMES = """session_id string, event_id string, session_datetime timestamp, transcript string,
    error string, annotated_transcript_path string, n_sentences bigint, n_named bigint,
    stored_annotated_transcript_uri string"""

RESULTS = """annotated_transcript_path string, event_id string, session_id string,
    session_datetime timestamp, stored_annotated_transcript_uri string"""

ERRORS = "transcript string, error string"
