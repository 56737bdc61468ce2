-- Every session with every sentence of its transcript; only timed sentences have a length.
-- Uses: distinct_sessions, read_transcripts
SELECT s.*, t.* EXCLUDE (path),
    CASE WHEN 0 <= start_ms AND start_ms < end_ms THEN end_ms - start_ms END AS length_ms
FROM distinct_sessions s JOIN read_transcripts t ON t.path = s.transcript_path
