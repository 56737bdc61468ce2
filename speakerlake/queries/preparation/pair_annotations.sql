-- Uses: valid_annotations, read_annotations, distinct_sessions
SELECT
    path,
    conversation_id,
    (SELECT count(*) FROM read_annotations r WHERE r.path = a.path AND usable) AS n_usable,
    audio_path,
    transcript_path,
    CASE
        WHEN session_id IS NULL THEN 'no_session'
        WHEN NOT EXISTS (FROM audio_files f WHERE f.path = audio_path) THEN 'no_audio'
        WHEN NOT EXISTS (FROM transcript_files f WHERE f.path = transcript_path)
            THEN 'no_transcript'
        ELSE 'paired'
    END AS status
FROM valid_annotations a LEFT JOIN distinct_sessions ON session_id = conversation_id
