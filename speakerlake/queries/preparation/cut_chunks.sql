-- The chunks of both origins that lie within readable audio, with their frames.
-- Uses: chunk_segments, chunk_clips, distinct_sessions, readable_audio
WITH wanted AS (
    SELECT 'annotation' AS origin, c.*, 'recording' AS kind, audio_path
    FROM chunk_segments c JOIN distinct_sessions ON session_id = conversation_id
    UNION ALL BY NAME
    SELECT 'clip' AS origin, *, 0 AS segment_index, 'clip' AS kind, path AS audio_path
    FROM chunk_clips
)
SELECT
    w.* EXCLUDE (kind, audio_path),
    sample_rate,
    start_ms * sample_rate // 1000 AS first_frame,
    end_ms * sample_rate // 1000 AS end_frame,
    end_frame - first_frame AS n_frames,
    sha256(pcm[first_frame * 2 * channels + 1:end_frame * 2 * channels]) AS pcm_sha256
FROM wanted w JOIN readable_audio a ON a.kind = w.kind AND a.path = w.audio_path
WHERE end_ms <= duration_ms
