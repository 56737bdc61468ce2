-- Uses: readable_audio
SELECT
    f.path, octet_length(f.content) AS size, a.path IS NOT NULL AS readable,
    channels, sample_rate, n_frames, duration_ms
FROM audio_files f LEFT JOIN readable_audio a ON a.kind = 'recording' AND a.path = f.path
