-- Uses: distinct_sessions
SELECT
    session_id,
    make_timestamp(epoch_us(greatest(listed_at, t.modified_at, a.modified_at))) AS ready_at,
    CASE WHEN listed_at >= greatest(t.modified_at, a.modified_at) THEN 'session'
         WHEN t.modified_at >= a.modified_at THEN 'transcript' ELSE 'audio' END AS waited_for,
    (epoch_us(ready_at) - epoch_us(listed_at)) // 1000000 AS wait_seconds
FROM distinct_sessions
JOIN transcript_files t ON t.path = transcript_path
JOIN audio_files a ON a.path = audio_path
