-- Uses: read_labeled_clips
SELECT
    path, (start_ms // 2000)::INT AS chunk_index, conversation_id, label,
    start_ms, least(start_ms + 2000, duration_ms) AS end_ms
FROM (SELECT *, unnest(range(0, duration_ms, 2000)) AS start_ms FROM read_labeled_clips)
WHERE duration_ms - start_ms >= 500
