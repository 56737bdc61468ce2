-- Uses: chunk_segments, chunk_clips
SELECT
    label,
    count(*) FILTER (origin = 'annotation') AS n_annotation_chunks,
    count(*) FILTER (origin = 'clip') AS n_clip_chunks,
    count(DISTINCT conversation_id) AS n_conversations,
    sum(end_ms - start_ms)::BIGINT AS total_ms,
    total_ms / sum(total_ms) OVER () AS share
FROM (
    SELECT 'annotation' AS origin, * FROM chunk_segments
    UNION ALL BY NAME
    SELECT 'clip' AS origin, * FROM chunk_clips
)
GROUP BY label
