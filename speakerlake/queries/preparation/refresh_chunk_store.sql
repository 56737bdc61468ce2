-- Uses: cut_chunks
SELECT origin, conversation_id, count(*) AS n_chunks, sum(n_frames)::BIGINT AS n_frames
FROM cut_chunks
WHERE origin = 'clip'
    OR path IN (SELECT path FROM annotation_files WHERE modified_at < '2022-01-01 00:00:00+00')
GROUP BY ALL
