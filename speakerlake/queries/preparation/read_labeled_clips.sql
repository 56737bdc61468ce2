-- Uses: readable_audio
SELECT
    f.path, split_part(f.path, '/', 3) AS conversation_id, split_part(f.path, '/', 4) AS label,
    octet_length(content) AS size, duration_ms
FROM clip_files f LEFT JOIN readable_audio a ON a.kind = 'clip' AND a.path = f.path
WHERE regexp_full_match(f.path, 'training-data/diarized/[^/]+/[^/]+/[^/]+\.wav')
