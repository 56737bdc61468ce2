-- What the catalog must fetch for each kind and path. Where a file lies depends on the run.
SELECT kind, path, modified_at, octet_length(content) AS size, sha256(content) AS sha256
FROM (
    SELECT 'transcript' AS kind, path, modified_at, encode(content) AS content FROM transcript_files
    UNION ALL SELECT 'audio', path, modified_at, content FROM audio_files
    UNION ALL SELECT 'clip', path, modified_at, content FROM clip_files
)
