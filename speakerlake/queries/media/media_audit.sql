-- Uses: distinct_sessions
WITH named AS (
    SELECT kind, path, count(*) AS n
    FROM (
        SELECT 'transcript' AS kind, transcript_path AS path FROM distinct_sessions
        UNION ALL
        SELECT 'audio', audio_path FROM distinct_sessions
    )
    WHERE path IS NOT NULL
    GROUP BY ALL
),
files AS (
    SELECT 'transcript' AS kind, path, strlen(content) AS size FROM transcript_files
    UNION ALL
    SELECT 'audio', path, octet_length(content) FROM audio_files
)
SELECT
    kind, path, coalesce(n, 0) AS n_sessions, size,
    CASE WHEN size IS NULL THEN 'missing' WHEN n IS NULL THEN 'unreferenced'
         WHEN n > 1 THEN 'shared' ELSE 'matched' END AS status
FROM named FULL JOIN files USING (kind, path)
