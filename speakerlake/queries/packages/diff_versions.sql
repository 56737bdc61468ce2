-- Uses: ranked_pushes
WITH steps AS (
    SELECT
        package, created_at, top_hash,
        lead(top_hash) OVER (PARTITION BY package ORDER BY recency) AS previous_hash
    FROM ranked_pushes
    QUALIFY previous_hash IS NOT NULL
),
older AS (
    SELECT s.*, logical_key, size, sha256
    FROM steps s JOIN package_files f ON f.top_hash = s.previous_hash
),
newer AS (SELECT s.*, logical_key, size, sha256 FROM steps s JOIN package_files USING (top_hash))
SELECT
    package, created_at, top_hash, logical_key, previous_hash,
    CASE WHEN older.size IS NULL THEN 'added' WHEN newer.size IS NULL THEN 'removed'
         ELSE 'changed' END AS change,
    older.size AS old_size,
    newer.size AS new_size
FROM older FULL JOIN newer USING (package, created_at, top_hash, logical_key, previous_hash)
WHERE older.sha256 IS DISTINCT FROM newer.sha256
