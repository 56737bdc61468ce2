-- Uses: checked_files
WITH pushes AS (SELECT top_hash, count(*) AS n FROM package_versions GROUP BY ALL)
SELECT
    top_hash,
    coalesce(any_value(n), 0) AS n_pushes,
    count(logical_key) AS n_files,
    count(*) FILTER (NOT intact) AS n_damaged,
    min(logical_key) FILTER (NOT intact) AS first_damaged_key,
    CASE WHEN n_pushes = 0 THEN 'unlisted' WHEN n_files = 0 THEN 'empty'
         WHEN n_damaged > 0 THEN 'damaged' ELSE 'ok' END AS status
FROM pushes FULL JOIN checked_files USING (top_hash)
GROUP BY top_hash
