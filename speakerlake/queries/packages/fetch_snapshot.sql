-- Uses: ranked_pushes, checked_files
SELECT package, logical_key, top_hash, size, sha256, intact
FROM ranked_pushes JOIN checked_files USING (top_hash)
WHERE suffix(package, '/training-data') AND recency = 1
