-- Every stored file with its size and digest as measured now.
SELECT
    top_hash, logical_key, content, octet_length(content) AS size, sha256(content) AS sha256,
    octet_length(content) = f.size AND sha256(content) = f.sha256 AS intact
FROM package_files f
