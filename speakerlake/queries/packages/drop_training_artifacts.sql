SELECT top_hash, logical_key[15:] AS relative_path, size, sha256
FROM (SELECT *, split_part(logical_key, '/', 2) AS top FROM package_files)
WHERE top_hash IN (SELECT top_hash FROM package_versions WHERE suffix(package, '/model'))
    AND prefix(logical_key, 'trained-model/')
    AND NOT (contains(relative_path, '/') AND (top = 'runs' OR prefix(top, 'checkpoint-')))
