-- Every push with its place in its package, newest first.
SELECT
    package,
    row_number() OVER (PARTITION BY package ORDER BY created_at DESC, top_hash)::INT AS recency,
    top_hash,
    make_timestamp(epoch_us(created_at)) AS created_at,
    message
FROM package_versions
