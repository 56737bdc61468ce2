-- Uses: ranked_pushes, checked_files
WITH chosen AS (
    SELECT DISTINCT package[:-7] AS instance, push.top_hash
    FROM ranked_pushes push LEFT JOIN model_pins pin ON package = pin.instance || '/model'
    WHERE suffix(package, '/model') AND coalesce(pin.top_hash = push.top_hash, recency = 1)
)
SELECT instance, logical_key[15:] AS relative_path, top_hash, size, sha256
FROM chosen JOIN checked_files USING (top_hash)
WHERE prefix(logical_key, 'trained-model/') AND intact
