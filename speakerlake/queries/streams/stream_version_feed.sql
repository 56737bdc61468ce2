-- Uses: ranked_pushes, training_messages
WITH latest AS (
    SELECT
        package, count(*) AS n_pushes,
        arg_min(top_hash, recency) AS latest_hash, max(created_at) AS latest_at
    FROM ranked_pushes
    GROUP BY ALL
),
best AS (
    SELECT DISTINCT ON (package) package, top_hash AS best_hash, accuracy AS best_accuracy
    FROM training_messages
    WHERE accuracy IS NOT NULL
    ORDER BY package, accuracy DESC, created_at DESC, top_hash
)
SELECT * FROM latest LEFT JOIN best USING (package)
