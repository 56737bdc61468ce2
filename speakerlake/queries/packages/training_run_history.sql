-- Uses: training_messages
WITH firsts AS (
    FROM training_messages
    WHERE suffix(package, '/model')
    QUALIFY row_number() OVER (
        PARTITION BY package, started_at, evaluated ORDER BY created_at, top_hash
    ) = 1
)
SELECT
    package, started_at, i.top_hash AS initial_hash, e.top_hash AS eval_hash,
    CASE WHEN e.evaluated THEN 'evaluated' ELSE 'stopped' END AS status,
    e.accuracy, e.precision, e.recall, e.loss
FROM (FROM firsts WHERE NOT evaluated) i
FULL JOIN (FROM firsts WHERE evaluated) e USING (package, started_at)
