WITH pairs AS (
    SELECT unnest(['train', 'test', 'valid']) AS split, label
    FROM (SELECT DISTINCT label FROM prepared_examples)
),
leaking AS (
    SELECT conversation_id FROM prepared_examples GROUP BY ALL HAVING count(DISTINCT split) > 1
)
SELECT
    split,
    label,
    count(example_id) AS n_examples,
    count(DISTINCT conversation_id) AS n_conversations,
    count(example_id) FILTER (conversation_id IN (FROM leaking)) AS n_leaked,
    n_examples / nullif(sum(n_examples) OVER (PARTITION BY split), 0) AS share
FROM pairs LEFT JOIN prepared_examples USING (split, label)
GROUP BY split, label
