-- The pushes whose message a training run wrote, with what the message states.
SELECT
    package,
    top_hash,
    created_at,
    try_strptime(message[1:19], '%Y-%m-%dT%H:%M:%S') AS started_at,
    contains(message, 'eval acc') AS evaluated,
    try_cast(regexp_extract(message, 'acc: ([0-9.]+)', 1) AS DOUBLE) AS accuracy,
    try_cast(regexp_extract(message, 'pre: ([0-9.]+)', 1) AS DOUBLE) AS precision,
    try_cast(regexp_extract(message, 'rec: ([0-9.]+)', 1) AS DOUBLE) AS recall,
    try_cast(regexp_extract(message, 'loss: ([0-9.]+)', 1) AS DOUBLE) AS loss
FROM package_versions
WHERE started_at IS NOT NULL AND regexp_full_match(
    message,
    '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d -- (initial storage before eval|'
    || replace('eval acc: N, pre: N, rec: N, loss: N)', 'N', '(\d+\.\d{5}|nan)')
)
