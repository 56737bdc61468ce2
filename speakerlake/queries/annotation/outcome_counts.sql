-- Uses: distinct_sessions, capture_errors
SELECT
    instance,
    count(*) AS n_sessions,
    count(*) - count(error) AS n_annotated,
    count(error) AS n_errored,
    'Annotated ' || n_annotated || ' transcripts; ' || n_errored || ' errored' AS summary
FROM distinct_sessions LEFT JOIN capture_errors USING (session_id)
GROUP BY instance
