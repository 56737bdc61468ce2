-- Uses: distinct_sessions
WITH RECURSIVE links AS (
    SELECT a.session_id AS one, b.session_id AS other
    FROM distinct_sessions a JOIN distinct_sessions b USING (event_id)
    UNION
    SELECT a.session_id, b.session_id
    FROM distinct_sessions a JOIN distinct_sessions b USING (audio_path)
),
reach(session_id, reached) AS (
    SELECT session_id, session_id FROM distinct_sessions
    UNION
    SELECT session_id, other FROM reach JOIN links ON one = reached
)
SELECT session_id, min(reached) AS group_id, count(*) AS n_sessions FROM reach GROUP BY ALL
