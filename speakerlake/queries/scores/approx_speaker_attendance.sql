-- Uses: checked_scores, distinct_sessions
SELECT label, period, count(DISTINCT session_id) AS n_sessions
FROM (
    SELECT label, session_id, unnest([strftime(began_utc, '%Y-%m'), 'all']) AS period
    FROM checked_scores JOIN distinct_sessions USING (session_id)
    WHERE valid AND score >= 0.75 AND began_utc IS NOT NULL
)
GROUP BY ALL
