-- Uses: distinct_sessions
SELECT session_id, event_id, began_utc AS session_datetime, transcript_path, audio_path
FROM distinct_sessions
WHERE instance = 'city_b' AND began_utc >= TIMESTAMP '2021-03-01'
